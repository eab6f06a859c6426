"""Salted joins for skewed keys.

Adaptive query execution splits a skewed partition only when both sides of a join come directly from a shuffle, which
is not the case for a deduplicated or aggregated side. These joins use salting instead: a hot key's rows are distributed
across salt buckets, and the other side's matching rows are replicated once per bucket. Other keys join as usual, and
no rows are dropped.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    col,
    count,
    desc,
    expr,
    lit,
    pmod,
    spark_partition_id,
    when,
    xxhash64,
    zeroifnull,
)

from reelmart.operators.sieve import BloomFilter
from reelmart.operators.sizes import is_broadcastable, estimate_sort_partitions

# Spark config key for the target rows per salt bucket. A key with more rows than this is hot.
ROWS_PER_SALT_BUCKET = "spark.reelmart.skew.rowsPerPiece"
_DEFAULT_ROWS_PER_SALT_BUCKET = "20000"

# Optional weight column for hot key detection: the number of source rows each row represents.
ROW_WEIGHT = "_stands_for"

# Caps the size of the broadcast. Any key beyond this limit accounts for less than 0.01% of the rows.
_MAX_HOT_KEYS = 10_000
# Salt buckets are hash partitioned, so several are needed per partition for an even distribution.
_SALT_BUCKETS_PER_PARTITION = 4
_LEFT_JOINS = ("inner", "left", "left_semi", "left_anti")


@dataclass(frozen=True)
class HotKeys:
    """The values of `key` that have too many rows for a single task.

    `table` holds each hot key and its number of salt buckets. `piece` names the salt column added to the join key.
    """

    key: str
    table: DataFrame
    piece: str = "_piece"

    @classmethod
    def of(cls, df: DataFrame, key: str, salt_column: str = "_piece") -> Self:
        """Detect the hot keys in `df`. Counts are exact, so both sides of a join always see the same hot keys.

        The number of shuffle partitions bounds the salt buckets per key, and so the other side's replication factor.
        """
        rows_per_bucket = int(
            df.sparkSession.conf.get(
                ROWS_PER_SALT_BUCKET, _DEFAULT_ROWS_PER_SALT_BUCKET
            )
        )
        row_count = F.sum(ROW_WEIGHT) if ROW_WEIGHT in df.columns else count("*")
        # A filter on null keys would be pushed down to the scan and stop Spark from reusing the shuffles behind `df`.
        hot_keys = (
            df.groupBy(col(key).alias("_hot_key"))
            .agg(ceil(row_count / rows_per_bucket).alias("_pieces"))
            .filter("_pieces > 1")
            .orderBy(desc("_pieces"), "_hot_key")
            .limit(_MAX_HOT_KEYS)
            .selectExpr(
                "_hot_key", f"least(_pieces, {_max_salt_buckets(df)}) AS _pieces"
            )
        )
        return cls(key, hot_keys, salt_column)

    def deal(self, df: DataFrame, spread_by: Sequence[str] | None = None) -> DataFrame:
        """Add a salt to each row: 0 for a regular key, or one of the key's salt buckets for a hot or null key.

        The salt is a hash of the row's partition id and `spread_by` columns (all by default). This spreads even exact
        duplicates and, unlike a random salt, is deterministic when a task is retried.
        """
        return self._deal_by(
            df, xxhash64(spark_partition_id(), *(spread_by or df.columns))
        )

    def deal_groups(self, df: DataFrame, group_columns: Sequence[str]) -> DataFrame:
        """Add a salt like `deal`, but put rows with the same key and `group_columns` values in the same bucket."""
        return self._deal_by(df, xxhash64(self.key, *group_columns))

    def repeat(self, df: DataFrame) -> DataFrame:
        """Replicate each hot key's rows once per salt bucket, so that they match in every bucket."""
        return self._with_piece(
            df, expr("explode(sequence(0, coalesce(_pieces, 1) - 1))")
        )

    def _deal_by(self, df: DataFrame, row_hash: Column) -> DataFrame:
        num_buckets = when(col(self.key).isNull(), _max_salt_buckets(df)).otherwise(
            col("_pieces")
        )
        return self._with_piece(df, zeroifnull(pmod(row_hash, num_buckets)))

    def _with_piece(self, df: DataFrame, salt: Column) -> DataFrame:
        joined = df.join(
            broadcast(self.table), col(self.key) == col("_hot_key"), "left"
        )
        return joined.select("*", salt.alias(self.piece)).drop("_hot_key", "_pieces")


@dataclass(frozen=True)
class JoinAggregation:
    """An aggregation on one side of a join: `values` grouped by the join key and the additional columns `by`.

    It reuses the join's shuffle instead of adding another. There is no map-side aggregation before that shuffle, so
    use it for small groups, or groups whose rows must all be shuffled anyway.
    """

    values: Sequence[Column]
    by: Sequence[str] = ()

    def of(self, df: DataFrame, *keys: str) -> DataFrame:
        """Aggregate to one row per group."""
        return df.groupBy(*keys, *self.by).agg(*self.values)

    def for_join(self, df: DataFrame, *keys: str) -> DataFrame:
        """Aggregate to one row per group, partitioned for a join on `keys`."""
        return self.of(df.repartition(*keys), *keys)


def spread_join(
    left: DataFrame,
    right: DataFrame,
    key: str,
    how: str = "inner",
    *,
    count_in: DataFrame | None = None,
    group_left: JoinAggregation | None = None,
    group_right: JoinAggregation | None = None,
) -> DataFrame:
    """Run `left.join(right, key, how)` as a salted join, for a skewed `left` and a `right` with few rows per key.

    Detecting hot keys scans the key column of `left`. Pass `count_in` to scan a cheaper upstream table instead.
    If Spark will broadcast `right`, `left` is not shuffled and salting is skipped.

    With `group_left`, `left` is aggregated before the join, and hot keys are salted per group rather than per row.
    With `group_right`, `right` is aggregated before the join, separately in each salt bucket of a hot key.
    """
    if how not in _LEFT_JOINS:
        raise ValueError(f"cannot spread a {how!r} join; use one of {_LEFT_JOINS}")
    if is_broadcastable(lookup := group_right.of(right, key) if group_right else right):
        return (group_left.of(left, key) if group_left else left).join(lookup, key, how)
    hot_keys = HotKeys.of(left if count_in is None else count_in, key)
    on = [key, hot_keys.piece]
    left = (
        group_left.for_join(hot_keys.deal_groups(left, group_left.by), *on)
        if group_left
        else hot_keys.deal(left)
    )
    right = (
        group_right.for_join(hot_keys.repeat(right), *on)
        if group_right
        else hot_keys.repeat(right)
    )
    return left.join(right, on, how).drop(hot_keys.piece)


def two_sided_salted_join(
    left: DataFrame,
    right: DataFrame,
    key: str,
    *,
    spread_by: tuple[str, str],
    count_in: tuple[DataFrame, DataFrame] | None = None,
    sift: bool = False,
    partitions: int | None = None,
) -> DataFrame:
    """Inner join on a key that may be skewed on either side.

    Each side is salted and then replicated across the other side's buckets, so a key that is hot on both is split over
    a grid of bucket pairs. `spread_by` names one column per side that tends to vary within a key. `count_in` optionally
    gives an alternative table per side for detecting hot keys.

    Use `sift` for wide rows. An extra scan of the left keys builds a Bloom filter that drops most unmatched right rows
    before the shuffle, and `partitions`, unless given, scales with the input size to keep each task's sort bounded.
    """
    if is_broadcastable(left) or is_broadcastable(right):
        return left.join(right, key)
    left_keys, right_keys = count_in or (left, right)
    sift = sift and left.schema[key].dataType == right.schema[key].dataType
    if sift:
        partitions = partitions or estimate_sort_partitions(left, right)
        bloom_filter = BloomFilter.of(left_keys, col(key))
        right = bloom_filter.split(right)[0]
        right_keys = bloom_filter.split(right_keys)[0]
    left_hot = HotKeys.of(left_keys, key, "_left_piece")
    right_hot = HotKeys.of(right_keys, key, "_right_piece")
    left_salted = right_hot.repeat(left_hot.deal(left, spread_by[:1]))
    right_salted = left_hot.repeat(right_hot.deal(right, spread_by[1:]))
    join_keys = [key, left_hot.piece, right_hot.piece]
    if sift:
        left_salted = left_salted.repartition(partitions, *join_keys)
        right_salted = right_salted.repartition(partitions, *join_keys).hint("merge")
    return left_salted.join(right_salted, join_keys).drop(
        left_hot.piece, right_hot.piece
    )


def deduplicate_hot_keys(
    df: DataFrame, key: str, *, count_in: DataFrame | None = None
) -> DataFrame:
    """Remove exact duplicates for hot keys only, so that no row has more duplicates than fit in one salt bucket.

    Rows with other keys are neither shuffled nor deduplicated. See `spread_join` for `count_in`.
    """
    hot_keys = broadcast(HotKeys.of(df if count_in is None else count_in, key).table)
    is_hot = col(key).eqNullSafe(col("_hot_key"))
    return df.join(hot_keys, is_hot, "left_anti").unionByName(
        df.join(hot_keys, is_hot, "left_semi").distinct()
    )


def semi_join(df: DataFrame, lookup: DataFrame, key: str) -> DataFrame:
    """Return the rows of `df` whose key exists in `lookup`."""
    return spread_join(df, lookup.select(key).distinct(), key, "left_semi")


def flag_matching(
    df: DataFrame,
    lookup: DataFrame,
    key: str,
    flag: str,
    *,
    count_in: DataFrame | None = None,
) -> DataFrame:
    """Add a boolean column, named by `flag`, for whether each row's key exists in `lookup`. Null keys never match."""
    lookup_keys = lookup.select(key).distinct().withColumn(flag, lit(True))
    return spread_join(df, lookup_keys, key, "left", count_in=count_in).withColumn(
        flag, col(flag).isNotNull()
    )


def _max_salt_buckets(df: DataFrame) -> int:
    return _SALT_BUCKETS_PER_PARTITION * int(
        df.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
