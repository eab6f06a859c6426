"""Idempotent incremental upserts and appends that avoid rewriting the whole table."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, struct
from pyspark.sql.types import StructType

from reelmart.modeling.cleaning import filter_not_null
from reelmart.operators.joins import ROW_WEIGHT, semi_join, spread_join
from reelmart.operators.merge import newest_per_key
from reelmart.operators.rows import union_all
from reelmart.operators.sieve import BloomFilter
from reelmart.operators.sizes import is_broadcastable
from reelmart.sources.scratch import Scratch
from reelmart.sources.versions import CHANGED_KEY, StoredTable
from reelmart.sources.warehouse import Namespace

# Changes are compacted into a new full table version once they exceed this fraction of the base row count.
COMPACTION_THRESHOLD = 0.25

_HISTORY_SCHEMA = "_version struct<exported_at: timestamp, file: string, position: bigint>, _action string"


def merge_into(
    namespace: Namespace,
    table: str,
    updates: DataFrame,
    key: Sequence[str],
    *,
    compact: bool = False,
    sift: bool = False,
) -> None:
    """Upsert `updates` into a table. For each key, the row with the latest `version` replaces all stored rows.

    An update is ignored if its key contains a null, or if the table has the same or a newer version of the key, so
    batches may arrive in any order. Rows not written by a merge count as older than any update. Only changed rows are
    written, unless there are many or `compact` requests a full version, which saves readers from merging on read.

    `sift` enables Bloom filtering so that only the rows of keys with multiple versions need a shuffle. Use it when
    the updates are cheap to rescan.
    """
    stored = namespace.stored(table)
    update_schema = StructType([*stored.schema(), updates.schema["version"]])
    keyed_updates = filter_not_null(updates.to(update_schema), tuple(key)).withColumn(
        CHANGED_KEY, struct(*key)
    )
    with Scratch(stored.spark, "merge") as scratch:
        base, prior_changes = _layers(stored, key)
        keys = scratch.save(keyed_updates.select(CHANGED_KEY))
        key_stats = scratch.save(
            _lookup_update_keys(keys, base.unionByName(prior_changes), key)
        )
        update_key_stats = key_stats.filter("_offers > 0")
        candidates = prior_changes.unionByName(
            keyed_updates.withColumnRenamed("version", "_version"),
            allowMissingColumns=True,
        )
        sift = sift and not is_broadcastable(candidates)
        conflict_free, resolved = (
            _resolve_latest_changes_with_bloom(candidates, update_key_stats)
            if sift
            else (
                candidates.limit(0),
                _resolve_latest_changes(candidates, update_key_stats),
            )
        )

        # A patch has no version history to merge with, so it is compacted into a full version.
        if (
            compact
            or stored.is_patched()
            or update_key_stats.count() + prior_changes.count()
            > COMPACTION_THRESHOLD * base.count()
        ):
            resolved = scratch.save(resolved)
            replaced_keys = resolved.select(CHANGED_KEY)
            if sift:
                key_sources = (
                    replaced_keys,
                    prior_changes,
                    update_key_stats.filter("NOT _contested"),
                )
                replaced_keys = scratch.save(
                    union_all(df.select(CHANGED_KEY) for df in key_sources)
                )
            # The counts cover all rows the join shuffles only if they come from a Bloom filter of every replaced key.
            duplicate_key_counts = (
                None
                if stored.changes or is_broadcastable(keys)
                else key_stats.filter(f"{ROW_WEIGHT} > 1")
            )
            namespace.write(
                table,
                _apply_changes(
                    base,
                    conflict_free.unionByName(resolved),
                    replaced_keys,
                    count_in=duplicate_key_counts,
                ),
            )
        else:
            namespace.write_changes(table, conflict_free.unionByName(resolved))


def rows_with_history(
    namespace: Namespace, table: str, key: Sequence[str]
) -> DataFrame:
    """Return a table's rows, each with the `_version` and `_action` (updated or inserted) of the merge that wrote it."""
    base, changes = _layers(namespace.stored(table), key)
    return _apply_changes(base, changes, changes.select(CHANGED_KEY))


def has_merges(namespace: Namespace, table: str) -> bool:
    """Return whether anything has been merged into a table since it was last overwritten."""
    stored = namespace.stored(table)
    return bool(stored.changes) or "_version" in stored.base_schema().names


def append_unseen(
    namespace: Namespace, table: str, rows: DataFrame, dedup_key: Column
) -> None:
    """Append one row for each `dedup_key` that is not yet in the table. Rows that share a key must be identical.

    Only the key column of the stored rows is read. An interrupted run may leave rows missing; a rerun appends them.
    """
    spark = rows.sparkSession
    table_path = namespace.location(table)
    with Scratch(spark, "append") as scratch:
        columns = namespace.stored(table).schema().names
        incoming = scratch.save(
            rows.select(*columns, dedup_key.alias("_identity")).distinct()
        )
        if incoming.isEmpty():
            return
        existing_keys = spark.read.schema(incoming.select("_identity").schema).parquet(
            table_path
        )
        new_rows = incoming.join(
            existing_keys.join(incoming, "_identity", "left_semi"),
            "_identity",
            "left_anti",
        )
        new_rows.select(*incoming.columns).write.mode("append").parquet(table_path)


def _layers(stored: StoredTable, key: Sequence[str]) -> tuple[DataFrame, DataFrame]:
    """Return the base rows (as last written or patched) and the changes merged since, with history and key columns."""
    schema = StructType.fromDDL(f"{stored.schema().toDDL()}, {_HISTORY_SCHEMA}")
    if stored.changes and not stored.is_patched():
        base, changes = map(
            stored.spark.read.schema(schema).parquet, (stored.base, stored.changes)
        )
    else:
        base = stored.rows(schema)
        changes = base.limit(0)
    return base.withColumn(CHANGED_KEY, struct(*key)), changes.withColumn(
        CHANGED_KEY, struct(*key)
    )


def _lookup_update_keys(
    keys: DataFrame, rows: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Return one row per update key, with its latest version in the stored `rows` (`_held`) and its `_next` action.

    Both are null for a key with no stored rows. `_contested` marks keys that have multiple updates or were merged
    before. Each key also has its stored row count. Other duplicate keys that pass the Bloom filter are included too,
    with an update count (`_offers`) of zero.
    """
    if is_broadcastable(keys):
        candidates = semi_join(rows, keys, CHANGED_KEY)
    else:
        candidates, _ = _split_join_candidates(rows, keys)
    stored_versions = candidates.select(
        *key,
        "_version",
        "_action",
        expr("if(_action = 'inserted', _action, 'updated') _next"),
    )
    key_stats = (
        union_all([stored_versions, keys.select(f"{CHANGED_KEY}.*")])
        .groupBy(*key)
        .agg(
            F.max("_version").alias("_held"),
            F.min("_next").alias("_next"),
            expr("count_if(_next IS NULL) AS _offers"),
            count("_action").alias("_merges"),
            count("_next").alias(ROW_WEIGHT),
        )
    )
    has_conflict = expr("_offers + _merges > 1 AS _contested")
    relevant_stats = key_stats.filter(f"_offers > 0 OR {ROW_WEIGHT} > 1")
    return relevant_stats.select(
        struct(*key).alias(CHANGED_KEY),
        "_held",
        "_next",
        has_conflict,
        "_offers",
        ROW_WEIGHT,
    )


def _resolve_latest_changes(
    candidates: DataFrame, update_key_stats: DataFrame
) -> DataFrame:
    """Return the latest prior change or update per key with its action, skipping updates no newer than the stored row."""
    stored_versions = update_key_stats.select(CHANGED_KEY, "_held", "_next")
    # Only prior changes have an action, so they take precedence over an update with the same version.
    latest = newest_per_key(candidates, CHANGED_KEY, ["_version", "_action"]).join(
        stored_versions, CHANGED_KEY, "left"
    )
    resolved = latest.filter("_action IS NOT NULL OR _held IS NULL OR _version > _held")
    return resolved.withColumn(
        "_action", expr("coalesce(_action, _next, 'inserted')")
    ).drop("_held", "_next")


def _resolve_latest_changes_with_bloom(
    candidates: DataFrame, update_key_stats: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return the rows of `_resolve_latest_changes` in two parts: conflict-free rows that skip the shuffle, and the rest.

    A key with conflicting versions is added to both Bloom filters, and any other update key to exactly one. A miss in
    either filter therefore determines a row's action, and only rows that pass both need to be shuffled and compared.
    """
    existing_filter = BloomFilter.of(
        update_key_stats.filter("_contested OR _next IS NOT NULL"), col(CHANGED_KEY)
    )
    new_filter = BloomFilter.of(
        update_key_stats.filter("_contested OR _next IS NULL"), col(CHANGED_KEY)
    )
    flagged = new_filter.flag(
        existing_filter.flag(candidates, "_maybe_held"), "_maybe_new"
    )
    action = expr("coalesce(_action, if(_maybe_held, 'updated', 'inserted'))")
    conflict_free = flagged.filter("NOT (_maybe_held AND _maybe_new)").withColumn(
        "_action", action
    )
    ambiguous_rows, ambiguous_keys = (
        new_filter.split(existing_filter.split(df)[0])[0]
        for df in (candidates, update_key_stats)
    )
    return conflict_free.drop("_maybe_held", "_maybe_new"), _resolve_latest_changes(
        ambiguous_rows, ambiguous_keys
    )


def _split_join_candidates(
    rows: DataFrame, keys: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split rows into candidates for a join with `keys` and definite non-matches that can skip the shuffle."""
    return (
        (rows, rows.limit(0))
        if is_broadcastable(keys)
        else BloomFilter.of(keys, col(CHANGED_KEY)).split(rows)
    )


def _apply_changes(
    base: DataFrame,
    changes: DataFrame,
    keys: DataFrame,
    *,
    count_in: DataFrame | None = None,
) -> DataFrame:
    candidates, unmatched = _split_join_candidates(base, keys)
    unchanged = unmatched.unionByName(
        spread_join(candidates, keys, CHANGED_KEY, "left_anti", count_in=count_in)
    )
    return unchanged.unionByName(changes).drop(CHANGED_KEY)
