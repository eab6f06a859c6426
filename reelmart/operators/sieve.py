"""Bloom filter pre-filtering, to avoid shuffling rows that cannot match.

A key set that is too large to broadcast is hashed into a fixed-size bit array, which is broadcast instead. A row with
any of its bits unset is definitely not in the set and skips the shuffle. The remaining rows still go through the
exact join or aggregation, so false positives only cost performance and never change the result.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import Self

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, expr, struct, xxhash64

from reelmart.operators.sizes import is_broadcastable

# Caps the broadcast bit array at 8 MB. With five million keys, the false positive rate is 1-2%.
_BLOCKS = 65_536
_WORDS_PER_BLOCK = 16

# Disjoint bit ranges of a key's hash select a block, a word in that block, and three bits in that word.
_BLOCK = f"pmod(shiftright(_hash, 32), {_BLOCKS})"
_WORD = f"int(pmod(shiftright(_hash, 18), {_WORDS_PER_BLOCK}))"
_BITS = " | ".join(
    f"shiftleft(1L, int(shiftright(_hash, {offset}) & 63))" for offset in (0, 6, 12)
)


@dataclass(frozen=True)
class BloomFilter:
    """A Bloom filter over values of `key`, which must have the same type in every DataFrame it is used with."""

    key: Column
    table: DataFrame

    @classmethod
    def of(cls, df: DataFrame, key: Column) -> Self:
        """Build a filter from all keys in `df`."""
        return cls(key, _build_filter_blocks(df.select(xxhash64(key).alias("_hash"))))

    @classmethod
    def of_repeated(cls, df: DataFrame, key: Column) -> Self:
        """Build a filter from the duplicate keys in `df`. Only hashes are shuffled to find them."""
        hash_counts = df.select(xxhash64(key).alias("_hash")).groupBy("_hash").count()
        return cls(key, _build_filter_blocks(hash_counts.filter("count > 1")))

    def split(self, df: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Split `df` into possible matches and definite non-matches. Rows with the same key stay together."""
        flagged_df = self.flag(df, "_passes")
        return flagged_df.filter("_passes").drop("_passes"), flagged_df.filter(
            "NOT _passes"
        ).drop("_passes")

    def flag(self, df: DataFrame, output_col: str) -> DataFrame:
        """Add a boolean column `output_col` indicating whether each row's key might be in the filter."""
        hashed_df = df.withColumn("_hash", xxhash64(self.key))
        joined_df = hashed_df.join(
            broadcast(self.table), expr(f"{_BLOCK} = _block"), "left"
        )
        might_contain = expr(f"(~coalesce(_words[{_WORD}], 0L) & ({_BITS})) = 0")
        return joined_df.withColumn(output_col, might_contain).drop(
            "_hash", "_block", "_words"
        )


def bloom_anti_join(
    left_df: DataFrame, right_df: DataFrame, join_keys: Sequence[str]
) -> DataFrame:
    """Left anti join `left_df` to `right_df` on `join_keys`, shuffling only the left rows that might match."""
    keys_df = right_df.select(*join_keys)
    if is_broadcastable(keys_df):
        return left_df.join(keys_df, list(join_keys), "left_anti").to(left_df.schema)
    candidates_df, unmatched_df = BloomFilter.of(keys_df, struct(*join_keys)).split(
        left_df
    )
    return unmatched_df.unionByName(
        candidates_df.join(keys_df, list(join_keys), "left_anti")
    )


def _build_filter_blocks(hashes_df: DataFrame) -> DataFrame:
    bitmasks_df = hashes_df.selectExpr(
        f"{_BLOCK} AS _block", f"{_WORD} AS word", f"{_BITS} AS bits"
    )
    words_sql = ", ".join(
        f"bit_or(if(word = {word}, bits, 0L))" for word in range(_WORDS_PER_BLOCK)
    )
    return bitmasks_df.groupBy("_block").agg(expr(f"array({words_sql}) AS _words"))
