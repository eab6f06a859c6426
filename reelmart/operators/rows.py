"""Union, sort, limit and row-numbering operators."""

from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    count,
    expr,
    lit,
    monotonically_increasing_id,
    spark_partition_id,
)

from reelmart.sources.scratch import checkpoint


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union one or more DataFrames by column name, filling missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def union_with_label(dfs: Mapping[str, DataFrame], label_col: str) -> DataFrame:
    """Union named DataFrames, prepending a column `label_col` with the name of each row's source."""
    return union_all(
        df.select(lit(name).alias(label_col), "*") for name, df in dfs.items()
    )


def sort_rows(df: DataFrame, *sort_keys: str) -> DataFrame:
    """Sort ascending with nulls first.

    A plain sort sends all rows with the same sort key to one task. Breaking ties by source partition ID avoids that
    skew by letting tied rows, even exact duplicates, be split across tasks.
    """
    return (
        df.withColumn("_origin", spark_partition_id())
        .orderBy(*sort_keys, "_origin")
        .drop("_origin")
    )


def preview(df: DataFrame, limit: int | None) -> DataFrame:
    """Return the first `limit` rows (arbitrary rows if `df` is unsorted), or all rows if `limit` is None."""
    return df if limit is None else df.limit(limit)


def add_row_numbers(df: DataFrame, output_col: str) -> DataFrame:
    """Add row numbers from 1 to N in the current row order, without shuffling to a single partition.

    Each row's position in its partition is checkpointed, so the numbers are stable across task retries. Cumulative
    partition sizes then determine each partition's offset.
    """
    indexed_df = checkpoint(
        df.withColumns(
            {
                "_partition": spark_partition_id(),
                "_place": monotonically_increasing_id(),
            }
        )
    )
    # Only one small row per partition is collected to the driver.
    partition_stats = (
        indexed_df.groupBy("_partition").agg(count("*"), F.max("_place")).collect()
    )
    offsets, total_rows = {0: 0}, 0
    for partition_id, row_count, max_row_id in sorted(partition_stats):
        total_rows += row_count
        offsets[partition_id] = total_rows - max_row_id
    offsets_sql = ", ".join(
        f"{offsets.get(partition_id, 0)}L" for partition_id in range(max(offsets) + 1)
    )
    return indexed_df.select(
        *df.columns,
        expr(f"_place + array({offsets_sql})[_partition]").alias(output_col),
    )
