"""Exact primary key and referential integrity checks.

Any number of checks share the same two shuffles. Keys are pre-aggregated before the shuffle and tables are unioned
instead of joined, so duplicate keys on either side add no extra cost.
"""

from collections import defaultdict
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, inline, lit, struct, zeroifnull

from reelmart.operators.rows import union_all


class Key(NamedTuple):
    """A key column to check, with the table name to show in reports.

    For pre-aggregated data, `weight` names the column holding the number of source rows each row represents. `where`
    is a SQL condition that selects the table's rows. Keys on the same DataFrame share a single scan.
    """

    table: str
    rows: DataFrame
    column: str
    weight: str = "1"
    where: str = "true"


def profile_keys(keys: Sequence[Key]) -> DataFrame:
    """Return `table_name`, `column_name`, `row_count` and the count of non-null `distinct_values` per key, in order."""
    value_counts = (
        _union_key_values(keys)
        .groupBy("key", "value")
        .agg(F.sum("weight").alias("count"))
    )
    # Add a placeholder row per key so that empty tables still appear in the report.
    placeholders = value_counts.sparkSession.range(0, len(keys), numPartitions=1).toDF(
        "key"
    )
    report_columns = (
        lit([key.table for key in keys])[col("key")].alias("table_name"),
        lit([key.column for key in keys])[col("key")].alias("column_name"),
        zeroifnull(F.sum("count")).alias("row_count"),
        count("value").alias("distinct_values"),
    )
    profiles = (
        union_all([value_counts, placeholders]).groupBy("key").agg(*report_columns)
    )
    return profiles.orderBy("key").drop("key")


def check_primary_keys(keys: Sequence[Key]) -> DataFrame:
    """Check that each key is unique and non-null.

    Returns one row per key with `table_name`, `key_column`, `row_count`, `distinct_keys` and `passed`.
    """
    counts = profile_keys(keys).withColumnsRenamed(
        {"column_name": "key_column", "distinct_values": "distinct_keys"}
    )
    return counts.withColumn("passed", col("row_count") == col("distinct_keys"))


def check_referential_integrity(relationships: Sequence[tuple[Key, Key]]) -> DataFrame:
    """Return `child`, `parent`, `child_rows`, `null_keys`, `dangling` and `passed` per (child, parent) key pair.

    `dangling` counts child rows whose non-null key has no match in the parent. A key used in several relationships
    (same table and column) is read only once.
    """
    keys = {(key.table, key.column): key for pair in relationships for key in pair}
    key_indexes = {name: index for index, name in enumerate(keys)}
    occurrences = [
        F.expr(f"sum(if(key = {index}, weight, 0)) AS in_{index}")
        for index in key_indexes.values()
    ]
    value_counts = (
        _union_key_values(list(keys.values())).groupBy("value").agg(*occurrences)
    )

    def build_report(child: Key, parent: Key) -> Column:
        n_child, n_parent = (
            f"in_{key_indexes[key.table, key.column]}" for key in (child, parent)
        )
        conds = {
            "child_rows": "true",
            "null_keys": "value IS NULL",
            "dangling": f"value IS NOT NULL AND {n_parent} = 0",
        }
        counts = [
            F.expr(f"zeroifnull(sum(if({cond}, {n_child}, 0))) AS {name}")
            for name, cond in conds.items()
        ]
        return struct(
            lit(child.table).alias("child"), lit(parent.table).alias("parent"), *counts
        )

    reports = value_counts.agg(
        array(*(build_report(*pair) for pair in relationships)).alias("reports")
    )
    return reports.select(inline("reports")).withColumn(
        "passed", F.expr("null_keys + dangling = 0")
    )


def _union_key_values(keys: Sequence[Key]) -> DataFrame:
    """Union all key columns into rows of `key` (the index in `keys`), `value` (cast to string) and `weight`."""
    exprs_by_df = defaultdict(list)
    for index, key in enumerate(keys):
        expr = f"struct({index}L AS key, CAST(`{key.column}` AS string) AS value, bigint({key.weight}) AS weight)"
        exprs_by_df[key.rows].append(f"if({key.where}, {expr}, NULL)")
    combined = union_all(
        df.selectExpr(f"inline(array({', '.join(exprs)}))")
        for df, exprs in exprs_by_df.items()
    )
    return combined.filter("key IS NOT NULL")
