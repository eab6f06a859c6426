"""Column distribution statistics, computed without collecting all of a group's values in memory."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    col,
    count,
    explode,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    kll_sketch_agg_bigint,
    kll_sketch_get_quantile_bigint,
    lit,
    when,
)

# 2^15 HyperLogLog registers give a standard error of about 0.6%.
_DISTINCT_SKETCH_BITS = 15
# KLL sketch size (items per level), chosen to keep the rank error within about 0.1%.
_QUANTILE_SKETCH_SIZE = 4096


def exact_median(
    histogram: DataFrame, key_col: str, value_col: str, count_col: str
) -> DataFrame:
    """Add the exact `median` per key to a histogram with one row per key and distinct value.

    With an even number of values, the median is the mean of the middle two.
    """
    window = Window.partitionBy(key_col)
    midpoint = F.sum(count_col).over(window) / 2
    cumulative_count = F.sum(count_col).over(window.orderBy(value_col))
    spans_midpoint = (cumulative_count - col(count_col) <= midpoint) & (
        midpoint <= cumulative_count
    )
    marked_df = histogram.withColumn("median", when(spans_midpoint, col(value_col)))
    return marked_df.withColumn("median", avg("median").over(window))


def estimate_distinct(df: DataFrame, *columns: str) -> DataFrame:
    """Return `column_name`, exact `row_count` and HyperLogLog `approx_distinct` for each string or integer column."""
    estimates = [
        hll_sketch_estimate(hll_sketch_agg(name, _DISTINCT_SKETCH_BITS)).alias(name)
        for name in columns
    ]
    totals_df = df.agg(count("*").alias("row_count"), *estimates)
    unpivoted_df = totals_df.unpivot(
        "row_count", list(columns), "column_name", "approx_distinct"
    )
    return unpivoted_df.select("column_name", "row_count", "approx_distinct")


def estimate_quantiles(
    df: DataFrame, key_col: str, value_col: str, quantiles: Mapping[str, float]
) -> DataFrame:
    """Return a bigint column's exact non-null `count` and approximate quantiles per key, one column per quantile.

    The KLL sketch stores full 64-bit integers, so every estimate is a value present in the data.
    """
    sketches = (
        df.filter(col(value_col).isNotNull())
        .groupBy(key_col)
        .agg(
            count("*").alias("count"),
            kll_sketch_agg_bigint(value_col, _QUANTILE_SKETCH_SIZE).alias("sketch"),
        )
    )
    estimates = [
        kll_sketch_get_quantile_bigint("sketch", lit(q)).alias(name)
        for name, q in quantiles.items()
    ]
    return sketches.select(key_col, "count", *estimates)


def frequent_values(df: DataFrame, column: str, one_in: int) -> DataFrame:
    """Return the values found in at least `1 / one_in` of the non-null rows, with their `count` and the `total`.

    The first pass uses a frequent-items sketch to find at most `2 * one_in` candidates, with no false negatives. The
    second pass counts only those, so the result is exact without shuffling the long tail of other values.
    """
    if not 1 <= one_in <= 5000:
        raise ValueError("one_in must be between 1 and 5000")
    values = df.select(col(column).alias("value")).dropna()
    sketch = values.freqItems(["value"], support=0.5 / one_in)
    candidates = sketch.select(explode("value_freqItems").alias("candidate"))
    # Non-candidates fall into the null group, so they still count toward the total.
    counts = (
        values.join(broadcast(candidates), expr("value = candidate"), "left")
        .groupBy("candidate")
        .count()
    )
    return (
        counts.withColumn("total", counts.agg(F.sum("count")).scalar())
        .filter(col("candidate").isNotNull() & (col("count") * one_in >= col("total")))
        .withColumnRenamed("candidate", column)
    )
