"""Weighted aggregates over rows that each represent multiple observations. Rows with a null weight are skipped.

These let a job pre-aggregate one side of a many-to-many join and still compute statistics over all pairs without
materializing them. A *stats struct* summarizes the observations that a row represents with the fields `count`,
`mean`, `variance`, `least` and `greatest`. It is null if there are no observations.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import covar_pop, lit, sqrt, struct, try_divide, when


def aggregate_sample_stats(value: Column) -> Column:
    """Aggregate a group's non-null values into a stats struct."""
    return _build_stats_struct(
        F.count(value), F.avg(value), F.var_pop(value), F.min(value), F.max(value)
    )


def single_value_stats(value: Column) -> Column:
    """Build a stats struct for a single observation."""
    return _build_stats_struct(lit(1).cast("bigint"), value, lit(0), value, value)


def mean(value: Column, weight: Column) -> Column:
    """Return the weighted mean of the non-null values, or null if there are none."""
    return try_divide(
        F.sum(value * weight.cast("double")), F.sum(when(value.isNotNull(), weight))
    )


def pooled_mean(stats: Column) -> Column:
    """Return the mean of all observations summarized by a group's stats structs."""
    return mean(stats["mean"], stats["count"])


def covariance(x: Column, y: Column, weight: Column) -> Column:
    """Return the weighted population covariance of two stats struct columns.

    Each row represents the Cartesian product of the observations in `x` and `y`.

    Spark's unweighted `covar_pop` centers its input incrementally. Building on it avoids the precision loss that raw
    sums of products suffer on large values such as GDP.
    """
    x_mean, y_mean = x["mean"], y["mean"]
    scaled_covariance = covar_pop(x_mean * weight, y_mean) - mean(
        x_mean, weight
    ) * covar_pop(weight, y_mean)
    return try_divide(scaled_covariance, F.avg(weight))


def variance(stats: Column, weight: Column) -> Column:
    """Return the population variance as the sum of the between-row and within-row variances."""
    return covariance(stats, stats, weight) + mean(stats["variance"], weight)


def has_variation(stats: Column, weight: Column) -> Column:
    """Check whether there are at least two distinct values. Unlike testing the variance, this is exact."""
    valid_stats = when(weight.isNotNull(), stats)
    return F.min(valid_stats["least"]) < F.max(valid_stats["greatest"])


def correlation(x: Column, y: Column, weight: Column) -> Column:
    """Return the Pearson correlation of two stats struct columns, or null if either has no variation."""
    stddev_product = sqrt(variance(x, weight)) * sqrt(variance(y, weight))
    return when(
        has_variation(x, weight) & has_variation(y, weight),
        try_divide(covariance(x, y, weight), stddev_product),
    )


def _build_stats_struct(
    count: Column, avg: Column, var_pop: Column, min_value: Column, max_value: Column
) -> Column:
    stats = {
        "mean": avg,
        "variance": var_pop,
        "least": min_value,
        "greatest": max_value,
    }
    fields = [stat.cast("double").alias(name) for name, stat in stats.items()]
    return when(avg.isNotNull(), struct(count.alias("count"), *fields))
