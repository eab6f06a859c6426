"""Join films to ratings, pre-aggregating by title to avoid a many-to-many join."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count

from reelmart.functions import weighted
from reelmart.operators.joins import spread_join


def aggregate_ratings_by_title(ratings: DataFrame, *columns: str) -> DataFrame:
    """Return one row per rated title with its `ratings` count and `weighted` sample stats for each of `columns`."""
    sample_stats = [
        weighted.aggregate_sample_stats(col(column)).alias(column) for column in columns
    ]
    return ratings.groupBy("title_id").agg(count("*").alias("ratings"), *sample_stats)


def with_rating_stats(
    films: DataFrame, ratings: DataFrame, *columns: str, keep_unrated: bool = False
) -> DataFrame:
    """Join films to the per-title statistics from `aggregate_ratings_by_title`."""
    return spread_join(
        films,
        aggregate_ratings_by_title(ratings, *columns),
        "title_id",
        "left" if keep_unrated else "inner",
    )
