"""Plans that analyze the collaboration graph of people credited on the same films."""

from typing import Any

from pyspark.sql import DataFrame, SparkSession

from reelmart.analytics import network
from reelmart.modeling.lineage import Tables


def collaboration_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group all credited people into connected components of the collaboration graph."""
    return network.collaboration_components(
        Tables(spark, data_dir).staged("title_principals")
    )


def collaboration_distance(
    spark: SparkSession, data_dir: str, **options: Any
) -> DataFrame:
    """Compute each credited person's degrees of separation from the most prolific director."""
    return network.collaboration_distance(
        Tables(spark, data_dir).staged("title_principals"), **options
    )


def actor_popularity_rank(
    spark: SparkSession, data_dir: str, **options: Any
) -> DataFrame:
    """Compute a centrality score for each actor and actress in the co-star graph."""
    return network.actor_popularity_rank(
        Tables(spark, data_dir).staged("title_principals"), **options
    )
