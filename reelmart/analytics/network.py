"""Graph analytics on people credited on the same films. IDs need not exist in the film or people tables."""

from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, desc

from reelmart.modeling.films import performer_credits
from reelmart.operators.graph.centrality import page_rank
from reelmart.operators.graph.components import connected_components
from reelmart.operators.graph.distances import distances_from


def collaboration_components(credits: DataFrame) -> DataFrame:
    """Find each credited person's connected component in the graph of people linked by shared films."""
    return connected_components(_get_title_memberships(credits)).withColumnRenamed(
        "member", "name_id"
    )


def collaboration_distance(
    credits: DataFrame, *, origin: str | None = None
) -> DataFrame:
    """Return each credited person's degrees of separation from `origin` (default: the director with most titles)."""
    memberships = _get_title_memberships(credits)
    if origin is None:
        title_counts = (
            _get_title_memberships(credits.filter("category = 'director'"))
            .distinct()
            .groupBy("member")
            .count()
        )
        origins = title_counts.orderBy(desc("count"), "member").limit(1)
    else:
        origins = memberships.filter(col("member") == origin)
    return distances_from(memberships, origins).withColumnRenamed("member", "name_id")


def actor_popularity_rank(credits: DataFrame, **options: Any) -> DataFrame:
    """Compute each performer's `costars` count and PageRank `score`. `options` are passed to `page_rank`."""
    ranks = page_rank(_get_title_memberships(performer_credits(credits)), **options)
    return ranks.withColumnsRenamed({"member": "name_id", "degree": "costars"})


def _get_title_memberships(credits: DataFrame) -> DataFrame:
    valid_credits = credits.filter("title_id IS NOT NULL AND name_id IS NOT NULL")
    return valid_credits.selectExpr("name_id AS member", "title_id AS group")
