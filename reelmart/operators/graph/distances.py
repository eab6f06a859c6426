"""Breadth-first search over the bipartite member-group graph, which avoids generating member pairs."""

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelmart.operators.graph.links import PartitionedEdges
from reelmart.sources.scratch import Scratch, materialize


def distances_from(memberships: DataFrame, origins: DataFrame) -> DataFrame:
    """Return each `member` with its `distance` in hops from the nearest `member` of `origins`, or null if unreachable.

    The memberships are partitioned once, and each iteration writes only the new frontier. The graph is undirected, so
    any already visited neighbour must be in one of the last two levels, and no iteration reads the earlier ones.
    """
    with Scratch(memberships.sparkSession, "distances") as scratch:
        edges = scratch.save(memberships.select("member", "group").distinct())
        to_groups = PartitionedEdges(
            edges.selectExpr("member AS node", "group AS other"), scratch
        )
        to_members = PartitionedEdges(
            edges.selectExpr("group AS node", "member AS other"), scratch
        )

        frontier, previous_level = origins.selectExpr("member AS node").distinct(), None
        for distance in count():
            level = scratch.save(
                frontier.selectExpr("node", f"{distance}L AS distance"), "levels"
            ).select("node")
            if level.isEmpty():
                break
            neighbours = to_members.follow(to_groups.follow(level).distinct())
            frontier, previous_level = (
                _unvisited_nodes(neighbours, level.union(previous_level or level)),
                level,
            )

        distances = scratch.gather("levels").withColumnRenamed("node", "member")
        return materialize(
            edges.select("member").distinct().join(distances, "member", "left")
        )


def _unvisited_nodes(candidates: DataFrame, visited: DataFrame) -> DataFrame:
    """Return the distinct unvisited candidates. Unlike an anti-join, this pre-aggregates hubs before the shuffle."""
    combined = candidates.selectExpr("node", "false AS known").union(
        visited.selectExpr("node", "true AS known")
    )
    return (
        combined.groupBy("node").agg(F.max("known").alias("known")).filter("NOT known")
    )
