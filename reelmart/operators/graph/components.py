"""Connected components by local contraction (Łącki, Mirrokni and Włodarczyk, 2018).

Each iteration ranks the nodes in a new pseudo-random order. Every node picks the first-ranked node within two hops as
its leader, and nodes with the same leader are merged. The graph shrinks by a constant factor each time, so even a path
graph takes a logarithmic number of iterations, and the later ones process very little data.
"""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr

from reelmart.operators.joins import spread_join
from reelmart.sources.scratch import Scratch, materialize


def connected_components(memberships: DataFrame) -> DataFrame:
    """Return each `member` with its `component_id` (the component's smallest member) and `component_size`."""
    with Scratch(memberships.sparkSession, "components") as scratch:
        members = memberships.selectExpr("member AS node").distinct()
        with_leaders = members.join(
            label_components(_star_edges(memberships), scratch), "node", "left"
        )
        labels = scratch.save(
            with_leaders.selectExpr("node", "coalesce(leader, node) AS leader")
        )
        components = labels.groupBy("leader").agg(
            F.min("node").alias("component_id"), count("*").alias("component_size")
        )
        labelled = spread_join(labels, components, "leader")
        return materialize(
            labelled.selectExpr("node AS member", "component_id", "component_size")
        )


def label_components(edges: DataFrame, scratch: Scratch) -> DataFrame:
    """Label each `node` that has an edge to an `other` node with its component's representative, as `leader`."""
    edges = scratch.save(_undirected_edges(edges, "node", "other"))
    leader_mappings = []
    while not (leader_mappings and edges.isEmpty()):
        leader_mappings.append(
            scratch.save(_choose_leaders(edges, seed=len(leader_mappings)))
        )
        edges = scratch.save(_contract_edges(edges, leader_mappings[-1]))
    return reduce(_propagate_leaders, reversed(leader_mappings))


def _star_edges(memberships: DataFrame) -> DataFrame:
    """Connect each member to its group's smallest member, creating one edge per member instead of one per pair."""
    centres = memberships.groupBy("group").agg(F.min("member").alias("centre"))
    return spread_join(memberships, centres, "group").selectExpr(
        "member AS node", "centre AS other"
    )


def _choose_leaders(edges: DataFrame, seed: int) -> DataFrame:
    """Choose a `leader` for each `node`: the node within two hops that has the lowest hash for this `seed`."""
    min_leader = expr(f"min_by(leader, xxhash64({seed}, leader)) AS leader")
    symmetric = edges.selectExpr(
        "inline(array(struct(node, other), struct(other AS node, node AS other)))"
    )
    one_hop = (
        symmetric.selectExpr("node", "explode(array(node, other)) AS leader")
        .groupBy("node")
        .agg(min_leader)
    )
    two_hop = spread_join(symmetric, one_hop, "node").selectExpr(
        "other AS node", "leader"
    )
    return two_hop.groupBy("node").agg(min_leader)


def _contract_edges(edges: DataFrame, leaders: DataFrame) -> DataFrame:
    """Replace both endpoints of each edge with their leaders, dropping self-loops and duplicates."""
    half_relabelled = spread_join(edges, leaders, "node").selectExpr(
        "other AS node", "leader AS other"
    )
    relabelled = spread_join(
        half_relabelled, leaders, "node", count_in=edges.selectExpr("other AS node")
    )
    return _undirected_edges(relabelled, "leader", "other")


def _undirected_edges(edges: DataFrame, src: str, dst: str) -> DataFrame:
    endpoints = f"least({src}, {dst}) AS node", f"greatest({src}, {dst}) AS other"
    return edges.filter(f"{src} != {dst}").selectExpr(*endpoints).distinct()


def _propagate_leaders(later: DataFrame, earlier: DataFrame) -> DataFrame:
    """Compose two leader mappings so that nodes from the earlier iteration point to their final leaders."""
    lookup = later.selectExpr("node AS leader", "leader AS last")
    return spread_join(earlier, lookup, "leader", "left").selectExpr(
        "node", "coalesce(last, leader) AS leader"
    )
