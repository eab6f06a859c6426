"""Sum values over each node's distinct neighbours, regardless of the number or size of the groups they share.

Each node receives the total of each of its groups, which avoids generating pairs. This counts the node itself once per
group and each neighbour once per shared group, so the overcount is subtracted. Only pairs that share multiple groups
are stored.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from reelmart.operators.graph.links import PartitionedEdges
from reelmart.operators.joins import flag_matching, spread_join
from reelmart.sources.scratch import Scratch


class Neighbours:
    """Message passing between neighbours, defined by materialized, distinct (`node`, `group`) memberships."""

    def __init__(self, memberships: DataFrame, scratch: Scratch) -> None:
        self._to_groups = PartitionedEdges(
            memberships.selectExpr("node", "group AS other"), scratch
        )
        self._to_members = PartitionedEdges(
            memberships.selectExpr("group AS node", "node AS other"), scratch
        )
        self._surpluses = PartitionedEdges(
            scratch.save(_surpluses(memberships, scratch)), scratch
        )

    def send(self, amounts: DataFrame) -> DataFrame:
        """Send each `node`'s `amount` to all its neighbours. Sum the result by node to get the total each receives."""
        totals = (
            self._to_groups.follow(amounts)
            .groupBy("node")
            .agg(F.sum("amount").alias("amount"))
        )
        corrections = self._surpluses.follow(amounts).selectExpr(
            "node", "-surplus * amount AS amount"
        )
        return self._to_members.follow(totals).unionByName(corrections)


def _surpluses(memberships: DataFrame, scratch: Scratch) -> DataFrame:
    """Compute how many times the group totals overcount a `node`'s amount for an `other` node, or for itself.

    A node's `home` is its largest group. Of the groups two nodes share, only the largest can be home to either. Pairs
    are therefore generated only from non-home memberships, so a huge group that is home to all its members yields none.
    """
    with_sizes = spread_join(memberships, memberships.groupBy("group").count(), "group")
    ranked = scratch.save(with_sizes.selectExpr("node", "struct(count, group) AS rank"))
    nodes = scratch.save(
        ranked.groupBy("node").agg(
            F.max("rank").alias("home"), count("*").alias("surplus")
        )
    )
    with_home = spread_join(ranked, nodes.drop("surplus"), "node")
    non_home = scratch.save(
        with_home.filter("rank != home").selectExpr(
            "rank.group", "struct(home, node) AS guest"
        )
    )

    pairs = spread_join(non_home, non_home.toDF("group", "fellow"), "group").filter(
        "guest < fellow"
    )
    lookup_keys = pairs.selectExpr(
        "guest.node", "struct(guest.home.group, fellow.node) AS visit"
    )
    pair_counts = scratch.save(lookup_keys.groupBy("node", "visit").count())
    # Only the smaller of the two home groups can contain both nodes, so one membership lookup is enough.
    flagged = flag_matching(
        pair_counts,
        memberships.selectExpr("struct(group, node) AS visit"),
        "visit",
        "at_home",
    )
    overcounts = flagged.selectExpr(
        "node", "visit.node AS other", "count + int(at_home) - 1 AS surplus"
    )
    symmetric = overcounts.filter("surplus > 0").selectExpr(
        "inline(array(struct(node, other), struct(other AS node, node AS other)))",
        "surplus",
    )
    return symmetric.unionByName(nodes.selectExpr("node", "node AS other", "surplus"))
