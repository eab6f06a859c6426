"""PageRank on an undirected graph, with a guaranteed relative error bound."""

from collections.abc import Iterator

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, monotonically_increasing_id

from reelmart.operators.graph.neighbours import Neighbours
from reelmart.operators.joins import spread_join
from reelmart.sources.scratch import Scratch, materialize

# Most of the error comes from graph eigenvalues below this bound. It affects only convergence speed, not correctness.
_TYPICAL_EIGENVALUE_BOUND = 0.8


def page_rank(
    memberships: DataFrame, *, damping: float = 0.85, tolerance: float = 0.01
) -> DataFrame:
    """Compute the `degree` (distinct neighbour count) and PageRank `score` of each `member` that has a neighbour.

    A score is `1 - damping` plus `damping` times the sum of the neighbours' scores, each divided by that neighbour's
    degree. The relative error of every score is at most `tolerance`.
    """
    if not (0 <= damping < 1 and 1e-9 <= tolerance < 1):
        raise ValueError("damping must be in [0, 1) and tolerance in [1e-9, 1)")
    with Scratch(memberships.sparkSession, "page-rank") as scratch:
        # Assign numeric node ids so that iterations do not shuffle the original member ids.
        indexed = (
            memberships.select("member")
            .distinct()
            .withColumn("node", monotonically_increasing_id())
        )
        members = scratch.save(indexed)
        node_groups = (
            spread_join(memberships, members, "member")
            .select("group", "node")
            .distinct()
        )
        neighbours = Neighbours(scratch.save(node_groups), scratch)

        degrees = (
            neighbours.send(members.selectExpr("node", "1L AS amount"))
            .groupBy("node")
            .sum("amount")
        )
        connected_nodes = degrees.toDF("node", "degree").filter("degree > 0")
        state = scratch.save(
            connected_nodes.selectExpr("*", "1d AS guess", "1d AS previous")
        )
        for weight in _chebyshev_weights(_TYPICAL_EIGENVALUE_BOUND * damping):
            state = scratch.save(_update_scores(state, neighbours, damping, weight))
            if state.agg(_has_converged(damping, tolerance)).first()[0]:
                break

        return materialize(
            members.join(state, "node").select("member", "degree", "score")
        )


def _chebyshev_weights(radius: float) -> Iterator[float]:
    """Yield the weights of Chebyshev's semi-iterative method (Golub and Varga, 1961) for eigenvalues within `radius`.

    An undirected graph has real eigenvalues. Error components for those beyond `radius` also shrink, and still faster
    than with plain power iteration.
    """
    yield 1.0
    weight = 2.0
    while True:
        weight = 1 / (1 - radius**2 * weight / 4)
        yield weight


def _update_scores(
    state: DataFrame, neighbours: Neighbours, damping: float, weight: float
) -> DataFrame:
    """Run one iteration: compute `score` from the current `guess`, then extrapolate the next guess using `weight`."""
    contributions = neighbours.send(
        state.selectExpr("node", "guess / degree AS amount")
    )
    scores = (
        contributions.unionByName(state.drop("score"), allowMissingColumns=True)
        .groupBy("node")
        .agg(
            (1 - damping + damping * F.sum("amount")).alias("score"),
            *(F.max(name).alias(name) for name in ("degree", "guess", "previous")),
        )
    )
    return scores.selectExpr(
        "node",
        "degree",
        "score",
        f"previous + {weight}d * (score - previous) AS guess",
        "guess AS previous",
    )


def _has_converged(damping: float, tolerance: float) -> Column:
    """Return an aggregate that checks whether the latest residuals guarantee every score is within `tolerance`.

    If each residual is at most `(1 - damping) * (a + b * degree)`, each error is at most `a * score + b * degree`.
    Each term gets half of the tolerance. The second keeps hubs, whose scores are large, from delaying convergence.
    """
    half_tol = tolerance / 2
    per_degree = F.max(
        (F.abs(col("score") - col("previous")) / (1 - damping) - half_tol)
        / col("degree")
    )
    return coalesce(
        per_degree <= half_tol * F.min(col("previous") / col("degree")), lit(True)
    )
