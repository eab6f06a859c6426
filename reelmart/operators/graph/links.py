"""Pre-partitioned directed edges for repeated traversal in iterative jobs."""

from pyspark.sql import DataFrame

from reelmart.operators.joins import HotKeys
from reelmart.sources.scratch import Scratch


class PartitionedEdges:
    """Materialized edges from a source `node` to a destination `other`, with any additional columns.

    The edges are salted, partitioned and sorted once, so each iteration shuffles only its input rows. If the exact
    key count finds no hot keys, salting is skipped, and input that was just grouped by node needs no shuffle either.
    """

    def __init__(self, edges: DataFrame, scratch: Scratch) -> None:
        hot_keys = scratch.save(HotKeys.of(edges, "node").table)
        self._hubs, self._keys = None, ["node"]
        if not hot_keys.isEmpty():
            self._hubs = HotKeys("node", hot_keys)
            self._keys.append(self._hubs.piece)
            edges = self._hubs.deal(edges)
        self._links = scratch.cache(
            edges.repartition(*self._keys).sortWithinPartitions(*self._keys)
        )

    def follow(self, df: DataFrame) -> DataFrame:
        """Join each row to the outgoing edges of its `node`, adding edge columns and setting `node` to the destination."""
        joined = self._links.join(
            self._hubs.repeat(df) if self._hubs else df, self._keys
        )
        return joined.drop(*self._keys).withColumnRenamed("other", "node")
