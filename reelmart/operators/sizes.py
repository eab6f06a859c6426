"""DataFrame size estimates from plan statistics, without running a job. PySpark has no public API for these."""

import math

from pyspark.sql import DataFrame

# Compressed Parquet expands 5-20x in memory, so a single task can still sort this much input in memory.
_STORED_BYTES_PER_PARTITION = 16 * 2**20


def is_broadcastable(rows: DataFrame) -> bool:
    """Return whether the estimated size of `rows` is within Spark's auto-broadcast join threshold."""
    threshold = (
        rows.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return (
        int(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())
        <= threshold
    )


def estimate_sort_partitions(*dfs: DataFrame) -> int:
    """Estimate the partitions needed to sort the source tables of `dfs` in memory, with at least one per core.

    A source of unknown size contributes the session's shuffle partition count.
    """
    spark, num_partitions = dfs[0].sparkSession, 0.0
    conf = spark._jsparkSession.sessionState().conf()
    for df in dfs:
        sources = df._jdf.queryExecution().optimizedPlan().collectLeaves()
        for index in range(sources.size()):
            size_bytes = int(sources.apply(index).stats().sizeInBytes())
            is_size_known = size_bytes < conf.defaultSizeInBytes()
            num_partitions += (
                size_bytes / _STORED_BYTES_PER_PARTITION
                if is_size_known
                else conf.numShufflePartitions()
            )
    return max(math.ceil(num_partitions), spark.sparkContext.defaultParallelism)
