"""Deduplication to the latest record per key."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import max_by, struct


def newest_per_key(rows: DataFrame, key: str, version: Sequence[str]) -> DataFrame:
    """Return the latest record for each key, ordered by the `version` columns with nulls treated as oldest.

    This uses an aggregation rather than a window, so each task shuffles only one row per key however many it reads.
    The result stays partitioned by the key, so a subsequent join on it needs no extra shuffle.
    """
    payload = struct(*(f"`{name}`" for name in rows.columns if name != key))
    latest = max_by(payload, struct(*version)).alias("newest")
    return (
        rows.groupBy(key)
        .agg(latest)
        .select(key, "newest.*")
        .select(*(f"`{name}`" for name in rows.columns))
    )
