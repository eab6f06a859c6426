"""Streaming upserts of the latest ratings for each title. Rating files may arrive out of order."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import struct

from reelmart import schemas
from reelmart.sources.deliveries import LAYOUTS, rejected_lines, valid_rows
from reelmart.sources.warehouse import Warehouse
from reelmart.streaming.arrivals import Feed, consume
from reelmart.workflows.increments import append_unseen, merge_into, rows_with_history

TABLE = "ratings_live"

_KEY = ["title_id"]


def keep_latest_ratings(
    feeds: Sequence[Feed], warehouse: Warehouse, *, every: str | None = None
) -> DataFrame:
    """Upsert incoming rating lines into a table with one row per title, and return its rows with their export time.

    Invalid lines are appended to the quarantine table of the same name.
    """
    for layer, schema in (
        (warehouse.modeled, schemas.RATINGS),
        (warehouse.quarantine, schemas.REJECTED_LINES),
    ):
        if not layer.has(TABLE):
            layer.create_empty(TABLE, schema)

    def upsert_batch(batch_df: DataFrame, _: str) -> None:
        rejected_df = rejected_lines(batch_df, LAYOUTS["ratings"], check_headers=True)
        append_unseen(
            warehouse.quarantine, TABLE, rejected_df, struct("file_name", "line_id")
        )
        merge_into(
            warehouse.modeled,
            TABLE,
            valid_rows(batch_df, LAYOUTS["ratings"], keep=["version"]),
            _KEY,
        )

    consume(feeds, warehouse, TABLE, upsert_batch, every)
    latest_df = rows_with_history(warehouse.modeled, TABLE, _KEY)
    return latest_df.select(*schemas.RATINGS.names, "_version.exported_at")
