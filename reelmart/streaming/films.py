"""Streaming deduplication and cleaning of films."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from reelmart import schemas
from reelmart.functions.keys import row_fingerprint
from reelmart.modeling.cleaning import clean_movies, split_countries
from reelmart.sources.warehouse import Warehouse
from reelmart.streaming.arrivals import Feed, consume
from reelmart.workflows.increments import append_unseen

TABLE = "movies_geo_live"


def stream_clean_films(
    movies: Sequence[Feed], warehouse: Warehouse, *, every: str | None = None
) -> DataFrame:
    """Append each new film to a table with the `movies_geo` schema, and return the table's rows.

    Duplicates can arrive arbitrarily late, so each stored row keeps a 32-byte fingerprint of its source row.
    """
    if not warehouse.modeled.has(TABLE):
        warehouse.modeled.create_empty(TABLE, schemas.MOVIES_GEO)

    def append_batch(batch_df: DataFrame, _: str) -> None:
        fingerprinted_df = batch_df.withColumn(
            "fingerprint", row_fingerprint(schemas.MOVIES)
        )
        cleaned_df = split_countries(
            clean_movies(fingerprinted_df, keep=["fingerprint"]), keep=["fingerprint"]
        )
        append_unseen(warehouse.modeled, TABLE, cleaned_df, cleaned_df.fingerprint)

    consume(movies, warehouse, TABLE, append_batch, every)
    return warehouse.modeled.read(TABLE)
