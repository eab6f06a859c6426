"""Plans that run a streaming job until it has caught up, or indefinitely if `every` sets a trigger interval.

Inputs are read in place, and a later run on the same warehouse processes only new files. `bytes_per_batch` sets how
much a micro-batch reads from a directory. A single-file input cannot grow, so its job always terminates.
"""

from typing import Any

from pyspark.sql import DataFrame, SparkSession

from reelmart import schemas
from reelmart.modeling.lineage import Tables
from reelmart.sources.deliveries import FILM_DELIVERIES, locate_delivery
from reelmart.sources.warehouse import Warehouse
from reelmart.streaming.arrivals import delivery_feeds, parquet_feeds
from reelmart.streaming.credit_checks import keep_credit_checks
from reelmart.streaming.films import stream_clean_films
from reelmart.streaming.ratings import keep_latest_ratings


def stream_clean_movies(
    spark: SparkSession,
    data_dir: str,
    *,
    warehouse: Warehouse | None = None,
    every: str | None = None,
    **options: Any,
) -> DataFrame:
    """Deduplicate and clean incoming films from `movies.parquet` and append them to `movies_geo_live`."""
    movies = parquet_feeds(
        spark, f"{data_dir}/movies.parquet", schemas.MOVIES, **options
    )
    return stream_clean_films(
        movies, warehouse or Warehouse.temporary(spark), every=every
    )


def stream_latest_ratings(
    spark: SparkSession,
    data_dir: str,
    *,
    warehouse: Warehouse | None = None,
    every: str | None = None,
    **options: Any,
) -> DataFrame:
    """Upsert the latest ratings for each title into `ratings_live`, handling late-arriving files."""
    lines = delivery_feeds(
        spark, locate_delivery(spark, data_dir, FILM_DELIVERIES["ratings"]), **options
    )
    return keep_latest_ratings(
        lines, warehouse or Warehouse.temporary(spark), every=every
    )


def stream_credit_checks(
    spark: SparkSession,
    data_dir: str,
    *,
    warehouse: Warehouse | None = None,
    every: str | None = None,
    **options: Any,
) -> DataFrame:
    """Maintain running counts, per category, of incoming credits that reference an unknown film or person."""
    tables = Tables(spark, data_dir)
    warehouse = warehouse or Warehouse.temporary(spark)
    credits = parquet_feeds(
        spark,
        f"{data_dir}/title_principals.parquet",
        schemas.TITLE_PRINCIPALS,
        **options,
    )
    return keep_credit_checks(
        credits,
        tables.staged("movies"),
        tables.staged("people"),
        warehouse,
        every=every,
    )
