"""Plans for full builds and incremental updates of the warehouse."""

from collections.abc import Sequence
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from reelmart.analytics.credited import film_profiles
from reelmart.analytics.views import INCOME_VS_BUDGET
from reelmart.modeling.lineage import Tables
from reelmart.sources.csv_files import ExportTimes
from reelmart.sources.deliveries import (
    FILM_DELIVERIES,
    INDICATOR_DELIVERY,
    locate_delivery,
    open_delivery,
)
from reelmart.sources.warehouse import Warehouse
from reelmart.workflows.builds import build_films, build_indicators
from reelmart.workflows.film_updates import (
    merge_film_delivery,
    refresh_films,
    initialize_film_warehouse,
)
from reelmart.workflows.indicator_releases import merge_releases
from reelmart.workflows.reporting import publish_views, store_view_sources, view_sizes


def build_film_warehouse(
    spark: SparkSession,
    data_dir: str,
    *,
    warehouse: Warehouse | None = None,
    **options: Any,
) -> DataFrame:
    """Load, model and clean the four film deliveries, and return row counts for the 17 tables written."""
    return build_films(
        warehouse or Warehouse.temporary(spark),
        **_film_deliveries(spark, data_dir),
        **options,
    )


def build_indicator_warehouse(
    spark: SparkSession,
    data_dir: str,
    *,
    warehouse: Warehouse | None = None,
    **options: Any,
) -> DataFrame:
    """Load the indicator files, build and validate countries and facts, and return row counts for the seven tables."""
    delivery_path = locate_delivery(spark, data_dir, INDICATOR_DELIVERY)
    return build_indicators(
        warehouse or Warehouse.temporary(spark), delivery_path, **options
    )


def build_reporting_layer(
    spark: SparkSession, data_dir: str, *, warehouse: Warehouse | None = None
) -> DataFrame:
    """Write any missing source tables, publish the six persistent reporting views, and return their row counts."""
    warehouse = warehouse or Warehouse.temporary(spark)
    store_view_sources(data_dir, warehouse)
    publish_views(warehouse)
    return view_sizes(warehouse)


def build_film_profiles(
    spark: SparkSession, data_dir: str, *, warehouse: Warehouse | None = None
) -> DataFrame:
    """Overwrite the reporting table `film_profiles`: one row per film with financials, rating, people and country."""
    tables = Tables(spark, data_dir)
    warehouse = warehouse or Warehouse.temporary(spark)
    staged_dfs = map(
        tables.staged, ["people", "title_principals", "gdp_long", "population_long"]
    )
    profiles = film_profiles(
        tables.modeled("movies"), tables.modeled("ratings"), *staged_dfs
    )
    return warehouse.reporting.write("film_profiles", profiles)


def upsert_movie_deliveries(
    spark: SparkSession,
    data_dir: str,
    *,
    warehouse: Warehouse | None = None,
    export_times: ExportTimes = None,
) -> DataFrame:
    """Upsert the delivered film files into the modeled `movies`, inserting new titles and updating changed ones."""
    warehouse = warehouse or Warehouse.temporary(spark)
    if not warehouse.modeled.has("movies"):
        Tables(spark, data_dir).store("movies", warehouse, replace=False)
    return merge_film_delivery(
        warehouse,
        open_delivery(spark, data_dir, FILM_DELIVERIES["movies"], export_times),
    )


def refresh_film_warehouse(
    spark: SparkSession,
    data_dir: str,
    *,
    warehouse: Warehouse | None = None,
    **options: Any,
) -> DataFrame:
    """Apply the four incremental film deliveries to the stored tables and views, and report each table's growth."""
    warehouse = warehouse or Warehouse.temporary(spark)
    initialize_film_warehouse(Tables(spark, data_dir), warehouse)
    publish_views(warehouse, [INCOME_VS_BUDGET])
    return refresh_films(warehouse, _film_deliveries(spark, data_dir), **options)


def merge_indicator_releases(
    spark: SparkSession,
    data_dir: str,
    *,
    warehouse: Warehouse | None = None,
    files: Sequence[str] = (),
    export_times: ExportTimes = None,
) -> DataFrame:
    """Merge `files` (by default, the indicator delivery), keeping the latest value per indicator, country and year."""
    paths = files or [locate_delivery(spark, data_dir, INDICATOR_DELIVERY)]
    return merge_releases(warehouse or Warehouse.temporary(spark), paths, export_times)


def _film_deliveries(spark: SparkSession, data_dir: str) -> dict[str, str]:
    return {
        table: locate_delivery(spark, data_dir, name)
        for table, name in FILM_DELIVERIES.items()
    }
