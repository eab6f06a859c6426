"""Plans that ingest CSV deliveries.

The four film loads accept a JSON `schema_file` to override the declared schema, and a `max_rejected` failure threshold.
"""

from dataclasses import replace
from pathlib import Path
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from reelmart.modeling.indicators import FACT_KEYS, pack_years, unpivot_years
from reelmart.operators.rows import union_with_label
from reelmart.schemas import read_schema_file
from reelmart.sources.deliveries import (
    FILM_DELIVERIES,
    INDICATOR_DELIVERY,
    LAYOUTS,
    indicator_file_lines,
    open_delivery,
    rejected_lines,
    valid_rows,
)
from reelmart.sources.inference import infer_columns, infer_layout
from reelmart.sources.warehouse import Warehouse
from reelmart.workflows.loading import load_deliveries, load_delivery


def load_movies_csv(
    spark: SparkSession,
    data_dir: str,
    *,
    warehouse: Warehouse | None = None,
    **options: Any,
) -> DataFrame:
    """Load the delivered film files into the staging table `movies`, using the schema in `movies.json`."""
    return _load_film_delivery(
        data_dir, "movies", warehouse or Warehouse.temporary(spark), **options
    )


def load_people_csv(
    spark: SparkSession,
    data_dir: str,
    *,
    warehouse: Warehouse | None = None,
    **options: Any,
) -> DataFrame:
    """Load the delivered people files into the staging table `people`. Missing trailing fields are allowed."""
    return _load_film_delivery(
        data_dir, "people", warehouse or Warehouse.temporary(spark), **options
    )


def load_ratings_csv(
    spark: SparkSession,
    data_dir: str,
    *,
    warehouse: Warehouse | None = None,
    **options: Any,
) -> DataFrame:
    """Load the delivered rating files into the staging table `ratings`."""
    return _load_film_delivery(
        data_dir, "ratings", warehouse or Warehouse.temporary(spark), **options
    )


def load_principals_csv(
    spark: SparkSession,
    data_dir: str,
    *,
    warehouse: Warehouse | None = None,
    **options: Any,
) -> DataFrame:
    """Load the delivered credit files into the staging table `title_principals`."""
    return _load_film_delivery(
        data_dir, "title_principals", warehouse or Warehouse.temporary(spark), **options
    )


def load_inferred_csv(
    spark: SparkSession,
    data_dir: str,
    *,
    delivery: str = "principals_csv",
    file_name: str | None = None,
    warehouse: Warehouse | None = None,
) -> DataFrame:
    """Load a delivery, or one of its files, into a staging table named after the delivery, inferring the schema."""
    lines = open_delivery(spark, data_dir, delivery)
    if file_name:
        lines = lines.filter(lines.file_name == file_name)
    return load_delivery(
        warehouse or Warehouse.temporary(spark), delivery, lines, infer_layout(lines)
    )


def load_indicators_long(
    spark: SparkSession, data_dir: str, *, warehouse: Warehouse | None = None
) -> DataFrame:
    """Load the long-format GDP and population files, and return their union labeled by `measure`."""
    return union_with_label(
        _load_indicators(data_dir, "long", warehouse or Warehouse.temporary(spark)),
        "measure",
    )


def load_indicators_wide(
    spark: SparkSession, data_dir: str, *, warehouse: Warehouse | None = None
) -> DataFrame:
    """Load the wide-format GDP and population files, and return their union with year columns packed into an array."""
    staged_dfs = _load_indicators(
        data_dir, "wide", warehouse or Warehouse.temporary(spark)
    )
    return union_with_label(
        {measure: pack_years(df) for measure, df in staged_dfs.items()}, "measure"
    )


def unpivot_indicator(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpivot the wide-format indicator files into one row per source line and year."""
    lines = open_delivery(spark, data_dir, INDICATOR_DELIVERY)

    def unpivot_table(table: str) -> DataFrame:
        return unpivot_years(
            valid_rows(indicator_file_lines(lines, table), LAYOUTS[table])
        )

    return union_with_label(
        {measure: unpivot_table(f"{measure}_wide") for measure in FACT_KEYS}, "measure"
    )


def infer_csv_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the column names and types of each film delivery from its raw lines."""
    deliveries = {
        name: open_delivery(spark, data_dir, name) for name in FILM_DELIVERIES.values()
    }
    return infer_columns(union_with_label(deliveries, "source"))


def list_rejected_lines(
    spark: SparkSession, data_dir: str, *, warehouse: Warehouse | None = None
) -> DataFrame:
    """Write the film delivery lines that cannot be loaded to the quarantine table `rejected_lines`, and return them."""
    warehouse = warehouse or Warehouse.temporary(spark)
    rejected_dfs = {
        name: rejected_lines(open_delivery(spark, data_dir, name), LAYOUTS[table])
        for table, name in FILM_DELIVERIES.items()
    }
    return warehouse.quarantine.write(
        "rejected_lines", union_with_label(rejected_dfs, "source")
    )


def _load_film_delivery(
    data_dir: str,
    table: str,
    warehouse: Warehouse,
    *,
    schema_file: str | None = None,
    max_rejected: int | None = None,
) -> DataFrame:
    layout = (
        replace(LAYOUTS[table], schema=read_schema_file(Path(schema_file)))
        if schema_file
        else LAYOUTS[table]
    )
    lines = open_delivery(warehouse.spark, data_dir, FILM_DELIVERIES[table])
    return load_delivery(warehouse, table, lines, layout, max_rejected=max_rejected)


def _load_indicators(
    data_dir: str, shape: str, warehouse: Warehouse
) -> dict[str, DataFrame]:
    lines = open_delivery(warehouse.spark, data_dir, INDICATOR_DELIVERY)
    tables = {measure: f"{measure}_{shape}" for measure in FACT_KEYS}
    staged_dfs = load_deliveries(
        warehouse,
        {table: indicator_file_lines(lines, table) for table in tables.values()},
    )
    return {measure: staged_dfs[table] for measure, table in tables.items()}
