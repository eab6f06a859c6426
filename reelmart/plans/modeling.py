"""Plans that write modeled tables and return their rows."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from reelmart.modeling.indicators import fact_table, with_country
from reelmart.modeling.lineage import Tables
from reelmart.operators.rows import union_with_label
from reelmart.quality.keys import INDICATOR_KEYS
from reelmart.schemas import ROLES
from reelmart.sources.warehouse import Warehouse
from reelmart.workflows.builds import store_indicator_model
from reelmart.workflows.concurrency import run_concurrently


def model_movies(
    spark: SparkSession, data_dir: str, *, warehouse: Warehouse | None = None
) -> DataFrame:
    """Overwrite the modeled table `movies` with the staged films, dropping exact duplicates."""
    return Tables(spark, data_dir).store(
        "movies", warehouse or Warehouse.temporary(spark)
    )


def model_ratings(
    spark: SparkSession, data_dir: str, *, warehouse: Warehouse | None = None
) -> DataFrame:
    """Overwrite the modeled table `ratings` with the staged ratings, dropping exact duplicates."""
    return Tables(spark, data_dir).store(
        "ratings", warehouse or Warehouse.temporary(spark)
    )


def model_actors(
    spark: SparkSession, data_dir: str, *, warehouse: Warehouse | None = None
) -> DataFrame:
    """Overwrite the table `actors`: each actor credit with the person's details and a key."""
    return Tables(spark, data_dir).store(
        "actors", warehouse or Warehouse.temporary(spark)
    )


def model_directors(
    spark: SparkSession, data_dir: str, *, warehouse: Warehouse | None = None
) -> DataFrame:
    """Overwrite the table `directors`: each director credit with the person's details and a key."""
    return Tables(spark, data_dir).store(
        "directors", warehouse or Warehouse.temporary(spark)
    )


def model_writers(
    spark: SparkSession, data_dir: str, *, warehouse: Warehouse | None = None
) -> DataFrame:
    """Overwrite the table `writers`: each writer credit with the person's details and a key."""
    return Tables(spark, data_dir).store(
        "writers", warehouse or Warehouse.temporary(spark)
    )


def model_bridges(
    spark: SparkSession, data_dir: str, *, warehouse: Warehouse | None = None
) -> DataFrame:
    """Overwrite the three bridge tables that link films to their actors, directors and writers."""
    tables, warehouse = Tables(spark, data_dir), warehouse or Warehouse.temporary(spark)
    bridge_names = [f"{role}_movie" for role in ROLES]
    bridge_dfs = run_concurrently(
        spark, [partial(tables.store, name, warehouse) for name in bridge_names]
    )
    return union_with_label(dict(zip(bridge_names, bridge_dfs, strict=True)), "bridge")


def model_countries(
    spark: SparkSession,
    data_dir: str,
    *,
    warehouse: Warehouse | None = None,
    replace: bool = False,
) -> DataFrame:
    """Write the country dimension with surrogate keys. Set `replace` to overwrite an existing one and its facts."""
    warehouse = warehouse or Warehouse.temporary(spark)
    if not replace:
        warehouse.modeled.require_absent(list(INDICATOR_KEYS))
    return store_indicator_model(Tables(spark, data_dir), warehouse)


def model_gdp(
    spark: SparkSession,
    data_dir: str,
    *,
    warehouse: Warehouse | None = None,
    replace: bool = False,
) -> DataFrame:
    """Write the yearly GDP fact table, and return its rows with the country name and code."""
    return _model_facts(
        Tables(spark, data_dir), "gdp", warehouse or Warehouse.temporary(spark), replace
    )


def model_population(
    spark: SparkSession,
    data_dir: str,
    *,
    warehouse: Warehouse | None = None,
    replace: bool = False,
) -> DataFrame:
    """Write the yearly population fact table, and return its rows with the country name and code."""
    return _model_facts(
        Tables(spark, data_dir),
        "population",
        warehouse or Warehouse.temporary(spark),
        replace,
    )


def _model_facts(
    tables: Tables, measure: str, warehouse: Warehouse, replace: bool
) -> DataFrame:
    """Write a fact table using IDs from the warehouse's country dimension, building the dimension first if missing."""
    layer = warehouse.modeled
    countries = (
        layer.read("countries")
        if layer.has("countries")
        else tables.store("countries", warehouse)
    )
    facts = layer.write(
        measure,
        fact_table(tables.staged(f"{measure}_long"), countries, measure),
        replace=replace,
    )
    return with_country(facts, countries)
