"""Plans that clean and repair rows. Full cleaning runs first write their source table to the warehouse if missing."""

from collections.abc import Iterator
from functools import partial
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from reelmart.modeling.cleaning import (
    CLEANING_SPECS,
    parse_date_columns,
    repair_death_reasons,
    worldwide_income_or_fallback,
)
from reelmart.modeling.lineage import Tables
from reelmart.operators.integrity import Key, check_primary_keys
from reelmart.operators.row_mapping import map_rows
from reelmart.quality.keys import MODELED_KEYS
from reelmart.sources.warehouse import Warehouse
from reelmart.workflows.cleaning import TRIAL_ROWS, run_cleaning, run_cleaning_trial
from reelmart.workflows.concurrency import run_concurrently


def clean_actors(
    spark: SparkSession, data_dir: str, *, warehouse: Warehouse | None = None
) -> DataFrame:
    """Overwrite `actors_clean`: actor rows with known birth and death years, cast to integers."""
    return _clean(spark, data_dir, "actors_clean", warehouse)


def clean_directors(
    spark: SparkSession, data_dir: str, *, warehouse: Warehouse | None = None
) -> DataFrame:
    """Overwrite `directors_clean`: director rows with known birth and death years, cast to integers."""
    return _clean(spark, data_dir, "directors_clean", warehouse)


def clean_writers(
    spark: SparkSession, data_dir: str, *, warehouse: Warehouse | None = None
) -> DataFrame:
    """Overwrite `writers_clean`: writer rows with known birth and death years, cast to integers."""
    return _clean(spark, data_dir, "writers_clean", warehouse)


def clean_movies(
    spark: SparkSession,
    data_dir: str,
    *,
    warehouse: Warehouse | None = None,
    strict: bool = False,
) -> DataFrame:
    """Overwrite `movies_clean`: films that have both incomes, with money columns parsed into currency and amount."""
    return _clean(spark, data_dir, "movies_clean", warehouse, strict)


def clean_movie_countries(
    spark: SparkSession, data_dir: str, *, warehouse: Warehouse | None = None
) -> DataFrame:
    """Overwrite `movies_geo`: cleaned films with the first country extracted and normalized to match the indicators."""
    return _clean(spark, data_dir, "movies_geo", warehouse)


def clean_trial_run(
    spark: SparkSession,
    data_dir: str,
    *,
    table: str = "movies_clean",
    trial_rows: int = TRIAL_ROWS,
    warehouse: Warehouse | None = None,
) -> DataFrame:
    """Run one of the five cleaning jobs on a small sample, without modifying its target table."""
    source_df = Tables(spark, data_dir).modeled(CLEANING_SPECS[table].source)
    return run_cleaning_trial(
        warehouse or Warehouse.temporary(spark), table, source_df, trial_rows
    )


def check_trial_keys(
    spark: SparkSession,
    data_dir: str,
    *,
    trial_rows: int = TRIAL_ROWS,
    warehouse: Warehouse | None = None,
) -> DataFrame:
    """Run all five cleaning jobs on small samples and check the primary key of each trial table."""
    warehouse = warehouse or Warehouse.temporary(spark)

    def build_trial_key(table: str) -> Key:
        trial_df = clean_trial_run(
            spark, data_dir, table=table, trial_rows=trial_rows, warehouse=warehouse
        )
        return Key(f"{table}_trial", trial_df, MODELED_KEYS[table])

    return check_primary_keys(
        run_concurrently(
            spark, [partial(build_trial_key, table) for table in CLEANING_SPECS]
        )
    )


def split_money_fallback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each film's worldwide income as a number, falling back to its US income when missing."""
    return worldwide_income_or_fallback(Tables(spark, data_dir).modeled("movies"))


def parse_dates_strict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse publication, birth and death date strings, without inferring dates from year-only values or free text."""
    tables = Tables(spark, data_dir)
    film_dates = parse_date_columns(
        tables.staged("movies"), "title_id", "date_published"
    )
    return film_dates.unionByName(
        parse_date_columns(
            tables.staged("people"), "name_id", "date_of_birth", "date_of_death"
        )
    )


def repair_death_reason(spark: SparkSession, data_dir: str) -> DataFrame:
    """Move causes of death that were loaded as death dates to the correct column."""
    return repair_death_reasons(Tables(spark, data_dir).staged("people"))


def list_known_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the titles that each person is known for. This shows how to run a Python row function over a table."""

    def explode_known_titles(person: dict[str, Any]) -> Iterator[dict[str, Any]]:
        for position, title_id in enumerate(
            (person["known_for_titles"] or "").split(","), start=1
        ):
            if title_id:
                yield {
                    "name_id": person["name_id"],
                    "position": position,
                    "title_id": title_id,
                }

    people = (
        Tables(spark, data_dir).staged("people").select("name_id", "known_for_titles")
    )
    return map_rows(
        people, explode_known_titles, "name_id string, position bigint, title_id string"
    )


def _clean(
    spark: SparkSession,
    data_dir: str,
    table: str,
    warehouse: Warehouse | None,
    strict: bool = False,
) -> DataFrame:
    warehouse = warehouse or Warehouse.temporary(spark)
    source_table = CLEANING_SPECS[table].source
    if not warehouse.modeled.has(source_table):
        Tables(spark, data_dir, warehouse).store(source_table, warehouse)
    return run_cleaning(warehouse, table, strict=strict)
