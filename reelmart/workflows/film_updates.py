"""Incremental updates of the stored film tables from deliveries that may arrive out of order or more than once."""

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame

from reelmart.modeling.lineage import Tables
from reelmart.operators.integrity import Key, profile_keys
from reelmart.operators.rows import union_with_label
from reelmart.sources.csv_files import ExportTimes
from reelmart.sources.deliveries import LAYOUTS, read_delivery
from reelmart.sources.warehouse import Warehouse
from reelmart.workflows.builds import (
    FILM_CHAINS,
    MODELED_FILM_TABLES,
    run_chains,
    store_chain,
    update_chain,
)
from reelmart.workflows.concurrency import run_concurrently
from reelmart.workflows.increments import has_merges, merge_into, rows_with_history
from reelmart.workflows.loading import choose_layout, load_delivery

UPDATE_KEYS = {
    "movies": ["title_id"],
    "people": ["name_id"],
    "ratings": ["title_id"],
    "title_principals": ["title_id", "ordering"],
}

# Each of these feeds several modeled tables, so they are compacted on write to avoid repeating the merge on every read.
_SHARED_TABLES = ("people", "title_principals")
_INITIAL_SIZES_TABLE = "film_table_starting_sizes"


def merge_film_delivery(warehouse: Warehouse, lines: DataFrame) -> DataFrame:
    """Upsert a delivery into the modeled table `movies` and return the table's rows with an `action` column.

    The latest line for a title replaces all its rows (`updated`), or is added if the title was not in the initial table
    (`inserted`); other rows are `kept`. Invalid lines go to the quarantine table `movies_updates`.
    """
    key = UPDATE_KEYS["movies"]
    updates = load_delivery(
        warehouse, "movies_updates", lines, LAYOUTS["movies"], keep=["version"]
    )
    merge_into(warehouse.modeled, "movies", updates, key, sift=True)
    merged = rows_with_history(warehouse.modeled, "movies", key)
    return merged.selectExpr(
        "* EXCEPT (_version, _action)", "coalesce(_action, 'kept') AS action"
    )


def initialize_film_warehouse(tables: Tables, warehouse: Warehouse) -> None:
    """Write any staging and modeled film tables that are missing from the warehouse."""
    missing_staging = [
        table for table in UPDATE_KEYS if not warehouse.staging.has(table)
    ]
    run_concurrently(
        warehouse.spark,
        [
            partial(warehouse.staging.write, table, tables.staged(table))
            for table in missing_staging
        ],
    )
    missing_modeled = [
        [table for table in chain if not warehouse.modeled.has(table)]
        for chain in FILM_CHAINS
    ]
    run_chains(warehouse, missing_modeled, store_chain)


def refresh_films(
    warehouse: Warehouse,
    deliveries: Mapping[str, str],
    *,
    layouts: Mapping[str, str] | None = None,
    export_times: ExportTimes = None,
    max_rejected: int | None = None,
) -> DataFrame:
    """Upsert the delivery at each location into its staging table, then refresh the 13 modeled film tables.

    The line with the latest export time is kept for each key, regardless of arrival order. Invalid lines go to the
    quarantine table `<table>_updates`. See `choose_layout` for `layouts`. Returns each modeled table's row count before
    the first merge, its current row count and its current number of distinct films.
    """

    def merge_delivery(table: str, location: str) -> None:
        lines = read_delivery(warehouse.spark, location, export_times)
        updates_table = f"{table}_updates"
        layout = choose_layout(table, lines, layouts)
        updates = load_delivery(
            warehouse,
            updates_table,
            lines,
            layout,
            keep=["version"],
            max_rejected=max_rejected,
        )
        merge_into(
            warehouse.staging,
            table,
            updates,
            UPDATE_KEYS[table],
            compact=table in _SHARED_TABLES,
            sift=True,
        )

    if unknown := set(deliveries) - set(UPDATE_KEYS):
        raise ValueError(
            f"unknown tables {sorted(unknown)}; deliveries can update {list(UPDATE_KEYS)}"
        )
    if not any(has_merges(warehouse.staging, table) for table in UPDATE_KEYS):
        initial_sizes = {
            name: warehouse.modeled.read(name).selectExpr("count(*) rows_before")
            for name in MODELED_FILM_TABLES
        }
        warehouse.reporting.write(
            _INITIAL_SIZES_TABLE, union_with_label(initial_sizes, "table_name")
        )
    run_concurrently(
        warehouse.spark,
        [partial(merge_delivery, *delivery) for delivery in deliveries.items()],
    )
    run_chains(warehouse, FILM_CHAINS, update_chain)
    current_sizes = _film_table_sizes(warehouse).selectExpr(
        "table_name", "row_count AS rows_after", "distinct_values AS titles_after"
    )
    return warehouse.reporting.read(_INITIAL_SIZES_TABLE).join(
        current_sizes, "table_name"
    )


def _film_table_sizes(warehouse: Warehouse) -> DataFrame:
    return profile_keys(
        [
            Key(table, warehouse.modeled.read(table), "title_id")
            for table in MODELED_FILM_TABLES
        ]
    )
