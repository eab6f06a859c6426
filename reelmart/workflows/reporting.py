"""Publish reporting views over a warehouse's stored tables."""

from collections.abc import Sequence
from functools import partial
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, lit

from reelmart.analytics.views import VIEWS, View
from reelmart.modeling.indicators import FACT_KEYS
from reelmart.modeling.lineage import Tables
from reelmart.operators.rows import union_all
from reelmart.sources.warehouse import Warehouse
from reelmart.workflows.concurrency import run_concurrently

# Source tables of the views. Each chain is in dependency order.
_CHAINS = (
    ("movies_clean", "movies_geo"),
    ("ratings",),
    ("writers_clean",),
    ("countries", *FACT_KEYS),
)


def store_view_sources(
    data_dir: str, warehouse: Warehouse, views: Sequence[View] = VIEWS
) -> None:
    """Materialize the missing source tables of the given views. Existing tables are reused and left unchanged."""
    tables = Tables(warehouse.spark, data_dir, warehouse)
    required_tables = set().union(*map(_source_tables, views))

    def store_missing(chain: Sequence[str]) -> None:
        for table in chain:
            if table in required_tables and not warehouse.modeled.has(table):
                tables.store(table, warehouse, replace=False)

    run_concurrently(
        warehouse.spark, [partial(store_missing, chain) for chain in _CHAINS]
    )


def publishable_views(warehouse: Warehouse) -> list[View]:
    """Return the views whose source tables all exist in the warehouse."""
    return [
        view for view in VIEWS if all(map(warehouse.modeled.has, _source_tables(view)))
    ]


def publish_views(
    warehouse: Warehouse, views: Sequence[View] = VIEWS, **parameters: Any
) -> None:
    """Create or replace persistent views. They are not materialized, so they reflect later changes to their tables."""
    qualified = warehouse.modeled.qualified
    sources = {table: qualified(table) for chain in _CHAINS for table in chain}
    sources |= {
        fact_table: f"{qualified(fact_table)} JOIN {qualified('countries')} USING (country_id)"
        for fact_table in FACT_KEYS
    }
    for view in views:
        warehouse.reporting.publish_view(
            view.name, view.query.format(**sources), view.arguments(**parameters)
        )


def publish_single_view(
    view: View, data_dir: str, warehouse: Warehouse, **parameters: Any
) -> DataFrame:
    """Publish one persistent view, materializing only its missing source tables, and return its rows."""
    store_view_sources(data_dir, warehouse, [view])
    publish_views(warehouse, [view], **parameters)
    return warehouse.reporting.read(view.name)


def view_sizes(warehouse: Warehouse) -> DataFrame:
    """Return the `view_name` and `row_count` of each published view."""
    return union_all(
        warehouse.reporting.read(view.name).agg(
            lit(view.name).alias("view_name"), count("*").alias("row_count")
        )
        for view in VIEWS
    )


def _source_tables(view: View) -> set[str]:
    return view.tables | ({"countries"} if view.tables & FACT_KEYS.keys() else set())
