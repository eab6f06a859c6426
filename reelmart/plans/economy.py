"""Plans that compare film metrics with country indicators.

Plans backed by a reporting view also publish it: as a persistent view if given a `warehouse`, otherwise as a temp view.
"""

from typing import Any

from pyspark.sql import DataFrame, SparkSession

from reelmart.analytics import economy, views
from reelmart.modeling.lineage import Tables
from reelmart.sources.warehouse import Warehouse
from reelmart.workflows.reporting import publish_single_view


def gdp_vs_budget_by_year(
    spark: SparkSession,
    data_dir: str,
    *,
    warehouse: Warehouse | None = None,
    **options: Any
) -> DataFrame:
    """Compare GDP with mean film budget and worldwide income by year for one `country` (default: Mexico)."""
    return _publish_view(views.GDP_VS_BUDGET, spark, data_dir, warehouse, **options)


def gdp_vs_duration_by_year(
    spark: SparkSession,
    data_dir: str,
    *,
    warehouse: Warehouse | None = None,
    **options: Any
) -> DataFrame:
    """Set the GDP of one `country` (the United States) against the mean running time of its films, by year."""
    return _publish_view(views.GDP_VS_DURATION, spark, data_dir, warehouse, **options)


def population_vs_vote_by_year(
    spark: SparkSession,
    data_dir: str,
    *,
    warehouse: Warehouse | None = None,
    **options: Any
) -> DataFrame:
    """Set the population of one `country` (the United States) against the mean vote of its films, by year."""
    return _publish_view(
        views.POPULATION_VS_VOTE, spark, data_dir, warehouse, **options
    )


def flops_by_country_year(
    spark: SparkSession, data_dir: str, **options: Any
) -> DataFrame:
    """Count the films with income below budget by country and year, along with that year's GDP."""
    tables = Tables(spark, data_dir)
    return economy.flops_by_country_year(
        tables.modeled("movies_geo"), tables.staged("gdp_long"), **options
    )


def gdp_vs_rating_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare US and non-US film ratings with GDP for every country and year."""
    tables = Tables(spark, data_dir)
    films = tables.modeled("movies_geo")
    ratings = tables.modeled("ratings")
    return economy.indicator_vs_rating_gap(
        films, ratings, tables.staged("gdp_long"), "gdp"
    )


def population_vs_rating_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare US and non-US film ratings with population for every country and year."""
    tables = Tables(spark, data_dir)
    films = tables.modeled("movies_geo")
    ratings = tables.modeled("ratings")
    return economy.indicator_vs_rating_gap(
        films, ratings, _population(tables), "population"
    )


def gdp_correlations(spark: SparkSession, data_dir: str, **options: Any) -> DataFrame:
    """Correlate each country's GDP with the duration, rating, budget and income of its films."""
    tables = Tables(spark, data_dir)
    films = tables.modeled("movies_geo")
    ratings = tables.modeled("ratings")
    gdp = tables.staged("gdp_long")
    return economy.gdp_correlations(
        films, ratings, gdp, count_in=tables.with_copies("movies_geo"), **options
    )


def fit_duration_on_gdp(
    spark: SparkSession, data_dir: str, **options: Any
) -> DataFrame:
    """Test whether lower GDP growth is associated with longer films in each country."""
    tables = Tables(spark, data_dir)
    return economy.fit_duration_on_gdp(
        tables.modeled("movies_geo"), tables.staged("gdp_long"), **options
    )


def country_year_panel(
    spark: SparkSession, data_dir: str, *, warehouse: Warehouse | None = None
) -> DataFrame:
    """Overwrite the reporting table `country_year_panel`: GDP, population and film output per country and year."""
    tables = Tables(spark, data_dir)
    warehouse = warehouse or Warehouse.temporary(spark)
    gdp = tables.staged("gdp_long")
    population = tables.staged("population_long")
    panel = economy.country_year_panel(gdp, population, tables.modeled("movies_geo"))
    return warehouse.reporting.write("country_year_panel", panel)


def _publish_view(
    view: views.View,
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None,
    **parameters: Any
) -> DataFrame:
    if warehouse:
        return publish_single_view(view, data_dir, warehouse, **parameters)
    tables = Tables(spark, data_dir)
    indicator_loaders = {
        "gdp": lambda: tables.staged("gdp_long"),
        "population": lambda: _population(tables),
    }
    sources = {
        name: (
            indicator_loaders[name]()
            if name in indicator_loaders
            else tables.modeled(name)
        )
        for name in view.tables
    }
    return view.publish(sources, **parameters)


def _population(tables: Tables) -> DataFrame:
    """Return population rows only for countries present in the GDP data, consistent with the modeled table."""
    return tables.staged("population_long").join(
        tables.staged("gdp_long"), "country_name", "left_semi"
    )
