"""The country dimension, the yearly fact tables, and reshaping of wide (year-per-column) files."""

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, col, struct

from reelmart.operators.joins import spread_join
from reelmart.operators.rows import add_row_numbers
from reelmart.schemas import INDICATOR_IDS, PUBLISHED_YEARS, WIDE_YEARS

FACT_KEYS = {"gdp": "gdp_id", "population": "pop_id"}


def country_dimension(gdp_long: DataFrame) -> DataFrame:
    """Return the distinct (name, code) pairs in the GDP data, including nulls, numbered from 1 in sorted order."""
    natural_key = ["country_name", "country_code"]
    return add_row_numbers(
        gdp_long.select(*natural_key).distinct().orderBy(*natural_key), "country_id"
    )


def fact_table(long: DataFrame, countries: DataFrame, measure: str) -> DataFrame:
    """Join `gdp` or `population` rows to `countries` by name and assign consecutive surrogate keys starting at 1.

    The code is not part of the join key, so a name with two codes doubles its rows. Unmatched names are dropped.
    """
    columns = ["country_id", "indicator_name", "year", measure]
    joined = long.join(countries.select("country_name", "country_id"), "country_name")
    return add_row_numbers(joined.select(*columns), FACT_KEYS[measure]).select(
        FACT_KEYS[measure], *columns
    )


def with_country(facts: DataFrame, countries: DataFrame) -> DataFrame:
    """Append the country name and code to each fact row."""
    return facts.join(countries, "country_id").select(
        *facts.columns, "country_name", "country_code"
    )


def yearly_mean(
    long: DataFrame, measure: str, country_column: str = "country_name"
) -> DataFrame:
    """Average `measure` across duplicates and corrections per non-null `country` and `year`. The mean may be null."""
    valid_rows = long.dropna(subset=[country_column, "year"])
    return valid_rows.groupBy(col(country_column).alias("country"), "year").agg(
        avg(measure).alias(measure)
    )


def with_yearly_figures(
    films: DataFrame, indicators: DataFrame, how: str = "inner"
) -> DataFrame:
    """Join films to `indicators`, which has one row per non-null `country` and `year`, handling skew on that key."""
    join_key = struct("country", "year").alias("place")
    lookup = indicators.select(join_key, *indicators.drop("country", "year").columns)
    return spread_join(films.select("*", join_key), lookup, "place", how).drop("place")


def unpivot_years(
    wide: DataFrame, value_name: str = "value", years: Iterable[int] = PUBLISHED_YEARS
) -> DataFrame:
    """Unpivot a wide table to one row per input row and year, retaining null values."""
    renamed = wide.selectExpr(
        *INDICATOR_IDS, *(f"year_{year} AS `{year}`" for year in years)
    )
    long = renamed.unpivot(list(INDICATOR_IDS), None, "year", value_name)
    return long.withColumn("year", col("year").cast("bigint"))


def pack_years(wide: DataFrame) -> DataFrame:
    """Combine a wide table's year columns into a single `year_values` array, preserving nulls in position."""
    year_columns = ", ".join(f"year_{year}" for year in WIDE_YEARS)
    return wide.selectExpr(*INDICATOR_IDS, f"array({year_columns}) AS year_values")
