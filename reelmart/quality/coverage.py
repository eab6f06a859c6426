"""Coverage checks that show which films are dropped when joining film data to indicator data."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_distinct,
    col,
    explode,
    expr,
    lead,
    when,
)

from reelmart.functions.lists import drop_first_item, recode_items, split_list
from reelmart.modeling.cleaning import (
    COUNTRY_SPELLINGS,
    LIST_SEPARATOR,
    primary_country,
)
from reelmart.modeling.indicators import yearly_mean
from reelmart.schemas import PUBLISHED_YEARS


def unmatched_film_countries(movies_clean: DataFrame, gdp_long: DataFrame) -> DataFrame:
    """Return film countries missing from the GDP data, with film counts as primary and as secondary country."""
    country_list = col("listed")
    country = col("country")
    film_count = col("count")
    exploded = (
        movies_clean.groupBy("country")
        .count()
        .select(
            recode_items(split_list(country, LIST_SEPARATOR), COUNTRY_SPELLINGS).alias(
                "listed"
            ),
            film_count,
        )
        .withColumn("country", explode(array_distinct(country_list)))
    )
    counts = exploded.groupBy("country").agg(
        F.sum(when(country_list[0] == country, film_count).otherwise(0)).alias(
            "as_main"
        ),
        F.sum(
            when(
                array_contains(drop_first_item(country_list), country), film_count
            ).otherwise(0)
        ).alias("as_other"),
    )
    return counts.join(
        gdp_long.selectExpr("country_name AS country").distinct(),
        "country",
        "left_anti",
    )


def film_attrition(movies: DataFrame, gdp_long: DataFrame) -> DataFrame:
    """Count modeled `films` per `outcome`: `matched` to a GDP value, or the first applicable exclusion reason."""
    has_incomes = expr(
        "usa_gross_income IS NOT NULL AND worlwide_gross_income IS NOT NULL AS has_incomes"
    )
    counts = movies.groupBy(
        has_incomes, primary_country(col("country")).alias("country"), "year"
    ).count()
    countries = gdp_long.selectExpr(
        "country_name AS country", "true AS known"
    ).distinct()
    outcome = (
        when(~col("has_incomes"), "no_income")
        .when(col("country").isNull(), "no_country")
        .when(col("known").isNull(), "unknown_country")
        .when(col("gdp").isNull(), "no_gdp_that_year")
        .otherwise("matched")
    )
    joined = counts.join(countries, "country", "left").join(
        yearly_mean(gdp_long, "gdp"), ["country", "year"], "left"
    )
    return joined.groupBy(outcome.alias("outcome")).agg(F.sum("count").alias("films"))


def indicator_gaps(
    long_df: DataFrame, measure: str, years: range = PUBLISHED_YEARS
) -> DataFrame:
    """Return each range of consecutive `years`, `first_year` to `last_year`, in which a country has no value."""
    with_country = long_df.filter("country_name IS NOT NULL")
    covered = with_country.filter(
        col(measure).isNotNull() & col("year").between(years[0], years[-1])
    )
    # Add sentinel years just outside the range so leading and trailing gaps need no special handling.
    sentinels = with_country.selectExpr(
        "country_name", f"explode(array({years[0] - 1}L, {years[-1] + 1}L)) AS year"
    )
    boundaries = (
        covered.select("country_name", "year").unionByName(sentinels).distinct()
    )
    next_year = lead("year").over(Window.partitionBy("country_name").orderBy("year"))
    gaps = boundaries.select(
        "country_name",
        (col("year") + 1).alias("first_year"),
        (next_year - 1).alias("last_year"),
    )
    return gaps.filter("first_year <= last_year")
