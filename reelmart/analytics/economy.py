"""Compare films with the economic indicators for their primary country and year.

Indicators are aggregated to one value per country and year before joining, so duplicates never fan out film rows.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    regr_intercept,
    regr_slope,
    try_divide,
    when,
    zeroifnull,
)

from reelmart.analytics.profit import DOLLAR, films_with_profit
from reelmart.analytics.rated import aggregate_ratings_by_title, with_rating_stats
from reelmart.functions import weighted
from reelmart.modeling.indicators import with_yearly_figures, yearly_mean
from reelmart.operators.joins import spread_join

_COUNTRY_YEAR_KEYS = ["country", "year"]


def flops_by_country_year(
    movies_geo: DataFrame, gdp_long: DataFrame, *, currency: str = DOLLAR
) -> DataFrame:
    """Return GDP, the count of films with known profit, and the count that made a loss, per country and year."""
    film_counts = (
        films_with_profit(movies_geo, currency)
        .groupBy(*_COUNTRY_YEAR_KEYS)
        .agg(count("*").alias("films"), count_if(col("profit") < 0).alias("flops"))
    )
    return yearly_mean(gdp_long, "gdp").join(film_counts, _COUNTRY_YEAR_KEYS)


def indicator_vs_rating_gap(
    movies_geo: DataFrame, ratings: DataFrame, indicator_long: DataFrame, measure: str
) -> DataFrame:
    """Return `gdp` or `population` with the mean US and non-US film ratings, per country and year."""
    films = movies_geo.select("title_id", *_COUNTRY_YEAR_KEYS)
    avg_ratings = (
        with_rating_stats(films, ratings, "us_voters_rating", "non_us_voters_rating")
        .groupBy(*_COUNTRY_YEAR_KEYS)
        .agg(
            weighted.pooled_mean(col("us_voters_rating")).alias("avg_us"),
            weighted.pooled_mean(col("non_us_voters_rating")).alias("avg_non_us"),
        )
    )
    return yearly_mean(indicator_long, measure).join(avg_ratings, _COUNTRY_YEAR_KEYS)


def gdp_correlations(
    movies_geo: DataFrame,
    ratings: DataFrame,
    gdp_long: DataFrame,
    *,
    currency: str = DOLLAR,
    count_in: DataFrame | None = None,
) -> DataFrame:
    """Compute the correlation of GDP with film duration, rating, budget and income for each country.

    `count_in` is an optional table that is cheaper than `movies_geo` to scan for hot `title_id` keys.
    """
    films = movies_geo.select(
        "title_id",
        *_COUNTRY_YEAR_KEYS,
        "duration",
        when(col("budget_currency") == currency, col("budget")).alias("budget"),
        when(
            col("worlwide_gross_income_currency") == currency,
            col("worlwide_gross_income"),
        ).alias("income"),
    )
    sample_stats = {
        column: weighted.single_value_stats(col(column))
        for column in ("gdp", "duration", "budget", "income")
    }
    films_with_gdp = with_yearly_figures(
        films, yearly_mean(gdp_long, "gdp").filter("gdp IS NOT NULL")
    )
    observations = (
        spread_join(
            films_with_gdp,
            aggregate_ratings_by_title(ratings, "mean_vote"),
            "title_id",
            "left",
            count_in=count_in or films,
        )
        .withColumns({**sample_stats, "rating": col("mean_vote")})
        .unpivot(
            ["country", "gdp"],
            ["duration", "rating", "budget", "income"],
            "measure",
            "sample",
        )
        .filter("sample IS NOT NULL")
    )
    sample = col("sample")
    return observations.groupBy("country", "measure").agg(
        F.sum(sample["count"]).alias("n"),
        weighted.correlation(col("gdp"), sample, sample["count"]).alias("corr"),
    )


def country_year_panel(
    gdp_long: DataFrame, population_long: DataFrame, movies_geo: DataFrame
) -> DataFrame:
    """Return GDP, population, GDP per capita and film statistics for every country and year in the GDP data."""
    film_stats = movies_geo.groupBy(*_COUNTRY_YEAR_KEYS).agg(
        count("*").alias("films"),
        avg("duration").alias("avg_duration"),
        avg("avg_votes").alias("avg_vote"),
    )
    return (
        yearly_mean(gdp_long, "gdp")
        .join(yearly_mean(population_long, "population"), _COUNTRY_YEAR_KEYS, "left")
        .join(film_stats, _COUNTRY_YEAR_KEYS, "left")
        .select(
            col("country").alias("country_name"),
            "year",
            "gdp",
            "population",
            try_divide("gdp", "population").alias("gdp_per_head"),
            zeroifnull("films").alias("films"),
            "avg_duration",
            "avg_vote",
        )
    )


def gdp_growth(gdp_long: DataFrame) -> DataFrame:
    """Compute year-over-year GDP `growth` per country, where GDP is positive in both consecutive calendar years."""
    gdp = yearly_mean(gdp_long, "gdp").filter("gdp > 0")
    prior_year_gdp = gdp.selectExpr(
        "country", "try_add(year, 1) AS year", "gdp AS gdp_before"
    )
    return gdp.join(prior_year_gdp, _COUNTRY_YEAR_KEYS).selectExpr(
        *_COUNTRY_YEAR_KEYS, "gdp / gdp_before - 1 AS growth"
    )


def fit_duration_on_gdp(
    movies_geo: DataFrame, gdp_long: DataFrame, *, min_films: int = 10
) -> DataFrame:
    """Fit a least-squares regression of film duration on GDP growth for each country.

    Requires at least `min_films` films and two distinct growth rates. A negative slope means longer films in downturns.
    """
    durations = movies_geo.filter("duration IS NOT NULL").select(
        *_COUNTRY_YEAR_KEYS, "duration"
    )
    films = with_yearly_figures(durations, gdp_growth(gdp_long))
    regressions = films.groupBy("country").agg(
        count("*").alias("n"),
        regr_intercept("duration", "growth").alias("intercept"),
        regr_slope("duration", "growth").alias("slope"),
        (F.min("growth") < F.max("growth")).alias("varies"),
    )
    return regressions.filter((col("n") >= min_films) & col("varies")).drop("varies")
