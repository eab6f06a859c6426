"""Profit (worldwide income minus budget) analytics. Amounts are not converted, so both must be in `currency`."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    bool_or,
    col,
    inline,
    lit,
    struct,
    when,
    zeroifnull,
)

from reelmart.analytics.rated import aggregate_ratings_by_title, with_rating_stats
from reelmart.functions import weighted
from reelmart.modeling.films import performer_credits
from reelmart.operators.joins import spread_join

DOLLAR = "$"

# Two predictors are collinear when less than this fraction of either's variance is unexplained by the other.
_COLLINEARITY_TOLERANCE = 1e-12


def profit_in_currency(currency: str) -> Column:
    """Return a cleaned film's profit, or null unless budget and worldwide income are both in `currency`."""
    currency_matches = (col("budget_currency") == currency) & (
        col("worlwide_gross_income_currency") == currency
    )
    return when(currency_matches, col("worlwide_gross_income") - col("budget"))


def films_with_profit(cleaned_films: DataFrame, currency: str = DOLLAR) -> DataFrame:
    """Add a `profit` column to `movies_clean` or `movies_geo` and drop rows where it is null."""
    return cleaned_films.withColumn("profit", profit_in_currency(currency)).filter(
        "profit IS NOT NULL"
    )


def biggest_flops(
    movies_geo: DataFrame, *, count: int = 12, currency: str = DOLLAR
) -> DataFrame:
    """Return the `count` films with the largest losses, largest first."""
    film_columns = ["title_id", "title", "country", "year", "budget"]
    losses = films_with_profit(movies_geo, currency).filter("profit < 0")
    top_losses = losses.orderBy("profit", *film_columns).limit(count)
    return top_losses.select(
        *film_columns, col("worlwide_gross_income").alias("worldwide_income"), "profit"
    )


def profit_correlations(
    movies_clean: DataFrame, ratings: DataFrame, *, currency: str = DOLLAR
) -> DataFrame:
    """Correlate profit with `budget` (one observation per film) and `rating` (one per film and ratings row)."""
    films = films_with_profit(movies_clean, currency).select(
        "title_id", "budget", "profit"
    )
    films_with_ratings = with_rating_stats(
        films, ratings, "mean_vote", keep_unrated=True
    )
    profit = weighted.single_value_stats(col("profit"))
    measures = [
        struct(
            lit(measure).alias("measure"),
            zeroifnull(F.sum(sample["count"])).alias("n"),
            weighted.correlation(profit, sample, sample["count"]).alias("corr"),
        )
        for measure, sample in {
            "budget": weighted.single_value_stats(col("budget")),
            "rating": col("mean_vote"),
        }.items()
    ]
    return films_with_ratings.agg(array(*measures).alias("measures")).select(
        inline("measures")
    )


def fit_profit_model(
    movies_clean: DataFrame, ratings: DataFrame, *, currency: str = DOLLAR
) -> DataFrame:
    """Fit a least-squares regression of profit on budget and mean vote, with one observation per film and rating.

    Covariances are computed in a single pass and the two normal equations are solved in closed form. All
    coefficients are null if there is no unique solution.
    """
    films = films_with_profit(movies_clean, currency).select(
        "title_id", "budget", "profit"
    )
    samples = with_rating_stats(films, ratings, "mean_vote").select(
        *(
            weighted.single_value_stats(col(column)).alias(column)
            for column in ("budget", "profit")
        ),
        col("mean_vote").alias("rating"),
    )
    budget, profit, rating = (col(column) for column in samples.columns)
    weight = rating["count"]
    moments = samples.agg(
        zeroifnull(F.sum(weight)).alias("n"),
        *(
            weighted.mean(col(column)["mean"], weight).alias(f"mean_{column}")
            for column in samples.columns
        ),
        # A constant column gets a null variance, which propagates to every expression that divides by it.
        *(
            when(
                weighted.has_variation(col(column), weight),
                weighted.variance(col(column), weight),
            ).alias(f"var_{column}")
            for column in samples.columns
        ),
        weighted.covariance(budget, rating, weight).alias("budget_rating"),
        weighted.covariance(budget, profit, weight).alias("budget_profit"),
        weighted.covariance(rating, profit, weight).alias("rating_profit"),
    )
    variance_product = col("var_budget") * col("var_rating")
    determinant = variance_product - col("budget_rating") ** 2
    coefficients = moments.withColumn(
        "determinant",
        when(determinant > _COLLINEARITY_TOLERANCE * variance_product, determinant),
    ).selectExpr(
        "*",
        "(var_rating * budget_profit - budget_rating * rating_profit) / determinant AS budget_weight",
        "(var_budget * rating_profit - budget_rating * budget_profit) / determinant AS rating_weight",
    )
    return coefficients.selectExpr(
        "n",
        "mean_profit - budget_weight * mean_budget - rating_weight * mean_rating AS intercept",
        "budget_weight",
        "rating_weight",
        "try_divide(budget_weight * budget_profit + rating_weight * rating_profit, var_profit) AS r_squared",
    )


def actor_profit_and_rating(
    actor_movie: DataFrame,
    movies_clean: DataFrame,
    ratings: DataFrame,
    *,
    currency: str = DOLLAR,
) -> DataFrame:
    """Return each actor's count of cleaned titles, with the mean profit and mean vote across those titles."""
    profits = movies_clean.groupBy("title_id").agg(
        weighted.aggregate_sample_stats(profit_in_currency(currency)).alias("profit")
    )
    title_stats = profits.join(
        aggregate_ratings_by_title(ratings, "mean_vote"), "title_id", "left"
    )
    cast_credits = actor_movie.select("title_id", "name_id").dropna()
    return (
        spread_join(
            cast_credits.distinct(), title_stats, "title_id", count_in=cast_credits
        )
        .groupBy("name_id")
        .agg(
            F.count("*").alias("films"),
            weighted.pooled_mean(col("profit")).alias("avg_profit"),
            weighted.pooled_mean(col("mean_vote")).alias("avg_rating"),
        )
    )


def star_effect_on_profit(
    movies: DataFrame,
    movies_clean: DataFrame,
    credits: DataFrame,
    *,
    star_titles: int = 10,
    currency: str = DOLLAR,
) -> DataFrame:
    """Return film count, mean profit and mean vote by the experience band of each film's most experienced performer.

    Bands are based on title counts in earlier years: `newcomer` (none), `known`, and `star` (at least `star_titles`).
    """
    films = films_with_profit(movies_clean, currency).select(
        "title_id", "profit", "avg_votes"
    )
    return (
        spread_join(
            films,
            _assign_experience_bands(movies, performer_credits(credits), star_titles),
            "title_id",
        )
        .groupBy("band")
        .agg(
            F.count("*").alias("films"),
            avg("profit").alias("avg_profit"),
            avg("avg_votes").alias("avg_vote"),
        )
    )


def _assign_experience_bands(
    movies: DataFrame, cast_credits: DataFrame, star_titles: int
) -> DataFrame:
    """Assign an experience `band` to each title with a year and a performer, using the title's earliest listed year."""
    title_years = (
        movies.filter("year IS NOT NULL")
        .groupBy("title_id")
        .agg(F.min("year").alias("year"))
    )
    appearances = spread_join(
        cast_credits.distinct(), title_years, "title_id", count_in=cast_credits
    )

    # Pre-aggregate so the window processes one row per performer and year, regardless of title count.
    cumulative_titles = F.sum("count").over(
        Window.partitionBy("name_id").orderBy("year")
    )
    careers = (
        appearances.groupBy("name_id", "year")
        .count()
        .withColumn("star_year", when(cumulative_titles >= star_titles, col("year")))
        .groupBy("name_id")
        .agg(F.min("year").alias("debut"), F.min("star_year").alias("breakthrough"))
    )

    year = col("year")
    band = (
        when(bool_or(year > col("breakthrough")), "star")
        .when(bool_or(year > col("debut")), "known")
        .otherwise("newcomer")
    )
    appearances_with_careers = spread_join(
        appearances, careers, "name_id", count_in=cast_credits
    )
    return appearances_with_careers.groupBy("title_id").agg(band.alias("band"))
