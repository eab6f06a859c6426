"""Catalogue aggregations. Amounts are averaged without currency conversion. `limit` caps the row count for previews.

`actor_titles` and `writer_titles` are cleaned role tables in the compact form returned by `Tables.role_titles`.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    explode,
    expr,
    inline,
    when,
    zeroifnull,
)

from reelmart.analytics.listings import MID_LENGTH_MINUTES, is_strictly_between
from reelmart.analytics.rated import with_rating_stats
from reelmart.functions import weighted
from reelmart.functions.lists import split_list
from reelmart.modeling.cleaning import LIFE_YEARS, LIST_SEPARATOR, filter_not_null
from reelmart.operators.joins import semi_join, spread_join
from reelmart.operators.rows import preview, sort_rows
from reelmart.operators.statistics import exact_median
from reelmart.schemas import VOTER_GROUPS

# Differences in mean vote below this tolerance are floating-point error caused by summation order.
_VOTE_TOLERANCE = 1e-9


def avg_budget_by_language(
    movies_clean: DataFrame,
    *,
    budget_above: float = 1_000_000,
    limit: int | None = None,
) -> DataFrame:
    """Return languages with a mean film budget above `budget_above`, excluding the placeholder string `None`."""
    avg_budgets = (
        movies_clean.filter("language != 'None'")
        .groupBy("language")
        .agg(avg("budget").alias("avg_budget"))
    )
    return preview(
        avg_budgets.filter(col("avg_budget") > budget_above).orderBy("language"), limit
    )


def max_duration_by_genre(
    movies_clean: DataFrame,
    actor_titles: DataFrame,
    *,
    minutes_above: int = 80,
    limit: int | None = None,
) -> DataFrame:
    """Return each genre's maximum duration among films with a cleaned actor row, if it exceeds `minutes_above`."""
    films = semi_join(
        movies_clean.select("title_id", "genre", "duration"), actor_titles, "title_id"
    )
    max_durations = films.groupBy("genre").agg(F.max("duration").alias("max_duration"))
    return preview(
        max_durations.filter(col("max_duration") > minutes_above).orderBy("genre"),
        limit,
    )


def avg_metascore_by_year(
    movies_clean: DataFrame, writer_titles: DataFrame, *, limit: int | None = None
) -> DataFrame:
    """Compute the mean metascore per year, weighting each film by its number of cleaned writer rows."""
    metascores = movies_clean.filter("metascore IS NOT NULL").select(
        "title_id", "year", "metascore"
    )
    films = spread_join(
        metascores,
        writer_titles.groupBy("title_id").agg(F.sum("count").alias("count")),
        "title_id",
    )
    avg_scores = films.groupBy("year").agg(
        weighted.mean(col("metascore"), col("count")).alias("avg_metascore")
    )
    return preview(avg_scores.orderBy("year"), limit)


def low_votes_by_title(
    ratings: DataFrame, *, foreign_votes_above: int = 1000, limit: int | None = None
) -> DataFrame:
    """Count votes of five or less per title, over ratings with more than `foreign_votes_above` non-US votes.

    A ratings row with a null in any of the five counts does not contribute to the sum.
    """
    low_votes = expr(" + ".join(f"votes_{score}" for score in range(1, 6)))
    eligible_ratings = ratings.filter(col("non_us_voters_votes") > foreign_votes_above)
    return preview(
        eligible_ratings.groupBy("title_id").agg(F.sum(low_votes).alias("total_votes")),
        limit,
    )


def max_ratings_by_writer(
    people: DataFrame, writer_movie: DataFrame, ratings: DataFrame
) -> DataFrame:
    """Return the maximum US and non-US ratings per writer name, for writers with known birth and death years.

    Produces the same rows as the `v_max_ratings_per_writer` view without using the `writers_clean` table, by
    rolling up the maximums by title, then person, then name.
    """
    max_exprs = [
        F.max(column).alias(column) for column in ("max_us_rating", "max_non_us_rating")
    ]
    scores = ratings.selectExpr(
        "title_id",
        "us_voters_rating max_us_rating",
        "non_us_voters_rating max_non_us_rating",
    )
    max_by_title = scores.groupBy("title_id").agg(*max_exprs)
    max_by_person = (
        spread_join(writer_movie, max_by_title, "title_id")
        .groupBy("name_id")
        .agg(*max_exprs)
    )
    names = filter_not_null(people, LIFE_YEARS).select("name_id", "name")
    return spread_join(names, max_by_person, "name_id").groupBy("name").agg(*max_exprs)


def critic_reviews_above_user_avg(
    movies_clean: DataFrame, writer_titles: DataFrame, *, limit: int | None = None
) -> DataFrame:
    """Return each year's distinct critic review counts that exceed the mean user review count of all cleaned films.

    Only films with a cleaned writer row are listed.
    """
    threshold = movies_clean.agg(avg("reviews_from_users")).scalar()
    films = semi_join(
        movies_clean.select("title_id", "year", "reviews_from_critics"),
        writer_titles,
        "title_id",
    )
    review_counts = (
        films.filter(col("reviews_from_critics") > threshold)
        .drop("title_id")
        .distinct()
    )
    return preview(review_counts.orderBy("year", "reviews_from_critics"), limit)


def genres_below_avg_budget(
    movies_clean: DataFrame, *, limit: int | None = None
) -> DataFrame:
    """Return genres whose mean US income is below the mean budget of all cleaned films."""
    threshold = movies_clean.agg(avg("budget")).scalar()
    genre_stats = movies_clean.groupBy("genre").agg(
        avg("usa_gross_income").alias("avg_usa_gross_income"),
        avg("budget").alias("avg_budget"),
    )
    return preview(
        genre_stats.filter(col("avg_usa_gross_income") < threshold).orderBy("genre"),
        limit,
    )


def titles_above_avg_vote(
    movies_clean: DataFrame, ratings: DataFrame, *, limit: int | None = None
) -> DataFrame:
    """Return cleaned films whose average vote is above the mean vote across all ratings, sorted by title."""
    threshold = ratings.agg(avg("mean_vote")).scalar()
    above_avg_films = movies_clean.filter(
        col("avg_votes") - threshold > _VOTE_TOLERANCE
    )
    return preview(
        sort_rows(
            above_avg_films.select("title_id", "title", "avg_votes"),
            "title",
            "title_id",
            "avg_votes",
        ),
        limit,
    )


def genres_rated_lower_in_us(
    movies_clean: DataFrame,
    ratings: DataFrame,
    *,
    against_best_genre: bool = False,
    limit: int | None = None,
) -> DataFrame:
    """Return genres whose mean US rating is below their mean non-US rating.

    If `against_best_genre` is set, compare against the highest mean non-US rating of any genre instead.
    """
    films = movies_clean.select("title_id", "genre", "duration")
    genre_stats = (
        with_rating_stats(films, ratings, "non_us_voters_rating", "us_voters_rating")
        .groupBy("genre")
        .agg(
            weighted.mean(col("duration"), col("ratings")).alias("avg_duration"),
            weighted.pooled_mean(col("non_us_voters_rating")).alias(
                "non_us_rating_avg"
            ),
            weighted.pooled_mean(col("us_voters_rating")).alias("us_rating_avg"),
        )
    )
    threshold = (
        genre_stats.agg(F.max("non_us_rating_avg")).scalar()
        if against_best_genre
        else col("non_us_rating_avg")
    )
    return preview(
        genre_stats.filter(threshold - col("us_rating_avg") > _VOTE_TOLERANCE).orderBy(
            "genre"
        ),
        limit,
    )


def ratings_by_audience(movies: DataFrame, ratings: DataFrame) -> DataFrame:
    """Compare each voter group's rating with the overall rating of the same films, per individual genre.

    Both ratings are weighted by the group's vote count. A title counts once in each genre listed on any of its rows.
    """
    title_genres = movies.select(
        "title_id", explode(split_list(col("genre"), LIST_SEPARATOR)).alias("genre")
    )

    def build_totals_expr(group: str) -> str:
        votes = f"if({group}_votes > 0 AND {group}_avg_vote IS NOT NULL AND mean_vote IS NOT NULL, {group}_votes, NULL)"
        sums = f"sum({votes}) AS votes, sum({votes} * {group}_avg_vote) AS own, sum({votes} * mean_vote) AS overall"
        return f"struct('{group}' AS voter_group, {sums})"

    title_totals = ratings.groupBy("title_id").agg(
        expr(f"array({', '.join(map(build_totals_expr, VOTER_GROUPS))}) AS groups")
    )
    genre_ratings = spread_join(
        title_genres.filter("genre != ''").distinct(),
        title_totals,
        "title_id",
        count_in=movies,
    )
    return (
        genre_ratings.select("genre", inline("groups"))
        .filter("votes IS NOT NULL")
        .groupBy("genre", "voter_group")
        .agg(
            count("*").alias("titles"),
            F.sum("votes").alias("votes"),
            (F.sum("own") / F.sum("votes")).alias("group_rating"),
            (F.sum("overall") / F.sum("votes")).alias("overall_rating"),
        )
    )


def duration_by_decade(
    movies: DataFrame, *, minutes: tuple[int, int] = MID_LENGTH_MINUTES
) -> DataFrame:
    """Return film count and exact median duration per decade, plus count, share and mean for films within `minutes`."""
    valid_films = movies.filter("year IS NOT NULL AND duration IS NOT NULL")
    histogram = valid_films.groupBy(
        expr("year - pmod(year, 10) AS decade"), "duration"
    ).count()
    mid_length_weight = when(
        is_strictly_between(col("duration"), minutes), col("count")
    )
    film_count = F.sum("count")
    mid_length_count = zeroifnull(F.sum(mid_length_weight))
    return (
        exact_median(histogram, "decade", "duration", "count")
        .groupBy("decade")
        .agg(
            film_count.alias("films"),
            F.max("median").alias("median_duration"),
            mid_length_count.alias("mid_films"),
            (mid_length_count / film_count).alias("mid_share"),
            weighted.mean(col("duration"), mid_length_weight).alias("avg_mid_duration"),
        )
    )
