"""Row-level listing queries. `limit` caps the row count for previews and is off by default.

`count_in` is a pair of tables, one for each side of a join, that are cheaper to scan for that side's hot keys.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from reelmart.operators.joins import ROW_WEIGHT, spread_join, two_sided_salted_join
from reelmart.operators.rows import preview, sort_rows
from reelmart.schemas import RATING_AUDIENCES, RATING_TOTALS, VOTER_GROUPS

MID_LENGTH_MINUTES = (70, 120)

CountIn = tuple[DataFrame, DataFrame] | None

# Film-level credit columns, dropped from listings that join films to people.
_FILM_CREDIT_COLUMNS = ("production_company", "actors")


def is_strictly_between(value: Column, bounds: tuple[float, float]) -> Column:
    """Check whether a value lies between two bounds, both exclusive."""
    return (value > bounds[0]) & (value < bounds[1])


def mid_length_movies(
    movies: DataFrame, *, minutes: tuple[int, int] = MID_LENGTH_MINUTES
) -> DataFrame:
    """Return films with a duration strictly within `minutes`, sorted by publication date as a string."""
    return sort_rows(
        movies.filter(is_strictly_between(col("duration"), minutes)),
        "date_published",
        "title_id",
    )


def people_with_divorces(
    people: DataFrame, *, divorces: tuple[int, int] = (0, 4)
) -> DataFrame:
    """Return people with a divorce count strictly within `divorces`, sorted by name."""
    return sort_rows(
        people.filter(is_strictly_between(col("divorces"), divorces)), "name", "name_id"
    )


def mid_rated_titles(
    ratings: DataFrame, *, mean_vote: tuple[float, float] = (4.0, 6.0)
) -> DataFrame:
    """Return ratings with a mean vote strictly within `mean_vote`, sorted by vote count."""
    return sort_rows(
        ratings.filter(is_strictly_between(col("mean_vote"), mean_vote)),
        "total_votes",
        "title_id",
    )


def credits_for_job(
    credits: DataFrame, *, category: str = "writer", job: str = "dialogue"
) -> DataFrame:
    """Return credits that exactly match `category` and `job`, sorted by title ID."""
    return sort_rows(
        credits.filter((col("category") == category) & (col("job") == job)),
        "title_id",
        "name_id",
    )


def popular_movies_of_year(
    movies: DataFrame,
    ratings: DataFrame,
    *,
    year: int = 1965,
    votes_above: int = 3000,
    limit: int | None = None,
) -> DataFrame:
    """Join films from `year` to their ratings with more than `votes_above` votes."""
    popular_ratings = ratings.filter(col("total_votes") > votes_above)
    return preview(
        _join_ratings(movies.filter(col("year") == year), popular_ratings, "title"),
        limit,
    )


def top_rated_in_genre(
    movies: DataFrame,
    ratings: DataFrame,
    *,
    genre: str = "Horror",
    vote_above: float = 8,
    limit: int | None = None,
) -> DataFrame:
    """Join films that exactly match `genre` to their ratings with a mean vote above `vote_above`."""
    high_ratings = ratings.filter(col("mean_vote") > vote_above)
    return preview(
        _join_ratings(movies.filter(col("genre") == genre), high_ratings, "title"),
        limit,
    )


def people_using_birth_name(
    movies: DataFrame,
    role_table: DataFrame,
    *,
    country: str | None = None,
    limit: int | None = None,
    count_in: CountIn = None,
) -> DataFrame:
    """Join films to the people in a role table whose name equals their birth name.

    `country` is matched against the whole country string, so it excludes co-productions.
    """
    films = movies if country is None else movies.filter(col("country") == country)
    films = films.drop(*_FILM_CREDIT_COLUMNS)
    people = role_table.filter("name = birth_name")
    return preview(
        two_sided_salted_join(
            films, people, "title_id", spread_by=("title", "name"), count_in=count_in
        ),
        limit,
    )


def recent_directors_no_death_year(
    movies: DataFrame,
    directors: DataFrame,
    *,
    after_year: int = 2015,
    limit: int | None = None,
    all_names: DataFrame | None = None,
) -> DataFrame:
    """Join films after `after_year` to director rows with a null death year, matching on director name.

    A film whose director matches no row at all appears once, with null person columns. Matched and unmatched films
    are computed separately because an outer join could not split the rows of a hot director key.
    `directors` may omit rows with a death year if `all_names` provides every row's `name` with its `count`.
    """
    films = movies.filter(col("year") > after_year).drop(
        "title_id", *_FILM_CREDIT_COLUMNS
    )
    living_directors = directors.filter("death_year IS NULL").withColumn(
        "director", col("name")
    )
    name_counts = all_names or directors.selectExpr("name", "1L AS count")
    key_weights = name_counts.selectExpr("name AS director", f"count AS {ROW_WEIGHT}")
    matched = two_sided_salted_join(
        films,
        living_directors,
        "director",
        spread_by=("title", "title_id"),
        count_in=(films, key_weights),
    )
    unmatched = spread_join(
        films, key_weights.select("director").distinct(), "director", "left_anti"
    )
    combined = matched.unionByName(unmatched, allowMissingColumns=True)
    return preview(
        combined.select(*films.columns, *directors.drop("title_id").columns), limit
    )


def writers_rated_abroad(
    writers: DataFrame,
    ratings: DataFrame,
    *,
    rating_above: float = 5,
    limit: int | None = None,
    count_in: CountIn = None,
) -> DataFrame:
    """Join writer rows to their film's ratings where the non-US rating is above `rating_above`."""
    high_ratings = ratings.filter(col("non_us_voters_rating") > rating_above)
    return preview(_join_ratings(writers, high_ratings, "name", count_in), limit)


def _join_ratings(
    df: DataFrame, ratings: DataFrame, salt_column: str, count_in: CountIn = None
) -> DataFrame:
    """Join `df` to ratings on `title_id`, packing the voter group metrics into two arrays in `VOTER_GROUPS` order."""
    array_exprs = [
        f"array({', '.join(f'{group}_{metric}' for group in VOTER_GROUPS)}) AS group_{metric}"
        for metric in ("avg_vote", "votes")
    ]
    joined = two_sided_salted_join(
        df,
        ratings,
        "title_id",
        spread_by=(salt_column, "total_votes"),
        count_in=count_in,
    )
    return joined.selectExpr(
        *df.columns, *RATING_TOTALS, *array_exprs, *RATING_AUDIENCES
    )
