"""Plans that summarize the film catalog.

Plans that define a reporting view also publish it: persistently if given a `warehouse`, otherwise as a temporary view.
"""

from typing import Any

from pyspark.sql import DataFrame, SparkSession

from reelmart.analytics import summaries, views
from reelmart.modeling.lineage import Tables
from reelmart.operators.rows import preview
from reelmart.sources.warehouse import Warehouse
from reelmart.workflows.reporting import publish_single_view


def avg_budget_by_language(
    spark: SparkSession, data_dir: str, **options: Any
) -> DataFrame:
    """Find the languages whose films have a mean budget above one million."""
    return summaries.avg_budget_by_language(
        Tables(spark, data_dir).modeled("movies_clean"), **options
    )


def max_duration_by_genre(
    spark: SparkSession, data_dir: str, **options: Any
) -> DataFrame:
    """Compute the maximum duration per genre for films with a cleaned actor row, keeping those over 80 minutes."""
    tables = Tables(spark, data_dir)
    films = tables.with_copies("movies_clean")
    actors = tables.role_titles("actor", cleaned=True)
    return summaries.max_duration_by_genre(films, actors, **options)


def avg_metascore_by_year(
    spark: SparkSession, data_dir: str, **options: Any
) -> DataFrame:
    """Compute the mean metascore per year, weighted by each film's number of cleaned writer rows."""
    tables = Tables(spark, data_dir)
    films = tables.modeled("movies_clean")
    writers = tables.role_titles("writer", cleaned=True)
    return summaries.avg_metascore_by_year(films, writers, **options)


def low_votes_by_title(spark: SparkSession, data_dir: str, **options: Any) -> DataFrame:
    """Count the votes with a score of five or less for titles with many non-US voters."""
    return summaries.low_votes_by_title(
        Tables(spark, data_dir).modeled("ratings"), **options
    )


def critic_reviews_above_user_avg(
    spark: SparkSession, data_dir: str, **options: Any
) -> DataFrame:
    """List the critic review counts that exceed the mean user review count, by year."""
    tables = Tables(spark, data_dir)
    films = tables.modeled("movies_clean")
    writers = tables.role_titles("writer", cleaned=True)
    return summaries.critic_reviews_above_user_avg(films, writers, **options)


def genres_below_avg_budget(
    spark: SparkSession, data_dir: str, **options: Any
) -> DataFrame:
    """Find the genres whose mean US income is below the mean budget of all films."""
    return summaries.genres_below_avg_budget(
        Tables(spark, data_dir).modeled("movies_clean"), **options
    )


def titles_above_avg_vote(
    spark: SparkSession, data_dir: str, **options: Any
) -> DataFrame:
    """List the cleaned films whose average vote exceeds the mean vote across all ratings."""
    tables = Tables(spark, data_dir)
    return summaries.titles_above_avg_vote(
        tables.modeled("movies_clean"), tables.modeled("ratings"), **options
    )


def genres_rated_lower_in_us(
    spark: SparkSession, data_dir: str, **options: Any
) -> DataFrame:
    """Find the genres that US voters rate lower than non-US voters do."""
    tables = Tables(spark, data_dir)
    return summaries.genres_rated_lower_in_us(
        tables.modeled("movies_clean"), tables.modeled("ratings"), **options
    )


def duration_by_decade(spark: SparkSession, data_dir: str, **options: Any) -> DataFrame:
    """Summarize film duration and the share of mid-length films by decade."""
    return summaries.duration_by_decade(
        Tables(spark, data_dir).modeled("movies"), **options
    )


def ratings_by_audience(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each genre's ratings by voter gender and age group with the overall rating of the same films."""
    tables = Tables(spark, data_dir)
    return summaries.ratings_by_audience(
        tables.with_copies("movies"), tables.modeled("ratings")
    )


def income_vs_budget_by_genre(
    spark: SparkSession,
    data_dir: str,
    *,
    limit: int | None = None,
    warehouse: Warehouse | None = None,
    **options: Any
) -> DataFrame:
    """Compare mean US income with mean budget for the genres that earn more than 60,000 on average."""
    genres = _publish_film_view(
        views.INCOME_VS_BUDGET, spark, data_dir, warehouse, **options
    )
    return preview(
        genres.withColumnRenamed("avg_gross_income", "avg_usa_gross_income"), limit
    )


def genres_above_avg_budget(
    spark: SparkSession, data_dir: str, *, warehouse: Warehouse | None = None
) -> DataFrame:
    """Find the genres whose mean US income exceeds the mean budget of all films."""
    return _publish_film_view(views.GENRES_ABOVE_AVG_BUDGET, spark, data_dir, warehouse)


def max_ratings_by_writer(
    spark: SparkSession,
    data_dir: str,
    *,
    limit: int | None = None,
    warehouse: Warehouse | None = None
) -> DataFrame:
    """Compute the maximum US and non-US rating per writer name."""
    if warehouse:
        return preview(
            publish_single_view(views.MAX_RATINGS_PER_WRITER, data_dir, warehouse),
            limit,
        )
    tables = Tables(spark, data_dir)
    credits = tables.modeled("writer_movie")
    ratings = tables.with_copies("ratings")
    writers = summaries.max_ratings_by_writer(tables.staged("people"), credits, ratings)
    writers.createOrReplaceTempView(views.MAX_RATINGS_PER_WRITER.name)
    return preview(writers, limit)


def _publish_film_view(
    view: views.View,
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None,
    **parameters: Any
) -> DataFrame:
    if warehouse:
        return publish_single_view(view, data_dir, warehouse, **parameters)
    return view.publish(
        {"movies_clean": Tables(spark, data_dir).modeled("movies_clean")}, **parameters
    )
