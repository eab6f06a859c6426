"""Plans that return row-level listings."""

from typing import Any

from pyspark.sql import DataFrame, SparkSession

from reelmart.analytics import listings
from reelmart.modeling.lineage import Tables


def mid_length_movies(spark: SparkSession, data_dir: str, **options: Any) -> DataFrame:
    """List the staged films longer than 70 and shorter than 120 minutes, ordered by publication date."""
    return listings.mid_length_movies(
        Tables(spark, data_dir).staged("movies"), **options
    )


def people_with_divorces(
    spark: SparkSession, data_dir: str, **options: Any
) -> DataFrame:
    """List the staged people with one to three divorces, ordered by name."""
    return listings.people_with_divorces(
        Tables(spark, data_dir).staged("people"), **options
    )


def mid_rated_titles(spark: SparkSession, data_dir: str, **options: Any) -> DataFrame:
    """List the staged ratings with a mean vote above 4 and below 6, ordered by vote count."""
    return listings.mid_rated_titles(
        Tables(spark, data_dir).staged("ratings"), **options
    )


def dialogue_writers(spark: SparkSession, data_dir: str, **options: Any) -> DataFrame:
    """List the staged credits of dialogue writers, ordered by film."""
    return listings.credits_for_job(
        Tables(spark, data_dir).staged("title_principals"), **options
    )


def popular_movies_of_year(
    spark: SparkSession, data_dir: str, **options: Any
) -> DataFrame:
    """List a given year's films with high vote counts, along with their ratings."""
    tables = Tables(spark, data_dir)
    return listings.popular_movies_of_year(
        tables.modeled("movies"), tables.modeled("ratings"), **options
    )


def top_rated_in_genre(spark: SparkSession, data_dir: str, **options: Any) -> DataFrame:
    """List the highly rated films in a given genre, along with their ratings."""
    tables = Tables(spark, data_dir)
    return listings.top_rated_in_genre(
        tables.modeled("movies"), tables.modeled("ratings"), **options
    )


def actors_using_birth_name(
    spark: SparkSession, data_dir: str, **options: Any
) -> DataFrame:
    """List films with their actors who work under their birth name."""
    return _list_people_using_birth_name(Tables(spark, data_dir), "actor", **options)


def us_writers_using_birth_name(
    spark: SparkSession, data_dir: str, **options: Any
) -> DataFrame:
    """List US-only films with their writers who work under their birth name."""
    return _list_people_using_birth_name(
        Tables(spark, data_dir), "writer", country="USA", **options
    )


def recent_directors_no_death_year(
    spark: SparkSession, data_dir: str, **options: Any
) -> DataFrame:
    """List recent films whose director, matched by name, has no recorded death year."""
    tables = Tables(spark, data_dir)
    living_directors = tables.role_rows("director", "death_year IS NULL")
    names = tables.role_names("director")
    return listings.recent_directors_no_death_year(
        tables.modeled("movies"), living_directors, all_names=names, **options
    )


def writers_rated_abroad(
    spark: SparkSession, data_dir: str, **options: Any
) -> DataFrame:
    """List the writers and ratings of films rated highly by non-US voters."""
    tables = Tables(spark, data_dir)
    key_sources = _credited_titles(tables, "writer"), tables.with_copies("ratings")
    return listings.writers_rated_abroad(
        tables.modeled("writers"),
        tables.modeled("ratings"),
        count_in=key_sources,
        **options,
    )


def _list_people_using_birth_name(
    tables: Tables, role: str, **options: Any
) -> DataFrame:
    people = tables.role_rows(role, "name = birth_name")
    key_sources = tables.with_copies("movies"), _credited_titles(tables, role)
    return listings.people_using_birth_name(
        tables.modeled("movies"), people, count_in=key_sources, **options
    )


def _credited_titles(tables: Tables, role: str) -> DataFrame:
    """Return the cheapest table for counting a role's hot title keys: the role table if stored, else its bridge."""
    return tables.modeled(
        f"{role}s" if tables.is_stored(f"{role}s") else f"{role}_movie"
    )
