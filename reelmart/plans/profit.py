"""Plans that analyze film profitability. They use only films whose budget and income are in dollars."""

from typing import Any

from pyspark.sql import DataFrame, SparkSession

from reelmart.analytics import flop_model, profit
from reelmart.modeling.lineage import Tables


def biggest_flops(spark: SparkSession, data_dir: str, **options: Any) -> DataFrame:
    """Return the twelve films with the largest losses."""
    return profit.biggest_flops(
        Tables(spark, data_dir).modeled("movies_geo"), **options
    )


def profit_correlations(
    spark: SparkSession, data_dir: str, **options: Any
) -> DataFrame:
    """Correlate film profit with budget and with rating."""
    tables = Tables(spark, data_dir)
    return profit.profit_correlations(
        tables.modeled("movies_clean"), tables.modeled("ratings"), **options
    )


def fit_profit_model(spark: SparkSession, data_dir: str, **options: Any) -> DataFrame:
    """Fit a regression of profit on budget and rating."""
    tables = Tables(spark, data_dir)
    return profit.fit_profit_model(
        tables.modeled("movies_clean"), tables.modeled("ratings"), **options
    )


def actor_profit_and_rating(
    spark: SparkSession, data_dir: str, **options: Any
) -> DataFrame:
    """Compute the film count, mean profit and mean rating for each actor."""
    tables = Tables(spark, data_dir)
    films = tables.modeled("movies_clean")
    ratings = tables.modeled("ratings")
    return profit.actor_profit_and_rating(
        tables.modeled("actor_movie"), films, ratings, **options
    )


def star_effect_on_profit(
    spark: SparkSession, data_dir: str, **options: Any
) -> DataFrame:
    """Compare film profit and rating by how established the best-known cast member was at release."""
    tables = Tables(spark, data_dir)
    movies = tables.modeled("movies")
    movies_clean = tables.modeled("movies_clean")
    return profit.star_effect_on_profit(
        movies, movies_clean, tables.staged("title_principals"), **options
    )


def predict_flops(spark: SparkSession, data_dir: str, **options: Any) -> DataFrame:
    """Train a flop classifier (income below budget) on films before 2010 and score the later films."""
    return flop_model.predict_flops(
        Tables(spark, data_dir).modeled("movies_clean"), **options
    )
