"""Predict flops (films that earn less than their budget) using logistic regression on non-income features."""

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    exp,
    expr,
    greatest,
    least,
    lit,
    log10,
    zeroifnull,
)

from reelmart.analytics.profit import DOLLAR, films_with_profit
from reelmart.sources.scratch import materialize

# L2 regularization strength in pseudo-observations. It stabilizes small training sets and weakens as they grow.
_PRIOR_FILMS = 4.0


def predict_flops(
    movies_clean: DataFrame, *, first_scored_year: int = 2010, currency: str = DOLLAR
) -> DataFrame:
    """Train on films before `first_scored_year`; return `flop_probability` and the true label from that year on."""
    films = materialize(
        films_with_profit(movies_clean, currency).select(
            "title_id",
            "year",
            (col("profit") < 0).alias("is_flop"),
            _build_features().alias("features"),
        )
    )
    probability = _fit_flop_model(films.filter(col("year") < first_scored_year))
    scoring_data = films.filter(col("year") >= first_scored_year)
    return scoring_data.select(
        "title_id", "year", "is_flop", probability.alias("flop_probability")
    )


def _fit_flop_model(training_data: DataFrame) -> Column:
    """Fit the model and return flop probability as an expression over `features`, so executors don't need the model."""
    film_count, flop_count = training_data.agg(count("*"), count_if("is_flop")).first()
    if flop_count in (0, film_count):
        # With fewer than two classes, fall back to the Laplace-smoothed flop rate.
        return lit((flop_count + 1) / (film_count + 2))

    features = col("features")
    examples = training_data.select(
        array_to_vector(features).alias("features"), expr("double(is_flop) AS label")
    )
    model = LogisticRegression(
        regParam=_PRIOR_FILMS / film_count, standardization=False, tol=1e-4
    ).fit(examples)
    log_odds = sum(
        features[index] * weight
        for index, weight in enumerate(model.coefficients.toArray().tolist())
    )
    return 1 / (1 + exp(-model.intercept - log_odds))


def _build_features() -> Column:
    """Build an array of centered, scaled features: average vote, metascore, log budget, log vote count and duration."""
    return array(
        _scale_feature(col("avg_votes"), typical=6, unit=0.5),
        _scale_feature(col("metascore"), typical=55, unit=40),
        _scale_feature(log10("budget"), typical=7, unit=2),
        _scale_feature(log10("votes"), typical=3, unit=2),
        _scale_feature(col("duration"), typical=100, unit=100),
    )


def _scale_feature(value: Column, *, typical: float, unit: float) -> Column:
    """Center `value` on `typical`, divide by `unit` and clip to [-10, 10]. Nulls are imputed with `typical`."""
    return greatest(
        lit(-10.0), least(lit(10.0), zeroifnull((value - float(typical)) / unit))
    )
