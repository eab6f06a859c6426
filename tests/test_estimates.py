"""Tests that compare approximate and predictive plans with exact values or held-out labels."""

from bisect import bisect_left, bisect_right

import pandas as pd
import pytest
from pyspark.sql.functions import expr

from reelmart import schemas
from reelmart.analytics.flop_model import predict_flops
from reelmart.modeling.lineage import Tables
from reelmart.plans import checks, profit
from reelmart.plans.sql import crosscheck_sql
from tests.support import assert_same_rows, make_df, run_sql, collect_tuples

LATER_DOLLAR_FILMS = f"""
    SELECT title_id, year, budget > worlwide_gross_income AS is_flop, coalesce(-avg_votes, -99) AS low_vote
    FROM ({crosscheck_sql("clean_movies")})
    WHERE budget_currency = '$' AND worlwide_gross_income_currency = '$' AND year >= 2010
"""


def test_approx_distinct_counts_are_within_five_percent(spark, data_dir):
    estimates = collect_tuples(checks.approx_key_cardinality(spark, data_dir))
    assert len({row[:2] for row in estimates}) == len(estimates) == 5
    for table, column, row_count, estimate in estimates:
        [(expected_count, distinct_count)] = collect_tuples(
            run_sql(data_dir, f"SELECT count(*), count(DISTINCT {column}) FROM {table}")
        )
        assert row_count == expected_count
        assert estimate == pytest.approx(
            distinct_count, rel=0.05, abs=2 if distinct_count else 0
        )


def test_budget_quantiles_are_within_one_percent_rank_error(spark, data_dir):
    query = """
        SELECT split_part(budget, ' ', 1), list_sort(list(split_part(budget, ' ', 2)::BIGINT))
        FROM (SELECT DISTINCT * FROM movies WHERE regexp_full_match(budget, '[^ ]* [+-]?[0-9]{1,18}'))
        GROUP BY 1
    """
    budgets = dict(collect_tuples(run_sql(data_dir, query)))
    actual = collect_tuples(checks.approx_budget_quantiles(spark, data_dir))
    assert sorted(row[:2] for row in actual) == sorted(
        (currency, len(amounts)) for currency, amounts in budgets.items()
    )
    for currency, film_count, *estimates in actual:
        amounts = budgets[currency]
        assert estimates == sorted(estimates) and set(estimates) <= set(amounts)
        for quantile, estimate in zip((0.25, 0.5, 0.75, 0.95), estimates, strict=True):
            assert bisect_left(amounts, estimate) <= (quantile + 0.01) * film_count
            assert bisect_right(amounts, estimate) >= (quantile - 0.01) * film_count


def compute_roc_auc(labels: pd.Series, scores: pd.Series) -> float:
    positives = labels.sum()
    return (scores.rank()[labels].sum() - positives * (positives + 1) / 2) / (
        positives * (len(labels) - positives)
    )


def test_every_held_out_dollar_film_is_scored(spark, data_dir):
    scored = profit.predict_flops(spark, data_dir)
    assert_same_rows(
        scored.drop("flop_probability"),
        run_sql(data_dir, LATER_DOLLAR_FILMS).drop_columns("low_vote"),
    )
    assert all(
        0 <= probability <= 1
        for (probability,) in collect_tuples(scored.select("flop_probability"))
    )


@pytest.mark.parametrize("size", ["medium_data", "large_data"])
def test_flop_model_auc_is_comparable_to_vote_baseline(spark, request, size):
    assert_flop_auc_near_baseline(spark, request.getfixturevalue(size))


def assert_flop_auc_near_baseline(spark, data_dir):
    scored = profit.predict_flops(spark, data_dir).toPandas()
    films = run_sql(data_dir, LATER_DOLLAR_FILMS).to_pandas()
    baseline = compute_roc_auc(films.is_flop, films.low_vote)
    assert compute_roc_auc(scored.is_flop, scored.flop_probability) >= baseline - 0.02


def test_held_out_incomes_do_not_leak_into_predictions(spark, medium_data):
    films = Tables(spark, medium_data).modeled("movies_clean")
    zeroed_incomes = {
        name: expr(f"if(year >= 2010, 0, {name})")
        for name in ("usa_gross_income", "worlwide_gross_income")
    }
    assert_same_rows(
        predict_flops(films.withColumns(zeroed_incomes)).drop("is_flop"),
        predict_flops(films).drop("is_flop"),
    )


def test_training_data_without_flops_predicts_smoothed_base_rate(spark):
    profitable_film = {
        "budget_currency": "$",
        "budget": 1,
        "worlwide_gross_income_currency": "$",
        "worlwide_gross_income": 2,
    }
    films = make_df(
        spark,
        schemas.MOVIES_CLEAN,
        [{**profitable_film, "year": year} for year in (1990, 2009, 2010, None)],
    )
    assert collect_tuples(predict_flops(films)) == [(None, 2010, False, 0.25)]
