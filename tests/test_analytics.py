"""Hand-computed cases for error-prone rules, plus tests of query options."""

import numpy as np
import pytest

from reelmart import schemas
from reelmart.analytics import profit, summaries
from reelmart.modeling.cleaning import repair_death_reasons, split_countries
from reelmart.modeling.films import role_table
from reelmart.modeling.lineage import Tables
from reelmart.plans.registry import PLANS
from reelmart.plans.sql import crosscheck_sql
from tests.support import (
    SKEW_JOIN_SETTINGS,
    assert_same_rows,
    make_df,
    run_sql,
    settings,
    collect_tuples,
)


def dollar_film(title_id, budget, income):
    currencies = {"budget_currency": "$", "worlwide_gross_income_currency": "$"}
    return {
        "title_id": title_id,
        "budget": budget,
        "worlwide_gross_income": income,
        **currencies,
    }


def fit(spark, films, votes):
    ratings = make_df(
        spark,
        schemas.RATINGS,
        [{"title_id": title, "mean_vote": vote} for title, vote in votes],
    )
    return tuple(
        profit.fit_profit_model(
            make_df(spark, schemas.MOVIES_CLEAN, films), ratings
        ).first()
    )


def test_countries_are_split_and_normalized(spark):
    expected = {
        "USA": ("United States", None),
        "Peru, UK, USA": ("Peru", "United Kingdom, United States"),
        "USA, ": ("United States", None),
        **{text: (text, None) for text in ["Ukraine", "USA,UK", "usa", "", None]},
    }
    films = make_df(
        spark, schemas.MOVIES_CLEAN, [{"country": text} for text in expected]
    )
    assert collect_tuples(
        split_countries(films).select("country", "other_countries")
    ) == list(expected.values())


def test_duplicate_credits_get_unique_keys_and_actress_category_is_opt_in(spark):
    people = make_df(spark, schemas.PEOPLE, [{"name_id": "p"}] * 2)
    categories = ["actor", "actor", "actress", "Actor"]
    credits = make_df(
        spark,
        schemas.TITLE_PRINCIPALS,
        [{"name_id": "p", "category": name} for name in categories],
    )
    assert len(set(collect_tuples(role_table(people, credits, "actor")))) == 4
    assert (
        len(
            set(
                collect_tuples(
                    role_table(people, credits, "actor", ["actor", "actress"])
                )
            )
        )
        == 6
    )


def test_role_keys_are_independent_of_join_strategy(spark, awkward_data):
    broadcast_rows = collect_tuples(Tables(spark, awkward_data).modeled("writers"))
    with settings(spark, {**SKEW_JOIN_SETTINGS, "spark.sql.shuffle.partitions": "5"}):
        assert_same_rows(Tables(spark, awkward_data).modeled("writers"), broadcast_rows)


def test_repair_death_reasons_changes_no_rows_on_rerun(spark, awkward_data):
    repaired = repair_death_reasons(Tables(spark, awkward_data).staged("people"))
    assert not repaired.filter("repaired").isEmpty()
    assert repair_death_reasons(repaired).filter("repaired").isEmpty()


def test_metascores_are_weighted_by_writer_rows(spark):
    scores = {"two": 90.0, "one": 30.0, "none": 0.0}
    films = make_df(
        spark,
        schemas.MOVIES_CLEAN,
        [{"title_id": id_, "metascore": score} for id_, score in scores.items()],
    )
    writers = make_df(spark, "title_id string, count long", [("two", 2), ("one", 1)])
    assert collect_tuples(summaries.avg_metascore_by_year(films, writers)) == [
        (None, 70.0)
    ]


def test_genres_can_be_compared_with_highest_non_us_genre_rating(spark):
    votes = {"low": (5.0, 6.0), "even": (7.0, 7.0), "best": (9.0, 8.0)}
    films = make_df(
        spark,
        schemas.MOVIES_CLEAN,
        [{"title_id": genre, "genre": genre} for genre in votes],
    )
    schema = "title_id string, us_voters_rating double, non_us_voters_rating double"
    ratings = make_df(spark, schema, [(genre, *pair) for genre, pair in votes.items()])
    for against_best_genre, expected in {
        False: [("low",)],
        True: [("even",), ("low",)],
    }.items():
        lower_rated = summaries.genres_rated_lower_in_us(
            films, ratings, against_best_genre=against_best_genre
        )
        assert collect_tuples(lower_rated.select("genre")) == expected


def test_profit_model_matches_least_squares_fit(spark):
    rng = np.random.default_rng(2)
    budgets, incomes = rng.integers(10**5, 10**8, (2, 30)).tolist()
    votes = [
        (film, float(rng.integers(10, 100)) / 10)
        for film in rng.integers(0, 30, 70).tolist()
    ]
    design_matrix = np.array([(1, budgets[film], vote) for film, vote in votes])
    profits = np.array([incomes[film] - budgets[film] for film, _ in votes])
    coefficients, [squared_error], *_ = np.linalg.lstsq(design_matrix, profits)

    films = [dollar_film(str(film), budgets[film], incomes[film]) for film in range(30)]
    actual = fit(spark, films, [(str(film), vote) for film, vote in votes])
    assert actual == pytest.approx(
        (70, *coefficients, 1 - squared_error / (70 * profits.var())), rel=1e-7
    )


@pytest.mark.parametrize("votes", [[6.1, 6.1, 6.1], [0.1, 0.2, 0.3], [5.0, 7.0, None]])
def test_profit_model_is_null_without_unique_solution(spark, votes):
    films = [
        dollar_film("a", 100, 7),
        dollar_film("b", 200, 900),
        dollar_film("c", 300, 50),
    ]
    assert fit(spark, films, zip("abc", votes, strict=True))[1:] == (
        None,
        None,
        None,
        None,
    )


def test_profit_model_fits_constant_profit_with_null_r_squared(spark):
    films = [
        dollar_film("a", 100, 105),
        dollar_film("b", 200, 205),
        dollar_film("c", 300, 305),
    ]
    assert fit(spark, films, [("a", 1.0), ("b", 9.0), ("c", 2.0)]) == pytest.approx(
        (3, 5, 0, 0, None)
    )


@pytest.mark.parametrize(
    "name",
    [
        *[
            "avg_budget_by_language",
            "max_duration_by_genre",
            "avg_metascore_by_year",
            "income_vs_budget_by_genre",
        ],
        *[
            "critic_reviews_above_user_avg",
            "genres_below_avg_budget",
            "titles_above_avg_vote",
        ],
        "genres_rated_lower_in_us",
    ],
)
def test_limit_returns_first_rows_of_sorted_result(spark, small_data, name):
    assert_same_rows(
        PLANS[name](spark, small_data, limit=2),
        collect_tuples(PLANS[name](spark, small_data))[:2],
    )


@pytest.mark.parametrize(
    "name",
    [
        *[
            "popular_movies_of_year",
            "top_rated_in_genre",
            "actors_using_birth_name",
            "us_writers_using_birth_name",
        ],
        *[
            "recent_directors_no_death_year",
            "writers_rated_abroad",
            "low_votes_by_title",
            "max_ratings_by_writer",
        ],
    ],
)
def test_limit_caps_row_count_of_unsorted_result(spark, awkward_data, name):
    assert len(PLANS[name](spark, awkward_data, limit=2).collect()) == 2


def test_view_query_accepts_any_country_parameter(spark, awkward_data):
    plan = PLANS["gdp_vs_budget_by_year"]
    query = crosscheck_sql("gdp_vs_budget_by_year")
    assert_same_rows(
        plan(spark, awkward_data, country="Peru"),
        run_sql(awkward_data, query.replace("Mexico", "Peru")),
    )
    assert plan(spark, awkward_data, country="Côte d'Ivoire").isEmpty()
    with pytest.raises(TypeError, match="no parameters"):
        plan(spark, awkward_data, land="Peru")
