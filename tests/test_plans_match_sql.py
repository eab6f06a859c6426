"""Compare every plan that has a SQL equivalent with that SQL on realistic, edge-case and empty tables."""

import re
from concurrent.futures import ThreadPoolExecutor
from functools import cache

import pyarrow as pa
import pytest

from reelmart.plans.registry import PLANS
from reelmart.plans.sql import crosscheck_names, crosscheck_sql
from tests.support import SKEW_JOIN_SETTINGS, assert_same_rows, run_sql, settings

UUID = re.compile(r"[0-9a-f]{8}(-[0-9a-f]{4}){3}-[0-9a-f]{12}")
UUID_KEYS = {"actor_name_id", "director_name_id", "writer_name_id"}
DENSE_KEYS = {"gdp_id", "pop_id"}
SORT_COLUMN_BY_QUERY = {
    "mid_length_movies": "date_published",
    "people_with_divorces": "name",
    "mid_rated_titles": "total_votes",
    "dialogue_writers": "title_id",
    "avg_budget_by_language": "language",
    "titles_above_avg_vote": "title",
    "max_duration_by_genre": "genre",
    "income_vs_budget_by_genre": "genre",
    "genres_below_avg_budget": "genre",
    "genres_above_avg_budget": "genre",
    "genres_rated_lower_in_us": "genre",
    "avg_metascore_by_year": "year",
    "critic_reviews_above_user_avg": "year",
    "gdp_vs_budget_by_year": "year",
    "gdp_vs_duration_by_year": "year",
    "population_vs_vote_by_year": "year",
}
SALTED_WHEN_LARGE = [
    "actor_profit_and_rating",
    "actors_using_birth_name_without_keys",
    "avg_metascore_by_year",
    "build_film_profiles",
    "check_foreign_keys",
    "critic_reviews_above_user_avg",
    "fit_duration_on_gdp",
    "fit_profit_model",
    "gdp_correlations",
    "genres_rated_lower_in_us",
    "link_listed_names",
    "list_conflicting_ids",
    "list_orphan_credits",
    "max_duration_by_genre",
    "max_ratings_by_writer",
    "merge_indicator_releases",
    "model_actors_without_keys",
    "popular_movies_of_year",
    "ratings_by_audience",
    "recent_directors_no_death_year_without_keys",
    "star_effect_on_profit",
    "stream_latest_ratings",
    "upsert_movie_deliveries",
    "writers_rated_abroad_without_keys",
]


@pytest.fixture(scope="module")
def runs_on(spark, request):
    """Return a cached function that runs the selected plans on a data directory.

    Each plan is a sequence of small Spark jobs, so running plans concurrently saves minutes.
    """
    tests = [
        test
        for test in request.session.items
        if test.originalname == "test_plan_matches_sql"
    ]
    selected_queries = sorted({test.callspec.params["query"] for test in tests})

    @cache
    def run_selected_plans(data_dir):
        with ThreadPoolExecutor(max_workers=5) as pool:
            return {
                query: pool.submit(run_plan, spark, data_dir, query)
                for query in selected_queries
            }

    return run_selected_plans


@pytest.mark.parametrize("query", sorted(crosscheck_names()))
def test_plan_matches_sql(runs_on, data_dir, query):
    assert_matches_sql(runs_on(data_dir)[query].result(), data_dir, query)


@pytest.mark.parametrize("query", SALTED_WHEN_LARGE)
def test_plan_matches_sql_with_salted_joins(spark, awkward_data, query):
    with settings(spark, SKEW_JOIN_SETTINGS):
        assert_matches_sql(run_plan(spark, awkward_data, query), awkward_data, query)


@pytest.mark.parametrize("query", sorted(crosscheck_names()))
def test_crosscheck_sql_returns_rows_on_edge_case_data(awkward_data, query):
    assert len(run_sql(awkward_data, crosscheck_sql(query))) > 0


def run_plan(spark, data_dir: str, query: str) -> pa.Table:
    return PLANS[query.removesuffix("_without_keys")](spark, data_dir).toArrow()


def assert_matches_sql(actual: pa.Table, data_dir: str, query: str) -> None:
    plan_name = query.removesuffix("_without_keys")
    expected = run_sql(data_dir, crosscheck_sql(query))

    if query != plan_name:
        assert_generated_keys_valid(
            actual, is_table=plan_name.startswith(("model_", "clean_"))
        )
        actual = actual.drop_columns(
            list({*UUID_KEYS, *DENSE_KEYS, "country_id"} & set(actual.column_names))
        )
    assert actual.column_names == expected.column_names
    assert [_get_type_family(dtype) for dtype in actual.schema.types] == [
        _get_type_family(dtype) for dtype in expected.schema.types
    ]
    assert not re.search("int32|float|decimal", " ".join(map(str, actual.schema.types)))
    assert_same_rows(actual, expected)

    if plan_name in SORT_COLUMN_BY_QUERY:
        sort_keys = actual[SORT_COLUMN_BY_QUERY[plan_name]].to_pylist()
        assert sort_keys == sorted(sort_keys, key=lambda key: (key is not None, key))


def _get_type_family(dtype: pa.DataType) -> str:
    """Return the type name, ignoring integer width.

    Decimals count as integers because DuckDB exports its 128-bit integer sums to Arrow as decimals.
    """
    if pa.types.is_list(dtype):
        return f"list of {_get_type_family(dtype.value_type)}"
    return (
        "integer"
        if pa.types.is_integer(dtype) or pa.types.is_decimal(dtype)
        else str(dtype)
    )


def assert_generated_keys_valid(result: pa.Table, is_table: bool) -> None:
    for column in UUID_KEYS & set(result.column_names):
        keys = result[column].to_pylist()
        has_role = [category is not None for category in result["category"].to_pylist()]
        assert [bool(UUID.fullmatch(key or "")) for key in keys] == has_role
        assert not is_table or len(set(keys)) == len(keys)
    for column in DENSE_KEYS & set(result.column_names):
        assert sorted(result[column].to_pylist()) == list(range(1, len(result) + 1))
