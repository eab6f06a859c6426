"""Tests for resolving and aggregating credited names on the large-table code paths. All people are fictional."""

import re

import pytest

from reelmart.analytics.credited import film_profiles
from reelmart.modeling.lineage import Tables
from reelmart.plans import builds, checks
from reelmart.plans.sql import crosscheck_sql
from tests.support import (
    SKEW_JOIN_SETTINGS,
    assert_same_rows,
    run_sql,
    settings,
    collect_tuples,
    write_data_folder,
)


@pytest.fixture(scope="module")
def catalogue(tmp_path_factory):
    people = [
        ("a", "Ada"),
        ("a", "Ada"),
        ("a", "Zed"),
        ("b", "Ada"),
        ("c", "Cy"),
        ("d", ""),
        ("e", None),
        (None, "Cy"),
    ]
    credits = [
        *[
            ("t", 3, "a", "actor"),
            ("t", 1, "a", "actress"),
            ("t", None, "b", "actor"),
            ("t", 2, "c", "actor"),
        ],
        *[("t", 4, "b", "director")] * 9,
        *[
            ("t", 5, "d", "writer"),
            ("t", 6, "e", "writer"),
            ("t", 7, None, "writer"),
            ("t", 8, "c", None),
        ],
        *[
            (None, 1, "c", "writer"),
            ("unlisted", 1, "c", "writer"),
            ("u", 1, "unknown", "director"),
        ],
    ]
    movies = [
        *[
            {
                "title_id": "t",
                "director": "Ada",
                "writer": "Cy, , Nobody",
                "actors": "Ada, Zed, Ada",
            }
        ]
        * 9,
        *[{"title_id": "t", "year": year, "director": "Ada"} for year in range(5)],
        *[{"title_id": "u", "director": "Ada", "actors": ""}] * 2,
        *[{"title_id": None, "writer": "Cy"}] * 5,
        {"title_id": "bare"},
    ]
    votes = [
        ("t", 6.0),
        ("t", 6.0),
        ("t", 9.0),
        ("t", None),
        ("u", 4.0),
        ("unlisted", 1.0),
        (None, 2.0),
    ]
    return write_data_folder(
        tmp_path_factory.mktemp("credited"),
        movies=movies,
        people=[{"name_id": name_id, "name": name} for name_id, name in people],
        ratings=[{"title_id": title_id, "mean_vote": vote} for title_id, vote in votes],
        title_principals=[(*credit, None, None) for credit in credits],
    )


def shuffle_keys(df):
    """Return the hash partitioning keys of each shuffle in the physical plan."""
    plan = re.sub(r"#\d+L?", "", df._jdf.queryExecution().executedPlan().toString())
    return re.findall(r"Exchange hashpartitioning\((.*), \d+\)", plan)


@pytest.mark.parametrize("changes", [{}, SKEW_JOIN_SETTINGS])
def test_name_resolution_handles_nulls_duplicates_and_shared_names(
    spark, catalogue, changes
):
    with settings(spark, changes):
        links = collect_tuples(checks.link_listed_names(spark, catalogue))
    assert_same_rows(links, run_sql(catalogue, crosscheck_sql("link_listed_names")))
    assert set(links) == {
        ("t", "director", "Ada", "b", "by_credit", 2, 1),
        ("t", "writer", "Cy", "c", "by_name", 1, 0),
        ("t", "writer", "Nobody", None, "unknown", 0, 0),
        ("t", "actor", "Ada", None, "ambiguous", 2, 2),
        ("t", "actor", "Zed", "a", "by_credit", 1, 1),
        ("u", "director", "Ada", None, "ambiguous", 2, 0),
        (None, "writer", "Cy", "c", "by_name", 1, 0),
    }


def test_name_resolution_joins_credits_and_name_matches_in_one_shuffle(
    spark, catalogue
):
    with settings(spark, SKEW_JOIN_SETTINGS):
        keys = shuffle_keys(checks.link_listed_names(spark, catalogue))
    assert keys.count("name, _piece") == 2
    # Only names from hot titles are shuffled before the join, to deduplicate them.
    assert keys.count("title_id, role, name") == 1


def profiles_of(tables):
    staged = map(
        tables.staged, ["people", "title_principals", "gdp_long", "population_long"]
    )
    return film_profiles(tables.modeled("movies"), tables.modeled("ratings"), *staged)


@pytest.mark.parametrize(
    "changes", [{"spark.sql.autoBroadcastJoinThreshold": "1g"}, SKEW_JOIN_SETTINGS]
)
def test_profiles_handle_nulls_duplicate_rows_and_duplicate_ids(
    spark, catalogue, changes
):
    with settings(spark, changes):
        profiles = builds.build_film_profiles(spark, catalogue)
    credited = [("t", 7.5, ["Ada"], [""], ["Ada", "Cy", "Ada"])] * 6
    uncredited = [
        (title_id, vote, [], [], [])
        for title_id, vote in [("u", 4.0), (None, None), ("bare", None)]
    ]
    columns = ["title_id", "mean_vote", "directors", "writers", "performers"]
    assert_same_rows(profiles.select(*columns), credited + uncredited)


def test_vote_and_name_aggregation_shares_shuffle_with_film_join(spark, catalogue):
    with settings(spark, SKEW_JOIN_SETTINGS):
        keys = shuffle_keys(profiles_of(Tables(spark, catalogue)))
    assert keys.count("title_id, _piece") == 2
    # One shuffle averages the votes; the hot-key count appears once on each side of the join.
    assert keys.count("title_id") == 3


def test_hot_key_count_does_not_rescan_all_film_columns(spark, catalogue):
    with settings(spark, SKEW_JOIN_SETTINGS):
        plan = (
            profiles_of(Tables(spark, catalogue))
            ._jdf.queryExecution()
            .executedPlan()
            .toString()
        )
    assert len(re.findall(r"FileScan parquet \[[^]]*description#", plan)) <= 1
