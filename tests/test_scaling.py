"""Test the physical plan properties that jobs need to scale to large tables."""

import re
from collections import defaultdict

import pytest

from reelmart import schemas
from reelmart.analytics import listings, views
from reelmart.modeling.cleaning import CLEANING_SPECS
from reelmart.modeling.films import drop_copies
from reelmart.modeling.lineage import Tables
from reelmart.operators import sizes
from reelmart.plans.registry import PLANS
from reelmart.sources.deliveries import LAYOUTS, read_delivery, valid_rows
from reelmart.sources.scratch import materialize
from tests.support import (
    SKEW_JOIN_SETTINGS,
    assert_same_rows,
    executed_plan,
    make_df,
    settings,
    collect_tuples,
    write_data_folder,
)

QUERY_MODULES = ("checks", "listings", "summaries", "economy", "profit")
QUERIES = [
    name
    for name, plan in PLANS.items()
    if plan.__module__.rpartition(".")[2] in QUERY_MODULES
]

# Spark's default skew join handling, with size thresholds scaled down for the test data.
SKEW_JOIN_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


def get_executed_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", QUERIES)
def test_queries_avoid_cross_joins_python_udfs_collect_aggregates_and_global_windows(
    spark, awkward_data, name
):
    with settings(spark, SKEW_JOIN_SETTINGS):
        plan = get_executed_plan(PLANS[name](spark, awkward_data))
    assert not re.search(
        "CartesianProduct|NestedLoopJoin|EvalPython|collect_list|collect_set", plan
    )
    assert not re.search(r"Window .*\n.*Sort .*\n.*Exchange SinglePartition", plan)


def test_role_table_forces_broadcast_only_for_hot_key_lists(spark, awkward_data):
    with settings(spark, SKEW_JOIN_SETTINGS):
        plan = get_executed_plan(Tables(spark, awkward_data).modeled("actors"))
    assert (
        plan.count("BroadcastExchange")
        == plan.count("TakeOrderedAndProject(limit=10000")
        == 4
    )
    assert "EqualTo(category,actor)" in plan


def test_role_table_sort_partitions_scale_with_source_size(
    spark, tmp_path, monkeypatch
):
    data_dir = write_data_folder(
        tmp_path,
        people=[{"name_id": str(i % 50), "name": str(i)} for i in range(60)],
        title_principals=[
            {"title_id": str(i), "name_id": str(max(i - 30, 0)), "category": "actor"}
            for i in range(90)
        ],
    )
    stored_bytes = sum(
        (tmp_path / f"{table}.parquet").stat().st_size
        for table in ("people", "title_principals")
    )
    expected_partitions = 3 * max(spark.sparkContext.defaultParallelism, 8)
    monkeypatch.setattr(
        sizes, "_STORED_BYTES_PER_PARTITION", stored_bytes / (expected_partitions - 0.5)
    )
    with settings(spark, SKEW_JOIN_SETTINGS):
        actors_df = Tables(spark, data_dir).derive("actors", whole=True)
        assert actors_df.rdd.getNumPartitions() == expected_partitions
        assert_same_rows(actors_df, Tables(spark, data_dir).derive("actors"))


@pytest.mark.parametrize(
    "name", ["actors_using_birth_name", "list_orphan_credits", "titles_above_avg_vote"]
)
def test_results_are_unchanged_after_shuffle_output_loss(spark, awkward_data, name):
    sc = spark.sparkContext
    with settings(
        spark,
        {
            **SKEW_JOIN_SETTINGS,
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        },
    ):
        rdd = PLANS[name](spark, awkward_data).rdd
        expected = rdd.collect()
        partitions = list(range(rdd.getNumPartitions()))
        rows_before_loss = sc.runJob(rdd, list, partitions[::2])

        spark_env = sc._jsc.sc().env()
        spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
        rows_after_loss = sc.runJob(rdd, list, partitions[1::2])
    assert rows_before_loss and rows_after_loss
    assert_same_rows(rows_before_loss + rows_after_loss, expected)


def test_summaries_avoid_join_explosion_on_duplicate_keys(spark, tmp_path):
    size = 100_000
    film = {
        "title_id": "t",
        "usa_gross_income": "$ 1",
        "worlwide_gross_income": "$ 1",
        "metascore": 70.0,
    }
    data_dir = write_data_folder(
        tmp_path,
        movies=({**film, "duration": i, "budget": f"$ {i}"} for i in range(size)),
        people=(
            {"name_id": "p", "name": str(i), "birth_year": 1.0, "death_year": 2.0}
            for i in range(size)
        ),
        ratings=(
            {"title_id": "t", "mean_vote": 5.0, "us_voters_rating": float(i)}
            for i in range(size)
        ),
        title_principals=(
            {"title_id": "t", "name_id": "p", "category": role}
            for role in ["actor", "writer"] * size
        ),
    )
    assert collect_tuples(PLANS["max_duration_by_genre"](spark, data_dir)) == [
        (None, size - 1)
    ]
    assert_same_rows(PLANS["avg_metascore_by_year"](spark, data_dir), [(None, 70.0)])
    assert (
        PLANS["max_ratings_by_writer"](spark, data_dir)
        .filter(f"max_us_rating = {size - 1}")
        .count()
        == size
    )
    assert ("rating", size**2, None) in collect_tuples(
        PLANS["profit_correlations"](spark, data_dir)
    )
    assert ("actors_clean", "actor_movie", size**2, 0, True) in collect_tuples(
        PLANS["check_foreign_keys"](spark, data_dir)
    )


@pytest.mark.parametrize("table", CLEANING_SPECS)
def test_cleaning_does_not_shuffle(spark, awkward_data, table):
    source_df = materialize(
        Tables(spark, awkward_data).modeled(CLEANING_SPECS[table].source)
    )
    assert "Exchange" not in get_executed_plan(CLEANING_SPECS[table].clean(source_df))


def test_loading_parses_each_line_once_and_does_not_shuffle(spark, awkward_data):
    plan = get_executed_plan(
        valid_rows(
            read_delivery(spark, f"{awkward_data}/ratings_csv.parquet"),
            LAYOUTS["ratings"],
        )
    )
    assert plan.count("from_csv(") == 1
    assert "Exchange" not in plan


def test_filters_are_pushed_down_through_deduplication(spark, awkward_data):
    plan = get_executed_plan(PLANS["popular_movies_of_year"](spark, awkward_data))
    pushed_filters = " ".join(re.findall(r"PushedFilters: \[.*?]", plan))
    assert "EqualTo(year,1965)" in pushed_filters
    assert "GreaterThan(total_votes,3000)" in pushed_filters


def test_role_table_queries_prune_bio_column(spark, awkward_data):
    with settings(spark, SKEW_JOIN_SETTINGS):
        assert "bio#" not in get_executed_plan(
            PLANS["max_ratings_by_writer"](spark, awkward_data)
        )
        assert "bio#" not in get_executed_plan(
            PLANS["check_modeled_keys"](spark, awkward_data)
        )


def get_table_scans(spark, data_dir, plan_name):
    """Run a query with large-table settings and return each scan's column count and pushed filters, by table."""
    untruncated_plan_conf = {
        "spark.sql.maxMetadataStringLength": "9999",
        "spark.sql.debug.maxToStringFields": "99",
    }
    with settings(spark, {**SKEW_JOIN_SETTINGS, **untruncated_plan_conf}):
        plan = executed_plan(PLANS[plan_name](spark, data_dir))
    # Only executed scans appear under a ColumnarToRow node.
    scan_pattern = r"ColumnarToRow\n.*FileScan parquet \[(.*?)].*/(\w+)\.parquet].*PushedFilters: (.*)"
    scans_by_table = defaultdict(list)
    for columns, table, filters in re.findall(scan_pattern, plan):
        scans_by_table[table].append((len(columns.split(",")), filters))
    return scans_by_table


@pytest.mark.parametrize(
    "name",
    [
        *[
            "actors_using_birth_name",
            "us_writers_using_birth_name",
            "recent_directors_no_death_year",
        ],
        *[
            "writers_rated_abroad",
            "gdp_correlations",
            "avg_metascore_by_year",
            "genres_rated_lower_in_us",
        ],
        *[
            "popular_movies_of_year",
            "critic_reviews_above_user_avg",
            "gdp_vs_rating_gap",
            "fit_duration_on_gdp",
        ],
    ],
)
def test_hot_key_detection_does_not_repeat_wide_scans(spark, awkward_data, name):
    wide_scan_counts = [
        sum(num_columns > 6 for num_columns, _ in scans)
        for scans in get_table_scans(spark, awkward_data, name).values()
    ]
    assert max(wide_scan_counts) == 1


def test_max_duration_and_bridge_key_check_prune_movie_columns(spark, awkward_data):
    assert (
        max(get_table_scans(spark, awkward_data, "max_duration_by_genre")["movies"])[0]
        == 5
    )
    assert (
        max(get_table_scans(spark, awkward_data, "check_bridge_keys")["movies"])[0] == 3
    )


@pytest.mark.parametrize(
    ("name", "most"),
    [("check_foreign_keys", 3), ("profile_cardinality", 1), ("check_bridge_keys", 1)],
)
def test_key_checks_reuse_credit_scans(spark, awkward_data, name, most):
    assert (
        0 < len(get_table_scans(spark, awkward_data, name)["title_principals"]) <= most
    )


def test_year_filters_are_pushed_down_to_wide_people_scan(spark, awkward_data):
    assert (
        "IsNull(death_year)"
        in max(
            get_table_scans(spark, awkward_data, "recent_directors_no_death_year")[
                "people"
            ]
        )[1]
    )
    writers_df = Tables(spark, awkward_data).modeled("writers_clean")
    assert "IsNotNull(birth_year), IsNotNull(death_year)" in get_executed_plan(
        writers_df
    )


@pytest.mark.parametrize(
    "query", ["birth_name", "rated_abroad", "max_ratings", "top_rated"]
)
def test_aqe_splits_skewed_partitions_in_unsalted_title_joins(spark, query):
    title_ids = [str(i) for i in range(40)]
    movies_df = make_df(
        spark, schemas.MOVIES, [{"title_id": title_id} for title_id in title_ids]
    ).distinct()
    votes = {"mean_vote": 9.0, "non_us_voters_rating": 9.0}
    ratings_df = make_df(
        spark,
        schemas.RATINGS,
        [{"title_id": title_id, **votes} for title_id in title_ids],
    )
    writers_df = spark.range(0, 5000, numPartitions=8).selectExpr(
        "string(if(id < 40, id, 0)) AS title_id",
        "md5(string(id)) AS name",
        "md5(string(id)) AS birth_name",
    )
    with settings(spark, SKEW_JOIN_CONF):
        queries = {
            "birth_name": listings.people_using_birth_name(movies_df, writers_df),
            "rated_abroad": listings.writers_rated_abroad(
                writers_df, ratings_df.distinct()
            ),
            "max_ratings": views.MAX_RATINGS_PER_WRITER.over(
                {"writers_clean": writers_df, "ratings": ratings_df}
            ),
            "top_rated": listings.top_rated_in_genre(
                drop_copies(
                    writers_df.selectExpr(
                        "title_id", "name AS title", "'Horror' AS genre"
                    )
                ),
                drop_copies(ratings_df),
            ),
        }
        assert "skew=true" in executed_plan(queries[query])
