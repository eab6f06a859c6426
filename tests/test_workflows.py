"""Test batch job outputs and their behavior on interruption and rerun. All failures are simulated."""

import json
import re
from collections import Counter

import pytest
from pyspark.errors import AnalysisException

from reelmart import schemas
from reelmart.analytics import views
from reelmart.modeling.cleaning import CLEANING_SPECS
from reelmart.modeling.lineage import MODEL_SPECS, ModelSpec
from reelmart.plans import builds, cleaning, modeling
from reelmart.plans.registry import PLANS
from reelmart.plans.sql import crosscheck_sql
from reelmart.sources.deliveries import FILM_DELIVERIES
from reelmart.sources.dumps import read_dump
from reelmart.sources.warehouse import TableExistsError, Warehouse
from reelmart.workflows.builds import IntegrityError, build_films, build_indicators
from reelmart.workflows.concurrency import run_concurrently
from reelmart.workflows.loading import RejectedDeliveryError
from tests.support import (
    SimulatedCrash,
    assert_same_rows,
    file_lines,
    make_df,
    local_path,
    reopen_warehouse,
    run_sql,
    stop_at_write,
    collect_tuples,
    write_csv,
    write_data_folder,
)

VIEW_QUERIES = {
    views.INCOME_VS_BUDGET.name: "income_vs_budget_by_genre",
    views.GENRES_ABOVE_AVG_BUDGET.name: "genres_above_avg_budget",
    views.MAX_RATINGS_PER_WRITER.name: "max_ratings_by_writer",
    views.GDP_VS_BUDGET.name: "gdp_vs_budget_by_year",
    views.GDP_VS_DURATION.name: "gdp_vs_duration_by_year",
    views.POPULATION_VS_VOTE.name: "population_vs_vote_by_year",
}


def run_reference_query(data_dir, query_name):
    return run_sql(data_dir, crosscheck_sql(query_name))


def test_run_concurrently_reports_all_failures(spark):
    with pytest.raises(ExceptionGroup) as exc_info:
        run_concurrently(spark, [lambda: 1 / 0, lambda: "fine", lambda: {}["key"]])
    assert [type(error) for error in exc_info.value.exceptions] == [
        ZeroDivisionError,
        KeyError,
    ]


def test_film_build_isolates_branch_failure_and_completes_on_restart(
    spark, small_data, warehouse
):
    locations = {
        table: f"{small_data}/{name}.parquet" for table, name in FILM_DELIVERIES.items()
    }
    with pytest.raises(AnalysisException, match="PATH_NOT_FOUND"):
        build_films(warehouse, **{**locations, "people": f"{small_data}/missing.csv"})
    assert [
        warehouse.modeled.has(table) for table in ("movies_geo", "ratings", "actors")
    ] == [True, True, False]

    with stop_at_write("writers"), pytest.raises(SimulatedCrash):
        build_films(reopen_warehouse(warehouse), **locations)
    assert [
        warehouse.modeled.has(table) for table in ("actors_clean", "writers_clean")
    ] == [True, False]

    assert_same_rows(
        build_films(reopen_warehouse(warehouse), **locations),
        run_reference_query(small_data, "build_film_warehouse"),
    )


def test_indicator_build_requires_replace_to_overwrite(spark, awkward_data, warehouse):
    builds.build_indicator_warehouse(spark, awkward_data, warehouse=warehouse)
    original_location = warehouse.staging.location("gdp_wide")
    with pytest.raises(TableExistsError):
        builds.build_indicator_warehouse(spark, awkward_data, warehouse=warehouse)
    assert warehouse.staging.location("gdp_wide") == original_location

    report_df = builds.build_indicator_warehouse(
        spark, awkward_data, warehouse=warehouse, replace=True
    )
    assert_same_rows(
        report_df, run_reference_query(awkward_data, "build_indicator_warehouse")
    )
    assert warehouse.staging.read("gdp_wide").dtypes[4:] == [
        (f"year_{year}", "double") for year in range(1960, 2020)
    ]


@pytest.mark.parametrize(
    "build", [builds.build_film_warehouse, builds.build_indicator_warehouse]
)
def test_build_writes_no_modeled_tables_when_max_rejected_is_exceeded(
    spark, awkward_data, warehouse, build
):
    with pytest.raises(ExceptionGroup) as exc_info:
        build(spark, awkward_data, warehouse=warehouse, max_rejected=0)
    _, other_errors = exc_info.value.split(RejectedDeliveryError)
    assert other_errors is None
    assert not any(map(warehouse.modeled.has, MODEL_SPECS))


def test_indicator_build_fails_on_duplicate_primary_key(
    spark, awkward_data, monkeypatch
):
    duplicate_key_spec = ModelSpec(
        lambda gdp_df: gdp_df.selectExpr("country_name", "1L AS country_id").distinct(),
        ("gdp_long",),
    )
    monkeypatch.setitem(MODEL_SPECS, "countries", duplicate_key_spec)
    with pytest.raises(IntegrityError, match="countries"):
        builds.build_indicator_warehouse(spark, awkward_data)


def test_fact_table_uses_keys_from_stored_country_dimension(
    spark, awkward_data, warehouse
):
    peru_df = spark.range(1).selectExpr(
        "'Peru' AS country_name", "'PER' AS country_code", "77L AS country_id"
    )
    warehouse.modeled.write("countries", peru_df)
    modeling.model_gdp(spark, awkward_data, warehouse=warehouse)

    gdp_df = warehouse.modeled.read("gdp")
    assert gdp_df.columns == ["gdp_id", "country_id", "indicator_name", "year", "gdp"]
    assert collect_tuples(gdp_df.select("country_id").distinct()) == [(77,)]
    for plan in (modeling.model_gdp, modeling.model_countries):
        with pytest.raises(TableExistsError):
            plan(spark, awkward_data, warehouse=warehouse)


def test_cleaning_preserves_stored_keys_and_dumps_each_run(
    spark, awkward_data, warehouse
):
    actors_df = modeling.model_actors(spark, awkward_data, warehouse=warehouse)
    cleaning.clean_actors(spark, awkward_data, warehouse=warehouse)
    cleaned_df = cleaning.clean_actors(spark, awkward_data, warehouse=warehouse)
    source_df = actors_df.dropna(subset=["birth_year", "death_year"])
    assert cleaned_df.schema == schemas.cleaned_role_schema("actor")
    assert_same_rows(
        cleaned_df.select("actor_name_id", "name"),
        source_df.select("actor_name_id", "name"),
    )

    run_dirs = sorted(
        (local_path(warehouse.folder) / "dumps" / "actors_clean").iterdir()
    )
    assert [
        bool(re.fullmatch(r"\d{4}(_\d\d){5}_\d{6}", run_dir.name))
        for run_dir in run_dirs
    ] == [True, True]
    assert_same_rows(
        read_dump(spark, str(run_dirs[-1] / "input"), source_df.schema), source_df
    )
    assert_same_rows(
        read_dump(spark, str(run_dirs[-1] / "output"), cleaned_df.schema), cleaned_df
    )
    lines = [
        line
        for part_file in (run_dirs[-1] / "output").glob("part-*")
        for line in part_file.read_text("utf-8").splitlines()
    ]
    assert [list(json.loads(line)) for line in lines] == [
        cleaned_df.columns
    ] * cleaned_df.count()


def test_film_cleaning_quarantines_malformed_amounts(spark, warehouse):
    record = {
        "title_id": "t",
        "budget": "$ 70 est",
        "usa_gross_income": "$900",
        "worlwide_gross_income": "$ 70 est",
    }
    warehouse.modeled.write("movies", make_df(spark, schemas.MOVIES, [record]))
    cleaned_df = cleaning.clean_movies(spark, warehouse.folder, warehouse=warehouse)
    assert collect_tuples(cleaned_df.select(*record)) == [("t", None, None, 70)]
    assert_same_rows(
        warehouse.quarantine.read("movies_clean_malformed_money"),
        [("t", "budget", "$ 70 est"), ("t", "usa_gross_income", "$900")],
    )


def test_trial_run_writes_cleaned_sample_to_separate_table(spark, data_dir, warehouse):
    trial_df = cleaning.clean_trial_run(spark, data_dir, warehouse=warehouse)
    reference_counts = Counter(
        collect_tuples(run_reference_query(data_dir, "clean_movies"))
    )
    assert trial_df.count() == min(50, reference_counts.total())
    assert Counter(collect_tuples(trial_df)) <= reference_counts
    assert not warehouse.modeled.has("movies_clean")

    [run_dir] = (
        local_path(warehouse.folder) / "dumps" / "movies_clean_trial"
    ).iterdir()
    assert_same_rows(
        CLEANING_SPECS["movies_clean"].clean(
            read_dump(spark, str(run_dir / "input"), schemas.MOVIES)
        ),
        trial_df,
    )
    assert_same_rows(
        read_dump(spark, str(run_dir / "output"), schemas.MOVIES_CLEAN), trial_df
    )


def test_trial_key_check_covers_every_cleaning_job(spark, awkward_data, warehouse):
    report_rows = cleaning.check_trial_keys(
        spark, awkward_data, trial_rows=20, warehouse=warehouse
    ).collect()
    assert {row.table_name for row in report_rows} == {
        f"{table}_trial" for table in CLEANING_SPECS
    }
    for row in report_rows:
        keys = set(
            collect_tuples(
                warehouse.modeled.read(row.table_name).select(row.key_column)
            )
        )
        assert (row.row_count, row.distinct_keys, row.passed) == (
            20,
            len(keys),
            len(keys) == 20,
        )
    assert (
        warehouse.modeled.read("movies_geo_trial").filter("country IS NULL").isEmpty()
    )


@pytest.fixture(scope="module")
def reporting_warehouse(spark, awkward_data):
    warehouse = Warehouse.temporary(spark)
    builds.build_reporting_layer(spark, awkward_data, warehouse=warehouse)
    return warehouse


@pytest.mark.parametrize(("view", "query"), VIEW_QUERIES.items())
def test_persistent_and_temp_views_match_reference_query(
    spark, awkward_data, reporting_warehouse, view, query
):
    other_session = spark.newSession()
    assert_same_rows(
        other_session.table(reporting_warehouse.reporting.qualified(view)),
        run_reference_query(awkward_data, query),
    )
    PLANS[query](spark, awkward_data)
    assert_same_rows(spark.table(view), run_reference_query(awkward_data, query))


def test_views_built_from_deliveries_match_reference_queries_on_staged_data(
    spark, awkward_data, warehouse, tmp_path
):
    for build in (builds.build_film_warehouse, builds.build_indicator_warehouse):
        build(spark, awkward_data, warehouse=warehouse)
    builds.build_reporting_layer(spark, warehouse.folder, warehouse=warehouse)

    staged_tables = [*FILM_DELIVERIES, "gdp_long", "population_long"]
    staged_dir = write_data_folder(
        tmp_path,
        **{
            table: collect_tuples(warehouse.staging.read(table))
            for table in staged_tables
        },
    )
    for view, query in VIEW_QUERIES.items():
        assert_same_rows(
            warehouse.reporting.read(view), run_reference_query(staged_dir, query)
        )


def test_views_reflect_base_table_updates(spark, awkward_data, warehouse):
    builds.build_reporting_layer(spark, awkward_data, warehouse=warehouse)
    films_df = warehouse.modeled.read("movies_geo")
    warehouse.modeled.write(
        "movies_geo", films_df.filter("year = 1965 AND duration = 95")
    )
    view_df = spark.table(warehouse.reporting.qualified(views.GDP_VS_DURATION.name))
    assert collect_tuples(view_df.select("year", "avg_duration")) == [(1965, 95.0)]


def test_queries_read_stored_warehouse_tables(spark, awkward_data, reporting_warehouse):
    result_df = PLANS["avg_metascore_by_year"](spark, reporting_warehouse.folder)
    assert {local_path(file).parents[1].name for file in result_df.inputFiles()} == {
        "movies_clean",
        "writers_clean",
    }
    assert_same_rows(
        result_df, run_reference_query(awkward_data, "avg_metascore_by_year")
    )


def test_reporting_layer_does_not_overwrite_existing_indicator_tables(
    spark, awkward_data, warehouse
):
    modeling.model_gdp(spark, awkward_data, warehouse=warehouse)
    original_locations = [
        warehouse.modeled.location(table) for table in ("countries", "gdp")
    ]
    report_df = builds.build_reporting_layer(spark, awkward_data, warehouse=warehouse)
    assert [
        warehouse.modeled.location(table) for table in ("countries", "gdp")
    ] == original_locations
    assert_same_rows(
        report_df, run_reference_query(awkward_data, "build_reporting_layer")
    )


def test_replacing_country_dimension_leaves_no_stale_foreign_keys(
    spark, warehouse, tmp_path
):
    def collect_gdp_with_country():
        gdp_df, countries_df = map(warehouse.modeled.read, ["gdp", "countries"])
        return collect_tuples(
            gdp_df.join(countries_df, "country_id").select("gdp", "country_name")
        )

    peru = {"country_name": "Peru", "gdp": 2.0}
    chad = {"country_name": "Chad", "gdp": 1.0}
    modeling.model_gdp(
        spark, write_data_folder(tmp_path, gdp_long=[peru]), warehouse=warehouse
    )
    input_dir = write_data_folder(tmp_path, gdp_long=[peru, chad])
    with stop_at_write("countries", after_writing=True), pytest.raises(SimulatedCrash):
        modeling.model_countries(spark, input_dir, warehouse=warehouse, replace=True)
    assert collect_gdp_with_country() == []
    modeling.model_countries(spark, input_dir, warehouse=warehouse, replace=True)
    assert sorted(collect_gdp_with_country()) == [(1.0, "Chad"), (2.0, "Peru")]
    assert not warehouse.modeled.has("population")


def test_indicator_build_accepts_custom_filename_and_new_year_column(
    spark, small_data, warehouse, tmp_path
):
    columns = [
        "Country Name",
        "Country Code",
        "Indicator Name",
        "Indicator Code",
        "2019",
        "2020",
        "",
    ]
    files = {
        "gdp_wide": write_csv(
            tmp_path / "API_v2.csv", columns, [{"Country Name": "Peru", "2020": 7}]
        )
    }
    layouts = {"gdp_wide": "detect"}
    builds.build_indicator_warehouse(
        spark, small_data, warehouse=warehouse, files=files, layouts=layouts
    )
    wide_df = warehouse.staging.read("gdp_wide")
    assert wide_df.dtypes[4:] == [("year_2019", "double"), ("year_2020", "double")]
    assert collect_tuples(wide_df) == [("Peru", None, None, None, None, 7.0)]
    assert warehouse.quarantine.read("gdp_wide").isEmpty()
    with pytest.raises(AnalysisException, match="population_wide.csv"):
        build_indicators(warehouse, str(tmp_path), files=files, replace=True)


def test_film_build_accepts_schema_file(spark, warehouse, tmp_path):
    schema_file = tmp_path / "films.json"
    schema_file.write_text(
        '[{"name": "year", "type": "bigint"}, {"name": "title_id", "type": "string"}]'
    )
    input_dir = write_data_folder(
        tmp_path, movies_csv=file_lines("a.csv", ["year,title_id", "1965,t"])
    )
    builds.build_film_warehouse(
        spark, input_dir, warehouse=warehouse, layouts={"movies": str(schema_file)}
    )
    assert collect_tuples(
        warehouse.modeled.read("movies").select("title_id", "title", "year")
    ) == [("t", None, 1965)]


def test_strict_cleaning_fails_on_malformed_amounts_and_preserves_existing_table(
    spark, awkward_data, warehouse
):
    cleaning.clean_movies(spark, awkward_data, warehouse=warehouse)
    original_location = warehouse.modeled.location("movies_clean")
    with pytest.raises(ExceptionGroup) as exc_info:
        cleaning.clean_movies(spark, awkward_data, warehouse=warehouse, strict=True)
    assert exc_info.group_contains(Exception, match="money")
    assert warehouse.modeled.location("movies_clean") == original_location


@pytest.mark.parametrize("view", views.VIEWS, ids=lambda view: view.name)
def test_plan_publishes_only_its_view_and_required_tables(
    spark, awkward_data, warehouse, view
):
    query = VIEW_QUERIES[view.name]
    assert_same_rows(
        PLANS[query](spark, awkward_data, warehouse=warehouse),
        run_reference_query(awkward_data, query),
    )
    assert [
        table.name
        for table in spark.newSession().catalog.listTables(warehouse.reporting.name)
    ] == [view.name]
    assert (
        set(filter(warehouse.modeled.has, MODEL_SPECS)) - {"countries"} == view.tables
    )
