"""Test merging incremental deliveries into stored tables. Crashes and malformed lines are simulated."""

import re
from datetime import UTC, datetime
from unittest import mock

import pytest
from pyspark.errors import AnalysisException

from reelmart import schemas
from reelmart.analytics.views import INCOME_VS_BUDGET
from reelmart.modeling.lineage import Tables
from reelmart.operators import sizes
from reelmart.operators.joins import HotKeys
from reelmart.plans import builds, cleaning, modeling
from reelmart.plans.sql import crosscheck_sql
from reelmart.sources.deliveries import read_delivery
from reelmart.sources.warehouse import Namespace
from reelmart.workflows import increments
from reelmart.workflows.film_updates import (
    merge_film_delivery,
    refresh_films,
    initialize_film_warehouse,
)
from reelmart.workflows.increments import merge_into, rows_with_history
from tests.support import (
    SKEW_JOIN_SETTINGS,
    SimulatedCrash,
    assert_same_rows,
    make_df,
    local_path,
    reopen_warehouse,
    run_sql,
    settings,
    stop_at_write,
    collect_tuples,
    write_csv,
    write_data_folder,
)

INCOME_FIELDS = {"usa_gross_income": "$ 70000", "worlwide_gross_income": "$ 2"}


def make_updates_df(spark, *rows):
    version_expr = "struct(timestamp_seconds(time) AS exported_at, '' AS file, 0L AS position) AS version"
    return make_df(spark, "id string, time int, text string", rows).selectExpr(
        "id", "text", version_expr
    )


@pytest.mark.parametrize("untouched", [0, 40])
@pytest.mark.parametrize("order", [[0, 1], [1, 0, 1]])
def test_merges_are_commutative_and_idempotent(spark, warehouse, order, untouched):
    unchanged_rows = [
        ("b", "one"),
        ("b", "one"),
        (None, "no id"),
        *((f"x{i}", "") for i in range(untouched)),
    ]
    warehouse.modeled.write(
        "things",
        make_df(
            spark,
            "id string, text string",
            [("a", "old"), ("a", "older"), *unchanged_rows],
        ),
    )
    batches = [
        [("a", 1, "first"), ("c", 1, "new"), (None, 9, "x")],
        [("a", 2, None), ("a", 0, "stale"), ("c", 2, "newer")],
    ]
    for batch_index in order:
        merge_into(
            warehouse.modeled,
            "things",
            make_updates_df(spark, *batches[batch_index]),
            ["id"],
        )

    for layer in (warehouse.modeled, reopen_warehouse(warehouse).modeled):
        assert_same_rows(
            layer.read("things"), [("a", None), ("c", "newer"), *unchanged_rows]
        )
    merged_df = (
        rows_with_history(warehouse.modeled, "things", ["id"])
        .select("id", "_action")
        .dropna()
    )
    assert_same_rows(merged_df, [("a", "updated"), ("c", "inserted")])


def test_small_batch_writes_only_changes_and_large_batch_triggers_compaction(
    spark, warehouse
):
    layer = warehouse.modeled
    layer.write(
        "things", spark.range(100).selectExpr("string(id) AS id", "'old' AS text")
    )
    initial_location = layer.location("things")
    merge_into(layer, "things", make_updates_df(spark, ("7", 5, "small")), ["id"])
    assert layer.location("things") == initial_location
    assert spark.read.parquet(layer.stored("things").changes).count() == 1

    merge_into(
        layer,
        "things",
        make_updates_df(spark, *((str(i), 3, "large") for i in range(50))),
        ["id"],
    )
    assert (
        layer.location("things") != initial_location
        and not layer.stored("things").changes
    )
    merge_into(layer, "things", make_updates_df(spark, ("7", 4, "late")), ["id"])
    assert_same_rows(
        layer.read("things").groupBy("text").count(),
        [("old", 50), ("large", 49), ("small", 1)],
    )


@pytest.mark.parametrize("compact", [False, True])
def test_prefiltered_merge_shuffles_only_keys_with_multiple_versions(
    spark, warehouse, compact
):
    layer = warehouse.modeled
    layer.write(
        "things",
        spark.range(200).selectExpr(
            "string(nullif(id % 100, 99)) AS id", "'old' AS text"
        ),
    )
    first_batch = [
        ("1", 5, "a"),
        ("2", 5, "a"),
        ("2", 4, "b"),
        ("3", 5, "a"),
        ("m", 5, "a"),
        ("n", 5, "a"),
        ("n", 5, "a"),
    ]
    second_batch = [
        ("1", 4, "late"),
        ("2", 5, "again"),
        ("4", 1, "c"),
        ("m", 6, "c"),
        ("o", 1, "c"),
        (None, 9, "c"),
    ]
    for batch, expected_ids in (
        (first_batch, "22nn"),
        (second_batch, "12m" if compact else "1122mm"),
    ):
        shuffled_ids, original_newest_per_key = [], increments.newest_per_key

        def spy_newest_per_key(
            df, *args, captured_ids=shuffled_ids, wrapped=original_newest_per_key
        ):
            captured_ids += [row.id for row in df.collect()]
            return wrapped(df, *args)

        with settings(spark, SKEW_JOIN_SETTINGS), mock.patch.object(
            increments, "newest_per_key", spy_newest_per_key
        ):
            merge_into(
                layer,
                "things",
                make_updates_df(spark, *batch),
                ["id"],
                compact=compact,
                sift=True,
            )
        assert "".join(sorted(shuffled_ids)) == expected_ids

    updated_rows = [(*row, "updated") for row in zip("1234", "aaac")]
    inserted_rows = [(*row, "inserted") for row in zip("mno", "cac")]
    unchanged_rows = 2 * [
        (key, "old", None) for key in ["0", *map(str, range(5, 99)), None]
    ]
    assert_same_rows(
        rows_with_history(layer, "things", ["id"]).drop("_version"),
        updated_rows + inserted_rows + unchanged_rows,
    )


def test_compacting_merge_detects_hot_keys_without_extra_table_scan(spark, warehouse):
    layer = warehouse.modeled
    unchanged_rows = [(None, "old")] * 5 + [("other", "old")] * 5
    layer.write(
        "things",
        make_df(spark, "id string, text string", [("hot", "old")] * 9 + unchanged_rows),
    )
    batch_df = warehouse.staging.write(
        "news",
        make_updates_df(spark, ("hot", 1, "new"), ("fresh", 1, None), (None, 1, "new")),
    )
    original_write = Namespace.write
    original_join = increments.spread_join
    scanned_tables = []
    hot_keys = []

    def spy_write(namespace, table, df):
        plan = df._jdf.queryExecution().executedPlan().toString()
        scanned_tables.extend(re.findall(r"FileScan parquet .*?/(things|news)/", plan))
        return original_write(namespace, table, df)

    def spy_join(left, right, key, how, count_in=None):
        hot_keys.extend(
            collect_tuples(
                HotKeys.of(left if count_in is None else count_in, key).table
            )
        )
        return original_join(left, right, key, how, count_in=count_in)

    with (
        settings(
            spark, {**SKEW_JOIN_SETTINGS, "spark.sql.maxMetadataStringLength": "9999"}
        ),
        mock.patch.object(Namespace, "write", spy_write),
        mock.patch.object(increments, "spread_join", spy_join),
    ):
        merge_into(layer, "things", batch_df, ["id"], compact=True, sift=True)
    assert_same_rows(
        layer.read("things"), [("hot", "new"), ("fresh", None), *unchanged_rows]
    )
    assert hot_keys == [({"id": "hot"}, 3)]
    assert sorted(scanned_tables) == ["news", "things", "things"]


@pytest.mark.parametrize("order", [["a.csv", "b.csv"], ["b.csv", "a.csv", "b.csv"]])
def test_film_delivery_merge_is_order_independent(
    spark, awkward_data, warehouse, order
):
    lines_df = read_delivery(spark, f"{awkward_data}/movies_csv.parquet")
    modeling.model_movies(spark, awkward_data, warehouse=warehouse)
    for file_name in order:
        merged_df = merge_film_delivery(
            warehouse, lines_df.filter(lines_df.file_name == file_name)
        )
    assert {row.action for row in merged_df.collect()} == {
        "kept",
        "updated",
        "inserted",
    }
    assert_same_rows(
        merged_df, run_sql(awkward_data, crosscheck_sql("upsert_movie_deliveries"))
    )


def test_interrupted_merge_leaves_table_intact_and_completes_on_rerun(
    spark, awkward_data, warehouse
):
    modeling.model_movies(spark, awkward_data, warehouse=warehouse)
    with stop_at_write("movies"), mock.patch.object(
        Namespace, "write_changes", side_effect=SimulatedCrash
    ):
        with pytest.raises(SimulatedCrash):
            builds.upsert_movie_deliveries(spark, awkward_data, warehouse=warehouse)
    assert_same_rows(
        warehouse.modeled.read("movies"),
        run_sql(awkward_data, crosscheck_sql("model_movies")),
    )

    merged_df = builds.upsert_movie_deliveries(
        spark, awkward_data, warehouse=reopen_warehouse(warehouse)
    )
    assert_same_rows(
        merged_df, run_sql(awkward_data, crosscheck_sql("upsert_movie_deliveries"))
    )


@pytest.mark.parametrize(
    ("newer", "older", "export_times"),
    [
        ("2020-11-09.csv", "2020-11-02.csv", None),
        ("m_02122020.csv", "m_25112020.csv", "'m_'ddMMyyyy'.csv'"),
        (
            "a.csv",
            "b.csv",
            {"a.csv": "2020-11-09", "b.csv": datetime(2020, 11, 2, tzinfo=UTC)},
        ),
    ],
)
def test_late_arriving_file_does_not_overwrite_newer_rows_in_cleaned_table(
    spark, warehouse, tmp_path, newer, older, export_times
):
    data_dir = write_data_folder(
        tmp_path, movies=[{"title_id": str(i)} for i in range(30)]
    )
    for file_name, title_ids in ((newer, ["1"]), (older, ["1", "new"])):
        rows = [
            {"title_id": title_id, "title": file_name, **INCOME_FIELDS}
            for title_id in title_ids
        ]
        write_csv(tmp_path / "movies_csv" / file_name, schemas.MOVIES.names, rows)
        builds.upsert_movie_deliveries(
            spark, data_dir, warehouse=warehouse, export_times=export_times
        )
    derived_df = Tables(spark, warehouse.folder).modeled("movies_clean")
    for cleaned_df in (
        derived_df,
        cleaning.clean_movies(spark, data_dir, warehouse=warehouse),
    ):
        assert_same_rows(
            cleaned_df.select("title_id", "title"), [("1", newer), ("new", older)]
        )


def test_file_missing_from_export_times_raises(spark, tmp_path):
    write_csv(
        tmp_path / "movies_csv" / "b.csv", schemas.MOVIES.names, [{"title_id": "t"}]
    )
    with pytest.raises(Exception, match="no export time is known for b.csv"):
        builds.upsert_movie_deliveries(
            spark, write_data_folder(tmp_path), export_times={"a.csv": "2020-11-09"}
        )


def test_interrupted_refresh_completes_on_rerun_and_updates_view(
    spark, small_data, warehouse
):
    with stop_at_write("movies_clean", number=2), pytest.raises(SimulatedCrash):
        builds.refresh_film_warehouse(spark, small_data, warehouse=warehouse)
    warehouse = reopen_warehouse(warehouse)
    report_df = builds.refresh_film_warehouse(spark, small_data, warehouse=warehouse)
    assert_same_rows(
        report_df, run_sql(small_data, crosscheck_sql("refresh_film_warehouse"))
    )

    merged_df = builds.upsert_movie_deliveries(spark, small_data)
    expected_df = INCOME_VS_BUDGET.over(
        {"movies_clean": cleaning.CLEANING_SPECS["movies_clean"].clean(merged_df)}
    )
    assert_same_rows(warehouse.reporting.read(INCOME_VS_BUDGET.name), expected_df)


def test_refresh_accepts_delivery_with_different_schema(spark, warehouse, tmp_path):
    data_dir = write_data_folder(
        tmp_path, movies=[{"title_id": str(i), "year": 1} for i in range(9)]
    )
    initialize_film_warehouse(Tables(spark, data_dir), warehouse)
    rows = [
        {"year": 2021, "title_id": "0", "colour": "yes"},
        {"year": "soon", "title_id": "1"},
    ]
    csv_path = write_csv(tmp_path / "news.txt", ["year", "colour", "title_id"], rows)
    refresh_films(warehouse, {"movies": csv_path}, layouts={"movies": "detect"})
    assert_same_rows(
        warehouse.modeled.read("movies").groupBy("year").count(), [(2021, 1), (1, 8)]
    )
    assert_same_rows(
        warehouse.quarantine.read("movies_updates").select("line_no", "reason"),
        [(3, "number")],
    )


def test_role_and_bridge_tables_prune_credit_partitions_by_role(
    spark, warehouse, tmp_path, monkeypatch
):
    people = [
        {"name_id": name_id, "name": name}
        for name_id in ("p", "q", None)
        for name in ("Ada", "Ada", None)
    ]
    credits = [
        {
            "title_id": title_id,
            "name_id": name_id,
            "category": category,
            "characters": title_id,
        }
        for title_id in ("t", "t", "", None)
        for name_id in ("p", "unknown", None)
        for category in (*schemas.ROLES, "actress", "Actor", "writer ", "", None)
    ]
    source_tables = Tables(
        spark, write_data_folder(tmp_path, people=people, title_principals=credits)
    )
    original_write = Namespace.write
    plans = {}
    input_files = {}

    def spy_write(namespace, table, df, **options):
        plans[table], input_files[table] = (
            df._jdf.queryExecution().executedPlan().toString(),
            df.inputFiles(),
        )
        return original_write(namespace, table, df, **options)

    monkeypatch.setattr(sizes, "_STORED_BYTES_PER_PARTITION", 200)
    with settings(spark, SKEW_JOIN_SETTINGS), mock.patch.object(
        Namespace, "write", spy_write
    ):
        initialize_film_warehouse(source_tables, warehouse)

    num_partitions = sizes.estimate_sort_partitions(
        *map(Tables(spark, warehouse.folder).staged, ["people", "title_principals"])
    )
    for role in schemas.ROLES:
        key = schemas.role_key(role)
        for table in (f"{role}s", f"{role}_movie"):
            assert_same_rows(
                warehouse.modeled.read(table).drop(key),
                source_tables.modeled(table).drop(key),
            )
            assert re.search(rf"PartitionFilters: \[[^]]*= {role}\)", plans[table])
            assert not any("/title_principals/" in file for file in input_files[table])
        assert warehouse.modeled.read(f"{role}s").select(key).distinct().count() == 12
        assert f", {num_partitions}), REPARTITION_BY_NUM" in plans[f"{role}s"]
    assert not any(local_path(file).exists() for file in input_files["actor_movie"])


def ingest_films(warehouse, path, *rows):
    return refresh_films(
        warehouse, {"movies": write_csv(path, schemas.MOVIES.names, rows)}
    )


def test_refresh_is_incremental_until_another_job_rewrites_films(
    spark, warehouse, tmp_path
):
    films = [
        {"title_id": str(i), "title": "old", "country": "USA, UK", **INCOME_FIELDS}
        for i in range(20)
    ]
    films[5]["budget"] = "lots"
    initialize_film_warehouse(
        Tables(spark, write_data_folder(tmp_path, movies=films + films[:4])), warehouse
    )
    table_names = ["movies", "movies_clean", "movies_geo"]
    initial_locations = list(map(warehouse.modeled.location, table_names))

    def assert_tables_match_rebuild(rows):
        expected_tables = Tables(spark, write_data_folder(tmp_path, movies=rows))
        reopened_layer = reopen_warehouse(warehouse).modeled
        stored_tables = Tables(spark, warehouse.folder)
        for table in table_names:
            expected_rows = collect_tuples(expected_tables.modeled(table))
            assert_same_rows(reopened_layer.read(table), expected_rows)
            assert_same_rows(stored_tables.modeled(table), expected_rows)

    updates = [
        {"title_id": "0"},
        {"title_id": "1", "budget": "$9", **INCOME_FIELDS},
        {"title_id": "new", **INCOME_FIELDS},
    ]
    ingest_films(warehouse, tmp_path / "2020-11-09.csv", *updates[:2])
    report_df = ingest_films(
        warehouse, tmp_path / "2020-11-02.csv", films[0], updates[2]
    )
    assert list(map(warehouse.modeled.location, table_names)) == initial_locations
    assert {
        ("movies", 20, 21, 21),
        ("movies_geo", 20, 20, 20),
        ("actors", 0, 0, 0),
    } < set(collect_tuples(report_df))
    assert_tables_match_rebuild(updates + films[2:])
    assert_same_rows(
        warehouse.quarantine.read("movies_clean_malformed_money").select("title_id"),
        [("1",), ("5",)],
    )

    older_csv_path = write_csv(
        tmp_path / "2020-10-01.csv",
        schemas.MOVIES.names,
        [{"title_id": "1", "title": "direct"}],
    )
    merged_df = merge_film_delivery(warehouse, read_delivery(spark, older_csv_path))
    expected_counts = [("old", "kept", 18), (None, "kept", 2), ("direct", "updated", 1)]
    assert_same_rows(merged_df.groupBy("title", "action").count(), expected_counts)
    ingest_films(warehouse, tmp_path / "2020-11-16.csv", films[0])
    assert not set(map(warehouse.modeled.location, table_names)) & set(
        initial_locations
    )
    assert_tables_match_rebuild([films[0], *updates[1:], *films[2:]])


def test_releases_merge_by_export_time_regardless_of_file_name_and_layout(
    spark, warehouse, tmp_path
):
    releases = {
        "2021-03-01 wide.txt": "a,b,c,d,2019,Note,2020,2020,\nPeru,PER,GDP,G,,x,4,5,\nChad,TCD,GDP,G,1,,lots,,",
        "2020-03-01.csv": 'a,b,c,d,Year,e\nPerú,PER,GDP,G,2019,1\nPerú,PER,GDP,G,"2020",2\nPerú,,GDP,G,2018,3\ncut',
        "2022-03-01.csv": 'a,b,c,d,Year,"e\nPeru,PER,GDP,G,2019,9',
    }
    for file_name, text in releases.items():
        (tmp_path / file_name).write_text(text, encoding="utf-8")
    files, (wide_file, long_file, _) = [
        str(tmp_path / file_name) for file_name in releases
    ], releases
    assert_same_rows(
        builds.merge_indicator_releases(spark, "", warehouse=warehouse, files=files),
        [
            ("G", "PER", 2019, "Perú", 1.0, long_file, 1),
            ("G", "PER", 2020, "Peru", 5.0, wide_file, 2),
        ],
    )
    rejected_df = warehouse.quarantine.read("indicator_figures").select(
        "file_name", "line_no", "reason"
    )
    assert_same_rows(
        rejected_df, list(zip(releases, [3, 5, 1], ["number", "field_count", "header"]))
    )
    with pytest.raises(AnalysisException, match="PATH_NOT_FOUND"):
        builds.merge_indicator_releases(
            spark, "", files=[*files, str(tmp_path / "missing.csv")]
        )
