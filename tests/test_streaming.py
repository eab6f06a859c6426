"""Test how streaming jobs handle new files and restarts. Crashes are simulated."""

import os
import re
import shutil
from unittest import mock

import pytest
from pyspark.errors import StreamingQueryException

from reelmart import schemas
from reelmart.modeling.lineage import Tables
from reelmart.plans import streams
from reelmart.plans.sql import crosscheck_sql
from reelmart.sources.scratch import Scratch
from reelmart.streaming import credit_checks, films, ratings
from tests.support import (
    SimulatedCrash,
    assert_same_rows,
    local_path,
    run_sql,
    write_csv,
    write_data_folder,
)

# Each entry is (job, module, name of the module's function that writes a micro-batch).
JOBS = [
    (streams.stream_latest_ratings, ratings, "merge_into"),
    (streams.stream_credit_checks, credit_checks, "_add"),
    (streams.stream_clean_movies, films, "append_unseen"),
]


def count_committed_batches(warehouse, stream_name):
    return len(
        list(
            (local_path(warehouse.folder) / "progress" / stream_name).glob(
                "*/commits/[0-9]*"
            )
        )
    )


def test_invalid_rating_lines_are_quarantined_exactly_once(
    spark, awkward_data, warehouse
):
    with mock.patch.object(
        ratings, "merge_into", side_effect=SimulatedCrash
    ), pytest.raises(StreamingQueryException):
        streams.stream_latest_ratings(spark, awkward_data, warehouse=warehouse)
    for _ in range(2):
        streams.stream_latest_ratings(spark, awkward_data, warehouse=warehouse)
    rejected_sql = f"SELECT * EXCLUDE (source) FROM ({crosscheck_sql('list_rejected_lines')}) WHERE source = 'ratings_csv'"
    assert_same_rows(
        warehouse.quarantine.read(ratings.TABLE), run_sql(awkward_data, rejected_sql)
    )


def test_late_arriving_csv_files_are_processed_regardless_of_age(
    spark, warehouse, tmp_path
):
    def write_ratings_csv(day, **votes):
        rows = [
            {"title_id": title_id, "total_votes": count}
            for title_id, count in votes.items()
        ]
        return write_csv(
            tmp_path / "ratings_csv" / f"ratings_2020-11-{day:02}.csv",
            schemas.RATINGS.names,
            rows,
        )

    write_ratings_csv(9, t1=20)
    streams.stream_latest_ratings(spark, str(tmp_path), warehouse=warehouse)
    os.utime(write_ratings_csv(2, t1=10, t2=5, t3="many"), (1e9, 1e9))
    latest_df = streams.stream_latest_ratings(spark, str(tmp_path), warehouse=warehouse)
    assert_same_rows(
        latest_df.selectExpr("title_id", "total_votes", "day(exported_at)"),
        [("t1", 20, 9), ("t2", 5, 2)],
    )
    assert_same_rows(
        warehouse.quarantine.read(ratings.TABLE).select("line_no", "reason"),
        [(4, "number")],
    )


def test_overwritten_single_file_is_reprocessed_without_python_udfs(
    spark, warehouse, tmp_path
):
    movie_rows = [
        {
            "title_id": title_id,
            "usa_gross_income": "$ 1",
            "worlwide_gross_income": "$ 2",
        }
        for title_id in "ab"
    ]
    with mock.patch.object(
        Scratch, "save", autospec=True, side_effect=Scratch.save
    ) as mock_save:
        for size in (1, 2):
            data_dir = write_data_folder(tmp_path, movies=movie_rows[:size])
            cleaned_df = streams.stream_clean_movies(
                spark, data_dir, warehouse=warehouse
            )
    assert_same_rows(cleaned_df.select("title_id"), [("a",), ("b",)])
    plan = mock_save.call_args.args[1]._jdf.queryExecution().executedPlan().toString()
    assert "HashAggregate" in plan and not re.search("Python|Arrow", plan)


def test_directory_source_is_read_in_place_and_incrementally(
    spark, awkward_data, warehouse, tmp_path
):
    for table in ("movies", "people"):
        shutil.copy(f"{awkward_data}/{table}.parquet", tmp_path)
    credits_df = Tables(spark, awkward_data).staged("title_principals")
    for batch_df in (
        credits_df.filter("job IS NULL"),
        credits_df.filter("job IS NOT NULL"),
    ):
        batch_df.write.mode("append").parquet(f"{tmp_path}/title_principals.parquet")
        counts_df = streams.stream_credit_checks(
            spark, str(tmp_path), warehouse=warehouse
        )
    assert count_committed_batches(warehouse, credit_checks.TABLE) == 2
    assert_same_rows(
        counts_df, run_sql(awkward_data, crosscheck_sql("stream_credit_checks"))
    )
