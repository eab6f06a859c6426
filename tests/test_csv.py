"""Tests for CSV parsing, file loading and schema inference. The malformed lines are synthetic."""

import csv
import gzip
import itertools
import os
import re

import pytest
from hypothesis import HealthCheck, given
from hypothesis import settings as examples
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from reelmart import schemas
from reelmart.functions.csv_text import CsvLayout
from reelmart.plans.loading import load_inferred_csv, load_people_csv
from reelmart.plans.registry import PLANS
from reelmart.plans.sql import crosscheck_sql
from reelmart.sources.csv_files import read_csv_files
from reelmart.sources.deliveries import archived_lines, rejected_lines, valid_rows
from reelmart.sources.inference import infer_columns, infer_layout
from reelmart.workflows.loading import RejectedDeliveryError, load_delivery
from tests.support import (
    DELIVERIES,
    assert_same_rows,
    executed_plan,
    file_lines,
    make_df,
    run_sql,
    settings,
    collect_tuples,
    write_data_folder,
)

TEXTS = CsvLayout(schemas.schema_of({"a": "string", "b": "string"}))
TYPED = CsvLayout(
    schemas.schema_of({"full_name": "string", "count": "bigint", "year_1960": "double"})
)


def make_delivery(spark, header, *raw_lines):
    return archived_lines(
        make_df(
            spark, schemas.DELIVERY_LINES, file_lines("x.csv", [header, *raw_lines])
        )
    )


def csv_encodings(value):
    quoted = '"' + value.replace('"', '""') + '"'
    return [quoted] if set(value) & set('",') else [quoted, value]


def test_every_short_line_is_either_loaded_exactly_or_rejected(spark):
    def generate_strings(max_length):
        return [
            "".join(chars)
            for size in range(max_length + 1)
            for chars in itertools.product('",a \\\0', repeat=size)
        ]

    decoded_fields = {
        text: value or None
        for value in generate_strings(5)
        for text in csv_encodings(value)
    }
    raw_lines = generate_strings(6)[1:]
    expected = [
        (decoded_fields[text[:index]], decoded_fields[text[index + 1 :]], text)
        for text in raw_lines
        for index, char in enumerate(text)
        if char == ","
        and text[:index] in decoded_fields
        and text[index + 1 :] in decoded_fields
    ]
    lines = make_delivery(spark, "a,b", *raw_lines)
    assert_same_rows(valid_rows(lines, TEXTS, keep=["line"]), expected)
    assert {line for *_, line in collect_tuples(rejected_lines(lines, TEXTS))} == set(
        raw_lines
    ) - {line for *_, line in expected}


FIELD_TEXT = st.text(
    st.characters(exclude_characters="\r\n", exclude_categories=["Cs"]), min_size=1
)
TYPED_ROW = st.tuples(
    FIELD_TEXT,
    st.none() | st.integers(1 - 10**18, 10**18 - 1),
    st.none() | st.floats(allow_nan=False, allow_infinity=False),
)


@examples(
    max_examples=8,
    deadline=None,
    database=None,
    derandomize=True,
    suppress_health_check=list(HealthCheck),
)
@given(st.lists(TYPED_ROW, min_size=30, max_size=60))
def test_rows_round_trip_through_csv(spark, rows):
    raw_lines = [
        ",".join(
            "" if value is None else csv_encodings(str(value))[-1] for value in row
        )
        for row in rows
    ]
    assert (
        collect_tuples(valid_rows(make_delivery(spark, "header", *raw_lines), TYPED))
        == rows
    )


def test_rejection_reason_is_first_failed_check(spark):
    expected = {
        'a"b,seven': "quoting",
        '"a" ,1,1': "quoting",
        "a,seven": "field_count",
        "a,1,1,": "field_count",
        **{f"a,{count},1": "number" for count in ["1.0", " 1", "1" * 19, "٧", "-"]},
        **{
            f"a,1,{double}": "number"
            for double in ["1.", ".5", "NaN", "1d", "1e999", '"-1e309"', "9" * 310]
        },
    }
    lines = make_delivery(
        spark, "header", *expected, "", 'a,"+1","1e308"', ",,", "a,1,1e-999"
    )
    assert (
        dict(collect_tuples(rejected_lines(lines, TYPED).select("line", "reason")))
        == expected
    )
    assert collect_tuples(valid_rows(lines, TYPED)) == [
        ("a", 1, 1e308),
        (None, None, None),
        ("a", 1, 0.0),
    ]


def test_short_lines_load_only_when_layout_allows_them(spark):
    lines = make_delivery(spark, "header", "a", " ", "a,1", "a,x", "a,1,2,")
    jagged_layout = CsvLayout(TYPED.schema, allow_short_lines=True)
    assert collect_tuples(valid_rows(lines, jagged_layout)) == [
        ("a", None, None),
        (" ", None, None),
        ("a", 1, None),
    ]
    assert valid_rows(lines, TYPED).isEmpty()


def test_long_field_is_not_truncated(spark):
    text = 'a "quoted", word ' * 60_000
    lines = make_delivery(
        spark, "a,b", f"x,{csv_encodings(text)[0]}", f"x,{csv_encodings(text)[0][:-1]}"
    )
    assert collect_tuples(valid_rows(lines, TEXTS)) == [("x", text)]
    assert collect_tuples(rejected_lines(lines, TEXTS).select("line_no", "reason")) == [
        (3, "quoting")
    ]


def test_load_quarantines_malformed_lines_and_reordered_headers(spark, warehouse):
    ordered_lines = file_lines(
        "good.csv", ['"Full Name",Count,"1960"', "a,1,2", "b,two,2"]
    )
    reordered_lines = file_lines(
        "moved.csv", ["Full Name,1960,Count", "c,3,4"], first_id=10
    )
    lines = archived_lines(
        make_df(spark, schemas.DELIVERY_LINES, ordered_lines + reordered_lines)
    )
    staged = load_delivery(warehouse, "things", lines, TYPED)
    assert_same_rows(staged, [("a", 1, 2.0), ("c", 3, 4.0)])
    quarantined = warehouse.quarantine.read("things").select(
        "file_name", "line_no", "reason"
    )
    assert_same_rows(
        quarantined, [("good.csv", 3, "number"), ("moved.csv", 1, "header")]
    )


def test_exceeding_max_rejected_leaves_staging_table_unchanged(spark, warehouse):
    load_delivery(
        warehouse,
        "things",
        make_delivery(spark, "a,b", "old,row", "cut"),
        TEXTS,
        max_rejected=1,
    )
    with pytest.raises(RejectedDeliveryError, match="2 bad lines"):
        load_delivery(
            warehouse,
            "things",
            make_delivery(spark, "a,b", "new,row", "cut", "cut"),
            TEXTS,
            max_rejected=1,
        )
    assert collect_tuples(warehouse.staging.read("things")) == [("old", "row")]
    assert warehouse.quarantine.read("things").count() == 2


def test_load_accepts_custom_schema_file(spark, tmp_path):
    path = tmp_path / "schema.json"
    path.write_text(
        '[{"name": "who", "type": "string"}, {"name": "age", "type": "bigint"}]'
    )
    folder = write_data_folder(
        tmp_path, people_csv=file_lines("x.csv", ["who,age", "a,7", "b"])
    )
    assert_same_rows(
        load_people_csv(spark, folder, schema_file=str(path)), [("a", 7), ("b", None)]
    )


def test_line_numbers_are_correct_across_file_splits(spark, tmp_path):
    line_counts = {"b.csv": 900, "a b+c.csv": 400, "c.csv.gz": 50}
    for mtime_offset, (name, count) in enumerate(line_counts.items()):
        content = "".join(
            f"{number}\r\n" if number % 7 else "\n" for number in range(1, count + 1)
        ).encode()
        (tmp_path / name).write_bytes(
            gzip.compress(content) if name.endswith(".gz") else content
        )
        os.utime(
            tmp_path / name,
            (1_600_000_000 + mtime_offset, 1_600_000_000 + mtime_offset),
        )

    with settings(
        spark,
        {
            "spark.sql.files.maxPartitionBytes": "500",
            "spark.sql.files.openCostInBytes": "0",
        },
    ):
        lines = read_csv_files(spark, str(tmp_path))
        assert spark.read.text(str(tmp_path)).rdd.getNumPartitions() > len(line_counts)
    actual = collect_tuples(
        lines.dropDuplicates(["line_id"])
        .orderBy("line_id")
        .select("file_name", "line_no", "line")
    )
    single_file_rows = collect_tuples(
        lines.filter("file_name = 'a b+c.csv' AND line != ''").select("line_no", "line")
    )

    expected = [
        (name, n, str(n) if n % 7 else "")
        for name, count in line_counts.items()
        for n in range(1, count + 1)
    ]
    assert actual == expected
    assert sorted(single_file_rows) == [
        (number, str(number)) for number in range(1, 401) if number % 7
    ]


def test_valid_rows_uses_single_file_scan_without_shuffle(spark, tmp_path):
    for name in "ab":
        (tmp_path / f"{name}.csv").write_text("a,b\n" * 300 + "cut\n")
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "500"}):
        lines = read_csv_files(spark, str(tmp_path))
    loaded = valid_rows(lines, TEXTS, keep=["version"])
    assert re.findall(r"FileScan \w+|Exchange", executed_plan(loaded)) == [
        "FileScan text"
    ]
    assert loaded.distinct().count() == 2 * 299
    assert_same_rows(
        rejected_lines(lines, TEXTS).select("file_name", "line_no"),
        [("a.csv", 301), ("b.csv", 301)],
    )


@pytest.fixture(scope="module")
def csv_folder(small_data, tmp_path_factory):
    """Write the small dataset's deliveries as CSV files and return the directory path."""
    folder = tmp_path_factory.mktemp("csv")
    for name in DELIVERIES:
        (folder / name).mkdir()
        query = f"SELECT file_name, epoch(min(exported_at)), list(line ORDER BY line_no) FROM {name} GROUP BY 1"
        for file_name, exported_at, lines in collect_tuples(run_sql(small_data, query)):
            (folder / name / file_name).write_text(
                "\n".join(lines) + "\n", encoding="utf-8"
            )
            os.utime(folder / name / file_name, (exported_at, exported_at))
    return str(folder)


@pytest.mark.parametrize(
    "name",
    [
        *[
            "load_movies_csv",
            "load_people_csv",
            "load_ratings_csv",
            "load_principals_csv",
            "load_indicators_long",
        ],
        *[
            "load_indicators_wide",
            "unpivot_indicator",
            "infer_csv_schema",
            "list_rejected_lines",
        ],
        *[
            "build_film_warehouse",
            "build_indicator_warehouse",
            "stream_latest_ratings",
            "merge_indicator_releases",
        ],
    ],
)
def test_csv_files_and_archive_produce_same_result(spark, small_data, csv_folder, name):
    actual = PLANS[name](spark, csv_folder).drop("line_id")
    assert_same_rows(
        actual, run_sql(small_data, crosscheck_sql(name)).select(actual.columns)
    )


def test_inference_picks_narrowest_type_that_fits_all_values(spark):
    lines = make_delivery(
        spark,
        'a,"b,c",d,e,f',
        '1,"2",3,,1',
        '+4,7.0,x,"",1e999',
        "too,few",
        'un"sound,x,x,x,x',
    )
    columns = (
        infer_columns(lines.withColumn("source", lit("s")))
        .orderBy("position")
        .drop("source", "position")
    )
    expected = [
        ("a", "bigint", 2),
        ("b,c", "double", 2),
        ("d", "string", 2),
        ("e", "string", 0),
        ("f", "string", 2),
    ]
    assert collect_tuples(columns) == expected


def test_delivery_loads_with_inferred_layout(spark, tmp_path):
    lines = file_lines(
        "x.csv",
        ['"Full Name","Count","1960",', '"a","3000000000","2",', '"b","","2.5",'],
    )
    loaded = load_inferred_csv(spark, write_data_folder(tmp_path, principals_csv=lines))
    assert loaded.schema == TYPED.schema
    assert_same_rows(loaded, [("a", 3_000_000_000, 2.0), ("b", None, 2.5)])


def test_inference_can_select_single_file_from_delivery(spark, tmp_path):
    lines = file_lines("x.csv", ["a,b", "1,2"]) + file_lines(
        "y.csv", ["c", "2.5"], first_id=2
    )
    folder = write_data_folder(tmp_path, indicators_csv=lines)
    assert load_inferred_csv(
        spark, folder, delivery="indicators_csv", file_name="y.csv"
    ).first().asDict() == {"c": 2.5}


def test_inference_preserves_all_well_formed_lines(spark, medium_data):
    loaded = load_inferred_csv(spark, medium_data).selectExpr(
        "title_id", "name_id", "category", "job", "characters"
    )
    malformed_ids_sql = f"SELECT line_id FROM ({crosscheck_sql('list_rejected_lines')}) WHERE reason != 'number'"
    query = f"SELECT line FROM principals_csv WHERE line_no > 1 AND line != '' AND line_id NOT IN ({malformed_ids_sql})"
    parsed_rows = csv.reader(
        line for (line,) in collect_tuples(run_sql(medium_data, query))
    )
    assert_same_rows(
        loaded,
        [tuple(text or None for text in [row[0], *row[2:]]) for row in parsed_rows],
    )


@pytest.mark.parametrize("header", ['a,"b', "a,A", "a,,b"])
def test_inference_rejects_invalid_header(spark, header):
    with pytest.raises(ValueError, match="header"):
        infer_layout(make_delivery(spark, header, "1,2"))


def test_schema_file_rejects_unknown_types(tmp_path):
    path = tmp_path / "schema.json"
    path.write_text(
        '[{"name": "a", "type": "string"}, {"name": "b", "type": "string"}]'
    )
    assert schemas.read_schema_file(path) == TEXTS.schema
    path.write_text('[{"name": "a", "type": "int"}]')
    with pytest.raises(ValueError, match="unknown column types"):
        schemas.read_schema_file(path)
