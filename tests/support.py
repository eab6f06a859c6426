"""Test helpers for building small inputs and comparing results."""

import csv
import math
import uuid
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from datetime import UTC, datetime, timedelta
from pathlib import Path
from typing import Any
from unittest import mock
from urllib.parse import urlparse

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from reelmart import schemas
from reelmart.operators import joins
from reelmart.sources.warehouse import LAYERS, Namespace, Warehouse

DELIVERIES = (
    "movies_csv",
    "people_csv",
    "ratings_csv",
    "principals_csv",
    "indicators_csv",
)
TABLES = {
    **{
        name: schema
        for name, schema in schemas.STAGED.items()
        if not name.endswith("_wide")
    },
    **dict.fromkeys(DELIVERIES, schemas.DELIVERY_LINES),
}

# Force small tables onto the large-table code paths: disable auto-broadcast and treat most join keys as skewed.
SKEW_JOIN_SETTINGS = {
    joins.ROWS_PER_SALT_BUCKET: "3",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}

Record = Mapping[str, Any]


def arrow_table(schema: StructType, rows: Iterable[Record | Sequence[Any]]) -> pa.Table:
    """Build an Arrow table from tuples or dicts. Columns missing from a dict are null."""
    records = [
        row if isinstance(row, Mapping) else dict(zip(schema.names, row, strict=True))
        for row in rows
    ]
    assert all(set(record) <= set(schema.names) for record in records)
    return pa.Table.from_pylist(records, to_arrow_schema(schema))


def make_df(
    spark: SparkSession,
    schema: StructType | str,
    rows: Iterable[Record | Sequence[Any]],
) -> DataFrame:
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return spark.createDataFrame(arrow_table(schema, rows), schema)


def write_data_folder(folder: Path, **tables: Iterable[Record | Sequence[Any]]) -> str:
    """Write each table to `folder` as Parquet and return the folder path. Omitted tables are written empty."""
    assert set(tables) <= set(TABLES)
    for name, schema in TABLES.items():
        pq.write_table(
            arrow_table(schema, tables.get(name, [])), folder / f"{name}.parquet"
        )
    return str(folder)


def write_csv(path: Path, columns: Sequence[str], rows: Iterable[Record]) -> str:
    """Write a CSV file with a header and return its path. Missing columns are left empty."""
    path.parent.mkdir(exist_ok=True)
    with path.open("w", encoding="utf-8", newline="") as file:
        writer = csv.DictWriter(file, columns)
        writer.writeheader()
        writer.writerows(rows)
    return str(path)


def file_lines(
    file_name: str, lines: Sequence[str], *, week: int = 0, first_id: int = 0
) -> list[Record]:
    """Build one record per line of a delivered file. The first line is the header."""
    exported_at = datetime(2020, 11, 2, tzinfo=UTC) + timedelta(weeks=week)
    return [
        {
            "line_id": first_id + line_no,
            "file_name": file_name,
            "line_no": line_no,
            "exported_at": exported_at,
            "line": line,
        }
        for line_no, line in enumerate(lines, start=1)
    ]


def run_sql(data_dir: str, sql: str) -> pa.Table:
    """Run a DuckDB query against the Parquet tables in `data_dir`."""
    with duckdb.connect() as db:
        db.execute("SET TimeZone = 'UTC'")
        for name in TABLES:
            db.execute(f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet'")
        return db.sql(sql).to_arrow_table()


def collect_tuples(data: DataFrame | pa.Table) -> list[tuple[Any, ...]]:
    """Collect all rows as tuples, preserving row order."""
    table = data if isinstance(data, pa.Table) else data.toArrow()
    return list(zip(*(column.to_pylist() for column in table.columns), strict=True))


def assert_same_rows(
    actual: DataFrame | pa.Table | list, expected: DataFrame | pa.Table | list
) -> None:
    """Assert that the rows are equal as multisets, tolerating floating-point error from summation order."""
    actual_rows, expected_rows = (
        sorted(x if isinstance(x, list) else collect_tuples(x), key=_sort_key)
        for x in (actual, expected)
    )
    assert len(actual_rows) == len(expected_rows)
    for actual_row, expected_row in zip(actual_rows, expected_rows, strict=True):
        assert _close(actual_row, expected_row), f"{actual_row} != {expected_row}"


def executed_plan(df: DataFrame) -> str:
    """Execute the query and return its final physical plan."""
    df.collect()
    return df._jdf.queryExecution().executedPlan().toString()


@contextmanager
def settings(spark: SparkSession, changes: Mapping[str, str]) -> Iterator[None]:
    original_conf = {key: spark.conf.get(key, None) for key in changes}
    try:
        for key, value in changes.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in original_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def local_path(location: str) -> Path:
    return Path(urlparse(location).path)


def reopen_warehouse(warehouse: Warehouse) -> Warehouse:
    """Reopen the warehouse folder with an empty catalog, simulating a new session without a metastore."""
    suffix = uuid.uuid4().hex
    return Warehouse(
        warehouse.spark,
        warehouse.folder,
        **{layer: f"{layer}_{suffix}" for layer in LAYERS},
    )


class SimulatedCrash(Exception):
    """Raised to simulate the termination of a job's process."""


@contextmanager
def stop_at_write(
    table: str, *, number: int = 1, after_writing: bool = False
) -> Iterator[None]:
    """Simulate a crash just before or after the `number`th write to `table`. Creating it empty does not count."""
    original_write, write_log = Namespace.write, []

    def write_or_crash(
        namespace: Namespace, name: str, df: DataFrame, **options: Any
    ) -> DataFrame:
        if not options.get("replace", True):
            return original_write(namespace, name, df, **options)
        write_log.append(name)
        if name != table or write_log.count(table) != number:
            return original_write(namespace, name, df, **options)
        if after_writing:
            original_write(namespace, name, df, **options)
        raise SimulatedCrash

    with mock.patch.object(Namespace, "write", write_or_crash):
        yield


def _sort_key(row: Sequence[Any]) -> tuple[list[str], list[float]]:
    non_float_key = ["" if isinstance(value, float) else repr(value) for value in row]
    return non_float_key, [value for value in row if isinstance(value, float)]


def _close(found: Any, wanted: Any) -> bool:
    if isinstance(found, list | tuple) and isinstance(wanted, list | tuple):
        return len(found) == len(wanted) and all(map(_close, found, wanted))
    if isinstance(found, float) and isinstance(wanted, float):
        return math.isclose(found, wanted, rel_tol=1e-9, abs_tol=1e-9)
    return found == wanted
