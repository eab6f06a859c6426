"""Read CSV deliveries as tables of numbered lines and split them into valid and rejected records.

A delivery is either raw CSV files or a Parquet archive of their lines with the `DELIVERY_LINES` schema.
Fields never span lines, so an unclosed quote invalidates only one line and large files can be read in parallel.

Both formats are read with three extra columns: `file_path`, which distinguishes files with the same name, `is_header`,
and `version`, which gives precedence to the latest export and, within an export, to the last line.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, min_by, struct, when

from reelmart import schemas
from reelmart.functions.csv_text import (
    CsvLayout,
    is_header_line,
    get_validation_error,
    parse_line,
)
from reelmart.sources import folders
from reelmart.sources.csv_files import ExportTimes, read_csv_files

# Each staged film table has its own delivery. The indicator tables share one delivery, with one file per table.
FILM_DELIVERIES = {
    "movies": "movies_csv",
    "people": "people_csv",
    "ratings": "ratings_csv",
    "title_principals": "principals_csv",
}
INDICATOR_DELIVERY = "indicators_csv"
INDICATOR_TABLES = ("gdp_wide", "population_wide", "gdp_long", "population_long")

LAYOUTS = {
    "movies": CsvLayout(schemas.MOVIES),
    "people": CsvLayout(schemas.PEOPLE, allow_short_lines=True),
    "ratings": CsvLayout(schemas.RATINGS),
    "title_principals": CsvLayout(schemas.TITLE_PRINCIPALS),
    "gdp_long": CsvLayout(schemas.GDP_LONG),
    "population_long": CsvLayout(schemas.POPULATION_LONG),
    "gdp_wide": CsvLayout(schemas.INDICATOR_WIDE, trailing_comma=True),
    "population_wide": CsvLayout(schemas.INDICATOR_WIDE, trailing_comma=True),
}


def locate_delivery(spark: SparkSession, data_dir: str, name: str) -> str:
    """Return the path of the CSV directory `name` in `data_dir`, falling back to the archive `name.parquet`."""
    csv_dir = f"{data_dir}/{name}"
    return csv_dir if folders.exists(spark, csv_dir) else f"{csv_dir}.parquet"


def open_delivery(
    spark: SparkSession, data_dir: str, name: str, export_times: ExportTimes = None
) -> DataFrame:
    """Read the lines of the named delivery in `data_dir`."""
    return read_delivery(spark, locate_delivery(spark, data_dir, name), export_times)


def read_delivery(
    spark: SparkSession, path: str, export_times: ExportTimes = None
) -> DataFrame:
    """Read lines from a Parquet archive or a CSV file, directory or glob. Archives use their stored export times."""
    if is_archive(path):
        return archived_lines(spark.read.schema(schemas.DELIVERY_LINES).parquet(path))
    return read_csv_files(spark, path, export_times)


def is_archive(path: str) -> bool:
    """Return whether `path` refers to a Parquet archive rather than CSV files."""
    return path.rstrip("/").endswith(".parquet")


def archived_lines(archive: DataFrame) -> DataFrame:
    """Convert archive rows to delivery lines by adding `file_path`, `is_header` and `version`."""
    version = "struct(exported_at, '' AS file, line_id AS position) AS version"
    return archive.selectExpr(
        "*", "file_name AS file_path", "line_no = 1 AS is_header", version
    )


def indicator_file_lines(lines: DataFrame, table: str) -> DataFrame:
    """Filter an indicator delivery to the lines of one staging table's file, `<table>.csv`."""
    return lines.filter(col("file_name") == f"{table}.csv")


def data_lines(lines: DataFrame) -> DataFrame:
    """Filter out headers and empty lines."""
    return lines.filter("NOT is_header AND line != ''")


def first_headers(lines: DataFrame, group_column: str) -> DataFrame:
    """Return the first header `line` for each value of `group_column`."""
    first_header = min_by("line", struct("version.file", "version.position"))
    return (
        lines.filter("is_header").groupBy(group_column).agg(first_header.alias("line"))
    )


def valid_rows(
    lines: DataFrame, layout: CsvLayout, *, keep: Sequence[str] = ()
) -> DataFrame:
    """Parse each valid data line into a typed row, followed by the passthrough columns in `keep`."""
    line = col("line")
    valid_lines = data_lines(lines).filter(get_validation_error(line, layout).isNull())
    return valid_lines.select(parse_line(line, layout).alias("fields"), *keep).select(
        "fields.*", *keep
    )


def rejected_lines(
    lines: DataFrame, layout: CsvLayout, *, check_headers: bool = False
) -> DataFrame:
    """Return the data lines that `valid_rows` excludes, each with its rejection `reason`.

    With `check_headers`, headers that do not match the layout are also returned, with the reason `header`.
    Fields are loaded by position, so a header mismatch is the only sign of reordered columns.
    """
    line = col("line")
    is_header = col("is_header")
    reason = when(~is_header & (line != ""), get_validation_error(line, layout))
    if check_headers:
        reason = reason.when(is_header & ~is_header_line(line, layout), "header")
    return (
        lines.withColumn("reason", reason)
        .filter("reason IS NOT NULL")
        .select(*schemas.REJECTED_LINES.names)
    )
