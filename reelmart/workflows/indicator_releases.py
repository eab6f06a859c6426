"""Merge indicator releases with any file name, layout and year range into one table of the latest figures."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    col,
    count,
    get,
    lit,
    posexplode_outer,
    size,
    struct,
    transform,
    when,
    zip_with,
)

from reelmart.functions.csv_text import (
    FIELD_TYPES,
    has_valid_quoting,
    infer_field_type,
    split_raw_fields,
    unquote,
)
from reelmart.modeling.cleaning import filter_not_null
from reelmart.operators.joins import spread_join
from reelmart.operators.rows import union_all
from reelmart.sources.csv_files import ExportTimes
from reelmart.sources.deliveries import data_lines, first_headers, read_delivery
from reelmart.sources.scratch import Scratch
from reelmart.sources.warehouse import Warehouse
from reelmart.workflows.concurrency import run_concurrently

TABLE = "indicator_figures"

_KEY = ("indicator_code", "country_code", "year")
# Every layout starts with the country name and code, then the indicator name and code. Long format adds year and value.
_COUNTRY_NAME = 0
_COUNTRY_CODE = 1
_INDICATOR_CODE = 3
_YEAR = 4
_VALUE = 5


def merge_releases(
    warehouse: Warehouse, locations: Sequence[str], export_times: ExportTimes = None
) -> DataFrame:
    """Overwrite the table `indicator_figures` with the latest figure per indicator, country and year, and return it.

    Each file's header determines whether it is in long format (a line per year) or wide format (a column per year).
    The latest export takes precedence, but an empty field never overwrites a value. `releases` counts the files that
    report the figure. Invalid lines and malformed headers go to the quarantine table of the same name. A location
    with no files raises an error.
    """
    spark = warehouse.spark
    lines = union_all(
        read_delivery(spark, location, export_times) for location in locations
    )
    with Scratch(spark, "releases") as scratch:
        layouts = scratch.save(_detect_layouts(first_headers(lines, "file_path")))
        validated = spread_join(data_lines(lines), layouts, "file_path").withColumn(
            "reason", _rejection_reason()
        )
        malformed_headers = lines.filter(
            lines.is_header & ~has_valid_quoting(lines.line)
        ).withColumn("reason", lit("header"))
        rejected = union_all(
            [validated.filter("reason IS NOT NULL"), malformed_headers]
        )
        writes = [
            partial(
                warehouse.modeled.write,
                TABLE,
                _latest_figures(_extract_figures(validated.filter("reason IS NULL"))),
            ),
            partial(
                warehouse.quarantine.write,
                TABLE,
                rejected.select("file_name", "line_no", "reason", "line"),
            ),
        ]
        return run_concurrently(spark, writes)[0]


def _detect_layouts(headers: DataFrame) -> DataFrame:
    """Return each file's layout: an `is_long` flag, plus the year and the widest allowed type of each field."""
    valid_headers = headers.filter(has_valid_quoting(headers.line))
    parsed_headers = valid_headers.select(
        "file_path", transform(split_raw_fields(headers.line), unquote).alias("names")
    )
    is_long = (size("names") == _VALUE + 1) & get("names", _YEAR).eqNullSafe("Year")

    def parse_year(name: Column, index: Column) -> Column:
        return when(
            ~is_long & (index >= _YEAR) & name.rlike(r"\A[0-9]{4}\z"),
            name.cast("bigint"),
        )

    def get_widest_type(name: Column, index: Column) -> Column:
        return (
            when(is_long & (index == _YEAR), FIELD_TYPES.index("bigint"))
            .when(
                (is_long & (index == _VALUE)) | parse_year(name, index).isNotNull(),
                FIELD_TYPES.index("double"),
            )
            .otherwise(FIELD_TYPES.index("string"))
        )

    field_metadata = [
        transform("names", parse_year).alias("years"),
        transform("names", get_widest_type).alias("types"),
    ]
    return parsed_headers.select("file_path", is_long.alias("is_long"), *field_metadata)


def _rejection_reason() -> Column:
    fields = split_raw_fields(col("line"))
    type_mismatches = zip_with(
        fields,
        "types",
        lambda field, widest_type: infer_field_type(field) > widest_type,
    )
    return (
        when(~has_valid_quoting(col("line")), "quoting")
        .when(size(fields) != size("types"), "field_count")
        .when(array_contains(type_mismatches, True), "number")
    )


def _extract_figures(valid_lines: DataFrame) -> DataFrame:
    """Unpivot valid lines to one row per non-null value that has a year, an indicator code and a country code."""
    fields = transform(
        split_raw_fields(valid_lines.line),
        lambda field: when(~field.isin("", '""'), unquote(field)),
    )
    exploded = valid_lines.withColumn("texts", fields).select(
        "*", posexplode_outer("texts").alias("place", "text")
    )
    figures = exploded.selectExpr(
        f"get(texts, {_INDICATOR_CODE}) AS indicator_code",
        f"get(texts, {_COUNTRY_CODE}) AS country_code",
        f"if(is_long AND place = {_VALUE}, try_cast(get(texts, {_YEAR}) AS bigint), get(years, place)) AS year",
        f"get(texts, {_COUNTRY_NAME}) AS country_name",
        "try_cast(text AS double) AS value",
        *["file_name", "file_path", "version", "place"],
    )
    return filter_not_null(figures, (*_KEY, "value"))


def _latest_figures(figures: DataFrame) -> DataFrame:
    figure = struct("version", "place", "country_name", "value", "file_name")
    per_file = figures.groupBy(*_KEY, "file_path").agg(F.max(figure).alias("figure"))
    latest = per_file.groupBy(*_KEY).agg(
        F.max("figure").alias("figure"), count("*").alias("releases")
    )
    return latest.select(
        *_KEY, "figure.country_name", "figure.value", "figure.file_name", "releases"
    )
