"""Read CSV files in place as numbered lines.

Each file split is read by its own task, so a line's index within its split is known at read time. That is enough to
identify headers and order the lines of a file. Absolute line numbers also need the row counts of the preceding splits,
which are joined in from a second scan; Spark eliminates that join from queries that do not use them.
"""

from collections.abc import Mapping
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    count,
    expr,
    lit,
    map_from_arrays,
    raise_error,
    regexp_substr,
    try_element_at,
    try_to_timestamp,
)

# File export times: a mapping of file name to timestamp, or a Spark datetime pattern for the whole name, such as
# `'movies_'yyyyMMdd'.csv'`. Defaults to a date like 2020-11-02 in the name, falling back to the modification time.
ExportTimes = Mapping[str, datetime | str] | str | None

_ONE_SPLIT_PER_TASK = {
    "spark.sql.files.openCostInBytes": "4g",
    "spark.sql.files.maxPartitionNum": str(2**31 - 1),
}
_ROW_INDEX_IN_TASK = f"monotonically_increasing_id() & {2**33 - 1}"
_SPLIT = ["file_path", "split_start"]


def read_csv_files(
    spark: SparkSession, path: str, export_times: ExportTimes = None
) -> DataFrame:
    """Read the lines of a CSV file, directory or glob, with the columns documented in `deliveries`."""
    return number_lines(
        with_file_metadata(split_reader_session(spark).read.text(path)), export_times
    )


def split_reader_session(spark: SparkSession) -> SparkSession:
    """Clone the session to read one split per task, with split boundaries independent of the executor count."""
    session = SparkSession(spark.sparkContext, spark._jsparkSession.cloneSession())
    for setting, value in _ONE_SPLIT_PER_TASK.items():
        session.conf.set(setting, value)
    return session


def with_file_metadata(text: DataFrame) -> DataFrame:
    """Add file and split metadata to each `line` of a text scan or stream from a `split_reader_session`."""
    return text.selectExpr(
        "_metadata.file_path",
        "_metadata.file_block_start AS split_start",
        "_metadata.file_modification_time AS modified_at",
        "value AS line",
    )


def number_lines(text: DataFrame, export_times: ExportTimes = None) -> DataFrame:
    """Add line numbers to the output of `with_file_metadata`. `line_id` is sequential across files in arrival order."""
    arrival_window = Window.orderBy("modified_at", *_SPLIT)
    split_sizes = text.groupBy(*_SPLIT).agg(
        count("*").alias("size"), F.max("modified_at").alias("modified_at")
    )
    split_offsets = split_sizes.select(
        *_SPLIT,
        (F.sum("size").over(arrival_window) - split_sizes.size).alias(
            "before_in_delivery"
        ),
        (
            F.sum("size").over(arrival_window.partitionBy("file_path"))
            - split_sizes.size
        ).alias("before_in_file"),
    )
    indexed = text.withColumn("place", expr(_ROW_INDEX_IN_TASK)).join(
        split_offsets, _SPLIT, "left"
    )
    lines = indexed.selectExpr(
        "*",
        "url_decode(replace(substring_index(file_path, '/', -1), '+', '%2B')) AS file_name",
    )
    return lines.withColumn("exported_at", _export_time(export_times)).selectExpr(
        "before_in_delivery + place + 1 AS line_id",
        "file_name",
        "before_in_file + place + 1 AS line_no",
        "exported_at",
        "line",
        "file_path",
        "split_start + place = 0 AS is_header",
        "struct(exported_at, file_path AS file, split_start + place AS position) AS version",
    )


def _export_time(export_times: ExportTimes) -> Column:
    file_name = col("file_name")
    if export_times is None:
        return coalesce(
            try_to_timestamp(regexp_substr(file_name, lit(r"\d{4}-\d\d-\d\d"))),
            "modified_at",
        )
    if isinstance(export_times, str):
        exported_at = try_to_timestamp(file_name, lit(export_times))
    else:
        timestamps = array(
            *(lit(timestamp).cast("timestamp") for timestamp in export_times.values())
        )
        exported_at = try_element_at(
            map_from_arrays(lit(list(export_times)), timestamps), file_name
        )
    return coalesce(
        exported_at, raise_error(concat(lit("no export time is known for "), file_name))
    )
