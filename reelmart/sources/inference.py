"""Schema inference from a full scan of a delivery."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    coalesce,
    col,
    count,
    expr,
    get,
    lit,
    nullif,
    posexplode_outer,
    zeroifnull,
)

from reelmart.functions import csv_text
from reelmart.schemas import schema_of
from reelmart.sources.deliveries import data_lines, first_headers


def infer_columns(lines: DataFrame) -> DataFrame:
    """Return the position, name, inferred type and value count of each column in the first header of each `source`.

    Inference uses every data line with valid quoting and the same field count as the header. Each column gets the
    narrowest of bigint, double and string that fits all of its values, defaulting to string if it has no values.
    """
    join_keys = ["source", "width", "index"]
    type_stats = (
        _explode_fields(data_lines(lines))
        .withColumn("type", csv_text.infer_field_type(col("field")))
        .groupBy(*join_keys)
        .agg(count("type").alias("value_count"), F.max("type").alias("type"))
    )
    columns = _explode_fields(first_headers(lines, "source")).join(
        type_stats, join_keys, "left"
    )
    return columns.select(
        "source",
        expr("index + 1L AS position"),
        nullif(csv_text.unquote(col("field")), lit("")).alias("column_name"),
        coalesce(get(lit(list(csv_text.FIELD_TYPES)), "type"), lit("string")).alias(
            "inferred_type"
        ),
        zeroifnull("value_count").alias("value_count"),
    )


def infer_layout(lines: DataFrame) -> csv_text.CsvLayout:
    """Infer the CSV layout of a delivery that has no declared schema."""
    columns = infer_columns(lines.withColumn("source", lit("delivery")))
    header_fields = sorted(
        columns.select(
            "position",
            csv_text.normalize_column_name(col("column_name")),
            "inferred_type",
        ).collect()
    )
    trailing_comma = len(header_fields) > 1 and header_fields[-1][1] is None
    schema_fields = header_fields[:-1] if trailing_comma else header_fields
    column_types = {name: inferred_type for _, name, inferred_type in schema_fields}
    if (
        not column_types
        or None in column_types
        or len(column_types) < len(schema_fields)
    ):
        raise ValueError(
            "the delivery needs a soundly quoted header that gives each column a name of its own"
        )
    return csv_text.CsvLayout(schema_of(column_types), trailing_comma=trailing_comma)


def _explode_fields(lines: DataFrame) -> DataFrame:
    """Explode lines with valid quoting into one row per `field`, with its `index` and the field count as `width`."""
    line = col("line")
    return (
        lines.filter(csv_text.has_valid_quoting(line))
        .select("source", csv_text.split_raw_fields(line).alias("fields"))
        .withColumn("width", array_size("fields"))
        .select("source", "width", posexplode_outer("fields").alias("index", "field"))
    )
