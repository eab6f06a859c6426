"""Helpers for adding result columns to a DataFrame of documents while preserving its other columns."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode_outer,
    lit,
    transform,
    xxhash64,
)


def text_or_empty(col_name: str) -> Column:
    """Cast a column to string, replacing null with an empty string."""
    return coalesce(col(col_name).cast("string"), lit(""))


def to_utf8_bytes(col_name: str) -> Column:
    """Encode a text column as UTF-8 bytes, treating null as empty."""
    return text_or_empty(col_name).cast("binary")


def text_key(col_name: str) -> Column:
    """Hash the text to distinguish documents that share an ID. The hash is stable across task retries."""
    return xxhash64(text_or_empty(col_name))


def evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return `func(value)`, evaluating `value` once per row even if it is used repeatedly or in nested lambdas."""
    return transform(array(value), lambda x: func(x))[0]


def make_unique_column_name(df: DataFrame, name: str) -> str:
    """Append underscores to `name` until it does not collide with a column of `df`."""
    existing_names = {col_name.lower() for col_name in df.columns}
    while name in existing_names:
        name += "_"
    return name


def with_struct_fields(df: DataFrame, struct: Column) -> DataFrame:
    """Add the fields of an expensive struct expression as columns, overwriting columns of the same name.

    The struct is wrapped in a generator so that a downstream filter on one of its fields does not recompute it.
    """
    temp_col = make_unique_column_name(df, "fields")
    struct_df = df.select("*", explode_outer(array(struct)).alias(temp_col))
    return (
        struct_df.drop(*struct_df.schema[temp_col].dataType.names)
        .select("*", f"{temp_col}.*")
        .drop(temp_col)
    )


def join_findings(
    docs_df: DataFrame,
    findings_df: DataFrame,
    output_col: str,
    id_col: str,
    text_col: str,
) -> DataFrame:
    """Left join findings to documents as `output_col`. Expects one `finding` per `doc_id` and `text_key`."""
    lookup_df = findings_df.select(
        F.struct("doc_id", "text_key", "finding").alias(output_col)
    )
    condition = col(id_col).eqNullSafe(col(output_col).doc_id) & (
        text_key(text_col) == col(output_col).text_key
    )
    return docs_df.join(lookup_df, condition, "left").withColumn(
        output_col, col(output_col).finding
    )


def rewrite_texts(
    docs_df: DataFrame,
    id_col: str,
    text_col: str,
    func: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Apply `func` to the documents, exposing their ID and text columns as `doc_id` and `text`.

    The function may drop rows and modify `text`. All other columns are preserved.
    """
    doc_struct = F.struct("*").withField(text_col, lit("")).alias("document")
    result_df = func(
        docs_df.select(
            col(id_col).alias("doc_id"), col(text_col).alias("text"), doc_struct
        )
    )
    return result_df.select(
        col("document").withField(text_col, col("text")).alias("document")
    ).select("document.*")
