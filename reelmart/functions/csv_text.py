"""Validation and parsing of individual CSV lines.

Fields are comma-separated. A field either contains no double quotes or is fully quoted with inner quotes doubled.
Backslashes are literal, empty fields are null, and whitespace is not trimmed.

Spark's CSV parser repairs stray quotes, accepts numbers such as `NaN` and cannot distinguish a missing field from an
empty one. Lines are therefore validated with regular expressions, and only valid lines are passed to the parser.
"""

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_join,
    concat,
    exists,
    expr,
    from_csv,
    length,
    lit,
    lower,
    regexp_extract_all,
    regexp_replace,
    replace,
    split,
    transform,
    when,
)
from pyspark.sql.types import DoubleType, StructType

# Ordered from narrowest to widest: each type accepts every value of the preceding types.
FIELD_TYPES = ("bigint", "double", "string")

_BIGINT_PATTERN = r"[+-]?[0-9]{1,18}+"
_DOUBLE_PATTERN = r"[+-]?[0-9]++(?:\.[0-9]++)?+(?:[eE][+-]?[0-9]++)?+"
# Matches doubles that are too short to overflow, so they are known to be finite without parsing.
_SHORT_DOUBLE_PATTERN = r"[+-]?[0-9]{1,200}+(?:\.[0-9]++)?+(?:[eE][+-]?[0-9]{1,2}+)?+"
# Possessive quantifiers keep matching time linear and stack usage constant, regardless of field length.
_FIELD_PATTERN = r'(?:"(?:[^"]++|"")*+"|[^",]*+)'

_PARSER_OPTIONS = {"escape": '"', "charToEscapeQuoteEscaping": '"'}


@dataclass(frozen=True)
class CsvLayout:
    """Expected layout of a CSV line. Fields map to `schema` by position and must be string, bigint or double.

    With `allow_short_lines`, trailing fields may be missing and are read as null. With `trailing_comma`, each line
    has one extra trailing field, which is dropped.
    """

    schema: StructType
    allow_short_lines: bool = False
    trailing_comma: bool = False


def has_valid_quoting(line: Column) -> Column:
    """Check that every field either contains no quotes or is fully quoted and correctly escaped."""
    return line.rlike(rf"\A{_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+\z")


def split_raw_fields(line: Column) -> Column:
    """Split a line with valid quoting into an array of fields, preserving their quotes."""
    extracted_fields = regexp_extract_all(
        concat(line, lit(",")), lit(f"({_FIELD_PATTERN}),")
    )
    return when(line.contains('"'), extracted_fields).otherwise(split(line, ","))


def unquote(field: Column) -> Column:
    """Strip the enclosing quotes and unescape the inner quotes of a field from `split_raw_fields`."""
    inner_text = field.substr(lit(2), length(field) - 2)
    return when(
        field.startswith('"'), replace(inner_text, lit('""'), lit('"'))
    ).otherwise(field)


def infer_field_type(field: Column) -> Column:
    """Return the `FIELD_TYPES` index of the narrowest type that fits a raw field, or null if the field is empty."""

    def matches(pattern: str) -> Column:
        return field.rlike(rf'\A"?+{pattern}"?+\z')

    return (
        when(field.isin("", '""'), None)
        .when(matches(_BIGINT_PATTERN), 0)
        .when(
            matches(_SHORT_DOUBLE_PATTERN)
            | (matches(_DOUBLE_PATTERN) & ~_is_infinite(field)),
            1,
        )
        .otherwise(2)
    )


def normalize_column_name(header: Column) -> Column:
    """Convert a header field to a column name, e.g. `Country Name` to `country_name` and `1960` to `year_1960`."""
    name = regexp_replace(lower(header), "[^a-z0-9]", "_")
    return regexp_replace(name, r"\A(?=[0-9]{4}\z)", "year_")


def is_header_line(line: Column, layout: CsvLayout) -> Column:
    """Check whether a line's normalized fields match the layout's column names, in order."""
    expected = ",".join(layout.schema.names) + ("," if layout.trailing_comma else "")
    names = transform(
        split_raw_fields(line), lambda field: normalize_column_name(unquote(field))
    )
    return has_valid_quoting(line) & (array_join(names, ",") == expected)


def parse_line(line: Column, layout: CsvLayout) -> Column:
    """Parse a valid line into a struct of typed fields."""
    return from_csv(line, layout.schema.toDDL(), _PARSER_OPTIONS)


def get_validation_error(line: Column, layout: CsvLayout) -> Column:
    """Return the first failed check (`quoting`, `field_count` or `number`), or null if the line is valid."""
    is_parseable = line.rlike(
        _build_line_pattern(layout, bigint=_BIGINT_PATTERN, double=_DOUBLE_PATTERN)
    )
    return (
        when(
            line.rlike(
                _build_line_pattern(
                    layout, bigint=_BIGINT_PATTERN, double=_SHORT_DOUBLE_PATTERN
                )
            ),
            None,
        )
        .when(~has_valid_quoting(line), "quoting")
        .when(~line.rlike(_build_line_pattern(layout)), "field_count")
        .when(~is_parseable | _has_double_overflow(line, layout), "number")
    )


def _build_line_pattern(layout: CsvLayout, **number_patterns: str) -> str:
    """Build a full-line regex. Fields whose type is in `number_patterns` must be empty or match that pattern."""
    field_patterns = []
    for field in layout.schema:
        pattern = number_patterns.get(field.dataType.simpleString())
        field_patterns.append(
            f'(?:{pattern}|"(?:{pattern})?+")?+' if pattern else _FIELD_PATTERN
        )
    if layout.trailing_comma:
        field_patterns.append(_FIELD_PATTERN)
    separator = r"(?:,|\z)" if layout.allow_short_lines else ","
    return rf"\A{separator.join(field_patterns)}\z"


def _has_double_overflow(line: Column, layout: CsvLayout) -> Column:
    """Check whether any double field in the line overflows to infinity."""
    double_indices = [
        index
        for index, field in enumerate(layout.schema)
        if field.dataType == DoubleType()
    ]
    if not double_indices:
        return lit(False)
    indices_col = expr(f"array({', '.join(map(str, double_indices))})")
    double_fields = F.filter(
        split_raw_fields(line), lambda _, index: array_contains(indices_col, index)
    )
    return exists(double_fields, _is_infinite)


def _is_infinite(field: Column) -> Column:
    return F.abs(unquote(field).try_cast("double")) == float("inf")
