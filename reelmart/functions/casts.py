"""Strict casts that return null unless the entire value is valid for the target type.

Spark's built-in casts trim their input, parse `1950` as January 1 and ignore trailing text after a date.
"""

from pyspark.sql import Column
from pyspark.sql.functions import when

_BIGINT_LIMIT = 2.0**63


def strict_date(text: Column) -> Column:
    """Parse an exact yyyy-mm-dd string as a Gregorian date in the years 1 to 9999."""
    return when(
        text.rlike(r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z"), text.try_cast("date")
    )


def strict_bigint(text: Column) -> Column:
    """Parse a string of ASCII digits with an optional sign as a 64-bit integer."""
    return when(text.rlike(r"\A[+-]?[0-9]+\z"), text.try_cast("bigint"))


def truncate_to_bigint(number: Column) -> Column:
    """Truncate a double toward zero, returning null if the result does not fit in 64 bits."""
    return when(
        (number >= -_BIGINT_LIMIT) & (number < _BIGINT_LIMIT), number.try_cast("bigint")
    )
