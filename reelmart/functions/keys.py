"""Deterministic keys derived from column values, so row identifiers are stable across task retries."""

from pyspark.sql import Column
from pyspark.sql.functions import concat_ws, expr, md5, sha2, to_json, unhex
from pyspark.sql.types import DoubleType, StructType

# Start and length of the five groups of hexadecimal digits in a UUID.
_UUID_GROUPS = ((1, 8), (9, 4), (13, 4), (17, 4), (21, 12))


def uuid_of(text: Column) -> Column:
    """Return the MD5 digest of a string, formatted as a UUID."""
    digest = md5(text)
    return concat_ws(
        "-", *(digest.substr(start, length) for start, length in _UUID_GROUPS)
    )


def row_fingerprint(schema: StructType) -> Column:
    """Hash the columns of `schema` with SHA-256. Rows that `distinct` treats as duplicates get the same digest."""
    # Adding zero normalizes -0.0 to 0.0. The two compare as equal but serialize differently.
    column_exprs = [
        (
            f"`{field.name}` + 0d AS `{field.name}`"
            if field.dataType == DoubleType()
            else f"`{field.name}`"
        )
        for field in schema
    ]
    return unhex(sha2(to_json(expr(f"struct({', '.join(column_exprs)})")), 256))
