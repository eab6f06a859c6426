"""Helpers for delimited strings such as `Peru, UK, USA`. Separators are literal and whitespace is not trimmed."""

import re
from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_size,
    coalesce,
    lit,
    nullif,
    split,
    substring_index,
    transform,
    when,
)


def split_list(text: Column, separator: str) -> Column:
    """Split a delimited string into an array, preserving empty items."""
    return split(text, re.escape(separator))


def first_item(text: Column, separator: str) -> Column:
    """Return the substring before the first separator."""
    return substring_index(text, separator, 1)


def drop_first_item(items: Column) -> Column:
    """Return the array without its first item."""
    return F.slice(items, 2, array_size(items))


def join_list(items: Column, separator: str) -> Column:
    """Join the items into a delimited string, returning null if the result is empty."""
    return nullif(array_join(items, separator), lit(""))


def recode(item: Column, mapping: Mapping[str, str]) -> Column:
    """Replace an item with its value in `mapping`, leaving unmapped items unchanged."""
    replacements = [when(item == old, new) for old, new in mapping.items()]
    return coalesce(*replacements, item)


def recode_items(items: Column, mapping: Mapping[str, str]) -> Column:
    """Apply `recode` to every item in an array."""
    return transform(items, lambda item: recode(item, mapping))
