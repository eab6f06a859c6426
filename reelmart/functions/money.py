"""Parsing of monetary strings such as `$ 1200` or `INR 2300000000`."""

from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql.functions import format_string, raise_error, substring_index, when

_MONEY_PATTERN = r"\A[^ ]* [+-]?[0-9]{1,18}\z"


class Money(NamedTuple):
    currency: Column
    amount: Column


def split_money(
    text: Column, *, ignore_remarks: bool = False, strict: bool = False
) -> Money:
    """Split a string into a currency and an integer amount, separated by a single space.

    Malformed input yields null for both fields, or fails the job if `strict` is set. With `ignore_remarks`, the
    string is first truncated at the second space, so `$ 70 (estimated)` is parsed as `$ 70`. Null input always
    yields null for both fields.
    """
    money_text = substring_index(text, " ", 2) if ignore_remarks else text
    validated = when(money_text.rlike(_MONEY_PATTERN), money_text)
    if strict:
        validated = validated.when(
            text.isNotNull(),
            raise_error(format_string("malformed money text: %s", text)),
        )
    return Money(
        substring_index(validated, " ", 1),
        substring_index(validated, " ", -1).cast("bigint"),
    )
