import random
from datetime import date
from functools import partial

import numpy as np
import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql.functions import col

from reelmart.functions import weighted
from reelmart.functions.casts import strict_bigint, strict_date, truncate_to_bigint
from reelmart.functions.keys import row_fingerprint, uuid_of
from reelmart.functions.lists import (
    first_item,
    join_list,
    drop_first_item,
    recode_items,
    split_list,
)
from reelmart.functions.money import split_money
from tests.support import make_df, collect_tuples


def apply(spark, data_type, values, column_fn):
    df = make_df(spark, f"value {data_type}", [(value,) for value in values])
    return dict(collect_tuples(df.select("value", column_fn(df.value))))


def parse_money_strings(spark, texts, **options):
    df = make_df(spark, "value string", [(text,) for text in texts])
    return collect_tuples(df.select(*split_money(df.value, **options)))


def test_money_is_split_into_currency_and_amount(spark):
    texts = ["$ 900", "INR 3000000000", "$ -5", "$ +007", " 5", "$ " + "9" * 18, None]
    expected = [
        ("$", 900),
        ("INR", 3_000_000_000),
        ("$", -5),
        ("$", 7),
        ("", 5),
        ("$", 10**18 - 1),
        (None, None),
    ]
    assert (
        parse_money_strings(spark, texts)
        == parse_money_strings(spark, texts, strict=True)
        == expected
    )


def test_malformed_money_returns_nulls(spark):
    texts = [
        "$900",
        "$ 9 00",
        "$ 9,000",
        "$ 9.5",
        "$  9",
        "$ 9\n",
        "$ ٩",
        "$ " + "1" * 19,
        "$ ",
        "",
    ]
    assert set(parse_money_strings(spark, texts)) == {(None, None)}


def test_malformed_money_raises_in_strict_mode(spark):
    df = make_df(spark, "value string", [("$900",)])
    with pytest.raises(SparkRuntimeException, match=r"malformed money text: \$900"):
        df.select(split_money(df.value, strict=True).amount).collect()


def test_remarks_after_amount_can_be_ignored(spark):
    texts = ["$ 70 est", "$ 70 ", "$  70"]
    assert parse_money_strings(spark, texts, ignore_remarks=True) == [
        ("$", 70),
        ("$", 70),
        (None, None),
    ]


def test_strict_date_accepts_only_complete_valid_dates(spark):
    valid = {
        "1950-02-03": date(1950, 2, 3),
        "2000-02-29": date(2000, 2, 29),
        "0001-01-01": date(1, 1, 1),
    }
    invalid = [
        "1950",
        "1950-02",
        "1950-2-3",
        "1900-02-29",
        "0000-01-01",
        " 1950-02-03",
        "1950-02-03\n",
        "illness",
        None,
    ]
    assert apply(
        spark, "string", [*valid, *invalid], strict_date
    ) == valid | dict.fromkeys(invalid)


def test_strict_bigint_accepts_only_64_bit_integer_literals(spark):
    valid = {"-0": 0, "+12": 12, str(2**63 - 1): 2**63 - 1, str(-(2**63)): -(2**63)}
    invalid = [str(2**63), "$ 12", " 12", "12.0", "1e3", "", None]
    assert apply(
        spark, "string", [*valid, *invalid], strict_bigint
    ) == valid | dict.fromkeys(invalid)


def test_doubles_are_truncated_toward_zero(spark):
    expected = {
        1901.0: 1901,
        1901.7: 1901,
        -1.9: -1,
        -(2.0**63): -(2**63),
        2.0**63: None,
        -1e19: None,
        None: None,
    }
    assert apply(spark, "double", expected, truncate_to_bigint) == expected


def test_list_separators_are_literal(spark):
    split_on_pipe = partial(split_list, separator="|")
    get_first_item = partial(first_item, separator=". ")
    assert apply(spark, "string", ["a|b||", ""], split_on_pipe) == {
        "a|b||": ["a", "b", "", ""],
        "": [""],
    }
    assert apply(spark, "string", ["a. b. c", "a.b"], get_first_item) == {
        "a. b. c": "a",
        "a.b": "a.b",
    }


def test_list_tail_is_recoded_and_rejoined(spark):
    def recode_tail(column):
        return join_list(
            recode_items(
                drop_first_item(split_list(column, ";")), {"a": "b", "b": "c"}
            ),
            ";",
        )

    expected = {"a;a;b;ab": "b;c;ab", "a": None, "a;": None, "a;;": ";", None: None}
    assert apply(spark, "string", expected, recode_tail) == expected


def test_uuid_is_md5_digest_of_input(spark):
    assert apply(spark, "string", ["abc"], uuid_of) == {
        "abc": "90015098-3cd2-4fb0-d696-3f7d28e17f72"
    }


def test_deduplication_by_fingerprint_matches_distinct(spark):
    rows = [
        ("a", None, 0.0),
        ("a", None, -0.0),
        (None, "a", 0.0),
        ("", "a", 0.0),
        ("a", "", 0.0),
        ("a", "", None),
    ]
    df = make_df(spark, "x string, y string, z double", rows * 2)
    assert (
        df.select(row_fingerprint(df.schema)).distinct().count()
        == df.distinct().count()
        == 5
    )


def test_weighted_statistics_match_unaggregated_join(spark):
    rng = random.Random(3)
    # Large, tightly clustered values would cause catastrophic cancellation in a naive sum of squares.
    left = {key: 1e13 + rng.uniform(0, 1e6) for key in range(40)}
    right = [
        (key, left[key] / 1e6 % 7 + rng.random())
        for key in left
        for _ in range(rng.randint(1, 9))
    ]
    sample_stats = (
        make_df(spark, "key int, y double", right)
        .groupBy("key")
        .agg(weighted.aggregate_sample_stats(col("y")).alias("y"))
    )
    df = make_df(spark, "key int, x double", [*left.items(), (99, 5.0)]).join(
        sample_stats, "key", "left"
    )

    x = weighted.single_value_stats(col("x"))
    y = col("y")
    weight = col("y.count")
    actual = df.agg(
        weighted.pooled_mean(y),
        weighted.variance(y, weight),
        weighted.correlation(x, y, weight),
    ).first()
    xs, ys = np.array([(left[key], value) for key, value in right]).T
    assert tuple(actual) == pytest.approx(
        (ys.mean(), ys.var(), np.corrcoef(xs, ys)[0, 1]), rel=1e-7
    )


def test_correlation_is_null_for_constant_input(spark):
    df = make_df(
        spark,
        "x double, y double, w long",
        [(0.1, 1.0, 3), (0.1, 2.0, 7), (9.0, 3.0, None)],
    )
    correlation = weighted.correlation(
        weighted.single_value_stats(col("x")),
        weighted.single_value_stats(col("y")),
        col("w"),
    )
    assert collect_tuples(df.agg(correlation)) == [(None,)]
