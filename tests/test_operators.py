import random
import statistics
from collections import Counter

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import spark_partition_id

from reelmart.operators import joins
from reelmart.operators.integrity import (
    Key,
    check_referential_integrity,
    check_primary_keys,
)
from reelmart.operators.row_mapping import map_rows
from reelmart.operators.rows import add_row_numbers, sort_rows
from reelmart.operators.statistics import (
    estimate_quantiles,
    exact_median,
    frequent_values,
)
from tests.support import (
    SKEW_JOIN_SETTINGS,
    assert_same_rows,
    executed_plan,
    make_df,
    settings,
    collect_tuples,
)

NO_COALESCE_CONF = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}


def max_partition_fraction(df):
    sizes = [
        size for _, size in collect_tuples(df.groupBy(spark_partition_id()).count())
    ]
    return max(sizes) / sum(sizes)


def make_skewed_df(spark, hot_key):
    """Build a 64-partition DataFrame in which half the rows are exact duplicates with the hot key."""
    return spark.range(0, 64_000, numPartitions=64).selectExpr(
        f"if(id % 2 = 0, {hot_key}, id) AS key"
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(spark, how):
    left_keys = ["hot"] * 40 + ["lonely"] * 20 + [None] * 20 + ["a", "b", "b", "c"]
    left = make_df(
        spark,
        "x int, key string",
        [(index % 5, key) for index, key in enumerate(left_keys)],
    ).repartition(4)
    right = make_df(
        spark,
        "key string, y int",
        [("hot", 1), ("hot", 1), ("hot", 2), (None, 3), ("b", 4), ("z", 5)],
    )
    with settings(spark, SKEW_JOIN_SETTINGS):
        salted_df = joins.spread_join(left, right, "key", how)
        unsalted_df = left.join(right, "key", how)
        assert "_piece" in executed_plan(salted_df)
        assert salted_df.columns == unsalted_df.columns
        assert_same_rows(salted_df, unsalted_df)


@pytest.mark.parametrize("hot", ["0", "NULL"])
def test_salted_join_distributes_hot_key_across_partitions(spark, hot):
    left = make_skewed_df(spark, hot)
    right = spark.range(64_000).toDF("key")
    with settings(
        spark,
        {**SKEW_JOIN_SETTINGS, **NO_COALESCE_CONF, joins.ROWS_PER_SALT_BUCKET: "100"},
    ):
        assert max_partition_fraction(left.join(right, "key", "left")) > 0.5
        assert (
            max_partition_fraction(joins.spread_join(left, right, "key", "left")) < 0.25
        )


def test_salted_join_distributes_hot_key_without_splitting_groups(spark):
    left = spark.range(0, 64_000, numPartitions=16).selectExpr(
        "if(id % 2 = 0, 0, id % 100) key", "id % 5000 x"
    )
    right = spark.range(50).toDF("key")
    count_expr = F.count("*").alias("size")
    with settings(
        spark,
        {**SKEW_JOIN_SETTINGS, **NO_COALESCE_CONF, joins.ROWS_PER_SALT_BUCKET: "1000"},
    ):
        joined_df = joins.spread_join(
            left,
            right,
            "key",
            "left",
            group_left=joins.JoinAggregation([count_expr], by=["x"]),
        )
        assert_same_rows(
            joined_df,
            left.groupBy("key", "x").agg(count_expr).join(right, "key", "left"),
        )
        assert max_partition_fraction(joined_df) < 0.35


def test_deduplicates_only_hot_keys(spark):
    other_rows = [("hot", 2), ("cold", 1), ("cold", 1)]
    df = make_df(
        spark, "key string, x int", [("hot", 1), (None, None)] * 9 + other_rows
    )
    with settings(spark, SKEW_JOIN_SETTINGS):
        assert_same_rows(
            joins.deduplicate_hot_keys(df, "key"),
            [("hot", 1), (None, None), *other_rows],
        )


def test_two_sided_salted_join_returns_each_pair_once(spark):
    keys = ["both"] * 12 + [None] * 5 + ["plain"]
    left = make_df(
        spark, "x int, key string", enumerate(keys + ["left"] * 15 + ["right"])
    ).repartition(3)
    right = make_df(
        spark, "y int, key string", enumerate(keys + ["right"] * 15 + ["left", "alone"])
    ).repartition(3)
    with settings(spark, SKEW_JOIN_SETTINGS):
        salted_df = joins.two_sided_salted_join(
            left, right, "key", spread_by=("x", "y")
        )
        assert "_right_piece" in executed_plan(salted_df)
        assert_same_rows(salted_df, left.join(right, "key"))


def test_two_sided_salted_join_distributes_hot_key_on_either_side(spark):
    sides = [make_skewed_df(spark, "0"), spark.range(64_000).toDF("key")]
    with settings(
        spark,
        {**SKEW_JOIN_SETTINGS, **NO_COALESCE_CONF, joins.ROWS_PER_SALT_BUCKET: "100"},
    ):
        for left, right in (sides, reversed(sides)):
            assert (
                max_partition_fraction(
                    joins.two_sided_salted_join(
                        left, right, "key", spread_by=("key", "key")
                    )
                )
                < 0.25
            )


def test_skips_salting_when_right_side_is_broadcast(spark):
    assert "_piece" not in executed_plan(
        joins.spread_join(spark.range(5_000_000), spark.range(10), "id")
    )


def test_salts_highly_compressed_single_key_table(spark, tmp_path):
    spark.range(0, 2_000_000, numPartitions=32).selectExpr(
        "'hot' AS key"
    ).write.parquet(f"{tmp_path}/copies")
    assert sum(file.stat().st_size for file in tmp_path.rglob("*.parquet")) < 100_000
    task_per_file_conf = {
        "spark.sql.files.maxPartitionBytes": "1m",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    with settings(spark, {**task_per_file_conf, **NO_COALESCE_CONF}):
        skewed_df = spark.read.parquet(f"{tmp_path}/copies")
        lookup_df = make_df(spark, "key string", [("hot",)]).distinct()
        assert (
            max_partition_fraction(
                joins.spread_join(skewed_df, lookup_df, "key", "left")
            )
            < 0.5
        )
        assert collect_tuples(joins.HotKeys.of(skewed_df, "key").table) == [
            ("hot", 4 * 8)
        ]


def test_salted_join_rejects_full_outer_join(spark):
    with pytest.raises(ValueError, match="cannot spread"):
        joins.spread_join(spark.range(1), spark.range(1), "id", "full")


def test_sort_distributes_ties_across_partitions(spark):
    df = make_skewed_df(spark, "7")
    with settings(spark, NO_COALESCE_CONF):
        sorted_df = sort_rows(df, "key")
        sizes = Counter(
            partition
            for (partition,) in collect_tuples(sorted_df.select(spark_partition_id()))
        )
        assert max(sizes.values()) < 0.25 * sizes.total()
        assert collect_tuples(sorted_df) == sorted(collect_tuples(df))


def test_row_numbers_are_sequential_across_uneven_partitions(spark):
    df = spark.range(0, 1000, numPartitions=20).filter(
        "id % 3 = 0 AND id NOT BETWEEN 0 AND 120 AND id div 100 != 5"
    )
    assert collect_tuples(add_row_numbers(df, "n")) == [
        (value, n) for n, (value,) in enumerate(collect_tuples(df), start=1)
    ]
    assert add_row_numbers(df.filter("false"), "n").dtypes == [
        ("id", "bigint"),
        ("n", "bigint"),
    ]


def key(spark, table, *values):
    return Key(table, make_df(spark, "id string", [(value,) for value in values]), "id")


def test_primary_key_check_fails_on_duplicates_or_nulls(spark):
    keys = [
        key(spark, "good", "a", "A"),
        key(spark, "repeat", "a", "a"),
        key(spark, "null", None),
        key(spark, "empty"),
    ]
    expected = [
        ("good", 2, 2, True),
        ("repeat", 2, 1, False),
        ("null", 1, 0, False),
        ("empty", 0, 0, True),
    ]
    assert_same_rows(check_primary_keys(keys).drop("key_column"), expected)


def test_null_and_orphan_foreign_keys_are_counted_separately(spark):
    child = key(spark, "child", "a", "a", "x", "x", None)
    parent = key(spark, "parent", "a", "a", "b", None)
    assert_same_rows(
        check_referential_integrity(
            [(child, parent), (parent, child), (key(spark, "empty"), parent)]
        ),
        [
            ("child", "parent", 5, 1, 2, False),
            ("parent", "child", 4, 1, 1, False),
            ("empty", "parent", 0, 0, 0, True),
        ],
    )


def test_median_from_histogram_is_exact(spark):
    rng = random.Random(5)
    groups = {size: [rng.randint(-3, 6) for _ in range(size)] for size in range(1, 30)}
    df = make_df(
        spark,
        "key int, value long",
        [(size, value) for size, values in groups.items() for value in values],
    )
    medians_df = exact_median(
        df.groupBy("key", "value").count(), "key", "value", "count"
    ).select("key", "median")
    assert set(collect_tuples(medians_df)) == {
        (size, statistics.median(values)) for size, values in groups.items()
    }


def test_approximate_quantiles_are_input_values_within_rank_tolerance(spark):
    base, size = 10**17 + 1, 300_000
    df = spark.range(0, size, numPartitions=6).selectExpr(
        "'all' AS key", f"{base} + 2 * id AS value"
    )
    quantiles = {"low": 0.25, "high": 0.95}
    [(_, count, *estimates)] = collect_tuples(
        estimate_quantiles(df, "key", "value", quantiles)
    )
    assert count == size
    assert all((estimate - base) % 2 == 0 for estimate in estimates)
    assert [(estimate - base) / 2 / size for estimate in estimates] == pytest.approx(
        [0.25, 0.95], abs=0.005
    )


def test_frequent_values_are_exact_when_they_appear_late_in_input(spark):
    values = (
        [f"rare{n}" for n in range(1581)]
        + ["below"] * 19
        + ["edge"] * 20
        + ["hot"] * 380
        + [None] * 500
    )
    df = make_df(spark, "value string", [(value,) for value in values])
    assert_same_rows(
        frequent_values(df, "value", one_in=100),
        [("hot", 380, 2000), ("edge", 20, 2000)],
    )


def test_map_rows_supports_zero_or_more_output_rows(spark):
    def repeat_row(row):
        return (
            None
            if row["times"] is None
            else ({"id": row["id"]} for _ in range(row["times"]))
        )

    large_id = 2**62 + 1
    df = make_df(
        spark, "id long, times int", [(1, 0), (2, None), (None, 1), (large_id, 25_000)]
    )
    mapped_df = map_rows(df, repeat_row, "id long, unset string")
    assert Counter(collect_tuples(mapped_df)) == {
        (None, None): 1,
        (large_id, None): 25_000,
    }
