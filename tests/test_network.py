"""Tests that compare the graph operators and their plans with in-memory reference implementations."""

import random
from collections import Counter, defaultdict
from unittest import mock

import numpy as np
import pytest
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler

from reelmart.operators.graph.centrality import page_rank
from reelmart.operators.graph.components import connected_components
from reelmart.operators.graph.distances import distances_from
from reelmart.operators.graph.links import PartitionedEdges
from reelmart.plans import network
from reelmart.sources.scratch import Scratch
from tests.support import (
    SKEW_JOIN_SETTINGS,
    assert_same_rows,
    make_df,
    run_sql,
    settings,
    collect_tuples,
    write_data_folder,
)

MEMBERSHIP_SCHEMA = "member string, group string"


def build_adjacency_map(memberships):
    groups = defaultdict(set)
    neighbours = defaultdict(set)
    for member, group in memberships:
        groups[group].add(member)
    for member, group in memberships:
        neighbours[member] |= groups[group] - {member}
    return neighbours


def search(neighbours, origin):
    distances, queue = {origin: 0}, [origin]
    for member in queue:
        for neighbour in neighbours[member] - distances.keys():
            distances[neighbour] = distances[member] + 1
            queue.append(neighbour)
    return distances


def expected_components(memberships):
    neighbours = build_adjacency_map(memberships)
    rows_by_member = {}
    for root in sorted(neighbours):
        if root not in rows_by_member:
            component = search(neighbours, root)
            rows_by_member |= {
                member: (member, root, len(component)) for member in component
            }
    return list(rows_by_member.values())


def expected_distances(memberships, origin):
    neighbours = build_adjacency_map(memberships)
    distances = {} if origin is None else search(neighbours, origin)
    return [(member, distances.get(member)) for member in neighbours]


def assert_ranks(ranks, memberships, tolerance=0.01):
    neighbours = {
        member: adjacent
        for member, adjacent in build_adjacency_map(memberships).items()
        if adjacent
    }
    member_index = {member: index for index, member in enumerate(neighbours)}
    system_matrix = np.eye(len(member_index))
    for member, adjacent in neighbours.items():
        system_matrix[
            [member_index[neighbour] for neighbour in adjacent], member_index[member]
        ] = -0.85 / len(adjacent)
    scores = np.linalg.solve(system_matrix, np.full(len(member_index), 0.15))

    actual = collect_tuples(ranks)
    assert sorted(row[:2] for row in actual) == sorted(
        (member, len(adjacent)) for member, adjacent in neighbours.items()
    )
    assert [score for *_, score in actual] == pytest.approx(
        [scores[member_index[row[0]]] for row in actual], rel=tolerance
    )


def make_chain_memberships(length):
    return [
        (f"c{index + offset:05}", f"link{index}")
        for index in range(length - 1)
        for offset in (0, 1)
    ]


def make_overlapping_memberships():
    """Build three large overlapping groups, plus small groups, a hub, an isolated node, a short chain and duplicates."""
    rng = random.Random(8)
    members = [f"m{index}" for index in range(90)]
    sizes = [45, 30, 12, *(rng.randint(1, 6) for _ in range(40))]
    rows = [
        (member, f"g{group}")
        for group, size in enumerate(sizes)
        for member in rng.sample(members, size)
    ]
    return (
        rows
        + rows[::9]
        + [("hub", f"g{group}") for group in range(2, 43)]
        + [("loner", "alone")]
        + make_chain_memberships(3)
    )


def test_components_with_long_chain_and_unicode_or_empty_ids(spark):
    rows = make_chain_memberships(600) + [("😀", "odd"), ("￮", "odd"), ("", "blank")]
    assert_same_rows(
        connected_components(make_df(spark, MEMBERSHIP_SCHEMA, rows)),
        expected_components(rows),
    )


def test_components_with_salted_joins(spark):
    rows = make_overlapping_memberships()
    with settings(spark, SKEW_JOIN_SETTINGS):
        assert_same_rows(
            connected_components(make_df(spark, MEMBERSHIP_SCHEMA, rows)),
            expected_components(rows),
        )


def test_distances_with_salted_joins(spark):
    rows = make_overlapping_memberships()
    with settings(spark, SKEW_JOIN_SETTINGS):
        distances = distances_from(
            make_df(spark, MEMBERSHIP_SCHEMA, rows),
            make_df(spark, "member string", [("hub",)]),
        )
    assert_same_rows(distances, expected_distances(rows, "hub"))


def test_rows_grouped_by_node_join_edges_without_extra_shuffle(spark):
    static_plan_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.enabled": "false",
    }
    with settings(spark, static_plan_conf), Scratch(spark, "links") as scratch:
        edges = PartitionedEdges(
            scratch.save(spark.range(100).selectExpr("id % 10 AS node", "id AS other")),
            scratch,
        )
        joined = edges.follow(
            spark.range(30).selectExpr("id % 10 AS node").groupBy("node").count()
        )
        assert_same_rows(joined, [(node, 3) for node in range(100)])
        assert (
            joined._jdf.queryExecution()
            .executedPlan()
            .toString()
            .count("ENSURE_REQUIREMENTS")
            == 1
        )


def test_deep_bfs_writes_each_member_once(spark):
    rows = make_chain_memberships(12)
    written_counts = []
    original_save = Scratch.save

    def save_and_count(scratch, df, series="steps"):
        saved = original_save(scratch, df, series)
        written_counts.append(saved.count())
        return saved

    with mock.patch.object(Scratch, "save", save_and_count):
        distances = distances_from(
            make_df(spark, MEMBERSHIP_SCHEMA, rows),
            make_df(spark, "member string", [("c00000",)]),
        )
    assert_same_rows(distances, expected_distances(rows, "c00000"))
    assert sum(written_counts) == len(rows) + 12


def test_page_rank_with_salted_joins(spark):
    rows = make_overlapping_memberships()
    with settings(spark, SKEW_JOIN_SETTINGS):
        assert_ranks(page_rank(make_df(spark, MEMBERSHIP_SCHEMA, rows)), rows)


def test_page_rank_with_many_large_overlapping_groups(spark):
    rng = random.Random(3)
    groups = [
        rng.sample(range(60 * group, 60 * group + 600), rng.choice([300, 400]))
        for group in range(12)
    ]
    rows = [
        (f"m{member}", f"g{group}")
        for group, members in enumerate(groups)
        for member in members
    ]
    assert_ranks(page_rank(make_df(spark, MEMBERSHIP_SCHEMA, rows)), rows)


def test_page_rank_meets_tight_tolerance_on_slowly_mixing_graph(spark):
    rows = make_chain_memberships(40) + [
        (member, f"pair{leaf}")
        for leaf in range(30)
        for member in ("c00000", f"leaf{leaf}")
    ]
    assert_ranks(
        page_rank(make_df(spark, MEMBERSHIP_SCHEMA, rows), tolerance=1e-3),
        rows,
        tolerance=1e-3,
    )


def test_page_rank_handles_large_group_without_pairwise_expansion(spark):
    size = 200_000
    ranks = page_rank(
        spark.range(size).selectExpr("string(id) AS member", "'everyone' AS group")
    )
    summary = ranks.selectExpr(
        "count(*)", "min(degree)", "max(degree)", "min(score)", "max(score)"
    ).first()
    assert tuple(summary) == pytest.approx((size, size - 1, size - 1, 1, 1))


def test_graph_job_does_not_break_ml_model_serialization(spark):
    """In Spark 4.1, a session that has used an `Observation` can no longer serialize a fitted model for its tasks."""
    components = connected_components(
        make_df(
            spark, MEMBERSHIP_SCHEMA, [*make_chain_memberships(3), ("loner", "alone")]
        )
    )
    labelled = components.selectExpr(
        "component_size", "double(component_size > 1) AS label"
    )
    training_df = VectorAssembler(
        inputCols=["component_size"], outputCol="features"
    ).transform(labelled)
    assert (
        len(
            LogisticRegression(maxIter=2)
            .fit(training_df)
            .transform(training_df)
            .collect()
        )
        == 4
    )


def load_credit_memberships(data_dir, condition="true"):
    base_query = "SELECT DISTINCT name_id, title_id FROM title_principals WHERE name_id NOTNULL AND title_id NOTNULL"
    return collect_tuples(run_sql(data_dir, f"{base_query} AND {condition}"))


def test_collaboration_components(spark, data_dir):
    assert_same_rows(
        network.collaboration_components(spark, data_dir),
        expected_components(load_credit_memberships(data_dir)),
    )


def test_collaboration_distance(spark, data_dir):
    title_counts = Counter(
        name_id
        for name_id, _ in load_credit_memberships(data_dir, "category = 'director'")
    )
    origin = min(
        title_counts,
        key=lambda name_id: (-title_counts[name_id], name_id),
        default=None,
    )
    assert_same_rows(
        network.collaboration_distance(spark, data_dir),
        expected_distances(load_credit_memberships(data_dir), origin),
    )


def test_distance_is_null_without_director_or_explicit_origin(spark, tmp_path):
    credits = [
        {"title_id": "t", "name_id": name_id, "category": "Director"}
        for name_id in "ab"
    ]
    folder = write_data_folder(tmp_path, title_principals=credits)
    assert_same_rows(
        network.collaboration_distance(spark, folder), [("a", None), ("b", None)]
    )
    assert_same_rows(
        network.collaboration_distance(spark, folder, origin="b"), [("a", 1), ("b", 0)]
    )


def test_actor_popularity_rank(spark, data_dir):
    assert_ranks(
        network.actor_popularity_rank(spark, data_dir),
        load_credit_memberships(data_dir, "category IN ('actor', 'actress')"),
    )
