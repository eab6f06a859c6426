import random
from collections import defaultdict

import numpy as np
import pytest

from reelmart.llm import plans
from reelmart.llm.arrays import lengths_to_offsets
from reelmart.llm.dedup.bit_slices import cluster_within_buckets
from reelmart.llm.dedup.simhash import (
    add_fingerprints,
    drop_near_duplicates,
    cluster_near_duplicates,
)
from tests.llm.brute_force import hamming_components, simhash
from tests.llm.corpora import (
    TEXTS,
    assert_extra_columns_preserved,
    read_corpus_documents,
    random_text,
    with_colliding_columns,
)
from tests.support import (
    SKEW_JOIN_SETTINGS,
    assert_same_rows,
    make_df,
    settings,
    collect_tuples,
)


def expected_groups(docs, radius):
    fingerprints = [simhash(text) for _, text in docs]
    components = hamming_components(fingerprints, radius)
    ids_by_component = defaultdict(set)
    for (doc_id, _), fingerprint in zip(docs, fingerprints):
        ids_by_component[components[fingerprint]] |= {doc_id} - {None}
    return [
        (row[0], f"{fp:016x}", min(ids_by_component[components[fp]], default=None))
        for row, fp in zip(docs, fingerprints)
    ]


@pytest.mark.parametrize("radius", range(8))
def test_bit_sliced_clustering_matches_brute_force(radius):
    rng, buckets = random.Random(radius), []
    for size in [1, 2, 61, 64, 130, 3, 900]:
        bucket = [0, 2**64 - 1][:size]
        while len(bucket) < size:
            flipped_bits = rng.sample(range(64), radius + rng.randint(0, 1))
            bucket.append(rng.choice(bucket) ^ sum(1 << bit for bit in flipped_bits))
        buckets.append(rng.sample(bucket, size))
    offsets = lengths_to_offsets([len(bucket) for bucket in buckets])
    expected = []
    for bucket, offset in zip(buckets, offsets):
        components = hamming_components(bucket, radius)
        expected += [
            offset + bucket.index(components[fingerprint]) for fingerprint in bucket
        ]
    assert (
        cluster_within_buckets(
            np.array(sum(buckets, []), np.uint64), offsets, radius
        ).tolist()
        == expected
    )


def test_short_text_is_single_shingle_and_tied_bits_are_zero(spark):
    fingerprints_df = add_fingerprints(
        make_df(spark, TEXTS, [(1, " Été\tA "), (2, "a b c d")])
    ).orderBy("doc_id")
    expected_hashes = spark.sql(
        "SELECT xxhash64('Été a'), xxhash64('a b c') & xxhash64('b c d')"
    ).first()
    assert [row.fingerprint for row in fingerprints_df.collect()] == list(
        expected_hashes
    )


def test_report_matches_brute_force(spark, corpus):
    assert_same_rows(
        plans.simhash_near_dedup(spark, corpus),
        expected_groups(read_corpus_documents(corpus), 2),
    )


def test_splitting_oversized_buckets_preserves_connected_components(spark):
    docs = [
        (doc_id, f"{random_text(0, 300)} {random_text(doc_id, doc_id % 9)}")
        for doc_id in range(400)
    ]
    expected = expected_groups(docs, 2)
    _, fingerprints, components = map(set, zip(*expected))
    assert 5 < len(components) < len(fingerprints) - 50
    with settings(spark, SKEW_JOIN_SETTINGS):
        clusters_df = cluster_near_duplicates(
            make_df(spark, TEXTS, docs), bucket_size=16
        )
    assert_same_rows(
        clusters_df.select("doc_id", "component_id"),
        [(row[0], row[2]) for row in expected],
    )


def test_keeps_one_row_per_cluster(spark):
    text_a, text_b, text_c = (random_text(seed, 50) for seed in range(3))
    docs = [
        (2, text_a),
        (1, text_a.replace(" ", "\n")),
        (None, text_a),
        (3, text_b),
        (3, text_b),
        (None, text_c),
        (5, None),
        (6, ""),
    ]
    input_df = with_colliding_columns(make_df(spark, TEXTS, docs), "fingerprint")
    deduped_df = drop_near_duplicates(input_df)
    assert deduped_df.dtypes == input_df.dtypes
    assert_same_rows(
        collect_tuples(deduped_df.select("doc_id", "text")),
        [docs[1], (3, text_b), (None, text_c), (5, None)],
    )
    assert_extra_columns_preserved(deduped_df)
