import math
import random
import zlib
from collections import Counter

import numpy as np
import pytest

from reelmart.llm import plans
from reelmart.llm.screening.block_max import DECIMALS, BlockMaxIndex
from reelmart.llm.screening.toxicity import ToxicitySettings, score_toxicity
from tests.llm.corpora import (
    SCHEMAS,
    TEXTS,
    read_corpus_documents,
    random_text,
    with_colliding_columns,
    write_corpus,
)
from tests.support import assert_same_rows, make_df, collect_tuples

# Made-up insults.
INSULTS = ["grobble", "snarf", "wazzock"]


def make_toxic_corpus(size):
    """Generate documents and toxicity labels. Every fourth document contains one to five insults."""
    rng = random.Random(size)
    labels = [(doc_id, int(doc_id % 4 == 0)) for doc_id in range(size)]
    insults_per_doc = [
        rng.choices(INSULTS, k=toxic * rng.randint(1, 5)) for _, toxic in labels
    ]
    return [
        (doc_id, " ".join([random_text(doc_id, 15), "the", *insults]))
        for doc_id, insults in enumerate(insults_per_doc)
    ], labels


@pytest.mark.parametrize("k", [1, 7, 500])
def test_index_nearest_neighbours_match_full_scan(k):
    rng = np.random.default_rng(k)
    vectors = rng.integers(1, 3, (400, 12)) * (rng.random((400, 12)) < 0.15)
    vectors = vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1)
    index = BlockMaxIndex(*vectors.nonzero(), vectors[vectors > 0], 400, 12, block=4)
    for query in vectors[:150]:
        neighbour_ids, scores = index.nearest(query.nonzero()[0], query[query > 0], k)
        all_scores = (vectors @ query).round(DECIMALS)
        expected_ids = sorted(all_scores.nonzero()[0], key=lambda i: -all_scores[i])[:k]
        assert (neighbour_ids.tolist(), scores.tolist()) == (
            expected_ids,
            all_scores[expected_ids].tolist(),
        )


def test_prunes_blocks_that_cannot_reach_top_k(monkeypatch):
    index = BlockMaxIndex(
        np.arange(10_000),
        np.zeros(10_000, int),
        np.linspace(0.1, 1, 10_000),
        10_000,
        1,
        block=10,
    )
    scanned_blocks = []
    score_blocks = index._score_blocks
    monkeypatch.setattr(
        index,
        "_score_blocks",
        lambda *args: scanned_blocks.extend(args[-1]) or score_blocks(*args),
    )
    assert index.nearest(np.array([0]), np.array([1.0]), 2)[0].tolist() == [9999, 9998]
    assert len(scanned_blocks) <= 4


def test_evidence_lists_nearest_examples_by_corpus_wide_tfidf(spark):
    docs, labels = make_toxic_corpus(300)
    term_counts = {
        doc_id: Counter(word for word in text.split() if word in INSULTS)
        for doc_id, text in docs
    }
    term_counts = {
        doc_id: tf + Counter(variety=len(tf) - 1) for doc_id, tf in term_counts.items()
    }
    idf = {
        w: 1 + math.log(301 / (1 + sum(w in tf for tf in term_counts.values())))
        for w in [*INSULTS, "variety"]
    }
    tfidf = {
        n: [tf[w] and (1 + math.log(tf[w])) * idf[w] for w in idf]
        for n, tf in term_counts.items()
        if tf
    }
    unit_vectors = {
        doc_id: np.array(vector) / np.linalg.norm(vector)
        for doc_id, vector in tfidf.items()
    }

    input_df = with_colliding_columns(make_df(spark, TEXTS, docs), "score", "toxic")
    for row in score_toxicity(
        input_df, make_df(spark, SCHEMAS["labels"], labels[:200])
    ).collect():
        candidates = [
            (-round(unit_vectors[row.doc_id] @ unit_vectors[n], DECIMALS), n)
            for n in unit_vectors
            if n < 200 and row.doc_id in unit_vectors
        ]
        assert [
            (-neighbour.similarity, neighbour.doc_id) for neighbour in row.evidence
        ] == sorted(candidates)[:15]
        assert row.score > 0.9 if row.doc_id in unit_vectors else row.score < 0.1


def test_stem_generalizes_to_unseen_forms_only_if_training_suffixes_vary(spark):
    # Made-up insults: one has a different suffix on every occurrence, the other has a fixed form.
    rng = random.Random(5)
    suffixes = (
        f"{first}{second}" for first in "abcdefghijklm" for second in "abcdefghijklm"
    )
    insult_factories = {
        0: lambda: f"grobble{next(suffixes)} grobble{next(suffixes)}",
        1: lambda: "snarf",
    }
    kinds = [rng.randrange(8) for _ in range(300)]
    docs = [
        (
            n,
            f"{random_text(n, 15)} {insult_factories[kind]() if kind in insult_factories else ''}",
        )
        for n, kind in enumerate(kinds)
    ]
    labels = [(n, int(kind in insult_factories)) for n, kind in enumerate(kinds)]
    unseen_docs = [
        (1000, "Grobblezy grobbling"),
        (1001, "snarf"),
        (1002, "snarfish snare"),
    ]

    scored_df = score_toxicity(
        make_df(spark, TEXTS, docs + unseen_docs),
        make_df(spark, SCHEMAS["labels"], labels),
    )
    scores = dict(collect_tuples(scored_df.select("doc_id", "score")))
    assert scores[1000] > 0.9 and scores[1001] > 0.9 and scores[1002] < 0.1


def test_max_examples_limits_sample_size(spark):
    docs, labels = make_toxic_corpus(600)
    settings = ToxicitySettings(max_examples=120, neighbours=600)
    scored_df = score_toxicity(
        make_df(spark, TEXTS, docs), make_df(spark, SCHEMAS["labels"], labels), settings
    )
    assert scored_df.count() == 600
    assert 15 < scored_df.selectExpr("explode(evidence.doc_id)").distinct().count() < 45


def test_held_out_predictions_are_accurate_and_calibrated(spark, large_data):
    labels_df = plans.read_table(spark, large_data, "labels")
    held_out_df = (
        plans.toxicity_scores(spark, large_data)
        .filter("held_out")
        .join(labels_df, "doc_id")
    )
    recall, precision, bias, brier = held_out_df.selectExpr(
        "sum(predicted * toxic) / sum(toxic)",
        "sum(predicted * toxic) / sum(predicted)",
        "abs(avg(score - toxic))",
        "avg(pow(score - toxic, 2))",
    ).first()
    assert recall > 0.8 and precision > 0.9 and bias < 0.02 and brier < 0.03


def test_held_out_labels_do_not_leak_into_scores(spark, tmp_path_factory):
    docs, labels = make_toxic_corpus(200)
    flipped_labels = [
        (doc_id, toxic ^ (zlib.crc32(str(doc_id).encode()) % 3 == 1))
        for doc_id, toxic in labels
    ]
    data_dirs = [
        write_corpus(
            tmp_path_factory.mktemp("labels"), documents=docs, labels=label_rows
        )
        for label_rows in (labels, flipped_labels)
    ]
    assert_same_rows(
        *(plans.toxicity_scores(spark, data_dir) for data_dir in data_dirs)
    )


def test_every_row_gets_a_score(spark, corpus):
    scored_rows = collect_tuples(
        plans.toxicity_scores(spark, corpus).select("doc_id", "score", "predicted")
    )
    assert Counter(row[0] for row in scored_rows) == Counter(
        row[0] for row in read_corpus_documents(corpus)
    )
    assert all(
        0 <= score <= 1 and predicted == (score >= 0.7)
        for _, score, predicted in scored_rows
    )


def test_scores_default_to_one_half_without_labels(spark):
    scored_df = score_toxicity(
        make_df(spark, TEXTS, [(1, "snarf"), (2, None)]),
        make_df(spark, SCHEMAS["labels"], []),
    )
    assert sorted(collect_tuples(scored_df)) == [(1, 0.5, []), (2, 0.5, [])]
