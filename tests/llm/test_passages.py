import hashlib
import os
import random

import numpy as np
import pytest
from hypothesis import given
from hypothesis import settings as hypothesis_settings
from hypothesis import strategies as st

from reelmart.llm import plans
from reelmart.llm.arrays import lengths_to_offsets
from reelmart.llm.dedup.passages import drop_repeated_passages, remove_repeated_passages
from reelmart.llm.dedup.segments import split_into_segments
from reelmart.llm.dedup.suffix_array import compute_permuted_lcp, build_suffix_array
from tests.llm.brute_force import count_runs, kept_bytes, removed_bytes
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

repetitive_bytes = st.lists(
    st.sampled_from([b"\0", b"a", b"b", b"\xff", b"abab", b"a" * 9]), max_size=60
).map(b"".join)


@given(repetitive_bytes | st.binary(max_size=200))
@hypothesis_settings(deadline=None)
def test_suffix_array_and_lcp_match_brute_force(text):
    data = np.frombuffer(text, np.uint8)
    suffix_array = build_suffix_array(data)
    suffixes = [text[start:] for start in suffix_array]
    assert suffixes == sorted(text[start:] for start in range(len(text)))
    expected_lcp = [
        len(os.path.commonprefix(pair)) for pair in zip([b"", *suffixes], suffixes)
    ]
    assert (
        compute_permuted_lcp(data, suffix_array)[suffix_array].tolist() == expected_lcp
    )


def test_suffix_array_handles_deep_recursion_on_fibonacci_word():
    previous, text = b"b", b"a"
    while len(text) < 3000:
        previous, text = text, text + previous
    assert build_suffix_array(np.frombuffer(text, np.uint8)).tolist() == sorted(
        range(len(text)), key=lambda i: text[i:]
    )


@given(st.lists(repetitive_bytes, max_size=5), st.sampled_from([11, 12, 17, 50]))
@hypothesis_settings(deadline=None)
def test_segments_cover_each_window_once_and_equal_windows_share_routing_key(
    texts, window_size
):
    concatenated = b"".join(texts)
    offsets = lengths_to_offsets([len(text) for text in texts])
    key_by_window, window_starts = {}, []
    for _, start, end, routing_key in zip(
        *split_into_segments(
            np.frombuffer(concatenated, np.uint8), offsets, window_size
        )
    ):
        for pos in range(start, end - window_size + 1):
            assert (
                key_by_window.setdefault(
                    concatenated[pos : pos + window_size], routing_key
                )
                == routing_key
            )
            window_starts.append(pos)
    assert window_starts == [
        pos
        for start, end in zip(offsets, offsets[1:])
        for pos in range(start, end - window_size + 1)
    ]


def test_report_matches_brute_force(spark, corpus):
    docs = read_corpus_documents(corpus)
    expected = [
        (
            doc_id,
            len(mask),
            int(mask.sum()),
            count_runs(mask),
            hashlib.sha256(kept_bytes(text, mask)).hexdigest(),
        )
        for (doc_id, text), mask in zip(docs, removed_bytes(docs, 50))
    ]
    assert_same_rows(plans.suffix_array_dedup(spark, corpus), expected)


@pytest.mark.parametrize("crowd_size", [6, 10_000])
def test_skewed_anchors_and_small_shards_do_not_change_result(spark, crowd_size):
    rng = random.Random(crowd_size)
    phrases = [random_text(seed, rng.randint(1, 5)) for seed in range(40)] + ["ab" * 20]
    docs = [
        (rng.randrange(100), " ".join(rng.choices(phrases, k=rng.randint(0, 6))))
        for _ in range(120)
    ]
    with settings(spark, SKEW_JOIN_SETTINGS):
        result_df = remove_repeated_passages(
            make_df(spark, TEXTS, docs).repartition(3),
            min_bytes=24,
            crowd_size=crowd_size,
            shard_bytes=1500,
        )
        expected = [
            (*row, kept_bytes(row[1], mask))
            for row, mask in zip(docs, removed_bytes(docs, 24))
        ]
        assert_same_rows(result_df.select("doc_id", "text", "kept_bytes"), expected)


def test_applies_fifty_byte_threshold_and_drops_partial_characters(spark):
    passage = "The quick brown fox jumps over the lazy dog again"
    docs = [
        (1, f"1{passage}é"),
        (2, f"2{passage}!"),
        (3, f"3{passage}è."),
        (4, f"1{passage}é"),
        (5, None),
    ]
    input_df = with_colliding_columns(make_df(spark, TEXTS, docs), "n_removed")
    result_df = remove_repeated_passages(input_df).filter("doc_id = 3")
    expected_row = (50, [{"start": 1, "end": 51}], b"3\xa8.", "3.")
    assert collect_tuples(
        result_df.select("n_removed", "removed_spans", "kept_bytes", "kept_text")
    ) == [expected_row]
    assert_extra_columns_preserved(result_df)

    deduped_df = drop_repeated_passages(input_df)
    assert deduped_df.dtypes == input_df.dtypes
    expected = [
        (*docs[0], "mine"),
        (*docs[1], "mine"),
        (3, "3.", "mine"),
        (5, None, "mine"),
    ]
    assert_same_rows(deduped_df.select("doc_id", "text", "n_removed"), expected)
