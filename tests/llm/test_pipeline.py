import numpy as np
import pytest

import corpus_pipeline
from reelmart.llm.plans import WORD_TOKENIZER, read_table
from tests.llm.corpora import (
    assert_extra_columns_preserved,
    library_tokenizer,
    random_text,
    with_colliding_columns,
    write_corpus,
)
from tests.support import assert_same_rows

LAST_ID = 2**63 - 1


def test_pipeline_applies_every_stage(spark, tmp_path):
    passage = random_text(10, 60)
    benchmark_text = random_text(11, 20)
    docs = {
        1: f"{random_text(1, 80)}:{passage}",
        2: "too short",
        3: f"{random_text(1, 80)}:{passage}".replace(" ", "\n"),
        4: f"{random_text(4, 80)};{passage}",
        5: f"{random_text(5, 80)} {benchmark_text}",
        6: f"{random_text(6, 600)} ({benchmark_text.replace(' ', ', ')})",
        7: random_text(7, 80),
        8: passage,
    }
    encoded_df = corpus_pipeline.run(
        spark,
        write_corpus(tmp_path, documents=docs.items(), benchmark=[(1, benchmark_text)]),
    )
    expected_texts = {
        1: docs[1],
        4: f"{random_text(4, 80)};",
        6: f"{random_text(6, 600)} ()",
        7: docs[7],
    }
    tokenizer = library_tokenizer(WORD_TOKENIZER)
    actual = {
        row.doc_id: np.frombuffer(row.token_ids, "<u4").tolist()
        for row in encoded_df.collect()
    }
    assert actual == {
        doc_id: tokenizer.encode(text).ids for doc_id, text in expected_texts.items()
    }


@pytest.mark.parametrize(
    ("name", "kept"),
    [
        ("quality_rules", [4, 4, 4, 5, None, None, -6, 7, LAST_ID]),
        ("simhash_near_dedup", [1, 4, 4, None, -6, 7, 8, 9, 10, 11, LAST_ID]),
        ("suffix_array_dedup", [1, 2, 3, 4, 4, None, None, None, -6, 7, 8, 9, 10, 11]),
        ("benchmark_decontamination", [1, 2, 3, 4, None, None, 7, 8, 9, 10]),
        (
            "bpe_encoding",
            [1, 2, 3, 4, 4, 4, 5, None, None, None, -6, 7, 8, 9, 10, 11, LAST_ID],
        ),
    ],
)
def test_each_stage_handles_edge_case_rows_with_extra_columns(
    spark, odd_corpus, name, kept
):
    input_df = with_colliding_columns(
        read_table(spark, odd_corpus, "documents"),
        "kept",
        "n_removed",
        "n_hit",
        "token_ids",
    )
    result_df = dict(corpus_pipeline.STAGES)[name](spark, input_df, odd_corpus)
    assert_same_rows(result_df.select("doc_id"), [(doc_id,) for doc_id in kept])
    if name != "bpe_encoding":
        assert result_df.dtypes == input_df.dtypes
        assert_extra_columns_preserved(result_df)


def test_passage_removal_updates_character_count(spark, small_data):
    deduped_df = corpus_pipeline.cut_repeated_passages(
        spark, read_table(spark, small_data, "documents"), small_data
    )
    assert all(row.n_chars == len(row.text) for row in deduped_df.collect())


def test_empty_corpus_returns_no_rows(spark, empty_corpus):
    assert corpus_pipeline.run(spark, empty_corpus).isEmpty()
