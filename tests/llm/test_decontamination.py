import random

from hypothesis import given, settings
from hypothesis import strategies as st

from reelmart.llm import plans
from reelmart.llm.screening.decontamination import decontaminate, find_contamination
from reelmart.llm.screening.suffix_automaton import WindowAutomaton
from reelmart.llm.sql import load_crosscheck_sql
from tests.llm.corpora import (
    ITEMS,
    TEXTS,
    assert_extra_columns_preserved,
    random_text,
    query_corpus,
    with_colliding_columns,
)
from tests.support import assert_same_rows, executed_plan, make_df, collect_tuples


def words(letters):
    return [letter.encode() for letter in letters]


@given(
    st.lists(st.text("abc", max_size=12), max_size=6),
    st.text("abcd", max_size=40),
    st.integers(1, 6),
)
@settings(deadline=None, max_examples=400)
def test_automaton_matches_brute_force_search(items, text, window):
    overlap = WindowAutomaton([(item, words(item)) for item in items], window).scan(
        words(text)
    )
    shared_spans = [
        (start, end, item)
        for item in items
        for end in range(len(text) + 1)
        for start in range(end)
        if text[start:end] in item
    ]
    hits = [
        (start, end, item)
        for start, end, item in shared_spans
        if end - start == min(window, len(item))
    ]
    assert set(overlap.windows) == {(start, end) for start, end, _ in hits}
    assert overlap.items == {item for *_, item in hits}
    assert overlap.longest_match == max(
        (end - start for start, end, _ in shared_spans), default=0
    )


def test_report_matches_sql(spark, corpus):
    expected = query_corpus(corpus, load_crosscheck_sql("benchmark_overlap"))
    assert_same_rows(
        plans.benchmark_decontamination(spark, corpus).select(*expected.column_names),
        expected,
    )


def test_corpus_is_not_shuffled(spark, small_data):
    assert "Exchange" not in executed_plan(
        plans.benchmark_decontamination(spark, small_data)
    )


def test_multi_block_benchmark_matches_single_block(spark):
    rng = random.Random(5)

    def generate_rows(count):
        ids = rng.choices([None, *range(9)], k=count)
        return [
            (row_id, " ".join(rng.choices("abc", k=rng.randint(2, 40))))
            for row_id in ids
        ]

    docs = make_df(spark, TEXTS, generate_rows(30) * 2)
    items = make_df(spark, ITEMS, generate_rows(4))
    single_block, multi_block = (
        find_contamination(docs, items, window=5, block_words=size)
        for size in (1000, 25)
    )
    assert_same_rows(
        multi_block.drop("longest_match"), single_block.drop("longest_match")
    )


def test_drops_documents_over_threshold_and_removes_matches_from_others(spark):
    item = random_text(1, 13)
    docs = [
        (1, f"{random_text(2, 247)} {item}"),
        (2, f"{random_text(2, 248)} ({item})"),
        (3, random_text(1, 12)),
        (4, None),
    ]
    df = with_colliding_columns(make_df(spark, TEXTS, docs), "contaminated", "n_hit")
    benchmark = make_df(spark, ITEMS, [(1, item.replace(" ", ", ").capitalize())])
    decontaminated = decontaminate(df, benchmark)
    assert decontaminated.dtypes == df.dtypes
    assert sorted(collect_tuples(decontaminated.select("doc_id", "text"))) == [
        (2, f"{random_text(2, 248)} ()"),
        *docs[2:],
    ]
    assert_extra_columns_preserved(decontaminated)
    assert_extra_columns_preserved(find_contamination(df, benchmark))
