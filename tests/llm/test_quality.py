import re

from pyspark.sql.functions import raise_error

from reelmart.llm import plans
from reelmart.llm.screening.quality import (
    RULES,
    RuleEstimate,
    QualityRule,
    drop_low_quality,
    evaluate_quality,
    order_rules,
    plan_cascade,
)
from reelmart.llm.sql import load_crosscheck_sql
from tests.llm.corpora import (
    TEXTS,
    assert_extra_columns_preserved,
    random_text,
    query_corpus,
    with_colliding_columns,
)
from tests.support import assert_same_rows, executed_plan, make_df, collect_tuples

# Synthetic texts, keyed by the only rule that rejects each one. The None entry passes every rule.
LOW_QUALITY_TEXTS = {
    "too_short": random_text(1, 9),
    "repeated_words": f"{random_text(1, 5)} {random_text(2, 39)} {random_text(1, 5)}",
    "repeated_lines": "menu\n" * 4 + random_text(1, 30),
    "symbols": random_text(1, 12) + "####",
    "shouting": random_text(1, 12).upper(),
    "few_letters": " ".join(map(str, range(100, 120))),
    "fragments": " ".join("abcdefghijkl"),
    "run_on_words": random_text(1, 10) + "x" * 200,
    None: f"{random_text(1, 5)} {random_text(2, 40)} {random_text(1, 5)}",
}


def uniform_estimates(rules):
    return [RuleEstimate(rule, 1.0, 0.0) for rule in rules]


def test_report_matches_sql(spark, corpus):
    assert_same_rows(
        plans.quality_rules(spark, corpus),
        query_corpus(corpus, load_crosscheck_sql("quality_verdicts")),
    )


def test_each_rule_rejects_its_target_text_regardless_of_order(spark):
    input_df = with_colliding_columns(
        make_df(spark, TEXTS, enumerate(LOW_QUALITY_TEXTS.values())),
        "kept",
        "rejected_by",
    )
    for rules in (RULES, RULES[::-1]):
        evaluated_df = evaluate_quality(input_df, uniform_estimates(rules))
        assert collect_tuples(
            evaluated_df.orderBy("doc_id").select("rejected_by", "kept")
        ) == [(name, not name) for name in LOW_QUALITY_TEXTS]
    assert_extra_columns_preserved(evaluated_df)
    assert collect_tuples(drop_low_quality(input_df).select("text", "kept")) == [
        (LOW_QUALITY_TEXTS[None], "mine")
    ]


def test_cascade_short_circuits_after_first_rejection(spark):
    raising_rule = QualityRule(
        "never", lambda n_words: raise_error(n_words.cast("string")).cast("boolean")
    )
    evaluated_df = evaluate_quality(
        make_df(spark, TEXTS, [(1, "short"), (2, None)]),
        uniform_estimates([RULES[0], raising_rule]),
    )
    assert collect_tuples(evaluated_df.select("rejected_by")) == [("too_short",)] * 2


def test_rules_are_ordered_by_marginal_rejections_per_cost():
    rules = [
        QualityRule(name, None) for name in ("costly", "cheap", "shadowed", "rare")
    ]
    outcome_counts = {
        (1, 1, 1, 0): 40,
        (1, 0, 0, 0): 20,
        (0, 0, 0, 1): 6,
        (0, 0, 0, 0): 34,
    }
    cascade = order_rules(rules, [100, 1, 2, 10], outcome_counts)
    expected = [("cheap", 0.4), ("rare", 0.1), ("costly", 20 / 54), ("shadowed", 0.0)]
    assert [(step.rule.name, step.selectivity) for step in cascade] == expected


def test_costs_and_selectivities_are_measured(spark, medium_data):
    cheap_rule = QualityRule("cheap", lambda n_words: n_words < 200)
    costly_rule = QualityRule(
        "costly",
        lambda n_repeat_words, n_words: (n_repeat_words >= 0) & (n_words < 200),
    )
    first, second = plan_cascade(
        plans.read_table(spark, medium_data, "documents"), [costly_rule, cheap_rule]
    )
    assert (first.rule, second.selectivity) == (cheap_rule, 0)
    assert 0 < first.cost < second.cost and 0.2 < first.selectivity < 0.6


def test_cascade_plan_has_no_python_udfs_or_shuffles(spark, small_data):
    assert not re.search(
        "Python|Arrow|Exchange", executed_plan(plans.quality_rules(spark, small_data))
    )
