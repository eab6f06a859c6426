"""Rule-based quality filtering as a short-circuit cascade, using only built-in Spark functions.

Each rule is first profiled on a sample. The rules are then ordered by documents rejected per unit of cost and chained
in one CASE expression, so evaluation stops at the first rule that rejects a document. The order affects the filter's
cost and which rule is reported, but never which documents are kept. The corpus is not shuffled.
"""

import inspect
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, java_method, lit, struct, when

from reelmart.llm.columns import evaluate_once, text_or_empty, with_struct_fields
from reelmart.llm.screening.signals import SIGNALS, split_words


@dataclass(frozen=True)
class QualityRule:
    """A named rejection predicate. The parameter names of `rejects` must match the `SIGNALS` that it uses."""

    name: str
    rejects: Callable[..., Column]

    def test(self, get_signal: Callable[[str], Column]) -> Column:
        """Return whether the rule rejects a document, looking up signals by name. A null result does not reject."""
        return coalesce(
            self.rejects(*map(get_signal, inspect.signature(self.rejects).parameters)),
            lit(False),
        )


@dataclass(frozen=True)
class RuleEstimate:
    """A rule's cost in nanoseconds per sampled document, and its rejection rate among those passing earlier rules."""

    rule: QualityRule
    cost: float
    selectivity: float


RULES = (
    QualityRule("too_short", lambda n_words: n_words < 10),
    QualityRule(
        "repeated_words",
        lambda n_repeat_words, n_words: 100 * n_repeat_words > 20 * n_words,
    ),
    QualityRule(
        "repeated_lines", lambda n_dup_lines, n_lines: 2 * n_dup_lines > n_lines
    ),
    QualityRule("symbols", lambda n_symbols, n_words: 4 * n_symbols > n_words),
    QualityRule(
        "shouting", lambda n_capital_runs, n_words: 2 * n_capital_runs > n_words
    ),
    QualityRule(
        "few_letters", lambda n_letter_words, n_words: 5 * n_letter_words < 2 * n_words
    ),
    QualityRule("fragments", lambda word_chars, n_words: word_chars < 2 * n_words),
    QualityRule("run_on_words", lambda word_chars, n_words: word_chars > 20 * n_words),
)


def plan_cascade(
    docs: DataFrame,
    rules: Sequence[QualityRule] = RULES,
    *,
    text: str = "text",
    sample_rows: int = 2000,
    seed: int = 0
) -> list[RuleEstimate]:
    """Profile the rules on a random sample of about `sample_rows` documents, and order them with `order_rules`."""
    sample_df = docs.select(text).sample(
        min(sample_rows / max(docs.count(), 1), 1.0), seed
    )
    trials = _with_signals(
        text,
        lambda get_signal: array(
            *(_time_rule(rule.test(get_signal)) for rule in rules)
        ),
    )
    profiled_df = with_struct_fields(sample_df, struct(trials.alias("trials")))
    elapsed_ns = array(
        *(F.sum(profiled_df.trials[i].nanoseconds) for i in range(len(rules)))
    )
    # Only one row is collected per distinct combination of rule results in the sample.
    outcomes = (
        profiled_df.groupBy(profiled_df.trials.rejects)
        .agg(F.count("*"), elapsed_ns)
        .collect()
    )

    sample_size = max(sum(count for _, count, _ in outcomes), 1)
    costs = [
        sum(timings[i] for _, _, timings in outcomes) / sample_size
        for i in range(len(rules))
    ]
    return order_rules(
        rules, costs, {tuple(rejects): count for rejects, count, _ in outcomes}
    )


def order_rules(
    rules: Sequence[QualityRule],
    costs: Sequence[float],
    outcomes: Mapping[tuple[bool, ...], int],
) -> list[RuleEstimate]:
    """Greedily order rules by remaining documents rejected per unit of cost, breaking ties by lower cost.

    `outcomes` maps each combination of rule results to its document count. Each step counts only the remaining
    documents, so a rule gets no credit for those that an earlier rule already rejects.
    """
    remaining, cascade = list(range(len(rules))), []
    while remaining:
        n_rejected = {
            i: sum(count for rejects, count in outcomes.items() if rejects[i])
            for i in remaining
        }
        best = min(
            remaining, key=lambda i: (-n_rejected[i] / max(costs[i], 1.0), costs[i])
        )
        cascade.append(
            RuleEstimate(
                rules[best],
                costs[best],
                n_rejected[best] / max(sum(outcomes.values()), 1),
            )
        )
        outcomes = {
            rejects: count for rejects, count in outcomes.items() if not rejects[best]
        }
        remaining.remove(best)
    return cascade


def evaluate_quality(
    docs: DataFrame,
    cascade: Sequence[RuleEstimate] | None = None,
    *,
    text: str = "text",
    report: Sequence[str] = ()
) -> DataFrame:
    """Add the signals named in `report`, `rejected_by` (the first failed rule) and a `kept` flag.

    If `cascade` is omitted, one is planned on `docs`. Reported signals are computed for every document and reused by
    the rules. Null text is treated as empty and, like any text under ten words, fails the default rules. Duplicate
    rows are preserved, and existing columns with the same names as the outputs are overwritten.
    """
    cascade = plan_cascade(docs, text=text) if cascade is None else cascade

    def evaluate_rules(get_signal: Callable[[str], Column]) -> Column:
        def build_result(signal_values: Column) -> Column:
            cached = {name: signal_values[i] for i, name in enumerate(report)}
            rejected_by = _first_failed_rule(
                cascade,
                lambda name: cached[name] if name in cached else get_signal(name),
            )
            return struct(
                *(value.alias(name) for name, value in cached.items()),
                rejected_by.alias("rejected_by")
            )

        return evaluate_once(array(*map(get_signal, report)), build_result)

    return with_struct_fields(docs, _with_signals(text, evaluate_rules)).withColumn(
        "kept", col("rejected_by").isNull()
    )


def drop_low_quality(
    docs: DataFrame,
    cascade: Sequence[RuleEstimate] | None = None,
    *,
    text: str = "text"
) -> DataFrame:
    """Filter to the rows that `evaluate_quality` marks as `kept`, leaving their columns unchanged."""
    cascade = plan_cascade(docs, text=text) if cascade is None else cascade
    return docs.filter(
        _with_signals(
            text, lambda get_signal: _first_failed_rule(cascade, get_signal)
        ).isNull()
    )


def _with_signals(
    text: str, build_expr: Callable[[Callable[[str], Column]], Column]
) -> Column:
    """Build an expression over signals, splitting the text into words only once."""
    content = text_or_empty(text)
    return evaluate_once(
        split_words(content),
        lambda words: build_expr(
            lambda name: SIGNALS[name](content, words).cast("long")
        ),
    )


def _first_failed_rule(
    cascade: Sequence[RuleEstimate], get_signal: Callable[[str], Column]
) -> Column:
    rejected_by = when(lit(False), "")
    for step in cascade:
        rejected_by = rejected_by.when(step.rule.test(get_signal), step.rule.name)
    return rejected_by


def _time_rule(predicate: Column) -> Column:
    """Return a rule's result and elapsed executor time. Nesting forces the order: start time, predicate, end time."""

    def nano_time() -> Column:
        return java_method(lit("java.lang.System"), lit("nanoTime")).cast("long")

    def evaluate_timed(start_ns: Column) -> Column:
        return evaluate_once(
            predicate,
            lambda rejects: struct(
                rejects.alias("rejects"), (nano_time() - start_ns).alias("nanoseconds")
            ),
        )

    return evaluate_once(nano_time(), evaluate_timed)
