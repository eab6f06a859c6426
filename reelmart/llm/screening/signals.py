"""Text quality signals, defined as built-in column expressions over a text and its array of words."""

from collections.abc import Callable
from functools import partial

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_distinct,
    concat_ws,
    get,
    least,
    length,
    lit,
    regexp_count,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from reelmart.llm.columns import evaluate_once

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
REPEAT_WINDOW = 5


def split_words(text: Column) -> Column:
    """Split text into words on ASCII whitespace."""
    return regexp_extract_all(text, lit(WORD_PATTERN), 0)


def _split_nonblank_lines(text: Column) -> Column:
    return F.filter(split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))


def _count_duplicates(values: Column) -> Column:
    return size(values) - size(array_distinct(values))


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by sliding windows (n-grams) that occur more than once, including first occurrences.

    Window hashes are checked first. In most texts they are all distinct, which avoids building the window strings.
    """

    def map_windows(combine: Callable[..., Column]) -> Column:
        starts = sequence(lit(0), size(words) - REPEAT_WINDOW)
        return transform(
            starts,
            lambda start: combine(
                *(words[start + offset] for offset in range(REPEAT_WINDOW))
            ),
        )

    may_repeat = (size(words) > REPEAT_WINDOW) & (
        evaluate_once(map_windows(xxhash64), _count_duplicates) > 0
    )
    duplicate_starts = evaluate_once(
        map_windows(partial(concat_ws, " ")), _find_duplicate_window_starts
    )
    return when(
        may_repeat, evaluate_once(duplicate_starts, _count_covered_words)
    ).otherwise(0)


def _find_duplicate_window_starts(windows: Column) -> Column:
    """Return the sorted starts of duplicate windows. Sorting makes duplicates adjacent, avoiding an all-pairs check."""

    def find_adjacent_duplicates(sorted_entries: Column) -> Column:
        return F.filter(
            sorted_entries,
            lambda entry, i: (get(sorted_entries, i - 1).window == entry.window)
            | (get(sorted_entries, i + 1).window == entry.window),
        )

    entries = transform(
        windows,
        lambda window, start: struct(window.alias("window"), start.alias("start")),
    )
    return sort_array(
        evaluate_once(sort_array(entries), find_adjacent_duplicates).start
    )


def _count_covered_words(starts: Column) -> Column:
    new_word_counts = transform(
        starts, lambda start, i: least(start - get(starts, i - 1), lit(REPEAT_WINDOW))
    )
    return aggregate(new_word_counts, lit(0), lambda acc, count: acc + count)


SIGNALS: dict[str, Callable[[Column, Column], Column]] = {
    "n_words": lambda text, words: size(words),
    "word_chars": lambda text, words: length(concat_ws("", words)),
    "n_symbols": lambda text, words: regexp_count(text, lit("[#*$%&|<>]")),
    "n_lines": lambda text, words: size(_split_nonblank_lines(text)),
    "n_dup_lines": lambda text, words: evaluate_once(
        _split_nonblank_lines(text), _count_duplicates
    ),
    "n_repeat_words": lambda text, words: _count_repeated_words(words),
    "n_capital_runs": lambda text, words: regexp_count(text, lit(r"\p{Lu}{2,}+")),
    "n_letter_words": lambda text, words: size(
        F.filter(words, lambda word: word.rlike(r"\p{L}"))
    ),
}
