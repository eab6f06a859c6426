"""Detect and remove benchmark contamination in training documents.

Benchmark items are normalised and compiled into a generalised suffix automaton. The automaton is broadcast and each
document is scanned once, without shuffling the corpus. A benchmark too large for one automaton is split into blocks.
Each additional block requires another scan, whose results are joined back to the documents.
"""

from collections.abc import Iterator
from functools import partial

from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, collect_set, expr

from reelmart.llm.batches import with_kernel_columns, make_row_kernel
from reelmart.llm.columns import (
    join_findings,
    to_utf8_bytes,
    rewrite_texts,
    text_key,
    make_unique_column_name,
)
from reelmart.llm.screening.suffix_automaton import WindowAutomaton
from reelmart.llm.spans import (
    SPANS_TYPE,
    normalize_ascii,
    merge_spans,
    split_around_spans,
    word_spans,
)
from reelmart.operators.rows import union_all
from reelmart.sources.scratch import materialize

_OVERLAP_SCHEMA = f"longest_match long, hit_spans {SPANS_TYPE}, item_ids array<string>"
_RESULT_SCHEMA = f"n_words long, n_hit long, {_OVERLAP_SCHEMA}, clean_text string"


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    *,
    window: int = 13,
    percent_limit: int = 5,
    doc_id: str = "doc_id",
    text: str = "text",
    block_words: int = 500_000,
) -> DataFrame:
    """Add columns describing each document's overlap with `benchmark`, which has `item_id` and `text` columns.

    Words are runs of digits, letters and non-ASCII characters, with A-Z lowercased. A word counts as a hit if it is
    part of a match of at least `window` words, or of a match covering an entire shorter item. The added columns are
    `n_words`, `n_hit`, `longest_match` and `hit_spans` (both in words), the matched `item_ids` (distinct, as sorted
    strings), `clean_text` (hit spans removed), and `contaminated`, which is true if there are hits and they make up at
    least `percent_limit` percent of the words.

    Null text has no words, and an item without words matches nothing. Rows with the same item id are treated as one
    item with several texts. Items with a null id produce hits but are omitted from `item_ids`. Duplicate documents are
    preserved, and existing columns with the same names as the outputs are overwritten. `block_words` limits the words
    per automaton, which bounds the size of each broadcast without affecting the result.
    """
    if not 0 < window <= block_words:
        raise ValueError("window must be positive and at most block_words")
    automata = map(
        docs.sparkSession.sparkContext.broadcast,
        _build_automata(benchmark, window, block_words),
    )
    first_automaton = next(automata)
    overlap_dfs = [_scan_block(docs, automaton, doc_id, text) for automaton in automata]

    overlaps_col = make_unique_column_name(docs, "further")
    if overlap_dfs:
        merged_df = (
            union_all(overlap_dfs)
            .groupBy("doc_id", "text_key")
            .agg(collect_set("overlap").alias("finding"))
        )
        docs = join_findings(docs, merged_df, overlaps_col, doc_id, text)
    inputs = [to_utf8_bytes(text), *([col(overlaps_col)] if overlap_dfs else [])]
    df = with_kernel_columns(
        docs,
        inputs,
        make_row_kernel(partial(_compute_contamination, first_automaton)),
        _RESULT_SCHEMA,
    ).drop(overlaps_col)
    return df.withColumn(
        "contaminated", (df.n_hit > 0) & (100 * df.n_hit >= percent_limit * df.n_words)
    )


def decontaminate(
    docs: DataFrame,
    benchmark: DataFrame,
    *,
    doc_id: str = "doc_id",
    text: str = "text",
    **options: int,
) -> DataFrame:
    """Drop contaminated documents and remove any hit spans from the rest, preserving the input columns."""

    def remove_contamination(df: DataFrame) -> DataFrame:
        uncontaminated_df = find_contamination(df, benchmark, **options).filter(
            "NOT contaminated"
        )
        return uncontaminated_df.withColumn(
            "text", expr("if(n_hit > 0, clean_text, text)")
        )

    return rewrite_texts(docs, doc_id, text, remove_contamination)


def _build_automata(
    benchmark: DataFrame, window: int, block_words: int
) -> Iterator[WindowAutomaton]:
    """Yield one automaton per block, always at least one. Oversized items are split into overlapping chunks."""
    items_df = benchmark.select(
        col("item_id").cast("string"), to_utf8_bytes("text")
    ).distinct()
    block, word_count = [], 0
    for item_id, text in items_df.toLocalIterator():
        words = normalize_ascii(bytes(text)).split()
        for start in range(
            0, max(len(words) - window, 0) + 1, block_words - window + 1
        ):
            chunk = words[start : start + block_words]
            if word_count + len(chunk) > block_words:
                yield WindowAutomaton(block, window)
                block, word_count = [], 0
            block.append((item_id, chunk))
            word_count += len(chunk)
    yield WindowAutomaton(block, window)


def _scan_block(
    docs: DataFrame, automaton: Broadcast, doc_id: str, text: str
) -> DataFrame:
    """Compute each document's `overlap` with one block, materializing it so that the broadcast can be destroyed."""

    def scan(text_bytes: bytes) -> tuple:
        overlap = automaton.value.scan(normalize_ascii(text_bytes).split())
        return (
            (
                overlap.longest_match,
                merge_spans(overlap.windows),
                sorted(overlap.items),
            ),
        )

    keyed_df = docs.select(
        col(doc_id).alias("doc_id"),
        text_key(text).alias("text_key"),
        to_utf8_bytes(text).alias("text"),
    )
    overlaps_df = materialize(
        with_kernel_columns(
            keyed_df,
            [keyed_df.text],
            make_row_kernel(scan),
            f"overlap struct<{_OVERLAP_SCHEMA}>",
        ).drop("text")
    )
    automaton.destroy()
    return overlaps_df


def _compute_contamination(
    automaton: Broadcast, text: bytes, further: list[dict] | None = None
) -> tuple:
    normalized = normalize_ascii(text)
    words = normalized.split()
    overlap = automaton.value.scan(words)
    for block_overlap in further or ():
        overlap.longest_match = max(
            overlap.longest_match, block_overlap["longest_match"]
        )
        overlap.windows += [
            (span["start"], span["end"]) for span in block_overlap["hit_spans"]
        ]
        overlap.items.update(block_overlap["item_ids"])

    if hit_spans := merge_spans(overlap.windows):
        offsets = word_spans(normalized)
        text = b"".join(
            split_around_spans(
                text,
                [(offsets[start, 0], offsets[end - 1, 1]) for start, end in hit_spans],
            )
        )
    n_hit = sum(end - start for start, end in hit_spans)
    return (
        len(words),
        n_hit,
        overlap.longest_match,
        hit_spans,
        sorted(overlap.items),
        text.decode(errors="replace"),
    )
