"""Token counts per field or section, from a single encoding of the whole document.

Encoding sections separately gives incorrect counts because tokens can cross section boundaries. Instead, each document
is encoded as a model will see it, and each token's character span is interval-joined to the section spans. A document's
tokens and sections are in the same row, so the join is a merge of two sorted lists and needs no shuffle.
"""

from collections.abc import Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    concat,
    lit,
    make_valid_utf8,
    regexp_extract_all,
    struct,
    transform,
)

from reelmart.llm.arrays import (
    flatten_bytes,
    flatten_lists,
    list_array,
    lengths_to_offsets,
    concat_ranges,
    lengths_to_row_indices,
)
from reelmart.llm.batches import with_kernel_columns
from reelmart.llm.columns import text_or_empty
from reelmart.llm.tokens.pieces import library_spans, broadcast_tokenizer, text_encoder

ATTRIBUTION_RULES = ("largest_overlap", "first_character", "last_character")

# The matches of each pattern cover the entire text. A section includes its trailing whitespace.
LINE_PATTERN = r"[^\n]++\n*+|\n++"
SENTENCE_PATTERN = r"[^.!?\n]++[.!?\s]*+|[.!?\s]++"

_SECTION_FIELDS = ("name", "start", "end", "n_tokens", "n_crossing")
_RESULT_SCHEMA = """n_tokens long, n_crossing long,
    sections array<struct<name: string, start: long, end: long, n_tokens: long, n_crossing: long>>"""


def split_sections(
    text: str, pattern: str = LINE_PATTERN, name: str = "section"
) -> Column:
    """Split a text column into one section per match of `pattern`. Null or empty text has no sections."""
    matches = regexp_extract_all(text_or_empty(text), lit(pattern), 0)
    return transform(
        matches, lambda match: struct(lit(name).alias("name"), match.alias("text"))
    )


def join_fields(fields: Sequence[str], separator: str = "\n") -> Column:
    """Build a document with one section per column, appending `separator` to all but the last. Nulls count as empty."""
    texts = [
        *(concat(text_or_empty(field), lit(separator)) for field in fields[:-1]),
        text_or_empty(fields[-1]),
    ]
    sections = zip(fields, map(make_valid_utf8, texts))
    return array(
        *(
            struct(lit(field).alias("name"), text.alias("text"))
            for field, text in sections
        )
    )


def count_tokens(
    docs: DataFrame,
    document: Column,
    tokenizer_file: str,
    *,
    rule: str = ATTRIBUTION_RULES[0],
) -> DataFrame:
    """Add `n_tokens` and `n_crossing` (tokens spanning multiple sections), both per document and per section.

    `document` is an array of (name, text) sections, as built by `split_sections` or `join_fields`; its text is their
    concatenation. The `sections` output column gives each section's span in code points. Every token is assigned to
    exactly one section, so section counts sum to the document total. Depending on `rule`, a token that crosses a
    boundary goes to the section with its `first_character`, `last_character` or `largest_overlap` (earliest on a tie).

    A null document has no sections, and a null or empty section has no tokens. No truncation is applied. Duplicate rows
    are preserved, and output columns overwrite input columns with the same name.
    """
    if rule not in ATTRIBUTION_RULES:
        raise ValueError(f"unknown rule {rule!r}; use one of {ATTRIBUTION_RULES}")
    kernel = partial(
        _count_section_tokens,
        broadcast_tokenizer(docs.sparkSession, tokenizer_file),
        rule,
    )
    return with_kernel_columns(docs, [document], kernel, _RESULT_SCHEMA)


def _count_section_tokens(
    definition: Broadcast, rule: str, documents: pa.ListArray
) -> tuple:
    sections, document_offsets = flatten_lists(documents)
    names, texts = sections.flatten()
    data, byte_offsets = flatten_bytes(texts.fill_null(""))
    encoded = text_encoder(definition.value, library_spans).encode(
        data, byte_offsets[document_offsets]
    )

    continuation_positions = np.flatnonzero(data & 0xC0 == 0x80)
    bounds, piece_bounds = (
        offsets - np.searchsorted(continuation_positions, offsets)
        for offsets in (byte_offsets, encoded.piece_bytes)
    )
    piece_starts = np.repeat(piece_bounds[:-1], np.diff(encoded.piece_numbers) // 2)
    token_sections, crossing = _assign_tokens_to_sections(
        encoded.numbers[::2] + piece_starts,
        encoded.numbers[1::2] + piece_starts,
        bounds,
        rule,
    )

    counts = [
        np.bincount(indices, minlength=len(sections))
        for indices in (token_sections, token_sections[crossing])
    ]
    document_starts = np.repeat(
        bounds[document_offsets[:-1]], np.diff(document_offsets)
    )
    fields = [
        names,
        bounds[:-1] - document_starts,
        bounds[1:] - document_starts,
        *counts,
    ]
    totals = [np.diff(lengths_to_offsets(count)[document_offsets]) for count in counts]
    return *totals, list_array(
        pa.StructArray.from_arrays(fields, _SECTION_FIELDS), document_offsets
    )


def _assign_tokens_to_sections(
    starts: np.ndarray, ends: np.ndarray, bounds: np.ndarray, rule: str
) -> tuple[np.ndarray, np.ndarray]:
    """Return each token's section index and the indices of tokens that cross a section boundary."""
    token_sections = np.searchsorted(bounds, starts, "right") - 1
    crossing = np.flatnonzero(ends > bounds[token_sections + 1])
    last_sections = np.searchsorted(bounds, ends[crossing], "left") - 1
    if rule == "last_character":
        token_sections[crossing] = last_sections
    elif rule == "largest_overlap":
        n_spanned = last_sections - token_sections[crossing] + 1
        tokens = crossing[lengths_to_row_indices(n_spanned)]
        sections = concat_ranges(token_sections[crossing], n_spanned)
        overlaps = np.minimum(ends[tokens], bounds[sections + 1]) - np.maximum(
            starts[tokens], bounds[sections]
        )
        token_sections[crossing] = sections[
            np.lexsort((-overlaps, tokens))[lengths_to_offsets(n_spanned)[:-1]]
        ]
    return token_sections, crossing
