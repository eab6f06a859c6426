"""Word and span utilities for a single text. A span is a half-open interval [start, end)."""

import string
from collections.abc import Iterable

import numpy as np

Span = tuple[int, int]

SPANS_TYPE = "array<struct<start: long, end: long>>"

_ALPHANUMERIC = (string.ascii_letters + string.digits).encode()
_NORMALIZATION_TABLE = bytes(
    byte if byte >= 0x80 or byte in _ALPHANUMERIC else 0x20 for byte in range(256)
).lower()


def normalize_ascii(text: bytes) -> bytes:
    """Lower-case A to Z and replace non-alphanumeric ASCII with word-delimiting spaces, preserving byte offsets."""
    return text.translate(_NORMALIZATION_TABLE)


def word_spans(normalized_text: bytes) -> np.ndarray:
    """Return the byte span of each word in a normalized text, one row per word."""
    in_word = np.frombuffer(b" " + normalized_text + b" ", np.uint8) != 0x20
    return np.flatnonzero(in_word[1:] != in_word[:-1]).reshape(-1, 2)


def merge_spans(spans: Iterable[Span]) -> list[Span]:
    """Merge overlapping or adjacent spans and return them in sorted order."""
    merged: list[Span] = []
    for start, end in sorted(spans):
        if not merged or start > merged[-1][1]:
            merged.append((start, end))
        elif end > merged[-1][1]:
            merged[-1] = merged[-1][0], end
    return merged


def split_around_spans(text: bytes, merged_spans: list[Span]) -> list[bytes]:
    """Return the text segments before, between and after the merged spans."""
    bounds = [0, *(bound for span in merged_spans for bound in span), len(text)]
    return [text[start:end] for start, end in zip(bounds[::2], bounds[1::2])]
