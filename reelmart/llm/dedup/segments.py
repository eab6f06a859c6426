"""Split texts into overlapping segments so that identical byte windows always fall in segments with the same anchor.

Each window selects one of its substrings as its anchor, based only on its own bytes (mod-sampling; Groot Koerkamp
and Pibiri, 2024). Adjacent windows usually select the same anchor and form a segment. For 50-byte windows, anchors
are 27 bytes long and a new segment starts roughly every 16 bytes.
"""

from typing import NamedTuple, Self

import numpy as np

from reelmart.llm.arrays import sliding_uint64_windows, concat_ranges, run_offsets

MIN_WINDOW_BYTES = 11

_GRAM_BYTES = 3
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_HIGH_32_BITS_MASK = np.uint64(0xFFFFFFFF00000000)
_WINDOWS_PER_STRIP = 2**14


class Segments(NamedTuple):
    """Byte ranges in a chunk of texts, each with a row index, start and end offsets in the chunk, and a routing hash."""

    rows: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    routes: np.ndarray

    def select(self, indexer: np.ndarray) -> Self:
        """Select segments by boolean mask or index array."""
        return self._make(field[indexer] for field in self)

    def followed_by(self, *others: Self) -> Self:
        """Concatenate these segments with `others`."""
        return self._make(map(np.concatenate, zip(self, *others)))

    def merged(self) -> Self:
        """Merge overlapping segments, keeping the routing hash of the first segment in each merged range."""
        rows, starts, ends, routes = self.select(np.argsort(self.starts, kind="stable"))
        runs = run_offsets(np.cumsum(starts >= np.roll(ends, 1)))
        return self._make(
            (rows[runs[:-1]], starts[runs[:-1]], ends[runs[1:] - 1], routes[runs[:-1]])
        )

    def split(self, data: np.ndarray, window_bytes: int) -> Self:
        """Split into one segment per window, routed by the hash of the entire window."""
        window_counts = self.ends - self.starts - window_bytes + 1
        starts = concat_ranges(self.starts, window_counts)
        routes = _hash_bytes(sliding_uint64_windows(data), starts, window_bytes)
        return self._make(
            (np.repeat(self.rows, window_counts), starts, starts + window_bytes, routes)
        )


def split_into_segments(
    data: np.ndarray, offsets: np.ndarray, window_bytes: int
) -> Segments:
    """Split a ragged array of texts into segments routed by anchor hash. Each window is in exactly one segment."""
    num_candidates = (window_bytes - _GRAM_BYTES + 1) // 2
    words = sliding_uint64_windows(data)
    anchors = np.empty(max(len(data) - window_bytes + 1, 0), np.uint32)
    for strip_start in range(0, len(anchors), _WINDOWS_PER_STRIP):
        strip = anchors[strip_start : strip_start + _WINDOWS_PER_STRIP]
        strip[:] = (
            _choose_anchors(
                words[strip_start : strip_start + len(strip) + 2 * num_candidates - 1],
                num_candidates,
            )
            + strip_start
        )

    bounds = np.sort(
        np.concatenate([run_offsets(anchors), offsets[offsets < len(anchors)]]),
        kind="stable",
    )
    starts = bounds[:-1]
    rows = np.searchsorted(offsets, bounds[:-1], "right") - 1
    ends = np.minimum(bounds[1:] + window_bytes - 1, offsets[rows + 1])
    has_full_window = ends - starts >= window_bytes
    routes = _hash_bytes(
        words,
        anchors[starts[has_full_window]].astype(np.int64),
        window_bytes - num_candidates + 1,
    )
    return Segments(
        rows[has_full_window], starts[has_full_window], ends[has_full_window], routes
    )


def _choose_anchors(words: np.ndarray, num_candidates: int) -> np.ndarray:
    """Return each window's anchor start: its leftmost minimum-hash n-gram, modulo `num_candidates` within the window."""
    minimizers = (
        words << 64 - 8 * _GRAM_BYTES
    ) * _HASH_MULTIPLIER & _HIGH_32_BITS_MASK | np.arange(len(words), dtype=np.uint64)
    span = 1
    while span < 2 * num_candidates:
        step = min(span, 2 * num_candidates - span)
        minimizers = np.minimum(minimizers[:-step], minimizers[step:])
        span += step
    positions = minimizers.astype(np.uint32)
    return positions - np.uint32(num_candidates) * (
        positions
        >= np.arange(num_candidates, num_candidates + len(positions), dtype=np.uint32)
    )


def _hash_bytes(words: np.ndarray, starts: np.ndarray, length: int) -> np.ndarray:
    hashes = np.zeros(len(starts), np.uint64)
    for offset in (*range(0, length - 8, 8), length - 8):
        hashes = (hashes ^ words[starts + offset]) * _HASH_MULTIPLIER
        hashes ^= hashes >> 29
    return hashes.view(np.int64)
