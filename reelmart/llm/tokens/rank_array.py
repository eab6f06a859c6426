"""Byte-pair merging on contiguous rank arrays.

Each short word is a row in two arrays: the start position of each part, and the rank of merging it with the next.
A merge step scans the row for its lowest rank, removes that boundary and updates the two neighbouring ranks. Steps
are vectorized over all words with the same number of parts, which form the rows of one matrix.
"""

import heapq
from collections.abc import Sequence

import numpy as np

from reelmart.llm.arrays import lengths_to_offsets

# Scanning is quadratic in word length, so longer words use a heap to find the lowest rank.
SHORT_WORD_LENGTH = 64

_TOMBSTONE = -1


class MergeTable:
    """A vocabulary's BPE merge rules as (left id, right id, merged id), in priority order."""

    def __init__(self, merges: Sequence[tuple[int, int, int]]) -> None:
        self._rank_of = {
            left << 32 | right: rank for rank, (left, right, _) in enumerate(merges)
        }
        self._no_merge = len(merges)
        pairs = sorted(self._rank_of)
        self._pairs = np.array([*pairs, np.iinfo(np.int64).max])
        self._ranks = np.array(
            [*map(self._rank_of.get, pairs), self._no_merge], np.int32
        )
        self._merged = np.array([merged for _, _, merged in merges], np.int64)

    def merge(
        self, symbols: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Apply merges to a ragged array of words and return token ids and offsets. Ties go to the leftmost pair."""
        ids = symbols.astype(np.int64)
        starts, lengths = offsets[:-1], np.diff(offsets)
        is_short = lengths <= SHORT_WORD_LENGTH
        self._merge_short_words(ids, starts[is_short], lengths[is_short])
        for start, end in zip(starts[~is_short], offsets[1:][~is_short]):
            ids[start:end] = self._merge_long_word(ids[start:end].tolist())
        keep_mask = ids != _TOMBSTONE
        return ids[keep_mask], lengths_to_offsets(keep_mask)[offsets]

    def _rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        pairs = left << 32 | right
        indices = np.searchsorted(self._pairs, pairs)
        return np.where(
            self._pairs[indices] == pairs, self._ranks[indices], self._no_merge
        )

    def _merge_short_words(
        self, ids: np.ndarray, starts: np.ndarray, lengths: np.ndarray
    ) -> None:
        """Apply merges in place, storing each part's id at its start position."""
        max_length = lengths.max(initial=0)
        bounds = np.empty((0, max_length), np.int64)
        ranks = np.empty((0, max_length), np.int32)
        for n_parts in range(max_length, 1, -1):
            new_bounds = starts[lengths == n_parts, None] + np.arange(n_parts)
            new_ranks = np.full(new_bounds.shape, self._no_merge, np.int32)
            new_ranks[:, :-1] = self._rank(
                ids[new_bounds[:, :-1]], ids[new_bounds[:, 1:]]
            )
            bounds = np.concatenate([bounds, new_bounds])
            ranks = np.concatenate([ranks, new_ranks])

            merge_positions = ranks.argmin(axis=1)
            can_merge = ranks[np.arange(len(ranks)), merge_positions] != self._no_merge
            keep_mask = can_merge[:, None] & (
                np.arange(n_parts) != merge_positions[:, None] + 1
            )
            rows = np.flatnonzero(can_merge)
            merge_positions = merge_positions[can_merge]
            ids[bounds[rows, merge_positions]] = self._merged[
                ranks[rows, merge_positions]
            ]
            ids[bounds[rows, merge_positions + 1]] = _TOMBSTONE
            bounds = bounds[keep_mask].reshape(-1, n_parts - 1)
            ranks = ranks[keep_mask].reshape(-1, n_parts - 1)

            ranks[:, -1] = self._no_merge
            for neighbour in (merge_positions - 1, merge_positions):
                rows = np.flatnonzero((neighbour >= 0) & (neighbour < n_parts - 2))
                left = neighbour[rows]
                ranks[rows, left] = self._rank(
                    ids[bounds[rows, left]], ids[bounds[rows, left + 1]]
                )

    def _merge_long_word(self, ids: list[int]) -> list[int]:
        size = len(ids)
        prev_pos = list(range(-1, size))
        next_pos = list(range(1, size + 1))

        def rank_at(pos: int) -> int | None:
            if pos < 0 or ids[pos] == _TOMBSTONE or next_pos[pos] == size:
                return None
            return self._rank_of.get(ids[pos] << 32 | ids[next_pos[pos]])

        heap = sorted(
            (rank, pos) for pos in range(size) if (rank := rank_at(pos)) is not None
        )
        while heap:
            rank, pos = heapq.heappop(heap)
            if rank_at(pos) != rank:
                continue
            ids[pos], ids[next_pos[pos]] = int(self._merged[rank]), _TOMBSTONE
            next_pos[pos] = next_pos[next_pos[pos]]
            prev_pos[next_pos[pos]] = pos
            for neighbour in (prev_pos[pos], pos):
                if (rank := rank_at(neighbour)) is not None:
                    heapq.heappush(heap, (rank, neighbour))
        return ids
