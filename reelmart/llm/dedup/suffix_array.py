"""Suffix arrays via SA-IS (Nong, Zhang and Chan, 2009) and permuted longest common prefix (LCP) arrays.

A suffix is *S-type* if it sorts before the next suffix, and *leftmost S-type* (LMS) if the previous suffix is not also
S-type. Once the LMS suffixes are sorted, two linear passes induce the order of all others. The LMS suffixes are sorted
by the same passes and, if any LMS substrings are equal, by recursing on a reduced text at most half as long.
"""

import numpy as np

from reelmart.llm.arrays import (
    sliding_uint64_windows,
    lengths_to_offsets,
    concat_ranges,
    run_offsets,
)

_EMPTY = -1
_MAX_WAVE_SIZE = 2**15


def build_suffix_array(data: np.ndarray) -> np.ndarray:
    """Return the start positions of all suffixes of a byte array, in lexicographic order."""
    text = np.zeros(len(data) + 1, np.uint16)
    text[:-1] = data.astype(np.uint16) + 1
    return _sort_suffixes(text)[1:]


def compute_permuted_lcp(data: np.ndarray, suffix_array: np.ndarray) -> np.ndarray:
    """Return the LCP length of each suffix and its predecessor in `suffix_array`, indexed by text position.

    If both suffixes are preceded by the same byte, the LCP is that of the previous position minus one. Only the
    remaining, irreducible values are computed directly (Kärkkäinen, Manzini and Puglisi, 2009).
    """
    size = len(data)
    predecessors = np.full(size, size)
    predecessors[suffix_array[1:]] = suffix_array[:-1]
    preceding_bytes = np.concatenate([[-1], data[:-1], [-2]], dtype=np.int16)
    starts = np.flatnonzero(preceding_bytes[:size] != preceding_bytes[predecessors])

    words = sliding_uint64_windows(data).copy()
    match_ends = np.zeros(size, np.int64)
    left_pos, right_pos = starts, predecessors[starts]
    while len(starts):
        diff_bits = words[left_pos] ^ words[right_pos]
        match_lengths = np.minimum(
            np.bitwise_count(~diff_bits & (diff_bits - 1)) >> 3,
            size - np.maximum(left_pos, right_pos),
        )
        match_ends[starts] = left_pos + match_lengths
        active = np.flatnonzero(match_lengths == 8)
        starts = starts[active]
        left_pos = left_pos[active] + 8
        right_pos = right_pos[active] + 8
    return np.maximum.accumulate(match_ends) - np.arange(size)


def _sort_suffixes(text: np.ndarray) -> np.ndarray:
    """Build the suffix array of a text terminated by a unique 0 sentinel."""
    if len(text) == 1:
        return np.zeros(1, np.int64)
    is_s_type = _classify_suffixes(text)
    is_lms = np.append(False, is_s_type[1:] & ~is_s_type[:-1])
    lms_positions = np.flatnonzero(is_lms)
    l_type_pass = _InducedSortPass(text, ~is_s_type)
    s_type_pass = _InducedSortPass(text.max() - text, np.append(is_s_type[:-1], False))

    def induce_order(seeds: np.ndarray) -> np.ndarray:
        induced = l_type_pass.run(seeds)
        return s_type_pass.run(induced.compress(~s_type_pass.placed[induced])[::-1])[
            ::-1
        ]

    substring_order = induce_order(
        lms_positions[np.argsort(text[lms_positions], kind="stable")]
    )
    lms_indices = np.empty(len(text), np.int32)
    lms_indices[lms_positions] = np.arange(len(lms_positions))
    lms_order = lms_indices[substring_order.compress(is_lms[substring_order])].astype(
        np.int64
    )
    reduced_text = _rank_lms_substrings(text, lms_positions, lms_order)
    if reduced_text.max() < len(lms_positions) - 1:
        lms_order = _sort_suffixes(reduced_text)
    return induce_order(lms_positions[lms_order])


def _classify_suffixes(text: np.ndarray) -> np.ndarray:
    """Return a mask of the S-type suffixes. In a run of equal symbols, every suffix has the type of the last one."""
    is_s_type = np.append(text[:-1] < text[1:], True)
    ties = np.flatnonzero(text[:-1] == text[1:])
    runs = run_offsets(ties - np.arange(len(ties)))
    is_s_type[ties] = np.repeat(is_s_type[ties[runs[1:] - 1] + 1], np.diff(runs))
    return is_s_type


def _rank_lms_substrings(
    text: np.ndarray, lms_positions: np.ndarray, lms_order: np.ndarray
) -> np.ndarray:
    """Build the reduced text by replacing each LMS substring with its dense rank, given the sort order `lms_order`."""
    starts = lms_positions[lms_order]
    lengths = np.diff(lms_positions, append=lms_positions[-1])[lms_order] + 1
    differs_from_next = lengths[1:] != lengths[:-1]
    same_length = np.flatnonzero(~differs_from_next)
    left_pos = concat_ranges(starts[same_length], lengths[same_length])
    right_pos = left_pos + np.repeat(
        starts[same_length + 1] - starts[same_length], lengths[same_length]
    )
    mismatches = np.flatnonzero(text[left_pos] != text[right_pos])
    differs_from_next[
        same_length[
            np.searchsorted(np.cumsum(lengths[same_length]), mismatches, "right")
        ]
    ] = True
    ranks = lengths_to_offsets(differs_from_next)
    reduced_text = np.empty(len(lms_order), np.min_scalar_type(ranks[-1]))
    reduced_text[lms_order] = ranks
    return reduced_text


class _InducedSortPass:
    """One induced sorting pass, which inserts the suffixes marked in `placed` among already sorted seed suffixes.

    The pass scans a queue bucketed by first symbol. For each suffix scanned, the suffix one position earlier, if
    marked, is written to the next free slot of its bucket. Writes always land ahead of the read position, so all
    filled slots up to the next empty one can be processed as a single vectorised batch (a wave).
    """

    def __init__(self, symbols: np.ndarray, induce_mask: np.ndarray) -> None:
        self.placed = induce_mask
        self._symbols = symbols
        self._placed_before = lengths_to_offsets(
            np.bincount(symbols.compress(induce_mask), minlength=int(symbols.max()) + 1)
        )

    def run(self, seeds: np.ndarray) -> np.ndarray:
        """Return the seeds and induced suffixes in sorted order. Seeds come last within each bucket."""
        seed_symbols = self._symbols[seeds].astype(np.int64)
        queue = np.full(len(seeds) + self._placed_before[-1], _EMPTY)
        queue[np.arange(len(seeds)) + self._placed_before[1:][seed_symbols]] = seeds
        bucket_heads = self._placed_before + lengths_to_offsets(
            np.bincount(seed_symbols, minlength=len(self._placed_before) - 1)
        )

        batch_indices = np.arange(_MAX_WAVE_SIZE)
        read_pos, lookahead = 0, _MAX_WAVE_SIZE
        while read_pos < len(queue):
            batch = queue[read_pos : read_pos + lookahead]
            if batch[first_empty := batch.argmin()] == _EMPTY:
                batch = batch[:first_empty]
            read_pos = read_pos + len(batch)
            lookahead = min(2 * len(batch) + 1024, _MAX_WAVE_SIZE)
            predecessors = batch - 1
            predecessors = predecessors.compress(self.placed[predecessors])
            if len(predecessors):
                symbols = self._symbols[predecessors]
                bucket_order = symbols.argsort(kind="stable")
                symbols = symbols[bucket_order]
                runs = run_offsets(symbols)
                run_starts = runs[:-1]
                buckets = symbols[run_starts].astype(np.int64)
                counts = runs[1:] - run_starts
                slots = bucket_heads[buckets]
                queue[
                    (slots - run_starts).repeat(counts)
                    + batch_indices[: len(predecessors)]
                ] = predecessors[bucket_order]
                bucket_heads[buckets] = slots + counts
        return queue
