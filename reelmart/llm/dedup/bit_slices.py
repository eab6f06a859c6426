"""Bit-sliced Hamming distance search.

Fingerprints are transposed: a block of 64 becomes 64 words, one per bit plane, with one lane per fingerprint. A single
XOR then compares one bit of a probe against an entire block. Mismatches are accumulated two planes at a time in
bit-sliced carry-save counters, and a block is pruned once all of its lanes exceed the radius.
"""

import numpy as np

from reelmart.llm.arrays import concat_ranges

BITS = 64

_ALL_LANES = ~np.uint64(0)
_PLANES_BETWEEN_CHECKS = 8
_PROBE_BATCH_SIZE = 1024


def cluster_within_buckets(
    fingerprints: np.ndarray, offsets: np.ndarray, radius: int
) -> np.ndarray:
    """Label each fingerprint with the smallest index in its connected component.

    Two fingerprints are connected if they are in the same bucket, as delimited by `offsets`, and their Hamming
    distance is at most `radius`.
    """
    fingerprints = fingerprints.view(np.uint64)
    planes = _to_bit_planes(fingerprints)
    bucket_ends = np.repeat(offsets[1:], np.diff(offsets))
    roots = np.arange(len(fingerprints))
    for batch_start in range(0, len(fingerprints), _PROBE_BATCH_SIZE):
        probes = np.arange(
            batch_start, min(batch_start + _PROBE_BATCH_SIZE, len(fingerprints))
        )
        _union_sets(
            roots,
            *_find_pairs_within_radius(
                fingerprints,
                planes,
                *_get_candidate_blocks(probes, bucket_ends),
                radius,
            ),
        )
    return roots


def unpack_bits(words: np.ndarray) -> np.ndarray:
    """Unpack each word into a row of 64 bits, least significant bit first."""
    return np.unpackbits(words.astype("<u8").view(np.uint8), bitorder="little").reshape(
        -1, BITS
    )


def _to_bit_planes(fingerprints: np.ndarray) -> np.ndarray:
    """Transpose fingerprints into one word per bit plane and block."""
    blocks = unpack_bits(np.pad(fingerprints, (0, -len(fingerprints) % BITS))).reshape(
        -1, BITS, BITS
    )
    return (
        np.packbits(blocks.transpose(2, 0, 1).copy(), bitorder="little")
        .view("<u8")
        .reshape(BITS, len(blocks))
    )


def _get_candidate_blocks(
    probes: np.ndarray, bucket_ends: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Pair each probe with the blocks and lane masks that cover the later fingerprints in its bucket."""
    block_counts = (bucket_ends[probes] - 1) // BITS - probes // BITS + 1
    blocks = concat_ranges(probes // BITS, block_counts)
    probes = np.repeat(probes, block_counts)
    skipped_low_lanes = np.clip(probes + 1 - blocks * BITS, 0, BITS).astype(np.uint64)
    skipped_high_lanes = np.clip(
        (blocks + 1) * BITS - bucket_ends[probes], 0, BITS
    ).astype(np.uint64)
    return (
        probes,
        blocks,
        (_ALL_LANES << skipped_low_lanes) & (_ALL_LANES >> skipped_high_lanes),
    )


def _find_pairs_within_radius(
    fingerprints: np.ndarray,
    planes: np.ndarray,
    probes: np.ndarray,
    blocks: np.ndarray,
    masks: np.ndarray,
    radius: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the probe and candidate indices of all pairs within the Hamming radius."""
    # Bias the counters so that they overflow as soon as the mismatch count exceeds the radius.
    counter_bits = max(radius.bit_length(), 1)
    bias = 2**counter_bits - 1 - radius
    counters = [
        np.full(len(masks), _ALL_LANES * (bias >> digit & 1))
        for digit in range(counter_bits)
    ]
    values = fingerprints[probes]
    for plane in range(0, BITS, 2):
        diff_a, diff_b = (
            planes[bit][blocks] ^ (values >> bit & 1) * _ALL_LANES
            for bit in (plane, plane + 1)
        )
        parity = diff_a ^ diff_b
        carry = diff_a & diff_b | parity & counters[0]
        counters[0] ^= parity
        for digit in range(1, counter_bits):
            counters[digit], carry = counters[digit] ^ carry, counters[digit] & carry
        masks = masks & ~carry
        if (plane + 2) % _PLANES_BETWEEN_CHECKS == 0:
            active = np.flatnonzero(masks)
            probes, values, blocks, masks, *counters = (
                x[active] for x in (probes, values, blocks, masks, *counters)
            )
    matches, lane_indices = np.nonzero(unpack_bits(masks))
    return probes[matches], blocks[matches] * BITS + lane_indices


def _union_sets(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    """Merge the sets of each (left, right) pair in place, using union-find with path compression.

    On entry and on exit, `roots` maps every index directly to the smallest index in its set.
    """
    while (is_disjoint := roots[left] != roots[right]).any():
        left = roots[left[is_disjoint]]
        right = roots[right[is_disjoint]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(roots, compressed := roots[roots]):
            roots[:] = compressed
