"""Brute-force reference implementations for the deduplication tests."""

from collections.abc import Sequence
from itertools import groupby

import numpy as np
from xxhash import xxh64_intdigest


def removed_bytes(
    docs: Sequence[tuple[int | None, str | None]], window: int
) -> list[np.ndarray]:
    """Return a mask per document of the bytes covered by a window that also occurs in a document with a smaller ID."""
    encoded_docs = [(doc_id, (text or "").encode()) for doc_id, text in docs]
    min_id_by_window = {}
    for doc_id, text in sorted(
        (row for row in encoded_docs if row[0] is not None), reverse=True
    ):
        min_id_by_window.update(
            (text[start : start + window], doc_id)
            for start in range(len(text) - window + 1)
        )
    masks = [np.zeros(len(text), bool) for _, text in encoded_docs]
    for (doc_id, text), mask in zip(encoded_docs, masks):
        for start in range(len(text) - window + 1):
            if (
                doc_id is not None
                and min_id_by_window[text[start : start + window]] < doc_id
            ):
                mask[start : start + window] = True
    return masks


def kept_bytes(text: str | None, removal_mask: np.ndarray) -> bytes:
    return np.frombuffer((text or "").encode(), np.uint8)[~removal_mask].tobytes()


def count_runs(removal_mask: np.ndarray) -> int:
    return sum(value for value, _ in groupby(removal_mask.tolist()))


def simhash(text: str | None) -> int:
    words = (text or "").encode().lower().split()
    shingles = (
        [b" ".join(words[start : start + 3]) for start in range(max(len(words) - 2, 1))]
        if words
        else []
    )
    hashes = np.array([xxh64_intdigest(shingle, 42) for shingle in shingles], np.uint64)
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def hamming_components(fingerprints: Sequence[int], radius: int) -> dict[int, int]:
    """Map each unsigned fingerprint to the first member of its connected component, in input order."""
    component = {}
    for root in fingerprints:
        queue = [] if root in component else [root]
        for current in queue:
            neighbors = {
                other
                for other in fingerprints
                if (current ^ other).bit_count() <= radius
            } - component.keys()
            component |= dict.fromkeys(neighbors, root)
            queue += neighbors
    return component
