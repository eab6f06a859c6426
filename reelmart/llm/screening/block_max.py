"""Exact top-k dot products over sparse, non-negative vectors with a block-max inverted index (Ding and Suel, 2011).

Vectors are partitioned into blocks, and each term's posting list stores its maximum weight per block. These maxima
give an upper bound on the score of any vector in a block. Blocks are scored in descending order of upper bound, and
the search stops when no remaining block can change the result.
"""

import numpy as np

from reelmart.llm.arrays import lengths_to_offsets, concat_ranges

# Round scores to this many decimal places so that floating-point summation order cannot affect ties.
DECIMALS = 9


class BlockMaxIndex:
    """Inverted index of `n_vectors` vectors over `n_terms` terms, built from their non-zero entries in any order."""

    def __init__(
        self,
        rows: np.ndarray,
        terms: np.ndarray,
        weights: np.ndarray,
        n_vectors: int,
        n_terms: int,
        block: int = 128,
    ) -> None:
        self._block = block
        self._n_blocks = -(-n_vectors // block)
        cell_ids = terms.astype(np.int64) * self._n_blocks + rows // block
        order = np.argsort(cell_ids, kind="stable")
        self._places = (rows % block).astype(np.min_scalar_type(block))[order]
        self._weights = weights[order]
        self._cell_offsets = lengths_to_offsets(
            np.bincount(cell_ids, minlength=n_terms * self._n_blocks)
        )
        self._maxima = np.zeros((n_terms, self._n_blocks))
        np.maximum.at(self._maxima.reshape(-1), cell_ids, weights)

    def nearest(
        self, terms: np.ndarray, weights: np.ndarray, k: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the ids and scores of up to `k` vectors that score above 0, highest first. Ties go to the lower id."""
        terms = terms.astype(np.int64)
        upper_bounds = (
            (self._maxima[terms] * weights[:, None]).sum(axis=0).round(DECIMALS)
        )
        pending = np.argsort(-upper_bounds, kind="stable")[
            : np.count_nonzero(upper_bounds)
        ]
        ids, scores = np.empty(0, np.int64), np.empty(0)
        batch_size = 4
        while len(pending):
            batch_ids, batch_scores = self._score_blocks(
                terms, weights, pending[:batch_size]
            )
            ids = np.append(ids, batch_ids)
            scores = np.append(scores, batch_scores)
            top_k = np.lexsort((ids, -scores))[:k]
            ids = ids[top_k]
            scores = scores[top_k]
            pending = pending[batch_size:]
            batch_size = 2 * batch_size
            if len(ids) == k:
                may_win_tie = (upper_bounds[pending] == scores[-1]) & (
                    pending * self._block < ids[-1]
                )
                pending = pending[(upper_bounds[pending] > scores[-1]) | may_win_tie]
        return ids, scores

    def _score_blocks(
        self, terms: np.ndarray, weights: np.ndarray, block_ids: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        cell_ids = (terms[:, None] * self._n_blocks + block_ids).ravel()
        lengths = self._cell_offsets[cell_ids + 1] - self._cell_offsets[cell_ids]
        postings = concat_ranges(self._cell_offsets[cell_ids], lengths)
        term_indices, block_indices = np.divmod(
            np.repeat(np.arange(len(cell_ids)), lengths), len(block_ids)
        )
        slots = block_indices * self._block + self._places[postings]
        scores = np.bincount(
            slots, self._weights[postings] * weights[term_indices]
        ).round(DECIMALS)
        nonzero = np.flatnonzero(scores)
        return (
            block_ids[nonzero // self._block] * self._block + nonzero % self._block,
            scores[nonzero],
        )
