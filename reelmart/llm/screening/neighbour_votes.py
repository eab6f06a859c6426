"""A k-nearest-neighbours classifier over TF-IDF vectors, with distance-weighted voting and Platt scaling."""

from itertools import pairwise

import numpy as np

from reelmart.llm.arrays import lengths_to_row_indices
from reelmart.llm.screening.block_max import BlockMaxIndex

# Keeps the vote weight, similarity / (distance + _DISTANCE_FLOOR), finite for an identical example.
_DISTANCE_FLOOR = 0.1
# Strength of the L2 penalty pulling calibration towards the identity mapping, which matters with few examples.
_CALIBRATION_PRIOR = 1.0


def compute_tfidf(
    terms: np.ndarray, offsets: np.ndarray, idf: np.ndarray
) -> list[tuple[np.ndarray, np.ndarray]]:
    """Return the distinct terms and L2-normalised (1 + log tf) * idf weights for each row of term occurrences."""
    packed_keys, counts = np.unique(
        lengths_to_row_indices(np.diff(offsets)) << 32 | terms, return_counts=True
    )
    return compute_tfidf_from_counts(
        packed_keys >> 32, packed_keys & 0xFFFFFFFF, counts, len(offsets) - 1, idf
    )


def compute_tfidf_from_counts(
    rows: np.ndarray,
    terms: np.ndarray,
    counts: np.ndarray,
    n_rows: int,
    idf: np.ndarray,
) -> list[tuple[np.ndarray, np.ndarray]]:
    """Compute the same vectors as `compute_tfidf` from term counts sorted by row."""
    weights = (1 + np.log(counts)) * idf[terms]
    weights /= np.sqrt(np.bincount(rows, weights**2))[rows]
    offsets = np.searchsorted(rows, np.arange(n_rows + 1)).tolist()
    return [(terms[start:end], weights[start:end]) for start, end in pairwise(offsets)]


class KnnClassifier:
    """A kNN classifier backed by a block-max index of labelled example vectors.

    `calibration_mask` selects the examples that were held out from feature selection. Each gets a leave-one-out vote
    from the other examples, and a logistic regression is fitted from those votes to the true labels.
    """

    def __init__(
        self,
        vectors: list[tuple[np.ndarray, np.ndarray]],
        labels: np.ndarray,
        calibration_mask: np.ndarray,
        n_terms: int,
        neighbours: int,
    ) -> None:
        self.labels, self._neighbours = labels, neighbours
        self._base_rate = (labels.sum() + 0.5) / (len(labels) + 1)
        rows = lengths_to_row_indices(
            np.array([len(terms) for terms, _ in vectors], np.int64)
        )
        terms, weights = (
            np.concatenate([np.empty(0), *(vector[i] for vector in vectors)])
            for i in (0, 1)
        )
        self._index = BlockMaxIndex(rows, terms, weights, len(vectors), n_terms)

        votes = []
        for example_id in np.flatnonzero(calibration_mask):
            ids, similarities = self._index.nearest(
                *vectors[example_id], neighbours + 1
            )
            other_indices = np.flatnonzero(ids != example_id)[:neighbours]
            votes.append(self._vote(ids[other_indices], similarities[other_indices]))
        self._slope, self._intercept = _fit_logistic(
            np.array(votes), labels[calibration_mask]
        )

    def classify(
        self, terms: np.ndarray, weights: np.ndarray
    ) -> tuple[float, np.ndarray, np.ndarray]:
        """Return the probability of label 1, and the ids and similarities of the nearest neighbours."""
        ids, similarities = self._index.nearest(terms, weights, self._neighbours)
        return (
            _sigmoid(self._slope * self._vote(ids, similarities) + self._intercept),
            ids,
            similarities,
        )

    def _vote(self, ids: np.ndarray, similarities: np.ndarray) -> float:
        """Return the log odds of the weighted vote, smoothed with the base rate as a prior of weight 1."""
        weights = similarities / (1 - similarities + _DISTANCE_FLOOR)
        positive_weight = weights @ self.labels[ids] + self._base_rate
        return np.log(positive_weight / (weights.sum() + 1 - positive_weight))


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(log_odds / 2)


def _fit_logistic(votes: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Fit the slope and intercept using Newton's method, halving any step that would increase the loss."""
    features = np.column_stack([votes, np.ones(len(votes))])
    prior_mean = np.array([1.0, 0.0])

    def compute_loss(params: np.ndarray) -> float:
        log_loss = np.logaddexp(0, (1 - 2 * labels) * (features @ params)).sum()
        return log_loss + _CALIBRATION_PRIOR / 2 * ((params - prior_mean) ** 2).sum()

    params, step = prior_mean, np.ones(2)
    while np.abs(step).max() > 1e-8:
        probabilities = _sigmoid(features @ params)
        gradient = features.T @ (probabilities - labels) + _CALIBRATION_PRIOR * (
            params - prior_mean
        )
        hessian = features.T * (
            probabilities * (1 - probabilities)
        ) @ features + _CALIBRATION_PRIOR * np.eye(2)
        step = np.linalg.solve(hessian, gradient)
        while compute_loss(params - step) > compute_loss(params):
            step /= 2
        params = params - step
    return params
