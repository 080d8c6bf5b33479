"""Multiclass probabilities from one-vs-one binary classifiers.

Platt scaling converts each pair's margin into the probability of its first class against its
second (Platt, 1999). Pairwise coupling then finds the class probabilities most consistent with
these estimates (Wu, Lin and Weng, 2004, second method).
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np

from scoreloom.ml.optimizers import minimize_columns
from scoreloom.ml.shards import Shard, Shards

# Pairwise probabilities are clipped so that no single pair can force a class to zero.
_MIN_PROBABILITY = 1e-7


@dataclass(frozen=True, eq=False)
class ClassPairs:
    """All pairs of classes that have training rows; ``sizes`` holds the row count per class."""

    sizes: np.ndarray

    @property
    def present(self) -> np.ndarray:
        return np.flatnonzero(self.sizes)

    @property
    def sides(self) -> np.ndarray:
        """Array of shape ``(2, n_pairs)`` with the first and second class code of each pair."""
        return self.present[np.array(np.triu_indices(len(self.present), 1))]

    def __len__(self) -> int:
        return self.sides.shape[1]

    def by_class(
        self, codes: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield each class's row indices, its pair indices, and whether it is first in each pair."""
        pair_codes = self.sides
        for code in self.present:
            pairs = np.flatnonzero((pair_codes == code).any(axis=0))
            yield np.flatnonzero(codes == code), pairs, pair_codes[0, pairs] == code


@dataclass(frozen=True, eq=False)
class PairSigmoids:
    """Platt scaling per pair: the first class has log odds ``slope * margin + intercept``."""

    pairs: ClassPairs
    slopes: np.ndarray
    intercepts: np.ndarray

    @classmethod
    def fit(
        cls, pairs: ClassPairs, margins: Shards, max_passes: int, tolerance: float
    ) -> PairSigmoids:
        """Fit each pair's sigmoid by minimising the log loss on the rows of its two classes."""
        n_rows = pairs.sizes[pairs.sides].sum(axis=0)

        def objective(params: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
            losses, gradient = margins.sum(partial(_log_loss_sums, pairs), params)
            return losses / n_rows, gradient / n_rows

        initial_params = np.array([np.full(len(pairs), 2.0), np.zeros(len(pairs))])
        return cls(
            pairs, *minimize_columns(objective, initial_params, max_passes, tolerance)
        )

    def probabilities(self, margins: np.ndarray) -> np.ndarray:
        """Return one probability column per class; classes without training rows get zero."""
        pair_probs = _sigmoid(self.slopes * margins + self.intercepts)
        present = self.pairs.present
        class_probs = np.zeros((len(margins), len(self.pairs.sizes)))
        class_probs[:, present] = couple_probabilities(
            pair_probs.clip(_MIN_PROBABILITY, 1 - _MIN_PROBABILITY), len(present)
        )
        return class_probs


def couple_probabilities(pair_probs: np.ndarray, n_classes: int) -> np.ndarray:
    """Combine each row's pairwise probabilities into class probabilities ``p`` that sum to 1.

    Minimises the sum of ``(r[j,i] p[i] - r[i,j] p[j]) ** 2``, where ``pair_probs`` holds
    ``r[i,j] = 1 - r[j,i]`` for all ``i < j``. The minimiser is always non-negative, so it can be
    found by solving a small linear system.
    """
    first, second = np.triu_indices(n_classes, 1)
    r = np.zeros((len(pair_probs), n_classes, n_classes))
    r[:, first, second], r[:, second, first] = pair_probs, 1 - pair_probs
    quadratic_form = -r * r.mT
    quadratic_form[:, range(n_classes), range(n_classes)] = np.square(r).sum(axis=1)
    # Adding the constant (sum of p) ** 2 keeps the matrix nonsingular even when the pairwise
    # probabilities are perfectly consistent.
    unnormalized = np.linalg.solve(quadratic_form + 1, np.ones(n_classes)).clip(0)
    return unnormalized / unnormalized.sum(axis=1, keepdims=True)


def _log_loss_sums(
    pairs: ClassPairs, shard: Shard, sigmoids: np.ndarray
) -> list[np.ndarray]:
    """Sum each pair's log loss and gradient. Laplace-smoothed targets keep the slopes finite."""
    losses = np.zeros(len(pairs))
    gradient = np.zeros_like(sigmoids)
    for code, (row_idx, pair_idx, is_first) in zip(
        pairs.present, pairs.by_class(shard.codes)
    ):
        smoothing = 1 / (pairs.sizes[code] + 2)
        targets = np.where(is_first, 1 - smoothing, smoothing)
        margins = shard.features[row_idx][:, pair_idx]
        log_odds = sigmoids[0, pair_idx] * margins + sigmoids[1, pair_idx]
        errors = _sigmoid(log_odds) - targets
        losses[pair_idx] += (np.logaddexp(0, log_odds) - targets * log_odds).sum(axis=0)
        gradient[:, pair_idx] += (errors * margins).sum(axis=0), errors.sum(axis=0)
    return [losses, gradient]


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(log_odds / 2)) / 2
