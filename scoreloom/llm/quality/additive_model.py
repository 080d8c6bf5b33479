"""A generalised additive model with pairwise interactions (Lou, Caruana, Gehrke and Hooker, 2013).

The log odds are a sum of table lookups: one table per binned feature, and one for each of a few
feature pairs. Cyclic gradient boosting updates each table with a four-leaf tree at a low learning
rate, so that no feature absorbs the effect of another. Pairs are selected by the gain of their best
such tree on the residuals of the main effects.
"""

from dataclasses import dataclass
from itertools import combinations, product

import numpy as np


@dataclass(frozen=True)
class BoostingConfig:
    """Boosting settings: ``n_rounds`` updates per term; ``ridge`` shrinks low-support leaves."""

    n_rounds: int = 80
    learning_rate: float = 0.05
    ridge: float = 2.0
    n_bins: int = 64
    n_pairs: int = 8
    n_pair_bins: int = 16


@dataclass(frozen=True)
class Term:
    """A lookup table of log odds with one axis per feature."""

    features: tuple[int, ...]
    edges: tuple[np.ndarray, ...]
    table: np.ndarray

    def cells(self, rows: np.ndarray) -> np.ndarray:
        """Return each row's index into the flattened table."""
        bins = [
            np.searchsorted(edges, rows[:, i])
            for i, edges in zip(self.features, self.edges)
        ]
        return np.ravel_multi_index(bins, self.table.shape)


@dataclass(frozen=True)
class AdditiveModel:
    """Binary classifier: the probability of label 1 is the sigmoid of intercept plus all terms."""

    intercept: float
    terms: tuple[Term, ...]

    @classmethod
    def fit(
        cls,
        rows: np.ndarray,
        labels: np.ndarray,
        boosting: BoostingConfig = BoostingConfig(),
    ) -> "AdditiveModel":
        """Fit to labels between 0 and 1. With no training rows, the model always predicts 0.5."""
        if not len(labels):
            return cls(0.0, ())
        intercept = float(np.log((labels.sum() + 1) / ((1 - labels).sum() + 1)))
        logits = np.full(len(labels), intercept)

        edges = [_compute_bin_edges(values, boosting.n_bins) for values in rows.T]
        main_effects = [
            _empty_term((i,), edges) for i in range(len(edges)) if len(edges[i])
        ]
        _fit_boosted_terms(main_effects, rows, labels, logits, boosting)

        edges = [_compute_bin_edges(values, boosting.n_pair_bins) for values in rows.T]
        pairs = [
            _empty_term(a.features + b.features, edges)
            for a, b in combinations(main_effects, 2)
        ]
        derivatives = _gradients_and_hessians(labels, logits)
        gains = [
            _split_gains(
                _build_histograms(pair, pair.cells(rows), derivatives), boosting.ridge
            ).max()
            for pair in pairs
        ]
        pairs = [
            pairs[i] for i in np.argsort(gains, kind="stable")[::-1][: boosting.n_pairs]
        ]
        _fit_boosted_terms(pairs, rows, labels, logits, boosting)
        return cls(intercept, (*main_effects, *pairs))

    def probabilities(self, rows: np.ndarray) -> np.ndarray:
        logits = np.full(len(rows), self.intercept)
        for term in self.terms:
            logits += term.table.take(term.cells(rows))
        return _sigmoid(logits)


def _compute_bin_edges(values: np.ndarray, n_bins: int) -> np.ndarray:
    """Combine quantile and equal-width bin edges, so that a split can fall in a gap in the data."""
    levels = np.linspace(0, 1, n_bins // 2 + 1)[1:-1]
    edges = np.union1d(
        np.quantile(values, levels), values.min() + levels * np.ptp(values)
    )
    return edges[edges < values.max()]


def _empty_term(features: tuple[int, ...], edges: list[np.ndarray]) -> Term:
    term_edges = tuple(edges[i] for i in features)
    return Term(features, term_edges, np.zeros([len(axis) + 1 for axis in term_edges]))


def _fit_boosted_terms(
    terms: list[Term],
    rows: np.ndarray,
    labels: np.ndarray,
    logits: np.ndarray,
    boosting: BoostingConfig,
) -> None:
    """Run cyclic boosting, updating the terms' tables and the logits in place."""
    cells_per_term = [term.cells(rows) for term in terms]
    for _ in range(boosting.n_rounds):
        for term, cells in zip(terms, cells_per_term):
            histograms = _build_histograms(
                term, cells, _gradients_and_hessians(labels, logits)
            )
            tree = _fit_tree(histograms, 2 // len(term.features), boosting.ridge)
            term.table[...] += boosting.learning_rate * tree
            logits += boosting.learning_rate * tree.take(cells)


def _gradients_and_hessians(
    labels: np.ndarray, logits: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the gradient and negative Hessian of each row's log likelihood."""
    probs = _sigmoid(logits)
    return labels - probs, probs * (1 - probs)


def _build_histograms(
    term: Term, cells: np.ndarray, derivatives: tuple[np.ndarray, ...]
) -> np.ndarray:
    sums = [np.bincount(cells, values, term.table.size) for values in derivatives]
    return np.reshape(sums, (2, *term.table.shape))


def _fit_tree(histograms: np.ndarray, depth: int, ridge: float) -> np.ndarray:
    """Fit a tree that splits every axis once per level, and return the Newton step per cell."""
    shape = histograms.shape[1:]
    if depth == 0 or min(shape) == 1:
        return np.full(shape, histograms[0].sum() / (histograms[1].sum() + ridge))
    gains = _split_gains(histograms, ridge)
    # Splits across empty bins have equal gain; take the middle one to maximise the margin.
    best_splits = np.argwhere(gains >= gains.max() - 1e-12)
    steps = np.empty(shape)
    for region in product(
        *(
            (slice(i + 1), slice(i + 1, None))
            for i in best_splits[len(best_splits) // 2]
        )
    ):
        steps[region] = _fit_tree(histograms[:, *region], depth - 1, ridge)
    return steps


def _split_gains(histograms: np.ndarray, ridge: float) -> np.ndarray:
    """Return the likelihood gain for every combination of one split per axis."""
    regions = [histograms]
    for axis in range(1, histograms.ndim):
        sums = [np.split(region.cumsum(axis), [-1], axis) for region in regions]
        regions = [side for left, total in sums for side in (left, total - left)]
    return sum(gradient**2 / (hessian + ridge) for gradient, hessian in regions)


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(logits / 2)
