"""A support vector classifier with an RBF kernel and calibrated probabilities.

An exact solver needs the kernel between all pairs of rows. Here the decision function is built
on a fixed number of ``landmarks`` (the Nystroem method; Williams and Seeger, 2001) and fitted
on all rows, so each pass is linear in the table size. One binary classifier is trained per pair of
classes (one-vs-one) with a smoothed hinge loss (Chapelle, 2007). The landmarks also precondition
the optimiser (Rudi, Carratino and Rosasco, 2017). On large tables, where passes are expensive, the
preconditioner is instead built from per-class second moments, which costs one pass and saves many.

``pairwise`` converts the classifiers' margins to probabilities and is fitted on out-of-fold
margins. The cross-validation classifiers are trained in the same passes as the final ones, and
each row's kernel values are computed once per pass and shared by all of them.
"""

from __future__ import annotations

from dataclasses import dataclass, replace
from functools import cached_property, partial

import numpy as np
from pyspark.sql import DataFrame

from scoreloom.functions import sql
from scoreloom.matrices import map_features, tile_slices
from scoreloom.ml.landmarks import refine_landmarks, sample_landmarks
from scoreloom.ml.network_learner import NetworkModel
from scoreloom.ml.optimizers import minimize_columns
from scoreloom.ml.pairwise import ClassPairs, PairSigmoids
from scoreloom.ml.shards import MAX_SHARD_VALUES, Shard, ShardLayout, Shards, sharded
from scoreloom.schema import numbered_columns
from scoreloom.sources.folders import Folder

# The smoothed hinge loss is quadratic within this distance of the hinge point.
_ROUNDING = 0.25
# Approximate fraction of rows in the quadratic region, where the loss has curvature.
_CORNER_SHARE = 0.1
# Row count at which the passes saved by measuring curvature justify storing a matrix per pair.
MEASURED_ROWS = 100_000


@dataclass(frozen=True, eq=False)
class KernelExpansion:
    """Computes margins as weighted sums of a row's kernel similarity to each landmark."""

    landmarks: np.ndarray
    gamma: float
    weights: np.ndarray | None = None

    def similarities(self, features: np.ndarray) -> np.ndarray:
        """Return ``exp(-gamma * squared distance) + 1``; the constant acts as an intercept."""
        scaled_landmarks, scaled_sq_norms = self._landmark_terms
        exponents = features @ scaled_landmarks
        exponents -= self.gamma * np.square(features).sum(axis=1, keepdims=True)
        exponents -= scaled_sq_norms
        np.exp(exponents.clip(-50, 0, out=exponents), out=exponents)
        return np.add(exponents, 1, out=exponents)

    @cached_property
    def _landmark_terms(self) -> tuple[np.ndarray, np.ndarray]:
        return 2 * self.gamma * self.landmarks.T, self.gamma * np.square(
            self.landmarks
        ).sum(axis=1)

    def margins(self, features: np.ndarray) -> np.ndarray:
        return self.similarities(features) @ self.weights


@dataclass(frozen=True)
class KernelSvmLearner:
    """Trains a one-vs-one kernel SVM with probability calibration.

    ``c`` trades off margin violations against regularisation; ``gamma`` defaults to 1 / n_features.
    The classifiers and their sigmoids are both fitted to the relative ``tolerance``. If either
    needs more than ``max_passes``, ``fit`` raises ``ConvergenceError``. Landmarks are initialised
    from random rows and refined with ``centring_passes`` k-means iterations.
    """

    c: float = 10.0
    gamma: float | None = None
    n_landmarks: int = 512
    centring_passes: int = 3
    n_folds: int = 3
    max_passes: int = 1000
    tolerance: float = 1e-3
    layout: ShardLayout = ShardLayout(min_shards=4)
    seed: int = 1

    def fit(
        self, df: DataFrame, n_features: int, n_classes: int
    ) -> KernelSvmModel | NetworkModel:
        fold_expr = f"int(pmod(xxhash64({self.seed:d}L, id), {self.n_folds}))"
        with sharded(df, n_features, fold_expr, layout=self.layout) as shards:
            if not shards.n_rows:
                return NetworkModel.uniform(n_features, n_classes)
            pairs = ClassPairs(*shards.sum(_count_rows_per_class, n_classes))
            initial_landmarks = sample_landmarks(
                df, shards.n_rows, self.n_landmarks, self.seed
            )
            landmarks = refine_landmarks(
                shards, initial_landmarks, self.centring_passes
            )
            kernel = KernelExpansion(
                landmarks, self.gamma or 1 / n_features, landmarks[:, :0]
            )
            if not (n_pairs := len(pairs)):
                return KernelSvmModel(
                    kernel, PairSigmoids(pairs, np.zeros(0), np.zeros(0))
                )
            weights = self._solve(shards, kernel, pairs)

        margins_df = map_features(
            df, replace(kernel, weights=weights[:, :-n_pairs]).margins
        )
        out_of_fold_exprs = {
            "features": f"slice(features, {fold_expr} * {n_pairs} + 1, {n_pairs})"
        }
        margins_df = sql.with_exprs(margins_df, out_of_fold_exprs)
        with sharded(
            margins_df, n_pairs, layout=self.layout, n_rows=shards.n_rows
        ) as shards:
            sigmoids = PairSigmoids.fit(pairs, shards, self.max_passes, self.tolerance)
        return KernelSvmModel(
            replace(kernel, weights=weights[:, -n_pairs:].copy()), sigmoids
        )

    def _solve(
        self, shards: Shards, kernel: KernelExpansion, pairs: ClassPairs
    ) -> np.ndarray:
        """Fit landmark weights, one column per pair: for each held-out fold, then for all rows."""
        gram = kernel.similarities(kernel.landmarks)
        eigenvalues, eigenvectors = np.linalg.eigh(gram)
        above_cutoff = eigenvalues > 1e-12 * eigenvalues[-1]
        eigenvalues, eigenvectors = (
            eigenvalues[above_cutoff, None],
            eigenvectors[:, above_cutoff],
        )
        if (
            shards.n_rows >= MEASURED_ROWS
            and len(pairs) * gram.size <= MAX_SHARD_VALUES
        ):
            basis = replace(kernel, weights=eigenvectors / np.sqrt(eigenvalues.T))
            return self._solve_measured(shards, basis, pairs)
        n_rows = np.tile(pairs.sizes[pairs.sides].sum(axis=0), self.n_folds + 1)
        curvature = _CORNER_SHARE * self.c / (2 * _ROUNDING) * n_rows / len(gram)
        l2_penalty = 1 / (1 + curvature * eigenvalues)
        scale = np.sqrt(l2_penalty / eigenvalues)
        loss_fn = partial(_hinge_loss_sums, kernel.gamma, pairs)

        def objective(point: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
            losses, gradient = shards.sum(
                loss_fn, (kernel.landmarks, eigenvectors @ (scale * point))
            )
            value = (l2_penalty * point * point).sum(axis=0) / 2 + self.c * losses
            return value, l2_penalty * point + self.c * scale * (
                eigenvectors.T @ gradient
            )

        solution = minimize_columns(
            objective, np.zeros_like(scale), self.max_passes, self.tolerance
        )
        return eigenvectors @ (scale * solution)

    def _solve_measured(
        self, shards: Shards, basis: KernelExpansion, pairs: ClassPairs
    ) -> np.ndarray:
        """Find the same optimum as ``_solve``, with a preconditioner measured for each class pair.

        The functions in ``basis`` are orthonormal, so the RKHS norm of a linear combination equals
        the L2 norm of its coefficients.
        """
        moments_fn = partial(_class_moments, basis.gamma, pairs)
        (moments,) = shards.sum(moments_fn, (basis.landmarks, basis.weights))
        rank = basis.weights.shape[1]
        curvature = _CORNER_SHARE * self.c / (2 * _ROUNDING)
        preconditioners = np.zeros((len(pairs), rank, rank))
        for matrix, class_indices in zip(
            preconditioners, np.searchsorted(pairs.present, pairs.sides.T)
        ):
            matrix[np.tril_indices(rank)] = curvature * moments[class_indices].sum(
                axis=0
            )
            # Add jitter to the diagonal to absorb rounding error in the moments.
            hessian = matrix + np.diag(1 + 1e-4 * matrix.diagonal())
            matrix[:] = np.linalg.inv(np.linalg.cholesky(hessian)).T
        loss_fn = partial(_hinge_loss_sums, basis.gamma, pairs)

        def objective(point: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
            coefficients = _multiply_by_pair(preconditioners, point)
            losses, gradient = shards.sum(
                loss_fn, (basis.landmarks, basis.weights @ coefficients)
            )
            value = (coefficients * coefficients).sum(axis=0) / 2 + self.c * losses
            return value, _multiply_by_pair(
                preconditioners.mT, coefficients + self.c * (basis.weights.T @ gradient)
            )

        initial_point = np.zeros((rank, len(pairs) * (self.n_folds + 1)))
        solution = minimize_columns(
            objective, initial_point, self.max_passes, self.tolerance
        )
        return basis.weights @ _multiply_by_pair(preconditioners, solution)


@dataclass(frozen=True)
class KernelSvmModel:
    """A fitted SVM with one margin per class pair, calibrated to probabilities by sigmoids."""

    kernel: KernelExpansion
    sigmoids: PairSigmoids

    def transform(self, df: DataFrame) -> DataFrame:
        """Replace ``features`` with the class probabilities."""
        kernel, sigmoids = self.kernel, self.sigmoids
        scored_df = map_features(
            df, lambda rows: sigmoids.probabilities(kernel.margins(rows))
        )
        return sql.expand_array_column(
            scored_df, "features", numbered_columns("class", len(sigmoids.pairs.sizes))
        )

    def save(self, folder: Folder) -> None:
        params = {
            "landmarks": self.kernel.landmarks.tolist(),
            "gamma": self.kernel.gamma,
            "weights": self.kernel.weights.tolist(),
            "class_sizes": self.sigmoids.pairs.sizes.tolist(),
            "slopes": self.sigmoids.slopes.tolist(),
            "intercepts": self.sigmoids.intercepts.tolist(),
        }
        folder.write_json("machines.json", params)

    @classmethod
    def load(cls, folder: Folder) -> KernelSvmModel:
        params = {
            name: np.array(value)
            for name, value in folder.read_json("machines.json").items()
        }
        return cls(
            KernelExpansion(
                params["landmarks"], float(params["gamma"]), params["weights"]
            ),
            PairSigmoids(
                ClassPairs(params["class_sizes"]),
                params["slopes"],
                params["intercepts"],
            ),
        )


def _count_rows_per_class(shard: Shard, n_classes: int) -> list[np.ndarray]:
    return [np.bincount(shard.codes, minlength=n_classes)]


def _class_moments(
    gamma: float, pairs: ClassPairs, shard: Shard, model: tuple
) -> list[np.ndarray]:
    """Return the lower triangle of ``margins.T @ margins`` for each class with training rows."""
    landmarks, weights = model
    basis = KernelExpansion(landmarks, gamma, weights)
    rank = weights.shape[1]
    lower_triangles = []
    for row_indices, _, _ in pairs.by_class(shard.codes):
        moments = np.zeros((rank, rank))
        for tile in tile_slices(len(row_indices), 1024):
            margins = basis.margins(shard.features[row_indices[tile]])
            moments += margins.T @ margins
        lower_triangles.append(moments[np.tril_indices(rank)])
    return [np.array(lower_triangles, np.float32)]


def _multiply_by_pair(matrices: np.ndarray, columns: np.ndarray) -> np.ndarray:
    """Multiply each column by the matrix of its class pair."""
    grouped = columns.reshape(len(columns), -1, len(matrices)).transpose(2, 0, 1)
    return (matrices @ grouped.copy()).transpose(1, 2, 0).reshape(columns.shape)


def _hinge_loss_sums(
    gamma: float, pairs: ClassPairs, shard: Shard, model: tuple
) -> list[np.ndarray]:
    """Sum each classifier's loss and gradient over its two classes, excluding its held-out fold."""
    landmarks, weights = model
    kernel = KernelExpansion(landmarks, gamma)
    folds = np.arange(weights.shape[1] // len(pairs))
    losses = np.zeros(weights.shape[1])
    gradient = np.zeros_like(weights)
    for row_indices, pair_indices, is_first in pairs.by_class(shard.codes):
        columns = (len(pairs) * folds[:, None] + pair_indices).ravel()
        signs = np.tile(2.0 * is_first - 1, len(folds))
        pair_weights = weights[:, columns]
        for tile in tile_slices(len(row_indices), 256):
            similarities = kernel.similarities(shard.features[row_indices[tile]])
            violation = 1 + _ROUNDING - signs * (similarities @ pair_weights)
            is_train = shard.groups[row_indices[tile], None] != columns // len(pairs)
            loss_slope = (violation / (2 * _ROUNDING)).clip(0, 1) * is_train
            losses[columns] += (loss_slope * (violation - _ROUNDING * loss_slope)).sum(
                axis=0
            )
            gradient[:, columns] -= similarities.T @ (signs * loss_slope)
    return [losses, gradient]
