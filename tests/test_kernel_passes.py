"""Tests for the number of passes the kernel SVM makes over its training data."""

import numpy as np
from pytest import approx

from scoreloom.ml import kernel_svm
from scoreloom.ml.kernel_svm import KernelExpansion, KernelSvmLearner
from scoreloom.ml.pairwise import ClassPairs
from scoreloom.ml.shards import Shard
from tests.support import item_table, score_matrix


class CountingShards:
    """In-memory fake of ``Shards`` that counts passes over the data."""

    def __init__(self, points, codes):
        self.shard = Shard(0, points, codes, np.arange(len(codes)) % 3)
        self.n_rows, self.n_passes = len(codes), 0

    def sum(self, task, model):
        self.n_passes += 1
        return task(self.shard, model)


def make_imbalanced_dataset(n_rows):
    rng = np.random.default_rng(0)
    codes = rng.choice([0, 1, 3], n_rows, p=[0.8, 0.15, 0.05])
    return (
        rng.normal(size=(n_rows, 4)) * (0.5 + codes[:, None]) + 2 * np.eye(4)[codes],
        codes,
    )


def test_measured_curvature_converges_to_same_solution_in_fewer_passes(monkeypatch):
    points, codes = make_imbalanced_dataset(4000)
    kernel = KernelExpansion(points[:60], 0.5)
    pairs = ClassPairs(np.bincount(codes))
    learner = KernelSvmLearner(tolerance=1e-9, max_passes=5000)
    baseline_shards = CountingShards(points, codes)
    measured_shards = CountingShards(points, codes)
    expected = kernel.similarities(points) @ learner._solve(
        baseline_shards, kernel, pairs
    )
    monkeypatch.setattr(kernel_svm, "MEASURED_ROWS", 4000)
    actual = kernel.similarities(points) @ learner._solve(
        measured_shards, kernel, pairs
    )
    assert actual == approx(expected, abs=0.01)
    assert measured_shards.n_passes < 0.75 * baseline_shards.n_passes


def test_measured_curvature_gives_the_same_probabilities(spark, monkeypatch):
    items = item_table(spark, *make_imbalanced_dataset(300))
    learner = KernelSvmLearner(c=1.0, n_landmarks=6, centring_passes=0, tolerance=1e-5)
    expected = score_matrix(learner.fit(items, 4, 4).transform(items))
    monkeypatch.setattr(kernel_svm, "MEASURED_ROWS", 300)
    assert score_matrix(learner.fit(items, 4, 4).transform(items)) == approx(
        expected, abs=0.03
    )


def test_fit_avoids_extra_count_action_on_margins(spark, monkeypatch):
    items = item_table(spark, *make_imbalanced_dataset(40))
    count_calls = []
    count = type(items).count
    monkeypatch.setattr(
        type(items), "count", lambda df: count_calls.append(df) or count(df)
    )
    KernelSvmLearner(n_landmarks=2, centring_passes=0, tolerance=0.5).fit(items, 4, 4)
    assert len(count_calls) == 1
