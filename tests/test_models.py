"""Tests shared by all model types: accuracy, determinism and save/load round trips."""

from dataclasses import replace

import numpy as np
import pytest
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import SQLTransformer
from pytest import approx

from scoreloom.ml.forest import ForestLearner
from scoreloom.ml.kernel_svm import KernelSvmLearner
from scoreloom.ml.network import Layer
from scoreloom.ml.network_learner import PER_CLASS, NetworkLearner
from scoreloom.ml.optimizers import Adam, ConvergenceError
from scoreloom.ml.recipes import RECIPES
from scoreloom.ml.stages import RecipeClassifier
from scoreloom.ml.training import TrainingConfig
from tests.support import THREE_CLASSES, item_table, score_matrix, collect_sorted_tuples

LEARNERS = {
    "forest": ForestLearner(n_trees=20, max_depth=6, min_leaf_rows=2),
    "svm": KernelSvmLearner(gamma=2.0, n_landmarks=40),
    "network": NetworkLearner(
        [Layer(16, "relu"), Layer(PER_CLASS, "softmax")],
        TrainingConfig(40, optimizer=Adam(0.03), cross_entropy=True),
    ),
}


@pytest.fixture(params=LEARNERS)
def learner(request):
    return LEARNERS[request.param]


def make_disc_dataset(seed):
    """Generate classes 0 and 2, which are not linearly separable; classes 1 and 3 never occur."""
    points = np.random.default_rng(seed).uniform(-1, 1, (500, 2))
    return points, 2 * (np.square(points).sum(axis=1) < 0.6)


def test_model_learns_nonlinear_boundary_and_matches_after_reload_and_refit(
    spark, out, learner
):
    items = item_table(spark, *make_disc_dataset(0))
    points, codes = make_disc_dataset(1)
    test_items = item_table(spark, points)
    model = learner.fit(items, 2, 4)
    scores = score_matrix(model.transform(test_items))
    assert scores.shape == (500, 4)
    assert scores.sum(axis=1) == approx(1)
    assert (scores.argmax(axis=1) == codes).mean() > 0.9

    model.save(out)
    assert np.array_equal(
        score_matrix(model.load(out).transform(test_items.repartition(3))), scores
    )
    refitted = learner.fit(items.repartition(5), 2, 4)
    assert np.array_equal(score_matrix(refitted.transform(test_items)), scores)


@pytest.mark.parametrize("n_rows", [0, 1, 5])
def test_degenerate_training_data_gives_valid_probabilities(spark, learner, n_rows):
    items = item_table(spark, [[0.0, 0.0]] * 5, [1] * 5)
    scores = score_matrix(
        learner.fit(items.filter(f"id < {n_rows}"), 2, 3).transform(items)
    )
    assert scores.min() >= 0
    assert scores.sum(axis=1) == approx(1)


def test_model_is_independent_of_parallelism(spark, learner, monkeypatch):
    points = np.random.default_rng(2).uniform(-1, 1, (3000, 2))
    results = []
    for cores in (2, 16):
        monkeypatch.setattr(type(spark.sparkContext), "defaultParallelism", cores)
        session = spark.newSession()
        for setting in (
            "spark.sql.leafNodeDefaultParallelism",
            "spark.sql.shuffle.partitions",
        ):
            session.conf.set(setting, cores)
        items = item_table(session, points, 1 * (points[:, 0] > points[:, 1] ** 2))
        results.append(score_matrix(learner.fit(items, 2, 2).transform(items)))
    assert np.array_equal(*results)


def test_solver_raises_convergence_error_after_max_passes(spark):
    with pytest.raises(ConvergenceError, match="after 3 passes"):
        replace(LEARNERS["svm"], max_passes=3).fit(
            item_table(spark, *make_disc_dataset(0)), 2, 4
        )


def test_forest_separates_large_feature_weights(spark):
    values = np.linspace(0.4, 1, 201)[:, None]
    items = item_table(spark, values, 1 * (values[:, 0] > 0.8))
    model = RECIPES["forest"].learner.fit(items, 1, 2)
    scores = score_matrix(model.transform(item_table(spark, [[0.77], [0.83]])))
    assert scores.argmax(axis=1).tolist() == [0, 1]


def test_recipe_classifier_round_trips_in_saved_pipeline(data, out):
    row_filter = SQLTransformer(statement="SELECT * FROM __THIS__ WHERE id <= 240")
    fitted = Pipeline(
        stages=[row_filter, RecipeClassifier("softmax", THREE_CLASSES)]
    ).fit(data.train)
    fitted.save(out.path)
    scores = PipelineModel.load(out.path).transform(data.train)
    assert collect_sorted_tuples(scores) == collect_sorted_tuples(
        fitted.transform(data.train)
    )
    assert (score_matrix(scores).argmax(axis=1) == np.arange(240) % 3).mean() > 0.95
