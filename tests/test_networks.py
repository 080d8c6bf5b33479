"""Tests for network gradients, optimizers, distributed training and persistence."""

from dataclasses import replace
from functools import partial

import numpy as np
import pytest
from pyspark import TaskContext
from pytest import approx

from scoreloom.jobs import networks
from scoreloom.ml import shards
from scoreloom.ml.network import ACTIVATIONS, Layer, Network, signed_log_error
from scoreloom.ml.network_learner import PER_CLASS, NetworkLearner
from scoreloom.ml.optimizers import Adadelta, Adam, minimize_columns
from scoreloom.ml.recipes import ORDINAL, RECIPES
from scoreloom.ml.saved_networks import to_layer_table, read_networks
from scoreloom.ml.training import TrainingConfig, select_best_epoch
from scoreloom.operators.datasets import pack_features, usable
from scoreloom.runtime import run_concurrently
from tests.support import (
    THREE_CLASSES,
    read_csv_folder,
    item_table,
    score_matrix,
    reference_tfidf,
    collect_sorted_tuples,
)

RNG = np.random.default_rng(5)
INPUTS = RNG.normal(size=(7, 4))
TARGETS = np.eye(3)[RNG.integers(3, size=7)]
NOISE = RNG.normal(size=(120, 8))
NOISE_CODES = RNG.integers(3, size=120)


def half_squared_error(targets, outputs):
    return np.square(targets - outputs).sum(axis=1).mean() / 2


def log_loss(targets, outputs):
    return -(targets * np.log(outputs)).sum(axis=1).mean()


def integrated_signed_log_error(targets, outputs):
    abs_error = np.abs(targets - outputs)
    return ((1 + abs_error) * np.log1p(abs_error) - abs_error).sum(axis=1).mean()


def finite_differences(network, loss, inputs=INPUTS, targets=TARGETS):
    def perturbed_loss(delta):
        return loss(
            targets, network.with_parameters(network.parameters + delta).outputs(inputs)
        )

    steps = 1e-6 * np.eye(len(network.parameters))
    return (
        np.array([perturbed_loss(step) - perturbed_loss(-step) for step in steps])
        / 2e-6
    )


def small_network(seed=0):
    return Network.random(
        6, [Layer(4, "steep_sigmoid", 2.0, has_bias=False), Layer(3)], seed
    )


@pytest.mark.parametrize("activation", ACTIVATIONS)
def test_backpropagation_matches_finite_differences(activation):
    layers = [Layer(5, activation, 2.0, has_bias=False), Layer(3, activation, 2.0)]
    network = Network.random(4, layers, seed=0)
    network.parameters[:] += 0.05
    expected = finite_differences(network, half_squared_error)
    assert network.gradient(INPUTS, TARGETS) == approx(expected, abs=1e-7)


@pytest.mark.parametrize(
    ("options", "loss"),
    [
        ({"cross_entropy": True}, log_loss),
        ({"error_signal": signed_log_error}, integrated_signed_log_error),
    ],
)
def test_alternative_loss_gradients_match_finite_differences(options, loss):
    network = Network.random(4, [Layer(5, "sigmoid"), Layer(3, "softmax")], seed=0)
    expected = finite_differences(network, loss)
    assert network.gradient(INPUTS, TARGETS, **options) == approx(expected, abs=1e-7)


def test_dropout_zeroes_gradients_of_dropped_inputs():
    network = Network.random(1000, [Layer(1, has_bias=False, dropout=0.3)], seed=0)
    gradient = network.gradient(
        np.ones((1, 1000)), np.ones((1, 1)), rng=np.random.default_rng(0)
    )
    assert (gradient == 0).mean() == approx(0.3, abs=0.05)


@pytest.mark.parametrize("optimizer", [Adam(0.01), Adadelta(0.9, 1e-5)])
def test_optimizers_converge_on_quadratic_objective(optimizer):
    state = np.zeros((3, 2))
    for _ in range(2000):
        optimizer.step(*state, state[0] - [1.0, -2.0])
    assert state[0] == approx([1, -2], abs=0.02)


def test_columns_are_minimized_independently():
    curvatures = np.array([[1.0, 300.0], [20.0, 0.5]])
    optima = np.array([[1.0, -3.0], [2.0, 4.0]])

    def objective(point):
        return 1 + (curvatures * (point - optima) ** 2).sum(axis=0), 2 * curvatures * (
            point - optima
        )

    assert minimize_columns(objective, np.zeros((2, 2)), 60, 1e-12) == approx(
        optima, abs=1e-4
    )


def test_tree_aggregation_sums_all_shards(spark, monkeypatch):
    layout = shards.ShardLayout(shard_rows=10)
    monkeypatch.setattr(shards, "FAN_IN", 3)
    with shards.sharded(item_table(spark, NOISE), 8, layout=layout) as item_shards:
        (total,) = item_shards.sum(
            lambda shard, factor: [factor * shard.features.sum(axis=0)], 2
        )
    assert item_shards.n_shards == 12
    assert total == approx(2 * NOISE.sum(axis=0))


def test_training_is_deterministic_after_task_retries_and_cache_eviction(spark):
    def fail_first_attempt(targets, outputs):
        task = TaskContext.get()
        if task.partitionId() == task.attemptNumber() == 0:
            raise ConnectionError("a made-up failure, standing in for a lost executor")
        return targets - outputs

    items = item_table(spark, NOISE, NOISE_CODES)
    baseline = NetworkLearner(
        [Layer(4, "relu", dropout=0.2), Layer(PER_CLASS)], TrainingConfig(3)
    )
    flaky_learner = replace(
        baseline, training=TrainingConfig(3, error_signal=fail_first_attempt)
    )
    with flaky_learner.shard(items.repartition(5), 8) as item_shards:
        item_shards.blocks.unpersist(blocking=True)
        recovered = flaky_learner.fit_shards(item_shards, 8, 3)
    assert np.array_equal(
        recovered.network.parameters, baseline.fit(items, 8, 3).network.parameters
    )


def test_early_stopping_restores_best_epoch_weights(spark):
    items = item_table(spark, NOISE, NOISE_CODES)
    training = TrainingConfig(500, holdout=0.3, patience=4, optimizer=Adam(0.03))
    learner = NetworkLearner([Layer(20, "relu"), Layer(PER_CLASS, "sigmoid")], training)
    model = learner.fit(items, 8, 3)

    best_epoch = select_best_epoch(model.history)
    assert [epoch.number for epoch in model.history] == list(
        range(1, best_epoch.number + 5)
    )
    is_holdout = np.array(
        [
            flag
            for _, flag in collect_sorted_tuples(
                items.selectExpr("id", learner.held_out)
            )
        ]
    )
    errors = np.square(np.eye(3)[NOISE_CODES] - score_matrix(model.transform(items)))
    assert (errors[~is_holdout].mean(), errors[is_holdout].mean()) == approx(
        best_epoch[1:], rel=1e-5
    )


def test_small_improvements_do_not_trigger_early_stopping(spark):
    training = TrainingConfig(120, patience=3, optimizer=Adam(1e-5), epochs_per_pass=40)
    model = NetworkLearner([Layer(PER_CLASS)], training).fit(
        item_table(spark, NOISE), 8, 3
    )
    assert select_best_epoch(model.history).number == len(model.history) == 120


def test_network_recipes_respect_patience_and_max_epochs(spark):
    learners = [recipe.learner for recipe in (*RECIPES.values(), ORDINAL)]
    learners = [learner for learner in learners if isinstance(learner, NetworkLearner)]
    items = item_table(spark, NOISE, NOISE_CODES)
    models = run_concurrently(
        spark, [partial(learner.fit, items, 8, 3) for learner in learners]
    )
    for learner, model in zip(learners, models):
        stop_epoch = select_best_epoch(model.history).number + learner.training.patience
        assert len(model.history) == min(stop_epoch, learner.training.max_epochs)


def test_incoming_weights_satisfy_max_norm_constraint(spark):
    training = TrainingConfig(3, holdout=0, optimizer=Adam(0.5), max_squared_norm=0.1)
    learner = NetworkLearner([Layer(5, "relu"), Layer(PER_CLASS)], training)
    network = learner.fit(item_table(spark, NOISE, NOISE_CODES), 8, 3).network
    for weights, _ in network.split(network.parameters):
        assert np.square(weights).sum(axis=1).max() <= 0.1 + 1e-6


@pytest.mark.parametrize(
    ("damage", "complaint"),
    [
        ("layer * 2 AS layer", "missing"),
        ("n_in + layer - 1 AS n_in", "inputs"),
        ("slice(weights, 1, 3) AS weights", "weights"),
        ("array(1D) AS bias", "biases"),
        ("'tanh' AS activation", "activation"),
        ("transform(weights, w -> double('NaN')) AS weights", "finite"),
    ],
)
def test_corrupt_networks_are_rejected(spark, out, damage, complaint):
    layers = to_layer_table(spark, {"net": small_network()})
    corrupt_layers = layers.selectExpr(f"* EXCEPT ({damage.split()[-1]})", damage)
    with pytest.raises(ValueError, match=complaint):
        read_networks(corrupt_layers)
    with pytest.raises(ValueError, match=complaint):
        networks.store_layers(corrupt_layers, out)
    assert not out.exists()


def test_networks_are_stored_without_collecting_weights(spark, out, monkeypatch):
    layers = to_layer_table(spark, {"Net": small_network(1), "net": small_network(2)})
    collect, collected = type(layers).collect, []
    with monkeypatch.context() as patch:
        patch.setattr(
            type(layers), "collect", lambda df: collected.append(df) or collect(df)
        )
        networks.store_layers(layers, out)
    assert collected and not any("weights" in df.columns for df in collected)
    assert (
        sum(name.startswith("model=") for name in (out.current() / "models").names())
        == 2
    )
    assert collect_sorted_tuples(networks.load_layers(out)) == collect_sorted_tuples(
        layers
    )


def test_continued_training_matches_gradient_descent_and_saves_network(data, out):
    rows = usable(pack_features(data.train)).collect()
    labelled = [row for row in rows if row.target in THREE_CLASSES]
    inputs = reference_tfidf(
        *(np.array([row.features for row in subset]) for subset in (labelled, rows))
    )
    targets = np.eye(3)[[THREE_CLASSES.index(row.target) for row in labelled]]
    expected, errors = [small_network()], []
    for _ in range(3):
        network = expected[-1]
        errors.append(half_squared_error(targets, network.outputs(inputs)))
        gradient = finite_differences(network, half_squared_error, inputs, targets)
        expected.append(network.with_parameters(network.parameters - 0.1 * gradient))

    history = networks.continue_training(
        {"net": expected[0]}, data.train, THREE_CLASSES, out, n_steps=2
    )
    assert [error for *_, error in collect_sorted_tuples(history)] == approx(
        errors, rel=1e-8
    )
    saved = read_networks(networks.load_layers(out))["net"]
    assert saved.layers == expected[2].layers
    assert saved.parameters == approx(expected[2].parameters, abs=1e-8)


def test_scoring_writes_raw_scores_per_network(data, out):
    saved = {"one": small_network(1), "two": small_network(2)}
    scores = networks.score_with_networks(
        saved, data.train, data.test, THREE_CLASSES, out
    )
    header, rows = read_csv_folder(out.current() / "submissions" / "name=two")
    assert header == ["id", *THREE_CLASSES]
    written = sorted(tuple(map(float, row)) for row in rows)
    assert written == collect_sorted_tuples(
        scores.filter("network = 'two'").drop("network")
    )
    assert collect_sorted_tuples(out.current().report("set_aside")) == [
        (31, "unusable_counts")
    ]
