"""Test mini-batch steps for peak memory usage and exact agreement with reference formulas."""

import tracemalloc
from dataclasses import replace

import numpy as np

from scoreloom.ml import training
from scoreloom.ml.network import Network
from scoreloom.ml.optimizers import Adam
from scoreloom.ml.recipes import dropout_network_recipe
from scoreloom.ml.shards import Shard

ROWS = np.arange(3)


def make_replica(learner):
    *hidden_layers, output_layer = learner.layers
    network = Network.random(
        7, [*hidden_layers, replace(output_layer, width=3)], seed=1
    )
    state = np.float32(np.array([[1], [0], [0]]) * network.parameters)
    shard = Shard(
        0, np.random.default_rng(0).random((3, 7), np.float32), ROWS, 0 * ROWS
    )
    return training._Replica(
        network, np.eye(3, dtype=np.float32), learner.training, shard, state
    )


def test_deep_network_step_peak_memory_is_below_parameter_size():
    replica = make_replica(dropout_network_recipe().learner)
    rng = np.random.default_rng(0)
    tracemalloc.start()
    try:
        replica.train_on(ROWS, 1, rng)
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert peak_bytes < replica.network.parameters.nbytes / 3


def test_regularized_adadelta_steps_match_reference_formulas():
    replica = make_replica(dropout_network_recipe((16, 8)).learner)
    weights, avg_sq_update, avg_sq_grad = expected = replica.state.copy()
    for seed in range(5):
        replica.train_on(ROWS, 1, np.random.default_rng(seed))
        batch = (replica.shard.features, replica.wanted)
        rng = np.random.default_rng(seed)
        network = replica.network.with_parameters(weights)
        grad = network.gradient(*batch, cross_entropy=True, rng=rng)
        grad += 1e-5 * np.sign(weights) + 1e-5 * weights
        avg_sq_grad += (1 - 0.99) * (grad * grad - avg_sq_grad)
        update = grad * np.sqrt((avg_sq_update + 1e-8) / (avg_sq_grad + 1e-8))
        avg_sq_update += (1 - 0.99) * (update * update - avg_sq_update)
        weights -= update
    assert np.array_equal(replica.state, expected)


def test_adam_steps_match_reference_formulas():
    actual, expected = np.zeros((2, 3, 50), np.float32)
    weights, first_moment, second_moment = expected
    for grad in np.random.default_rng(0).standard_normal((5, 50), np.float32):
        Adam().step(*actual, grad)
        first_moment += (1 - 0.9) * (grad - first_moment)
        second_moment += (1 - 0.99) * (grad * grad - second_moment)
        weights -= 0.01 * first_moment / (np.sqrt(second_moment) + 1e-7)
    assert np.array_equal(actual, expected)
