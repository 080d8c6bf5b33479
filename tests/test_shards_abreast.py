"""Tests that training stacked shards in one task matches training each shard individually."""

from dataclasses import replace

import numpy as np
import pytest

from scoreloom.ml import training
from scoreloom.ml.network import Layer, Network
from scoreloom.ml.recipes import ORDINAL, RECIPES
from scoreloom.ml.shards import MAX_STACKED_SHARDS, Shard, ShardLayout, sharded
from tests.support import item_table


def assert_same_in_fewer_steps(
    monkeypatch, learner, sizes=(2000, 2100, 2050, 1990), share=0.6
):
    rng, (*hidden, output) = np.random.default_rng(0), learner.layers
    targets = np.float32(np.arange(3)[:, None] if output.width else np.eye(3))
    network = Network.random(
        7, [*hidden, replace(output, width=targets.shape[1])], seed=1
    )
    state = np.float32(np.array([[1], [0], [0]]) * network.parameters)
    shards = [
        Shard(
            index,
            rng.random((n, 7), np.float32),
            rng.integers(3, size=n),
            np.arange(n) % 9 < 1,
        )
        for index, n in enumerate(sizes)
    ]
    train_args = (
        network.with_parameters(None),
        targets,
        replace(learner.training, batch_rows=16),
    )
    pass_state = (range(2), state, state[:1])
    original_step = training._step
    step_calls = []
    monkeypatch.setattr(
        training, "_step", lambda *args: step_calls.append(original_step(*args))
    )

    unstacked = [
        training._train_shard_group(*train_args, [shard], pass_state, None)[0]
        for shard in shards
    ]
    n_unstacked_steps = len(step_calls)
    stacked = training._train_stacked_shards(*train_args, shards, pass_state)
    for expected, actual in zip(unstacked, stacked, strict=True):
        assert all(np.array_equal(*pair) for pair in zip(expected, actual, strict=True))
    assert len(step_calls) - n_unstacked_steps <= share * n_unstacked_steps


def test_grouped_sum_counts_each_shard_once_and_limits_group_size(spark):
    def weighted_sum(shard, _):
        return [shard.number * shard.features.sum()]

    def sum_group(group, _):
        return [
            [*weighted_sum(shard, _), float(1 < len(group) <= MAX_STACKED_SHARDS)]
            for shard in group
        ]

    items = item_table(spark, np.arange(600.0)[:, None], [0] * 600)
    with sharded(items, 1, layout=ShardLayout(min_shards=24)) as shards:
        expected = [*shards.sum(weighted_sum, None), 24]
        assert shards.sum_abreast(sum_group, None) == expected
        shards.blocks.unpersist(blocking=True)
        assert shards.sum_abreast(sum_group, None) == expected


def test_stacked_training_handles_shards_with_few_or_no_training_rows(monkeypatch):
    assert_same_in_fewer_steps(monkeypatch, ORDINAL.learner, sizes=(1, 5, 300), share=1)


def test_regularization_and_custom_error_signal_apply_per_shard(monkeypatch):
    def centred_error(targets, outputs):
        return targets - outputs - (targets - outputs).mean(axis=0) / 2

    recipe = ORDINAL.with_training(
        error_signal=centred_error, l1=1e-3, l2=1e-3, max_squared_norm=0.5
    )
    learner = replace(
        recipe.learner, layers=[Layer(5, "relu", has_bias=False), Layer(1)]
    )
    assert_same_in_fewer_steps(monkeypatch, learner)


@pytest.mark.parametrize("name", ["steep_9_6", "steep_64_32_16"])
def test_stacked_training_supports_steep_sigmoid_networks(monkeypatch, name):
    assert_same_in_fewer_steps(monkeypatch, RECIPES[name].learner)


@pytest.mark.parametrize("name", ["two_sigmoid", "three_linear"])
def test_stacked_training_supports_linear_output_networks(monkeypatch, name):
    assert_same_in_fewer_steps(monkeypatch, RECIPES[name].learner)


def test_stacked_training_supports_signed_error_networks(monkeypatch):
    assert_same_in_fewer_steps(monkeypatch, RECIPES["signed_error"].learner)


@pytest.mark.parametrize("name", ["sigmoid", "softmax"])
def test_stacked_training_supports_sigmoid_and_softmax_networks(monkeypatch, name):
    assert_same_in_fewer_steps(monkeypatch, RECIPES[name].learner)


@pytest.mark.parametrize("name", ["sigmoid_output", "linear_output"])
def test_stacked_training_supports_raw_score_networks(monkeypatch, name):
    assert_same_in_fewer_steps(monkeypatch, RECIPES[name].learner)
