"""Tests that network training and scoring optimizations skip work without changing results."""

from dataclasses import replace

import numpy as np
import pytest
from pytest import approx

from scoreloom.jobs import train
from scoreloom.jobs.inputs import checked_items
from scoreloom.ml import training
from scoreloom.ml.features import FeatureChain, TfIdf
from scoreloom.ml.network import Layer, Network
from scoreloom.ml.predictor import Predictor
from scoreloom.ml.recipes import RECIPES
from scoreloom.ml.shards import ShardLayout, Shards, sharded, unpack_shard
from scoreloom.operators.datasets import pack_features, usable
from tests.support import item_table, physical_plan, collect_sorted_tuples

COUNTS = (
    np.random.default_rng(0).poisson(0.2, (300, 93))
    * (np.arange(300) > 0)[:, None]
    * 1.0
)


def test_tfidf_weights_match_for_matrix_and_dataframe(spark):
    items = item_table(spark, COUNTS)
    tfidf = TfIdf.fit(items, 93)
    expected = [
        row
        for _, row in collect_sorted_tuples(
            tfidf.transform(items).select("id", "features")
        )
    ]
    assert tfidf.weigh(COUNTS).tolist() == expected


def test_network_applies_tfidf_without_udf_and_gives_same_scores(
    data, out, monkeypatch
):
    recipes = {"net": RECIPES["sigmoid_output"].with_training(max_epochs=2)}
    actual = train.train_models(data, recipes, out / "matrices")["net"]
    predictor = Predictor.load((out / "matrices" / "net").current() / "model")
    assert "UDF" not in physical_plan(predictor.score(data.test))

    monkeypatch.setattr(FeatureChain, "matrix_form", None)
    assert collect_sorted_tuples(actual) == collect_sorted_tuples(
        train.train_models(data, recipes, out / "vectors")["net"]
    )


@pytest.mark.parametrize(
    "shift, share", [(0, 0.25), (1, 1.05)], ids=["sparse", "dense"]
)
def test_shards_omit_zeros_and_round_trip_bit_for_bit(spark, shift, share):
    values = COUNTS + shift
    values[1, :3] = -0.0, np.inf, -1
    with sharded(
        item_table(spark, values), 93, layout=ShardLayout(min_shards=1)
    ) as shards:
        blocks = shards.blocks.toArrow()["block"]
    actual = unpack_shard(0, blocks).features
    assert actual.shape == values.shape and actual.tobytes() == values.tobytes()
    assert blocks.nbytes < share * values.nbytes


def test_final_pass_trains_no_extra_epochs(spark, monkeypatch):
    original_sum = Shards.sum_abreast
    trained_epochs = []

    def spy_sum(shards, task, model):
        trained_epochs.extend(model[0])
        return original_sum(shards, task, model)

    monkeypatch.setattr(Shards, "sum_abreast", spy_sum)
    learner = RECIPES["linear_output"].learner
    items = item_table(spark, COUNTS, np.arange(300) % 3)
    actual = learner.fit(items, 93, 3)
    assert trained_epochs == list(range(len(trained_epochs)))
    assert len(trained_epochs) < len(actual.history) + learner.training.epochs_per_pass

    monkeypatch.setattr(training._TrainingState, "may_stop", lambda *_: False)
    expected = learner.fit(items, 93, 3)
    assert actual.history == expected.history
    assert np.array_equal(actual.network.parameters, expected.network.parameters)


@pytest.mark.parametrize(
    "layers, widths",
    [
        ([Layer(31), Layer(12, has_bias=False), Layer(9), Layer(9, "sigmoid")], [9]),
        ([Layer(27), Layer(18, "sigmoid", has_bias=False), Layer(9)], [18, 9]),
        ([Layer(2), Layer(40, "relu"), Layer(9, "softmax")], [2, 40, 9]),
    ],
)
def test_linear_layers_are_fused_when_it_reduces_weight_count(layers, widths):
    network = Network.random(93, layers, seed=1)
    network = replace(network, parameters=network.parameters + 0.01)
    assert [layer.width for layer in network.folded().layers] == widths
    assert network.folded().outputs(COUNTS) == approx(
        network.outputs(COUNTS), abs=1e-12
    )


def test_checked_items_are_filtered_without_rereading_features(data, out):
    expected = collect_sorted_tuples(usable(pack_features(data.train)).select("id"))
    with checked_items(data, out) as items:
        ids = items.rows.filter("split = 'train'").select("id")
        assert "features" not in physical_plan(ids).partition("InMemoryRelation")[0]
        assert collect_sorted_tuples(ids) == expected
