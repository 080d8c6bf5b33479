"""Tests for sharding cost: shard reuse across networks and shuffle size."""

import numpy as np

from scoreloom.jobs import train
from scoreloom.ml.recipes import RECIPES
from scoreloom.ml.shards import Shards, unpack_shard
from tests.support import item_table, physical_plan, collect_sorted_tuples


def short_recipes(*names):
    return {name: RECIPES[name].with_training(max_epochs=2) for name in names}


def capture_passes(monkeypatch):
    """Record the blocks read by each training pass and whether they are cached at the time."""
    original_sum, passes = Shards.sum_abreast, []

    def record_pass(shards, *args):
        passes.append((shards.blocks, shards.blocks.storageLevel.useMemory))
        return original_sum(shards, *args)

    monkeypatch.setattr(Shards, "sum_abreast", record_pass)
    return passes


def test_shared_shards_stay_cached_until_training_ends(data, out, monkeypatch):
    passes = capture_passes(monkeypatch)
    train.train_models(data, short_recipes("two_sigmoid", "three_linear"), out)
    ((blocks, was_cached),) = set(passes)
    assert was_cached and not blocks.storageLevel.useMemory


def test_float32_cast_precedes_shuffle_and_matches_numpy(spark):
    values = np.random.default_rng(0).lognormal(0, 10, (200, 3))
    items = item_table(spark, values, [0] * 200).localCheckpoint()
    with RECIPES["signed_error"].learner.shard(items, 3) as shards:
        assert (
            "as array<float>" in physical_plan(shards.blocks).rpartition("Exchange")[2]
        )
        actual = unpack_shard(0, shards.blocks.toArrow()["block"]).features
    assert sorted(actual.tolist()) == sorted(np.float32(values).tolist())


def test_shard_reuse_requires_same_holdout_and_preserves_scores(data, out, monkeypatch):
    recipes = short_recipes("sigmoid_output", "linear_output")
    recipes["half"] = recipes["linear_output"].with_training(holdout=0.5)
    passes = capture_passes(monkeypatch)
    shared_scores = train.train_models(data, recipes, out / "together")
    assert len(set(passes)) == 2
    for name in ("linear_output", "half"):
        standalone_scores = train.train_models(data, {name: recipes[name]}, out / name)
        assert collect_sorted_tuples(shared_scores[name]) == collect_sorted_tuples(
            standalone_scores[name]
        )
