"""Tests that count tables too large to cache are scanned once and match cached results."""

from dataclasses import replace

from pytest import approx

from scoreloom import runtime
from scoreloom.jobs import train
from scoreloom.jobs.inputs import checked_items
from scoreloom.ml.recipes import RECIPES
from tests.support import collect_scores_by, collect_sorted_tuples


def short_recipes(*names):
    return {name: RECIPES[name].with_training(max_epochs=2) for name in names}


def simulate_uncacheable_data(data, monkeypatch):
    """Return an uncacheable copy of the data and an accumulator counting training rows read."""
    rows_read = data.train.sparkSession.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    uncacheable = replace(
        data, train=data.train.mapInArrow(count_rows, data.train.schema)
    )
    with monkeypatch.context() as patch:
        patch.setattr(runtime, "CACHED_ITEMS_PER_CORE", 0)
        assert not uncacheable.cacheable
    rows_read.value = 0
    return uncacheable, rows_read


def test_holdout_comparison_scans_counts_once(data, out, monkeypatch):
    (uncacheable, rows_read), recipes = simulate_uncacheable_data(
        data, monkeypatch
    ), short_recipes("softmax")
    actual = collect_scores_by(
        train.compare_on_holdout(uncacheable, recipes, out / "large"), "model", "id"
    )
    assert rows_read.value == data.train.count()
    expected = collect_scores_by(
        train.compare_on_holdout(data, recipes, out / "cached"), "model", "id"
    )
    assert actual == {key: approx(row, abs=1e-12) for key, row in expected.items()}


def test_validation_scans_counts_once_and_matches_cached_results(
    data, out, monkeypatch
):
    def run_validation(dataset, folder):
        with checked_items(dataset, folder) as items:
            rejected_df = (folder / "checks" / "rows").current().report("set_aside")
            return (
                items.fingerprint,
                collect_sorted_tuples(items.rows),
                collect_sorted_tuples(rejected_df),
            )

    uncacheable, rows_read = simulate_uncacheable_data(data, monkeypatch)
    assert run_validation(uncacheable, out / "large") == run_validation(
        data, out / "cached"
    )
    assert rows_read.value == data.train.count()


def test_training_two_networks_without_test_data_scans_counts_once(
    data, out, monkeypatch
):
    uncacheable, rows_read = simulate_uncacheable_data(
        replace(data, test=None, template=None), monkeypatch
    )
    scores_by_model = train.train_models(
        uncacheable, short_recipes("sigmoid_output", "linear_output"), out
    )
    assert [scores.count() for scores in scores_by_model.values()] == [241, 241]
    assert rows_read.value == data.train.count()
