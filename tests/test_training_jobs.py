"""Tests for training job outputs and restart behaviour."""

from dataclasses import replace

import numpy as np
import pytest
from pytest import approx

from scoreloom import runtime
from scoreloom.jobs import train
from scoreloom.ml.forest import ForestLearner
from scoreloom.ml.predictor import Predictor
from scoreloom.ml.recipes import ORDINAL, RECIPES
from tests.support import (
    THREE_CLASSES,
    read_csv_folder,
    reference_product_blend,
    score_matrix,
    collect_scores_by,
    collect_sorted_tuples,
)

FOREST = replace(RECIPES["forest"], learner=ForestLearner(n_trees=5, max_depth=3))
NETWORK = RECIPES["stabilized"].with_training(max_epochs=3)


def versions(folder):
    return len(list(folder.versions()))


def read_submitted_scores(version):
    header, rows = read_csv_folder(version / "submission")
    assert header == ["id", *THREE_CLASSES]
    return {
        int(item_id): [float(cell) if cell else None for cell in row]
        for item_id, *row in rows
    }


def test_training_publishes_submission_and_reports(data, out):
    scores_df = train.train_models(data, {"forest": FOREST}, out)["forest"]
    scores_by_key = collect_scores_by(scores_df, "split", "id")
    version = (out / "forest").current()
    assert len(scores_by_key) == 241 + 30
    assert all(
        scores_by_key["test", item_id] == scores_by_key["train", item_id]
        for item_id in range(1, 31)
    )

    test_scores = {item_id: scores_by_key["test", item_id] for item_id in range(1, 30)}
    assert read_submitted_scores(version) == test_scores | dict.fromkeys(
        (31, 77), [None] * 3
    )
    assert collect_sorted_tuples(version.report("unscored_ids")) == [(31,), (77,)]
    assert collect_sorted_tuples(
        version.report("training_preview").select("id")
    ) == list(zip(range(1, 31)))
    true_class_probs = [
        row[f"class_{row.code + 1}"]
        for row in scores_df.filter("split = 'train'").collect()
    ]
    assert version.report("training_logloss").first().logloss == approx(
        -np.log(true_class_probs).mean()
    )
    rejected_df = (out / "checks" / "rows").current().report("set_aside")
    assert sorted(row.id for row in rejected_df.collect()) == [31, 901, 902, 903, 904]


def test_published_model_scores_are_independent_of_column_order(data, out):
    expected_df = train.train_models(data, {"net": NETWORK}, out)["net"].filter(
        "split = 'test'"
    )
    reordered_df = data.test.select(*reversed(data.test.columns))
    train.score_items(out / "net", reordered_df, out / "later")
    assert read_submitted_scores((out / "later").current()) == collect_scores_by(
        expected_df, "id"
    )


def test_cached_and_uncached_training_produce_same_scores(data, out, monkeypatch):
    cached_scores_df = train.train_models(data, {"cached": NETWORK}, out)["cached"]
    monkeypatch.setattr(runtime, "CACHED_ITEMS_PER_CORE", 0)
    uncacheable_data = replace(data, train=(out / "train").write_table(data.train))
    uncached_scores_df = train.train_models(
        uncacheable_data, {"uncached": NETWORK}, out
    )["uncached"]
    assert not uncacheable_data.cacheable
    expected = score_matrix(cached_scores_df.filter("split = 'test'"))
    assert score_matrix(uncached_scores_df.filter("split = 'test'")) == approx(
        expected, abs=1e-5
    )


def test_restart_retrains_only_when_recipe_or_data_changes(data, out):
    train.train_models(data, {"same": NETWORK, "tuned": NETWORK}, out)
    repartitioned_data = replace(data, train=data.train.repartition(3))
    train.train_models(
        repartitioned_data,
        {"same": NETWORK, "tuned": NETWORK.with_training(seed=9)},
        out,
    )
    assert (versions(out / "same"), versions(out / "tuned")) == (1, 2)
    train.train_models(
        replace(data, train=data.train.filter("id != 5")), {"same": NETWORK}, out
    )
    assert versions(out / "same") == 2


@pytest.mark.parametrize(
    ("changes", "complaint"),
    [
        ({"strict": True}, "not exactly the classes"),
        ({"classes": [*THREE_CLASSES, "Class_1"]}, "single"),
    ],
)
def test_training_raises_on_invalid_labels(data, out, changes, complaint):
    with pytest.raises(ValueError, match=complaint):
        train.train_models(replace(data, **changes), {"net": NETWORK}, out)
    assert not (out / "net").exists()


def test_scored_rows_include_input_columns_and_predictions(data, out):
    scored_df = train.score_training_rows(
        data, ORDINAL.with_training(max_epochs=3), out
    )
    header, csv_rows = read_csv_folder(out.current() / "scored_rows")
    assert header == [*data.train.columns, "target_i", "predicted_i", "predicted"]
    first_row = scored_df.filter("id = 1").first()
    expected = [*data.train.first(), 0, first_row.predicted_i, first_row.predicted]
    assert csv_rows[0] == list(map(str, expected))
    rescored_df = Predictor.load(out.current() / "model").score(data.train)
    assert rescored_df.filter("id = 1").first().score == first_row.score


def test_holdout_labels_do_not_leak_into_comparison_scores(data, out):
    recipes = {"forest": FOREST, "net": NETWORK}
    scores = collect_scores_by(
        train.compare_on_holdout(data, recipes, out), "model", "id"
    )
    holdout_ids = sorted({item_id for _, item_id in scores})
    for item_id in holdout_ids:
        member_scores = scores["forest", item_id], scores["net", item_id]
        assert scores["blend", item_id] == approx(
            reference_product_blend(*member_scores)
        )
    assert out.current().report("losses").count() == 3

    target_expr = f"if(id IN {tuple(holdout_ids)}, 'Class_2', target) AS target"
    relabelled_data = replace(
        data, train=data.train.selectExpr("* EXCEPT (target)", target_expr)
    )
    relabelled_scores = collect_scores_by(
        train.compare_on_holdout(relabelled_data, recipes, out), "model", "id"
    )
    assert np.array([relabelled_scores[key] for key in scores]) == approx(
        np.array(list(scores.values()))
    )
