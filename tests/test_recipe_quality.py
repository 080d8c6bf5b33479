"""Model quality tests for full-size recipes on training and holdout splits of the sample data."""

import pytest

from scoreloom.jobs.inputs import TrainingData
from scoreloom.jobs.train import compare_on_holdout
from scoreloom.ml.recipes import RECIPES, dropout_network_recipe
from scoreloom.operators.labels import decode_top_class
from scoreloom.operators.losses import prepare_evaluation_rows, logloss
from scoreloom.plans import training
from scoreloom.schema import CLASSES
from scoreloom.sources.folders import Folder
from scoreloom.sources.tables import read_table
from tests.support import sample_dir, score_matrix, collect_sorted_tuples

ALL_RECIPES = RECIPES | {"dropout": dropout_network_recipe()}
# The majority-class baseline has 27% accuracy.
MIN_ACCURACY = dict.fromkeys(ALL_RECIPES, 0.65) | {"svm_counts": 0.5}


@pytest.fixture(scope="module")
def accuracies(spark):
    data = TrainingData.from_tables(spark, sample_dir("sf0.01"))
    scores = compare_on_holdout(data, ALL_RECIPES, Folder.for_run(spark, "quality"))
    predictions = decode_top_class(scores, data.classes)
    hits = predictions.selectExpr("model", "double(predicted = target) AS hit")
    return dict(hits.groupBy("model").avg("hit").collect())


@pytest.mark.parametrize("name", ALL_RECIPES)
def test_holdout_accuracy(accuracies, name):
    assert accuracies[name] >= MIN_ACCURACY[name]


@pytest.mark.parametrize(
    ("name", "accuracy", "loss"),
    [
        ("forest", 0.97, 0.5),
        ("pca_forest", 0.97, 0.5),
        ("svm_tfidf", 0.7, 1.0),
        ("svm_counts", 0.6, 1.3),
    ],
)
def test_classifiers_fit_training_data(spark, name, accuracy, loss):
    folder = sample_dir("sf0.01")
    scores = getattr(training, f"{name}_submission")(spark, folder).filter(
        "split = 'train'"
    )
    eval_df = prepare_evaluation_rows(
        scores, read_table(spark, folder, "train_counts"), CLASSES
    )
    codes = [code for _, code in collect_sorted_tuples(eval_df.select("id", "code"))]
    assert (score_matrix(eval_df).argmax(axis=1) == codes).mean() > accuracy
    assert logloss(eval_df, by=[]).first().logloss < loss


def test_ordinal_network_explains_holdout_target_variance(spark):
    holdout_df = training.ordinal_network_scored_rows(
        spark, sample_dir("sf0.01")
    ).filter("held_out")
    assert (
        holdout_df.selectExpr(
            "avg(pow(score - target_i, 2)) / var_pop(target_i)"
        ).first()[0]
        < 0.7
    )


def test_early_stopping_ends_ten_epochs_after_best_epoch(spark):
    history = sorted(
        training.early_stopping_history(spark, sample_dir("sf0.01")).collect()
    )
    (best_row,) = [row for row in history if row.kept]
    assert best_row == min(history, key=lambda row: row.holdout_error)
    assert best_row.holdout_error < 0.06
    assert [row.epoch for row in history] == list(
        range(1, min(best_row.epoch + 10, 80) + 1)
    )
