"""Column, key and bounds checks on sample data for queries with no exact reference result."""

from dataclasses import replace

import numpy as np
import pytest
from pytest import approx

from scoreloom.jobs.inputs import checked_items
from scoreloom.plans import training
from scoreloom.plans.catalog import sql_definitions
from scoreloom.schema import CLASSES
from tests.support import run_queries, sample_dir, run_duckdb_sql

SCORE_COLUMNS = [label.lower() for label in CLASSES]
# Expected (key columns, non-key columns) for each query.
COLUMNS = {
    "perceptron_scored_rows": (
        ["id"],
        ["target", "target_i", "held_out", *SCORE_COLUMNS, "predicted_i", "predicted"],
    ),
    "holdout_model_comparison": (["model", "id"], ["target", *SCORE_COLUMNS]),
    "continue_network_training": (["network", "step"], ["error"]),
    "holdout_exact_size": (["id"], ["target", "held_out"]),
    "best_sharpen_exponent": (
        ["model"],
        ["n_rows", "loss_before", "exponent", "loss_after"],
    ),
    "score_quartiles_approx": (
        ["model", "label"],
        "n minimum q25 q50 q75 maximum".split(),
    ),
    "coloss_matrix_approx": (["model_a", "model_b"], ["loss"]),
}
# Minimum accuracy and maximum log loss on the training set.
BOUNDS = {
    "forest_submission": (0.65, 1.2),
    "pca_forest_submission": (0.65, 1.1),
    "svm_counts_submission": (0.42, 1.75),
    "svm_tfidf_submission": (0.65, 1.2),
}


@pytest.fixture(scope="module")
def result(spark):
    futures = run_queries(spark, [*BOUNDS, *COLUMNS], sample_dir("sf0.01"))
    return lambda name: futures[name].result().to_pandas()


def sample(statement, scale="sf0.01"):
    return run_duckdb_sql(statement, sample_dir(scale)).to_pandas()


def is_correct(df):
    return np.array(CLASSES)[df[SCORE_COLUMNS].to_numpy().argmax(axis=1)] == df.target


@pytest.mark.parametrize("name", COLUMNS)
def test_query_has_expected_columns_and_unique_key(result, name):
    (key_cols, value_cols), df = COLUMNS[name], result(name)
    assert list(df.columns) == key_cols + value_cols
    assert len(df) and not df.duplicated(key_cols).any()


@pytest.mark.parametrize("name", BOUNDS)
def test_training_accuracy_and_log_loss(result, name):
    labels = sample("SELECT 'train' AS split, id, target FROM train_counts")
    df, (min_accuracy, max_loss) = result(name).merge(labels), BOUNDS[name]
    true_class_probs = df[SCORE_COLUMNS].to_numpy()[
        np.arange(len(df)), df.target.map(CLASSES.index)
    ]
    assert is_correct(df).mean() >= min_accuracy
    assert -np.log(true_class_probs).mean() < max_loss


def test_perceptron_predicts_argmax_class(result):
    df = result("perceptron_scored_rows")
    assert (df.predicted_i == df[SCORE_COLUMNS].to_numpy().argmax(axis=1)).all()
    assert df.held_out.mean() == approx(0.25, abs=0.04)
    assert (df.predicted == df.target)[df.held_out].mean() >= 0.55


def test_compared_models_score_same_holdout_rows(result):
    df = result("holdout_model_comparison")
    assert set(df.model) == {"forest", "svm", "softmax", "blend"}
    assert set(df.groupby("id").size()) == {4}
    assert df[SCORE_COLUMNS].sum(axis=1).to_numpy() == approx(1)
    assert is_correct(df).groupby(df.model).mean().min() >= 0.55


def test_continued_training_reports_error_per_network_and_step(result):
    errors = (
        result("continue_network_training").pivot(index="network", columns="step").error
    )
    assert set(errors.index) == set(sample("FROM network_layers").network)
    assert list(errors.columns) == list(range(11))
    assert (errors[10] <= errors[0]).all()


def test_exact_holdout_samples_quarter_of_rows_uniformly(result):
    df = result("holdout_exact_size").sort_values("id")
    assert df.id.tolist() == sorted(sample("SELECT id FROM train_counts").id)
    assert df.held_out.sum() == len(df) // 4
    for decile in np.array_split(df.held_out.to_numpy(), 10):
        assert decile.mean() == approx(0.25, abs=2.2 / np.sqrt(len(decile)))


def test_best_exponent_never_increases_loss(result):
    df = result("best_sharpen_exponent")
    ranking = sample(sql_definitions()["logloss_ranking"])
    assert len(df.merge(ranking, on=["model", "n_rows"])) == len(ranking)
    assert df.exponent.between(0.05, 8).all()
    assert (df.loss_after <= df.loss_before * (1 + 1e-5)).all()


def test_approximate_quartiles_are_within_rank_error_tolerance(result):
    scores = dict(list(sample("FROM test_scores").groupby("model")))
    for row in result("score_quartiles_approx").itertuples():
        values = scores[row.model][row.label.lower()].to_numpy()
        values = values[np.isfinite(values)]
        assert (row.n, row.minimum, row.maximum) == (
            len(values),
            values.min(),
            values.max(),
        )
        for quantile, estimate in ((0.25, row.q25), (0.5, row.q50), (0.75, row.q75)):
            assert (values < estimate).sum() <= (quantile + 0.001) * row.n + 1
            assert (values <= estimate).sum() >= (quantile - 0.001) * row.n - 1


def test_approximate_coloss_matrix_is_close_to_exact(result):
    exact = sample(sql_definitions()["coloss_matrix"])
    joined = result("coloss_matrix_approx").merge(
        exact, "outer", on=["model_a", "model_b"]
    )
    assert len(joined) == len(exact)
    assert joined.loss_x.tolist() == approx(
        joined.loss_y.tolist(), rel=0.05, abs=0.02, nan_ok=True
    )


def test_rejects_class_order_that_differs_from_template(data, out):
    reordered = replace(data, classes=data.classes[::-1])
    with pytest.raises(ValueError, match="template"), checked_items(reordered, out):
        pass
