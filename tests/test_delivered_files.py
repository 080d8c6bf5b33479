"""Test scoring incoming count files with saved models. All data, including malformed rows, is synthetic."""

from dataclasses import replace
from pathlib import Path

import numpy as np
import pytest
from pytest import approx

from scoreloom.cli import main
from scoreloom.jobs import train
from scoreloom.jobs.inputs import TrainingData
from scoreloom.ml.forest import ForestLearner
from scoreloom.ml.recipes import RECIPES
from scoreloom.plans import training
from scoreloom.plans.catalog import sql_definitions
from scoreloom.schema import CLASSES, numbered_columns
from tests.support import (
    THREE_CLASSES,
    read_csv_folder,
    sample_dir,
    collect_scores_by,
    run_duckdb_sql,
    collect_sorted_tuples,
)

HEADER = ",".join(["id", *numbered_columns("feat", 6)])
FOREST = replace(RECIPES["pca_forest"], learner=ForestLearner(n_trees=8))


@pytest.fixture
def inbox(data, tmp_path):
    """Create a folder of CSV files that reuse the feature counts of training items 1 and 2."""
    counts_1, counts_2 = (",".join(map(str, row[1:7])) for row in data.train.take(2))
    files = {
        "new.csv": f"{HEADER}\n7,{counts_1}\n7,{counts_2}\n8,1,2\n",
        "known.csv": f"{HEADER},target\n5,{counts_1},Class_1\n6,{counts_2},unheard of\n",
        "headless.csv": f"9,{counts_1}\n",
    }
    (tmp_path / "in").mkdir()
    for name, text in files.items():
        (tmp_path / "in" / name).write_text(text)
    return str(tmp_path / "in")


def test_saved_models_score_folder_without_training_data(spark, data, inbox, out):
    recipes = {"forest": FOREST, "svm": RECIPES["svm_tfidf"]}
    scores_by_model = train.train_models(
        TrainingData(data.train, THREE_CLASSES), recipes, out
    )
    model_dirs = [(out / name).path for name in recipes]
    main(
        ["score-files", inbox, "--trained", *model_dirs, "--out", (out / "new").path],
        spark,
    )

    version = (out / "new").current()
    for name, scores_df in scores_by_model.items():
        train_scores = collect_scores_by(scores_df, "id")
        header, rows = read_csv_folder(version / "submissions" / f"name={name}")
        assert header == ["id", *THREE_CLASSES]
        assert sorted(np.array(rows, float).tolist()) == sorted(
            [7, *train_scores[item_id]] for item_id in (1, 2)
        )
        metrics = version.report("delivered_logloss").where(f"model = '{name}'").first()
        assert (metrics.n_rows, metrics.logloss) == (
            1,
            approx(-np.log(train_scores[1][0])),
        )
    row_counts_df = version.report("training_logloss").select("model", "n_rows")
    assert collect_sorted_tuples(row_counts_df) == [("forest", 241), ("svm", 241)]
    rejected = {
        (Path(row.path).name, row.reason)
        for row in version.report("quarantine").collect()
    }
    assert rejected == {("new.csv", "wrong_width"), ("headless.csv", "bad_header")}


def test_scores_sample_files_with_expected_accuracy(spark):
    data_dir = sample_dir("sf0.01")
    key_cols = ["path", "line_no", "id"]
    predictions = training.score_delivered_files(spark, data_dir).toArrow().to_pandas()
    expected_rows = run_duckdb_sql(
        sql_definitions()["load_count_files"], data_dir
    ).to_pandas()
    scores = predictions[numbered_columns("class", 9)].to_numpy()
    assert scores.min() >= 0 and scores.sum(axis=1) == approx(1)

    predictions["hit"] = np.array(CLASSES)[scores.argmax(axis=1)] == predictions.target
    assert set(predictions.model) == {"forest", "pca_forest", "svm"}
    for model, rows in predictions.groupby("model"):
        train_rows = rows[rows.line_no == 0]
        file_rows = rows[rows.line_no > 0]
        assert sorted(file_rows[key_cols].values.tolist()) == sorted(
            expected_rows[key_cols].values.tolist()
        )
        assert file_rows[file_rows.target.isin(CLASSES)].hit.mean() > 0.65
        assert train_rows.hit.mean() > (0.75 if model == "svm" else 0.97)
