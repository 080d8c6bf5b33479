"""Check the output rows and score totals of the built-in training queries on edge-case tables."""

import numpy as np
import pytest
from pytest import approx

from scoreloom.schema import CLASSES
from tests.odd_tables import write_edge_case_tables
from tests.support import run_queries, run_duckdb_sql

# Query name -> (test ids come from the template, number of presets, expected score sum per row).
SHAPES = {
    "forest_submission": (True, 1, 1),
    "pca_forest_submission": (True, 1, 1),
    "svm_counts_submission": (True, 1, 1),
    "svm_tfidf_submission": (True, 1, 1),
    "dropout_ensemble_submission": (True, 1, 20),
    "softmax_network_scores": (False, 1, 1),
    "sigmoid_network_submission": (False, 1, 1),
    "signed_error_network_submission": (False, 1, 1),
    "stabilized_network_submission": (False, 1, 1),
    "linear_output_network_submissions": (False, 2, 1),
    "raw_score_network_files": (False, 2, None),
    "steep_network_submissions": (False, 5, 1),
}
USED_ITEMS_SQL = f"""
SELECT split, id, [*COLUMNS('^feat_')]::VARCHAR AS counts
FROM (
    SELECT 'train' AS split, * EXCLUDE target FROM train_counts WHERE target IN {CLASSES}
    UNION ALL
    SELECT 'test', * FROM test_counts
)
WHERE COLUMNS('^feat_') >= 0
"""


@pytest.fixture(scope="module")
def data_dir(tmp_path_factory):
    folder = tmp_path_factory.mktemp("odd")
    write_edge_case_tables(folder)
    return str(folder)


@pytest.fixture(scope="module")
def results(spark, data_dir):
    return run_queries(spark, SHAPES, data_dir)


@pytest.mark.parametrize("name", SHAPES)
def test_query_returns_expected_rows_and_score_totals(results, data_dir, name):
    uses_template, n_presets, expected_total = SHAPES[name]
    actual_pdf = results[name].result().to_pandas()
    valid_items_pdf = run_duckdb_sql(USED_ITEMS_SQL, data_dir).to_pandas()
    expected_keys = list(zip(valid_items_pdf.split, valid_items_pdf.id))
    if uses_template:
        template_ids = run_duckdb_sql("SELECT id FROM submission_template", data_dir)[
            "id"
        ].to_pylist()
        expected_keys = [key for key in expected_keys if key[0] == "train"] + [
            ("test", item_id) for item_id in template_ids
        ]
    assert sorted(zip(actual_pdf.split, actual_pdf.id)) == sorted(
        expected_keys * n_presets
    )

    joined_pdf = actual_pdf.merge(valid_items_pdf, how="left")
    scored_pdf = joined_pdf[joined_pdf.counts.notna()]
    score_columns = [label.lower() for label in CLASSES]
    assert joined_pdf[joined_pdf.counts.isna()][score_columns].isna().all(axis=None)
    assert np.isfinite(scored_pdf[score_columns]).all(axis=None)
    if expected_total:
        assert scored_pdf[score_columns].sum(axis=1).to_numpy() == approx(
            expected_total
        )
    grouped_by_features = scored_pdf.groupby(
        ["preset", "counts"] if n_presets > 1 else "counts"
    )
    assert grouped_by_features.size().max() > 1
    assert (
        grouped_by_features[score_columns].max()
        - grouped_by_features[score_columns].min()
    ).max(axis=None) < 1e-12
