"""Test fitted feature transforms against NumPy reference implementations."""

import numpy as np
import pyarrow.parquet as pq
import pytest
from pytest import approx

from scoreloom.jobs.prepare import fit_features
from scoreloom.ml.features import FeatureChain, PrincipalComponents, TfIdf, ZScore
from scoreloom.ml.recipes import PROJECTED, STABILIZED
from scoreloom.operators.datasets import pack_features, usable
from scoreloom.plans import features
from tests.support import (
    count_table,
    feature_matrix,
    item_table,
    sample_dir,
    reference_tfidf,
    collect_sorted_tuples,
)

COUNTS = np.array([[3, 0, 1], [2, 0, 0], [3, 0, 0], [4, 0, 0], [3, 2, 0], [3, 0, 2]])


def read_valid_counts(table_name):
    table = pq.read_table(f"{sample_dir('sf0.001')}/{table_name}.parquet").sort_by("id")
    counts = table.to_pandas().filter(like="feat_").to_numpy(float)
    return counts[(counts >= 0).all(axis=1)]


def test_idf_is_nonzero_for_feature_present_in_all_items(spark):
    model = TfIdf.fit(item_table(spark, COUNTS), 3)
    assert model.idf == approx([1, 2.252763, 1.847298])
    weights = feature_matrix(
        model.transform(item_table(spark, [[3, 0, 1], [6, 0, 2], [0, 0, 0]]))
    )
    assert weights == approx(
        np.array([[0.851513, 0, 0.524333]] * 2 + [[0, 0, 0]]), abs=1e-6
    )


@pytest.mark.parametrize(
    ("rows", "expected"),
    [
        ([[0.1, 1], [0.1, 2], [0.1, 3]], [[0, -1], [0, 0], [0, 1]]),
        ([[1e12, 0], [1e12 + 1, 0], [1e12 + 2, 0]], [[-1, 0], [0, 0], [1, 0]]),
        ([[5, 7]], [[0, 0]]),
    ],
)
def test_zscore_uses_sample_stddev_and_zeroes_constant_features(spark, rows, expected):
    items_df = item_table(spark, rows)
    assert feature_matrix(ZScore.fit(items_df, 2).transform(items_df)) == approx(
        np.array(expected)
    )


def test_principal_components_match_eigendecomposition(spark):
    train = read_valid_counts("train_counts")
    test = read_valid_counts("test_counts")
    weights = reference_tfidf(train, train)
    variances, eigenvectors = np.linalg.eigh(np.cov(weights.T))
    components = eigenvectors.T[:-11:-1]
    components *= np.sign(components[range(10), np.abs(components).argmax(axis=1)])[
        :, None
    ]

    actual = np.array(
        collect_sorted_tuples(features.pca_components(spark, sample_dir("sf0.001")))
    )
    assert actual[:, 2].reshape(10, -1) == approx(components, abs=1e-8)
    assert actual[::93, 3] == approx(variances[:-11:-1])
    assert actual[::93, 4] == approx(variances[:-11:-1] / variances.sum())

    projected = [
        row[2:]
        for row in collect_sorted_tuples(
            features.pca_projection(spark, sample_dir("sf0.001"))
        )
    ]
    centred = np.vstack([reference_tfidf(test, train), weights]) - weights.mean(axis=0)
    assert np.array(projected) == approx(centred @ components.T, abs=1e-8)


def test_pca_total_variance_is_zero_for_constant_features(spark):
    assert (
        PrincipalComponents.fit(item_table(spark, [[0.3, 0.7]] * 5), 2).total_variance
        == 0
    )


@pytest.mark.parametrize("kinds", [STABILIZED, PROJECTED])
def test_reloaded_chain_matches_fitted_chain(data, out, kinds):
    fitted = fit_features(kinds, data.train, out, data.test)
    loaded = FeatureChain.load(out.current())
    items_df = usable(pack_features(data.test))
    assert collect_sorted_tuples(loaded.transform(items_df)) == collect_sorted_tuples(
        fitted.transform(items_df)
    )
    rejected = collect_sorted_tuples(
        out.current().report("set_aside").select("split", "id")
    )
    assert rejected == [("test", 31), ("train", 901), ("train", 902)]


def test_downstream_filter_does_not_expose_transform_to_invalid_counts(spark, out):
    counts_df = out.write_table(
        count_table(spark, [(1, [1, 0]), (2, [None, 1]), (3, [-1, 1])])
    )
    weighted_df = TfIdf([1.0, 1.0]).transform(usable(pack_features(counts_df)))
    assert collect_sorted_tuples(weighted_df.where("features[0] != 0")) == [
        (1, [1.0, 0.0])
    ]


def test_statistics_merge_across_partition_groups(spark, monkeypatch):
    monkeypatch.setattr("scoreloom.ml.features.SUMMARY_GROUPS", 3)
    counts = np.random.default_rng(0).poisson([0.3, 2, 1e9], (50, 3))
    items_df = item_table(spark, counts).repartition(7, "id")
    scaler = ZScore.fit(items_df, 3)
    assert scaler.means == approx(counts.mean(axis=0), rel=1e-12)
    assert scaler.deviations == approx(counts.std(axis=0, ddof=1), rel=1e-9)
    assert TfIdf.fit(items_df, 3) == TfIdf.from_frequencies(
        50, (counts > 0).sum(axis=0)
    )
