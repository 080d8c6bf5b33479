"""Test whitening against exact rational arithmetic and an SVD reference."""

from fractions import Fraction

import numpy as np
import pyarrow.parquet as pq
import pytest
from pytest import approx

from scoreloom.llm import queries
from scoreloom.llm.whitening import (
    Centroid,
    QuantizationGrid,
    WhiteningModel,
    covariance,
    identity_error,
)
from scoreloom.runtime import create_local_df
from tests.llm.support import (
    assert_clashing_columns_kept,
    run_corpus_sql,
    tiny_batches,
    with_clashing_columns,
)
from tests.support import INF, NAN, assert_same_rows, sample_dir


def make_embeddings(spark, rows):
    return create_local_df(spark, rows, "vec_id BIGINT, embedding ARRAY<FLOAT>")


@pytest.mark.parametrize(("spread", "mean"), [(3, 10**17), (10**6, 0), (2**60, 0)])
def test_covariance_is_bit_exact(spark, spread, mean):
    points = (
        np.random.default_rng(0).integers(-spread, spread, (41, 3)) + mean
    ).tolist()
    points_df = create_local_df(spark, zip(points), "point ARRAY<BIGINT>").repartition(
        3
    )
    with tiny_batches(spark):
        actual = covariance(points_df, Centroid.of(points_df, 0))
    centred = np.array(points, object) - [
        Fraction(sum(column), 41) for column in zip(*points)
    ]
    assert np.array_equal(actual, (centred.T @ centred / 41).astype(float))


def test_whitened_sample_embeddings_match_sql_and_svd(spark):
    data_dir = sample_dir("sf0.01")
    actual = (
        queries.whitened_embeddings(spark, data_dir)
        .orderBy("vec_id", "component")
        .toArrow()
    )
    expected_deviations = run_corpus_sql(queries.EMBEDDING_DEVIATIONS_SQL, data_dir)
    assert_same_rows(
        actual.select(expected_deviations.column_names), expected_deviations
    )

    vectors = pq.read_table(f"{data_dir}/embeddings.parquet").sort_by("vec_id")[
        "embedding"
    ]
    points = np.floor(1024 * np.array(vectors.to_pylist()))
    u, sigma, _ = np.linalg.svd(points - points.mean(axis=0), full_matrices=False)
    whitened = np.reshape(actual["whitened"], (-1, 8))
    expected = u[:, :8] * len(points) ** 0.5
    assert whitened == approx(expected * np.sign(expected[0] * whitened[0]), abs=1e-9)
    assert actual["explained"].to_pylist()[:8] == approx(
        sigma[:8] ** 2 / (sigma @ sigma)
    )
    assert 0 < max(actual["identity_error"].to_pylist()) < 1e-12


def test_reloaded_model_handles_edge_case_rows(spark, out):
    invalid_rows = [
        (1, None),
        (2, [None, 1]),
        (3, [NAN, 1]),
        (4, [1, -INF]),
        (5, [1e30, 1, 1, 1]),
    ]
    valid_rows = [(6, [1, 2]), (6, [1, 2]), (None, [3]), (7, []), (8, [2**22, -5])]
    df = with_clashing_columns(
        make_embeddings(spark, invalid_rows + valid_rows)
    ).selectExpr("*", "1 whitened")
    WhiteningModel.fit(df, grid=QuantizationGrid(offset=7)).save(out)
    whitened_df = WhiteningModel.load(out).transform(df)
    assert_clashing_columns_kept(actual := whitened_df.collect())
    assert [row.vec_id for row in actual] == [vec_id for vec_id, _ in valid_rows]

    points = 1024 * np.array([[*vector, 0, 0][:2] for _, vector in valid_rows], object)
    deviations = ((5 * points - points.sum(axis=0)) ** 2).sum(axis=1)
    assert [row.deviation for row in actual] == deviations.tolist() and max(
        deviations
    ) > 2**63
    assert identity_error(whitened_df) < 1e-6


@pytest.mark.parametrize(
    ("vectors", "explained", "error"),
    [
        ([], [], 0),
        ([[]], [], 0),
        ([[1, 2]], [0, 0], 1),
        ([[1, 2], [2, 4], [4, 8]], [1, 0], 1),
        ([[1, 0], [-1, 0], [0, 1], [0, -1]], [0.5, 0.5], 0),
    ],
)
def test_handles_rank_deficiency_and_repeated_eigenvalues(
    spark, vectors, explained, error
):
    df = make_embeddings(spark, enumerate(vectors))
    model = WhiteningModel.fit(df, n_components=8)
    whitened_df = model.transform(df)
    assert (model.explained, identity_error(whitened_df)) == (
        approx(explained),
        approx(error),
    )
    assert [len(row.whitened) for row in whitened_df.collect()] == [
        len(explained)
    ] * len(vectors)
