"""Tests for score normalization, sharpening, binarization and latest-row selection."""

import pytest
from pytest import approx

from scoreloom.operators import scores
from scoreloom.schema import class_names, score_columns
from tests.support import (
    INF,
    NAN,
    score_history,
    score_table,
    collect_scores_by,
    collect_sorted_tuples,
)


def applied(spark, operator, row, **options):
    return collect_scores_by(operator(score_table(spark, [(1, row)]), **options), "id")[
        1
    ]


@pytest.mark.parametrize(
    ("operator", "row", "expected"),
    [
        (scores.normalize, [0.2, 0.2, 0.1], [0.4, 0.4, 0.2]),
        (scores.normalize, [2.0, 1.0, 1.0], [1 / 3] * 3),
        (scores.normalize, [0.6, -0.1, 0.3], [2 / 3, 0, 1 / 3]),
        (scores.normalize, [0.0, 0.0, 0.0], [1 / 3] * 3),
        (scores.normalize, [1.7e308, 1.7e308, -1.7e308], [0.5, 0.5, 0]),
        (scores.normalize_by_raw_sum, [2.0, 1.0, 1.0], [0.25] * 3),
        (scores.normalize_by_raw_sum, [0.5, -1.0, 0.0], [-1, 0, 0]),
        (scores.normalize_by_raw_sum, [0.5, -0.5, 0.0], [None] * 3),
        (scores.sharpen, [0.7, 0.2, 0.1], [0.907407, 0.074074, 0.018519]),
        (scores.threshold_one_hot, [0.3, 0.1, 0.1], [1, 0, 0]),
        (scores.threshold_one_hot, [0.5, 0.5, 0.0], [0, 0, 0]),
        (scores.one_best, [0.4, 0.4, 0.2], [1, 1, 0]),
        (scores.one_best, [2.0, 3.0, -1.0], [0, 1, 0]),
    ],
)
def test_known_values(spark, operator, row, expected):
    assert applied(spark, operator, row) == approx(expected, abs=1e-6)


@pytest.mark.parametrize(
    "operator",
    [
        scores.normalize,
        scores.normalize_by_raw_sum,
        scores.sharpen,
        scores.threshold_one_hot,
        scores.one_best,
    ],
)
def test_invalid_score_nulls_all_scores_in_row(spark, operator):
    rows = [
        (item, [0.0, invalid, 0.5])
        for item, invalid in enumerate([None, NAN, INF, -INF])
    ]
    assert (
        list(collect_scores_by(operator(score_table(spark, rows)), "id").values())
        == [[None] * 3] * 4
    )


def test_exponent_and_epsilon_are_configurable(spark):
    assert applied(spark, scores.sharpen, [0.8, 0.2], exponent=0.5) == approx(
        [2 / 3, 1 / 3]
    )
    assert applied(spark, scores.sharpen, [1.0, 0.0], epsilon=0.1) == approx(
        [81 / 91, 10 / 91]
    )
    with pytest.raises(ValueError, match="epsilon"):
        applied(spark, scores.normalize, [1.0, 0.0], epsilon=0)


def test_clip_and_log_preserves_null_and_nan(spark):
    row = scores.clip_and_log(score_table(spark, [(1, [0.0, INF, None, NAN])])).first()
    assert list(row[1:5]) == approx([0, 1, None, NAN], nan_ok=True)
    assert list(row[5:]) == approx([-34.538776, 500, None, NAN], nan_ok=True)


def test_invalid_latest_row_does_not_fall_back_to_older_row(spark):
    rows = [
        ("a", 1, 0, [0.1]),
        ("a", 1, 1, [NAN]),
        ("a", 2, 0, [NAN]),
        *[("a", 2, 1, [0.3])] * 2,
    ]
    assert collect_sorted_tuples(
        scores.get_latest_valid_scores(score_history(spark, rows))
    ) == [("a", 2, 0.3)]


def test_preview_returns_lowest_ids_across_partitions(spark):
    rows = [("a", item, time, [float(time)]) for item in range(50) for time in range(3)]
    history = score_history(spark, [*rows, ("b", 9, 0, [None])]).repartition(7)
    expected = [("a", 0, 1, 2.0), ("a", 1, 2, 2.0), ("b", 9, 1, None)]
    assert (
        collect_sorted_tuples(scores.preview_latest_scores(history, n_rows=2))
        == expected
    )


def test_class_columns_must_be_consecutively_numbered(spark):
    with pytest.raises(ValueError, match="class_1"):
        score_columns(score_table(spark, [(1, [0.1, 0.2, 0.3])]).drop("class_2"))


def test_class_names_can_be_zero_padded():
    assert class_names(2) == ["Class_1", "Class_2"]
    assert class_names(10, pad=2)[8:] == ["Class_09", "Class_10"]
