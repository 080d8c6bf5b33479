"""Tests for the log loss metrics and the tuning routines that minimize them."""

from functools import partial

import numpy as np
import pytest
from pytest import approx
from scoreloom.operators import diagnostics, losses, tuning
from scoreloom.operators.scores import sharpen
from tests.support import (
    THREE_CLASSES,
    reference_normalize,
    score_table,
    collect_sorted_tuples,
)

CODES = [0, 1, 2, 0]
SCORES = [[0.7, 0.2, 0.1], [0.1, 0.8, 0.1], [0.2, 0.2, 0.6], [0.3, 0.5, 0.2]]


def make_labelled_scores(spark, codes, **models):
    rows = [
        (model, item_id, int(code), list(map(float, row)))
        for model, matrix in models.items()
        for item_id, (code, row) in enumerate(zip(codes, matrix))
    ]
    return score_table(spark, rows, "model STRING, id BIGINT, code INT")


def test_all_six_losses_differ_when_row_and_class_counts_differ(spark):
    report = losses.loss_report(make_labelled_scores(spark, CODES, a=SCORES)).first()
    expected = [0.349702, 0.573654, 0.764872, -0.281539, -0.880910, -0.108896]
    assert [report[name] for name in losses.LOSSES] == approx(expected, abs=1e-6)


def test_only_multiclass_loss_rescales_without_normalizer(spark):
    df = make_labelled_scores(spark, [0, 1], a=[[0.8, 0], [0, 0.8]])
    report = losses.loss_report(df, normalizer=None, losses=losses.LOSSES[:4]).first()
    assert list(report[2:]) == approx([0.111572, 0, 0.223144, 0.044629], abs=1e-6)


def test_logloss_uses_custom_normalizer(spark):
    actual = losses.logloss(
        make_labelled_scores(spark, CODES, a=SCORES),
        normalizer=partial(sharpen, exponent=3),
    )
    expected = -np.log(
        reference_normalize(np.array(SCORES) ** 3)[range(4), CODES]
    ).mean()
    assert actual.first().logloss == approx(expected)


def test_rejects_unknown_loss(spark):
    with pytest.raises(ValueError, match="hinge"):
        losses.loss_report(
            make_labelled_scores(spark, CODES, a=SCORES), losses=["hinge"]
        )


def test_confusion_counts_and_calibration_bins(spark):
    df = make_labelled_scores(spark, CODES, a=SCORES)
    confusion_df = diagnostics.confusion_counts(df, THREE_CLASSES).filter(
        "target = 'Class_1'"
    )
    assert collect_sorted_tuples(confusion_df.select("predicted", "share")) == [
        ("Class_1", 0.5),
        ("Class_2", 0.5),
    ]
    bins = diagnostics.calibration_bins(df, n_bins=3).drop("model")
    assert np.array(collect_sorted_tuples(bins)) == approx(
        np.array([[2, 2, 0.55, 0.5], [3, 2, 0.75, 1]])
    )


def test_best_exponent_is_no_worse_than_grid_search(spark):
    rng = np.random.default_rng(1)
    true_p = rng.dirichlet([1, 1, 1], 200)
    codes = np.array([rng.choice(3, p=row) for row in true_p])
    models = {
        "timid": true_p**0.3,
        "bold": true_p**5,
        "flat": np.ones((200, 3)),
        "always_right": 0.2 + 0.1 * np.eye(3)[codes],
        "always_wrong": 1 - np.eye(3)[codes],
    }

    def reference_loss(scores, exponent):
        sharpened = reference_normalize(scores) ** exponent
        return -np.log(sharpened[range(200), codes] / sharpened.sum(axis=1)).mean()

    results = tuning.find_best_exponents(
        make_labelled_scores(spark, codes, **models)
    ).collect()
    assert {row.model for row in results} == set(models)
    for row in results:
        scores = models[row.model]
        assert 0.05 <= row.exponent <= 8
        assert row.loss_before == approx(reference_loss(scores, 1))
        assert row.loss_after == approx(reference_loss(scores, row.exponent))
        best_grid_loss = min(
            reference_loss(scores, exponent) for exponent in np.geomspace(0.05, 8, 2000)
        )
        assert row.loss_after <= best_grid_loss * (1 + 1e-6)


def test_greedy_blend_repeats_members_and_breaks_ties_by_name(spark):
    left = [[0.9, 0.1], [0.7, 0.3]]
    right = [[0.3, 0.7], [0.1, 0.9]]
    members = tuning.build_greedy_blend(
        make_labelled_scores(spark, [0, 1], b=left, a=right, c=left), n_members=3
    )
    assert [row.model for row in members.orderBy("round_no").collect()] == [
        "a",
        "b",
        "a",
    ]


def test_greedy_blend_is_empty_without_common_ids(spark):
    df = make_labelled_scores(spark, CODES, a=SCORES, b=SCORES).filter(
        "(model = 'a') = (id < 2)"
    )
    assert tuning.build_greedy_blend(df).isEmpty()
