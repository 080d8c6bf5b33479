"""Test blend exponent tuning and per-step blend statistics."""

import numpy as np
import pytest
from pytest import approx

from scoreloom.cli import main
from scoreloom.jobs import blend
from scoreloom.operators.losses import prepare_evaluation_rows
from scoreloom.sources.submissions import read_submissions
from tests.support import (
    THREE_CLASSES,
    label_table,
    model_scores,
    reference_normalize,
    reference_product_blend,
    collect_scores_by,
    collect_sorted_tuples,
)

CONFIDENT_SCORES = [0.8, 0.1, 0.1]
# The label distribution matches CONFIDENT_SCORES exactly.
TARGETS = dict(enumerate(["Class_1"] * 8 + ["Class_2", "Class_3"]))


def read_blend_submissions(folder):
    return collect_scores_by(
        read_submissions(folder.current() / "submissions", "blend", THREE_CLASSES),
        "blend",
    )


def test_tuning_corrects_overconfidence_from_duplicate_member(spark, out):
    scores = {"sure": CONFIDENT_SCORES, "flat": [1.0] * 3}
    scores_df = model_scores(
        spark, [(name, item_id, scores[name]) for name in scores for item_id in TARGETS]
    )
    evaluation_df = prepare_evaluation_rows(
        scores_df, label_table(spark, TARGETS), THREE_CLASSES
    )
    blends = {
        "once": ["sure"],
        "twice": ["sure"] * 2,
        "tied": ["flat"],
        "unseen": ["sure", "?"],
    }
    assert blend.tune_blends(evaluation_df, blends, out) == {
        "once": 1,
        "twice": 0.5,
        "tied": 0.25,
    }
    assert out.current().report("losses").count() == 3 * 7


def test_writes_sharpened_blends_and_reports(spark, out):
    tied_scores = [1.0, 1.0, 0.0]
    scores_df = model_scores(
        spark,
        [("a", 1, tied_scores), ("b", 1, CONFIDENT_SCORES), ("b", 2, CONFIDENT_SCORES)],
    )
    blends = {"soft": ["a"], "plain": ["a", "b"], "lost": ["?"]}
    blend.submit_sharpened_blends(scores_df, blends, {"soft": 0.25}, out)

    softened = reference_normalize(reference_product_blend(tied_scores) ** 0.25)
    assert read_blend_submissions(out) == {
        "soft": approx(softened),
        "plain": approx(reference_product_blend(tied_scores, CONFIDENT_SCORES)),
    }
    version = out.current()
    summary_df = version.report("description").filter(
        "blend = 'soft' AND stage = 'raw'"
    )
    assert [
        q50 for _, q50 in collect_sorted_tuples(summary_df.select("label", "q50"))
    ] == approx(softened)
    assert collect_sorted_tuples(version.report("incomplete_ids")) == [("plain", 2, 1)]
    assert collect_sorted_tuples(
        version.report("absent_members").select("blend", "model")
    ) == [("lost", "?")]


@pytest.fixture
def run(spark, out, tmp_path):
    header = ",".join(["id", *THREE_CLASSES])
    scores_csv = ",".join(map(str, CONFIDENT_SCORES))
    label_lines = [
        "id,feat_1,target",
        *[f"{item_id},0,{target}" for item_id, target in TARGETS.items()],
    ]
    (tmp_path / "labels.csv").write_text("\n".join(label_lines))
    for split, ids in {"test": [1], "train": TARGETS}.items():
        (tmp_path / split).mkdir()
        for name in ("a.csv", "b.csv"):
            (tmp_path / split / name).write_text(
                "\n".join([header, *[f"{item_id},{scores_csv}" for item_id in ids]])
            )

    def run_command(command, options=""):
        paths = [f"{tmp_path}/test/{name}" for name in ("a.csv", "b.csv")]
        common_args = [
            "--model-per-file",
            "--name",
            "mix",
            "--out",
            out.path,
            "--classes",
            *THREE_CLASSES,
        ]
        main([command, *paths, *options.split(), *common_args], spark)

    return run_command


def test_tune_blend_command_tunes_on_score_files(run, out, tmp_path):
    run("tune-blend", f"--tune-on {tmp_path}/train --labels {tmp_path}/labels.csv")
    assert read_blend_submissions(out / "mix") == {"mix": approx(CONFIDENT_SCORES)}


def test_tune_blend_command_accepts_explicit_exponent_and_epsilon(run, out):
    run("tune-blend", "--exponent 0.5 --epsilon 0.15")
    product = reference_normalize(CONFIDENT_SCORES, 0.15) ** 2
    blended = reference_normalize(product / product.max(), 0.15)
    assert read_blend_submissions(out / "mix") == {
        "mix": approx(reference_normalize(blended**0.5, 0.15))
    }
    with pytest.raises(SystemExit, match="--exponent"):
        run("tune-blend")


def test_blend_steps_command_reports_per_step_statistics(run, out):
    run("blend-steps")
    steps_df = out.current().report("steps").filter("label = 'Class_1'")
    assert collect_sorted_tuples(steps_df.select("stage", "member_no", "q50")) == [
        ("final", 2, approx(64 / 66)),
        ("running", 1, approx(0.4)),
        ("running", 2, approx(0.32)),
    ]
