"""Test the CLI commands end to end, from CSV input to CSV output."""

from pathlib import Path

import numpy as np
import pytest
from pytest import approx

from scoreloom.cli import main
from scoreloom.ml.network import Layer, Network
from scoreloom.ml.saved_networks import save_networks
from scoreloom.operators.losses import LOSSES
from scoreloom.sources.folders import Folder
from scoreloom.sources.submissions import read_submission, write_csv, write_submission
from scoreloom.streaming import monitors, scoring, upserts
from tests.support import (
    THREE_CLASSES,
    read_csv_folder,
    reference_product_blend,
    sample_dir,
    score_history,
    score_table,
    collect_scores_by,
    collect_sorted_tuples,
)

CLASSES_ARG = f"--classes {' '.join(THREE_CLASSES)}"


@pytest.fixture(scope="module")
def files(spark, data, tmp_path_factory):
    folder = Folder(spark, str(tmp_path_factory.mktemp("csv")))
    write_csv(data.train, folder / "train")
    write_csv(data.test, folder / "test")
    write_submission(data.template, folder / "template", THREE_CLASSES)
    for model, scores in {"a": [0.5, 0.25, 0.25], "b": [0.2, 0.2, 0.6]}.items():
        write_submission(
            score_table(spark, [(10, scores), (1, scores)]),
            folder / "scores" / model,
            THREE_CLASSES,
        )
    (folder / "history").write_table(
        score_history(spark, [("a", 1, 0, [0.5, 0.25, 0.25])])
    )
    (folder / "items").write_table(data.test)
    (folder / "lists").write_table(
        spark.sql("SELECT 'mix' blend, 1 member_no, 'a' model")
    )
    save_networks({"net": Network.random(6, [Layer(3)], seed=0)}, folder)
    return folder.path


@pytest.fixture
def run(spark, out):
    def run_command(command_line, output_dir=out):
        return main([*command_line.split(), "--out", output_dir.path], spark)

    return run_command


@pytest.fixture
def inputs(files):
    return f"--train {files}/train --test {files}/test --template {files}/template"


def submission(folder):
    return collect_scores_by(
        read_submission(folder.current() / "submission", THREE_CLASSES), "id"
    )


def test_train_then_score(run, inputs, files, out):
    assert run(f"train signed_error {inputs}") == 0
    run(f"score {out.path}/signed_error --test {files}/test", out / "later")
    assert submission(out / "later") == submission(out / "signed_error")


def test_retrain_compares_blends_and_resumes(run, inputs, out):
    ensemble_args = f"{inputs} --members 2 --hidden 8 --epochs 2"
    run(f"ensemble {ensemble_args}", out / "models" / "dropout_ensemble")
    run(
        f"retrain {ensemble_args} --recipes steep_11_10 --blend steep_11_10 dropout_ensemble"
    )

    assert (out / "models" / "dropout_ensemble" / "members" / "seed_1").names() == [
        "v00000001"
    ]
    single_scores, summed_scores = (
        submission(out / "models" / name)
        for name in ("steep_11_10", "dropout_ensemble")
    )
    final_scores = submission(out / "final")
    assert final_scores[1] == approx(
        reference_product_blend(single_scores[1], np.array(summed_scores[1]) / 2)
    )
    assert final_scores[77] == [None] * 3 and 30 not in final_scores
    header, _ = read_csv_folder((out / "comparison").current() / "matrix")
    assert header == ["model", "steep_11_10", "dropout_ensemble"]


def test_blend_then_export_writes_single_sorted_file(run, files, out):
    run(f"blend {files}/scores {CLASSES_ARG} --models a b --name mix")
    run(f"export {(out / 'mix').current().path}/submissions/name=mix", out / "single")
    (csv_path,) = Path(out.path, "single").glob("*.csv")
    expected = np.array([[item_id, 1 / 3, 1 / 6, 1 / 2] for item_id in (1, 10)])
    assert np.loadtxt(csv_path, delimiter=",", skiprows=1) == approx(expected)


def test_blend_applies_exponent_and_reports_quartiles(run, files, out):
    run(f"blend {files}/scores {CLASSES_ARG} --name mix --exponent 2 --describe")
    version = (out / "mix").current()
    _, rows = read_csv_folder(version / "submissions" / "name=mix")
    assert list(map(float, rows[0])) == approx([1, 4 / 14, 1 / 14, 9 / 14])
    medians_df = (
        version.report("description")
        .filter("stage = 'raw'")
        .orderBy("label")
        .select("q50")
    )
    assert [row.q50 for row in medians_df.collect()] == approx([4 / 14, 1 / 14, 9 / 14])


def test_submit_clips_to_epsilon_and_reports_quartiles(run, files, out):
    run(f"submit {files}/scores {CLASSES_ARG} --name wide --epsilon 0.3 --describe")
    version = (out / "wide").current()
    _, rows = read_csv_folder(version / "submissions" / "name=a")
    assert list(map(float, rows[0])) == approx([1, 5 / 11, 3 / 11, 3 / 11])
    summary = (
        version.report("description")
        .filter("model = 'b' AND label = 'Class_3'")
        .first()
    )
    assert (summary.q25, summary.q75) == approx((0.6, 0.6))


def test_rank_with_all_six_losses(run, files, out):
    run(f"rank {files}/scores {CLASSES_ARG} --train {files}/train --all-losses")
    top_ranked = out.current().report("ranking").filter("place = 1").first()
    assert set(LOSSES) < set(top_ranked.asDict())
    assert top_ranked.multiclass_loss == approx(np.log(2))
    assert top_ranked.binary_loss == approx(-np.log(0.5 * 0.75**2) / 3)


def test_blend_files_blends_entire_folder(run, files, out):
    run(f"blend-files {files}/scores {CLASSES_ARG}")
    assert submission(out) == dict.fromkeys((1, 10), approx([1 / 3, 1 / 6, 1 / 2]))


def test_bucketed_scores_are_blended(run, files, out):
    run(f"bucket {files}/scores {CLASSES_ARG} --buckets 2", out / "stored")
    run(f"blend {out.path}/stored {CLASSES_ARG} --name mix --no-describe")
    totals = (out / "mix").current().report("class_totals").orderBy("label").collect()
    assert [row.total for row in totals] == approx([2 / 3, 1 / 3, 1])


def test_submit_applies_exponent(run, files, out):
    run(f"submit {files}/scores {CLASSES_ARG} --name sharp --exponent 2")
    _, rows = read_csv_folder((out / "sharp").current() / "submissions" / "name=a")
    assert list(map(float, rows[0])) == approx([1, 4 / 6, 1 / 6, 1 / 6])


def test_compare_and_rank(run, files, out):
    run(f"compare {files}/scores {CLASSES_ARG} --symmetric", out / "matrix")
    assert read_csv_folder((out / "matrix").current() / "matrix")[0] == [
        "model",
        "a",
        "b",
    ]
    run(f"rank {files}/scores {CLASSES_ARG} --train {files}/train")
    assert (
        dict(out.current().report("ranking").select("model", "place").collect())["a"]
        == 1
    )


def test_failed_label_check_returns_nonzero_exit_code(run, files):
    assert run(f"check-labels --train {files}/train --template {files}/template") == 1


@pytest.mark.parametrize("options", ["exact --share 0.2", "ordered --leading 196"])
def test_split(run, files, out, options):
    run(f"split --train {files}/train --method {options}")
    assert (out.current() / "rows" / "held_out=true").read_table().count() == 49


def test_align(run, files, out):
    run(f"align {files}/scores {CLASSES_ARG} --template {files}/template")
    assert collect_sorted_tuples(out.current().report("coverage")) == [
        ("a", 29, 0),
        ("b", 29, 0),
    ]


def test_upsert_is_idempotent(run, out):
    for _ in range(2):
        run(f"upsert {sample_dir('sf0.001')}/test_scores.parquet")
    assert out.names() == ["v00000001"]


@pytest.mark.parametrize(
    ("line", "result"),
    [
        ("watch-totals {}/history", monitors.latest_figures),
        (
            "watch-logloss {0}/history --train {0}/train " + CLASSES_ARG,
            monitors.latest_figures,
        ),
        ("watch-idf {}/items", monitors.latest_figures),
        (
            "watch-items {0}/items {0}/layers --train {0}/train " + CLASSES_ARG,
            scoring.appended_scores,
        ),
        (
            "watch-submissions {0}/history --template {0}/template",
            upserts.current_submissions,
        ),
        ("watch-blends {0}/history {0}/lists", upserts.current_blends),
        (
            "score-networks {0}/layers --train {0}/train --test {0}/test "
            + CLASSES_ARG,
            lambda out: (out.current() / "scores").read_table(),
        ),
    ],
)
def test_commands_on_stored_tables_write_nonempty_output(run, files, out, line, result):
    run(line.format(files))
    assert not result(out).isEmpty()


def test_catalog_query_result_can_be_saved(spark, out):
    main(["query", "loss_report", sample_dir("sf0.001"), "--save", out.path], spark)
    assert "multiclass_loss" in out.read_table().columns
