"""Test model blending, pairwise model comparison, and submission output."""

import re

import numpy as np
import pyarrow as pa
import pytest
from pytest import approx

from scoreloom.jobs import blend, submit
from scoreloom.sources.submissions import safe_folder_name, read_submissions
from tests.support import (
    INF,
    NAN,
    THREE_CLASSES,
    read_csv_folder,
    model_scores,
    score_history,
    score_table,
    collect_scores_by,
    collect_sorted_tuples,
)

A = [[0.7, 0.2, 0.1], [0.1, 0.8, 0.1], [0.2, 0.2, 0.6], [0.3, 0.5, 0.2]]
SCORES_B = [[0.5, 0.25, 0.25], [0.3, 0.4, 0.3], [0.1, 0.6, 0.3], [0.6, 0.2, 0.2]]
EXPECTED_PRODUCT = (
    np.array(A) * SCORES_B / (np.array(A) * SCORES_B).sum(axis=1, keepdims=True)
)


@pytest.fixture
def pair(spark):
    rows = [
        (model, *row)
        for model, scores in (("a", A), ("b", SCORES_B))
        for row in enumerate(scores, 1)
    ]
    return model_scores(spark, rows)


def losses_by_pair(df):
    return {(row.model_a, row.model_b): row.loss for row in df.collect()}


def test_blend_job_writes_complete_ids_and_reports_incomplete_ids(pair, out):
    history_df = pair.filter("model = 'a' OR id < 4")
    blend.submit_product_blends(
        history_df, {"ab": ["a", "b"], "lost": ["b", "gone"]}, out
    )
    version = out.current()
    header, rows = read_csv_folder(version / "submissions" / "name=ab")
    assert header == ["id", *THREE_CLASSES]
    assert np.array(rows, float)[:, 1:] == approx(EXPECTED_PRODUCT[:3])
    assert collect_sorted_tuples(
        version.report("absent_members").select("blend", "model")
    ) == [("lost", "gone")]
    expected_incomplete = [("ab", 4, 1), ("lost", 1, 1), ("lost", 2, 1), ("lost", 3, 1)]
    assert (
        collect_sorted_tuples(version.report("incomplete_ids")) == expected_incomplete
    )
    totals = [
        total for *_, total in collect_sorted_tuples(version.report("class_totals"))
    ]
    assert totals == approx(EXPECTED_PRODUCT[:3].sum(axis=0))


def test_rerun_with_same_name_replaces_submission(spark, out):
    initial_rows = [("a", 1, 0, [1.0, 1.0, 0.0]), ("a", 2, 0, [1.0, 0.0, 0.0])]
    submit.submit(score_history(spark, initial_rows), out, "final")
    updated_rows = [
        *initial_rows,
        ("a", 1, 1, [0.1, 0.1, 0.2]),
        ("a", 2, 1, [NAN, 0.0, 0.0]),
    ]
    totals_df = submit.submit(score_history(spark, updated_rows), out, "final")

    version = (out / "final").current()
    assert read_csv_folder(version / "submissions" / "name=a")[1] == [
        ["1", "0.25", "0.25", "0.5"]
    ]
    assert [total for *_, total in collect_sorted_tuples(totals_df)] == [
        0.25,
        0.25,
        0.5,
    ]
    assert collect_sorted_tuples(version.report("dropped_rows").select("id")) == [(2,)]
    assert collect_sorted_tuples(version.report("summary_raw").select("maximum")) == [
        (0.1,),
        (0.1,),
        (0.2,),
    ]


def test_submission_name_defaults_to_timestamp(pair, out):
    submit.submit(pair, out)
    (name,) = out.names()
    assert re.fullmatch(r"\d{4}(-\d\d){5}", name)


def test_aligned_scores_round_trip_exactly(spark, out):
    edge_scores = [0.1 + 0.2, 5e-324, -1.7976931348623157e308]
    rows = [
        ("a b", 1, 0, edge_scores),
        ("a b", 9, 0, edge_scores),
        ("A B", 2, 0, [NAN, -INF, None]),
    ]
    template_df = score_table(spark, [(1, [0.0] * 3), (2, [0.0] * 3)])
    submit.submit_on_template(score_history(spark, rows), template_df, out)

    submissions_df = read_submissions(
        out.current() / "submissions", "model", THREE_CLASSES
    )
    actual = collect_scores_by(submissions_df, "model", "id")
    assert actual.pop(("A B", 2)) == approx([NAN, -INF, None], nan_ok=True)
    assert actual == {
        ("a b", 1): edge_scores,
        ("a b", 2): [None] * 3,
        ("A B", 1): [None] * 3,
    }
    assert collect_sorted_tuples(out.current().report("coverage")) == [
        ("A B", 1, 0),
        ("a b", 1, 1),
    ]


def test_folder_names_are_safe_and_case_insensitively_unique():
    names = [
        "net",
        "Net",
        "net/1",
        "net 1",
        "",
        "..",
        "_hidden",
        "模型",
        "x" * 300,
        "x" * 301,
    ]
    folders = [safe_folder_name(name) for name in names]
    assert len({folder.lower() for folder in folders}) == len(names)
    assert all(re.fullmatch(r"[A-Za-z0-9][\w.-]{0,99}", folder) for folder in folders)
