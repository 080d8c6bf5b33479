"""Tests for upserting incoming files into the training table. Malformed lines are synthetic."""

import numpy as np
import pytest
from pytest import approx

from scoreloom.cli import main
from scoreloom.jobs.refresh import refresh_training_table
from scoreloom.ml.features import FeatureChain, TfIdf
from scoreloom.operators import joins
from scoreloom.runtime import create_local_df
from tests.support import (
    THREE_CLASSES,
    count_table,
    feature_matrix,
    reference_tfidf,
    collect_sorted_tuples,
)

HEADER = "id,feat_1,feat_2,target"
STORED_ROWS = [
    (1, [1, 1], "Class_1"),
    (2, [2, 0], "Class_1"),
    (3, [None, 1], "Class_2"),
    (4, [-1, 1], "Class_2"),
    (5, [0, 0], "Class_3"),
]
FILES = {
    "a.csv": [
        HEADER,
        "3,0,7,Class_2",
        "6,x,0,Class_1",
        "7,1,0,Class_1",
        "1,9,9,Class_1",
    ],
    "b.csv": [HEADER, "1,8,8,Class_2", "1,3,4,Class_3", "2,5,0,"],
    "unlabelled.csv": ["id,feat_1,feat_2", "1,6,6"],
}


def make_lines(spark, files):
    rows = [
        (path, *line) for path, body in files.items() for line in enumerate(body, 1)
    ]
    return create_local_df(spark, rows, "path STRING, line_no BIGINT, line STRING")


@pytest.mark.parametrize("broadcast_bytes", [joins.BROADCAST_BYTES, 0])
def test_refresh_upserts_last_line_per_id(spark, out, monkeypatch, broadcast_bytes):
    monkeypatch.setattr(joins, "BROADCAST_BYTES", broadcast_bytes)
    table = refresh_training_table(
        make_lines(spark, FILES), count_table(spark, STORED_ROWS), out, THREE_CLASSES
    )

    assert collect_sorted_tuples(
        table.select("id", "delivered", "target", "encoded_target", "indicators")
    ) == [
        (1, True, "Class_3", 2, [0, 0, 1]),
        (3, True, "Class_2", 1, [0, 1, 0]),
        (5, False, "Class_3", 2, [0, 0, 1]),
        (7, True, "Class_1", 0, [1, 0, 0]),
    ]
    merged = np.array([[3, 4], [0, 7], [0, 0], [1, 0], [5, 0]])
    assert feature_matrix(table) == approx(reference_tfidf(merged[:4], merged))
    version = out.current()
    assert FeatureChain.load(version).steps == [TfIdf.from_frequencies(5, [3, 2])]
    assert collect_sorted_tuples(version.report("set_aside")) == [
        (2, "unknown_label"),
        (4, "unusable_counts"),
    ]
    assert collect_sorted_tuples(version.report("quarantine")) == [
        ("a.csv", 3, "bad_value", "6,x,0,Class_1")
    ]


def test_refresh_is_idempotent(spark, out):
    inputs = (
        make_lines(spark, FILES),
        count_table(spark, STORED_ROWS),
        out,
        THREE_CLASSES,
    )
    assert collect_sorted_tuples(
        refresh_training_table(*inputs)
    ) == collect_sorted_tuples(refresh_training_table(*inputs))


@pytest.mark.parametrize(
    ("options", "encoded"),
    [("--target kind", "encoded_kind"), ("--target 1 --encoded y", "y")],
)
def test_cli_accepts_target_column_by_name_or_position(
    spark, out, tmp_path, options, encoded
):
    (tmp_path / "stored.csv").write_text("id,kind,feat_1,feat_2\n9,Class_2,1,0\n")
    (tmp_path / "inbox").mkdir()
    (tmp_path / "inbox" / "b.csv").write_text("\n".join(FILES["b.csv"]))
    paths = f"{tmp_path}/inbox --train {tmp_path}/stored.csv --out {out.path}"
    main(
        ["refresh", *paths.split(), *options.split(), "--classes", *THREE_CLASSES],
        spark,
    )
    table = (out.current() / "items").read_table()
    assert collect_sorted_tuples(table.select("id", "kind", encoded)) == [
        (1, "Class_3", 2),
        (9, "Class_2", 1),
    ]
