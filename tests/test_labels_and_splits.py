"""Tests for column selection, label validation and encoding, and holdout splits."""

import pytest
from pytest import approx

from scoreloom.jobs import prepare
from scoreloom.operators import labels, splits
from scoreloom.operators.datasets import to_count_table
from scoreloom.runtime import create_local_df
from tests.support import (
    THREE_CLASSES,
    count_table,
    read_csv_folder,
    label_table,
    collect_sorted_tuples,
)


def held_out_ids(split_df):
    return {row.id for row in split_df.filter("held_out").collect()}


def test_columns_are_selected_by_name_or_position(spark):
    df = create_local_df(
        spark, [("x", 3, 7, 4)], "kind STRING, `a.b` INT, key INT, c INT"
    )
    expected = {"id": 7, "a.b": 3, "c": 4, "target": "x"}
    assert to_count_table(df, "key", "kind").first().asDict() == expected
    assert to_count_table(df, 2, 0, [1, -1]).first().asDict() == expected
    assert to_count_table(df, "key", None, ["c"]).columns == ["id", "c"]


def test_assemble_dataset_reports_rejected_rows(data, out):
    assert prepare.assemble_dataset(data.train, THREE_CLASSES, out).count() == 241
    reasons = dict(out.current().report("set_aside").collect())
    assert reasons == {901: "unusable_counts", 902: "unusable_counts"} | dict.fromkeys(
        (903, 904), "unknown_label"
    )


@pytest.mark.parametrize(
    ("encoding", "codes"),
    [("sorted", [1, 0, None, 3, 2]), ("first_seen", [0, 1, None, 2, 3])],
)
def test_labels_are_encoded_in_code_point_or_first_seen_order(spark, encoding, codes):
    targets = label_table(spark, dict(enumerate(["a", "", None, "\U0001f600", "～"])))
    assert [
        code
        for *_, code in collect_sorted_tuples(labels.encode_labels(targets, encoding))
    ] == codes


@pytest.mark.parametrize(
    ("targets", "known", "used"),
    [
        (THREE_CLASSES, True, True),
        (THREE_CLASSES[:2], True, False),
        ([*THREE_CLASSES, None], False, True),
    ],
)
def test_domain_check_detects_unknown_labels_and_unused_classes(
    spark, out, targets, known, used
):
    check = prepare.check_label_domain(
        label_table(spark, dict(enumerate(targets))), THREE_CLASSES, out
    )
    assert check.verdicts == {"labels_known": known, "classes_used": used}
    assert (
        out.current().read_json("verdicts.json")["passed"]
        == check.passed
        == (known and used)
    )


def test_encoding_check_validates_each_encoding_and_class_order(spark, out):
    check = prepare.check_label_encoding(
        label_table(spark, {1: "b", 2: "a"}), ["b", "a"], out
    )
    assert [name for name, passed in check.verdicts.items() if passed] == [
        "first_seen_encoding"
    ]
    assert set(check.verdicts) == {
        "sorted_encoding",
        "first_seen_encoding",
        "classes_sorted",
    }


def test_binarize_appends_indicators_and_quarantines_unknown_labels(spark, out):
    counts = count_table(spark, [(1, [5], "Class_3"), (2, [6], "Class_3 ")])
    df = prepare.binarize_labels(counts, THREE_CLASSES, out, append=True)
    assert collect_sorted_tuples(df) == [(1, 5, "Class_3", 2, 0.0, 0.0, 1.0)]
    assert collect_sorted_tuples(
        labels.labels_from_indicators(df.drop("target"), THREE_CLASSES)
    ) == [(1, "Class_3")]
    assert collect_sorted_tuples(out.current().report("quarantine")) == [
        (2, 6, "Class_3 ")
    ]


def test_decoded_rows_are_written_with_their_counts(spark, out):
    counts = count_table(spark, [(1, [5], "Class_2"), (2, [None], ' odd, "label"')])
    scores = create_local_df(spark, [(1, 0.5), (3, 2.0)], "id BIGINT, score DOUBLE")
    prepare.decode_ordinal_scores(counts, scores, THREE_CLASSES, out)
    assert read_csv_folder(out.current() / "scored_rows") == (
        ["id", "feat_1", "target", "target_i", "predicted_i", "predicted"],
        [
            ["1", "5", "Class_2", "1", "0", "Class_1"],
            ["2", "", ' odd, "label"', "", "", ""],
        ],
    )


@pytest.mark.parametrize("split", [splits.random_holdout, splits.exact_holdout])
def test_holdout_depends_on_seed_but_not_partitioning(spark, split):
    df = spark.range(4000)
    sampled_ids = held_out_ids(split(df, 0.4, seed=1))
    assert sampled_ids == held_out_ids(split(df.repartition(3), 0.4, seed=1))
    assert len(sampled_ids & held_out_ids(split(df, 0.4, seed=2))) == approx(
        640, abs=80
    )
    for start in range(0, 4000, 400):
        assert len(sampled_ids & set(range(start, start + 400))) == approx(160, abs=40)


@pytest.mark.parametrize(("share", "size"), [(0, 0), (0.005, 0), (0.29, 29), (1, 100)])
def test_exact_holdout_has_expected_size(spark, share, size):
    assert len(held_out_ids(splits.exact_holdout(spark.range(100), share))) == size


@pytest.mark.parametrize(
    ("n_leading", "held"),
    [(None, {9, 2**50}), (0, {-4, 0, 1, 9, 2**50}), (4, {2**50}), (8, set())],
)
def test_ordered_holdout_splits_by_row_count(spark, n_leading, held):
    df = label_table(spark, dict.fromkeys([9, -4, 2**50, 0, 1]))
    assert held_out_ids(splits.ordered_holdout(df, n_leading)) == held


def test_rejects_out_of_range_holdout_fraction(spark):
    with pytest.raises(ValueError, match="share"):
        splits.random_holdout(spark.range(1), 1.5)


def test_train_and_holdout_splits_keep_all_columns(data, out):
    prepare.write_split(splits.random_holdout(data.train), out)
    train_dir, holdout_dir = (
        out.current() / "rows" / f"held_out={value}" for value in ("false", "true")
    )
    assert collect_sorted_tuples(
        train_dir.read_table().union(holdout_dir.read_table())
    ) == collect_sorted_tuples(data.train)


def test_target_and_encoded_columns_are_configurable(spark):
    df = create_local_df(
        spark, [(1, "x", "Class_3"), (2, "y", "?")], "id INT, code STRING, k STRING"
    )
    by_name = labels.binarize(df, THREE_CLASSES, target="k")
    assert by_name.columns[:2] == ["id", "encoded_k"]
    by_position = labels.binarize(
        df, THREE_CLASSES, append=True, target=-1, encoded="class no"
    )
    assert by_position.columns[3] == "class no"
    assert collect_sorted_tuples(by_position) == [(1, "x", "Class_3", 2, 0, 0, 1)]
