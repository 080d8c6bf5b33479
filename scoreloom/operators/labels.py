"""Encode, validate and decode class labels. Labels are always compared exactly."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from scoreloom.functions import sql
from scoreloom.functions.labels import (
    encode_label,
    decode_label,
    one_hot_encode,
    round_to_class_code,
    argmax_code,
)
from scoreloom.operators.datasets import filter_known_classes
from scoreloom.operators.joins import lookup_join
from scoreloom.operators.ranks import add_row_number
from scoreloom.operators.scores import filter_valid_scores
from scoreloom.runtime import checkpoint_to_shared_dir, create_local_df, union_all
from scoreloom.schema import numbered_columns, score_columns

# The column by which each encoding sorts the distinct labels.
ENCODINGS = {"sorted": "target", "first_seen": "first_id"}


def encode_labels(labelled: DataFrame, encoding: str = "sorted") -> DataFrame:
    """Add ``code``, the target's zero-based index among the distinct non-null targets.

    Targets are ordered by code point (``sorted``) or by their lowest id (``first_seen``).
    """
    codes = _label_codes(_distinct_labels(labelled), encoding)
    return lookup_join(labelled, codes, ["target"], "left").select(
        *labelled.columns, "code"
    )


def binarize(
    labelled: DataFrame,
    classes: Sequence[str],
    append: bool = False,
    target: str | int = "target",
    encoded: str | None = None,
) -> DataFrame:
    """Return the class code and one-hot columns for the rows whose target is a known class.

    ``target`` is a column name or position. ``encoded`` names the code column and defaults to
    ``encoded_<target>``. All input columns are kept if ``append`` is set, otherwise only the id.
    """
    target = labelled.columns[target] if isinstance(target, int) else target
    label_col = sql.identifier(target)
    indicator_cols = numbered_columns("class", len(classes))
    known = labelled.filter(sql.is_in(label_col, classes))
    return known.selectExpr(
        "struct(*) AS row", f"{encode_label(label_col, classes)} AS code"
    ).selectExpr(
        "row.*" if append else "row.id",
        f"code AS {sql.identifier(encoded or f'encoded_{target}')}",
        *[
            f"{y} AS {name}"
            for y, name in zip(one_hot_encode("code", len(classes)), indicator_cols)
        ],
    )


def labels_from_indicators(truth: DataFrame, classes: Sequence[str]) -> DataFrame:
    """Invert ``binarize``: return each ``id`` with its argmax class as ``target``."""
    target = decode_label(argmax_code(score_columns(truth)), classes)
    return filter_valid_scores(truth).selectExpr("id", f"{target} AS target")


def find_unknown_labels(labelled: DataFrame, classes: Sequence[str]) -> DataFrame:
    """Return the rows whose target is null or does not exactly match a class."""
    return labelled.filter(f"{encode_label('target', classes)} IS NULL")


def label_domain(
    labelled: DataFrame, classes: Sequence[str], weight: str = "1L"
) -> DataFrame:
    """List every class and label with its row count and status: ``ok``, ``unused`` or ``unknown``.

    For pre-aggregated input, ``weight`` gives the number of original rows that each row represents.
    """
    expected = create_local_df(
        labelled.sparkSession,
        [(name, 0) for name in classes],
        "label STRING, n_rows BIGINT",
    )
    observed = labelled.selectExpr("target AS label", f"{weight} AS n_rows")
    status_expr = f"""CASE
        WHEN {encode_label("label", classes)} IS NULL THEN 'unknown'
        WHEN n_rows = 0 THEN 'unused'
        ELSE 'ok'
    END"""
    label_counts = sql.aggregate(
        observed.unionByName(expected), ["label"], {"n_rows": "sum(n_rows)"}
    )
    return label_counts.selectExpr("*", f"{status_expr} AS status")


def encoding_agreement(labelled: DataFrame, classes: Sequence[str]) -> DataFrame:
    """Report, per encoding and code, whether the label matches the class at that index."""
    labels = _distinct_labels(labelled)
    codes = union_all(
        _label_codes(labels, name).selectExpr(
            f"'{name}' AS encoding", "code", "target AS label"
        )
        for name in ENCODINGS
    )
    decoded = codes.selectExpr(
        "*", f"{decode_label('code', classes)} AS template_class"
    )
    return decoded.selectExpr("*", "label <=> template_class AS agrees")


def attach_labels(rows: DataFrame, labelled: DataFrame) -> DataFrame:
    """Left join each item's ``target``, and add ``known_id`` to flag whether the item exists."""
    targets = labelled.selectExpr("id", "target", "true AS known_id")
    joined = lookup_join(rows, targets, ["id"], "left")
    return joined.selectExpr(
        *rows.columns, "target", "nvl(known_id, false) AS known_id"
    )


def decode_ordinal(rows: DataFrame, classes: Sequence[str]) -> DataFrame:
    """Add ``target_i``, and the class nearest to ``score`` as ``predicted_i`` and ``predicted``."""
    return _with_prediction(rows, round_to_class_code("score", len(classes)), classes)


def decode_top_class(scores: DataFrame, classes: Sequence[str]) -> DataFrame:
    """Add ``target_i``, and the highest-scoring class as ``predicted_i`` and ``predicted``."""
    return _with_prediction(scores, argmax_code(score_columns(scores)), classes)


def _with_prediction(
    rows: DataFrame, code_expr: str, classes: Sequence[str]
) -> DataFrame:
    with_codes = sql.with_exprs(
        rows, {"target_i": encode_label("target", classes), "predicted_i": code_expr}
    )
    return sql.with_exprs(
        with_codes, {"predicted": decode_label("predicted_i", classes)}
    )


def _distinct_labels(labelled: DataFrame) -> DataFrame:
    non_null = labelled.filter("target IS NOT NULL")
    return checkpoint_to_shared_dir(
        sql.aggregate(non_null, ["target"], {"first_id": "min(id)"})
    )


def _label_codes(labels: DataFrame, encoding: str) -> DataFrame:
    if encoding not in ENCODINGS:
        raise ValueError(
            f"unknown encoding {encoding!r}; choose from {list(ENCODINGS)}"
        )
    indexed = add_row_number(labels, ENCODINGS[encoding], "code")
    return indexed.selectExpr("target", "int(code) AS code")
