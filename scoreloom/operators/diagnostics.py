"""Confusion matrix and calibration diagnostics that help explain a model's log loss.

Both take *evaluation rows* (see ``losses``). A row's predicted class is the one with the highest
stored score, with ties going to the first.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from scoreloom.functions import sql
from scoreloom.functions.labels import decode_label, argmax_code
from scoreloom.operators.scores import normalize
from scoreloom.schema import score_columns

# Vote fractions such as 0.3 lie exactly on a bin edge; stop rounding errors from binning them lower.
_EDGE_MARGIN = 1e-9


def confusion_counts(eval_rows: DataFrame, classes: Sequence[str]) -> DataFrame:
    """Count rows per model, true class and predicted class, with their ``share`` of the true class."""
    predictions = eval_rows.selectExpr(
        "model", "code", f"{argmax_code(score_columns(eval_rows))} AS top"
    )
    return sql.aggregate(
        predictions, predictions.columns, {"n_rows": "count(*)"}
    ).selectExpr(
        "model",
        f"{decode_label('code', classes)} AS target",
        f"{decode_label('top', classes)} AS predicted",
        "n_rows",
        "n_rows / sum(n_rows) OVER (PARTITION BY model, code) AS share",
    )


def calibration_bins(eval_rows: DataFrame, n_bins: int = 10) -> DataFrame:
    """Compute mean confidence and accuracy per model and equal-width ``bin`` of top probability.

    Bins are numbered from 1. A model whose ``confidence`` exceeds its ``accuracy`` benefits from a
    sharpening exponent below 1.
    """
    score_cols = score_columns(eval_rows)
    with_hits = eval_rows.selectExpr(
        "*", f"double({argmax_code(score_cols)} = code) AS hit"
    )
    top_probs = normalize(with_hits).selectExpr(
        "model", "hit", f"{sql.greatest_of(score_cols)} AS top"
    )
    bin_expr = f"int(least(floor(top * {n_bins:d} + {sql.double(_EDGE_MARGIN)}) + 1, {n_bins:d}))"
    return sql.aggregate(
        top_probs.selectExpr("*", f"{bin_expr} AS bin"),
        ["model", "bin"],
        {"n_rows": "count(*)", "confidence": "avg(top)", "accuracy": "avg(hit)"},
    )
