"""Log loss and related metrics.

Losses are computed over *evaluation rows*: valid scores joined to the ``code`` of the true class.
A *normaliser* is any function that turns the class columns of a score table into probabilities
and keeps the other columns, such as ``normalize`` or ``partial(sharpen, exponent=2)``.
"""

from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame

from scoreloom.functions import losses as terms
from scoreloom.functions import sql
from scoreloom.functions.labels import encode_label, one_hot_encode, value_for_class
from scoreloom.functions.probabilities import EPSILON, clamp
from scoreloom.operators.datasets import filter_known_classes
from scoreloom.operators.profiles import per_class
from scoreloom.operators.scores import (
    valid_scores_condition,
    normalize,
    sharpen,
    filter_valid_scores,
)
from scoreloom.schema import numbered_columns, score_columns

Normalizer = Callable[[DataFrame], DataFrame]

LOSSES = (
    "binary_loss",
    "multiclass_loss",
    "per_class_loss",
    "residual_loss",
    "distance_loss",
    "signed_error",
)


def prepare_evaluation_rows(
    scores: DataFrame, labelled: DataFrame, classes: Sequence[str]
) -> DataFrame:
    """Return the valid, deduplicated scores of items with a known class, with its ``code``.

    Deduplicating first leaves at most one row per model and id for the join on ``id``.
    """
    codes = filter_known_classes(labelled, classes).select("id", "code")
    return filter_valid_scores(scores).distinct().join(codes, "id")


def count_excluded_rows(
    scores: DataFrame, labelled: DataFrame, classes: Sequence[str]
) -> DataFrame:
    """Count the rows that ``prepare_evaluation_rows`` drops, per model and first matching reason."""
    row_counts = sql.aggregate(
        scores.selectExpr("model", "id", f"{valid_scores_condition(scores)} AS sound"),
        ["model", "id", "sound"],
        {"n_rows": "count(*)"},
    )
    items = labelled.selectExpr(
        "id", f"{encode_label('target', classes)} IS NOT NULL AS known"
    )
    return sql.aggregate(
        row_counts.join(items, "id", "left"),
        ["model"],
        {
            "n_copies": "sum(n_rows - 1)",
            "n_unsound": "count_if(NOT sound)",
            "n_unknown_id": "count_if(sound AND known IS NULL)",
            "n_unknown_label": "count_if(sound AND NOT known)",
        },
    )


def row_loss(eval_rows: DataFrame) -> str:
    """Return a SQL expression for ``-ln`` of the clamped score of the row's true class."""
    return f"(-ln({clamp(value_for_class('code', score_columns(eval_rows)))}))"


def logloss(
    eval_rows: DataFrame,
    by: Sequence[str] = ("model",),
    normalizer: Normalizer = normalize,
) -> DataFrame:
    """Compute ``n_rows``, multiclass ``logloss`` and unnormalised ``raw_logloss`` per group."""
    loss_expr = row_loss(eval_rows)
    return sql.aggregate(
        normalizer(eval_rows.selectExpr("*", f"{loss_expr} AS raw_loss")),
        by,
        {
            "n_rows": "count(*)",
            "logloss": f"avg({loss_expr})",
            "raw_logloss": "avg(raw_loss)",
        },
    )


def rank_models(eval_rows: DataFrame) -> DataFrame:
    """Rank models by ``logloss`` as ``place``, breaking ties at nine decimals by model name."""
    rank_expr = "row_number() OVER (ORDER BY round(logloss, 9), model) AS place"
    return logloss(eval_rows).selectExpr("*", rank_expr)


def loss_report(
    eval_rows: DataFrame,
    by: Sequence[str] = ("model",),
    normalizer: Normalizer | None = normalize,
    epsilon: float = EPSILON,
    losses: Sequence[str] = LOSSES,
) -> DataFrame:
    """Compute ``n_rows`` and the selected losses per group, in one pass.

    With ``y`` the indicator and ``p`` the clamped probability, summed over N rows and K classes:

    - ``binary_loss``: ``-(y ln p + (1 - y) ln(1 - p))``, divided by N K
    - ``multiclass_loss``: ``-y ln p``, divided by N
    - ``per_class_loss``: ``-y ln p``, divided by K
    - ``residual_loss``: ``-(y - p) ln p``, divided by N
    - ``distance_loss``: ``-|y - p| |ln p|``, divided by N
    - ``signed_error``: the signed log error of the unclamped score

    Without a normaliser the scores are only clamped, except that ``multiclass_loss`` still
    divides them by their sum.
    """
    if unknown := set(losses) - set(LOSSES):
        raise ValueError(
            f"unknown losses {sorted(unknown)}; choose from {list(LOSSES)}"
        )
    score_cols = score_columns(eval_rows)
    label_cols = numbered_columns("y", len(score_cols))
    prob_cols = numbered_columns("p", len(score_cols))
    loss_inputs = (normalizer(eval_rows) if normalizer else eval_rows).selectExpr(
        *by,
        "code",
        *score_cols,
        *[
            f"{indicator} AS {y}"
            for indicator, y in zip(one_hot_encode("code", len(score_cols)), label_cols)
        ],
        *[f"{clamp(score, epsilon)} AS {p}" for score, p in zip(score_cols, prob_cols)],
    )
    true_prob = value_for_class("code", prob_cols)
    normalized_true_prob = (
        true_prob if normalizer else f"{true_prob} / {sql.total(prob_cols)}"
    )
    loss_exprs = _loss_expressions(
        label_cols, prob_cols, score_cols, f"-ln({true_prob})"
    )
    loss_exprs["multiclass_loss"] = f"avg(-ln({normalized_true_prob}))"
    selected_exprs = {name: loss_exprs[name] for name in losses}
    return sql.aggregate(loss_inputs, by, {"n_rows": "count(*)"} | selected_exprs)


def compute_pairwise_losses(scores: DataFrame, truth: DataFrame) -> DataFrame:
    """Compute ``n_ids`` and all six losses over the shared ids of each ``truth`` and ``model``.

    Both inputs are score tables with at most one valid row per model and id. Every class tied for
    the highest clamped score in ``truth`` counts as true, so it may hold indicators or any scores.
    """
    score_cols = score_columns(scores)
    label_cols = numbered_columns("y", len(score_cols))
    clamped = list(map(clamp, score_cols))
    indicators = truth.selectExpr(
        "*", f"{sql.greatest_of(clamped)} AS row_top"
    ).selectExpr(
        "model AS truth",
        "id",
        *[f"double({c} = row_top) AS {y}" for c, y in zip(clamped, label_cols)],
    )
    loss_inputs = sql.with_exprs(
        normalize(scores), dict(zip(score_cols, clamped))
    ).join(indicators, "id")
    nll_expr = sql.total(f"-{y} * ln({p})" for y, p in zip(label_cols, score_cols))
    loss_exprs = _loss_expressions(label_cols, score_cols, score_cols, nll_expr)
    return sql.aggregate(
        loss_inputs, ["truth", "model"], {"n_ids": "count(*)"} | loss_exprs
    )


def class_loss_totals(eval_rows: DataFrame, classes: Sequence[str]) -> DataFrame:
    """Compute the row count and total log loss per model and true class."""
    losses = normalize(eval_rows).selectExpr("*", f"{row_loss(eval_rows)} AS loss")
    aggregates = {
        "n_rows": "count_if(code = {code})",
        "total_loss": "sum(if(code = {code}, loss, 0D))",
    }
    return per_class(losses, ["model"], classes, aggregates)


def signed_log_errors(eval_rows: DataFrame) -> DataFrame:
    """Replace each score with the signed log error of its probability."""
    score_cols = score_columns(eval_rows)
    error_exprs = map(
        terms.signed_log_error, one_hot_encode("code", len(score_cols)), score_cols
    )
    return sql.with_exprs(normalize(eval_rows), dict(zip(score_cols, error_exprs)))


def sharpening_losses(eval_rows: DataFrame, exponents: Sequence[float]) -> DataFrame:
    """Compute each model's log loss after sharpening with each exponent, in one pass."""
    with_exponents = eval_rows.selectExpr(
        "*", f"explode({sql.double_array(exponents)}) AS exponent"
    )
    losses = logloss(
        with_exponents, ["model", "exponent"], partial(sharpen, exponent="exponent")
    )
    return losses.drop("raw_logloss")


def _loss_expressions(
    label_cols: Sequence[str],
    prob_cols: Sequence[str],
    score_cols: Sequence[str],
    nll_expr: str,
) -> dict[str, str]:
    """Build the aggregate expressions for ``LOSSES``. ``nll_expr`` is a row's sum of ``-y ln p``."""
    return {
        "binary_loss": f"avg({sql.total(map(terms.binary_term, label_cols, prob_cols))}) / {len(prob_cols)}",
        "multiclass_loss": f"avg({nll_expr})",
        "per_class_loss": f"sum({nll_expr}) / {len(prob_cols)}",
        "residual_loss": f"avg({sql.total(map(terms.residual_term, label_cols, prob_cols))})",
        "distance_loss": f"avg({sql.total(map(terms.distance_term, label_cols, prob_cols))})",
        "signed_error": f"sum({sql.total(map(terms.signed_log_error, label_cols, score_cols))})",
    }
