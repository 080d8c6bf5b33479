"""Tuning of sharpening exponents and blend members to minimise log loss.

Each search step evaluates several candidates in one aggregation over cached rows; only a few
values per model are collected to the driver.
"""

from collections import defaultdict
from collections.abc import Mapping, Sequence
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame

from scoreloom.functions import sql
from scoreloom.functions.labels import value_for_class
from scoreloom.functions.losses import negative_log_likelihood
from scoreloom.functions.probabilities import EPSILON, clamp
from scoreloom.operators.blends import (
    Blends,
    complete_rows,
    listed_models,
    product_blends,
)
from scoreloom.operators.joins import join_literal_rows
from scoreloom.operators.scores import (
    collect_distinct_names,
    normalize,
    filter_by_models,
    sharpen_unclamped,
)
from scoreloom.runtime import collect_bounded, create_local_df, persisted
from scoreloom.schema import score_columns

# Default grid of sharpening exponents to evaluate for each blend.
BLEND_EXPONENTS = (0.25, 0.5, 0.75, 1.0, 1.5, 2.0, 3.0)
# Losses within this tolerance are treated as tied when selecting a blend member or exponent.
_TIE_TOLERANCE = 1e-9


class _Trial(NamedTuple):
    exponent: float
    loss: float
    slope: float
    n_rows: int


def find_best_exponents(
    labelled_scores: DataFrame,
    low: float = 0.05,
    high: float = 8.0,
    tolerance: float = 1e-6,
) -> DataFrame:
    """Find the exponent in ``[low, high]`` that minimises each model's log loss.

    The loss is convex in the exponent, so its tangents give a lower bound. The search stops once
    that bound shows the best trial is within the relative ``tolerance`` of the minimum.
    """
    if not 0 < low <= 1 <= high <= 20:
        raise ValueError(
            f"the range must hold 1 and lie in (0, 20], got [{low}, {high}]"
        )
    columns = score_columns(labelled_scores)
    log_odds = labelled_scores.selectExpr(
        "*", f"{clamp(value_for_class('code', columns))} AS p"
    ).selectExpr("model", *[f"ln({clamp(name)} / p) AS {name}" for name in columns])
    trials_by_model = defaultdict(list)
    with persisted(log_odds):
        grid = sorted({low, np.sqrt(low), 1.0, np.sqrt(high), high})
        candidates = dict.fromkeys(collect_distinct_names(log_odds), grid)
        while any(candidates.values()):
            for model, *trial in _evaluate_exponents(log_odds, candidates):
                trials_by_model[model].append(_Trial(*trial))
            candidates = {
                model: _propose_exponents(trials, tolerance)
                for model, trials in trials_by_model.items()
            }

    results = []
    for model, trials in trials_by_model.items():
        baseline = next(trial for trial in trials if trial.exponent == 1)
        best = min(trials, key=lambda trial: (trial.loss, abs(trial.slope)))
        results.append(
            (model, baseline.n_rows, baseline.loss, best.exponent, best.loss)
        )
    schema = "model STRING, n_rows BIGINT, loss_before DOUBLE, exponent DOUBLE, loss_after DOUBLE"
    return create_local_df(labelled_scores.sparkSession, results, schema)


def _evaluate_exponents(
    log_odds: DataFrame, candidates: Mapping[str, Sequence[float]]
) -> list:
    """Collect the mean loss, its slope and the row count per model and candidate exponent ``e``.

    A row's loss is ``ln sum exp(e d)``, where ``d`` is each class's log odds vs. the true class.
    """
    columns = score_columns(log_odds)
    pairs = [
        (model, exponent)
        for model, exponents in candidates.items()
        for exponent in exponents
    ]
    with_odds = join_literal_rows(
        log_odds, pairs, "model STRING, exponent DOUBLE", "model"
    ).selectExpr("*", *[f"exp(exponent * {name}) AS odds_{name}" for name in columns])
    odds_sum = sql.total(f"odds_{name}" for name in columns)
    weighted_sum = sql.total(f"{name} * odds_{name}" for name in columns)
    agg_exprs = {
        "loss": f"avg(ln({odds_sum}))",
        "slope": f"avg({weighted_sum} / {odds_sum})",
        "n_rows": "count(*)",
    }
    return sql.aggregate(with_odds, ["model", "exponent"], agg_exprs).collect()


def _propose_exponents(trials: Sequence[_Trial], tolerance: float) -> list[float]:
    """Propose exponents near the slope's estimated root, plus the midpoint to ensure progress."""
    descending = [trial for trial in trials if trial.slope < 0]
    ascending = [trial for trial in trials if trial.slope >= 0]
    if not descending or not ascending:
        return []
    left, right = max(descending), min(ascending)
    width = right.exponent - left.exponent
    intersection_offset = (right.loss - left.loss - right.slope * width) / (
        left.slope - right.slope
    )
    lower_bound = left.loss + left.slope * intersection_offset
    if (
        width < 1e-9
        or min(left.loss, right.loss) - lower_bound <= tolerance * lower_bound
    ):
        return []
    root_fraction = left.slope / (left.slope - right.slope)
    fractions = {0.5, root_fraction, 0.9 * root_fraction, 0.1 + 0.9 * root_fraction}
    return sorted({left.exponent + fraction * width for fraction in fractions})


def blend_exponent_losses(
    labelled_scores: DataFrame,
    blends: Blends,
    exponents: Sequence[float] = BLEND_EXPONENTS,
    epsilon: float = EPSILON,
) -> DataFrame:
    """Compute ``n_ids`` and ``logloss`` for each product blend and ``exponent`` in one pass.

    A product of similar models is overconfident, so its best exponent is often below 1.
    """
    member_scores = filter_by_models(labelled_scores, listed_models(blends))
    blended = complete_rows(
        product_blends(member_scores, blends, {"code": "max(code)"}, epsilon)
    )
    trials = blended.selectExpr(
        "*", f"explode({sql.double_array(sorted(set(exponents)))}) AS exponent"
    )
    loss = negative_log_likelihood(
        value_for_class("code", score_columns(labelled_scores))
    )
    agg_exprs = {"n_ids": "count(*)", "logloss": f"avg({loss})"}
    return sql.aggregate(
        sharpen_unclamped(trials, "exponent", epsilon), ["blend", "exponent"], agg_exprs
    )


def select_best_exponents(losses: DataFrame) -> dict[str, float]:
    """Select each blend's best exponent from ``blend_exponent_losses``; ties go to the smallest."""
    with_min_loss = losses.selectExpr(
        "*", "min(logloss) OVER (PARTITION BY blend) AS lowest"
    )
    tied = with_min_loss.filter(f"logloss <= lowest + {sql.double(_TIE_TOLERANCE)}")
    best = sql.aggregate(tied, ["blend"], {"exponent": "min(exponent)"})
    return dict(collect_bounded(best, "blend names"))


def build_greedy_blend(labelled_scores: DataFrame, n_members: int = 10) -> DataFrame:
    """Build a mean blend by greedy forward selection, minimising log loss at each step.

    Models are selected with replacement, so repeats increase their weight; ties are broken by name.
    Losses are computed over the ids common to all models. Returns one row per member, in selection
    order.
    """
    true_class_prob = value_for_class("code", score_columns(labelled_scores))
    with persisted(
        normalize(labelled_scores).selectExpr("id", "model", f"{true_class_prob} AS p")
    ) as probs:
        models = collect_distinct_names(probs)
        agg_exprs = {"p": "sort_array(collect_list(struct(model, p))).p"}
        probs_by_id = sql.aggregate(probs, ["id"], agg_exprs).filter(
            f"size(p) = {len(models)}"
        )
        with persisted(probs_by_id.select("p")) as probs_by_id:
            n_ids = probs_by_id.count()
            selected, results = [], []
            while n_ids and len(selected) < n_members:
                losses = _compute_candidate_losses(probs_by_id, selected)
                min_loss = min(losses.values())
                best_index = min(
                    index
                    for index, loss in losses.items()
                    if loss <= min_loss + _TIE_TOLERANCE
                )
                selected.append(best_index)
                results.append(
                    (len(selected), models[best_index], n_ids, losses[best_index])
                )
    schema = "round_no INT, model STRING, n_ids BIGINT, logloss DOUBLE"
    return create_local_df(labelled_scores.sparkSession, results, schema)


def _compute_candidate_losses(
    probs_by_id: DataFrame, selected: Sequence[int]
) -> dict[int, float]:
    selected_sum = sql.total(["0D", *[f"p[{index}]" for index in selected]])
    trials = probs_by_id.selectExpr(f"{selected_sum} AS so_far", "p").selectExpr(
        "so_far", "posexplode(p) AS (place, added)"
    )
    mean = f"(so_far + added) / {len(selected) + 1}"
    return dict(
        sql.aggregate(
            trials, ["place"], {"loss": f"avg({negative_log_likelihood(mean)})"}
        ).collect()
    )
