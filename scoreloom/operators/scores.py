"""Operators that filter, deduplicate, normalise and binarise score tables.

A row is *valid* when all its scores are finite numbers. Row-wise operators preserve every row and
all non-score columns, and set every score of an invalid row to null.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from scoreloom.functions import sql
from scoreloom.functions.probabilities import EPSILON, all_finite, clamp, clip, safe_log
from scoreloom.operators import grouping
from scoreloom.operators.grouping import aggregate_high_cardinality, required_task_count
from scoreloom.operators.joins import join_literal_rows, lookup_join
from scoreloom.runtime import checkpoint_to_shared_dir, collect_bounded
from scoreloom.schema import numbered_columns, score_columns

# Metadata on the ``id`` column that marks a table as bucketed or hash-partitioned by id.
BUCKETED = {"bucketed": True}
# A raw row sum with an absolute value below this is treated as zero.
_ZERO_SUM_TOLERANCE = 1e-9
# A probability must exceed the threshold by this margin, so rounding error cannot flip the result.
_THRESHOLD_MARGIN = 1e-12
# Hash buckets per preview row; enough to make collisions among the lowest ids rare.
_BUCKETS_PER_ROW = 8


def latest_rows(
    rows: DataFrame,
    keys: Sequence[str] = ("model", "id"),
    order: str = "written_at",
    dealt_by: Sequence[str] | None = None,
) -> DataFrame:
    """Return the latest row per key. Heavily duplicated keys are reduced before the shuffle."""
    # One ``max_by`` per column supports hash aggregation; a ``max_by`` over a struct does not.
    agg_exprs = {
        name: f"max_by({name}, {order})" for name in rows.columns if name not in keys
    }
    return aggregate_high_cardinality(rows, keys, agg_exprs, dealt_by).select(
        *rows.columns
    )


def is_bucketed(scores: DataFrame) -> bool:
    """Return whether the table is marked as bucketed by id. This is a hint, not a guarantee."""
    return scores.schema["id"].metadata == BUCKETED


def repartition_by_id(scores: DataFrame) -> DataFrame:
    """Co-locate the rows of each id before they fan out to the blends that use them.

    Bucketed input is not shuffled. If its partitioning has changed since it was read, Spark adds
    a shuffle wherever a later step needs one.
    """
    return (
        scores.withMetadata("id", {})
        if is_bucketed(scores)
        else scores.repartition("id")
    )


def get_latest_in_id_buckets(history: DataFrame) -> DataFrame:
    """Return the latest rows of a large table, partitioned by id into tasks of bounded size.

    Deduplication and blending then share one shuffle, and a blend's memory use does not depend on
    the session's shuffle partition count. Small or already bucketed tables are returned unchanged.
    """
    if is_bucketed(history) or (n_rows := history.count()) <= grouping.TASK_ROWS:
        return history
    if "written_at" in history.columns:
        partitioned = latest_rows(history, dealt_by=["id"]).drop("written_at")
    else:
        partitioned = history.repartition(required_task_count(history, n_rows), "id")
    return partitioned.withMetadata("id", BUCKETED)


def filter_by_models(scores: DataFrame, models: Sequence[str]) -> DataFrame:
    """Filter to the given models with a predicate that can be pushed down to the scan."""
    return scores.filter(sql.is_in("model", models))


def encode_models(scores: DataFrame, models: Sequence[str]) -> DataFrame:
    """Replace ``model`` with ``model_no``, its index in ``models``, dropping unlisted models."""
    encoded = join_literal_rows(
        scores, enumerate(models), "model_no INT, model STRING", "model"
    )
    return encoded.drop("model")


def valid_scores_condition(scores: DataFrame) -> str:
    """Return a SQL predicate that is true for rows whose scores are all finite."""
    return all_finite(score_columns(scores))


def filter_valid_scores(scores: DataFrame) -> DataFrame:
    """Return the rows whose scores are all finite numbers."""
    return scores.filter(valid_scores_condition(scores))


def get_latest_scores(history: DataFrame) -> DataFrame:
    """Return the latest row per model and id. Input without ``written_at`` must be deduplicated."""
    return latest_rows(history) if "written_at" in history.columns else history


def get_latest_valid_scores(history: DataFrame) -> DataFrame:
    """Return the latest rows, dropping invalid ones without falling back to an older row."""
    return filter_valid_scores(get_latest_scores(history).drop("written_at"))


def count_rows_per_key(scores: DataFrame) -> DataFrame:
    """Count rows per model and id as ``n_rows``; the scores are meaningful only where it is 1."""
    score_aggs = {name: f"min({name})" for name in score_columns(scores)}
    return aggregate_high_cardinality(
        scores, ["model", "id"], {"n_rows": "count(*)"} | score_aggs
    )


def find_duplicate_ids(key_counts: DataFrame) -> DataFrame:
    """Return duplicate ``(model, id)`` keys and their ``n_rows`` from ``count_rows_per_key``."""
    return key_counts.filter("n_rows > 1").select("model", "id", "n_rows")


def find_missing_ids(key_counts: DataFrame, models: Sequence[str]) -> DataFrame:
    """Given ``count_rows_per_key`` output, list per model the ids that only other models have."""
    # The input is deduplicated, so ``collect_list`` is bounded by the number of models.
    missing_agg = {
        "models": f"array_except({sql.string_array(models)}, collect_list(model))"
    }
    return sql.aggregate(key_counts, ["id"], missing_agg).selectExpr(
        "explode(models) AS model", "id"
    )


def collect_distinct_names(rows: DataFrame, column: str = "model") -> list[str]:
    """Collect the distinct model (or blend) names in a table, sorted by code point."""
    name_rows = collect_bounded(rows.select(column).distinct(), f"{column} names")
    return sorted(name for (name,) in name_rows)


def normalize(scores: DataFrame, epsilon: float = EPSILON) -> DataFrame:
    """Clamp scores to ``[epsilon, 1 - epsilon]`` and scale each row to sum to 1."""
    clamped = sql.with_exprs(
        scores,
        _clamp_exprs(scores, epsilon) | {"row_sound": valid_scores_condition(scores)},
    )
    row_sum = f"if(row_sound, {sql.total(score_columns(scores))}, NULL) AS row_sum"
    return _divide_by_row_sum(clamped.selectExpr("* EXCEPT (row_sound)", row_sum))


def normalize_by_raw_sum(scores: DataFrame, epsilon: float = EPSILON) -> DataFrame:
    """Divide clamped scores by the *unclamped* row sum, as in older submissions.

    The results need not sum to 1. Rows with a near-zero sum get null scores.
    """
    row_sum = sql.total(score_columns(scores))
    can_divide = f"{valid_scores_condition(scores)} AND abs({row_sum}) >= {sql.double(_ZERO_SUM_TOLERANCE)}"
    divisor = {"row_sum": f"if({can_divide}, {row_sum}, NULL)"}
    return _divide_by_row_sum(
        sql.with_exprs(scores, _clamp_exprs(scores, epsilon) | divisor)
    )


def sharpen(
    scores: DataFrame, exponent: float | str = 2.0, epsilon: float = EPSILON
) -> DataFrame:
    """Normalise scores, raise them to ``exponent`` (a number or column name) and renormalise.

    An exponent above 1 makes a model more confident, and one below 1 less so.
    """
    return sharpen_unclamped(normalize(scores, epsilon), exponent, epsilon)


def sharpen_unclamped(
    scores: DataFrame, exponent: float | str, epsilon: float = EPSILON
) -> DataFrame:
    """Like ``sharpen``, but without clamping first. Scores must be positive probabilities."""
    exponent_expr = exponent if isinstance(exponent, str) else sql.double(exponent)
    # Spark's ``pow`` is several times slower than ``exp`` and ``ln`` together.
    power_exprs = {
        column: (
            f"{column} * {column}"
            if exponent == 2
            else f"exp({exponent_expr} * ln({column}))"
        )
        for column in score_columns(scores)
    }
    return normalize(sql.with_exprs(scores, power_exprs), epsilon)


def clip_and_log(scores: DataFrame) -> DataFrame:
    """Replace each score with ``clipped_k`` (clipped to [0, 1]) and ``log_k`` (its bounded log)."""
    columns = score_columns(scores)
    clip_exprs = dict(
        zip(numbered_columns("clipped", len(columns)), map(clip, columns))
    )
    log_exprs = dict(zip(numbered_columns("log", len(columns)), map(safe_log, columns)))
    return sql.with_exprs(scores, clip_exprs | log_exprs).drop(*columns)


def threshold_one_hot(scores: DataFrame, threshold: float = 0.5) -> DataFrame:
    """Set classes with a probability above the threshold to 1, others to 0; a row may be all 0."""
    indicator_exprs = {
        column: f"int({column} - {sql.double(threshold)} > {sql.double(_THRESHOLD_MARGIN)})"
        for column in score_columns(scores)
    }
    return sql.with_exprs(normalize(scores), indicator_exprs)


def one_best(scores: DataFrame) -> DataFrame:
    """Set each row's maximum score to 1, including ties, and the other scores to 0."""
    columns = score_columns(scores)
    with_max = scores.selectExpr(
        "*",
        f"if({valid_scores_condition(scores)}, {sql.greatest_of(columns)}, NULL) AS row_top",
    )
    indicator_exprs = {column: f"int({column} = row_top)" for column in columns}
    return sql.with_exprs(with_max, indicator_exprs).drop("row_top")


def one_best_per_class(history: DataFrame) -> DataFrame:
    """Set the highest latest score per model and class to 1, including ties, and the rest to 0."""
    columns = score_columns(history)
    scores = get_latest_valid_scores(history)
    max_scores = sql.aggregate(
        scores, ["model"], {f"top_{name}": f"max({name})" for name in columns}
    )
    joined = lookup_join(
        scores, max_scores, ["model"], sized_like=history.select("model").distinct()
    )
    return joined.selectExpr(
        "model", "id", *[f"int({name} = top_{name}) AS {name}" for name in columns]
    )


def preview_latest_scores(history: DataFrame, n_rows: int = 30) -> DataFrame:
    """Return the latest rows for each model's ``n_rows`` lowest ids, numbered from 1 in ``row_no``.

    Ids are hashed into a few buckets per model. The bucket minimums are distinct, so the
    ``n_rows``-th smallest is an upper bound on the ids to return, and only rows within that bound
    are sorted or shuffled.
    """
    bucket_expr = f"pmod(xxhash64(id), {_BUCKETS_PER_ROW * max(n_rows, 1):d}) AS bucket"
    bucketed = history.selectExpr("model", "id", bucket_expr)
    min_ids = sql.aggregate(bucketed, ["model", "bucket"], {"last_id": "min(id)"})
    rank_expr = "row_number() OVER (PARTITION BY model ORDER BY last_id) AS place"
    bounds = (
        min_ids.selectExpr("model", "last_id", rank_expr)
        .filter(f"place = {n_rows:d}")
        .drop("place")
    )
    with_bounds = lookup_join(
        history, checkpoint_to_shared_dir(bounds), ["model"], "left"
    )
    candidates = with_bounds.filter("nvl(id <= last_id, true)").drop("last_id")
    row_no_expr = "row_number() OVER (PARTITION BY model ORDER BY id) AS row_no"
    ranked = latest_rows(candidates).selectExpr(
        "model", "id", row_no_expr, *score_columns(history)
    )
    return ranked.filter(f"row_no <= {n_rows:d}")


def _clamp_exprs(scores: DataFrame, epsilon: float) -> dict[str, str]:
    return {column: clamp(column, epsilon) for column in score_columns(scores)}


def _divide_by_row_sum(scores: DataFrame) -> DataFrame:
    normalized_exprs = {
        column: f"{column} / row_sum" for column in score_columns(scores)
    }
    return sql.with_exprs(scores, normalized_exprs).drop("row_sum")
