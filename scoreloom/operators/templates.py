"""Operators that join scores to a template, the table of ids required in a submission."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from scoreloom.functions import sql
from scoreloom.operators.grouping import aggregate_high_cardinality
from scoreloom.operators.scores import valid_scores_condition, get_latest_scores
from scoreloom.schema import score_columns


def match_template(
    history: DataFrame, template: DataFrame, models: Sequence[str]
) -> DataFrame:
    """Return each model's latest scores, plus a row of null scores for each missing template id.

    ``scored`` is false for the added rows, and ``expected`` is false for ids not in the template.
    """
    expected_keys = template.selectExpr(
        f"explode({sql.string_array(models)}) AS model", "id", "true AS expected"
    )
    scores = get_latest_scores(history).selectExpr("*", "true AS scored")
    return scores.join(expected_keys, ["model", "id"], "full").selectExpr(
        "model",
        "id",
        "scored IS NOT NULL AS scored",
        *score_columns(history),
        "expected IS NOT NULL AS expected",
    )


def align_test_split_to_template(scores: DataFrame, template: DataFrame) -> DataFrame:
    """Return train scores plus test scores for exactly the template's ids, null where unscored."""
    expected_ids = template.selectExpr("'test' AS split", "id")
    test_scores = expected_ids.join(
        scores.filter("split = 'test'").drop("split"), "id", "left"
    )
    return scores.filter("split = 'train'").unionByName(test_scores)


def template_coverage(history: DataFrame, template: DataFrame) -> DataFrame:
    """Count missing, extra and invalid ids per model, and flag models with none as ``complete``."""
    per_id = aggregate_high_cardinality(
        history.selectExpr(
            "model", "id", "written_at", f"{valid_scores_condition(history)} AS sound"
        ),
        ["model", "id"],
        {"n_rows": "count(*)", "sound": "max_by(sound, written_at)"},
        dealt_by=["id"],
    )
    per_model = sql.aggregate(
        per_id.join(template.selectExpr("id", "true AS expected"), "id", "left"),
        ["model"],
        {
            "n_rows": "sum(n_rows)",
            "n_ids": "count(*)",
            "n_missing": f"{template.count()} - count(expected)",
            "n_extra": "count_if(expected IS NULL)",
            "n_invalid": "count_if(expected AND NOT sound)",
        },
    )
    return per_model.selectExpr("*", "n_missing + n_extra + n_invalid = 0 AS complete")
