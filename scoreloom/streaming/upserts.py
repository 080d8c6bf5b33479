"""Streaming upserts that handle updated, late and duplicate score rows.

Each micro-batch is merged into a ``KeyedTable`` under its batch id, so replays are idempotent.
Invalid rows are stored too, because they must supersede older rows that arrive out of order.
"""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from scoreloom.functions import sql
from scoreloom.operators import grouping
from scoreloom.operators.blends import Blends, listed_models, product_blends
from scoreloom.operators.joins import lookup_join
from scoreloom.operators.scores import (
    latest_rows,
    normalize,
    filter_by_models,
    filter_valid_scores,
)
from scoreloom.runtime import checkpoint_to_shared_dir
from scoreloom.schema import score_columns
from scoreloom.sources.folders import Folder
from scoreloom.sources.keyed_table import KeyedTable
from scoreloom.streaming.queries import start, start_with_lookup


def start_submission_upserts(
    scores: DataFrame, template: DataFrame, out: Folder, interval: str | None = None
) -> StreamingQuery:
    """Upsert each model's latest scores for the template's ids; see ``current_submissions``."""

    def start_query(ids_df: DataFrame) -> StreamingQuery:
        def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
            is_small = batch_df.count() <= grouping.TASK_ROWS
            updates_df = (
                latest_rows(batch_df).join(ids_df, "id")
                if is_small
                else _filter_by_ids(batch_df, ids_df)
            )
            _score_table(out).merge(f"batch-{batch_id}", updates_df, unique=is_small)

        return start(scores.writeStream.foreachBatch(upsert_batch), out, interval)

    return start_with_lookup(template.select("id"), start_query)


def current_submissions(out: Folder) -> DataFrame:
    """Read the probabilities for each model and id whose latest row is valid."""
    return normalize(filter_valid_scores(_score_table(out).read()))


def start_product_blend_upserts(
    scores: DataFrame, blends: Blends, out: Folder, interval: str | None = None
) -> StreamingQuery:
    """Upsert each blend's product of the member scores received so far; see ``current_blends``.

    The query's state holds the latest row of every listed model for each id. A batch looks up only
    its own ids and writes only the changed blend rows, so its cost does not grow with the table.
    The state schema depends on the model lists, so changing them requires a new output folder.
    """

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        blended_df = product_blends(batch_df, blends, also={"changed": "any(changed)"})
        updates_df = blended_df.filter("changed").selectExpr(
            "* EXCEPT (changed)", f"{batch_id}L AS batch_no"
        )
        was_merged = _blend_table(out).merge(
            f"batch-{batch_id}", updates_df, unique=True
        )
        if not (was_merged and blends):
            # Force evaluation of the unread batch: Spark only commits state as it is consumed.
            batch_df.write.format("noop").mode("append").save()

    member_scores_df = _get_latest_for_updated_ids(scores, listed_models(blends))
    writer = member_scores_df.writeStream.outputMode("update").foreachBatch(
        upsert_batch
    )
    return start(writer, out, interval, growing_state=True)


def current_blends(out: Folder) -> DataFrame:
    """Read the current blends; ``complete`` flags rows that have scores from all their members.

    A row with no valid members left stays in the stored table as a tombstone for older versions.
    """
    return _blend_table(out).read().filter("n_present > 0").drop("batch_no")


def _filter_by_ids(scores: DataFrame, ids_df: DataFrame) -> DataFrame:
    """Keep the rows whose id is in ``ids_df``.

    Unmatched ids are usually few, in which case anti-joining on them avoids shuffling the scores.
    """
    unmatched_ids_df = checkpoint_to_shared_dir(
        scores.select("id").distinct().join(ids_df, "id", "anti")
    )
    return lookup_join(
        scores.filter("id IS NOT NULL"), unmatched_ids_df, ["id"], "anti"
    )


def _get_latest_for_updated_ids(scores: DataFrame, models: list[str]) -> DataFrame:
    """Return every model's latest row for each id in a micro-batch.

    Rows from the current batch are flagged as ``changed``. In a stream, ``current_timestamp()`` is
    the batch timestamp, which stays the same on replay.
    """
    score_cols = score_columns(scores)
    models_expr = sql.string_array(models)
    indexed_df = filter_by_models(scores, models).selectExpr(
        "id",
        f"array_position({models_expr}, model) - 1 AS place",
        f"struct(written_at, current_timestamp() AS arrived_at, {', '.join(score_cols)}) AS row",
    )
    latest_exprs = [
        f"max(row) FILTER (WHERE place = {index})"
        for index in range(max(len(models), 1))
    ]
    return (
        sql.aggregate(indexed_df, ["id"], {"rows": sql.array(latest_exprs)})
        .selectExpr("id", "posexplode_outer(rows) AS (place, row)")
        .filter("row IS NOT NULL")
        .selectExpr("id", f"get({models_expr}, place) AS model", "row.*")
        .selectExpr(
            "id", "model", "arrived_at = current_timestamp() AS changed", *score_cols
        )
    )


def _score_table(out: Folder) -> KeyedTable:
    return KeyedTable(out / "scores")


def _blend_table(out: Folder) -> KeyedTable:
    return KeyedTable(out / "blends", keys=("blend", "id"), order="batch_no")
