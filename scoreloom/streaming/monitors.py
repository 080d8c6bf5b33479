"""Streaming aggregations, published as a complete snapshot after every micro-batch.

The aggregates are stored in the query's checkpointed state, so a batch replayed after a failure
publishes the same metrics without double-counting rows.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from scoreloom.functions import sql
from scoreloom.ml.features import FeatureChain, TfIdf
from scoreloom.operators.datasets import pack_features, usable, filter_known_classes
from scoreloom.operators.losses import row_loss
from scoreloom.operators.scores import normalize
from scoreloom.runtime import create_local_df
from scoreloom.schema import feature_columns, score_columns
from scoreloom.sources.folders import Folder
from scoreloom.streaming.queries import start, start_with_lookup, deduplicate_stream

# Build the timestamp from its fields because ``date_trunc`` depends on the session time zone.
_HOUR_START = """make_timestamp_ntz(
    year(written_at), month(written_at), day(written_at), hour(written_at), 0, 0
)"""


def latest_figures(out: Folder) -> DataFrame:
    """Read the latest metrics published by the monitor writing to ``out``."""
    return (out.current() / "figures").read_table()


def monitor_class_totals(
    scores: DataFrame, out: Folder, interval: str | None = None
) -> StreamingQuery:
    """Track row counts, invalid row counts and class probability sums per model and clock hour."""
    score_cols = score_columns(scores)
    normalized_df = normalize(deduplicate_stream(scores, ["id", "model", "written_at"]))
    count_exprs = {
        "n_rows": "count(*)",
        "n_invalid": f"count_if({score_cols[0]} IS NULL)",
    }
    totals_df = sql.aggregate(
        normalized_df.selectExpr("*", f"{_HOUR_START} AS hour_start"),
        ["model", "hour_start"],
        count_exprs | {name: f"sum(nvl({name}, 0D))" for name in score_cols},
    )
    return start(
        _build_snapshot_writer(totals_df, _write_metrics, out),
        out,
        interval,
        growing_state=True,
    )


def monitor_logloss(
    scores: DataFrame,
    labelled: DataFrame,
    classes: Sequence[str],
    out: Folder,
    interval: str | None = None,
) -> StreamingQuery:
    """Track each model's running log loss against a static labelled table.

    Invalid rows and rows for items without a known class are counted in ``n_skipped``.
    """
    is_evaluable = f"code IS NOT NULL AND {score_columns(scores)[0]} IS NOT NULL"
    count_exprs = {"n_rows": "count(loss)", "n_skipped": "count_if(loss IS NULL)"}

    def start_query(labels_df: DataFrame) -> StreamingQuery:
        df = normalize(deduplicate_stream(scores, ["id", "model"])).join(
            labels_df, "id", "left"
        )
        df = df.selectExpr("model", f"if({is_evaluable}, {row_loss(df)}, NULL) AS loss")
        loss_df = sql.aggregate(df, ["model"], count_exprs | {"logloss": "avg(loss)"})
        return start(
            _build_snapshot_writer(loss_df, _write_metrics, out),
            out,
            interval,
            growing_state=True,
        )

    return start_with_lookup(
        filter_known_classes(labelled, classes).select("id", "code"), start_query
    )


def monitor_idf(
    counts: DataFrame, out: Folder, interval: str | None = None
) -> StreamingQuery:
    """Track each feature's inverse document frequency over the valid items seen so far.

    The state is one counter per feature. Each published version also loads as a ``FeatureChain``.
    """
    n_features = len(feature_columns(counts))

    def write_weights(frequencies_df: DataFrame, version: Folder) -> None:
        doc_freqs = dict(frequencies_df.collect())
        n_rows, *n_nonzero = (
            doc_freqs.get(feature, 0) for feature in range(n_features + 1)
        )
        tfidf = TfIdf.from_frequencies(n_rows, n_nonzero)
        FeatureChain([tfidf]).save(version)
        rows = [
            (index + 1, n_rows, n_nonzero[index], idf)
            for index, idf in enumerate(tfidf.idf)
        ]
        schema = "feature INT, n_rows BIGINT, n_nonzero BIGINT, idf DOUBLE"
        _write_metrics(create_local_df(out.spark, rows, schema), version)

    # Prepend a constant feature at index 0, so its frequency is the total number of items.
    explode_expr = "posexplode(concat(array(1), features)) AS (feature, value)"
    nonzero_df = (
        usable(pack_features(counts)).selectExpr(explode_expr).filter("value != 0")
    )
    frequencies_df = nonzero_df.groupBy("feature").count()
    return start(
        _build_snapshot_writer(frequencies_df, write_weights, out), out, interval
    )


def _write_metrics(figures: DataFrame, version: Folder) -> None:
    (version / "figures").write_table(figures)


def _build_snapshot_writer(
    aggregated_df: DataFrame, write_fn: Callable[[DataFrame, Folder], None], out: Folder
) -> DataStreamWriter:
    def publish_batch(batch_df: DataFrame, batch_id: int) -> None:
        with out.publish(f"batch-{batch_id}") as version:
            write_fn(batch_df, version)

    return aggregated_df.writeStream.outputMode("complete").foreachBatch(publish_batch)
