"""Streaming inference with saved networks."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from scoreloom.ml.features import TfIdf
from scoreloom.ml.network import Network
from scoreloom.ml.saved_networks import score_networks
from scoreloom.operators.datasets import pack_features, set_aside, usable
from scoreloom.operators.scores import normalize
from scoreloom.sources.folders import Folder
from scoreloom.streaming.queries import start


def start_scoring_stream(
    counts: DataFrame,
    tfidf: TfIdf,
    networks: Mapping[str, Network],
    n_classes: int,
    out: Folder,
    interval: str | None = None,
) -> StreamingQuery:
    """Append each network's probabilities for every valid item, and quarantine invalid items.

    Both outputs share one file sink, whose log commits each batch atomically and exactly once.
    """
    items_df = pack_features(counts)
    scores_df = normalize(
        score_networks(tfidf.transform(usable(items_df)), networks, n_classes)
    )
    output_df = scores_df.unionByName(set_aside(items_df), allowMissingColumns=True)
    writer = output_df.writeStream.format("parquet").option("path", (out / "rows").path)
    return start(writer, out, interval)


def appended_scores(out: Folder) -> DataFrame:
    """Read the probabilities from all committed batches."""
    return (out / "rows").read_table().filter("reason IS NULL").drop("reason")


def read_quarantined_items(out: Folder) -> DataFrame:
    """Read the items that could not be scored from all committed batches."""
    return (
        (out / "rows").read_table().filter("reason IS NOT NULL").select("id", "reason")
    )
