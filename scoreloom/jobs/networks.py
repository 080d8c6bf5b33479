"""Jobs for saved networks, which expect TF-IDF features fitted on the training counts."""

from collections.abc import Mapping, Sequence

import numpy as np
from pyspark.sql import DataFrame

from scoreloom.ml import saved_networks
from scoreloom.ml.features import TfIdf
from scoreloom.ml.network import Network
from scoreloom.ml.shards import sharded
from scoreloom.ml.training import run_gradient_descent
from scoreloom.operators.datasets import (
    pack_features,
    set_aside,
    usable,
    filter_known_classes,
)
from scoreloom.operators.losses import logloss
from scoreloom.runtime import (
    run_concurrently,
    create_local_df,
    persisted,
    spread,
    fits_in_cache,
)
from scoreloom.schema import feature_columns
from scoreloom.sources.folders import Folder
from scoreloom.sources.submissions import write_submissions


def fit_training_tfidf(train: DataFrame) -> TfIdf:
    """Fit TF-IDF on all valid items in a count table, regardless of label."""
    return TfIdf.fit(usable(pack_features(train)), len(feature_columns(train)))


def build_network_inputs(train: DataFrame, counts: DataFrame) -> DataFrame:
    """Transform the valid items in ``counts`` into the features that saved networks expect."""
    return fit_training_tfidf(train).transform(spread(usable(pack_features(counts))))


def store_layers(layers: DataFrame, out: Folder) -> None:
    """Validate a layer table and publish it with one partition directory per network.

    The partition value is a sanitized prefix of the network name followed by the name's MD5 hash.
    """
    saved_networks.validate_layers(layers)
    partition_expr = (
        "left(regexp_replace(network, '[^A-Za-z0-9_]', ''), 40) || '-' || md5(network)"
    )
    with out.publish() as version:
        (version / "models").write_table(
            layers.selectExpr("*", f"{partition_expr} AS model"), "model"
        )


def load_layers(out: Folder) -> DataFrame:
    """Load the latest layer table that ``store_layers`` published in ``out``."""
    return (
        (out.current() / "models").read_table(saved_networks.LAYER_SCHEMA).drop("model")
    )


def score_with_networks(
    networks: Mapping[str, Network],
    train: DataFrame,
    test: DataFrame,
    classes: Sequence[str],
    out: Folder,
) -> DataFrame:
    """Publish each network's raw outputs for the test items as CSV, and report rejected items."""
    scores = saved_networks.score_networks(
        build_network_inputs(train, test), networks, len(classes)
    )
    with out.publish() as version:
        saved_scores, _ = run_concurrently(
            out.spark,
            [
                lambda: (version / "scores").write_table(scores),
                lambda: version.write_reports(set_aside=set_aside(pack_features(test))),
            ],
        )
        write_submissions(
            saved_scores, "network", list(networks), version / "submissions", classes
        )
    return saved_scores


def compute_network_losses(
    networks: Mapping[str, Network], train: DataFrame, classes: Sequence[str]
) -> DataFrame:
    """Compute each network's log loss on the labelled items, with and without normalization."""
    items = filter_known_classes(build_network_inputs(train, train), classes).select(
        "code", "features"
    )
    losses_df = logloss(
        saved_networks.score_networks(items, networks, len(classes)), ["network"]
    )
    names_df = create_local_df(train.sparkSession, zip(networks), "network STRING")
    return names_df.join(losses_df, "network", "left").fillna({"n_rows": 0})


def continue_training(
    networks: Mapping[str, Network],
    train: DataFrame,
    classes: Sequence[str],
    out: Folder,
    n_steps: int = 10,
    learning_rate: float = 0.1,
) -> DataFrame:
    """Run full-batch gradient descent on the labelled items and publish the updated networks.

    Returns each network's error after 0, 1, ... steps, or no rows if there are no labelled items.
    """
    history = []
    labelled = filter_known_classes(build_network_inputs(train, train), classes)
    with (
        persisted(labelled, fits_in_cache(train)) as items,
        sharded(items, len(feature_columns(train))) as shards,
    ):
        if shards.n_rows:
            networks, history = run_gradient_descent(
                networks, shards, np.eye(len(classes)), n_steps, learning_rate
            )
    store_layers(saved_networks.to_layer_table(out.spark, networks), out)
    return create_local_df(out.spark, history, "network STRING, step INT, error DOUBLE")
