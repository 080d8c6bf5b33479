"""Feed-forward network learners for one-hot classification and regression on the class code."""

from __future__ import annotations

from collections.abc import Sequence
from contextlib import AbstractContextManager
from dataclasses import dataclass, field, replace

import numpy as np
from pyspark.sql import DataFrame, SparkSession

from scoreloom.functions import sql
from scoreloom.matrices import RowFunction, map_features
from scoreloom.ml.journal import CheckpointStore
from scoreloom.ml.network import Layer, Network
from scoreloom.ml.saved_networks import load_layers, read_networks, save_networks
from scoreloom.ml.shards import Shards, sharded
from scoreloom.ml.training import EpochMetrics, TrainingConfig, select_best_epoch, train
from scoreloom.operators.splits import uniform_hash_expr
from scoreloom.runtime import create_local_df
from scoreloom.schema import numbered_columns
from scoreloom.sources.folders import Folder

# Sentinel output layer width: one unit per class, resolved at fit time.
PER_CLASS = 0


@dataclass(frozen=True)
class NetworkLearner:
    """Trains a feed-forward network. The last entry of ``layers`` is the output layer.

    An output width of ``PER_CLASS`` fits one-hot targets; a width of 1 regresses the class code.
    ``journal`` stores checkpoints so that an interrupted fit can resume. It does not affect the
    result, so it is excluded from ``repr`` and comparisons.
    """

    layers: Sequence[Layer]
    training: TrainingConfig
    journal: CheckpointStore | None = field(default=None, repr=False, compare=False)

    def __post_init__(self) -> None:
        if self.layers[-1].width not in (PER_CLASS, 1):
            raise ValueError("the output layer's width must be PER_CLASS or 1")
        if self.training.cross_entropy and self.layers[-1].activation != "softmax":
            raise ValueError("cross-entropy needs a softmax output layer")

    @property
    def held_out(self) -> str:
        """SQL predicate on ``id`` that selects the holdout rows, used only for early stopping."""
        return f"{uniform_hash_expr(self.training.seed)} < {sql.double(self.training.holdout)}"

    def fit(self, items_df: DataFrame, n_features: int, n_classes: int) -> NetworkModel:
        with self.shard(items_df, n_features) as shards:
            return self.fit_shards(shards, n_features, n_classes)

    def shard(
        self, items_df: DataFrame, n_features: int, prepare: RowFunction | None = None
    ) -> AbstractContextManager[Shards]:
        """Shard the items as float32, which halves training time. Scoring uses float64."""
        layout = self.training.layout
        return sharded(
            items_df, n_features, self.held_out, np.float32, layout, prepare=prepare
        )

    def fit_shards(
        self, shards: Shards, n_features: int, n_classes: int
    ) -> NetworkModel:
        *hidden_layers, output_layer = self.layers
        targets = (
            np.eye(n_classes)
            if output_layer.width == PER_CLASS
            else np.arange(n_classes)[:, None]
        )
        layers = [*hidden_layers, replace(output_layer, width=targets.shape[1])]
        initial_network = Network.random(n_features, layers, self.training.seed)
        return NetworkModel(
            *train(initial_network, shards, targets, self.training, self.journal)
        )


@dataclass(frozen=True)
class NetworkModel:
    """A fitted network and, if it was trained with a holdout set, its per-epoch metrics."""

    network: Network
    history: Sequence[EpochMetrics] = ()

    @classmethod
    def uniform(cls, n_features: int, n_classes: int) -> NetworkModel:
        """Return a model that predicts equal class probabilities, for an empty training set."""
        return cls(
            Network.random(n_features, [Layer(n_classes, "softmax")], seed=0).blank()
        )

    def transform(
        self, items_df: DataFrame, prepare: RowFunction = np.asarray
    ) -> DataFrame:
        """Replace ``features`` with the raw outputs: class columns, or ``score`` for a regressor.

        ``prepare`` preprocesses the features before the forward pass.
        """
        width = self.network.layers[-1].width
        predict = self.network.outputs
        columns = numbered_columns("class", width) if width > 1 else ["score"]
        scored_df = map_features(items_df, lambda features: predict(prepare(features)))
        return sql.expand_array_column(scored_df, "features", columns)

    def learning_curve(self, spark: SparkSession) -> DataFrame:
        """Return the errors per completed epoch; ``kept`` marks the epoch whose weights are used."""
        rows = [
            (*metrics, metrics == select_best_epoch(self.history))
            for metrics in self.history
        ]
        schema = "epoch INT, fit_error DOUBLE, holdout_error DOUBLE, kept BOOLEAN"
        return create_local_df(spark, rows, schema)

    def save(self, folder: Folder) -> None:
        save_networks({"network": self.network}, folder)

    @classmethod
    def load(cls, folder: Folder) -> NetworkModel:
        (network,) = read_networks(load_layers(folder.spark, [folder])).values()
        return cls(network)
