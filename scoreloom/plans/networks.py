"""Queries that score with, evaluate and continue training the saved networks."""

from pyspark.sql import DataFrame, SparkSession

from scoreloom.jobs import networks
from scoreloom.jobs.ensembles import sum_saved_networks
from scoreloom.jobs.inputs import TrainingData
from scoreloom.ml.network import Network
from scoreloom.ml.saved_networks import list_parameters, read_networks
from scoreloom.schema import CLASSES
from scoreloom.sources.folders import Folder
from scoreloom.sources.tables import read_table


def saved_network_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each network, save it to a model directory, and return the reloaded parameters."""
    output_dir = Folder.for_run(spark, "networks")
    networks.store_layers(read_table(spark, data_dir, "network_layers"), output_dir)
    return list_parameters(networks.load_layers(output_dir))


def score_saved_networks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each network's raw outputs for the valid test items."""
    train = read_table(spark, data_dir, "train_counts")
    test = read_table(spark, data_dir, "test_counts")
    output_dir = Folder.for_run(spark, "network-scores")
    return networks.score_with_networks(
        _load_networks(spark, data_dir), train, test, CLASSES, output_dir
    )


def saved_network_losses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each network's log loss on the labelled items, starting from their raw counts."""
    train = read_table(spark, data_dir, "train_counts")
    losses = networks.compute_network_losses(
        _load_networks(spark, data_dir), train, CLASSES
    )
    return losses.select("network", "n_rows", "raw_logloss", "logloss")


def saved_network_ensemble(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the sum of all networks' probabilities as one submission."""
    data = TrainingData.from_tables(spark, data_dir)
    output_dir = Folder.for_run(spark, "network-sum")
    return sum_saved_networks(data, _load_networks(spark, data_dir), output_dir)


def continue_network_training(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run ten full-batch gradient steps on each network, save it, and return its error per step."""
    train = read_table(spark, data_dir, "train_counts")
    output_dir = Folder.for_run(spark, "continued")
    return networks.continue_training(
        _load_networks(spark, data_dir), train, CLASSES, output_dir
    )


def _load_networks(spark: SparkSession, data_dir: str) -> dict[str, Network]:
    return read_networks(read_table(spark, data_dir, "network_layers"))
