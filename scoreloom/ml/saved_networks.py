"""Persist networks as a table with one row per layer, and score items with many networks at once.

With zero-based indices, the weight from input ``i`` to unit ``j`` is ``weights[j * n_in + i]``.
``bias`` is null for a layer without biases; ``slope`` is null unless the layer is a steep sigmoid.
"""

from collections.abc import Mapping, Sequence
from itertools import groupby

import numpy as np
from pyspark.sql import DataFrame, Row, SparkSession

from scoreloom.functions import sql
from scoreloom.functions.probabilities import is_finite
from scoreloom.matrices import map_features
from scoreloom.ml.network import ACTIVATIONS, Layer, Network
from scoreloom.runtime import create_local_df
from scoreloom.schema import numbered_columns
from scoreloom.sources.folders import Folder

LAYER_SCHEMA = (
    "network STRING, layer INT, n_in INT, n_out INT, activation STRING, slope DOUBLE,"
    " weights ARRAY<DOUBLE>, bias ARRAY<DOUBLE>"
)
# Every scoring task holds all networks in memory; this many weights take 200 MB.
MAX_WEIGHTS = 25_000_000


def read_networks(layers_df: DataFrame) -> dict[str, Network]:
    """Validate a layer table and deserialize its networks, ordered by name."""
    n_weights = layers_df.selectExpr("nvl(sum(size(weights)), 0)").first()[0]
    if n_weights > MAX_WEIGHTS:
        raise ValueError(
            f"{n_weights:,} weights are too many at once; select fewer networks"
        )
    validate_layers(layers_df)
    rows = sorted(layers_df.collect(), key=lambda row: (row.network, row.layer))
    by_network = groupby(rows, lambda row: row.network)
    return {
        name: _assemble_network(list(layer_rows)) for name, layer_rows in by_network
    }


def validate_layers(layers_df: DataFrame) -> None:
    """Raise ``ValueError`` if any network is malformed, without collecting weights to the driver."""
    window = "OVER (PARTITION BY network ORDER BY layer)"
    parameters_expr = "concat(weights, nvl(bias, array()))"
    rules = {
        "belongs to no network": "network IS NOT NULL",
        "is repeated, or one before it is missing": f"layer = row_number() {window}",
        "does not take the inputs it is given": f"n_in = nvl(lag(n_out) {window}, n_in)",
        "has the wrong number of weights": "n_weights = bigint(n_in) * n_out",
        "has the wrong number of biases": "nvl(n_biases, n_out) = n_out",
        "has an unknown activation": sql.is_in("activation", ACTIVATIONS),
        "needs a slope": "activation != 'steep_sigmoid' OR slope IS NOT NULL",
        "has parameters that are not finite": "is_finite",
    }
    cases = (
        f"WHEN ({rule}) IS NOT TRUE THEN {sql.string(message)}"
        for message, rule in rules.items()
    )
    checked_df = layers_df.selectExpr(
        "* EXCEPT (weights, bias)",
        "array_size(weights) AS n_weights",
        "array_size(bias) AS n_biases",
        f"forall({parameters_expr}, value -> {is_finite('value')}) AS is_finite",
    ).selectExpr("network", "layer", f"CASE {' '.join(cases)} END AS fault")
    if (
        violation := checked_df.filter("fault IS NOT NULL")
        .orderBy("network", "layer")
        .first()
    ):
        raise ValueError(
            f"network {violation.network!r}, layer {violation.layer} {violation.fault}"
        )


def to_layer_table(spark: SparkSession, networks: Mapping[str, Network]) -> DataFrame:
    """Serialize networks to a layer table that round-trips exactly through ``read_networks``."""
    rows = []
    for name, network in networks.items():
        layer_params = zip(network.layers, network.split(network.parameters))
        for layer_number, (layer, (weights, bias)) in enumerate(layer_params, 1):
            n_out, n_in = weights.shape
            layer_spec = (n_in, n_out, layer.activation, layer.slope)
            rows.append((name, layer_number, *layer_spec, weights.ravel(), bias))
    return create_local_df(spark, rows, LAYER_SCHEMA)


def save_networks(networks: Mapping[str, Network], folder: Folder) -> None:
    """Write the networks' layer table, which is small enough to coalesce into a single file."""
    (folder / "layers").write_table(to_layer_table(folder.spark, networks).coalesce(1))


def load_layers(spark: SparkSession, folders: Sequence[Folder]) -> DataFrame:
    """Read the layer tables saved in the folders into one DataFrame."""
    paths = [(folder / "layers").path for folder in folders]
    return spark.read.schema(LAYER_SCHEMA).parquet(*paths)


def list_parameters(layers_df: DataFrame) -> DataFrame:
    """Explode a layer table into one row per weight and bias.

    ``unit`` and ``input_no`` are one-based; a bias has ``input_no`` 0.
    """
    exploded_df = layers_df.selectExpr(
        "network",
        "layer",
        "n_in",
        "n_in * n_out AS n_weights",
        "activation",
        "slope",
        "posexplode(concat(weights, nvl(bias, array()))) AS (pos, value)",
    )
    return exploded_df.selectExpr(
        "network",
        "layer",
        "int(if(pos < n_weights, pos DIV n_in, pos - n_weights)) + 1 AS unit",
        "if(pos < n_weights, pos % n_in + 1, 0) AS input_no",
        "activation",
        "slope",
        "value",
    )


def score_networks(
    items_df: DataFrame, networks: Mapping[str, Network], n_classes: int
) -> DataFrame:
    """Compute the raw outputs per item and ``network`` in a single pass. Supports streaming."""
    if mismatched := [
        name for name, net in networks.items() if net.layers[-1].width != n_classes
    ]:
        raise ValueError(f"networks {mismatched} do not have {n_classes} outputs")
    network_list = list(networks.values())

    def predict_all(features: np.ndarray) -> np.ndarray:
        return np.hstack(
            [features[:, :0], *[network.outputs(features) for network in network_list]]
        )

    passthrough_cols = [name for name in items_df.columns if name != "features"]
    scored_df = map_features(items_df, predict_all).selectExpr(
        *passthrough_cols,
        "features AS outputs",
        f"posexplode({sql.string_array(networks)}) AS (place, network)",
    )
    return scored_df.selectExpr(
        "network",
        *passthrough_cols,
        *[
            f"outputs[place * {n_classes} + {code}] AS {column}"
            for code, column in enumerate(numbered_columns("class", n_classes))
        ],
    )


def _assemble_network(rows: Sequence[Row]) -> Network:
    layers = (
        Layer(row.n_out, row.activation, row.slope, row.bias is not None)
        for row in rows
    )
    parameters = np.concatenate(
        [row.weights + (row.bias or []) for row in rows], dtype=np.float64
    )
    return Network(rows[0].n_in, tuple(layers), parameters)
