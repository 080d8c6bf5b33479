"""Distributed connected components, computed without collecting the graph to the driver."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count

from scoreloom.llm.workspace import Materializer


def connected_components(edges: DataFrame, store: Materializer) -> DataFrame:
    """Map each ``node`` to the smallest node in its component, returned as ``root``.

    Each input edge must point from a ``node`` to a smaller ``root``. Component roots get no output
    row. Following Kiveris et al. (2014), each iteration redirects a node's other edges to its
    smallest neighbour and then applies pointer jumping, which halves long chains. Edges are only
    aggregated with map-side combining and joined as materialised tables, so Spark can split
    skewed keys.
    """
    while True:
        endpoints = edges.unionByName(
            edges.selectExpr("root AS node", "bigint(NULL) AS root")
        )
        node_stats = endpoints.groupBy("node").agg(
            F.min("root").alias("least"), count("*").alias("n")
        )
        node_stats = store(node_stats.filter("least IS NOT NULL"))
        if node_stats.filter("n > 1").isEmpty():
            return node_stats.selectExpr("node", "least AS root")
        redirected = edges.join(node_stats, "node").selectExpr(
            "if(root = least, node, root) AS node", "least AS root"
        )
        with_grandparents = redirected.join(
            node_stats.selectExpr("node AS root", "least"), "root", "left"
        )
        edges = store(
            with_grandparents.selectExpr("node", "nvl(least, root) AS root").distinct()
        )


def with_roots(df: DataFrame, components: DataFrame) -> DataFrame:
    """Add the component ``root`` of each row's ``node``. A node without edges is its own root."""
    return df.join(components, "node", "left").withColumn(
        "root", coalesce("root", "node")
    )
