"""Distributed and in-memory connected components."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vialflow.sources.workspace import materialize, materialize_with_metrics


def connected_components(edges: DataFrame) -> DataFrame:
    """Return each ``node`` with its ``component``, the smallest id reachable via ``edges`` (two id columns).

    The smallest node of each component is omitted. Large-star and small-star steps (Kiveris et al., 2014)
    alternate until only stars remain; the iteration count is roughly logarithmic in the longest path. Adjacency
    lists are never collected: minima are aggregated, and AQE splits the skewed joins of high-degree nodes.
    """
    oriented_edges = (
        edges.toDF("a", "b")
        .filter("a != b")
        .selectExpr("greatest(a, b) AS high", "least(a, b) AS low")
    )
    current_edges = materialize(oriented_edges.distinct())
    while True:
        neighbors = current_edges.selectExpr(
            "stack(2, high, low, low, high) AS (node, other)"
        )
        node_stats = neighbors.groupBy("node").agg(
            F.min(F.least("node", "other")).alias("lowest"),
            ((F.min("other") < F.col("node")) & (F.count("*") > 1)).alias("unsettled"),
        )
        nodes, metrics = materialize_with_metrics(
            node_stats, unsettled=F.count_if("unsettled")
        )
        if not metrics.get("unsettled"):
            return current_edges.toDF("node", "component")
        large_star = current_edges.join(nodes, F.col("low") == F.col("node")).select(
            "high", F.col("lowest").alias("low")
        )
        current_edges = _small_star(materialize(large_star))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbors to the smallest of them."""
    min_neighbors = materialize(edges.groupBy("high").agg(F.min("low").alias("lowest")))
    new_edges = edges.join(min_neighbors, "high").selectExpr(
        "if(low = lowest, high, low) AS high", "lowest AS low"
    )
    return materialize(new_edges.distinct())


def local_connected_components(n_nodes: int, edges: np.ndarray) -> np.ndarray:
    """Return the smallest node reachable from each node, given an in-memory (2, n_edges) array of node indices."""
    labels = np.arange(n_nodes)
    while edges.size:
        np.minimum.at(labels, edges.max(axis=0), edges.min(axis=0))
        while (labels[labels] != labels).any():
            labels = labels[labels]
        edges = labels[edges]
        edges = edges[:, edges[0] != edges[1]]
    return labels
