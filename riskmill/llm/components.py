"""Distributed connected components for graphs too large for a single machine."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskmill.llm.corpus import stored
from riskmill.operators.joins import join_lookup


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each non-root ``node`` to its ``component``, identified by its smallest node (the root).

    ``edges`` has the columns ``high`` and ``low``, with high > low. Large-star and small-star steps
    (Kiveris et al., 2014) alternate until the graph is a star forest. Neither step increases the
    edge count or collects adjacency lists: each is a per-node minimum followed by a join, which is
    salted for high-degree nodes.
    """
    edges = stored(edges)
    while not _is_star_forest(edges):
        edges = stored(_small_star(_large_star(edges)))
    return edges.select(F.col("high").alias("node"), F.col("low").alias("component"))


def reduce_to_star_edges(
    left: np.ndarray, right: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Reduce a batch of edges to at most one (high, low) edge per node, preserving components."""
    nodes, edges = np.unique(np.stack([left, right]), return_inverse=True)
    edges = edges.reshape(2, -1)
    parent = np.arange(len(nodes))
    while (edges := edges[:, edges[0] != edges[1]]).size:
        np.minimum.at(parent, edges.max(axis=0), edges.min(axis=0))
        while (parent != (grandparent := parent[parent])).any():
            parent = grandparent
        edges = parent[edges]
    is_leaf = parent != np.arange(len(nodes))
    return nodes[is_leaf], nodes[parent[is_leaf]]


def _large_star(edges: DataFrame) -> DataFrame:
    """Replace each edge's low endpoint with that node's minimum neighbour, if smaller."""
    min_neighbours = (
        edges.groupBy("high").agg(F.min("low").alias("target")).toDF("low", "target")
    )
    joined = join_lookup(edges, min_neighbours, ["low"], salt_by="high", how="left")
    return joined.select("high", F.coalesce("target", "low").alias("low"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its minimum neighbour."""
    min_neighbours = edges.groupBy("high").agg(F.min("low").alias("target"))
    new_high = F.when(F.col("low") == F.col("target"), F.col("high")).otherwise(
        F.col("low")
    )
    joined = join_lookup(edges, min_neighbours, ["high"], salt_by="low")
    return joined.select(
        new_high.alias("high"), F.col("target").alias("low")
    ).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree 1."""
    nodes = edges.select(F.posexplode(F.array("low", "high")).alias("is_high", "node"))
    degrees = nodes.groupBy("node").agg(
        F.max("is_high").alias("is_high"), F.count("*").alias("links")
    )
    return degrees.filter("is_high = 1 AND links > 1").count() == 0
