"""Compute connected components by alternating large-star and small-star steps.

Based on Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). Each step is an aggregation and a join,
so a high-degree node's edges are combined map-side and its skewed join partition can be split. For a path graph, the
number of iterations is logarithmic in its length.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, explode, greatest, least, when

from footfall.operators.joins import join_lookup
from footfall.sources.scratch import RollingCheckpoint, checkpoint_rows


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` of the undirected edges ``(a, b)`` with the smallest node in its ``component``."""
    node = col("node")
    parent = col("parent")
    min_node = col("lowest")
    # Orient each edge from the larger node to the smaller one, its parent.
    initial_edges = checkpoint_rows(
        edges.select(
            greatest("a", "b").alias("node"), least("a", "b").alias("parent")
        ).distinct()
    )
    current_edges = initial_edges.filter(node != parent)
    checkpoint_neighbourhoods = RollingCheckpoint()
    checkpoint_edges = RollingCheckpoint()
    while True:
        neighbourhoods = checkpoint_neighbourhoods(
            _aggregate_neighbourhoods(current_edges)
        )
        if not neighbourhoods.filter((min_node < node) & (col("degree") > 1)).count():
            members = neighbourhoods.select(node, min_node).union(
                initial_edges.filter(node == parent)
            )
            return members.groupBy("node").agg(F.min(min_node).alias("component"))
        current_edges = checkpoint_edges(
            _small_star(_large_star(current_edges, neighbourhoods))
        )


def _aggregate_neighbourhoods(edges: DataFrame) -> DataFrame:
    """Return each node's ``degree`` and the minimum of the node and its neighbours as ``lowest``."""
    endpoints = edges.select(explode(array("node", "parent")).alias("node"), "parent")
    return endpoints.groupBy("node").agg(
        F.min("parent").alias("lowest"), count("*").alias("degree")
    )


def _large_star(edges: DataFrame, neighbourhoods: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the smallest node in its neighbourhood."""
    joined_df = join_lookup(
        edges, neighbourhoods.select(col("node").alias("parent"), "lowest"), ["parent"]
    )
    return joined_df.select("node", col("lowest").alias("parent")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and all its parents to the smallest of those parents."""
    joined_df = join_lookup(
        edges, edges.groupBy("node").agg(F.min("parent").alias("lowest")), ["node"]
    )
    child = when(col("parent") == col("lowest"), col("node")).otherwise(col("parent"))
    return joined_df.select(
        child.alias("node"), col("lowest").alias("parent")
    ).distinct()
