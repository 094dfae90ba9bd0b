"""Compute connected components by alternating large-star and small-star steps.

The algorithm is from Kiveris et al., "Connected Components in MapReduce and Beyond" (SoCC 2014). Each iteration
shortens paths by a constant factor and never adds edges. A node's neighbours are only ever aggregated to
their minimum, so neither a long path nor a large component ends up in one task.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from playmart.folders import create_scratch_dir
from playmart.operators.skew import prepare_for_skew_join


def connected_components(edge_list: DataFrame) -> DataFrame:
    """Map each `node` of a two-column undirected edge list to its `component`, identified by its smallest node.

    Root nodes and isolated nodes are omitted from the result, as each is its own component id.
    """
    edges = (
        edge_list.toDF("a", "b")
        .filter("a <> b")
        .selectExpr("greatest(a, b) AS high", "least(a, b) AS low")
    )
    folder = create_scratch_dir(edge_list.sparkSession, "links")
    edges = folder.keep(edges.distinct())
    while not _is_star_forest(edges):
        previous_folder = folder
        folder = create_scratch_dir(edge_list.sparkSession, "links")
        edges = folder.keep(_small_star(_large_star(edges)))
        previous_folder.remove()
    return edges.toDF("node", "component")


def _min_neighbours(edges: DataFrame, node_col: str) -> DataFrame:
    return prepare_for_skew_join(
        edges.groupBy(col("high").alias(node_col)).agg(F.min("low").alias("lowest"))
    )


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    joined = edges.join(_min_neighbours(edges, "low"), "low", "left")
    return joined.selectExpr("high", "coalesce(lowest, low) AS low")


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to their minimum."""
    joined = edges.join(_min_neighbours(edges, "high"), "high")
    return joined.selectExpr(
        "IF(low = lowest, high, low) AS high", "lowest AS low"
    ).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Check for convergence: every node with a smaller neighbour has exactly one edge."""
    endpoints = edges.selectExpr("stack(2, high, true, low, false) AS (node, is_high)")
    return (
        endpoints.groupBy("node")
        .agg(expr("any(is_high) AND count(*) > 1 AS tangled"))
        .filter("tangled")
        .isEmpty()
    )
