"""Connected components by alternating large-star and small-star steps.

The algorithm is from Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). It
never increases the edge count and needs few iterations even for long paths. Neighbors are never
collected into a list: each step is one min aggregation per node and one join.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, greatest, least

from tillhouse.operators.joins import join_null_safe
from tillhouse.storage.scratch import IterativeMaterializer


def connected_components(edges: DataFrame) -> DataFrame:
    """Return (node, component) for a two-column edge list. A component's ID is its smallest node.

    That smallest node is omitted from the result, as are nodes with no edge to another node.
    """
    node_cols = edges.columns
    oriented = edges.select(
        greatest(*node_cols).alias("high"), least(*node_cols).alias("low")
    )
    checkpoint = IterativeMaterializer()
    edges = checkpoint(oriented.where("high > low").distinct())
    while not _is_star_forest(edges):
        edges = checkpoint(_small_star(_large_star(edges)))
    return edges.selectExpr("high AS node", "low AS component")


def _find_min_neighbors(edges: DataFrame, node_alias: str) -> DataFrame:
    return edges.groupBy(col("high").alias(node_alias)).agg(
        F.min("low").alias("lowest")
    )


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbors to the smallest node in its neighborhood."""
    joined = join_null_safe(edges, _find_min_neighbors(edges, "low"), ["low"], "left")
    return joined.selectExpr("high", "coalesce(lowest, low) AS low").distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbors to the smallest of them."""
    joined = join_null_safe(edges, _find_min_neighbors(edges, "high"), ["high"])
    return joined.selectExpr(
        "if(low = lowest, high, low) AS high", "lowest AS low"
    ).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbor has exactly one edge."""
    endpoints = edges.selectExpr("stack(2, high, true, low, false) AS (node, is_high)")
    node_flags = endpoints.groupBy("node").agg(
        expr("any(is_high) AND count(*) > 1 AS tangled")
    )
    return node_flags.where("tangled").isEmpty()
