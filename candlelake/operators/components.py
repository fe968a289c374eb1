"""Compute connected components by alternating large-star and small-star steps.

See Kiveris et al., "Connected Components in MapReduce and Beyond" (SoCC 2014). The number of
iterations grows logarithmically with path length, and no step collects a node's adjacency list.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from candlelake.operators.joins import skew_safe_join
from candlelake.workspace import iterate_until_converged


def _min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("high").agg(F.min("low").alias("lowest"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    min_neighbours_df = _min_neighbours(edges).withColumnRenamed("high", "low")
    joined_df = skew_safe_join(edges, min_neighbours_df, "low", how="left")
    return joined_df.selectExpr("high", "coalesce(lowest, low) AS low").distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum among them."""
    joined_df = skew_safe_join(edges, _min_neighbours(edges), "high")
    return joined_df.selectExpr(
        "if(low = lowest, high, low) AS high", "lowest AS low"
    ).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with an edge to a smaller node has no other edge."""
    endpoints_df = edges.selectExpr(
        "stack(2, high, true, low, false) AS (node, is_high)"
    )
    node_status_df = endpoints_df.groupBy("node").agg(
        expr("bool_or(is_high) AND count(*) > 1 AS tangled")
    )
    return node_status_df.filter("tangled").isEmpty()


def connected_components(links: DataFrame) -> DataFrame:
    """Map each ``node`` in the two-column edge list ``links`` to its ``component``.

    A component is identified by its smallest node, which is itself omitted from the result.
    """
    oriented_edges = links.toDF("a", "b").selectExpr(
        "greatest(a, b) AS high", "least(a, b) AS low"
    )
    edges = oriented_edges.filter("high != low")
    star_edges = iterate_until_converged(
        edges, lambda df: _small_star(_large_star(df)), _is_star_forest
    )
    return star_edges.toDF("node", "component")
