"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, greatest, least

from gamereach.operators.lookup import join_lookup
from gamereach.runtime import materialize


def connected_components(input_edges: DataFrame) -> DataFrame:
    """Return ``id`` and ``component_id`` (smallest reachable ID) per node of the edges ``a``-``b``.

    Self-loops are ignored. The edge count never grows, a path of length n converges in about
    log2(n) steps, and the edges of a high-degree node are spread across tasks like any hot key.
    """
    edges = input_edges.filter("a != b").select(
        greatest("a", "b").alias("high"), least("a", "b").alias("low")
    )
    edges = materialize(edges.distinct(), "links")
    while not _is_star_forest(edges):
        edges = materialize(_small_star(_large_star(edges)).distinct(), "links")
    roots = edges.select(col("low").alias("high"), "low").distinct()
    return edges.unionByName(roots).toDF("id", "component_id")


def _with_min_neighbour(edges: DataFrame, endpoint_col: str) -> DataFrame:
    """Add ``lowest``, the endpoint's minimum neighbour, or null if it has no smaller neighbour."""
    min_neighbours = edges.groupBy(col("high").alias("node")).agg(
        F.min("low").alias("lowest")
    )
    other_col = "low" if endpoint_col == "high" else "high"
    return join_lookup(
        edges,
        min_neighbours.withColumnRenamed("node", endpoint_col),
        [endpoint_col],
        "left",
        other_col,
    )


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    return _with_min_neighbour(edges, "low").selectExpr(
        "high", "coalesce(lowest, low) AS low"
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its minimum neighbour."""
    return _with_min_neighbour(edges, "high").selectExpr(
        "if(low = lowest, high, low) AS high", "lowest AS low"
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree 1."""
    endpoints = edges.selectExpr("stack(2, high, 1, low, 0) AS (node, leads_down)")
    degrees = endpoints.groupBy("node").agg(
        F.max("leads_down").alias("down"), count("*").alias("n")
    )
    return degrees.filter("down = 1 AND n > 1").count() == 0
