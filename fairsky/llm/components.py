"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fairsky.session import checkpointed
from fairsky.sources.warehouse import scratch_tables


def find_connected_components(edges: DataFrame) -> DataFrame:
    """Given edges (`a`, `b`), map each `node` to its component's minimum node (`root`). Roots have no output row.

    The edge count never grows. Each node's minimum neighbour is pre-aggregated and checkpointed before being joined
    back, so that adaptive query execution can split the skewed partitions of high-degree nodes across tasks.
    """
    edges = edges.filter("a != b").select(
        F.greatest("a", "b").alias("node"), F.least("a", "b").alias("other")
    )
    with scratch_tables(edges.sparkSession) as materialize:
        edges = materialize(edges.distinct())
        while not _is_star_forest(edges):
            edges = materialize(_small_star(_large_star(edges)))
        return checkpointed(edges.withColumnRenamed("other", "root"))


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    return edges.union(edges.select("other", "node"))


def _with_min_neighbour(edges: DataFrame) -> DataFrame:
    min_neighbours = checkpointed(
        edges.groupBy("node").agg(F.least(F.min("other"), "node").alias("least"))
    )
    return edges.join(min_neighbours, "node")


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    larger_neighbours = _with_min_neighbour(_symmetrize_edges(edges)).filter(
        "other > node"
    )
    return checkpointed(
        larger_neighbours.selectExpr("other AS node", "least AS other").distinct()
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum among them."""
    return (
        _with_min_neighbour(edges)
        .selectExpr("if(other = least, node, other) AS node", "least AS other")
        .distinct()
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Check for convergence: every node with a smaller neighbour has degree 1."""
    nodes = (
        _symmetrize_edges(edges)
        .groupBy("node")
        .agg(F.count("*").alias("degree"), F.min("other").alias("least"))
    )
    return nodes.filter("degree > 1 AND least < node").count() == 0
