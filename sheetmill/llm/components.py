"""Connected components using the alternating large-star/small-star algorithm (Kiveris et al. 2014)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, greatest, least, when

from sheetmill.llm.staging import stage
from sheetmill.operators.joins import join_group_summary


def connected_components(edge_list: DataFrame) -> DataFrame:
    """Map each ``node`` in a two-column edge list to ``root``, the smallest node in its component.

    Root nodes are omitted. The number of iterations is logarithmic in the length of the longest
    path. Neighbours are only ever aggregated to their minimum, so high-degree nodes are safe.
    """
    endpoint_cols = edge_list.columns
    edges = edge_list.select(
        greatest(*endpoint_cols).alias("node"), least(*endpoint_cols).alias("root")
    )
    edges = stage(edges.filter("node != root").distinct())
    while not _is_star_forest(edges):
        edges = stage(_small_star(_large_star(edges)))
    return edges


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    return edges.select("node", "root").union(edges.select("root", "node"))


def _is_star_forest(edges: DataFrame) -> bool:
    """Check for convergence: every node with a smaller neighbour has exactly one neighbour."""
    is_unconverged = expr("count(*) > 1 AND min(root) < node AS tangled")
    return (
        _symmetrize_edges(edges)
        .groupBy("node")
        .agg(is_unconverged)
        .filter("tangled")
        .count()
        == 0
    )


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    min_neighbour_df = edges.groupBy(col("node").alias("root")).agg(
        F.min("root").alias("least")
    )
    joined_df = join_group_summary(edges, min_neighbour_df, ["root"], "left")
    return joined_df.select("node", coalesce("least", "root").alias("root"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    min_neighbour_df = edges.groupBy("node").agg(F.min("root").alias("least"))
    child_node = when(col("root") == col("least"), col("node")).otherwise(col("root"))
    joined_df = join_group_summary(edges, min_neighbour_df, ["node"])
    return joined_df.select(
        child_node.alias("node"), col("least").alias("root")
    ).distinct()
