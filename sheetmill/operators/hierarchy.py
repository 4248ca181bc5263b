"""Traverse parent-child hierarchies of any depth, including those with cycles.

Both operators use pointer jumping: the stride multiplies with each pass, so the number of passes
is logarithmic in the depth. Each pass keeps one row per node rather than one per ancestor, and is
materialized to shared storage, which truncates the lineage and survives executor loss.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    expr,
    least,
    nullif,
    struct,
)

from sheetmill.functions.measures import coalesce_zero
from sheetmill.operators.joins import join_group_summary
from sheetmill.storage import materialize, materialize_with_metrics

# Hops within a pass reuse one shuffle of all nodes, so extra hops are cheaper than extra passes.
_HOPS_PER_PASS = 3


def find_roots(nodes: DataFrame, key: str, parent: str) -> DataFrame:
    """Return each node's ``root_id`` and ``depth``; both are null if its ancestry has a cycle.

    A root is a node whose parent is null or does not exist.
    """
    edges_df = nodes.select(col(key).alias("node"), col(parent).alias("jump"))
    node_ids_df = edges_df.selectExpr("node AS jump", "true AS linked")
    current_df = materialize(
        edges_df.selectExpr(
            "node", "coalesce(jump, node) AS jump", "jump IS NULL AS orphan"
        )
        .join(node_ids_df, "jump", "left")
        .selectExpr("node", "jump", "orphan OR linked IS NULL AS rooted")
        .selectExpr(
            "node",
            "if(rooted, node, jump) AS jump",
            "int(NOT rooted) AS depth",
            "rooted",
        )
    )
    resolved_dfs: list[DataFrame] = []
    while True:
        lookup_df = reduce(DataFrame.union, resolved_dfs, current_df).toDF(
            "jump", "next", "further", "arrived"
        )
        pending_df = current_df.filter("NOT rooted")
        for _ in range(_HOPS_PER_PASS):
            pending_df = pending_df.join(lookup_df, "jump").selectExpr(
                "node", "next AS jump", "depth + further AS depth", "arrived AS rooted"
            )
        resolved_dfs.append(current_df.filter("rooted"))
        current_df, metrics = materialize_with_metrics(
            pending_df, nodes=count("*"), rooted=count_if("rooted")
        )
        # Depths are contiguous, so if a pass resolves no nodes, all the rest lead into cycles.
        if metrics["rooted"] in (0, metrics["nodes"]):
            break
    return reduce(DataFrame.union, resolved_dfs, current_df).select(
        col("node").alias(key),
        expr("if(rooted, jump, NULL) AS root_id"),
        expr("if(rooted, depth, NULL) AS depth"),
    )


def roll_up(
    nodes: DataFrame, key: str, parent: str, measures: Sequence[str]
) -> DataFrame:
    """Add ``total_<measure>``: the sum over a node and all its descendants, each counted once.

    Nodes in a cycle are all descendants of each other, so they share the same total.
    """
    total_cols = [f"total_{measure}" for measure in measures]
    state_df = nodes.withColumns(
        {
            "_jump": nullif(col(parent), col(key)),
            "_lowest": col(key),
            **{
                total: coalesce_zero(measure)
                for total, measure in zip(total_cols, measures)
            },
        }
    )
    prev_reached_count = None
    while True:
        state_df, metrics = materialize_with_metrics(
            _double_stride(state_df, key, total_cols),
            jumping=count("_jump"),
            reached=count_if("_reached"),
            unsettled=count_if(expr("_reached AND NOT _settled")),
        )
        if not metrics["jumping"]:
            return state_df.select(*nodes.columns, *total_cols)
        # Once the set of reached nodes stops shrinking, it contains exactly the nodes in cycles.
        if metrics["reached"] == prev_reached_count and not metrics["unsettled"]:
            break
        prev_reached_count = metrics["reached"]

    cycle_totals_df = state_df.groupBy("_loop").agg(
        *[
            coalesce_zero(F.sum(measure)).alias(total)
            for total, measure in zip(total_cols, measures)
        ]
    )
    cycle_nodes_df = join_group_summary(
        state_df.filter("_reached").drop(*total_cols), cycle_totals_df, ["_loop"]
    )
    return (
        state_df.filter("NOT _reached")
        .unionByName(cycle_nodes_df)
        .select(*nodes.columns, *total_cols)
    )


def _double_stride(state_df: DataFrame, key: str, total_cols: list[str]) -> DataFrame:
    """Add the totals of descendants one stride away to each node, then double the stride.

    ``_lowest`` is the minimum key within one stride. In a cycle it converges to the cycle's
    minimum key, which serves as the cycle ID for every node that leads into it.
    """
    descendant_totals_df = (
        state_df.filter("_jump IS NOT NULL")
        .groupBy(col("_jump").alias(key))
        .agg(
            struct(*[F.sum(total).alias(total) for total in total_cols]).alias("_below")
        )
    )
    ancestors_df = state_df.select(
        col(key).alias("_to"), struct("_jump", "_lowest").alias("_above")
    )
    return (
        state_df.join(descendant_totals_df, key, "left")
        # Nodes with no further ancestor join on their own key to avoid skew from null join keys.
        .withColumn("_to", coalesce("_jump", key))
        .join(ancestors_df, "_to", "left")
        .withColumns(
            {
                **{
                    total: col(total) + coalesce_zero(f"_below.{total}")
                    for total in total_cols
                },
                "_reached": expr("_below IS NOT NULL"),
                "_settled": expr("_lowest <=> _above._lowest"),
                "_loop": expr("if(_jump IS NULL, NULL, _above._lowest)"),
                "_lowest": least("_lowest", "_above._lowest"),
                "_jump": col("_above._jump"),
            }
        )
        .drop("_to", "_below", "_above")
    )
