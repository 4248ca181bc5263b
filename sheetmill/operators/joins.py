"""Join helpers shared by several operators."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from sheetmill.functions.columns import quote_identifier


def null_safe_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    """Join on ``keys`` with null-safe equality, matching how ``groupBy`` compares keys."""
    aliases = {key: f"_right_key_{i}" for i, key in enumerate(keys)}
    condition = " AND ".join(
        f"{quote_identifier(key)} <=> {alias}" for key, alias in aliases.items()
    )
    return left.join(right.withColumnsRenamed(aliases), expr(condition), how).drop(
        *aliases.values()
    )


def join_group_summary(
    df: DataFrame, summary_df: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join an aggregate with one row per key back onto ``df``, tolerating skewed keys.

    Adaptive query execution splits a skewed join only if both sides read directly from a shuffle.
    An aggregate on the join key would be fused into the join stage and prevent that, so the
    rebalance hint forces a stage boundary, at the cost of one extra shuffle of the small side.
    """
    return df.join(summary_df.hint("rebalance"), list(keys), how)
