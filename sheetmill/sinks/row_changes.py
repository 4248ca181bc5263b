"""Copy-on-write updates, deletes and merges on a stored table, each in a single commit.

When it can save work, a column-pruned scan first finds the files containing affected rows, and only
those are rewritten. Affected rows are counted during the write. An operation whose ``batch`` is
already committed is skipped, which makes retries idempotent.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, lit, struct, when
from pyspark.sql.types import (
    DateType,
    DecimalType,
    IntegralType,
    StringType,
    TimestampNTZType,
)

from sheetmill.functions.columns import column, quote_identifier, require_columns
from sheetmill.operators.joins import null_safe_join
from sheetmill.sinks.stored_table import BatchId, StoredTable, Version
from sheetmill.storage import materialize_with_metrics

# Key types whose min/max values round-trip losslessly through a string cast.
_RANGE_PRUNABLE_TYPES = (
    IntegralType,
    DecimalType,
    StringType,
    DateType,
    TimestampNTZType,
)


class MergeCounts(NamedTuple):
    """The number of rows inserted, updated and deleted by a merge."""

    inserted: int = 0
    updated: int = 0
    deleted: int = 0


def build_additive_updates(*columns: str) -> dict[str, str]:
    """Build ``on_match`` expressions for a merge that adds source values to the existing ones."""
    return {
        name: f"old.{quote_identifier(name)} + new.{quote_identifier(name)}"
        for name in columns
    }


def update(
    table: StoredTable,
    condition: Column | None,
    assignments: Mapping[str, Column],
    alias: str = "target",
    batch: BatchId | None = None,
) -> int:
    """Apply ``assignments`` to rows matching ``condition`` and return the number actually changed.

    A ``None`` condition matches all rows. All expressions are evaluated against the pre-update
    row, which is available as ``alias``.
    """
    table_df = table.read()
    require_columns(table_df, assignments)
    base_version = table.current()
    if base_version.includes(batch):
        return 0
    files = _find_files_to_rewrite(table, base_version, table_df, condition, alias)
    condition = lit(True) if condition is None else condition
    old_values = struct(*map(column, assignments))
    new_values = struct(
        *[
            expr.cast(base_version.struct[name].dataType).alias(name)
            for name, expr in assignments.items()
        ]
    )
    observation = Observation()
    updated_df = (
        table.scan(base_version, files)
        .alias(alias)
        .withColumn("_after", when(condition, new_values).otherwise(old_values))
        .observe(
            observation,
            count_if(~col("_after").eqNullSafe(old_values)).alias("changed"),
        )
        .withColumns({name: col("_after")[name] for name in assignments})
    )
    table.commit(base_version, updated_df.drop("_after"), lambda _: files, batch)
    return observation.get["changed"]


def delete(
    table: StoredTable,
    condition: Column | None,
    alias: str = "target",
    batch: BatchId | None = None,
) -> int:
    """Delete rows matching ``condition`` (all rows if ``None``) and return the number deleted."""
    table_df = table.read()
    base_version = table.current_or_new(table_df.schema)
    if base_version.includes(batch):
        return 0
    files = _find_files_to_rewrite(table, base_version, table_df, condition, alias)
    condition = lit(True) if condition is None else condition
    observation = Observation()
    flagged_df = (
        table.scan(base_version, files)
        .alias(alias)
        .withColumn("_deleted", coalesce(condition, lit(False)))
        .observe(observation, count_if("_deleted").alias("deleted"))
    )
    table.commit(
        base_version,
        flagged_df.filter("NOT _deleted").drop("_deleted"),
        lambda _: files,
        batch,
    )
    return observation.get["deleted"]


def merge(
    table: StoredTable,
    source: DataFrame,
    keys: Sequence[str],
    on_match: Mapping[str, str] | None = None,
    delete_flag: str | None = None,
    batch: BatchId | None = None,
) -> MergeCounts:
    """Upsert ``source``, which must have the table's columns and at most one row per key.

    Matched rows take the source's values, except for columns in ``on_match``, which maps them to
    SQL expressions over ``old`` and ``new``. If the extra source column named by ``delete_flag`` is
    true, the key is deleted instead. Key comparison is null-safe.
    """
    is_delete = coalesce(column(delete_flag), lit(False)) if delete_flag else lit(False)
    source = source.withColumn("_delete", is_delete).drop(*filter(None, [delete_flag]))
    base_version = table.current_or_new(source.drop("_delete").schema)
    if base_version.includes(batch):
        return MergeCounts()
    if not base_version.files:
        output_df = source.filter("NOT _delete").drop("_delete")
        return MergeCounts(inserted=table.commit(base_version, output_df, batch=batch))

    source, range_filter = _with_key_ranges(source, keys)
    files = _find_affected_files(
        table,
        base_version,
        lambda df: null_safe_join(df.filter(range_filter), source, keys, "left_semi"),
    )
    target = table.scan(base_version, files)
    unmatched_df = null_safe_join(
        source, target.filter(range_filter), keys, "left_anti"
    ).selectExpr("* EXCEPT (_delete)", "if(_delete, 'absent', 'inserted') AS _action")
    output_df = _build_merged_rows(target, source, keys, on_match or {}).unionByName(
        unmatched_df
    )
    observation = Observation()
    count_exprs = [
        F.expr(f"count_if(_action = '{action}') AS {action}")
        for action in MergeCounts._fields
    ]
    output_df = output_df.observe(observation, *count_exprs).filter(
        "_action NOT IN ('deleted', 'absent')"
    )
    table.commit(base_version, output_df.drop("_action"), lambda _: files, batch)
    return MergeCounts(**observation.get)


def _with_key_ranges(
    source: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, Column]:
    """Materialize ``source`` and return it with a key range filter for Parquet predicate pushdown."""
    key_types = {key: source.schema[key].dataType for key in keys}
    prunable_keys = [
        key for key in keys if isinstance(key_types[key], _RANGE_PRUNABLE_TYPES)
    ]
    metrics = {"rows": count("*")}
    for i, key in enumerate(map(column, prunable_keys)):
        low = F.min(key).cast("string")
        high = F.max(key).cast("string")
        metrics |= {f"low{i}": low, f"high{i}": high, f"present{i}": count(key)}
    source, stats = materialize_with_metrics(source, **metrics)
    range_filter = lit(True)
    for i, key in enumerate(prunable_keys):
        low, high = (
            lit(stats[f"{bound}{i}"]).cast(key_types[key]) for bound in ("low", "high")
        )
        has_nulls = stats[f"present{i}"] < stats["rows"]
        range_filter &= column(key).between(low, high) | (
            column(key).isNull() & has_nulls
        )
    return source, range_filter


def _build_merged_rows(
    target: DataFrame,
    source: DataFrame,
    keys: Sequence[str],
    on_match: Mapping[str, str],
) -> DataFrame:
    """Return the rows of ``target`` with their merged values and an ``_action`` column.

    Unlike a full outer join, a left join can broadcast a small source, so the target rows are not
    shuffled and keep their clustering.
    """
    join_condition = " AND ".join(
        f"old.{quote_identifier(key)} <=> new.{quote_identifier(key)}" for key in keys
    )
    value_exprs = [
        f"if(new._delete IS NULL, old.{quote_identifier(name)}, {on_match.get(name, f'new.{quote_identifier(name)}')})"
        f" AS {quote_identifier(name)}"
        for name in target.columns
    ]
    action_expr = "if(new._delete IS NULL, 'kept', if(new._delete, 'deleted', 'updated')) AS _action"
    joined_df = target.alias("old").join(
        source.alias("new"), F.expr(join_condition), "left"
    )
    return joined_df.selectExpr(*value_exprs, action_expr)


def _find_files_to_rewrite(
    table: StoredTable,
    base_version: Version,
    table_df: DataFrame,
    condition: Column | None,
    alias: str,
) -> list[str]:
    """Return the files with rows matching ``condition``, or all files if pruning is too costly.

    The write evaluates the condition again, including subqueries. Pruning is therefore skipped if
    it would read more bytes than the table holds, e.g. when a subquery aggregates a larger table.
    """

    def filter_matching(df: DataFrame) -> DataFrame:
        return df.alias(alias).filter(condition)

    if condition is None or _estimate_bytes_scanned(
        filter_matching(table_df).select()
    ) > sum(base_version.files.values()):
        return list(base_version.files)
    return _find_affected_files(table, base_version, filter_matching)


def _estimate_bytes_scanned(df: DataFrame) -> float:
    """Estimate the bytes that the plan reads from files after partition and column pruning."""
    leaves = df._jdf.queryExecution().sparkPlan().collectLeaves()
    total_bytes = 0.0
    for scan in map(leaves.apply, range(leaves.size())):
        if scan.getClass().getSimpleName() == "FileSourceScanExec":
            row_size = max(scan.relation().dataSchema().defaultSize(), 1)
            read_fraction = scan.requiredSchema().defaultSize() / row_size
            total_bytes += read_fraction * scan.selectedPartitions().totalFileSize()
    return total_bytes


def _find_affected_files(
    table: StoredTable,
    base_version: Version,
    filter_rows: Callable[[DataFrame], DataFrame],
) -> list[str]:
    """Return the files in ``base_version`` that contain a row selected by ``filter_rows``."""
    if not base_version.files:
        return []
    matched_df = filter_rows(
        table.scan(base_version, base_version.files).withColumn(
            "_file", col("_metadata.file_name")
        )
    )
    file_names = {
        row["_file"] for row in matched_df.select("_file").distinct().collect()
    }
    return [
        path for path in base_version.files if path.rpartition("/")[2] in file_names
    ]
