"""Skew-resistant row numbers, prefix sums and previous-value lookups within groups.

A plain window sends each group to a single task, which becomes a straggler when one merchant or
user has a third of the rows. These operators range-partition large groups into slices, run the
window on each slice, and join in the aggregate of earlier slices from a per-slice summary table.

Slice boundaries are sampled and only affect how work is distributed: every row is processed, and
the result is the same for any boundaries. Rows are sorted ascending with nulls last, and
``order_by`` should be unique within each group. The input is read more than once, so materialize
it first if it is expensive or nondeterministic.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import groupby

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    broadcast,
    coalesce,
    col,
    count,
    from_json,
    get,
    last,
    lit,
    max_by,
    row_number,
    struct,
    to_json,
    when,
    xxhash64,
)
from pyspark.sql.types import ArrayType

from sheetmill.functions.columns import column
from sheetmill.functions.measures import coalesce_zero
from sheetmill.operators.joins import null_safe_join
from sheetmill.storage import materialize_with_metrics

MIN_SLICE_ROWS = 4_000
MAX_SLICES = 32_768

# Slices are hash-partitioned, so using several per partition balances the load. A group is only
# sliced if it would fill a partition on its own.
_SLICES_PER_PARTITION = 4
_SAMPLES_PER_SLICE = 16

_LOSSLESS_JSON_OPTIONS = {
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}

OrderBy = Sequence[str | Column]


def add_row_numbers(
    df: DataFrame,
    keys: Sequence[str],
    order_by: OrderBy,
    name: str = "position",
    row_count: int | None = None,
) -> DataFrame:
    """Add a zero-based row number within each group. With no keys, all rows form one group.

    ``df`` is read twice: once to materialize the key and sort columns, which provide the row
    count, slice boundaries and offsets, and once for the result. If ``df`` is already such a
    materialized projection, pass ``row_count`` to skip the first read.
    """
    order_exprs = {f"_order_{i}": column(term) for i, term in enumerate(order_by)}
    df = sort_keys_df = df.withColumns(order_exprs)
    if row_count is None:
        projected_df = df.select(*map(column, keys), *order_exprs)
        sort_keys_df, metrics = materialize_with_metrics(projected_df, rows=count("*"))
        row_count = metrics["rows"]
    slices = _SlicedTable(df, keys, list(order_exprs), sort_keys_df, row_count)
    result_df = slices.rows.withColumn(
        name, row_number().over(slices.window).cast("bigint") - 1
    )
    if slices.large_groups:
        offset = F.sum("_summary").over(slices.earlier)
        result_df = slices.carry(result_df, count("*"), sort_keys_df, _earlier=offset)
        result_df = result_df.withColumn(name, column(name) + coalesce_zero("_earlier"))
    return result_df.drop("_slice", "_earlier", *order_exprs)


def add_prefix_sum(
    df: DataFrame,
    keys: Sequence[str],
    order_by: OrderBy,
    value: str,
    row_count: int | None = None,
) -> DataFrame:
    """Add ``before``, the exclusive prefix sum of ``value``, and ``overall``, its group total.

    Pass ``row_count``, if known, to avoid a count job.
    """
    slices = _SlicedTable(df, keys, order_by, row_count=row_count)
    full_window = slices.window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    prefix_sum = coalesce_zero(F.sum(value).over(slices.preceding))
    total = F.sum(value).over(full_window)
    result_df = slices.rows.withColumns({"before": prefix_sum, "overall": total})
    if slices.large_groups:
        result_df = slices.carry(
            result_df,
            F.sum(value),
            _earlier=F.sum("_summary").over(slices.earlier),
            _overall=F.sum("_summary").over(Window.partitionBy(*map(column, keys))),
        ).withColumns(
            {
                "before": col("before") + coalesce_zero("_earlier"),
                "overall": coalesce("_overall", "overall"),
            }
        )
    return result_df.drop("_slice", "_earlier", "_overall")


def add_previous_non_null(
    df: DataFrame,
    keys: Sequence[str],
    order_by: OrderBy,
    value: Column,
    name: str,
    like: DataFrame | None = None,
) -> DataFrame:
    """Add the last non-null ``value`` from the preceding rows in the group.

    This equals ``lag`` when the value is never null, and is the basis of an as-of join otherwise.
    ``like`` is an optional DataFrame with the same distribution that is cheaper to sample.
    """
    slices = _SlicedTable(df, keys, order_by, like)
    result_df = slices.rows.withColumn(
        name, last(value, ignorenulls=True).over(slices.preceding)
    )
    if slices.large_groups:
        result_df = slices.carry(
            result_df,
            max_by(value, when(value.isNotNull(), slices.place)),
            _earlier=last("_summary", ignorenulls=True).over(slices.earlier),
        ).withColumn(name, coalesce(column(name), "_earlier"))
    return result_df.drop("_slice", "_earlier")


class _SlicedTable:
    """A table with large groups split into slices, plus window specs within and across slices."""

    def __init__(
        self,
        df: DataFrame,
        keys: Sequence[str],
        order_by: OrderBy,
        like: DataFrame | None = None,
        row_count: int | None = None,
    ):
        self._keys = list(keys)
        key_columns = [column(key) for key in keys]
        order_columns = [column(term) for term in order_by]
        self._group = xxhash64(*key_columns) if keys else lit(0)
        sort_terms = [
            self._group,
            *[expr for term in order_columns for expr in (term.isNull(), term)],
        ]
        self.place = struct(*[term.alias(f"t{i}") for i, term in enumerate(sort_terms)])

        like = df if like is None else like
        boundaries = self._sample_cuts(
            like, like.count() if row_count is None else row_count
        )
        self._cuts = boundaries
        self.large_groups = list(boundaries)
        self.rows = self._with_slice(df, boundaries) if boundaries else df

        partition_columns = [*key_columns, "_slice"] if boundaries else key_columns
        self.window = Window.partitionBy(*partition_columns).orderBy(
            *map(asc_nulls_last, order_columns)
        )
        self.preceding = self.window.rowsBetween(Window.unboundedPreceding, -1)
        cross_slice_window = Window.partitionBy(*key_columns).orderBy("_slice")
        self.earlier = cross_slice_window.rowsBetween(Window.unboundedPreceding, -1)

    def _sample_cuts(self, df: DataFrame, row_count: int) -> dict[int, list[str]]:
        """Sample the slice boundaries of each large group, as JSON-encoded sort keys."""
        spark = df.sparkSession
        num_partitions = max(
            int(spark.conf.get("spark.sql.shuffle.partitions")),
            spark.sparkContext.defaultParallelism,
        )
        num_slices = min(
            row_count // MIN_SLICE_ROWS,
            num_partitions * _SLICES_PER_PARTITION,
            MAX_SLICES,
        )
        if num_slices < _SLICES_PER_PARTITION:
            return {}
        sample_size = num_slices * _SAMPLES_PER_SLICE
        sample = (
            df.sample(fraction=min(1.0, sample_size / row_count), seed=0)
            .select(self.place.alias("place"))
            .orderBy("place")
            .limit(2 * sample_size)
            .select(
                col("place.t0").alias("group"),
                to_json("place", _LOSSLESS_JSON_OPTIONS).alias("json"),
            )
            .collect()
        )
        boundaries = {}
        for group, group_rows in groupby(sample, lambda row: row.group):
            sort_keys = [row.json for row in group_rows]
            if len(sort_keys) >= _SLICES_PER_PARTITION * _SAMPLES_PER_SLICE:
                boundaries[group] = sort_keys[_SAMPLES_PER_SLICE::_SAMPLES_PER_SLICE]
        return boundaries

    def _with_slice(self, df: DataFrame, boundaries: dict[int, list[str]]) -> DataFrame:
        """Add ``_slice``: for rows in large groups, the number of boundaries at or before the row.

        The binary search is unrolled into one projection per step so that it runs as generated
        code. Each step embeds only the boundaries it can probe, so each appears once in the plan.
        """
        all_boundaries = [
            sort_key
            for group_boundaries in boundaries.values()
            for sort_key in group_boundaries
        ]
        sort_key = when(self._group.isin(self.large_groups), self.place)
        sliced_df = df.withColumns({"_place": sort_key, "_slice": lit(0)})
        array_type = ArrayType(sliced_df.schema["_place"].dataType)
        slice_index = col("_slice")
        for step in (
            1 << bit for bit in reversed(range(len(all_boundaries).bit_length()))
        ):
            candidates_json = lit(f"[{','.join(all_boundaries[step - 1 :: 2 * step])}]")
            boundary = get(
                from_json(candidates_json, array_type, _LOSSLESS_JSON_OPTIONS),
                slice_index,
            )
            next_bit = when(col("_place") >= boundary, 1).otherwise(0)
            sliced_df = sliced_df.withColumn("_slice", slice_index * 2 + next_bit)
        return sliced_df.drop("_place")

    def carry(
        self,
        rows: DataFrame,
        summary_expr: Column,
        sort_keys_df: DataFrame | None = None,
        **window_exprs: Column,
    ) -> DataFrame:
        """Aggregate large groups' slices to ``_summary`` and join windows over it onto ``rows``.

        Summaries are computed from ``sort_keys_df``, a narrow projection of the table, if given.
        The broadcast has one row per slice, so its size is bounded by ``MAX_SLICES``.
        """
        keys = [*self._keys, "_slice"]
        sliced_df = (
            self.rows
            if sort_keys_df is None
            else self._with_slice(sort_keys_df, self._cuts)
        )
        summary_df = (
            sliced_df.filter(self._group.isin(self.large_groups))
            .groupBy(*map(column, keys))
            .agg(summary_expr.alias("_summary"))
            .withColumns(window_exprs)
            .drop("_summary")
        )
        return null_safe_join(rows, broadcast(summary_df), keys, "left")
