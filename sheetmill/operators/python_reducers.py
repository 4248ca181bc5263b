"""Run Python functions of a pandas Series as Spark aggregates, preserving values and types."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from contextlib import suppress
from datetime import date
from itertools import groupby, pairwise
from numbers import Real
from typing import Any, NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, lit
from pyspark.sql.pandas.types import from_arrow_type, to_arrow_type
from pyspark.sql.types import (
    AtomicType,
    DataType,
    DecimalType,
    DoubleType,
    StructField,
    StructType,
)

from sheetmill.functions.columns import column, has_exact_equality
from sheetmill.operators.reducers import SeriesReducer

SeriesFunction = Callable[[pd.Series], Any]

_SAMPLE_GROUP_SIZES = (1, 2, 3, 7, 100)
_MAX_DECIMAL_PLACES = 18


class Reduction(NamedTuple):
    """An output column that applies ``function`` to each group's non-null ``source`` values."""

    name: str
    source: str
    function: SeriesFunction
    returns: DataType
    of_nothing: Any = None


def series_aggregate(
    df: DataFrame,
    keys: Sequence[str],
    reductions: Sequence[Reduction],
    order_by: str | None = None,
) -> DataFrame:
    """Group by ``keys`` and apply each reduction to the group's values, sorted by ``order_by``.

    Spark's grouped aggregate UDFs serialize each group separately, which dominates the cost for
    small groups. When Arrow and Spark agree on key equality, sorted rows are sent in full batches.
    """
    group_cols = [column(key) for key in keys]
    sort_keys = [order_by] if order_by else []
    sources = list(dict.fromkeys(reduction.source for reduction in reductions))
    # How pandas converts a nested value depends on the other values in the same batch.
    has_nested = not all(
        isinstance(df.schema[name].dataType, AtomicType) for name in sources
    )
    if has_nested or not has_exact_equality(df, [*keys, *sort_keys]):
        return df.groupBy(*group_cols).agg(
            *[_build_grouped_agg_udf(r, order_by) for r in reductions]
        )

    result_fields = [
        StructField(reduction.name, reduction.returns) for reduction in reductions
    ]
    schema = StructType([*[df.schema[key] for key in keys], *result_fields])
    key_names = [f"_key_{i}" for i in range(len(keys))]
    value_names = {source: f"_value_{i}" for i, source in enumerate(sources)}

    def reduce_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table, offsets in _iter_complete_groups(batches, key_names):
            columns = [table[key].take(offsets[:-1]) for key in key_names]
            columns += [
                _reduce_groups(r, table[value_names[r.source]], offsets)
                for r in reductions
            ]
            yield from pa.table(columns, names=schema.names).to_batches()

    return (
        df.repartition(*group_cols)
        .sortWithinPartitions(
            *group_cols, *[column(name).asc_nulls_last() for name in sort_keys]
        )
        .select(*group_cols, *map(column, sources))
        .toDF(*key_names, *value_names.values())
        .mapInArrow(reduce_batches, schema)
    )


def _build_grouped_agg_udf(reduction: Reduction, order_by: str | None) -> Column:
    def reduce_group(values: pa.Array, sort_keys: pa.Array) -> Any:
        sorted_values = values.take(pc.array_sort_indices(sort_keys))
        return _reduce_groups(reduction, sorted_values, np.array([0, len(values)]))[0]

    sort_col = column(order_by) if order_by else lit(0)
    reduce_udf = arrow_udf(reduce_group, reduction.returns)
    return reduce_udf(column(reduction.source), sort_col).alias(reduction.name)


def _iter_complete_groups(
    batches: Iterator[pa.RecordBatch], keys: list[str]
) -> Iterator[tuple[pa.Table, np.ndarray]]:
    """Yield tables of complete groups from sorted batches, each with its group boundary offsets.

    The last group of a batch may continue in the next, so it is buffered until the key changes.
    """
    buffered: list[pa.RecordBatch] = []
    for batch in filter(len, batches):
        previous_row = buffered[-1][-1:] if buffered else batch[:1]
        group_starts = _find_key_changes(
            pa.Table.from_batches([previous_row, batch]).select(keys)
        )
        if len(group_starts):
            table = pa.Table.from_batches([*buffered, batch[: group_starts[-1]]])
            yield table, np.append(0, group_starts + sum(map(len, buffered)))
            buffered, batch = [], batch[group_starts[-1] :]
        buffered.append(batch)
    if buffered:
        yield pa.Table.from_batches(buffered), np.array([0, sum(map(len, buffered))])


def _find_key_changes(keys: pa.Table) -> np.ndarray:
    """Return the indices of rows that differ from the next row, using null-safe equality."""
    key_changed = np.zeros(len(keys) - 1, bool)
    for current, following in zip(keys[:-1].columns, keys[1:].columns):
        null_mismatch = pc.xor(current.is_null(), following.is_null())
        key_changed |= pc.coalesce(
            pc.not_equal(current, following), null_mismatch
        ).to_numpy()
    return np.flatnonzero(key_changed)


def _reduce_groups(
    reduction: Reduction, values: pa.Array | pa.ChunkedArray, offsets: np.ndarray
) -> pa.Array:
    """Apply the reduction to each group of ``values``, delimited by consecutive ``offsets``.

    Nulls are dropped before converting to pandas, which would otherwise cast int64 to float.
    """
    nulls_before = np.searchsorted(np.flatnonzero(values.is_null()), offsets)
    non_null_values = values.drop_null().to_pandas()
    results = []
    for start, end in pairwise((offsets - nulls_before).tolist()):
        group_values = non_null_values.iloc[start:end]
        group_values.index = pd.RangeIndex(end - start)
        try:
            results.append(reduction.function(group_values))
        except Exception:
            if end > start:
                raise
            results.append(reduction.of_nothing)
    return _to_arrow_array(results, reduction.returns)


def _to_arrow_array(results: list, return_type: DataType) -> pa.Array:
    """Convert ``results`` to an array, batching only same-type scalars to avoid Arrow coercion."""
    arrow_type = to_arrow_type(return_type)
    allow_rounding = isinstance(return_type, DoubleType) or return_type == DecimalType(
        38, _MAX_DECIMAL_PLACES
    )
    runs = groupby(
        results, lambda r: type(r) if isinstance(r, (Real, str, date)) else id(r)
    )
    try:
        arrays = [pa.array(list(run), from_pandas=True) for _, run in runs]
        return pa.concat_arrays(
            [array.cast(arrow_type, safe=not allow_rounding) for array in arrays]
        )
    except pa.ArrowException as error:
        raise TypeError(
            f"a reducer gave a result which is no {return_type.simpleString()} ({error});"
            " state its type with SeriesReducer(name, function, returns)"
        ) from None


def infer_result_types(
    reducer: SeriesReducer, values_df: DataFrame
) -> tuple[DataType, DataType]:
    """Return a reducer's partial and final result types, inferred from a sample unless declared."""
    declared_partial_type = reducer.partial and DataType.fromDDL(reducer.partial)
    if reducer.returns:
        final = DataType.fromDDL(reducer.returns)
        return declared_partial_type or final, final
    sample = (
        values_df.toDF("value")
        .dropna()
        .limit(max(_SAMPLE_GROUP_SIZES))
        .toArrow()["value"]
    )
    if len(sample) < max(_SAMPLE_GROUP_SIZES):
        # Pad the sample so that small or empty tables infer the same types as larger ones.
        for padding_type in ("float64", "int32", "int64"):
            with suppress(pa.ArrowException):
                padding = pa.array([1, 2], padding_type).cast(sample.type)
                sample = pa.chunked_array([*sample.chunks, padding])
    partial = _run_on_sample_groups(reducer.function, sample)
    final = (
        _run_on_sample_groups(reducer.combine, partial) if reducer.combine else partial
    )
    return declared_partial_type or _to_spark_type(partial.type), _to_spark_type(
        final.type
    )


def _run_on_sample_groups(
    function: SeriesFunction, values: pa.Array | pa.ChunkedArray
) -> pa.Array:
    """Apply ``function`` to sample groups of several sizes, skipping errors and null results."""
    results = []
    for size in _SAMPLE_GROUP_SIZES:
        with suppress(Exception):
            results.append(function(values[:size].to_pandas()))
    return pa.array(results, from_pandas=True).drop_null()


def _to_spark_type(arrow_type: pa.DataType) -> DataType:
    if pa.types.is_null(arrow_type) or pa.types.is_floating(arrow_type):
        return DoubleType()
    if pa.types.is_decimal(arrow_type):
        return DecimalType(38, min(arrow_type.scale, _MAX_DECIMAL_PLACES))
    widened_type = pa.int64() if pa.types.is_integer(arrow_type) else arrow_type
    return from_arrow_type(widened_type, prefer_timestamp_ntz=True)
