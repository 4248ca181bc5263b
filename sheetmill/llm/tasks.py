"""Helpers for running Arrow and NumPy code in Spark tasks."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from sheetmill.session import ship_package

_BATCH_BYTES_CONF_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = 8 << 20
_CHUNK_SIZE = 1 << 16


def prepare_session(df: DataFrame) -> DataFrame:
    """Configure the session of ``df`` for Python tasks that process long texts.

    Memory usage scales with the Arrow batch size, so a small byte limit is set unless one is
    already configured. The limit does not affect results.
    """
    spark = df.sparkSession
    ship_package(spark)
    if spark.conf.get(_BATCH_BYTES_CONF_KEY, None) is None:
        spark.conf.set(_BATCH_BYTES_CONF_KEY, str(_BATCH_BYTES))
    return df


def make_batch_udf(
    df: DataFrame,
    model: Any,
    func: Callable[[Any, pa.Array], pa.Array],
    return_type: str,
) -> Callable[[Column], Column]:
    """Broadcast ``model`` and wrap ``func(model, values)`` as an Arrow UDF for columns of ``df``.

    The UDF is marked nondeterministic only to stop the optimizer from duplicating the call into a
    filter or into each use of its result.
    """
    broadcast_model = prepare_session(df).sparkSession.sparkContext.broadcast(model)
    return arrow_udf(
        lambda values: func(broadcast_model.value, values), return_type
    ).asNondeterministic()


def make_row_udf(
    df: DataFrame, model: Any, func: Callable[[Any, Any], Any], return_type: str
) -> Callable[[Column], Column]:
    """Like :func:`make_batch_udf`, for a ``func`` that takes and returns a single Python value."""
    arrow_type = to_arrow_type(DataType.fromDDL(return_type))

    def apply_per_row(model: Any, values: pa.Array) -> pa.Array:
        return pa.array([func(model, value.as_py()) for value in values], arrow_type)

    return make_batch_udf(df, model, apply_per_row, return_type)


def partition_sum(
    df: DataFrame,
    shape: tuple[int, ...],
    accumulate: Callable[[np.ndarray, pa.RecordBatch], None],
) -> np.ndarray:
    """Sum an array over all rows, where ``accumulate(total, batch)`` adds one batch in place.

    Each partition computes a partial sum. These are merged chunk by chunk in a shuffle, so the
    driver collects a single copy of the array regardless of the number of partitions.
    """
    schema = "start long, values binary"

    def to_record_batches(chunks: dict[int, np.ndarray]) -> Iterator[pa.RecordBatch]:
        for start, values in chunks.items():
            yield pa.record_batch({"start": [start], "values": [values.tobytes()]})

    def compute_partials(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(shape)
        for batch in batches:
            accumulate(total, batch)
        chunks = {
            i: total.ravel()[i : i + _CHUNK_SIZE]
            for i in range(0, total.size, _CHUNK_SIZE)
        }
        return to_record_batches(
            {start: values for start, values in chunks.items() if values.any()}
        )

    def merge_partials(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunks: dict[int, np.ndarray] = {}
        for batch in batches:
            for row in batch.to_pylist():
                chunks[row["start"]] = chunks.get(row["start"], 0) + np.frombuffer(
                    row["values"]
                )
        return to_record_batches(chunks)

    sums = (
        prepare_session(df)
        .mapInArrow(compute_partials, schema)
        .repartition("start")
        .mapInArrow(merge_partials, schema)
    )
    total = np.zeros(shape)
    for start, values in sums.collect():
        total.ravel()[start : start + _CHUNK_SIZE] = np.frombuffer(values)
    return total
