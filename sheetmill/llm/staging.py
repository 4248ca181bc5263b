"""Intermediate tables on shared storage, for jobs whose shuffles are as large as their input."""

from __future__ import annotations

from typing import Any

from pyspark.sql import Column, DataFrame

from sheetmill import storage
from sheetmill.session import unless_set

_STAGING_WRITE_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.parquet.compression.codec": "zstd",
}


def stage(df: DataFrame) -> DataFrame:
    """Write ``df`` below ``spark.checkpoint.dir`` and read it back, which cuts its lineage.

    The shuffle files behind it are released at once, so a job needs local disk for its largest
    step rather than for the sum of its steps.
    """
    with unless_set(df.sparkSession, _STAGING_WRITE_CONF):
        return storage.materialize(df)


def stage_with_metrics(
    df: DataFrame, **metrics: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Like :func:`stage`, but also compute aggregate ``metrics`` in the same pass."""
    with unless_set(df.sparkSession, _STAGING_WRITE_CONF):
        return storage.materialize_with_metrics(df, **metrics)


def get_shuffle_partitions(df: DataFrame) -> int:
    """Return the session's number of shuffle partitions."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
