"""Helpers for comparing a DataFrame with expected rows or a DuckDB query result."""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager
from pathlib import Path

import duckdb
import pytest
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Return a DuckDB connection with a view for each table in ``data_dir``."""
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        source_path = path / "*.parquet" if path.is_dir() else path
        connection.execute(f"CREATE VIEW {path.stem} AS FROM '{source_path}'")
    return connection


def collect_rows(df: DataFrame) -> list[tuple]:
    """Collect the rows as tuples, preserving their order."""
    return [tuple(row) for row in df.collect()]


def _sort_key(row: Sequence) -> tuple:
    non_float_reprs = [repr(value) for value in row if not isinstance(value, float)]
    return non_float_reprs, [value for value in row if isinstance(value, float)]


def _values_equal(left: object, right: object) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9)
    return left == right


def assert_rows_equal(df: DataFrame, expected: Iterable[Sequence]) -> None:
    """Assert that ``df`` contains exactly the expected rows, in any order."""
    actual_rows = sorted(collect_rows(df), key=_sort_key)
    expected_rows = sorted(map(tuple, expected), key=_sort_key)
    for left, right in zip(actual_rows, expected_rows):
        assert len(left) == len(right) and all(
            map(_values_equal, left, right)
        ), f"{left} != {right}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows instead of {len(expected_rows)}"


def assert_equals_sql(df: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that ``df`` has the same columns, types and rows as DuckDB's result for ``sql``."""
    with connect_duckdb(data_dir) as connection:
        result = connection.sql(sql)
        type_mapping = {
            "VARCHAR": "string",
            "INTEGER": "int",
            "TIMESTAMP": "timestamp_ntz",
        }
        expected_types = [
            type_mapping.get(str(dtype), str(dtype).lower()) for dtype in result.types
        ]
        assert df.dtypes == list(
            zip(result.columns, expected_types)
        ), f"{df.dtypes} != {expected_types}"
        assert_rows_equal(df, result.fetchall())


@contextmanager
def settings(spark: SparkSession, values: dict[str, object]) -> Iterator[None]:
    """Temporarily override Spark session config, restoring it on exit."""
    original_conf = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


@contextmanager
def executed_plans(spark: SparkSession) -> Iterator[list[str]]:
    """Capture the final physical plan of every collect, count and Parquet write in the block."""
    df_class, plans = type(spark.range(0)), []
    original_collect = df_class.collect
    original_write = DataFrameWriter.parquet

    def collect_and_record_plan(df: DataFrame) -> list:
        rows = original_collect(df)
        plans.append(
            df._jdf.queryExecution().executedPlan().toString().split("Initial Plan")[0]
        )
        return rows

    def record_plan_and_write(writer: DataFrameWriter, path: str) -> None:
        collect_and_record_plan(writer._df)
        original_write(writer, path)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(df_class, "collect", collect_and_record_plan)
        patch.setattr(
            df_class,
            "count",
            lambda df: collect_and_record_plan(df.groupBy().count())[0][0],
        )
        patch.setattr(DataFrameWriter, "parquet", record_plan_and_write)
        with settings(spark, {"spark.sql.maxMetadataStringLength": 1000}):
            yield plans
