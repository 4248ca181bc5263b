"""Helpers for column names, which come from SQL scripts and may contain any character."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col
from pyspark.sql.types import (
    BinaryType,
    BooleanType,
    DateType,
    DecimalType,
    IntegralType,
    StringType,
    TimestampNTZType,
    TimestampType,
)

_EXACT_TYPES = (
    IntegralType,
    DecimalType,
    BooleanType,
    BinaryType,
    DateType,
    TimestampType,
    TimestampNTZType,
)


def quote_identifier(name: str) -> str:
    """Quote ``name`` as a SQL identifier."""
    return "`" + name.replace("`", "``") + "`"


def column(value: str | Column) -> Column:
    """Resolve a literal column name, including any dots. A Column is returned unchanged."""
    return col(quote_identifier(value)) if isinstance(value, str) else value


def require_columns(df: DataFrame, names: Iterable[str]) -> None:
    """Raise ``ValueError`` if any of ``names`` is missing from ``df``."""
    available_columns = df.columns
    missing_columns = [name for name in names if name not in available_columns]
    if missing_columns:
        raise ValueError(
            f"unknown columns {missing_columns}; the table has {available_columns}"
        )


def has_exact_equality(df: DataFrame, names: Iterable[str]) -> bool:
    """Return whether values that compare equal in these columns are always identical.

    This is false for floats (0.0 and -0.0), collated strings, and types that may contain either.
    """
    data_types = [df.schema[name].dataType for name in names]
    return all(
        isinstance(dtype, _EXACT_TYPES) or dtype == StringType() for dtype in data_types
    )
