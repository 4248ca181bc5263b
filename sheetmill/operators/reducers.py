"""Reducers that aggregate a column to a single value per group.

The named reducers follow pandas semantics. Null and NaN are treated as missing and skipped.
Define custom reducers with :class:`Reducer`, :class:`RankReducer` or :class:`SeriesReducer`.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from typing import Any

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bitwise_not,
    ceil,
    coalesce,
    count,
    count_distinct,
    count_if,
    floor,
    greatest,
    least,
    lit,
    max_by,
    min_by,
    product,
    skewness,
    sqrt,
    stddev_samp,
    struct,
    var_samp,
    when,
)
from pyspark.sql.types import (
    BooleanType,
    DataType,
    DecimalType,
    IntegralType,
    NumericType,
    StringType,
)

from sheetmill.functions.measures import coalesce_zero, safe_divide


@dataclass(frozen=True)
class ValueContext:
    """Input to a :class:`Reducer`: a row's value (null if missing) and its sort key."""

    value: Column
    data_type: DataType
    order: Column | None = None
    order_type: DataType | None = None

    @property
    def place(self) -> Column:
        """The row's sort key, or null if its value is missing."""
        if self.order is None:
            raise ValueError("this reducer depends on the order of rows; pass order_by")
        return when(self.value.isNotNull(), self.order)


@dataclass(frozen=True)
class RankContext:
    """Input to a :class:`RankReducer`: one distinct value in a group and its rank range.

    ``size`` is the group's non-missing value count. ``value`` occurs ``copies`` times, beginning at
    the zero-based rank ``start`` in ascending order.
    """

    value: Column
    copies: Column
    start: Column
    size: Column

    def copies_between(self, low: Column, high: Column) -> Column:
        """Count the occurrences of the value with a rank in the interval ``[low, high)``."""
        overlap = least(self.start + self.copies, high) - greatest(self.start, low)
        return greatest(overlap, lit(0))

    def value_at(self, rank: Column) -> Column:
        """Return an aggregate expression for the group's value at ``rank``."""
        return F.max(when(self.copies_between(rank, rank + 1) > 0, self.value))


@dataclass(frozen=True)
class Reducer:
    """A reducer built from native Spark aggregates, with partial aggregation before the shuffle."""

    name: str
    build: Callable[[ValueContext], Column]
    of_nothing: Any = None


@dataclass(frozen=True)
class RankReducer:
    """A reducer over a group's sorted values, such as a median. It scales to any group size."""

    name: str
    build: Callable[[RankContext], Column]
    of_nothing: Any = None


@dataclass(frozen=True)
class SeriesReducer:
    """A reducer that applies a Python function to a pandas Series of a group's non-missing values.

    With ``combine``, each group is split into unordered chunks of about ``piece_size`` rows.
    ``function`` reduces each chunk to a value of type ``partial``, and ``combine`` reduces the
    Series of partial results. Without it, ``function`` receives the entire group regardless of
    size, so the group's values for this column must fit in a task's memory.

    ``returns`` is the result type, inferred by default by running the function on a sample of the
    column. ``of_nothing`` is the fallback result if the function raises on an empty Series.
    """

    name: str
    function: Callable[[pd.Series], Any]
    returns: str | None = None
    combine: Callable[[pd.Series], Any] | None = None
    partial: str | None = None
    piece_size: int = 50_000
    of_nothing: Any = None


def quantile(level: float = 0.5, name: str = "quantile") -> RankReducer:
    """Build a reducer for the exact quantile at ``level``, using linear interpolation."""
    if not 0 <= level <= 1:
        raise ValueError(f"a quantile's level lies between 0 and 1, not at {level}")

    def build(ranks: RankContext) -> Column:
        rank = (ranks.size - 1) * float(level)
        low = ranks.value_at(floor(rank)).cast("double")
        high = ranks.value_at(ceil(rank)).cast("double")
        weight = F.max(rank - floor(rank))
        return when(low == high, low).otherwise(low * (1 - weight) + high * weight)

    return RankReducer(name, build)


def _to_numeric(values: ValueContext) -> Column:
    is_boolean = isinstance(values.data_type, BooleanType)
    return values.value.cast("int") if is_boolean else values.value


def _mean(values: ValueContext) -> Column:
    if isinstance(values.data_type, DecimalType):
        # Spark's decimal avg keeps only four additional digits of scale.
        return safe_divide(F.sum(values.value), count(values.value))
    return avg(_to_numeric(values))


def _skew(values: ValueContext) -> Column:
    value = _to_numeric(values)
    n = count(value).cast("double")
    sample_skew = skewness(value) * sqrt(n * (n - 1)) / (n - 2)
    return when(n >= 3, when(F.min(value) == F.max(value), 0.0).otherwise(sample_skew))


def _to_boolean(values: ValueContext) -> Column:
    is_string = isinstance(values.data_type, StringType)
    return values.value != "" if is_string else values.value.cast("boolean")


def _first_by(key: Column, values: ValueContext) -> Column:
    sort_key = struct(key.alias("key"), values.place.alias("place"))
    return F.min(when(values.value.isNotNull(), sort_key))["place"]


def _idxmax(values: ValueContext) -> Column:
    """Return the first maximum's sort key, which requires reversing the value or row order."""
    if isinstance(values.order_type, IntegralType):
        sort_key = struct(
            values.value.alias("key"), bitwise_not(values.place).alias("place")
        )
        return bitwise_not(F.max(when(values.value.isNotNull(), sort_key))["place"])
    if values.order is not None and not isinstance(values.data_type, NumericType):
        raise ValueError("idxmax needs a numeric column or a whole-number order_by")
    return _first_by(-values.value, values)


NAMED_REDUCERS: dict[str, Reducer | RankReducer] = {
    reducer.name: reducer
    for reducer in (
        Reducer("sum", lambda v: coalesce_zero(F.sum(_to_numeric(v))), 0),
        Reducer("count", lambda v: count(v.value), 0),
        Reducer("size", lambda v: count("*"), 0),
        Reducer("nunique", lambda v: count_distinct(v.value), 0),
        Reducer("mean", _mean),
        Reducer("min", lambda v: F.min(v.value)),
        Reducer("max", lambda v: F.max(v.value)),
        quantile(name="median"),
        quantile(),
        Reducer("var", lambda v: var_samp(_to_numeric(v))),
        Reducer("std", lambda v: stddev_samp(_to_numeric(v))),
        Reducer(
            "sem",
            lambda v: safe_divide(stddev_samp(_to_numeric(v)), sqrt(count(v.value))),
        ),
        Reducer("skew", _skew),
        Reducer("first", lambda v: min_by(v.value, v.place)),
        Reducer("last", lambda v: max_by(v.value, v.place)),
        Reducer("idxmin", lambda v: _first_by(v.value, v)),
        Reducer("idxmax", _idxmax),
        Reducer("prod", lambda v: coalesce(product(_to_numeric(v)), lit(1.0)), 1.0),
        Reducer("any", lambda v: count_if(_to_boolean(v)) > 0, False),
        Reducer("all", lambda v: count_if(~_to_boolean(v)) == 0, True),
    )
}
