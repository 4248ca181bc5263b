"""Convert manually entered values to strings and numbers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit, lower, nullif, rint, trim, upper, when
from pyspark.sql.types import (
    BooleanType,
    DataType,
    IntegralType,
    NumericType,
    StringType,
)

# Spark's casts also accept '1d', '2f', hexadecimal and 'Infinity', so strings are validated first.
_INTEGER_PATTERN = r"\A[+-]?[0-9]++\z"
_NUMBER_PATTERN = r"\A[+-]?(?:[0-9]++(?:\.[0-9]*+)?|\.[0-9]++)(?:[eE][+-]?[0-9]++)?\z"

_STRING_TYPE = StringType()


def trimmed_text(value: Column) -> Column:
    """Cast ``value`` to a string and trim leading and trailing spaces."""
    return trim(value.cast("string"))


def is_blank(value: Column) -> Column:
    """Check whether ``value`` is null, empty or only spaces."""
    return value.isNull() | (trimmed_text(value) == "")


def to_upper(value: Column) -> Column:
    """Convert a value of any type to an uppercase string, preserving nulls."""
    return upper(value.cast("string"))


def to_lower(value: Column) -> Column:
    """Convert a value of any type to a lowercase string, preserving nulls."""
    return lower(value.cast("string"))


def _try_double(value: Column, data_type: DataType) -> Column:
    if isinstance(data_type, (NumericType, BooleanType)):
        return value.cast("double")
    text = trimmed_text(value)
    return when(text.rlike(_NUMBER_PATTERN), text.try_cast("double"))


def try_int(value: Column, data_type: DataType = _STRING_TYPE) -> Column:
    """Truncate ``value`` toward zero. Return null if it is not numeric or overflows 64 bits."""
    if isinstance(data_type, (IntegralType, BooleanType)):
        return value.cast("bigint")
    # A cast would clamp 2^63, the first out-of-range double, to the maximum long.
    truncated = nullif(_try_double(value, data_type), lit(2.0**63)).try_cast("bigint")
    text = trimmed_text(value)
    return when(text.rlike(_INTEGER_PATTERN), text.try_cast("bigint")).otherwise(
        truncated
    )


def to_int(value: Column, data_type: DataType = _STRING_TYPE) -> Column:
    """Like :func:`try_int`, but return 0 for missing or unparseable values."""
    return coalesce(try_int(value, data_type), lit(0))


def to_float(value: Column, data_type: DataType = _STRING_TYPE) -> Column:
    """Round ``value`` to two decimal places. Return null if missing, unparseable or not finite.

    The binary value is multiplied by 100 and rounded half to even, matching NumPy. Spark's
    ``bround`` rounds the decimal representation instead, so its result can differ by a cent.
    """
    cents = rint(_try_double(value, data_type) * 100)
    # Adding zero normalizes -0.0 to 0.0.
    return when(F.abs(cents) < float("inf"), cents / 100 + 0.0)
