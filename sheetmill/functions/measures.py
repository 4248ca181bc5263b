"""Common metric expressions shared across reports."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, try_divide

MONEY_TYPE = "decimal(28,2)"


def coalesce_zero(value: str | Column) -> Column:
    """Replace null with 0."""
    return coalesce(value, lit(0))


def to_money(value: str | Column) -> Column:
    """Cast ``value`` to the decimal money type, treating null as 0."""
    return coalesce_zero(value).cast(MONEY_TYPE)


def sum_money(amount: str | Column) -> Column:
    """Sum a group's amounts as the decimal money type, returning 0 if there are none."""
    return to_money(F.sum(amount))


def safe_divide(numerator: Column, denominator: Column) -> Column:
    """Divide as doubles to avoid decimal precision loss. Return null if the denominator is 0."""
    return try_divide(numerator.cast("double"), denominator.cast("double"))


def growth_rate(current: str, previous: str) -> Column:
    """Return the change from ``previous`` to ``current`` as a fraction of ``previous``."""
    return safe_divide(col(current) - col(previous), col(previous))
