"""Clean a DataFrame using a mapping of column names to conversion rules.

======= ==========================================================================
date    ``yyyy-MM-dd`` string; blank values become null
upper   uppercase string
lower   lowercase string
int     integer, truncated toward zero; missing or unparseable values become 0
float   number with two decimal places; unparseable values become null
======= ==========================================================================

Unknown rule types and rules for columns not in the schema are ignored, so one rule set can be
shared across reports.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    explode,
    expr,
    inline,
    lit,
    struct,
    when,
)
from pyspark.sql.types import DateType, StructField, TimestampNTZType, TimestampType

from sheetmill.functions.columns import column
from sheetmill.functions.conversions import (
    is_blank,
    to_float,
    to_int,
    to_lower,
    to_upper,
    try_int,
)
from sheetmill.functions.dates import DATE_FORMS, strict_date, try_date

Rules = Mapping[str, str] | None
DateParser = Callable[[Column, Sequence[str]], Column]


def apply_rules(
    df: DataFrame, rules: Rules, date_forms: Sequence[str] = DATE_FORMS
) -> DataFrame:
    """Replace columns with their converted values in one projection. Invalid dates fail the job."""
    converted_cols = {
        field.name: _apply_rule(field, kind, date_forms, strict_date)
        for field, kind in _get_fields_with_rules(df, rules)
    }
    return df.withColumns(converted_cols) if converted_cols else df


def split_valid_invalid(
    df: DataFrame, rules: Rules, date_forms: Sequence[str] = DATE_FORMS
) -> tuple[DataFrame, DataFrame]:
    """Split into converted valid rows and unchanged rows that contain an unparseable date."""
    date_fields = {
        field.name: field
        for field, kind in _get_fields_with_rules(df, rules)
        if kind == "date"
    }
    if not date_fields:
        return apply_rules(df, rules), df.limit(0)
    dates_struct = struct(
        *[
            _apply_rule(f, "date", date_forms, try_date).alias(n)
            for n, f in date_fields.items()
        ]
    )
    # The generator blocks predicate pushdown, so the filter does not parse each date a second time.
    parsed_df = df.withColumn("_days", explode(array(dates_struct)))
    parsed_cols = {name: col("_days")[name] for name in date_fields}
    is_invalid = reduce(
        or_,
        [
            ~is_blank(column(name)) & parsed.isNull()
            for name, parsed in parsed_cols.items()
        ],
    )
    remaining_rules = {
        name: kind for name, kind in rules.items() if name not in date_fields
    }
    valid_df = apply_rules(
        parsed_df.filter(~is_invalid).withColumns(parsed_cols), remaining_rules
    )
    return valid_df.drop("_days"), parsed_df.filter(is_invalid).drop("_days")


def audit_rules(
    df: DataFrame,
    rules: Rules,
    keys: Sequence[str] = (),
    date_forms: Sequence[str] = DATE_FORMS,
) -> DataFrame:
    """Count blank and unparseable values per group for each column that has a rule.

    ``bad_example`` is the smallest unparseable value, included as a sample for the data owners.
    """
    fields_with_rules = _get_fields_with_rules(df, rules)
    if not fields_with_rules:
        raise ValueError("no rule applies to any column of the table")
    check_results = [
        struct(
            lit(field.name).alias("column_name"),
            is_blank(column(field.name)).alias("_missing"),
            when(
                _is_unparseable(field, kind, date_forms),
                column(field.name).cast("string"),
            ).alias("_bad"),
        )
        for field, kind in fields_with_rules
    ]
    return (
        df.select(*map(column, keys), inline(array(*check_results)))
        # Pre-aggregate to shrink the input to the sort-based aggregation that a string min needs.
        .groupBy(*map(column, keys), "column_name", "_missing", "_bad")
        .agg(count("*").alias("_rows"))
        .groupBy(*map(column, keys), "column_name")
        .agg(
            F.sum("_rows").alias("line_count"),
            expr("sum(if(_missing, _rows, 0))").alias("missing_count"),
            expr("sum(if(_bad IS NULL, 0, _rows))").alias("bad_count"),
            F.min("_bad").alias("bad_example"),
        )
    )


def _get_fields_with_rules(
    df: DataFrame, rules: Rules
) -> list[tuple[StructField, str]]:
    return [
        (field, rules[field.name]) for field in df.schema if field.name in (rules or {})
    ]


def _apply_rule(
    field: StructField, kind: str, date_forms: Sequence[str], parse_date: DateParser
) -> Column:
    value = column(field.name)
    match kind:
        case "date" if isinstance(
            field.dataType, (DateType, TimestampType, TimestampNTZType)
        ):
            return value.cast("date").cast("string")
        case "date":
            return parse_date(value, date_forms).cast("string")
        case "upper":
            return to_upper(value)
        case "lower":
            return to_lower(value)
        case "int":
            return to_int(value, field.dataType)
        case "float":
            return to_float(value, field.dataType)
    return value


def _is_unparseable(field: StructField, kind: str, date_forms: Sequence[str]) -> Column:
    """Return a condition that is true for non-blank values the rule cannot parse."""
    value = column(field.name)
    if kind == "int":
        result = try_int(value, field.dataType)
    else:
        result = _apply_rule(field, kind, date_forms, try_date)
    return ~is_blank(value) & result.isNull()
