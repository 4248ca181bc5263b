"""Typed values as worksheet cells.

A cell is a struct of ``kind``, ``cell_value`` and ``number_format``. The value is text, so that
64-bit integers and decimals stay exact. A null format leaves the format of the template's cell.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr, least, lit, when
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    FloatType,
    FractionalType,
    IntegralType,
    MapType,
    NumericType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
)

from sheetmill.functions.columns import quote_identifier, require_columns

# Fractions in a column whose name contains this word, "growth rate", are shown as percentages.
PERCENT_MARKER = "增长率"

# The number formats of filled cells.
INTEGER_FORMAT = "#,##0"
AMOUNT_FORMAT = "#,##0.00"
PERCENT_FORMAT = "0.00%"

# A column is as wide as its longest text plus the padding, up to the limit.
WIDTH_PADDING = 2
WIDTH_LIMIT = 50

# For each family of types: the kind of its cells, and the SQL that renders a value as text.
_CELL_TYPE_MAPPINGS = (
    (NumericType, "number", "CAST({} AS STRING)"),
    (BooleanType, "boolean", "CAST({} AS STRING)"),
    (DateType, "date", "CAST({} AS STRING)"),
    (
        (TimestampType, TimestampNTZType),
        "timestamp",
        "substring_index(string({}), '.', 1)",
    ),
    ((ArrayType, MapType, StructType), "string", "to_json({})"),
    (BinaryType, "string", "coalesce(try_validate_utf8(string({0})), hex({0}))"),
    (DataType, "string", "CAST({} AS STRING)"),
)


def get_number_format(
    field: StructField, percent_marker: str = PERCENT_MARKER
) -> str | None:
    """The format of a column's numbers, chosen from its type and name; None for other columns."""
    if isinstance(field.dataType, IntegralType):
        return INTEGER_FORMAT
    if isinstance(field.dataType, FractionalType):
        return PERCENT_FORMAT if percent_marker in field.name else AMOUNT_FORMAT
    return None


def nan_to_null_sql(field: StructField) -> str:
    """SQL for the column's values with NaN turned into null, since both mean "missing"."""
    name = quote_identifier(field.name)
    floating = isinstance(field.dataType, (FloatType, DoubleType))
    return f"if(isnan({name}), NULL, {name})" if floating else name


def _cell_sql(field: StructField, percent_marker: str) -> str:
    value = nan_to_null_sql(field)
    kind, text = next(
        rest
        for family, *rest in _CELL_TYPE_MAPPINGS
        if isinstance(field.dataType, family)
    )
    code = get_number_format(field, percent_marker)
    number_format = (
        f"if({value} IS NULL, NULL, '{code}')" if code else "CAST(NULL AS STRING)"
    )
    return (
        f"struct(if({value} IS NULL, 'blank', '{kind}') AS kind,"
        f" {text.format(value)} AS cell_value, {number_format} AS number_format)"
    )


def build_row_cells(
    df: DataFrame, columns: Sequence[str], percent_marker: str = PERCENT_MARKER
) -> Column:
    """An array with one cell for each of ``columns``; missing values give 'blank' cells."""
    require_columns(df, columns)
    cells = ", ".join(_cell_sql(df.schema[name], percent_marker) for name in columns)
    return expr(f"array({cells})")


def column_letters_sql(col_no: str) -> str:
    """SQL for the letters of the column numbered ``col_no``: 1 is A, 27 is AA, 703 is AAA."""
    return (
        f"concat(if({col_no} > 702, char(65 + ({col_no} - 703) div 676), ''),"
        f" if({col_no} > 26, char(65 + ({col_no} - 27) div 26 % 26), ''),"
        f" char(65 + ({col_no} - 1) % 26))"
    )


def cell_ref(row_no: str = "row_no", col_no: str = "col_no") -> Column:
    """The address of a cell, such as ``E4``."""
    return expr(
        f"concat({column_letters_sql(quote_identifier(col_no))}, {quote_identifier(row_no)})"
    )


def column_width(longest: Column) -> Column:
    """The width of a column whose longest text has ``longest`` characters."""
    return least(longest + WIDTH_PADDING, lit(WIDTH_LIMIT))


def get_cell(col_no: int, cells: str = "cells") -> Column:
    """The cell in column ``col_no`` of a sheet row that was read; null if it is empty."""
    return expr(f"get({cells}, int(array_position({cells}.col_no, {col_no})) - 1)")


def get_cell_text(cell: Column) -> Column:
    """The cell's text, if it holds a string."""
    return when(cell["kind"] == "string", cell["cell_value"])


def get_cell_number(cell: Column, data_type: str = "double") -> Column:
    """The cell's number, if it holds a plain one; digits kept as text don't count."""
    return when(cell["kind"] == "number", cell["cell_value"]).try_cast(data_type)
