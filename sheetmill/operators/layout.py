"""Lay out result rows on worksheets.

The workbook sinks consume *lines*: rows with their sheet's keys, a zero-based ``position`` and an
array of ``cells``. Lines from different reports share a schema and can be written together.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    expr,
    greatest,
    inline,
    length,
    lit,
    posexplode,
    struct,
    when,
)

from sheetmill.functions.cells import (
    PERCENT_MARKER,
    column_width,
    get_number_format,
    nan_to_null_sql,
    build_row_cells,
)
from sheetmill.functions.columns import column, require_columns
from sheetmill.operators.ordered import OrderBy, add_row_numbers
from sheetmill.xlsx.markup import MAX_ROWS, parse_address


@dataclass(frozen=True)
class FormLayout:
    """Data placement in a form: by default from E4 of the "overview" sheet, with a stamp in B1."""

    sheet: str = "一览表"
    anchor: str = "E4"
    stamp_cell: str = "B1"
    percent_marker: str = PERCENT_MARKER

    def __post_init__(self) -> None:
        parse_address(self.anchor)
        parse_address(self.stamp_cell)

    @property
    def first_row(self) -> int:
        """The row number of the anchor."""
        return parse_address(self.anchor)[0]

    @property
    def first_col(self) -> int:
        """The column number of the anchor."""
        return parse_address(self.anchor)[1]

    @property
    def capacity(self) -> int:
        """The number of lines that fit between the anchor and the end of the sheet."""
        return MAX_ROWS - self.first_row + 1


DEFAULT_FORM_LAYOUT = FormLayout()


def to_sheet_lines(
    df: DataFrame,
    keys: Sequence[str],
    order_by: OrderBy,
    columns: Sequence[str],
    percent_marker: str = PERCENT_MARKER,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Convert ``columns`` to lines ordered by ``order_by``, with one sheet per value of ``keys``.

    Columns in ``keep`` are passed through to the output.
    """
    cells = build_row_cells(df, columns, percent_marker).alias("cells")
    position = col("_position").alias("position")
    numbered_df = add_row_numbers(df, keys, order_by, "_position")
    return numbered_df.select(*map(column, [*keys, *keep]), position, cells)


def paginate_rows(rows_per_file: int, first_row: int) -> dict[str, Column]:
    """Return expressions that paginate ``position`` into a 1-based ``file_no`` and ``sheet_row``."""
    return {
        "file_no": expr(f"int(position div {rows_per_file:d} + 1)"),
        "sheet_row": expr(f"int(position % {rows_per_file:d} + {first_row:d})"),
    }


def place_cells(lines: DataFrame, keys: Sequence[str], anchor: str) -> DataFrame:
    """Explode lines into one row per cell, with ``row_no`` and ``col_no`` starting at ``anchor``."""
    first_row, first_col = parse_address(anchor)
    key_columns = [column(key) for key in keys]
    cells_df = lines.select(
        *key_columns, "position", posexplode("cells").alias("_at", "_cell")
    )
    return cells_df.select(
        *key_columns,
        (col("position") + first_row).cast("int").alias("row_no"),
        (col("_at") + first_col).alias("col_no"),
        "_cell.*",
    )


def get_number_formats(
    df: DataFrame, keys: Sequence[str], percent_marker: str = PERCENT_MARKER
) -> DataFrame:
    """Return the number format and numeric value for each row and non-key column."""
    entries = []
    for field in (field for field in df.schema if field.name not in keys):
        format_code = get_number_format(field, percent_marker)
        number_value = expr(
            f"double({nan_to_null_sql(field) if format_code else 'NULL'})"
        )
        entries.append(
            struct(
                lit(field.name).alias("column_name"),
                when(number_value.isNotNull(), format_code)
                .cast("string")
                .alias("number_format"),
                number_value.alias("number_value"),
            )
        )
    return df.select(*map(column, keys), inline(array(*entries)))


def compute_column_widths(
    df: DataFrame, keys: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Return the ``longest`` text length, header included, and ``width`` per sheet and column."""
    require_columns(df, columns)
    entries = [
        struct(
            lit(col_no).alias("col_no"),
            lit(name).alias("column_name"),
            greatest(F.max(length(column(name).cast("string"))), lit(len(name))).alias(
                "longest"
            ),
        )
        for col_no, name in enumerate(columns, 1)
    ]
    return (
        df.groupBy(*map(column, keys))
        .agg(array(*entries).alias("_columns"))
        .select(*map(column, keys), inline("_columns"))
        .withColumn("width", column_width(col("longest")))
    )
