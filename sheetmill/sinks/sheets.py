"""Excel exports without a template: a header row followed by the data rows.

Spark sorts the rows, computes column widths and renders each row's XML. A single shuffle sends each
file's rows to the task that zips them. Results that exceed the sheet row limit are split across
multiple files, so no task receives more than one sheet's worth of rows for any key.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator, Mapping, Sequence
from datetime import datetime
from functools import partial, reduce
from itertools import chain, count, groupby
from operator import itemgetter
from typing import BinaryIO

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, expr, lit, when

from sheetmill.functions.cells import (
    WIDTH_LIMIT,
    WIDTH_PADDING,
    column_letters_sql,
    column_width,
)
from sheetmill.functions.file_names import WORKBOOK_EXTENSION, build_workbook_name
from sheetmill.functions.weeks import resolve_run_time
from sheetmill.operators.layout import paginate_rows, to_sheet_lines
from sheetmill.sinks.packing import (
    part_file_name,
    is_serial_date_sql,
    cell_xml_sql,
    part_number,
    write_files,
)
from sheetmill.sources.folders import FileSet
from sheetmill.xlsx import writer
from sheetmill.xlsx.markup import MAX_COLUMNS, MAX_ROWS, MAX_SHEET_NAME_LENGTH

# Default sheet name for single-sheet exports (Chinese for "data").
DATA_SHEET = "数据"
ROWS_PER_FILE = MAX_ROWS - 1


def export_table(
    df: DataFrame,
    output_dir: str,
    prefix: str,
    order_by: Sequence[str | Column],
    columns: Sequence[str] | None = None,
    split_by: Sequence[str] = (),
    sheet: str = DATA_SHEET,
    styled: bool = True,
    rows_per_file: int | None = None,
) -> FileSet:
    """Write ``df`` to ``<prefix>.xlsx``, or to ``<prefix>_<key>.xlsx`` for each ``split_by`` key.

    A styled sheet has a white-on-blue header, centred and bordered cells, and auto-fitted columns.
    If ``rows_per_file`` is set, files are numbered from 1 and empty input produces no file.
    """
    columns = list(columns or [name for name in df.columns if name not in split_by])
    with_file_df = df.withColumn("_file", build_workbook_name(prefix, split_by))
    lines_df = to_sheet_lines(with_file_df, ["_file"], order_by, columns).selectExpr(
        "_file AS file_name", "1 AS sheet_no", "position", "cells"
    )
    even_if_empty = (
        None
        if split_by or rows_per_file
        else create_file_name_df(df, prefix + WORKBOOK_EXTENSION)
    )
    return write_sheets(
        lines_df, {sheet: columns}, output_dir, styled, rows_per_file, even_if_empty
    )


def export_bundle(
    tables: Mapping[str, DataFrame],
    output_dir: str,
    file_name: str | None = None,
    order_by: Mapping[str, Sequence[str | Column]] | None = None,
) -> FileSet:
    """Write a workbook with one sheet per table, sorted by all columns by default."""
    if not tables:
        raise ValueError("a workbook needs at least one sheet")
    sheet_dfs = [
        to_sheet_lines(
            df, [], (order_by or {}).get(name, df.columns), df.columns
        ).withColumn("sheet_no", lit(sheet_no))
        for sheet_no, (name, df) in enumerate(tables.items(), 1)
    ]
    name = file_name or default_bundle_name()
    lines_df = reduce(DataFrame.union, sheet_dfs).withColumn("file_name", lit(name))
    headers = {sheet: df.columns for sheet, df in tables.items()}
    return write_sheets(
        lines_df, headers, output_dir, even_if_empty=create_file_name_df(lines_df, name)
    )


def create_file_name_df(df: DataFrame, file_name: str) -> DataFrame:
    """Create a single-row DataFrame containing ``file_name``, using the session of ``df``."""
    return df.sparkSession.range(1, numPartitions=1).select(
        lit(file_name).alias("file_name")
    )


def default_bundle_name(run_at: datetime | None = None) -> str:
    """Return the default timestamped file name for a multi-sheet workbook."""
    return f"report_{resolve_run_time(run_at):%Y%m%d_%H%M%S}.xlsx"


def sanitize_sheet_names(names: Iterable[str]) -> dict[str, str]:
    """Map each of ``names`` to a valid, unique sheet name.

    Names are truncated to the 31-character limit. On a case-insensitive collision, the name that
    sorts first keeps its sanitized form and the others get a numeric suffix.
    """
    base_names = {
        name: re.sub(r"[\[\]:*?/\\]|\A'|'\Z", "_", name[:MAX_SHEET_NAME_LENGTH]) or "_"
        for name in sorted(names)
    }
    reserved = {base_name.lower() for base_name in base_names.values()}
    used = set()
    sheet_names = {}
    for name, sheet_name in base_names.items():
        if sheet_name.lower() in used:
            candidates = (
                f"{base_names[name][: MAX_SHEET_NAME_LENGTH - len(f'_{n}')]}_{n}"
                for n in count(2)
            )
            sheet_name = next(
                candidate
                for candidate in candidates
                if candidate.lower() not in reserved | used
            )
        used.add(sheet_name.lower())
        sheet_names[name] = sheet_name
    return sheet_names


def write_sheets(
    lines_df: DataFrame,
    headers: Mapping[str, Sequence[str]],
    output_dir: str,
    styled: bool = False,
    rows_per_file: int | None = None,
    even_if_empty: DataFrame | None = None,
) -> FileSet:
    """Write sheet lines keyed by ``file_name`` and ``sheet_no`` to workbooks.

    Every file contains all sheets in ``headers``, in order and numbered from 1, including sheets
    with no data. Files listed in ``even_if_empty`` are written even if they have no rows.
    """
    if rows_per_file is not None and not 1 <= rows_per_file <= ROWS_PER_FILE:
        raise ValueError(f"a sheet holds 1 to {ROWS_PER_FILE} rows below its header")
    if not headers or max(map(len, headers.values())) > MAX_COLUMNS:
        raise ValueError(
            f"a workbook needs a sheet, and a sheet at most {MAX_COLUMNS} columns"
        )
    rows_df = lines_df.withColumns(
        paginate_rows(rows_per_file or ROWS_PER_FILE, 2)
    ).select(
        part_file_name(bool(rows_per_file)).alias("file_name"),
        "sheet_no",
        "sheet_row",
        "cells",
    )
    if even_if_empty is not None:
        placeholders_df = even_if_empty.selectExpr("file_name", "0 AS sheet_no")
        rows_df = rows_df.unionByName(placeholders_df, allowMissingColumns=True)
    records_df = (
        rows_df.repartition("file_name")
        .sortWithinPartitions("file_name", "sheet_no", "sheet_row")
        .withColumn("widths", _column_widths(headers) if styled else lit(0))
        .sortWithinPartitions("file_name", "sheet_no", "sheet_row")
        .select("file_name", "sheet_no", "widths", _row_xml(styled).alias("xml"))
    )
    sheet_names = sanitize_sheet_names(headers)
    sheet_headers = {
        sheet_names[name]: list(header) for name, header in headers.items()
    }
    return write_files(
        records_df, output_dir, partial(_write_workbook_file, sheet_headers, styled)
    )


def renumber_across_parts(rows: DataFrame) -> DataFrame:
    """Renumber rows read from an export consecutively across parts, dropping repeated headers."""
    row_no = col("row_no") + (part_number() - 1) * ROWS_PER_FILE
    return rows.filter((part_number() == 1) | (col("row_no") > 1)).withColumn(
        "row_no", row_no
    )


def _column_widths(headers: Mapping[str, Sequence[str]]) -> Column:
    """Compute column widths on each sheet's first data row. The window needs no extra shuffle."""
    sheet_window = Window.partitionBy("file_name", "sheet_no")
    widths = [
        column_width(
            F.max(expr(f"nvl(length(get(cells, {col_idx}).cell_value), 0)")).over(
                sheet_window
            )
        )
        for col_idx in range(max(map(len, headers.values())))
    ]
    return when(col("sheet_row") == 2, array(*widths))


def _row_xml(styled: bool) -> Column:
    body_style = writer.STYLED_BODY if styled else writer.PLAIN_BODY
    style_sql = f"{body_style} + if({is_serial_date_sql('c.kind', 'c.cell_value')}, if(c.kind = 'date', 1, 2), 0)"
    address_sql = f"concat({column_letters_sql('(at + 1)')}, sheet_row)"
    markup_sql = cell_xml_sql("c.kind", "c.cell_value", address_sql)
    cell_sql = (
        f"""concat('<c r="', {address_sql}, '" s="', {style_sql}, '"', {markup_sql})"""
    )
    output_cell_sql = (
        cell_sql if styled else f"if(c.cell_value <> '', {cell_sql}, NULL)"
    )
    cells_sql = f"array_join(transform(cells, (c, at) -> {output_cell_sql}), '')"
    return expr(f"""concat('<row r="', sheet_row, '">', {cells_sql}, '</row>')""")


def _write_workbook_file(
    headers: dict[str, list[str]],
    styled: bool,
    stream: BinaryIO,
    records: Iterator[tuple],
) -> None:
    def render_sheets() -> Iterator[Iterator[str]]:
        # Skip sheet 0 records: they are placeholders that only force the file to be written.
        sheet_groups = groupby(filter(itemgetter(1), records), itemgetter(1))
        next_sheet_no, rows = next(sheet_groups, (None, None))
        for sheet_no, header in enumerate(headers.values(), 1):
            if sheet_no == next_sheet_no:
                yield _render_worksheet(header, styled, rows)
                next_sheet_no, rows = next(sheet_groups, (None, None))
            else:
                yield _render_worksheet(header, styled, iter(()))

    writer.write_workbook(stream, list(headers), render_sheets())


def _render_worksheet(
    header: list[str], styled: bool, records: Iterator[tuple]
) -> Iterator[str]:
    style = writer.STYLED_HEADER if styled else writer.PLAIN_BODY
    _, _, data_widths, first_row = next(records, (None, None, [0] * len(header), ""))
    rows = chain(
        [writer.header_row_xml(header, style=style), first_row],
        map(itemgetter(3), records),
    )
    if not styled:
        return writer.worksheet(rows)
    header_widths = [min(len(title) + WIDTH_PADDING, WIDTH_LIMIT) for title in header]
    return writer.worksheet(rows, list(map(max, header_widths, data_widths)))
