"""Parse DataFrames of workbooks (``file_name``, ``content``) into rows and cells.

Each file is parsed by a single task, and an unreadable file does not affect the others.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Iterable, Iterator
from itertools import batched, chain, islice
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, inline, when
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import NumericType, StringType, StructType

from sheetmill.functions.cells import get_cell, get_cell_number, get_cell_text
from sheetmill.session import ship_package
from sheetmill.xlsx.markup import parse_address
from sheetmill.xlsx.reader import WORKBOOK_READ_ERRORS, Workbook

_ROW_SCHEMA = (
    "sheet string, sheet_no int, active boolean, stamp string, row_no int,"
    " cells array<struct<col_no: int, kind: string, cell_value: string, number_format: string>>"
)
_CELL_STYLE_SCHEMA = (
    "sheet string, row_no int, col_no int, kind string, cell_value string, width double,"
    " number_format string, is_date boolean, bold boolean, font_size double, font_color string,"
    " fill_color string, centred boolean, thin_border boolean"
)

_RECORDS_PER_BATCH = 10_000

# An Arrow batch costs about as much as reading a small file, so files with fewer records than this
# are batched together.
_SMALL_RECORD_COUNT = 1_000

# Worksheet features to count, as a mapping of output column to XML tag.
FEATURE_TAGS = {
    "merged_ranges": "mergeCell",
    "panes": "pane",
    "conditional_formats": "cfRule",
    "validations": "dataValidation",
    "sized_columns": "col",
    "page_setups": "pageSetup",
}


class SheetRange(NamedTuple):
    """A subset of ``columns`` in one ``sheet``, starting at ``first_row``."""

    sheet: str
    first_row: int
    columns: frozenset[int]


def unpack(
    files_df: DataFrame, extract: Callable[[bytes], Iterable[tuple]], record_schema: str
) -> DataFrame:
    """Apply ``extract`` to each file and return ``file_name``, ``error`` and the record columns.

    A file that fails at any point produces a single row with ``error`` set and no partial records.
    """
    ship_package(files_df.sparkSession)
    schema = StructType.fromDDL(f"file_name string, error string, {record_schema}")
    record_type = pa.struct(to_arrow_schema(schema))
    null_fields = (None,) * (len(schema) - 2)

    def to_batches(records: Iterable[tuple]) -> list[pa.RecordBatch]:
        chunks = batched(records, _RECORDS_PER_BATCH)
        return [
            pa.RecordBatch.from_struct_array(pa.array(chunk, record_type))
            for chunk in chunks
        ]

    def build_error_records(name: str, error: Exception) -> list[tuple]:
        return [(name, f"{type(error).__name__}: {error}", *null_fields)]

    def batch_single_file(name: str, records: Iterable[tuple]) -> list[pa.RecordBatch]:
        try:
            return to_batches(records)
        except WORKBOOK_READ_ERRORS as error:
            return to_batches(build_error_records(name, error))

    def batch_small_files(
        small_files: list[tuple[str, list[tuple]]],
    ) -> list[pa.RecordBatch]:
        try:
            return to_batches(
                chain.from_iterable(records for _, records in small_files)
            )
        except WORKBOOK_READ_ERRORS:
            return [batch for file in small_files for batch in batch_single_file(*file)]

    def parse_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        small_files, buffered_count = [], 0
        for batch in batches:
            for name, content in zip(batch["file_name"].to_pylist(), batch["content"]):
                try:
                    records = (
                        (name, None, *row) for row in extract(content.as_py() or b"")
                    )
                    head = list(islice(records, _SMALL_RECORD_COUNT))
                except WORKBOOK_READ_ERRORS as error:
                    head = build_error_records(name, error)
                if is_small := len(head) < _SMALL_RECORD_COUNT:
                    small_files.append((name, head))
                buffered_count += len(head) or 1
                if buffered_count >= _SMALL_RECORD_COUNT:
                    yield from batch_small_files(small_files)
                    small_files, buffered_count = [], 0
                if not is_small:
                    yield from batch_single_file(name, chain(head, records))
        yield from batch_small_files(small_files)

    return files_df.select("file_name", "content").mapInArrow(parse_files, schema)


def read_rows(
    files_df: DataFrame, stamp_cell: str = "B1", area: SheetRange | None = None
) -> DataFrame:
    """Return one row per non-empty sheet row, with its non-empty ``cells``.

    Unless ``area`` is set, each sheet also gets a row 0 with no cells, so empty sheets are included.
    ``stamp`` carries the text of ``stamp_cell`` from that row onward, which avoids joining each row
    to its file's header. Spark cannot push filters down into Python, so pass ``area`` if only part
    of a workbook is needed.
    """
    stamp_row, stamp_col = parse_address(stamp_cell)
    first_row, columns = (area.first_row, area.columns) if area else (1, None)

    def extract_rows(content: bytes) -> Iterator[tuple]:
        workbook = Workbook(content)
        number_formats = [style.number_format for style in workbook.styles]
        for sheet_no, sheet in enumerate(workbook.sheets, 1):
            if area and sheet.name != area.sheet:
                continue
            sheet_info = (sheet.name, sheet_no, sheet == workbook.active)
            stamp = None
            if not area:
                yield *sheet_info, stamp, 0, []
            for row_no, raw_cells in workbook.rows(sheet):
                if row_no == stamp_row:
                    stamp = next(
                        (c[2] for c in raw_cells if c[:2] == (stamp_col, "string")),
                        None,
                    )
                if row_no < first_row:
                    continue
                cells = [
                    (col_no, kind, text, number_formats[style_no])
                    for col_no, kind, text, style_no in raw_cells
                    if text and (columns is None or col_no in columns)
                ]
                if cells:
                    yield *sheet_info, stamp, row_no, cells

    return unpack(files_df, extract_rows, _ROW_SCHEMA)


def explode_cells(rows_df: DataFrame) -> DataFrame:
    """Explode the output of :func:`read_rows` into one row per cell.

    Numbers go in ``number_value`` and all other values in ``text_value``.
    """
    is_number = col("kind") == "number"
    return rows_df.select("file_name", "sheet", "row_no", inline("cells")).select(
        "file_name",
        "sheet",
        "row_no",
        "col_no",
        "kind",
        when(~is_number, col("cell_value")).alias("text_value"),
        when(is_number, col("cell_value")).try_cast("double").alias("number_value"),
        "number_format",
    )


def typed_columns(schema: str, first_col: int = 1) -> list[Column]:
    """Map the cells from :func:`read_rows` to the columns of ``schema`` by position.

    Cells that do not match their column's type become null.
    """
    columns = []
    for col_no, field in enumerate(StructType.fromDDL(schema), first_col):
        cell = get_cell(col_no)
        if isinstance(field.dataType, StringType):
            value = get_cell_text(cell)
        elif isinstance(field.dataType, NumericType):
            value = get_cell_number(cell, field.dataType.simpleString())
        else:
            value = when(cell["kind"] != "number", cell["cell_value"]).try_cast(
                field.dataType
            )
        columns.append(value.alias(field.name))
    return columns


def read_cell_styles(files_df: DataFrame) -> DataFrame:
    """Return one row per stored cell, including empty cells, with its style and column width."""

    def extract_styles(content: bytes) -> Iterator[tuple]:
        workbook = Workbook(content)
        for sheet in workbook.sheets:
            widths = {
                col_no: float(col_range.attrib["width"])
                for col_range in workbook.design(sheet).iterfind("{*}cols/*")
                for col_no in range(
                    int(col_range.attrib["min"]), int(col_range.attrib["max"]) + 1
                )
                if "width" in col_range.attrib
            }
            for row_no, cells in workbook.rows(sheet):
                for col_no, kind, text, style_no in cells:
                    style = workbook.styles[style_no]
                    yield sheet.name, row_no, col_no, kind, text, widths.get(
                        col_no
                    ), *style

    return unpack(files_df, extract_styles, _CELL_STYLE_SCHEMA)


def read_features(files_df: DataFrame) -> DataFrame:
    """Return one row per file with counts of its sheets, formulas and worksheet features."""

    def count_features(content: bytes) -> Iterator[tuple]:
        workbook = Workbook(content)
        sheet_roots = [workbook.design(sheet) for sheet in workbook.sheets]
        tag_counts = Counter(
            element.tag.rpartition("}")[2]
            for root in sheet_roots
            for element in root.iter()
        )
        cells = (
            cell
            for sheet in workbook.sheets
            for _, row in workbook.rows(sheet)
            for cell in row
        )
        formula_count = sum(kind == "formula" for _, kind, _, _ in cells)
        yield len(workbook.sheets), formula_count, *[
            tag_counts[tag] for tag in FEATURE_TAGS.values()
        ]

    column_names = ["sheet_count", "formulas", *FEATURE_TAGS]
    return unpack(
        files_df, count_features, ", ".join(f"{name} int" for name in column_names)
    )
