"""Write reports by filling template workbooks.

Each template is validated and staged on shared storage once, and sheet lines reference it by path.
Lines are shuffled once, by output file, and Spark then renders their cells. The task writing a file
merges those cells into the template, so shuffle size depends on the data, not the template size.
"""

from __future__ import annotations

import hashlib
import heapq
from collections.abc import Iterator, Sequence
from datetime import date, datetime
from functools import lru_cache, partial
from itertools import chain
from operator import itemgetter
from typing import BinaryIO

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, size, struct, when

from sheetmill import storage
from sheetmill.functions.cells import column_letters_sql
from sheetmill.functions.file_names import NAME_DATE_FORMAT, build_output_name
from sheetmill.functions.weeks import (
    timestamp_ntz_literal,
    resolve_run_time,
    format_timestamp,
)
from sheetmill.operators.layout import (
    DEFAULT_FORM_LAYOUT,
    FormLayout,
    place_cells,
    paginate_rows,
    to_sheet_lines,
)
from sheetmill.session import ship_package, create_local_df
from sheetmill.sinks.packing import (
    part_file_name,
    is_serial_date_sql,
    cell_xml_sql,
    write_files,
)
from sheetmill.sources.folders import FileSet
from sheetmill.xlsx.markup import parse_address
from sheetmill.xlsx.reader import WORKBOOK_READ_ERRORS, Workbook
from sheetmill.xlsx.template import SerializedCell, FillRegion, Template, text_cell_xml
from sheetmill.xlsx.writer import header_row_xml, build_single_sheet_workbook

_STAGED_TEMPLATE_SCHEMA = pa.schema(
    dict.fromkeys(["template", "path", "error"], pa.string())
)


def stage_templates(
    files_df: DataFrame, layout: FormLayout = DEFAULT_FORM_LAYOUT
) -> DataFrame:
    """Validate each ``template`` and return its staged ``path``, or an ``error`` if invalid."""
    ship_package(files_df.sparkSession)
    staging_dir = storage.new_staging_path(files_df.sparkSession, "templates")
    storage.make_folder(staging_dir)

    def stage_file(name: str, content: bytes) -> dict[str, str]:
        try:
            Template(Workbook(content), layout.sheet).check()
        except WORKBOOK_READ_ERRORS as error:
            return {"template": name, "error": f"{type(error).__name__}: {error}"}
        path = storage.join(staging_dir, hashlib.sha256(content).hexdigest())
        with storage.publishing(path) as stream:
            stream.write(content)
        return {"template": name, "path": path}

    def stage_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [
                stage_file(name.as_py(), content.as_py() or b"")
                for name, content in zip(*batch.columns)
            ]
            yield pa.RecordBatch.from_pylist(rows, _STAGED_TEMPLATE_SCHEMA)

    schema = "template string, path string, error string"
    return storage.materialize(
        files_df.select("file_name", "content").mapInArrow(stage_batches, schema)
    )


def stage_template_or_blank(
    files_df: DataFrame, template: str, layout: FormLayout = DEFAULT_FORM_LAYOUT
) -> DataFrame:
    """Stage ``template``, or a blank workbook with the same name if it is missing or invalid."""
    staged_df = stage_templates(files_df.filter(col("file_name") == template), layout)
    if staged_df.filter("error IS NULL").isEmpty():
        return stage_templates(
            create_default_template(files_df.sparkSession, template, layout=layout),
            layout,
        )
    return staged_df


def create_default_template(
    spark: SparkSession,
    name: str,
    headers: Sequence[str] = (),
    layout: FormLayout = DEFAULT_FORM_LAYOUT,
) -> DataFrame:
    """Create a template called ``name`` containing only ``headers`` in the row above the anchor."""
    include_header = headers and layout.first_row > 1
    rows = (
        [header_row_xml(headers, layout.first_row - 1, layout.first_col)]
        if include_header
        else []
    )
    template_files = [(name, build_single_sheet_workbook(layout.sheet, rows))]
    return create_local_df(spark, template_files, "file_name string, content binary")


def publish_report(
    result_df: DataFrame,
    templates: DataFrame,
    template: str,
    output_dir: str,
    order_by: Sequence[str | Column],
    run_at: Column | datetime | date | str | None = None,
    columns: Sequence[str] | None = None,
    split_by: Sequence[str] = (),
    layout: FormLayout = DEFAULT_FORM_LAYOUT,
    date_format: str = NAME_DATE_FORMAT,
) -> FileSet:
    """Write ``result_df`` to a dated copy of ``template``, or to one copy per ``split_by`` key.

    ``templates`` has the columns ``file_name`` and ``content``. ``run_at`` defaults to the current
    time; passing a column produces one copy per run date. No file is written if the input is empty
    or the template is missing or unreadable. ``result_df`` is evaluated more than once.
    """
    columns = list(
        columns or [name for name in result_df.columns if name not in split_by]
    )
    run_at = (
        run_at
        if isinstance(run_at, Column)
        else timestamp_ntz_literal(resolve_run_time(run_at))
    )
    name = build_output_name(lit(template), run_at, date_format, split_by)
    with_file_df = result_df.withColumns(
        {"_file": name, "_stamp": format_timestamp(run_at)}
    )
    lines_df = (
        to_sheet_lines(
            with_file_df,
            ["_file"],
            order_by,
            columns,
            layout.percent_marker,
            keep=["_stamp"],
        )
        .withColumnsRenamed({"_file": "file_name", "_stamp": "stamp"})
        .withColumn("template", lit(template))
    )
    staged_df = stage_templates(templates.filter(col("file_name") == template), layout)
    return fill_templates(lines_df, staged_df, output_dir, layout)


def get_write_partition_count(spark: SparkSession) -> int:
    """Return the number of partitions to use for writing files.

    Writing is slow relative to the data volume, so these partitions are not coalesced by size.
    """
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def fill_templates(
    lines_df: DataFrame,
    staged_df: DataFrame,
    output_dir: str,
    layout: FormLayout = DEFAULT_FORM_LAYOUT,
    file_key: str = "file_name",
    line_order: str = "position",
) -> FileSet:
    """Write lines keyed by ``file_name`` into copies of their ``template``, with their ``stamp``.

    ``staged_df`` is the output of :func:`stage_templates`. Lines beyond the sheet's capacity
    overflow into additional files, and lines without a valid template are dropped. Dates are
    written as text unless the template cell has a date format. Merged ranges are preserved; if
    they hide any values, the file gets a ``warning`` in the listing.

    ``file_key`` can be any column that maps one-to-one to the file name, and ``line_order`` any
    column that increases with position. Input that is already partitioned by ``file_key`` into
    :func:`get_write_partition_count` partitions and sorted by both columns is not shuffled or
    sorted again.
    """
    file_metadata = struct("path", "stamp", size("cells").alias("width"))
    sorted_df = (
        lines_df.join(
            staged_df.filter("error IS NULL").select("template", "path"), "template"
        )
        .withColumns(paginate_rows(layout.capacity, 0))
        .withColumns(
            {
                "file_name": part_file_name(),
                "head": when(col("sheet_row") == 0, file_metadata),
                "position": col("sheet_row"),
            }
        )
        .repartition(get_write_partition_count(lines_df.sparkSession), file_key)
        .sortWithinPartitions(file_key, line_order)
    )
    address_sql = f"concat({column_letters_sql('col_no')}, row_no)"
    records_df = place_cells(
        sorted_df, ["file_name", "head"], layout.anchor
    ).selectExpr(
        "file_name",
        "head.path",
        "head.stamp",
        "nvl(head.width, 0) AS width",
        "row_no",
        "col_no",
        "kind",
        "0 AS style_no",
        "number_format",
        f"{cell_xml_sql('kind', 'cell_value', address_sql)} AS markup",
        f"if({is_serial_date_sql('kind', 'cell_value')}, cell_value, NULL) AS date_text",
    )
    return write_files(records_df, output_dir, partial(_write_filled_template, layout))


@lru_cache(maxsize=32)
def _load_template(path: str, sheet: str) -> Template:
    return Template(Workbook(storage.read_bytes(path)), sheet)


@lru_cache(maxsize=32)
def _build_fill_region(layout: FormLayout, width: int) -> FillRegion:
    columns = range(layout.first_col, layout.first_col + width)
    return FillRegion(layout.first_row, columns, parse_address(layout.stamp_cell))


def _write_filled_template(
    layout: FormLayout, stream: BinaryIO, records: Iterator[tuple]
) -> str | None:
    first_record = next(records)
    _, path, timestamp, width, *_ = first_record
    region = _build_fill_region(layout, width)
    cells = (record[4:] for record in chain([first_record], records))
    timestamp_cell = SerializedCell(
        *region.stamp, "string", 0, None, text_cell_xml(timestamp or "")
    )
    if timestamp_cell.row_no < region.first_row:
        cells = chain([timestamp_cell], cells)
    elif timestamp_cell.col_no not in region.columns:
        cells = heapq.merge([timestamp_cell], cells, key=itemgetter(0, 1))
    conflicting_ranges = _load_template(path, layout.sheet).write(stream, cells, region)
    return (
        f"merged cells hide figures in {', '.join(conflicting_ranges)}"
        if conflicting_ranges
        else None
    )
