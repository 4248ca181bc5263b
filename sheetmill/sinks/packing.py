"""Shared helpers for workbook sinks: cell XML serialization and per-key file writes on executors."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import partial
from itertools import batched, groupby
from operator import itemgetter
from typing import BinaryIO

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    collect_list,
    concat,
    lit,
    nullif,
    regexp_extract,
    regexp_replace,
    sort_array,
    struct,
    when,
)

from sheetmill import storage
from sheetmill.functions.file_names import WORKBOOK_EXTENSION, stem
from sheetmill.session import ship_package
from sheetmill.sources.folders import LISTING_SCHEMA, FileSet
from sheetmill.xlsx.markup import ESCAPE_PREFIX_PATTERN, MAX_TEXT_LENGTH

_PART_SUFFIX_PATTERN = r"\.part([0-9]+)\.xlsx$"
_WRITE_RESULT_SCHEMA = pa.schema(
    {"file_name": pa.string(), "size": pa.int64(), "warning": pa.string()}
)


def is_serial_date_sql(cell_type: str, value: str) -> str:
    """Build a SQL predicate for cells storable as Excel serial dates; earlier dates stay text."""
    return f"({cell_type} IN ('date', 'timestamp') AND {value} >= '1900-03-01')"


def cell_xml_sql(cell_type: str, value: str, address: str) -> str:
    """Build the SQL expression for the XML that follows a cell's ``address`` and style attributes.

    Text is always stored as a string, so a leading ``=`` never becomes a formula. Text over the
    cell length limit raises an error naming the file (from the ``file_name`` column) and the cell.
    """
    error_format = f"'%s: the text for cell %s has %s characters, but a cell holds {MAX_TEXT_LENGTH}'"
    text = f"regexp_replace({value}, '{ESCAPE_PREFIX_PATTERN}', '_x005F_')"
    escaped_text = (
        f"replace(replace(replace({text}, '&', '&amp;'), '<', '&lt;'), '>', '&gt;')"
    )
    serial_date = (
        f"bigint(CAST({value} AS TIMESTAMP_NTZ) - TIMESTAMP_NTZ '1899-12-30') / 86400"
    )
    return f"""CASE
        WHEN {value} IS NULL OR {value} = '' THEN '/>'
        WHEN {cell_type} = 'number' AND endswith({value}, 'Infinity') THEN ' t="e"><v>#NUM!</v></c>'
        WHEN {cell_type} = 'number' THEN concat('><v>', {value}, '</v></c>')
        WHEN {cell_type} = 'boolean' THEN concat(' t="b"><v>', if({value} = 'true', 1, 0), '</v></c>')
        WHEN {is_serial_date_sql(cell_type, value)} THEN concat('><v>', {serial_date}, '</v></c>')
        WHEN length({value}) > {MAX_TEXT_LENGTH}
            THEN raise_error(format_string({error_format}, file_name, {address}, length({value})))
        ELSE concat(' t="inlineStr"><is><t xml:space="preserve">', {escaped_text}, '</t></is></c>')
    END"""


def part_file_name(numbered: bool = False) -> Column:
    """Build a part file's name from the ``file_name`` and ``file_no`` columns.

    Numbered files are ``a_1.xlsx``, ``a_2.xlsx``; others are ``a.xlsx``, ``a.part2.xlsx``.
    """
    suffix = concat(
        lit("_" if numbered else ".part"), "file_no", lit(WORKBOOK_EXTENSION)
    )
    suffixed_name = concat(stem("file_name"), suffix)
    return when((col("file_no") > 1) | numbered, suffixed_name).otherwise(
        col("file_name")
    )


def first_part_name(file_name: str = "file_name") -> Column:
    """Strip the ``.partN`` suffix from a file name, leaving other names unchanged."""
    return regexp_replace(file_name, _PART_SUFFIX_PATTERN, WORKBOOK_EXTENSION)


def part_number(file_name: str = "file_name") -> Column:
    """Extract the 1-based part number from a file name, defaulting to 1."""
    return coalesce(
        regexp_extract(file_name, _PART_SUFFIX_PATTERN, 1).try_cast("int"), lit(1)
    )


def group_file_parts(files: FileSet) -> DataFrame:
    """Group parts by the first part's name (``output``), collecting ``files`` and ``warning``."""
    sorted_parts = sort_array(
        collect_list(struct(part_number(), "file_name", "warning"))
    )
    return files.listing.groupBy(first_part_name().alias("output")).agg(
        sorted_parts["file_name"].alias("files"),
        nullif(array_join(sorted_parts["warning"], "; "), lit("")).alias("warning"),
    )


def write_files(
    df: DataFrame,
    output_dir: str,
    write_file: Callable[[BinaryIO, Iterator[tuple]], str | None],
) -> FileSet:
    """Call ``write_file`` once for each group of consecutive rows with the same file name.

    ``df`` must be partitioned and sorted by its first column, the file name. Rows are streamed, so
    a task never holds a whole file in memory, and a file gets its final name only when complete.
    The return value of ``write_file`` is recorded in the listing as the file's ``warning``.
    """
    spark = df.sparkSession
    ship_package(spark)
    output_dir = storage.qualify_path(spark, output_dir)

    def write_groups(
        staging_dir: str, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[dict]:
        rows = (row for batch in batches for row in zip(*map(_values, batch.columns)))
        for file_name, file_rows in groupby(rows, itemgetter(0)):
            if not file_name or "/" in file_name:
                raise ValueError(
                    f"not the name of a file in the output folder: {file_name!r}"
                )
            with storage.publishing(
                storage.join(output_dir, file_name), staging_dir
            ) as stream:
                warning = write_file(stream, file_rows)
                size = stream.tell()
            yield {"file_name": file_name, "size": size, "warning": warning}

    def write_partition(
        staging_dir: str, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        for write_results in batched(write_groups(staging_dir, batches), 1000):
            yield pa.RecordBatch.from_pylist(list(write_results), _WRITE_RESULT_SCHEMA)

    with storage.draft_folder(output_dir) as staging_dir:
        listing_df = df.mapInArrow(
            partial(write_partition, staging_dir), f"{LISTING_SCHEMA}, warning string"
        )
        return FileSet.record(output_dir, listing_df)


def _values(array: pa.Array) -> list:
    """Convert an Arrow array to a list, using the much faster NumPy path where it is lossless."""
    if pa.types.is_list(array.type) or (
        pa.types.is_integer(array.type) and array.null_count
    ):
        return array.to_pylist()
    return array.to_numpy(zero_copy_only=False).tolist()
