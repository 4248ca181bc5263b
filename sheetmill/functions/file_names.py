"""Build and parse the file names of templates and the dated workbooks generated from them."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, datetime

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    concat,
    concat_ws,
    left,
    length,
    lit,
    regexp_extract,
    regexp_replace,
    url_encode,
    when,
)

from sheetmill.functions.columns import column
from sheetmill.functions.dates import try_date
from sheetmill.functions.weeks import timestamp_ntz_literal

WORKBOOK_EXTENSION = ".xlsx"
SCRIPT_EXTENSION = ".sql"
NAME_DATE_FORMAT = "yyyyMMdd"

_DATED_NAME_PATTERN = r"\A([^/]*)_([0-9]{8})\.xlsx\z"


def is_top_level_file(file_name: str | Column, extension: str) -> Column:
    """Check whether a file has exactly this ``extension`` and is not in a subdirectory."""
    file_name = column(file_name)
    return file_name.endswith(extension) & ~file_name.contains("/")


def stem(file_name: str | Column, extension: str = WORKBOOK_EXTENSION) -> Column:
    """Return ``file_name`` without its ``extension``."""
    file_name = column(file_name)
    return left(file_name, length(file_name) - len(extension))


def build_workbook_name(
    prefix: str | Column, parts: Sequence[str | Column] = ()
) -> Column:
    """Build ``<prefix>_<part>_..._<part>.xlsx`` from column values.

    Parts are escaped to prevent name collisions and path traversal: values containing a separator
    or a character that file systems forbid are percent-encoded, and null becomes ``%00``.
    """
    prefix = lit(prefix)
    return concat(
        concat_ws("_", prefix, *map(_escape_name_part, parts)), lit(WORKBOOK_EXTENSION)
    )


def _escape_name_part(value: str | Column) -> Column:
    text = column(value).cast("string")
    encoded = regexp_replace(regexp_replace(url_encode(text), "_", "%5F"), r"\*", "%2A")
    escaped = when(text.rlike(r'[\x00-\x1f%_/\\:*?"<>|]'), encoded).otherwise(text)
    return coalesce(escaped, lit("%00"))


def build_output_name(
    template: str | Column,
    run_at: Column | datetime | date | str,
    date_format: str = NAME_DATE_FORMAT,
    split_by: Sequence[str | Column] = (),
) -> Column:
    """The name of a template's dated copy: ``sales20250101.xlsx`` gives ``sales_20260323.xlsx``.

    Every stretch of eight digits is taken for an old date and removed.
    """
    base_name = regexp_replace(stem(template), "[0-9]{8}", "")
    run_at = run_at if isinstance(run_at, Column) else timestamp_ntz_literal(run_at)
    parts = [
        base_name,
        *map(_escape_name_part, split_by),
        F.date_format(run_at, date_format),
    ]
    return when(
        base_name.isNotNull(), concat(concat_ws("_", *parts), lit(WORKBOOK_EXTENSION))
    )


def extract_report_name(file_name: str | Column) -> Column:
    """Extract the report name from ``<report>_<yyyyMMdd>.xlsx``."""
    return regexp_extract(file_name, _DATED_NAME_PATTERN, 1)


def extract_report_date(file_name: str | Column) -> Column:
    """Extract the date from ``<report>_<yyyyMMdd>.xlsx``, or null if the name does not match."""
    return try_date(
        regexp_extract(file_name, _DATED_NAME_PATTERN, 2), [NAME_DATE_FORMAT]
    )
