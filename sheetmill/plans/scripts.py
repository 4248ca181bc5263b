"""Run a directory of SQL scripts, isolating failures per script."""

from __future__ import annotations

import hashlib
import json
import logging
import re
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial, reduce
from itertools import groupby

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, monotonically_increasing_id
from pyspark.sql.types import CalendarIntervalType, NullType

from sheetmill import storage
from sheetmill.functions.cells import PERCENT_MARKER, build_row_cells
from sheetmill.functions.columns import column
from sheetmill.functions.file_names import SCRIPT_EXTENSION
from sheetmill.functions.sql_text import is_query, statement_of
from sheetmill.operators.ordered import add_row_numbers
from sheetmill.plans.engines import Engine
from sheetmill.session import run_concurrently
from sheetmill.sinks.stored_table import BatchId, StoredTable

log = logging.getLogger(__name__)

# Monotonically increasing column that preserves a script's output order in its stored result.
ROW_ORDER_COLUMN = "_row_order"


@dataclass(frozen=True)
class ScriptResult:
    """The result of one script: stored ``rows``, an ``affected_rows`` count, or an ``error``."""

    report: str
    rows: DataFrame | None = None
    row_count: int = 0
    affected_rows: int | None = None
    error: str | None = None

    @property
    def columns(self) -> list[str]:
        """The result's column names, excluding the row order column."""
        return [] if self.rows is None else self.rows.columns[:-1]


def describe_error(error: Exception) -> str:
    """Return the error's type and first line, without Spark's query plans and stack traces."""
    lines = str(getattr(error, "java_exception", error)).strip().splitlines()
    return f"{type(error).__name__}: {lines[0] if lines else ''}"


def get_result_table(spark: SparkSession, result_dir: str, report: str) -> StoredTable:
    """Return the table where :func:`run_scripts` stores the rows of ``report``."""
    table_name = re.sub("[^A-Za-z0-9]+", "_", report).strip("_")
    if table_name != report.lower() or not table_name:
        table_name += "-" + hashlib.sha256(report.encode()).hexdigest()[:12]
    return StoredTable(spark, storage.join(result_dir, table_name))


def run_scripts(
    spark: SparkSession,
    script_dir: str,
    engine: Engine,
    bind_params: Callable[[str], str],
    result_dir: str,
    run_id: str | None = None,
) -> list[ScriptResult]:
    """Run each UTF-8 ``.sql`` file in a directory after applying ``bind_params`` to its text.

    Scripts take effect in name order. Consecutive queries run concurrently and write their results
    directly to stored tables. A script that modifies data runs alone, so later ones see its changes.

    If ``run_id`` is given, each successful script is checkpointed, and a later call with the same
    ID reuses the checkpointed result instead of rerunning the script.
    """
    script_dir = storage.qualify_path(spark, script_dir)
    results, scripts = [], {}
    for file_name in storage.list_files(script_dir):
        if file_name.endswith(SCRIPT_EXTENSION):
            report = file_name.removesuffix(SCRIPT_EXTENSION)
            try:
                scripts[report] = bind_params(
                    _read_script(storage.join(script_dir, file_name))
                )
            except (OSError, ValueError) as error:
                results.append(_make_error_result(report, error))

    def execute_and_count(report: str, table: StoredTable) -> dict[str, int | None]:
        if is_query(scripts[report]):
            return {
                "row_count": table.overwrite(
                    _with_row_order(engine.query(scripts[report]))
                )
            }
        batch = BatchId(f"{run_id}/{report}") if run_id else None
        return {"affected_rows": engine.execute(scripts[report], batch)}

    def run_script(report: str) -> ScriptResult:
        try:
            table = get_result_table(spark, result_dir, report)
            execute = partial(execute_and_count, report, table)
            counts = (
                _run_with_checkpoint(
                    storage.join(table.path, "receipts"), run_id, execute
                )
                if run_id
                else execute()
            )
            return ScriptResult(
                report, table.read() if "row_count" in counts else None, **counts
            )
        except Exception as error:
            return _make_error_result(report, error)

    for is_read_only, reports in groupby(
        sorted(scripts), lambda report: is_query(scripts[report])
    ):
        jobs = [partial(run_script, report) for report in reports]
        results += (
            run_concurrently(spark, jobs) if is_read_only else [job() for job in jobs]
        )
    return sorted(results, key=lambda result: result.report)


def union_result_lines(
    results: Sequence[ScriptResult], percent_marker: str = PERCENT_MARKER
) -> DataFrame:
    """Union several results into one DataFrame of sheet lines, with a 1-based ``result_no``."""
    result_dfs = [
        result.rows.select(
            lit(result_no).alias("result_no"),
            ROW_ORDER_COLUMN,
            build_row_cells(result.rows, result.columns, percent_marker).alias("cells"),
        )
        for result_no, result in enumerate(results, 1)
    ]
    union_df = reduce(DataFrame.union, result_dfs)
    row_count = sum(result.row_count for result in results)
    return add_row_numbers(
        union_df, ["result_no"], [ROW_ORDER_COLUMN], row_count=row_count
    )


def _run_with_checkpoint(
    checkpoint_dir: str, run_id: str, func: Callable[[], dict]
) -> dict:
    """Return the result checkpointed for ``run_id``, running ``func`` to create it if missing."""
    if run_id not in storage.list_files(checkpoint_dir):
        payload = json.dumps(func()).encode()
        storage.make_folder(checkpoint_dir)
        with storage.publishing(storage.join(checkpoint_dir, run_id)) as stream:
            stream.write(payload)
    return json.loads(storage.read_bytes(storage.join(checkpoint_dir, run_id)))


def _read_script(path: str) -> str:
    sql = storage.read_bytes(path).decode("utf-8-sig")
    if not statement_of(sql):
        raise ValueError("the script is blank")
    return sql


def _make_error_result(report: str, error: Exception) -> ScriptResult:
    log.warning("script %s failed: %s", report, describe_error(error))
    return ScriptResult(report, error=describe_error(error))


def _with_row_order(df: DataFrame) -> DataFrame:
    """Add a row order column, since Parquet does not preserve order across files."""
    names = [name.lower() for name in df.columns]
    if duplicates := sorted({name for name in names if names.count(name) > 1}):
        raise ValueError(f"the result repeats the column names {duplicates}")
    string_casts = {
        field.name: column(field.name).cast("string")
        for field in df.schema
        if isinstance(field.dataType, (NullType, CalendarIntervalType))
    }
    return df.withColumns(
        {**string_casts, ROW_ORDER_COLUMN: monotonically_increasing_id()}
    )
