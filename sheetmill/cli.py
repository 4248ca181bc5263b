"""Command-line interface for schedulers and ``spark-submit``.

Arguments can be stored in a file, one per line, and passed as ``@file``.
"""

from __future__ import annotations

import argparse
import inspect
import logging
import os
from collections.abc import Callable, Sequence
from datetime import time

from pyspark.sql import DataFrame, SparkSession

from sheetmill import storage
from sheetmill.functions.file_names import NAME_DATE_FORMAT
from sheetmill.functions.weeks import WEEKDAYS, Schedule, parse_day
from sheetmill.operators.layout import DEFAULT_FORM_LAYOUT, FormLayout
from sheetmill.plans import (
    archive,
    cleaning,
    controls,
    dispatch,
    exports,
    forms,
    maintenance,
    outlook,
    payments,
    periods,
    profiles,
    users,
    weekly_reports,
)
from sheetmill.plans.engines import Engine, SparkEngine
from sheetmill.plans.folder_run import ReportFolder, bundle_scripts
from sheetmill.session import build_session
from sheetmill.sinks.stored_table import StoredTable
from sheetmill.sources.database import Database
from sheetmill.sources.tables import read_table, read_tables, list_tables
from sheetmill.streaming import ingest, publishing, summaries
from sheetmill.streaming.feeds import Feed

PASSWORD_ENV_VAR = "SHEETMILL_DB_PASSWORD"

_JOB_MODULES = (
    archive,
    cleaning,
    controls,
    dispatch,
    exports,
    forms,
    maintenance,
    outlook,
    payments,
    periods,
    profiles,
    users,
    weekly_reports,
)

# Stream name -> (job function, static table required alongside the streaming source, if any).
_STREAMS = {
    "weekly-summary": (summaries.refresh_weekly_summary, None),
    "user-activity": (summaries.track_user_activity, "app_users"),
    "weekly-workbooks": (publishing.publish_closed_weeks, None),
    "records": (ingest.clean_records, None),
    "corrections": (ingest.apply_corrections, "txns"),
    "workbooks": (ingest.index_workbooks, None),
}


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command and return its exit code, which is 1 if any report failed."""
    options = _build_parser().parse_args(argv)
    logging.basicConfig(
        format="%(asctime)s %(levelname)s %(message)s", filename=options.log_file
    )
    logging.getLogger(__package__).setLevel(logging.INFO)
    with storage.scratch_scope():
        return options.command(options) or 0


def get_table_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return the jobs that run on a directory of tables, keyed by name."""
    return {
        name: job
        for module in _JOB_MODULES
        for name, job in inspect.getmembers(module, inspect.isfunction)
        if job.__module__ == module.__name__
        and list(inspect.signature(job).parameters)[:2] == ["spark", "data_dir"]
    }


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "sheetmill", description=__doc__, fromfile_prefix_chars="@"
    )
    parser.add_argument("--log-file", help="log here instead of to standard error")
    subparsers = parser.add_subparsers(required=True)

    def add_command(name: str, handler: Callable) -> argparse.ArgumentParser:
        command_parser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        command_parser.set_defaults(command=handler)
        return command_parser

    run = add_command("run", _run)
    catch_up = add_command("catch-up", _catch_up)
    bundle = add_command("bundle", _bundle)
    job = add_command("job", _job)
    history = add_command("history", _history)
    stream = add_command("stream", _stream)
    add_command("jobs", _list_jobs)

    for subparser in (run, catch_up, bundle, job, history, stream):
        subparser.add_argument("--output", required=True, help="folder to write to")
    for subparser in (run, catch_up, bundle):
        subparser.add_argument("--scripts", required=True, help="folder of .sql files")
        subparser.add_argument(
            "--data", help="folder of <table>.parquet for the scripts to read"
        )
        subparser.add_argument(
            "--stored", action="append", default=[], metavar="NAME=FOLDER"
        )
        subparser.add_argument(
            "--jdbc-url", help="run the scripts in this database, not in Spark"
        )
        subparser.add_argument(
            "--jdbc-user", help=f"its password is read from ${PASSWORD_ENV_VAR}"
        )
    for subparser in (run, catch_up):
        subparser.add_argument(
            "--templates", required=True, help="folder of .xlsx files"
        )
        subparser.add_argument("--sheet", default=DEFAULT_FORM_LAYOUT.sheet)
        subparser.add_argument("--anchor", default=DEFAULT_FORM_LAYOUT.anchor)
        subparser.add_argument("--stamp-cell", default=DEFAULT_FORM_LAYOUT.stamp_cell)
        subparser.add_argument(
            "--percent-marker", default=DEFAULT_FORM_LAYOUT.percent_marker
        )
        subparser.add_argument(
            "--date-format", default=NAME_DATE_FORMAT, help="for file names"
        )
    for subparser in (run, bundle, job):
        subparser.add_argument(
            "--date", type=parse_day, help="the run date, as yyyy-MM-dd"
        )

    catch_up.add_argument("--since", type=parse_day, required=True)
    catch_up.add_argument("--until", type=parse_day, help="by default now")
    catch_up.add_argument("--weekday", choices=WEEKDAYS, default=Schedule.weekday)
    catch_up.add_argument(
        "--at", type=time.fromisoformat, default=Schedule.at, metavar="HH:MM"
    )
    catch_up.add_argument("--disabled", action="store_true", help="run nothing")
    job.add_argument("name", choices=get_table_jobs(), metavar="NAME")
    job.add_argument("--data", required=True, help="folder of <table>.parquet")
    history.add_argument("--archive", required=True, help="folder of dated workbooks")
    stream.add_argument("name", choices=_STREAMS)
    stream.add_argument("--landing", required=True, help="folder in which files arrive")
    stream.add_argument("--data", default=".", help="folder of <table>.parquet")
    stream.add_argument("--files-per-batch", type=int)
    stream.add_argument(
        "--every", metavar="INTERVAL", help="keep running, such as '1 minute'"
    )
    return parser


def _create_engine(spark: SparkSession, options: argparse.Namespace) -> Engine:
    if options.jdbc_url:
        return Database(
            spark, options.jdbc_url, options.jdbc_user, os.getenv(PASSWORD_ENV_VAR)
        )
    table_names = list_tables(spark, options.data) if options.data else []
    stored_paths = dict(entry.split("=", 1) for entry in options.stored)
    writable_tables = {
        name: StoredTable(spark, path) for name, path in stored_paths.items()
    }
    return SparkEngine(
        spark, read_tables(spark, options.data, table_names) | writable_tables
    )


def _create_report_folder(options: argparse.Namespace) -> ReportFolder:
    spark = build_session()
    folders = options.scripts, options.templates, options.output
    layout = FormLayout(
        options.sheet, options.anchor, options.stamp_cell, options.percent_marker
    )
    return ReportFolder(
        spark, *folders, _create_engine(spark, options), layout, options.date_format
    )


def _show_manifest(manifest_df: DataFrame, failure_condition: str) -> int:
    manifest_df.orderBy("report").show(manifest_df.count(), truncate=80)
    return int(not manifest_df.filter(failure_condition).isEmpty())


def _run(options: argparse.Namespace) -> int:
    """Run a folder of scripts for one date (default: today) and fill their templates."""
    return _show_manifest(
        _create_report_folder(options).run(options.date), "status = 'failed'"
    )


def _catch_up(options: argparse.Namespace) -> int:
    """Backfill a folder of scripts for every scheduled weekly run that has not completed."""
    schedule = Schedule(options.weekday, options.at, enabled=not options.disabled)
    runs_df = _create_report_folder(options).catch_up(
        schedule, options.since, options.until
    )
    latest_run_df = runs_df.filter(
        runs_df.run_at == runs_df.selectExpr("max(run_at)").scalar()
    )
    return _show_manifest(latest_run_df, "status = 'failed'")


def _bundle(options: argparse.Namespace) -> int:
    """Run a folder of scripts unmodified and write one workbook with a sheet per script."""
    spark = build_session()
    engine = _create_engine(spark, options)
    manifest_df = bundle_scripts(
        spark, options.scripts, options.output, engine, options.date
    )
    return _show_manifest(manifest_df, "error IS NOT NULL")


def _list_jobs(_: argparse.Namespace) -> None:
    """List the jobs that work on a folder of tables."""
    for name, job in sorted(get_table_jobs().items()):
        print(f"{name:30}{job.__doc__.splitlines()[0]}")


def _job(options: argparse.Namespace) -> None:
    """Run one job on a folder of tables and write its output to the stored table 'result'."""
    spark = build_session()
    job = get_table_jobs()[options.name]
    job_params = inspect.signature(job).parameters
    job_kwargs = {"output_dir": options.output} if "output_dir" in job_params else {}
    if options.date:
        date_params = [name for name in ("run_date", "last") if name in job_params]
        if not date_params:
            raise SystemExit(f"{options.name} does not depend on a run date")
        job_kwargs[date_params[0]] = options.date
    result_table = StoredTable(spark, storage.join(options.output, "result"))
    print(
        f"{result_table.overwrite(job(spark, options.data, **job_kwargs))} rows in {result_table.path}"
    )
    result_table.read().show()


def _history(options: argparse.Namespace) -> None:
    """Load the metrics from a folder of dated workbooks into one table."""
    archive.load_history(build_session(), options.archive, options.output).show()


def _stream(options: argparse.Namespace) -> None:
    """Ingest the files that have arrived in a folder since the last run."""
    spark, (job, table_name) = build_session(), _STREAMS[options.name]
    source = Feed(options.landing, options.files_per_batch, options.every)
    static_dfs = [read_table(spark, options.data, table_name)] if table_name else []
    job(spark, source, *static_dfs, options.output).show()
