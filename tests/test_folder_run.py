"""End-to-end tests for script and template directories. The corrupt files are synthetic."""

from dataclasses import replace
from datetime import date

import pytest

from sheetmill import cli
from sheetmill.operators.layout import FormLayout
from sheetmill.sinks.stored_table import StoredTable
from sheetmill.xlsx.markup import MAX_ROWS
from tests.support.workbooks import (
    OVERVIEW_SHEET,
    current_version_path,
    list_file_names,
    make_workbook,
)

TEMPLATE_WORKBOOK = make_workbook({OVERVIEW_SHEET: {"E4": "old", "E5": "old"}})
DAY_SQL = "SELECT '2020-01-01' AS day"
SINGLE_ROW_LAYOUT = FormLayout(anchor=f"E{MAX_ROWS}")


def get_published_dir(root, run_date="2026-03-23"):
    return current_version_path(root / "out", run_date)


def get_mtimes(directory):
    return {
        path: path.stat().st_mtime_ns for path in directory.glob("*") if path.is_file()
    }


def test_cli_runs_job(spark, sample_dir, tmp_path, capsys):
    cli.main(["jobs"])
    assert "transaction_summary_report" in capsys.readouterr().out
    dir_args = ["--data", sample_dir, "--output", str(tmp_path)]
    assert (
        cli.main(
            ["job", "transaction_summary_report", *dir_args, "--date", "2026-02-02"]
        )
        == 0
    )
    published_dir = current_version_path(tmp_path, "transactions", "2026-02-02")
    assert list_file_names(published_dir) == ["txn_overview_20260202.xlsx"]
    assert StoredTable(spark, tmp_path / "result").read().count() > 0
