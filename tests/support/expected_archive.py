"""Pure-Python reference implementations that compute the expected output of the archive jobs."""

from __future__ import annotations

import re
import zipfile
from collections import defaultdict
from collections.abc import Iterator
from contextlib import suppress
from datetime import date
from decimal import Decimal

import pyarrow.parquet as pq

from tests.support.workbooks import (
    OVERVIEW_SHEET,
    InspectedWorkbook,
    InspectedCell,
    position,
)

WorkbooksByName = dict[str, InspectedWorkbook | None]


def load_workbooks(data_dir: str, table: str = "archived_workbooks") -> WorkbooksByName:
    """Load a table of workbooks keyed by file name. Unreadable files map to None."""
    workbooks = {}
    for record in pq.read_table(f"{data_dir}/{table}.parquet").to_pylist():
        workbooks[record["file_name"]] = None
        with suppress(zipfile.BadZipFile):
            workbooks[record["file_name"]] = InspectedWorkbook(record["content"])
    return workbooks


def filter_listed_files(workbooks: WorkbooksByName) -> WorkbooksByName:
    """Return the top-level ``.xlsx`` files, which are the ones a job run would list."""
    return {
        name: workbook
        for name, workbook in workbooks.items()
        if re.fullmatch(r"[^/]*\.xlsx", name)
    }


def to_text_and_number(kind: str, value: object) -> tuple[str | None, float | None]:
    """Convert a value to the ``(text, number)`` pair used in cell tables."""
    if kind == "number":
        return None, float(value)
    return str(value).lower() if kind == "boolean" else str(value), None


def cells(workbooks: WorkbooksByName) -> Iterator[tuple]:
    """Yield one row per non-empty cell."""
    for name, workbook in workbooks.items():
        for sheet_name, sheet_cells in workbook.sheets.items() if workbook else ():
            for address, cell in sheet_cells.items():
                if cell.kind != "blank":
                    text_and_number = to_text_and_number(cell.kind, cell.value)
                    yield name, sheet_name, *position(
                        address
                    ), cell.kind, *text_and_number, cell.number_format


def expected_template_checks(workbooks: WorkbooksByName) -> Iterator[tuple]:
    """Yield the template validation result for each file."""
    listed_files = filter_listed_files(workbooks)
    for name, workbook in workbooks.items():
        if name not in listed_files or workbook is None:
            yield name, "unreadable" if name in listed_files else "ignored", None, None
            continue
        active_tab = re.search(rb'activeTab="(\d+)"', workbook.parts["xl/workbook.xml"])
        target_sheet = (
            OVERVIEW_SHEET
            if OVERVIEW_SHEET in workbook.sheets
            else list(workbook.sheets)[int(active_tab[1])]
        )
        headers = [workbook.values(target_sheet).get(f"{letter}3") for letter in "EFGH"]
        headers_match = headers == ["line", "笔数", "amount", "环比增长率"]
        yield name, "ok" if headers_match else "wrong_headers", target_sheet, len(
            workbook.sheets
        )


def _get_cell_value(sheet: dict[str, InspectedCell], address: str, kind: str) -> object:
    return (
        sheet[address].value
        if address in sheet and sheet[address].kind == kind
        else None
    )


def expected_report_versions(
    workbooks: WorkbooksByName,
) -> list[tuple[str, date, str | None, list[tuple]]]:
    """Return sorted ``(report, date, stamp, lines)`` tuples, one per valid dated file."""
    versions = []
    for name, workbook in workbooks.items():
        match = re.fullmatch(r"([^/]*)_([0-9]{8})\.xlsx", name)
        if match and workbook and OVERVIEW_SHEET in workbook.sheets:
            sheet = workbook.sheets[OVERVIEW_SHEET]
            lines = [
                (
                    row_no,
                    label,
                    *[
                        _get_cell_value(sheet, f"{letter}{row_no}", "number")
                        for letter in "FGH"
                    ],
                )
                for row_no in {position(address)[0] for address in sheet}
                if row_no >= 4
                and (label := _get_cell_value(sheet, f"E{row_no}", "string"))
            ]
            stamp = _get_cell_value(sheet, "B1", "string")
            with suppress(ValueError):
                versions.append((match[1], date.fromisoformat(match[2]), stamp, lines))
    return sorted(versions)


def expected_changes(workbooks: WorkbooksByName) -> Iterator[tuple]:
    """Yield the lines added, changed or removed between consecutive versions of each report."""
    previous_versions = {}
    for report, report_date, _, lines in expected_report_versions(workbooks):
        new_totals = defaultdict(Decimal)
        for _, label, _, amount, _ in lines:
            new_totals[label] += Decimal(f"{amount or 0:.2f}")
        prev_date, old_totals = previous_versions.get(report, (None, new_totals))
        for label in new_totals.keys() | old_totals.keys():
            if new_totals.get(label) != old_totals.get(label):
                change_type = (
                    "added"
                    if label not in old_totals
                    else "changed" if label in new_totals else "removed"
                )
                yield report, report_date, label, prev_date, change_type, new_totals.get(
                    label
                ), old_totals.get(
                    label
                )
        previous_versions[report] = report_date, new_totals
