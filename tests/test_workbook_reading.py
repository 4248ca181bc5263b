"""Tests for reading workbooks and workbook directories. Corrupt files are synthetic test data."""

from datetime import date

import pytest
from sheetmill.sources.tables import read_table
from sheetmill.sources.workbooks import SheetRange, explode_cells, read_rows
from sheetmill.xlsx.markup import shift_formula
from tests.support.compare import assert_rows_equal
from tests.support.workbooks import (
    MAIN_NAMESPACE,
    OVERVIEW_SHEET,
    make_files_df,
    make_workbook,
)


def read(spark, content, *columns):
    cells_df = explode_cells(read_rows(make_files_df(spark, {"a.xlsx": content})))
    return cells_df.select(
        *columns or ("row_no", "col_no", "kind", "text_value", "number_value")
    )


def test_sheet_range_filters_cells_and_keeps_report_timestamp(spark):
    cell_values = {
        "B1": "stamped",
        "E3": "title",
        "D4": 1,
        "E4": "a",
        "G4": 2,
        "D5": 3,
        "F6": 4,
    }
    workbooks = {
        "full.xlsx": make_workbook({"notes": {"E4": 9}, OVERVIEW_SHEET: cell_values}),
        "unstamped.xlsx": make_workbook(
            {OVERVIEW_SHEET: {"B1": "", "E4": "", "F4": 0}}
        ),
        "elsewhere.xlsx": make_workbook({"notes": cell_values}),
        "empty.xlsx": b"",
    }
    files_df = make_files_df(spark, workbooks)
    rows_df = read_rows(
        files_df.union(files_df), area=SheetRange(OVERVIEW_SHEET, 4, frozenset({5, 6}))
    )
    expected = [
        ("full.xlsx", True, "stamped", 4, ["a"]),
        ("full.xlsx", True, "stamped", 6, ["4"]),
        ("unstamped.xlsx", True, None, 4, ["0"]),
        ("empty.xlsx", False, None, None, None),
    ]
    actual_df = rows_df.selectExpr(
        "file_name", "error IS NULL", "stamp", "row_no", "cells.cell_value"
    )
    assert_rows_equal(actual_df, expected * 2)


def test_parses_all_cell_types(spark):
    shared_strings_xml = (
        '<si><t xml:space="preserve"> a_x000D_&amp;_x005F_x0041_ </t></si><si><t/></si>'
        "<si><r><rPr><b/></rPr><t>東</t></r><r><t>京</t></r><rPh><t>guide</t></rPh></si>"
    )
    sheet_xml = (
        '<sheetData><row r="2"><c r="A2" t="s"><v>0</v></c><c t="s"><v>1</v></c>'
        '<c t="s"><v>2</v></c><c r="AB2" t="inlineStr"><is><t>007</t></is></c></row>'
        '<row><c><v>1.5E-3</v></c><c t="b"><v>0</v></c><c t="e"><v>#N/A</v></c><c s="1"/>'
        '<c s="3"><v>46101</v></c><c s="3"><v>46101.3958333333</v></c><c s="3"><v>59</v></c>'
        '<c s="3"><v>1e9</v></c><c t="d"><v>2026-03-20T00:00:00Z</v></c>'
        '<c t="str"><f>A3&amp;"x"</f><v>stale</v></c><c><v>0</v></c></row></sheetData>'
    )
    assert_rows_equal(
        read(spark, make_workbook({"s": sheet_xml}, strings=shared_strings_xml)),
        [
            (2, 1, "string", " a\r&_x0041_ ", None),
            (2, 3, "string", "東京", None),
            (2, 28, "string", "007", None),
            (3, 1, "number", None, 0.0015),
            (3, 2, "boolean", "false", None),
            (3, 3, "error", "#N/A", None),
            (3, 5, "date", "2026-03-20", None),
            (3, 6, "timestamp", "2026-03-20 09:30:00", None),
            (3, 7, "date", "1900-02-28", None),
            (3, 8, "number", None, 1e9),
            (3, 9, "date", "2026-03-20", None),
            (3, 10, "formula", '=A3&"x"', None),
            (3, 11, "number", None, 0.0),
        ],
    )


def test_parses_namespace_prefixes_shared_formulas_and_1904_date_system(spark):
    sheet_xml = (
        f'<x:worksheet xmlns:x="{MAIN_NAMESPACE}"><x:sheetData><x:row r="1"><x:c r="A1" s="3"><x:v>1</x:v>'
        '</x:c><x:c r="B1"><x:f t="shared" si="0" ref="B1:B2">A1*$A$1</x:f></x:c></x:row>'
        '<x:row r="2"><x:c r="B2"><x:f t="shared" si="0"/></x:c></x:row></x:sheetData>'
        "</x:worksheet>"
    )
    content = make_workbook({"s": sheet_xml}, settings='<workbookPr date1904="1"/>')
    assert_rows_equal(
        read(spark, content, "text_value"), zip(["1904-01-02", "=A1*$A$1", "=A2*$A$1"])
    )


@pytest.mark.parametrize(
    ("formula", "shifted"),
    [
        ("SUM(A1:$B2,Z$3)", "SUM(B3:$B4,AA$3)"),
        ("LOG10(A1)&\"A1\"&'Q1 2026'!A1&Q1!A1", "LOG10(B3)&\"A1\"&'Q1 2026'!B3&Q1!B3"),
        ("SUM(A:$C,1:2)+1.5E3+Sales[Q1]", "SUM(B:$C,3:4)+1.5E3+Sales[Q1]"),
    ],
)
def test_shift_formula_shifts_only_relative_references(formula, shifted):
    assert shift_formula(formula, rows=2, columns=1) == shifted


WEEKLY_WORKBOOKS = {
    "a_b_20240101.xlsx": make_workbook(
        {
            OVERVIEW_SHEET: {
                "B1": "stamp",
                "E3": "line",
                "E4": "x",
                "G4": 1.004,
                "E9": "x",
                "G9": 2,
            }
        }
    ),
    "a_b_20240108.xlsx": b"",
    "a_b_20240115.xlsx": make_workbook({"draft": {"E4": "x"}}),
    "a_b_20240122.xlsx": make_workbook(
        {
            OVERVIEW_SHEET: {
                "B1": 5,
                "E4": "x",
                "F4": (5, 3),
                "G4": 3,
                "E5": "y",
                "G5": "4",
                "E6": 7,
            }
        }
    ),
    "a_b_20240129.xlsx": make_workbook(
        {"notes": {"B1": "no", "E4": "no"}, OVERVIEW_SHEET: {}}
    ),
    "a_b_20240132.xlsx": make_workbook({OVERVIEW_SHEET: {"E4": "x"}}),
}
