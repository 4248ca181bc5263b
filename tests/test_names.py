"""Tests for date binding, template routing, and file and sheet naming."""

import random
from datetime import date, datetime, time

import pytest
from hypothesis import given
from hypothesis import strategies as st

from sheetmill.functions.file_names import (
    extract_report_date,
    build_output_name,
    build_workbook_name,
)
from sheetmill.functions.weeks import Schedule
from sheetmill.operators.routing import route_reports
from sheetmill.plans.periods import period_to_date_report
from sheetmill.sinks.sheets import sanitize_sheet_names
from tests.support.compare import assert_rows_equal, collect_rows

DATE_BINDING_CASES = {
    "d < DATE '2026-03-20'": "d < DATE '1998-06-01'",
    "BETWEEN '2026-03-16' AND '9999-13-45'": "BETWEEN '1998-06-01' AND '1998-06-01'",
    "-- as of '2026-03-20'": "-- as of '1998-06-01'",
    "'2026-03-20'2026-03-21'": "'1998-06-01'2026-03-21'",
    "'2026-03-20 00:00:00' \"2026-03-20\"": "'2026-03-20 00:00:00' \"2026-03-20\"",
    "'20260320' '２０２６-03-20'": "'20260320' '２０２６-03-20'",
}


def apply(spark, values, expression):
    return dict(
        collect_rows(
            spark.createDataFrame(zip(values), "v string").select("v", expression)
        )
    )


@pytest.mark.parametrize(
    "day", ["2026-02-30", "20260320", "2026-3-2", "2026-03-20' OR '1"]
)
def test_rejects_invalid_run_date(spark, sample_dir, day):
    with pytest.raises(ValueError):
        period_to_date_report(spark, sample_dir, day)


def test_weekly_schedule_lists_due_times():
    schedule = Schedule("fri", time(17, 30))
    expected = [datetime(2026, 3, 6, 17, 30), datetime(2026, 3, 13, 17, 30)]
    assert schedule.due_times("2026-03-06", "2026-03-13") == expected
    assert (
        schedule.due_times("2026-03-01", datetime(2026, 3, 13, 17, 29)) == expected[:1]
    )
    assert Schedule(enabled=False).due_times("2026-01-01", "2026-12-31") == []
    with pytest.raises(ValueError):
        Schedule("someday")


@pytest.mark.parametrize("few", [1000, 0], ids=["by list", "by substrings"])
def test_routing_matches_brute_force(spark, few):
    rng = random.Random(9)
    words = ["".join(rng.choices("ab.%用", k=rng.randrange(2, 6))) for _ in range(150)]
    stems = {*words[:40], "sales", "all_sales", "desk20250101"}
    names = [
        *words[20:],
        "",
        None,
        "xlsx",
        "sales",
        "sales_eu",
        "Sales",
        "desk",
        "sales",
    ]
    files = [f"{stem}.xlsx" for stem in stems] + [
        "old/sales.xlsx",
        "Sales.XLSX",
        "a.xlsx.bak",
    ]

    def route_brute_force(name):
        matches = [
            s for s in stems if name is not None and (name in f"{s}.xlsx" or s in name)
        ]
        best_match = min(
            ((stem != name, f"{stem}.xlsx") for stem in matches), default=(0, None)
        )
        return name, best_match[1], len(matches)

    reports = spark.createDataFrame(zip(names), "name string")
    templates = spark.createDataFrame(zip(files), "file_name string")
    assert_rows_equal(
        route_reports(reports, templates, "name", few), map(route_brute_force, names)
    )


def test_output_name_strips_old_dates_and_appends_run_date(spark):
    expected = {
        "交易情况汇总20250101.xlsx": "交易情况汇总_20260323.xlsx",
        "desk_20250101.xlsx": "desk__20260323.xlsx",
        "a123456789.xlsx.xlsx": "a9.xlsx_20260323.xlsx",
        None: None,
    }
    assert apply(spark, expected, build_output_name("v", "2026-03-23")) == expected
    iso_name_col = build_output_name("v", "2026-03-23", "yyyy-MM-dd")
    assert apply(spark, ["a.xlsx"], iso_name_col) == {"a.xlsx": "a_2026-03-23.xlsx"}


def test_extract_report_date_requires_valid_date_suffix(spark):
    undated_names = [
        "a_20240230.xlsx",
        "a20240101.xlsx",
        "old/a_20240101.xlsx",
        "a_20240101.XLSX",
    ]
    expected = dict.fromkeys(undated_names) | {"a_b_20240229.xlsx": date(2024, 2, 29)}
    assert apply(spark, expected, extract_report_date("v")) == expected


def test_workbook_names_are_unique_and_path_safe(spark):
    keys = [
        "../up",
        "a/b",
        "a%2Fb",
        "a_b",
        "a b",
        "a+b",
        "a:*",
        "华北",
        "",
        "%00",
        None,
    ]
    names = apply(spark, keys, build_workbook_name("users", ["v"]))
    assert len(set(names.values())) == len(keys)
    assert not any(character in name for name in names.values() for character in "/:*")
    assert names["华北"] == "users_华北.xlsx"


@given(st.sets(st.from_regex(r"(x{29})?[aA_2/']{0,4}", fullmatch=True)))
def test_sanitized_sheet_names_are_valid_and_unique(names):
    sanitized = sanitize_sheet_names(names)
    assert len({name.lower() for name in sanitized.values()}) == len(names)
    assert all(
        0 < len(name) <= 31 and "/" not in name and name[0] != "'"
        for name in sanitized.values()
    )


def test_truncation_collision_leaves_first_sorted_name_unsuffixed():
    prefix = "x" * 31
    assert sanitize_sheet_names([prefix + "b", prefix + "a"]) == {
        prefix + "a": prefix,
        prefix + "b": "x" * 29 + "_2",
    }
