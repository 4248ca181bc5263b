"""Tests for record conversion, type conversion rules and date format inference."""

from datetime import date
from decimal import Decimal

import numpy as np
import pytest
from pyspark.errors import PySparkException

from sheetmill.operators.date_inference import (
    infer_date_formats,
    parse_date_column,
    parse_dates_by_source_convention,
)
from sheetmill.operators.records import spread_entries, table_from_dicts
from sheetmill.operators.rules import apply_rules, audit_rules, split_valid_invalid
from sheetmill.plans import cleaning
from sheetmill.sinks.stored_table import StoredTable
from sheetmill.sources.tables import read_table
from tests.support.compare import assert_rows_equal, collect_rows


def create_string_df(spark, values):
    return spark.createDataFrame(list(zip(values, values)), "raw string, value string")


def convert_values(spark, rule_type, values, **options):
    return dict(
        collect_rows(
            apply_rules(
                create_string_df(spark, values), {"value": rule_type}, **options
            )
        )
    )


def test_table_from_dicts_uses_given_column_order(spark):
    people = [{"age": 25, "name": "Alice", "extra": 1}, {"name": "Bob", "age": 30}]
    df = table_from_dicts(spark, people, ["name", "age", "absent"])
    assert df.dtypes == [("name", "string"), ("age", "bigint"), ("absent", "string")]
    assert collect_rows(df) == [("Alice", 25, None), ("Bob", 30, None)]


def test_spread_entries_expands_map_into_columns(spark):
    records_df = spark.createDataFrame(
        [({"a.b": 1, "c": 2},), (None,)], "entries map<string, int>"
    )
    assert_rows_equal(
        spread_entries(records_df, ["c", "a.b", "d"]),
        [(2, 1, None), (None, None, None)],
    )


def test_rules_convert_in_place_and_preserve_other_columns(spark):
    people_df = spark.createDataFrame(
        [("Alice", "25", 85.5), ("Bob", "30", 92.3)],
        "name string, age string, score double",
    )
    result_df = apply_rules(people_df, {"age": "int", "name": "upper"})
    assert result_df.dtypes == [
        ("name", "string"),
        ("age", "bigint"),
        ("score", "double"),
    ]
    assert_rows_equal(result_df, [("ALICE", 25, 85.5), ("BOB", 30, 92.3)])


@pytest.mark.parametrize("rules", [None, {}, {"value": "title"}, {"Value": "upper"}])
def test_inapplicable_rules_are_ignored(spark, rules):
    assert collect_rows(apply_rules(create_string_df(spark, ["ab"]), rules)) == [
        ("ab", "ab")
    ]


def test_rules_support_special_characters_in_column_names(spark):
    df = spark.createDataFrame([("1.9", "x")], ["a.b", "金`额"])
    assert collect_rows(apply_rules(df, {"a.b": "int", "金`额": "upper"})) == [(1, "X")]


def test_case_conversion_handles_unicode_and_preserves_nulls(spark):
    expected_upper = {"straße": "STRASSE", " é交易ｆ": " É交易Ｆ", "": "", None: None}
    expected_lower = {"ÉßΟΔΟΣ": "éßοδος", "İ": "İ".lower(), "None": "none", None: None}
    assert convert_values(spark, "upper", expected_upper) == expected_upper
    assert convert_values(spark, "lower", expected_lower) == expected_lower


def test_int_rule_preserves_precision_and_defaults_invalid_values_to_zero(spark):
    valid_cases = {
        "25": 25,
        "3.9": 3,
        "-3.9": -3,
        "1e3": 1000,
        "9007199254740993": 2**53 + 1,
    }
    valid_cases |= {
        str(-(2**63)): -(2**63),
        str(2**63 - 1): 2**63 - 1,
        "0" * 30 + "7": 7,
    }
    invalid_values = [
        "abc",
        "1,000",
        "1d",
        "",
        None,
        "inf",
        "1e30",
        f"{2**63}",
        f"{2**63}.0",
        "\t1",
    ]
    invalid_values.append(str(-(2**63) - 1))
    assert convert_values(
        spark, "int", [*valid_cases, *invalid_values]
    ) == valid_cases | dict.fromkeys(invalid_values, 0)


def test_float_rule_rounding_matches_numpy(spark):
    values = [f"{thousandths / 1000:.3f}" for thousandths in range(-3005, 3005, 5)]
    assert convert_values(spark, "float", values) == {
        v: np.round(float(v), 2) for v in values
    }


def test_float_rule_nulls_invalid_values_and_normalizes_negative_zero(spark):
    invalid_values = ["abc", "2f", "NaN", "Infinity", "12,50", "1e308", None]
    result = convert_values(spark, "float", [*invalid_values, "-0.001"])
    assert str(result.pop("-0.001")) == "0.0"
    assert result == dict.fromkeys(invalid_values)


def test_rules_convert_non_string_columns(spark):
    df = spark.sql(
        "SELECT -3.9D a, double('NaN') b, true c, 1.015 d, 20260320 e,"
        " TIMESTAMP_NTZ '2026-03-08 02:30:00.5' f, DATE '2026-03-20' g"
    )
    rules = dict(zip("abcdefg", ["int", "int", "int", "float", "date", "date", "date"]))
    expected = (-3, 0, 1, 1.01, "2026-03-20", "2026-03-08", "2026-03-20")
    assert collect_rows(apply_rules(df, rules)) == [expected]


def test_date_rule_parses_mixed_formats(spark):
    date_strings = [
        "2026-03-20",
        "2026-03-20 13:45:00",
        "2026/03/20",
        "20260320",
        " 03/20/2026",
    ]
    expected = dict.fromkeys(date_strings, "2026-03-20") | {None: None, " ": None}
    assert convert_values(spark, "date", expected) == expected


def test_date_formats_are_configurable(spark):
    expected = {
        "3.4.2026": "2026-04-03",
        "2026年4月5日": "2026-04-05",
        "6 APRIL 2026": "2026-04-06",
    }
    date_formats = ["d.M.yyyy", "yyyy年M月d日", "d MMMM yyyy"]
    assert convert_values(spark, "date", expected, date_forms=date_formats) == expected


@pytest.mark.parametrize("form", ["yy-MM-dd", "yyyy-MM", "yyyy-MM-dd-dd"])
def test_invalid_date_format_raises(spark, form):
    with pytest.raises(ValueError):
        convert_values(spark, "date", ["x"], date_forms=[form])


@pytest.mark.parametrize("bad", ["2026-02-30", "x"])
def test_invalid_date_raises_or_is_split_into_invalid_rows(spark, bad):
    df = create_string_df(spark, [bad, "2026/3/2", None])
    with pytest.raises(PySparkException, match=f"not a date: {bad}"):
        apply_rules(df, {"value": "date"}).collect()
    valid_df, invalid_df = split_valid_invalid(df, {"value": "date"})
    assert_rows_equal(valid_df, [("2026/3/2", "2026-03-02"), (None, None)])
    assert collect_rows(invalid_df) == [(bad, bad)]


def test_audit_distinguishes_zero_from_failed_conversion(spark):
    audit_df = audit_rules(
        create_string_df(spark, ["0", " ", None, "x", " 9 pcs"]), {"value": "int"}
    )
    assert collect_rows(audit_df) == [("value", 5, 2, 2, " 9 pcs")]


def test_ledger_job_quarantines_rejected_rows(spark, sample_dir, tmp_path):
    for _ in range(2):
        valid_df = cleaning.transform_rules(spark, sample_dir, output_dir=str(tmp_path))
    rejected_df = read_table(spark, sample_dir, "ledger_lines").join(
        valid_df, "line_id", "left_anti"
    )
    assert rejected_df.count() > 0
    assert_rows_equal(
        StoredTable(spark, tmp_path / "quarantine").read(), collect_rows(rejected_df)
    )


@pytest.mark.parametrize("job", [cleaning.transform_rules, cleaning.rule_date])
def test_ledger_jobs_raise_on_invalid_dates_in_strict_mode(spark, sample_dir, job):
    with pytest.raises(PySparkException, match="not a date"):
        job(spark, sample_dir, strict=True).collect()


@pytest.mark.parametrize(
    ("neighbours", "expected"),
    [
        (["25/12/2025", "13/1/2026", "1/20/2026"], date(2026, 4, 3)),
        (["12/25/2025"], date(2026, 3, 4)),
        ([], date(2026, 3, 4)),
    ],
)
def test_ambiguous_date_uses_dominant_column_format(spark, neighbours, expected):
    df = create_string_df(
        spark, ["03/04/2026", "Mar 5, 2026 9:30", "soon", None, *neighbours]
    )
    parsed_df = parse_date_column(df, "value", infer_date_formats(df, "value"))
    parsed_dates = dict(collect_rows(parsed_df.select("raw", "day")))
    assert parsed_dates["03/04/2026"] == expected
    assert (
        parsed_dates["Mar 5, 2026 9:30"],
        parsed_dates["soon"],
        parsed_dates[None],
    ) == (date(2026, 3, 5), None, None)


def test_infers_no_formats_for_column_without_dates(spark):
    df = create_string_df(spark, ["soon", None, str(Decimal("1.5"))])
    assert infer_date_formats(df, "value") == []
    assert parse_date_column(df, "value", []).filter("day IS NOT NULL").count() == 0


def test_inferred_formats_parse_all_dates_parsed_by_explicit_formats(spark, data_root):
    input_dir = str(data_root / "sf0.01")
    explicit_rows_by_id = {
        row.line_id: row for row in cleaning.rule_date(spark, input_dir).collect()
    }
    inferred_rows = cleaning.rule_date_inferred(spark, input_dir).collect()
    assert sorted(row.line_id for row in inferred_rows) == sorted(explicit_rows_by_id)
    for row in inferred_rows:
        if explicit_rows_by_id[row.line_id].outcome != "bad":
            assert (row.booked_date, row.outcome) == explicit_rows_by_id[row.line_id][
                1:
            ]
    assert "yyyy年M月d日" in {row.date_form for row in inferred_rows}


def test_ambiguous_date_uses_book_convention_with_branch_fallback(spark):
    cases = [
        (1, 1, "25/3/2026", "2026-03-25", "value"),
        (1, 1, " 13.3.2026", "2026-03-13", "value"),
        (1, 1, "3/4/2026", "2026-04-03", "book"),
        (2, 1, "3/25/2026", "2026-03-25", "value"),
        (2, 1, "3/4/2026", "2026-03-04", "book"),
        (3, 1, "3.4.2026", "2026-04-03", "branch"),
        (None, 1, "3/4/2026", "2026-04-03", "branch"),
        (4, 2, "3/4/2026", "2026-03-04", "default"),
        (4, 2, "4/4/2026", "2026-04-04", "value"),
        (4, 2, "20260304", "2026-03-04", "value"),
        (4, 2, "31/2/2026", None, None),
        (4, None, None, None, None),
    ]
    input_df = spark.createDataFrame(
        [case[:3] for case in cases], "book int, branch int, on string"
    )
    parsed_df = parse_dates_by_source_convention(input_df, "on", ["book", "branch"])
    assert_rows_equal(
        parsed_df.select(*input_df.columns, parsed_df.day.cast("string"), "decided_by"),
        cases,
    )
