"""Recurring weekly report jobs that read source tables and fill workbook templates.

A job's workbooks for one date are written as one version under ``<output_dir>/<report>/<date>``,
so a rerun replaces the whole set, even if it produces fewer files or none.
"""

from __future__ import annotations

from collections.abc import Iterable
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_join, bool_or, col, count, expr, lit, when

from sheetmill.functions.file_names import (
    WORKBOOK_EXTENSION,
    is_top_level_file,
    build_output_name,
)
from sheetmill.functions.measures import growth_rate, safe_divide, sum_money
from sheetmill.functions.weeks import (
    WEEK,
    timestamp_ntz_literal,
    parse_day,
    get_run_dates,
    format_timestamp,
    in_time_range,
)
from sheetmill.operators.layout import DEFAULT_FORM_LAYOUT, FormLayout, to_sheet_lines
from sheetmill.operators.ordered import add_row_numbers
from sheetmill.plans.desk import (
    FIRST_RUN_DATE,
    LAST_RUN_DATE,
    DEFAULT_RUN_DATE,
    SETTLED_FILTER,
    SETTLED_PAYMENT_FILTER,
    SUCCESSFUL_LOGIN_FILTER,
    aggregate_weekly_totals,
)
from sheetmill.plans.dispatch import template_routing
from sheetmill.plans.forms import build_statement_lines
from sheetmill.sinks.editions import new_edition
from sheetmill.sinks.packing import group_file_parts
from sheetmill.sinks.snapshots import Snapshots
from sheetmill.sinks.templates import (
    fill_templates,
    get_write_partition_count,
    publish_report,
    stage_templates,
    stage_template_or_blank,
)
from sheetmill.sources.folders import FileSet
from sheetmill.sources.tables import read_table
from sheetmill.sources.workbooks import SheetRange, read_rows, typed_columns
from sheetmill.storage import materialize, new_scratch_path

_REGIONAL_LAYOUT = FormLayout(percent_marker="growth_rate")


def transaction_summary_report(
    spark: SparkSession,
    data_dir: str,
    run_date: date | str = DEFAULT_RUN_DATE,
    output_dir: str | None = None,
    template: str = "txn_overview20250901.xlsx",
) -> DataFrame:
    """Publish the past week's settled transaction count, amount and growth rate by region."""
    run_date = parse_day(run_date)
    is_current_week = col("txn_time") >= timestamp_ntz_literal(run_date - WEEK)
    summary = (
        read_table(spark, data_dir, "txns")
        .filter(SETTLED_FILTER)
        .filter(in_time_range("txn_time", run_date - 2 * WEEK, run_date))
        .groupBy("branch_id", is_current_week.alias("current"))
        .agg(count("*").alias("txns"), F.sum("amount").alias("sum"))
        .join(read_table(spark, data_dir, "branches"), "branch_id", "left")
        .groupBy("region")
        .agg(
            expr("sum(if(current, txns, 0))").alias("txn_count"),
            sum_money(expr("if(current, sum, NULL)")).alias("amount"),
            sum_money(expr("if(current, NULL, sum)")).alias("prev_amount"),
        )
        .withColumn("growth_rate", growth_rate("amount", "prev_amount"))
    )
    return _publish_by_region(
        summary, "transactions", data_dir, template, run_date, output_dir
    )


def transaction_summary_backfill(
    spark: SparkSession,
    data_dir: str,
    first: date | str = FIRST_RUN_DATE,
    last: date | str = LAST_RUN_DATE,
    output_dir: str | None = None,
    template: str = "txn_overview20250901.xlsx",
) -> DataFrame:
    """Backfill the transaction summary for each Monday in a range and return the rows read back.

    Each workbook matches that of :func:`transaction_summary_report`, but all come from one scan.
    """
    run_dates = get_run_dates(first, last)
    if not run_dates:
        raise ValueError(f"there is no Monday from {first} to {last}")
    txns = read_table(spark, data_dir, "txns").filter(SETTLED_FILTER)
    # Emit each week's totals twice: as current values for its run and previous values for the next.
    stack_sql = (
        "stack(2, run_date, txn_count, amount, NULL, run_date + 7, 0L, NULL, amount)"
    )
    summary = materialize(
        aggregate_weekly_totals(
            txns.filter(
                in_time_range("txn_time", run_dates[0] - 2 * WEEK, run_dates[-1])
            ),
            "branch_id",
        )
        .join(read_table(spark, data_dir, "branches"), "branch_id", "left")
        .selectExpr("region", f"{stack_sql} AS (run_date, txns, now, before)")
        .filter(col("run_date").between(run_dates[0], run_dates[-1]))
        .groupBy("run_date", "region")
        .agg(
            F.sum("txns").alias("txn_count"),
            sum_money("now").alias("amount"),
            sum_money("before").alias("prev_amount"),
        )
        .withColumn("growth_rate", growth_rate("amount", "prev_amount"))
    )
    templates = read_table(spark, data_dir, "report_templates")
    output_dir = output_dir or new_scratch_path(spark, "weekly-reports")
    report_df = summary.drop("run_date")
    with new_edition(
        spark, output_dir, "transactions", f"{run_dates[0]}_{run_dates[-1]}"
    ) as version_dir:
        files = publish_report(
            summary,
            templates,
            template,
            version_dir,
            order_by=["region"],
            run_at=col("run_date"),
            columns=report_df.columns,
            layout=_REGIONAL_LAYOUT,
        )
    value_columns = typed_columns(report_df.schema.toDDL(), _REGIONAL_LAYOUT.first_col)
    return _read_filled_lines(files, value_columns).filter("txn_count IS NOT NULL")


def user_statistics_report(
    spark: SparkSession,
    data_dir: str,
    run_date: date | str = DEFAULT_RUN_DATE,
    output_dir: str | None = None,
    template: str = "member_overview.xlsx",
) -> DataFrame:
    """Publish the past week's total, new, active and paying user counts by region."""
    run_date = parse_day(run_date)
    week_range = (run_date - WEEK, run_date)
    logins = (
        read_table(spark, data_dir, "logins")
        .filter(SUCCESSFUL_LOGIN_FILTER)
        .filter(in_time_range("login_at", *week_range))
    )
    txns = read_table(spark, data_dir, "txns").filter(
        in_time_range("txn_time", *week_range)
    )
    activity = (
        logins.selectExpr("user_id", "true AS active", "false AS paying")
        .union(
            txns.filter(SETTLED_PAYMENT_FILTER).selectExpr("user_id", "false", "true")
        )
        .groupBy("user_id")
        .agg(bool_or("active").alias("active"), bool_or("paying").alias("paying"))
    )
    summary = (
        read_table(spark, data_dir, "app_users")
        .filter(col("registered_at") < timestamp_ntz_literal(run_date))
        .join(activity, "user_id", "left")
        .groupBy(
            "branch_id",
            in_time_range("registered_at", *week_range).alias("new"),
            "active",
            "paying",
        )
        .agg(count("*").alias("users"))
        .join(read_table(spark, data_dir, "branches"), "branch_id", "left")
        .groupBy("region")
        .agg(
            F.sum("users").alias("total_users"),
            *[
                expr(f"sum(if({flag}, users, 0)) AS {flag}_users")
                for flag in ("new", "active", "paying")
            ],
        )
        .withColumn(
            "growth_rate",
            safe_divide(col("new_users"), expr("total_users - new_users")),
        )
    )
    return _publish_by_region(
        summary, "users", data_dir, template, run_date, output_dir
    )


def _publish_by_region(
    summary: DataFrame,
    report: str,
    data_dir: str,
    template: str,
    run_date: date,
    output_dir: str | None,
) -> DataFrame:
    """Fill the template with ``summary``, and return the summary with each row's ``sheet_row``."""
    spark = summary.sparkSession
    summary = materialize(summary)
    templates = read_table(spark, data_dir, "report_templates")
    output_dir = output_dir or new_scratch_path(spark, "weekly-report")
    with new_edition(spark, output_dir, report, run_date) as version_dir:
        publish_report(
            summary,
            templates,
            template,
            version_dir,
            ["region"],
            run_date,
            layout=_REGIONAL_LAYOUT,
        )
    sheet_row = (
        (col("position") + _REGIONAL_LAYOUT.first_row).cast("int").alias("sheet_row")
    )
    return add_row_numbers(summary, [], ["region"]).select(sheet_row, *summary.columns)


def merchant_statement_workbooks(
    spark: SparkSession,
    data_dir: str,
    run_date: date | str = LAST_RUN_DATE,
    output_dir: str | None = None,
    template: str = "statement.xlsx",
) -> DataFrame:
    """Write a statement of weekly totals to date for each merchant and return the rows read back.

    Statements must always be delivered, so a missing template falls back to a blank workbook.
    """
    run_date = parse_day(run_date)
    txns = read_table(spark, data_dir, "txns").filter(
        col("txn_time") < timestamp_ntz_literal(run_date)
    )
    lines = (
        build_statement_lines(
            txns, sum_money("amount"), run_date, get_write_partition_count(spark)
        )
        .withColumn("template", lit(template))
        .withColumn(
            "file_name",
            build_output_name("template", run_date, split_by=["merchant_id"]),
        )
    )
    staged_template = stage_template_or_blank(
        read_table(spark, data_dir, "report_templates"), template
    )
    output_dir = output_dir or new_scratch_path(spark, "statements")
    with new_edition(spark, output_dir, "statements", run_date) as version_dir:
        files = fill_templates(
            lines,
            staged_template,
            version_dir,
            file_key="merchant_id",
            line_order="run_date",
        )
    value_columns = typed_columns(
        "week string, txn_count bigint, amount double", DEFAULT_FORM_LAYOUT.first_col
    )
    return _read_filled_lines(files, value_columns).filter("week IS NOT NULL")


def _read_filled_lines(files: FileSet, value_columns: list[Column]) -> DataFrame:
    layout = DEFAULT_FORM_LAYOUT
    column_indexes = frozenset(
        range(layout.first_col, layout.first_col + len(value_columns))
    )
    rows = read_rows(
        files.load(), area=SheetRange(layout.sheet, layout.first_row, column_indexes)
    )
    return rows.select(
        "file_name", col("row_no").alias("sheet_row"), *value_columns, "stamp"
    )


def merchant_report_run(
    spark: SparkSession,
    data_dir: str,
    run_date: date | str = DEFAULT_RUN_DATE,
    output_dir: str | None = None,
) -> DataFrame:
    """Write each merchant's past-week transactions to the template matched by its report name.

    This is the weekly run with one report per merchant rather than per script. Returns a manifest
    where each report's status is 'empty', 'no_template', 'failed' (unreadable template) or
    'written'. ``files`` lists all part files of a written report, separated by slashes.
    """
    run_date = parse_day(run_date)
    columns = ["txn_time", "txn_id", "amount"]
    templates = read_table(spark, data_dir, "report_templates")
    staged_templates = stage_templates(
        templates.filter(is_top_level_file("file_name", WORKBOOK_EXTENSION))
    )
    weekly_txns = materialize(
        read_table(spark, data_dir, "txns")
        .filter(in_time_range("txn_time", run_date - WEEK, run_date))
        .select("merchant_id", *columns)
    )
    status_sql = """CASE WHEN count IS NULL THEN 'empty' WHEN template IS NULL THEN 'no_template'
                     WHEN error IS NOT NULL THEN 'failed' ELSE 'written' END AS status"""
    output_name = build_output_name("template", run_date, split_by=["merchant_id"])
    manifest = materialize(
        template_routing(spark, data_dir)
        .join(staged_templates.select("template", "error"), "template", "left")
        .join(weekly_txns.groupBy("merchant_id").count(), "merchant_id", "left")
        .selectExpr("merchant_id", "template", status_sql, "nvl(count, 0) AS row_count")
        .withColumn("output", when(col("status") == "written", output_name))
    )
    reports_to_write = manifest.selectExpr(
        "merchant_id", "template", "output AS file_name"
    ).dropna()
    # Join first to avoid numbering the rows of reports that will not be written.
    lines = to_sheet_lines(
        weekly_txns.join(reports_to_write, "merchant_id"),
        ["file_name", "template"],
        columns[:2],
        columns,
    )
    lines = lines.withColumn("stamp", format_timestamp(timestamp_ntz_literal(run_date)))
    output_dir = output_dir or new_scratch_path(spark, "merchant-reports")
    with new_edition(spark, output_dir, "merchants", run_date) as version_dir:
        written_files = group_file_parts(
            fill_templates(lines, staged_templates, version_dir)
        )
    files = array_join("files", "/").alias("files")
    return manifest.join(written_files, "output", "left").select(
        *manifest.columns, files
    )


def publish_merchant_weeks(
    txns: DataFrame,
    store: Snapshots,
    revision: int,
    run_dates: Iterable[date | str] = (),
) -> int:
    """Publish each merchant's weekly count and amount as one timestamped snapshot per run date.

    The weeks covered by ``txns`` and those in ``run_dates`` are overwritten, so a week can be
    restated under a new ``revision`` or removed. Returns the number of rows published.
    """
    weekly_totals = aggregate_weekly_totals(
        txns.filter("merchant_id IS NOT NULL"), "merchant_id"
    ).select(
        "run_date",
        "merchant_id",
        "txn_count",
        "amount",
        lit(revision).alias("revision"),
        format_timestamp(col("run_date")).alias("stamp"),
    )
    return store.publish(weekly_totals, run_dates)
