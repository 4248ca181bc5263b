"""Dry-run previews of date binding, template routing and output files."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_distinct, col, count, expr, lit, size

from sheetmill.functions.file_names import (
    NAME_DATE_FORMAT,
    SCRIPT_EXTENSION,
    WORKBOOK_EXTENSION,
    is_top_level_file,
    build_output_name,
)
from sheetmill.functions.sql_text import bound_sql, rebound_literals
from sheetmill.functions.weeks import WEEK, explode_dates, get_run_dates, in_time_range
from sheetmill.operators.joins import join_group_summary
from sheetmill.operators.routing import route_reports
from sheetmill.plans.desk import (
    FIRST_RUN_DATE,
    LAST_RUN_DATE,
    DEFAULT_RUN_DATE,
    aggregate_weekly_totals,
)
from sheetmill.sources.tables import read_table


def script_date_binding(
    spark: SparkSession, data_dir: str, run_date: date | str = DEFAULT_RUN_DATE
) -> DataFrame:
    """Return each SQL script with its dates bound to ``run_date``.

    ``collapsed`` flags scripts whose distinct dates all become the same, leaving ranges empty.
    """
    sql = col("sql_text")
    return (
        read_table(spark, data_dir, "report_scripts")
        .filter(is_top_level_file("file_name", SCRIPT_EXTENSION))
        .select(
            "file_name",
            bound_sql(sql, run_date).alias("bound_sql"),
            size(rebound_literals(sql)).alias("replaced_count"),
            (size(array_distinct(rebound_literals(sql))) > 1).alias("collapsed"),
        )
    )


def template_routing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each merchant's manually entered report name to a template and count the candidates."""
    merchants = read_table(spark, data_dir, "merchants").select(
        "merchant_id", "report_name"
    )
    return route_reports(
        merchants, read_table(spark, data_dir, "report_templates"), "report_name"
    )


def output_file_names(
    spark: SparkSession,
    data_dir: str,
    run_date: date | str = DEFAULT_RUN_DATE,
    date_format: str = NAME_DATE_FORMAT,
) -> DataFrame:
    """Derive each archived workbook's output name as a template and count the files sharing it."""
    output_names = (
        read_table(spark, data_dir, "archived_workbooks")
        .filter(is_top_level_file("file_name", WORKBOOK_EXTENSION))
        .select(
            "file_name",
            build_output_name("file_name", run_date, date_format).alias("output_name"),
        )
    )
    name_counts = output_names.groupBy("output_name").agg(
        count("*").alias("sharing_count")
    )
    return join_group_summary(
        output_names, name_counts, ["output_name"], "left"
    ).select("file_name", "output_name", "sharing_count")


def run_outcome_counts(
    spark: SparkSession,
    data_dir: str,
    first: date | str = FIRST_RUN_DATE,
    last: date | str = LAST_RUN_DATE,
) -> DataFrame:
    """Count the merchant reports that would be written, be empty or lack a template each Monday.

    The baseline counts every merchant as empty, and deltas move merchants with transactions to
    their actual status. This avoids a cross join of merchants and weeks.
    """
    run_dates = get_run_dates(first, last)
    if not run_dates:
        raise ValueError(f"there is no Monday from {first} to {last}")
    routes = template_routing(spark, data_dir)
    txns = read_table(spark, data_dir, "txns").filter(
        in_time_range("txn_time", run_dates[0] - WEEK, run_dates[-1])
    )
    status_deltas = (
        aggregate_weekly_totals(txns, "merchant_id")
        .join(
            routes.selectExpr("merchant_id", "template IS NOT NULL AS routed"),
            "merchant_id",
        )
        .groupBy(
            "run_date", expr("if(routed, 'written', 'no_template')").alias("status")
        )
        .agg(count("*").alias("reports"), F.sum("txn_count").alias("rows"))
        .selectExpr(
            "run_date", "stack(2, status, reports, rows, 'empty', -reports, 0L)"
        )
    )
    baseline_counts = routes.agg(count("*").alias("reports")).select(
        explode_dates(run_dates[0], len(run_dates), 7), lit("empty"), "reports", lit(0)
    )
    return (
        status_deltas.union(baseline_counts)
        .toDF("run_date", "status", "reports", "rows")
        .groupBy("run_date", "status")
        .agg(F.sum("reports").alias("report_count"), F.sum("rows").alias("row_count"))
        .filter("report_count > 0")
    )
