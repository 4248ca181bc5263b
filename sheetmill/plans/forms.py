"""Cell-level sheet layout jobs: positioning, formatting and filling form templates."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, datetime

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, row_number

from sheetmill.functions.cells import PERCENT_MARKER, cell_ref, build_row_cells
from sheetmill.functions.weeks import (
    timestamp_ntz_literal,
    next_run_date,
    format_timestamp,
)
from sheetmill.operators.layout import (
    DEFAULT_FORM_LAYOUT,
    FormLayout,
    compute_column_widths,
    get_number_formats,
    place_cells,
    paginate_rows,
    to_sheet_lines,
)
from sheetmill.operators.ordered import OrderBy, add_row_numbers
from sheetmill.operators.overlay import clear_region, fill_forms
from sheetmill.plans.desk import LAST_RUN_DATE
from sheetmill.sources.tables import read_table

GRID_COLUMNS = ("txn_id", "txn_time", "channel", "amount", "is_promo")
LEDGER_COLUMNS = ("booked_on", "payer", "account_code", "units", "amount", "note")


def sheet_row_positions(
    spark: SparkSession, data_dir: str, layout: FormLayout = DEFAULT_FORM_LAYOUT
) -> DataFrame:
    """Assign each transaction a file number and sheet row within its merchant, oldest first."""
    txns = read_table(spark, data_dir, "txns").filter("merchant_id IS NOT NULL")
    return (
        add_row_numbers(txns, ["merchant_id"], ["txn_time", "txn_id"])
        .withColumns(paginate_rows(layout.capacity, layout.first_row))
        .select("txn_id", "merchant_id", "file_no", "sheet_row")
    )


def cell_layout(
    spark: SparkSession,
    data_dir: str,
    anchor: str = DEFAULT_FORM_LAYOUT.anchor,
    order_by: OrderBy = ("txn_id",),
    columns: Sequence[str] = GRID_COLUMNS,
) -> DataFrame:
    """Lay out each merchant's transactions as a grid of cells starting at ``anchor``."""
    txns = read_table(spark, data_dir, "txns").filter("merchant_id IS NOT NULL")
    lines = to_sheet_lines(txns, ["merchant_id"], order_by, columns)
    return place_cells(lines, ["merchant_id"], anchor).select(
        "merchant_id",
        "row_no",
        "col_no",
        cell_ref().alias("cell_ref"),
        "kind",
        "cell_value",
    )


def cell_number_formats(
    spark: SparkSession, data_dir: str, percent_marker: str = PERCENT_MARKER
) -> DataFrame:
    """Return the number format of each cell in a price report with a growth rate column."""
    report = read_table(spark, data_dir, "txns").select(
        "txn_id",
        "channel",
        "units",
        "amount",
        "price_factor",
        "is_promo",
        (col("price_factor") - 1).alias("单价增长率"),
    )
    return get_number_formats(report, ["txn_id"], percent_marker)


def clear_data_region(
    spark: SparkSession,
    data_dir: str,
    width: int = 3,
    layout: FormLayout = DEFAULT_FORM_LAYOUT,
) -> DataFrame:
    """Clear the data region of every merchant's form so that it can be refilled."""
    return clear_region(read_table(spark, data_dir, "form_cells"), width, layout)


def build_statement_lines(
    txns: DataFrame,
    amount: Column,
    run_at: datetime | date | str,
    num_partitions: int | None = None,
) -> DataFrame:
    """Build timestamped lines of week, count and aggregate ``amount`` per merchant, oldest first.

    Even the largest merchant has only one line per week, so a plain window can number them without
    skew. The output is partitioned by merchant (into ``num_partitions`` partitions, if given) and
    sorted by ``run_date`` within each merchant.
    """
    weekly = (
        txns.filter("merchant_id IS NOT NULL AND txn_time IS NOT NULL")
        .groupBy("merchant_id", next_run_date("txn_time").alias("run_date"))
        .agg(count("*").alias("txn_count"), amount.alias("amount"))
    )
    if num_partitions:
        weekly = weekly.repartition(num_partitions, "merchant_id")
    line_no = row_number().over(Window.partitionBy("merchant_id").orderBy("run_date"))
    weekly = weekly.withColumn("position", line_no - 1).withColumn(
        "week", expr("string(run_date)")
    )
    return weekly.select(
        "merchant_id",
        "run_date",
        format_timestamp(timestamp_ntz_literal(run_at)).alias("stamp"),
        "position",
        build_row_cells(weekly, ["week", "txn_count", "amount"]).alias("cells"),
    )


def form_overlay(
    spark: SparkSession,
    data_dir: str,
    run_date: datetime | date | str = LAST_RUN_DATE,
    layout: FormLayout = DEFAULT_FORM_LAYOUT,
) -> DataFrame:
    """Fill each merchant's form with the run timestamp and its weekly totals."""
    lines = build_statement_lines(
        read_table(spark, data_dir, "txns"), F.sum("amount"), run_date
    )
    forms = read_table(spark, data_dir, "form_cells")
    return fill_forms(forms, lines.drop("run_date"), ["merchant_id"], layout)


def column_widths(
    spark: SparkSession, data_dir: str, columns: Sequence[str] = LEDGER_COLUMNS
) -> DataFrame:
    """Compute column widths that fit the longest values in each branch's ledger sheet."""
    return compute_column_widths(
        read_table(spark, data_dir, "ledger_lines"), ["branch_id"], columns
    )
