"""Excel export jobs that need no template. Each job reads its output back as a DataFrame.

Each run writes a new version under ``<output_dir>/<export>``, so reruns leave no stale files.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, count, posexplode, substring

from sheetmill.functions.file_names import build_workbook_name
from sheetmill.functions.measures import sum_money
from sheetmill.operators.aggregate import AggregationSpec, aggregate
from sheetmill.operators.layout import to_sheet_lines
from sheetmill.operators.records import spread_entries
from sheetmill.operators.rules import Rules, apply_rules
from sheetmill.plans.cleaning import TILL_RULES
from sheetmill.sinks.editions import new_edition
from sheetmill.sinks.sheets import renumber_across_parts, export_table, write_sheets
from sheetmill.sources.tables import read_table
from sheetmill.sources.workbooks import read_cell_styles, read_rows, typed_columns
from sheetmill.storage import materialize, new_scratch_path
from sheetmill.xlsx.markup import MAX_TEXT_LENGTH

SALES_SUMMARY_AGGS = {"units": ["sum"], "amount": ["sum", "count", "mean"]}


def _parse_exported_rows(
    rows: DataFrame, like: DataFrame, *leading_cols: str
) -> DataFrame:
    """Skip the header rows of exported files and cast the data to the schema of ``like``."""
    rows = rows.filter("row_no > 1").withColumnRenamed("row_no", "sheet_row")
    return rows.select(*leading_cols, *typed_columns(like.schema.toDDL()))


def styled_sheet_export(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export a styled workbook of users per branch and return each cell's value and style."""
    with new_edition(
        spark, output_dir or new_scratch_path(spark, "export"), "user_lists"
    ) as export_dir:
        files = export_table(
            read_table(spark, data_dir, "app_users").filter("branch_id IS NOT NULL"),
            export_dir,
            prefix="users",
            order_by=["user_id"],
            columns=["user_name", "email", "tier"],
            split_by=["branch_id"],
        )
    return read_cell_styles(files.load()).selectExpr(
        "file_name",
        "row_no",
        "col_no",
        "cell_value AS text_value",
        "bold",
        "font_color",
        "fill_color",
        "centred",
        "thin_border",
        "int(width) AS width",
    )


def detail_export_rollover(
    spark: SparkSession,
    data_dir: str,
    rows_per_file: int = 10_000,
    output_dir: str | None = None,
) -> DataFrame:
    """Export all transactions, oldest first, as ``detail_1.xlsx``, ``detail_2.xlsx`` and so on.

    A remark is cut to the most characters that a cell can hold.
    """
    txns = read_table(spark, data_dir, "txns")
    remark = substring("remark", 1, MAX_TEXT_LENGTH).alias("remark")
    details = txns.select("txn_id", "txn_time", "amount", "is_promo", remark)
    with new_edition(
        spark, output_dir or new_scratch_path(spark, "export"), "details"
    ) as export_dir:
        sort_cols = ["txn_time", "txn_id"]
        files = export_table(
            details,
            export_dir,
            "detail",
            sort_cols,
            styled=False,
            rows_per_file=rows_per_file,
        )
    rows = _parse_exported_rows(
        read_rows(files.load()), details, "file_name", "sheet_row"
    )
    return rows.select("txn_id", "file_name", "sheet_row", *details.columns[1:])


def multi_sheet_export(
    spark: SparkSession,
    data_dir: str,
    sheets: Sequence[str] = ("channel", "status", "txn_type"),
    output_dir: str | None = None,
) -> DataFrame:
    """Export one workbook per branch, with a sheet of totals grouped by each column in ``sheets``.

    All sheets for all branches are computed in a single scan.
    """
    header = ["label", "txn_count", "amount"]
    labels = array(*[col(name).cast("string") for name in sheets])
    totals = materialize(
        read_table(spark, data_dir, "txns")
        .filter("branch_id IS NOT NULL")
        .select("branch_id", "amount", posexplode(labels).alias("at", "label"))
        .groupBy("branch_id", (col("at") + 1).alias("sheet_no"), "label")
        .agg(count("*").alias("txn_count"), sum_money("amount").alias("amount"))
        .withColumn("file_name", build_workbook_name("branch", ["branch_id"]))
    )
    with new_edition(
        spark, output_dir or new_scratch_path(spark, "export"), "branches"
    ) as export_dir:
        files = write_sheets(
            to_sheet_lines(
                totals.filter("label <> ''"),
                ["file_name", "sheet_no"],
                ["label"],
                header,
            ),
            dict.fromkeys(sheets, header),
            export_dir,
            even_if_empty=totals.select("file_name").distinct(),
        )
    schema_df = totals.selectExpr("label", "txn_count", "double(amount) AS amount")
    return _parse_exported_rows(
        read_rows(files.load()),
        schema_df,
        "file_name",
        "sheet",
        "sheet_no",
        "sheet_row",
    )


def records_to_styled_workbook(
    spark: SparkSession,
    data_dir: str,
    columns: Sequence[str] = ("city", "category", "units", "amount"),
    rules: Rules = TILL_RULES,
    keys: Sequence[str] = ("city", "category"),
    spec: AggregationSpec = SALES_SUMMARY_AGGS,
    output_dir: str | None = None,
) -> DataFrame:
    """Flatten, clean and aggregate point-of-sale records, then export them as a styled sheet."""
    summary = materialize(
        read_table(spark, data_dir, "fetched_records")
        .transform(spread_entries, columns)
        .transform(apply_rules, rules)
        .transform(aggregate, keys, spec)
    )
    with new_edition(
        spark, output_dir or new_scratch_path(spark, "export"), "sales"
    ) as export_dir:
        rows = renumber_across_parts(
            read_rows(export_table(summary, export_dir, "sales", keys).load())
        )
    # Grouping keys are never null, so a blank key cell represents an empty string.
    return _parse_exported_rows(rows, summary, "sheet_row").fillna("", list(keys))
