"""Publish each weekly workbook once, as soon as the feed reaches that week's due time."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, date_format, greatest, lit, when

from sheetmill import storage
from sheetmill.functions.file_names import NAME_DATE_FORMAT, build_workbook_name
from sheetmill.functions.measures import sum_money
from sheetmill.functions.weeks import Schedule, format_timestamp
from sheetmill.operators.layout import to_sheet_lines
from sheetmill.sinks.row_changes import build_additive_updates, merge
from sheetmill.sinks.stored_table import BatchId, StoredTable
from sheetmill.sinks.templates import (
    fill_templates,
    create_default_template,
    stage_templates,
)
from sheetmill.sources.tables import SCHEMAS
from sheetmill.streaming.feeds import Feed

_REPORT_COLUMNS = ["branch_id", "txn_count", "amount"]
_WEEKLY_TOTALS_SCHEMA = (
    "run_at timestamp_ntz, branch_id bigint, txn_count bigint, amount decimal(28,2)"
)
_WEEKLY_SCHEDULE = Schedule()


def publish_closed_weeks(
    spark: SparkSession,
    feed: Feed,
    output_dir: str,
    schedule: Schedule = _WEEKLY_SCHEDULE,
) -> DataFrame:
    """Write ``branch_week_<yyyyMMdd>.xlsx`` for each closed week and return all published rows.

    A week closes when a transaction posted at or after its due time arrives, so closing depends on
    the data rather than on processing time. Late transactions go to the ``late_txns`` table, and a
    published week never changes. Each step of a micro-batch is a separate idempotent commit, so
    restarts are safe.
    """
    late_table, totals_table, published_table = (
        StoredTable(spark, storage.join(output_dir, table_name))
        for table_name in ("late_txns", "week_totals", "published_weeks")
    )

    def get_high_watermark() -> Column:
        """Return the latest posting time so far, collected as a string to avoid time zone shifts."""
        totals_df = totals_table.read_or_empty(
            f"{_WEEKLY_TOTALS_SCHEMA}, posted_until timestamp_ntz"
        )
        (max_posted_at,) = totals_df.agg(F.max("posted_until").cast("string")).first()
        return lit(max_posted_at).cast("timestamp_ntz")

    def process_batch(txns_df: DataFrame, batch_id: BatchId) -> None:
        txns_df = txns_df.withColumn("run_at", schedule.next_due("txn_time"))
        is_late = greatest("posted_at", get_high_watermark()) >= col("run_at")
        late_table.append(txns_df.filter(is_late), batch_id)
        # Rows excluded from the totals still advance the high watermark, so they get a null week.
        week = when(~is_late & col("branch_id").isNotNull(), col("run_at"))
        batch_totals_df = txns_df.groupBy(week.alias("run_at"), "branch_id").agg(
            count("*").alias("txn_count"),
            sum_money("amount").alias("amount"),
            F.max("posted_at").alias("posted_until"),
        )
        watermark_update = {
            "posted_until": "greatest(old.posted_until, new.posted_until)"
        }
        on_match = build_additive_updates("txn_count", "amount") | watermark_update
        merge(
            totals_table,
            batch_totals_df,
            ["run_at", "branch_id"],
            on_match,
            batch=batch_id,
        )

        closed_df = (
            totals_table.read()
            .filter(col("run_at") <= get_high_watermark())
            .drop("posted_until")
        )
        published_df = (
            published_table.read_or_empty(f"{_WEEKLY_TOTALS_SCHEMA}, output string")
            .select("run_at")
            .distinct()
        )
        file_name = build_workbook_name(
            "branch_week", [date_format("run_at", NAME_DATE_FORMAT)]
        )
        pending_df, metrics = storage.materialize_with_metrics(
            closed_df.join(published_df, "run_at", "left_anti").withColumn(
                "output", file_name
            ),
            rows=count("*"),
        )
        if metrics["rows"]:
            _write_workbooks(pending_df, output_dir)
            published_table.append(pending_df, batch_id)

    feed.run(feed.read(spark, SCHEMAS["txns"]), output_dir, process_batch)
    return published_table.read_or_empty(f"{_WEEKLY_TOTALS_SCHEMA}, output string")


def _write_workbooks(totals_df: DataFrame, output_dir: str) -> None:
    template_name = "branch_week.xlsx"
    lines_df = to_sheet_lines(
        totals_df, ["output", "run_at"], ["branch_id"], _REPORT_COLUMNS
    ).withColumns(
        {
            "file_name": col("output"),
            "template": lit(template_name),
            "stamp": format_timestamp(col("run_at")),
        }
    )
    template = create_default_template(
        totals_df.sparkSession, template_name, _REPORT_COLUMNS
    )
    fill_templates(lines_df, stage_templates(template), output_dir)
