"""Weekly, daily and period-to-date transaction metrics."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, expr, unix_date, when, year

from sheetmill.functions.measures import growth_rate, to_money, sum_money
from sheetmill.functions.sql_text import bind_run_date
from sheetmill.functions.weeks import next_run_date
from sheetmill.operators.series import aggregate_weekly
from sheetmill.plans.desk import (
    FIRST_RUN_DATE,
    LAST_RUN_DATE,
    SETTLED_FILTER,
    aggregate_weekly_totals,
)
from sheetmill.plans.engines import SparkEngine
from sheetmill.sources.tables import read_table, read_tables

# All periods are relative to the same date literal, which is replaced with the run date.
PERIOD_TO_DATE_SCRIPT = """
WITH totals AS (
  SELECT merchant_id,
         sum(amount) FILTER (WHERE txn_time >= date_sub(DATE '2025-01-06', 7)) AS week,
         sum(amount) FILTER (WHERE txn_time >= trunc(DATE '2025-01-06', 'MONTH')) AS month,
         sum(amount) FILTER (WHERE txn_time >= trunc(DATE '2025-01-06', 'YEAR')) AS year,
         sum(amount) AS ever
  FROM txns
  WHERE status = 'success' AND txn_time < DATE '2025-01-06'
  GROUP BY merchant_id)
SELECT merchant_id, merchant_name,
       coalesce(week, 0) AS week_amount, coalesce(month, 0) AS month_amount,
       coalesce(year, 0) AS year_amount, coalesce(ever, 0) AS total_amount
FROM merchants LEFT JOIN totals USING (merchant_id)
"""


def weekly_series(
    spark: SparkSession,
    data_dir: str,
    first: date | str = FIRST_RUN_DATE,
    last: date | str = LAST_RUN_DATE,
    weekday: str = "mon",
) -> DataFrame:
    """Compute each branch's weekly count, sum and mean over a period, including empty weeks.

    This backfills the whole period in a single scan instead of one run per week.
    """
    txns = read_table(spark, data_dir, "txns")
    branches = read_table(spark, data_dir, "branches").select("branch_id")
    spec = {"amount": ["size", "sum", "mean"]}
    series = aggregate_weekly(txns, "txn_time", branches, spec, first, last, weekday)
    return series.withColumnRenamed("amount_size", "txn_count")


def weekly_growth_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute week-over-week and year-over-year growth in each merchant's weekly amount.

    The window runs over weekly totals, so it holds one row per week even for the largest merchant.
    """
    txns = read_table(spark, data_dir, "txns").filter(
        f"{SETTLED_FILTER} AND merchant_id IS NOT NULL"
    )
    merchant_window = Window.partitionBy("merchant_id").orderBy(unix_date("run_date"))

    def lag_amount(days: int) -> Column:
        return to_money(
            F.max("amount").over(merchant_window.rangeBetween(-days, -days))
        )

    return (
        aggregate_weekly_totals(txns, "merchant_id")
        .drop("txn_count")
        .withColumns({"prev_amount": lag_amount(7), "year_ago_amount": lag_amount(364)})
        .withColumn("week_growth", growth_rate("amount", "prev_amount"))
        .withColumn("year_growth", growth_rate("amount", "year_ago_amount"))
    )


def period_to_date_report(
    spark: SparkSession,
    data_dir: str,
    run_date: date | str = date(2026, 3, 20),
    sql: str = PERIOD_TO_DATE_SCRIPT,
) -> DataFrame:
    """Run a SQL report as of ``run_date``, by default period-to-date totals per merchant."""
    engine = SparkEngine(spark, read_tables(spark, data_dir, ["txns", "merchants"]))
    return engine.query(bind_run_date(sql, run_date))


def late_posting_restatement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each branch's weekly totals as reported on Monday at 09:00 with current totals.

    Weeks with late-arriving rows, posted after the report ran, are flagged for a rerun.
    """
    is_reported = expr("posted_at < CAST(run_date AS TIMESTAMP_NTZ) + INTERVAL 9 HOURS")
    return (
        read_table(spark, data_dir, "txns")
        .filter("txn_time IS NOT NULL")
        .withColumn("run_date", next_run_date("txn_time"))
        .groupBy("run_date", "branch_id")
        .agg(
            count_if(is_reported).alias("reported_count"),
            count_if(~is_reported).alias("late_count"),
            sum_money(when(is_reported, col("amount"))).alias("reported_amount"),
            sum_money("amount").alias("final_amount"),
            F.max("posted_at").alias("complete_at"),
        )
        .withColumn("needs_rerun", col("late_count") > 0)
    )


def running_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each merchant's daily amount, year-to-date total and seven-day moving average.

    The windows run over daily totals, so they hold one row per day even for the largest merchant.
    """
    day_window = Window.orderBy(unix_date("day"))
    rolling_7d_window = day_window.partitionBy("merchant_id").rangeBetween(-6, 0)
    ytd_window = day_window.partitionBy("merchant_id", year("day"))
    return (
        read_table(spark, data_dir, "txns")
        .filter(
            f"{SETTLED_FILTER} AND merchant_id IS NOT NULL AND txn_time IS NOT NULL"
        )
        .groupBy("merchant_id", col("txn_time").cast("date").alias("day"))
        .agg(sum_money("amount").alias("amount"))
        .withColumn(
            "week_average", F.sum("amount").over(rolling_7d_window).cast("double") / 7
        )
        .withColumn("year_to_date", to_money(F.sum("amount").over(ytd_window)))
        .select("merchant_id", "day", "amount", "year_to_date", "week_average")
    )
