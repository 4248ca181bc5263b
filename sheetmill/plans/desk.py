"""Run dates, filters and aggregations shared by the reporting jobs.

The dates are defaults; every job that uses one accepts it as an argument.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import count

from sheetmill.functions.measures import sum_money
from sheetmill.functions.weeks import next_run_date

DEFAULT_RUN_DATE = date(2026, 3, 23)
FIRST_RUN_DATE = date(2025, 1, 6)
LAST_RUN_DATE = date(2026, 3, 30)

SETTLED_FILTER = "status = 'success'"
SETTLED_PAYMENT_FILTER = "status = 'success' AND txn_type = 'pay'"
SUCCESSFUL_LOGIN_FILTER = "succeeded AND user_id IS NOT NULL"


def aggregate_weekly_totals(txns: DataFrame, *keys: str) -> DataFrame:
    """Compute ``txn_count`` and ``amount`` per key and ``run_date``, excluding null timestamps."""
    return (
        txns.filter("txn_time IS NOT NULL")
        .groupBy(*keys, next_run_date("txn_time").alias("run_date"))
        .agg(count("*").alias("txn_count"), sum_money("amount").alias("amount"))
    )
