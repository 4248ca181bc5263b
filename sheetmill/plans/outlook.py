"""Daily forecasting and weekly anomaly detection for branch transaction volume."""

from __future__ import annotations

from datetime import date, timedelta

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    datediff,
    expr,
    get,
    lit,
    sqrt,
    try_divide,
)

from sheetmill import storage
from sheetmill.functions.measures import coalesce_zero
from sheetmill.functions.weeks import (
    WEEK,
    explode_dates,
    parse_day,
    get_run_dates,
    in_time_range,
)
from sheetmill.operators.series import aggregate_weekly
from sheetmill.plans.desk import FIRST_RUN_DATE, LAST_RUN_DATE
from sheetmill.sinks.stored_table import StoredTable
from sheetmill.sources.tables import read_table

# Half-life, in days, of the exponential decay weights used for a branch's share of total volume.
SHARE_HALF_LIFE = 120


def daily_volume_forecast(
    spark: SparkSession,
    data_dir: str,
    first: date | str = FIRST_RUN_DATE - WEEK,
    run_date: date | str = LAST_RUN_DATE - 4 * WEEK,
    horizon: int = 28,
    output_dir: str | None = None,
) -> DataFrame:
    """Return predicted and actual daily counts per branch for ``horizon`` days from the run date.

    The model is trained on ``first`` through the day before the run date. A single branch's data
    is too sparse and noisy to fit its own trend, so the forecast is top-down: total volume is
    modeled as a linear trend times day-of-week seasonality, then allocated by each branch's
    recency-weighted share. The ``forecast_errors`` table in ``output_dir`` compares the model with
    two naive baselines over the forecast horizon.
    """
    first = parse_day(first)
    run_date = parse_day(run_date)
    train_days = (run_date - first).days
    if train_days < 14:
        raise ValueError("the forecast needs at least two weeks to learn from")
    branches = read_table(spark, data_dir, "branches").select("branch_id")
    daily_counts = storage.materialize(
        read_table(spark, data_dir, "txns")
        .filter(in_time_range("txn_time", first, run_date + timedelta(days=horizon)))
        .groupBy("branch_id", datediff("txn_time", lit(first)).alias("day_no"))
        .agg(count("*").alias("txns"))
        .join(branches, "branch_id", "left_semi")
    )
    history = daily_counts.filter(col("day_no") < train_days)
    total_volume = _forecast_total_volume(history, train_days, horizon)

    decay_weights = 0.5 ** ((train_days - np.arange(train_days)) / SHARE_HALF_LIFE)
    weighted_count = F.sum(
        expr(f"txns * pow(0.5, ({train_days} - day_no) / {SHARE_HALF_LIFE})")
    )
    branch_stats = history.groupBy("branch_id").agg(
        try_divide(
            weighted_count, lit(float(decay_weights @ total_volume[:train_days]))
        ).alias("share"),
        (F.sum("txns") / train_days).alias("mean"),
    )
    last_week = history.filter(col("day_no") >= train_days - 7).selectExpr(
        "branch_id", "day_no % 7 AS weekday", "txns AS week_before"
    )
    predicted_total = get(
        lit(total_volume[train_days:].tolist()), col("day_no") - train_days
    )
    forecast = storage.materialize(
        branches.withColumn("day", explode_dates(run_date, horizon))
        .withColumn("day_no", datediff("day", lit(first)))
        .withColumn("weekday", col("day_no") % 7)
        .join(branch_stats, "branch_id", "left")
        .join(last_week, ["branch_id", "weekday"], "left")
        .join(daily_counts, ["branch_id", "day_no"], "left")
        .select(
            "branch_id",
            "day",
            coalesce_zero("txns").alias("actual_count"),
            coalesce_zero(col("share") * predicted_total).alias("predicted_count"),
            coalesce_zero("week_before").cast("double").alias("same_weekday"),
            coalesce_zero("mean").alias("daily_mean"),
        )
    )
    base_dir = output_dir or storage.new_scratch_path(spark, "forecast")
    StoredTable(spark, storage.join(base_dir, "forecast_errors")).overwrite(
        _compute_forecast_errors(forecast)
    )
    return forecast.drop("same_weekday", "daily_mean")


def _forecast_total_volume(
    history: DataFrame, train_days: int, horizon: int
) -> np.ndarray:
    """Return the expected total count across branches for each training and forecast day."""
    totals = np.zeros(train_days)
    for day_no, txn_count in history.groupBy("day_no").sum("txns").collect():
        totals[day_no] = txn_count
    days = np.arange(train_days + horizon)
    past_days, weekday = days[:train_days], days % 7
    # Fit one intercept per weekday so the slope does not depend on the period's last weekday.
    design_matrix = np.column_stack([past_days, np.eye(7)[weekday[:train_days]]])
    slope, *intercepts = np.linalg.lstsq(design_matrix, totals, rcond=None)[0]
    trend = np.maximum(np.mean(intercepts) + slope * days, 0)
    trend_by_weekday = np.bincount(weekday[:train_days], trend[:train_days])
    seasonality = np.bincount(weekday[:train_days], totals) / np.maximum(
        trend_by_weekday, 1e-9
    )
    return trend * seasonality[weekday]


def _compute_forecast_errors(forecast: DataFrame) -> DataFrame:
    prediction_cols = [
        col("predicted_count").alias("model"),
        "same_weekday",
        "daily_mean",
    ]
    return (
        forecast.unpivot("actual_count", prediction_cols, "method", "prediction")
        .groupBy("method")
        .agg(
            expr("sum(pow(prediction - actual_count, 2)) AS squared_error"),
            expr("avg(abs(prediction - actual_count)) AS mean_absolute_error"),
        )
    )


def unusual_week_flags(
    spark: SparkSession,
    data_dir: str,
    first: date | str = FIRST_RUN_DATE,
    last: date | str = LAST_RUN_DATE,
    deviations: float = 3.0,
) -> DataFrame:
    """Flag weekly counts that are outliers from their branch's linear trend over the period.

    A week is ``unusual`` if its absolute residual exceeds ``deviations`` residual standard errors.
    Flagged weeks should be reviewed before their figures are published.
    """
    num_weeks = len(get_run_dates(first, last))
    if num_weeks < 3:
        raise ValueError("comparing weeks with a trend needs at least three of them")
    txns = read_table(spark, data_dir, "txns")
    branches = read_table(spark, data_dir, "branches").select("branch_id")
    series = aggregate_weekly(
        txns, "txn_time", branches, {"txn_time": ["size"]}, first, last
    )

    branch_window = Window.partitionBy("branch_id")
    # Center the week index so that the regression intercept equals the mean count.
    centered_week = (
        datediff("run_date", lit(get_run_dates(first, last)[0])) / 7
        - (num_weeks - 1) / 2
    )
    slope = F.sum(centered_week * col("txn_count")).over(branch_window) / (
        num_weeks * (num_weeks**2 - 1) / 12
    )
    residual = F.abs(col("txn_count") - col("expected_count"))
    std_error = sqrt(F.sum(residual * residual).over(branch_window) / (num_weeks - 2))
    return (
        series.selectExpr("branch_id", "run_date", "txn_time_size AS txn_count")
        .withColumn("slope", slope)
        .withColumn(
            "expected_count",
            avg("txn_count").over(branch_window) + col("slope") * centered_week,
        )
        .withColumn("unusual", residual - deviations * std_error >= 1e-9)
    )
