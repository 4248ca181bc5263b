"""Tests for sketch accuracy, forecast accuracy on holdout days, and data quality checks."""

import shutil
from bisect import bisect_left, bisect_right

import pytest

from sheetmill.plans import controls, outlook, payments, users
from sheetmill.sinks.stored_table import StoredTable
from sheetmill.sources.tables import read_table
from tests.support.compare import assert_rows_equal, connect_duckdb, collect_rows


def assert_active_users_are_close(spark, data_dir):
    exact = connect_duckdb(data_dir).sql("""
        WITH weeks AS (
          SELECT date_trunc('week', login_at)::DATE + 7 AS run_date, user_id FROM logins
          WHERE succeeded AND user_id IS NOT NULL)
        SELECT r.run_date, count(*) FILTER (w.run_date = r.run_date),
               count(DISTINCT user_id) FILTER (w.run_date = r.run_date),
               count(DISTINCT user_id) FILTER (w.run_date >= r.run_date - 21),
               count(DISTINCT user_id)
        FROM (SELECT DISTINCT run_date FROM weeks) r JOIN weeks w ON w.run_date <= r.run_date
        GROUP BY ALL ORDER BY ALL
        """)
    estimates = sorted(collect_rows(users.approx_active_users(spark, data_dir)))
    for estimate, expected in zip(estimates, exact.fetchall(), strict=True):
        assert estimate[:2] == expected[:2]
        assert estimate[2:] == pytest.approx(expected[2:], rel=0.05, abs=2)


def assert_quantiles_are_close(spark, data_dir):
    exact = connect_duckdb(data_dir).sql("""
        SELECT branch_id, date_trunc('month', txn_time)::DATE, list(amount ORDER BY amount)
        FROM txns
        WHERE txn_type = 'pay' AND status = 'success'
          AND branch_id IS NOT NULL AND txn_time IS NOT NULL AND amount IS NOT NULL
        GROUP BY ALL ORDER BY ALL
        """)
    estimates = sorted(collect_rows(payments.approx_amount_quantiles(spark, data_dir)))
    for estimate, (*group_key, amounts) in zip(
        estimates, exact.fetchall(), strict=True
    ):
        assert estimate[:3] == (*group_key, len(amounts))
        for level, value in zip((0.5, 0.9, 0.99), estimate[3:]):
            lower_rank = bisect_left(amounts, value)
            upper_rank = bisect_right(amounts, value)
            assert lower_rank < upper_rank
            assert (
                lower_rank / len(amounts) - 0.005
                <= level
                <= upper_rank / len(amounts) + 0.005
            )


def test_sketches_stay_within_error_bounds(spark, data_dir):
    assert_active_users_are_close(spark, data_dir)
    assert_quantiles_are_close(spark, data_dir)


def test_sketches_stay_within_error_bounds_at_high_cardinality(spark, tmp_path):
    df = spark.range(400_000).selectExpr(
        "id * 7919 % 250000 AS user_id",
        "id % 2 AS branch_id",
        "CAST(exp(id * 31 % 9973 / 800) AS DECIMAL(18,2)) AS amount",
        "TIMESTAMP_NTZ '2026-01-05' + make_dt_interval(int(id % 41)) AS txn_time",
        *(
            "txn_time AS login_at",
            "true AS succeeded",
            "'pay' AS txn_type",
            "'success' AS status",
        ),
    )
    for name in ("txns", "logins"):
        df.write.parquet(str(tmp_path / f"{name}.parquet"))
    assert_active_users_are_close(spark, str(tmp_path))
    assert_quantiles_are_close(spark, str(tmp_path))


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01", "sf0.1"])
def test_forecast_is_competitive_with_baselines_on_holdout_days(
    spark, data_root, tmp_path, scale
):
    input_dir = str(data_root / scale)
    forecast = outlook.daily_volume_forecast(
        spark, input_dir, output_dir=str(tmp_path)
    ).collect()
    holdout = connect_duckdb(input_dir).sql("""
        WITH days AS (
          SELECT b.branch_id, n, DATE '2024-12-30' + n::INT AS day, count(txn_id) AS txns
          FROM branches b CROSS JOIN range(455) r(n)
          LEFT JOIN txns t
            ON t.branch_id = b.branch_id AND txn_time::DATE = DATE '2024-12-30' + n::INT
          GROUP BY ALL)
        SELECT branch_id, day, txns,
               max(txns) FILTER (n BETWEEN 420 AND 426) OVER (PARTITION BY branch_id, n % 7),
               avg(txns) FILTER (n < 427) OVER (PARTITION BY branch_id)
        FROM days QUALIFY n >= 427
        """)
    holdout = holdout.fetchall()
    assert sorted(row[:3] for row in forecast) == sorted(row[:3] for row in holdout)
    assert all(0 <= row.predicted_count < float("inf") for row in forecast)
    model_sse = sum((row.predicted_count - row.actual_count) ** 2 for row in forecast)
    weekday_sse, mean_sse = (
        sum((row[i] - row[2]) ** 2.0 for row in holdout) for i in (3, 4)
    )
    assert model_sse < weekday_sse and model_sse <= 1.05 * mean_sse
    errors_df = StoredTable(spark, tmp_path / "forecast_errors").read()
    expected = [
        ("model", model_sse),
        ("same_weekday", weekday_sse),
        ("daily_mean", mean_sse),
    ]
    assert_rows_equal(errors_df.select("method", "squared_error"), expected)


def test_forecast_has_no_holdout_leakage(spark, data_dir, tmp_path):
    train_df = read_table(spark, data_dir, "txns").filter(
        "txn_time < TIMESTAMP_NTZ '2026-03-02'"
    )
    train_df.write.parquet(str(tmp_path / "txns.parquet"))
    shutil.copyfile(f"{data_dir}/branches.parquet", tmp_path / "branches.parquet")
    without_holdout, with_holdout = (
        outlook.daily_volume_forecast(spark, input_dir).drop("actual_count")
        for input_dir in (str(tmp_path), data_dir)
    )
    assert sorted(collect_rows(without_holdout)) == sorted(collect_rows(with_holdout))


def test_each_invalid_transaction_is_quarantined_once(spark, data_dir, tmp_path):
    rule_counts = controls.source_quality_checks(
        spark, data_dir, str(tmp_path)
    ).collect()
    rows = StoredTable(spark, tmp_path / "quarantine").read().collect()
    assert len({row.txn_id for row in rows}) == len(rows)
    assert all(row.broken_rules for row in rows)
    assert sum(len(row.broken_rules) for row in rows) == sum(
        row.bad_rows for row in rule_counts
    )


def test_quality_checks_reject_schema_mismatch(spark, sample_dir, tmp_path):
    txns = read_table(spark, sample_dir, "txns")
    mismatched_df = txns.drop("status").withColumn("amount", txns.amount.cast("double"))
    mismatched_df.write.parquet(str(tmp_path / "txns.parquet"))
    with pytest.raises(ValueError, match="status is absent.*amount is double"):
        controls.source_quality_checks(spark, str(tmp_path))
