"""User analytics: retention, dormancy, churn, login attribution, referrals and active users."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lag,
    lead,
    trunc,
    unix_date,
)

from sheetmill.functions.weeks import (
    timestamp_ntz_literal,
    parse_day,
    next_run_date,
    get_run_dates,
)
from sheetmill.operators.hierarchy import find_roots
from sheetmill.operators.joins import join_group_summary
from sheetmill.operators.ordered import add_previous_non_null
from sheetmill.plans.desk import (
    FIRST_RUN_DATE,
    LAST_RUN_DATE,
    DEFAULT_RUN_DATE,
    SETTLED_PAYMENT_FILTER,
    SUCCESSFUL_LOGIN_FILTER,
)
from sheetmill.session import create_local_df
from sheetmill.sources.tables import read_table

# 2^14 registers estimate a distinct count with a standard error of 0.8%.
_HLL_LG_CONFIG_K = 14


def user_retention_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute weekly login retention for each weekly signup cohort."""
    user_cohorts = (
        read_table(spark, data_dir, "app_users")
        .filter("registered_at IS NOT NULL")
        .select("user_id", trunc("registered_at", "week").alias("cohort"))
    )
    cohort_sizes = user_cohorts.groupBy("cohort").agg(count("*").alias("cohort_size"))
    return (
        read_table(spark, data_dir, "logins")
        .filter(SUCCESSFUL_LOGIN_FILTER)
        .select("user_id", trunc("login_at", "week").alias("week"))
        .distinct()
        .join(user_cohorts, "user_id")
        .filter("week >= cohort")
        .groupBy("cohort", expr("int(datediff(week, cohort) div 7)").alias("week_no"))
        .agg(count("*").alias("active_users"))
        .join(cohort_sizes, "cohort")
        .select("cohort", "week_no", "cohort_size", "active_users")
        .withColumn("retention", expr("active_users / cohort_size"))
    )


def dormant_users(
    spark: SparkSession,
    data_dir: str,
    run_date: date | str = DEFAULT_RUN_DATE,
    quiet_weeks: int = 13,
) -> DataFrame:
    """Return users with no successful login or transaction in the ``quiet_weeks`` before the run date.

    Only users who registered before that period are included.
    """
    inactivity_cutoff = timestamp_ntz_literal(
        parse_day(run_date) - timedelta(weeks=quiet_weeks)
    )
    logins = (
        read_table(spark, data_dir, "logins")
        .filter(SUCCESSFUL_LOGIN_FILTER)
        .select("user_id", "login_at")
    )
    last_seen = (
        logins.union(read_table(spark, data_dir, "txns").select("user_id", "txn_time"))
        .toDF("user_id", "seen")
        .filter(col("seen") < timestamp_ntz_literal(parse_day(run_date)))
        .groupBy("user_id")
        .agg(F.max("seen").alias("last_seen"))
    )
    return (
        read_table(spark, data_dir, "app_users")
        .filter(col("registered_at") < inactivity_cutoff)
        .join(last_seen, "user_id", "left")
        .filter(col("last_seen").isNull() | (col("last_seen") < inactivity_cutoff))
        .select("user_id", "branch_id", "last_seen")
    )


def weekly_user_turnover(
    spark: SparkSession,
    data_dir: str,
    first: date | str = FIRST_RUN_DATE,
    last: date | str = LAST_RUN_DATE,
) -> DataFrame:
    """Count each week's new, retained (``kept``), returning and churned (``lost``) paying users.

    Payments are deduplicated to one row per user and week before the per-user window sort.
    """
    user_window = Window.partitionBy("user_id").orderBy("run_date")
    # Emit a status for each paying week, plus a churn event if the next week has no payment.
    transitions_sql = """inline(array(
        struct(run_date AS week,
               CASE WHEN previous IS NULL THEN 'new'
                    WHEN previous = run_date - 7 THEN 'kept' ELSE 'returning' END AS move),
        struct(run_date + 7 AS week, if(next <=> run_date + 7, NULL, 'lost') AS move)))"""
    weekly_counts = (
        read_table(spark, data_dir, "txns")
        .filter(
            f"{SETTLED_PAYMENT_FILTER} AND user_id IS NOT NULL AND txn_time IS NOT NULL"
        )
        .select("user_id", next_run_date("txn_time").alias("run_date"))
        .distinct()
        .withColumn("previous", lag("run_date").over(user_window))
        .withColumn("next", lead("run_date").over(user_window))
        .selectExpr(transitions_sql)
        .groupBy(col("week").alias("run_date"))
        .agg(
            expr("count_if(move <> 'lost') AS paying_users"),
            *[
                expr(f"count_if(move = '{status}') AS {status}_users")
                for status in ("new", "kept", "returning", "lost")
            ],
        )
    )
    calendar = create_local_df(spark, zip(get_run_dates(first, last)), "run_date date")
    return calendar.join(weekly_counts, "run_date", "left").fillna(0)


def payment_login_attribution(
    spark: SparkSession, data_dir: str, hours: int = 24
) -> DataFrame:
    """Attribute each payment to its user's latest login (time and device) in the preceding ``hours``.

    This as-of join unions logins and payments into one timeline per user and forward-fills the
    latest login, which avoids joining each payment to all of its user's logins.
    """
    payments = read_table(spark, data_dir, "txns").filter("txn_type = 'pay'")
    payment_events = payments.selectExpr("user_id", "txn_time AS at", "txn_id")
    login_events = read_table(spark, data_dir, "logins").filter(SUCCESSFUL_LOGIN_FILTER)
    login_events = login_events.selectExpr("user_id", "login_at AS at", "device")
    deduplicated_logins = login_events.groupBy("user_id", "at").agg(
        F.min("device").alias("device")
    )
    timeline = add_previous_non_null(
        deduplicated_logins.unionByName(payment_events, allowMissingColumns=True),
        keys=["user_id"],
        # On timestamp ties, sort the login first so that the payment is attributed to it.
        order_by=["at", col("txn_id").isNotNull(), "txn_id"],
        value=expr("if(txn_id IS NULL, struct(at, device), NULL)"),
        name="login",
        like=login_events.unionByName(payment_events, allowMissingColumns=True),
    )
    return (
        timeline.filter("txn_id IS NOT NULL")
        .withColumn(
            "login", expr(f"if(at - login.at <= INTERVAL {hours:d} HOURS, login, NULL)")
        )
        .selectExpr("txn_id", "login.at AS login_at", "login.device")
    )


def referral_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's root referrer, depth in the referral tree, and the size of that tree.

    A chain that reaches a cycle has no root and is flagged as ``looped``.
    """
    user_roots = find_roots(
        read_table(spark, data_dir, "app_users"), "user_id", "referrer_id"
    )
    tree_sizes = user_roots.groupBy("root_id").agg(count("*").alias("tree_size"))
    return join_group_summary(user_roots, tree_sizes, ["root_id"], "left").selectExpr(
        "user_id", "root_id", "depth", "tree_size", "root_id IS NULL AS looped"
    )


def approx_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate weekly, rolling four-week and cumulative distinct active users.

    Logins are scanned once into one HyperLogLog sketch per week, and longer periods merge sketches.
    The unpartitioned window processes only one row per week, regardless of the number of logins.
    """
    date_window = Window.orderBy(unix_date("run_date"))

    def estimate_users_since(start_offset_days: int) -> Column:
        return hll_sketch_estimate(
            hll_union_agg("users").over(date_window.rangeBetween(start_offset_days, 0))
        )

    return (
        read_table(spark, data_dir, "logins")
        .filter(SUCCESSFUL_LOGIN_FILTER)
        .groupBy(next_run_date("login_at").alias("run_date"))
        .agg(
            count("*").alias("login_count"),
            hll_sketch_agg("user_id", _HLL_LG_CONFIG_K).alias("users"),
        )
        .select(
            "run_date",
            "login_count",
            hll_sketch_estimate("users").alias("week_users"),
            estimate_users_since(-21).alias("four_week_users"),
            estimate_users_since(Window.unboundedPreceding).alias("total_users"),
        )
    )
