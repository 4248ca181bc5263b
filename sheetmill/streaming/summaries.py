"""Incrementally updated weekly aggregates.

No watermark is set, so late rows update the week they belong to instead of being dropped.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr

from sheetmill import storage
from sheetmill.functions.weeks import next_run_date
from sheetmill.operators.aggregate import AggregationSpec, aggregate, parse_measures
from sheetmill.operators.reducers import Reducer
from sheetmill.plans.desk import SUCCESSFUL_LOGIN_FILTER
from sheetmill.sinks.row_changes import build_additive_updates, merge
from sheetmill.sinks.stored_table import BatchId, StoredTable
from sheetmill.sources.tables import SCHEMAS
from sheetmill.streaming.feeds import Feed
from sheetmill.streaming.repeats import deduplicate_stream

AMOUNT_SUMMARY_AGGS = {"amount": ["size", "sum", "mean"]}

_ACTIVITY_SCHEMA = "run_date date, tier string, login_count bigint, active_users bigint"


def refresh_weekly_summary(
    spark: SparkSession,
    feed: Feed,
    output_dir: str,
    keys: Sequence[str] = ("channel",),
    spec: AggregationSpec = AMOUNT_SUMMARY_AGGS,
    weekday: str = "mon",
) -> DataFrame:
    """Aggregate incoming transactions into the ``weekly_summary`` table and return its contents.

    The state holds one row per week and key. Each micro-batch upserts only the groups it changed.
    """
    for measure in parse_measures(spec):
        if (
            not isinstance(measure.reducer, Reducer)
            or measure.reducer.name == "nunique"
        ):
            raise ValueError(
                f"{measure.name} needs all of a group's values and cannot be streamed"
            )
    run_date = next_run_date("txn_time", weekday)
    txns_df = feed.read(spark, SCHEMAS["txns"]).withColumn("run_date", run_date)
    group_keys = ["run_date", *keys]
    summary_df = aggregate(txns_df, group_keys, spec, order_by="txn_id")
    table = StoredTable(spark, storage.join(output_dir, "weekly_summary"))
    feed.run_stateful(
        summary_df, output_dir, lambda df, _: merge(table, df, group_keys), "update"
    )
    return table.read_or_empty(summary_df.schema.toDDL())


def track_user_activity(
    spark: SparkSession, feed: Feed, users: DataFrame, output_dir: str
) -> DataFrame:
    """Update and return ``user_activity``: exact weekly login and active user counts per tier.

    Each login expands to two events, one for the login and one marking the user as active that
    week. The events are deduplicated, which makes both counts additive across micro-batches.
    """
    events_df = (
        feed.read(spark, SCHEMAS["logins"])
        .filter(SUCCESSFUL_LOGIN_FILTER)
        .select(
            next_run_date("login_at").alias("run_date"),
            "user_id",
            expr("stack(2, login_at, device, NULL, NULL) AS (login_at, device)"),
        )
    )
    table = StoredTable(spark, storage.join(output_dir, "user_activity"))

    def upsert_counts(batch_df: DataFrame, batch_id: BatchId) -> None:
        counts_df = (
            batch_df.groupBy("run_date", "user_id")
            .agg(
                count("login_at").alias("logins"),
                expr("count_if(login_at IS NULL) AS users"),
            )
            .join(users.select("user_id", "tier"), "user_id", "left")
            .groupBy("run_date", "tier")
            .agg(
                F.sum("logins").alias("login_count"),
                F.sum("users").alias("active_users"),
            )
        )
        on_match = build_additive_updates("login_count", "active_users")
        merge(table, counts_df, ["run_date", "tier"], on_match, batch=batch_id)

    feed.run_stateful(
        deduplicate_stream(events_df, events_df.columns), output_dir, upsert_counts
    )
    return table.read_or_empty(_ACTIVITY_SCHEMA)
