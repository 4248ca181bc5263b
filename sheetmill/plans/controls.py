"""Data quality checks that run before the weekly reports are published."""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    col,
    count,
    expr,
    inline,
    lit,
    struct,
    when,
)

from sheetmill import storage
from sheetmill.functions.measures import sum_money
from sheetmill.operators.ordered import add_previous_non_null
from sheetmill.plans.desk import SETTLED_FILTER, SETTLED_PAYMENT_FILTER
from sheetmill.session import run_concurrently
from sheetmill.sinks.stored_table import StoredTable
from sheetmill.sources.tables import check_schema, read_table

# Maps each rule name to the SQL predicate that identifies a violation.
QUALITY_RULES = {
    "no_time": "txn_time IS NULL",
    "no_amount": "amount IS NULL",
    "posted_early": "posted_at < txn_time",
    "bad_merchant": "merchant_id IS NULL OR not_in_merchants",
    "bad_branch": "branch_id IS NULL OR not_in_branches",
    "bad_user": "not_in_app_users",
}
_LOOKUP_JOIN_KEYS = {
    "branches": "branch_id",
    "merchants": "merchant_id",
    "app_users": "user_id",
}


def source_quality_checks(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return the violation count and lowest violating transaction ID for each quality rule.

    Table schemas are validated first. Each invalid row is written once, with its
    ``broken_rules``, to the ``quarantine`` table in ``output_dir``.

    Orphan foreign keys are found by anti-joining only the distinct keys. The result is usually
    small enough for Spark to broadcast, which avoids shuffling the full rows.
    """
    run_concurrently(
        spark,
        [
            partial(check_schema, spark, data_dir, n)
            for n in ("txns", *_LOOKUP_JOIN_KEYS)
        ],
    )
    txns = flagged_df = read_table(spark, data_dir, "txns")

    def find_orphan_keys(table_name: str, key: str) -> DataFrame:
        distinct_keys = txns.select(key).dropna().distinct()
        orphan_keys = distinct_keys.join(
            read_table(spark, data_dir, table_name), key, "left_anti"
        )
        return storage.materialize(
            orphan_keys.selectExpr(key, f"true AS not_in_{table_name}")
        )

    for orphan_keys in run_concurrently(
        spark, [partial(find_orphan_keys, *pair) for pair in _LOOKUP_JOIN_KEYS.items()]
    ):
        flagged_df = flagged_df.join(orphan_keys, orphan_keys.columns[0], "left")
    violations_sql = ", ".join(
        f"if({predicate}, '{rule}', NULL)" for rule, predicate in QUALITY_RULES.items()
    )
    invalid_df = flagged_df.filter(
        " OR ".join(f"({predicate})" for predicate in QUALITY_RULES.values())
    )

    base_dir = output_dir or storage.new_scratch_path(spark, "quality")
    quarantine = StoredTable(spark, storage.join(base_dir, "quarantine"))
    quarantine.overwrite(
        invalid_df.selectExpr(
            *txns.columns, f"array_compact(array({violations_sql})) AS broken_rules"
        )
    )
    return _count_violations(quarantine.read(), txns.count())


def _count_violations(invalid_df: DataFrame, checked_rows: int) -> DataFrame:
    """Return one summary row per rule, including rules with no violations."""

    def summarize_rule(rule: str) -> Column:
        violating_txn_id = when(array_contains("broken_rules", rule), col("txn_id"))
        return struct(
            lit(rule).alias("rule"),
            lit(checked_rows).cast("bigint").alias("checked_rows"),
            count(violating_txn_id).alias("bad_rows"),
            F.min(violating_txn_id).alias("first_txn_id"),
        )

    summaries = array(*map(summarize_rule, QUALITY_RULES))
    return invalid_df.agg(summaries.alias("entries")).select(inline("entries"))


def refund_matching(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match settled refunds to their payments to find over-refunds and unmatched refunds.

    Refunds are aggregated per payment first, so the join is one-to-one.
    """
    txns = read_table(spark, data_dir, "txns")
    refunds = (
        txns.filter(f"{SETTLED_FILTER} AND txn_type = 'refund'")
        .groupBy("orig_txn_id")
        .agg(
            count("*").alias("refund_count"),
            (-sum_money("amount")).alias("refunded"),
            F.min("txn_time").alias("refunded_at"),
        )
    )
    payments = txns.filter("txn_type = 'pay'").selectExpr(
        "txn_id AS orig_txn_id",
        "amount AS paid",
        "txn_time AS paid_at",
        "true AS found",
    )
    return refunds.join(payments, "orig_txn_id", "left").selectExpr(
        "orig_txn_id",
        "refund_count",
        "refunded",
        "paid",
        "datediff(refunded_at, paid_at) AS days_to_refund",
        """CASE WHEN found IS NULL THEN 'no_payment'
                WHEN paid IS NULL THEN 'unknown'
                WHEN refunded > paid THEN 'over'
                WHEN refunded = paid THEN 'full'
                ELSE 'partial' END AS outcome""",
    )


def double_charge_report(
    spark: SparkSession, data_dir: str, seconds: int = 60
) -> DataFrame:
    """Find payments that duplicate the previous one within ``seconds``, inflating the totals.

    Each payment is compared only with the previous one for the same user, merchant and amount, so
    the output grows linearly rather than quadratically when a terminal keeps resubmitting.
    """
    duplicate_keys = ["user_id", "merchant_id", "amount"]
    payments = (
        read_table(spark, data_dir, "txns")
        .filter(SETTLED_PAYMENT_FILTER)
        .select("txn_id", "txn_time", *duplicate_keys)
        .dropna()
    )
    sort_keys = ["txn_time", "txn_id"]
    return (
        add_previous_non_null(
            payments, duplicate_keys, sort_keys, struct(*sort_keys), "previous"
        )
        .withColumn("gap", expr("txn_time - previous.txn_time"))
        .filter(f"gap <= INTERVAL {seconds:d} SECONDS")
        .selectExpr(
            "txn_id",
            "previous.txn_id AS prev_txn_id",
            *duplicate_keys,
            "int(gap) AS gap_seconds",
        )
    )
