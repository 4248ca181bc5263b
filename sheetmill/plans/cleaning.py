"""Convert fetched records and manually entered branch ledgers to typed tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, when

from sheetmill import storage
from sheetmill.functions.conversions import to_float
from sheetmill.functions.dates import DATE_FORMS, date_outcome, strict_date, try_date
from sheetmill.functions.measures import MONEY_TYPE, coalesce_zero
from sheetmill.operators.date_inference import (
    infer_date_formats,
    parse_date_column,
    parse_dates_by_source_convention,
)
from sheetmill.operators.records import spread_entries
from sheetmill.operators.rules import (
    Rules,
    apply_rules,
    audit_rules,
    split_valid_invalid,
)
from sheetmill.sinks.stored_table import StoredTable
from sheetmill.sources.tables import read_table

TILL_COLUMNS = ("sold_on", "city", "category", "units", "amount", "cashier")
TILL_RULES = {
    "sold_on": "date",
    "city": "upper",
    "category": "lower",
    "units": "int",
    "amount": "float",
}

# Shared rule set. The ledger ignores 'title' (unknown rule type) and 'city' (no such column).
LEDGER_RULES = {
    "booked_on": "date",
    "payer": "upper",
    "account_code": "lower",
    "units": "int",
    "amount": "float",
    "note": "title",
    "city": "upper",
}

# Amounts of this magnitude or greater are treated as data entry errors.
_MAX_PLAUSIBLE_AMOUNT = 1e13


def records_to_table(
    spark: SparkSession, data_dir: str, columns: Sequence[str] = TILL_COLUMNS
) -> DataFrame:
    """Pivot point-of-sale key-value records into the string ``columns``, in order."""
    records = read_table(spark, data_dir, "fetched_records")
    return spread_entries(records, columns, keep=["record_id"])


def rule_date(
    spark: SparkSession,
    data_dir: str,
    forms: Sequence[str] = DATE_FORMS,
    strict: bool = False,
) -> DataFrame:
    """Normalize ledger booking dates to ``yyyy-MM-dd`` and label each as ok, missing or bad.

    With ``strict``, an invalid date fails the job instead.
    """
    booked_on = col("booked_on")
    return (
        read_table(spark, data_dir, "ledger_lines")
        .withColumn("day", (strict_date if strict else try_date)(booked_on, forms))
        .select(
            "line_id",
            col("day").cast("string").alias("booked_date"),
            date_outcome(booked_on, col("day")).alias("outcome"),
        )
    )


def rule_date_inferred(spark: SparkSession, data_dir: str) -> DataFrame:
    """Like :func:`rule_date`, but infer the date formats and report the one used for each line."""
    ledger_df = read_table(spark, data_dir, "ledger_lines")
    return parse_date_column(
        ledger_df, "booked_on", infer_date_formats(ledger_df, "booked_on")
    ).select(
        "line_id",
        col("day").cast("string").alias("booked_date"),
        "date_form",
        date_outcome(col("booked_on"), col("day")).alias("outcome"),
    )


def deposit_slip_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each slip's date using its deposit book's convention, falling back to its branch's."""
    slips = read_table(spark, data_dir, "deposit_slips")
    parsed_df = parse_dates_by_source_convention(
        slips, "paid_on", ["book_id", "branch_id"]
    )
    return parsed_df.select("slip_id", col("day").alias("paid_date"), "decided_by")


def _apply_conversion_rule(
    df: DataFrame, key: str, kind: str, *columns: str
) -> DataFrame:
    return apply_rules(df.select(key, *columns), dict.fromkeys(columns, kind))


def rule_upper(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert ledger payers, account codes and branch IDs to uppercase strings for matching."""
    ledger_df = read_table(spark, data_dir, "ledger_lines")
    return _apply_conversion_rule(
        ledger_df, "line_id", "upper", "payer", "account_code", "branch_id"
    )


def rule_lower(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert user names, emails, tiers and verification flags to lowercase strings."""
    users = read_table(spark, data_dir, "app_users")
    return _apply_conversion_rule(
        users, "user_id", "lower", "user_name", "email", "tier", "verified"
    )


def rule_int(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert ledger units to integers, using 0 for missing or unparseable values."""
    return _apply_conversion_rule(
        read_table(spark, data_dir, "ledger_lines"), "line_id", "int", "units"
    )


def rule_float(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert ledger amounts to numbers with two decimal places, or null if unparseable."""
    return _apply_conversion_rule(
        read_table(spark, data_dir, "ledger_lines"), "line_id", "float", "amount"
    )


def transform_rules(
    spark: SparkSession,
    data_dir: str,
    rules: Rules = LEDGER_RULES,
    strict: bool = False,
    output_dir: str | None = None,
) -> DataFrame:
    """Apply ``rules`` to the full ledger and return the cleaned rows.

    Invalid dates are never coerced to null. Their rows are written unchanged to the ``quarantine``
    table in ``output_dir`` or, with ``strict``, fail the job.
    """
    ledger_df = read_table(spark, data_dir, "ledger_lines")
    if strict:
        return apply_rules(ledger_df, rules)
    valid_df, invalid_df = split_valid_invalid(ledger_df, rules)
    base_dir = output_dir or storage.new_scratch_path(spark, "clean-ledger")
    StoredTable(spark, storage.join(base_dir, "quarantine")).overwrite(invalid_df)
    return valid_df


def conversion_loss_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, per branch, dates, units and amounts that conversion would zero, null or reject."""
    lossy_rules = {
        name: LEDGER_RULES[name] for name in ("booked_on", "units", "amount")
    }
    return audit_rules(
        read_table(spark, data_dir, "ledger_lines"), lossy_rules, ["branch_id"]
    )


def ledger_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile transaction amounts with the ledger, including unmatched rows from either side.

    The ledger is aggregated per transaction first, so the join is one-to-one.
    """
    valid_amount = when(F.abs("amount") < _MAX_PLAUSIBLE_AMOUNT, col("amount")).cast(
        "decimal(18,2)"
    )
    ledger_totals = (
        read_table(spark, data_dir, "ledger_lines")
        .filter("txn_id IS NOT NULL")
        .withColumn("amount", to_float(col("amount")))
        .groupBy("txn_id")
        .agg(
            count("*").alias("lines"),
            F.sum(valid_amount).cast(MONEY_TYPE).alias("ledger_amount"),
        )
    )
    txns = read_table(spark, data_dir, "txns")
    outcome = expr(
        "CASE WHEN lines IS NULL THEN 'txn_only' WHEN in_txns IS NULL THEN 'ledger_only'"
        " WHEN ledger_amount = txn_amount THEN 'equal' ELSE 'differs' END"
    )
    return (
        txns.selectExpr("txn_id", "amount AS txn_amount", "true AS in_txns")
        .join(ledger_totals, "txn_id", "full")
        .withColumns({"line_count": coalesce_zero("lines"), "outcome": outcome})
        .select("txn_id", "line_count", "ledger_amount", "txn_amount", "outcome")
    )
