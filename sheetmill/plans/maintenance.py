"""Jobs that modify stored tables.

On its first run, each job initializes its target table in ``output_dir`` from the source. It then
commits its changes and returns the resulting table. Source tables are never modified.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, struct, trunc

from sheetmill import storage
from sheetmill.functions.measures import sum_money
from sheetmill.functions.sql_text import bind_run_date
from sheetmill.functions.weeks import timestamp_ntz_literal, parse_day
from sheetmill.plans.desk import DEFAULT_RUN_DATE
from sheetmill.plans.engines import SparkEngine
from sheetmill.plans.scripts import describe_error
from sheetmill.session import run_concurrently, create_local_df
from sheetmill.sinks.row_changes import MergeCounts, build_additive_updates, merge
from sheetmill.sinks.stored_table import BatchId, StoredTable
from sheetmill.sources.tables import read_table

TXN_VALUE_COLUMNS = ("merchant_id", "txn_time", "status", "amount")
CHANGE_ORDER_COLUMNS = ("changed_at", "change_id")
VALID_CHANGE_FILTER = (
    "txn_id IS NOT NULL AND nvl(op IN ('insert', 'update', 'delete'), false)"
)

INSERT_NEW_TRANSACTIONS_SQL = """
INSERT INTO txn_book
SELECT txn_id, earliest.*
FROM (SELECT txn_id, min_by(struct(merchant_id, txn_time, status, amount), change_id) AS earliest
      FROM txn_changes
      WHERE op = 'insert' AND txn_id IS NOT NULL
      GROUP BY txn_id)
LEFT ANTI JOIN txn_book USING (txn_id)
"""

EXPIRE_PENDING_SQL = """
UPDATE txn_book SET status = 'expired' WHERE status = 'pending' AND txn_time < :run_date
"""

DELETE_OLD_LOGINS_SQL = """
DELETE FROM login_log WHERE login_at < date_sub(:run_date, 365)
"""

REBUILD_AMOUNTS_STATEMENTS = (
    "INSERT INTO amounts SELECT txn_id, amount FROM txns"
    " WHERE status = 'success' AND amount IS NOT NULL",
    "INSERT INTO amounts SELECT txn_id, amount FROM txns"
    " WHERE status IS DISTINCT FROM 'success' OR amount IS NULL",
    "DELETE FROM amounts WHERE amount < 0",
)


def _open_table(spark: SparkSession, output_dir: str | None, name: str) -> StoredTable:
    return StoredTable(
        spark, storage.join(output_dir or storage.new_scratch_path(spark, name), name)
    )


def _run_dml_script(
    sql: str,
    name: str,
    initial: DataFrame,
    output_dir: str | None,
    **sources: DataFrame,
) -> DataFrame:
    """Run a DML script on table ``name`` and return the table with an ``affected_rows`` column."""
    spark = initial.sparkSession
    table = _open_table(spark, output_dir, name)
    table.append(initial, BatchId("first load"))
    affected_rows = SparkEngine(spark, {name: table, **sources}).execute(sql)
    return table.read().withColumn("affected_rows", lit(affected_rows).cast("bigint"))


def insert_statement(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Insert the change feed's new transactions into ``txn_book``, keeping the earliest per id."""
    initial_df = read_table(spark, data_dir, "txns").select(
        "txn_id", *TXN_VALUE_COLUMNS
    )
    changes = read_table(spark, data_dir, "txn_changes")
    return _run_dml_script(
        INSERT_NEW_TRANSACTIONS_SQL,
        "txn_book",
        initial_df,
        output_dir,
        txn_changes=changes,
    )


def update_statement(
    spark: SparkSession,
    data_dir: str,
    run_date: date | str = DEFAULT_RUN_DATE,
    output_dir: str | None = None,
) -> DataFrame:
    """Mark pending transactions in ``txn_book`` that predate the run date as expired."""
    initial_df = read_table(spark, data_dir, "txns").select(
        "txn_id", *TXN_VALUE_COLUMNS
    )
    return _run_dml_script(
        bind_run_date(EXPIRE_PENDING_SQL, run_date), "txn_book", initial_df, output_dir
    )


def delete_statement(
    spark: SparkSession,
    data_dir: str,
    run_date: date | str = DEFAULT_RUN_DATE,
    output_dir: str | None = None,
) -> DataFrame:
    """Delete logins that are more than a year old as of the run date from ``login_log``."""
    logins = read_table(spark, data_dir, "logins")
    sql = bind_run_date(DELETE_OLD_LOGINS_SQL, run_date)
    return _run_dml_script(sql, "login_log", logins, output_dir)


def failed_write_rollback(
    spark: SparkSession,
    data_dir: str,
    statements: Sequence[str] = REBUILD_AMOUNTS_STATEMENTS,
    output_dir: str | None = None,
) -> DataFrame:
    """Rebuild ``amounts``, where ``amount`` is NOT NULL, by running ``statements`` in order.

    A failed statement is rolled back completely and the remaining statements still run. Returns
    each statement's outcome with the table's row count and total amount afterwards. The
    ``statement_log`` table also records the error messages.
    """
    base_dir = output_dir or storage.new_scratch_path(spark, "amounts")
    txns = read_table(spark, data_dir, "txns")
    table = _open_table(spark, base_dir, "amounts")
    table.overwrite(
        txns.select("txn_id", "amount").filter("false"), required=["amount"]
    )
    engine = SparkEngine(spark, {"txns": txns, "amounts": table})
    outcomes = []
    for statement_no, sql in enumerate(statements, 1):
        try:
            outcome, affected_rows, error = "committed", engine.execute(sql), None
        except Exception as exc:
            outcome, affected_rows, error = "rolled_back", 0, describe_error(exc)
        table_stats = table.read().agg(count("*"), sum_money("amount")).first()
        outcomes.append((statement_no, outcome, affected_rows, *table_stats, error))
    log_df = create_local_df(
        spark,
        outcomes,
        "statement_no int, outcome string, affected_rows bigint, rows_after bigint,"
        " amount_after decimal(28,2), error string",
    )
    _open_table(spark, base_dir, "statement_log").overwrite(log_df)
    return log_df.drop("error")


def get_or_create_corrected_txns(txns: DataFrame, output_dir: str) -> StoredTable:
    """Return the merge target ``corrected_txns``, initializing it from ``txns`` if it is new."""
    table = _open_table(txns.sparkSession, output_dir, "corrected_txns")
    initial_df = txns.selectExpr(
        "txn_id", *TXN_VALUE_COLUMNS, "bigint(NULL) AS change_id"
    )
    table.append(initial_df, BatchId("first load"))
    return table


def merge_changes(target: StoredTable, latest_changes: DataFrame) -> MergeCounts:
    """Merge one change per transaction: deletes remove the row and other operations upsert it."""
    source = latest_changes.selectExpr(
        "txn_id", *TXN_VALUE_COLUMNS, "change_id", "op = 'delete' AS removed"
    )
    return merge(target, source, ["txn_id"], delete_flag="removed")


def change_feed_merge(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Merge the latest change for each transaction from the change feed into ``corrected_txns``.

    Changes with a null id or an unknown operation are quarantined in ``invalid_changes``. The
    inserted, updated and deleted row counts are appended to ``merge_log``.
    """
    base_dir = output_dir or storage.new_scratch_path(spark, "corrections")
    changes = read_table(spark, data_dir, "txn_changes")
    invalid_changes = changes.filter(f"NOT ({VALID_CHANGE_FILTER})").distinct()
    target, _ = run_concurrently(
        spark,
        [
            lambda: get_or_create_corrected_txns(
                read_table(spark, data_dir, "txns"), base_dir
            ),
            lambda: _open_table(spark, base_dir, "invalid_changes").overwrite(
                invalid_changes
            ),
        ],
    )
    latest = F.max(struct(*CHANGE_ORDER_COLUMNS, "op", *TXN_VALUE_COLUMNS)).alias(
        "last"
    )
    latest_changes = (
        changes.filter(VALID_CHANGE_FILTER)
        .groupBy("txn_id")
        .agg(latest)
        .select("txn_id", "last.*")
    )
    _log_merge_counts(spark, base_dir, merge_changes(target, latest_changes))
    return target.read()


def upsert_monthly_totals(
    table: StoredTable, txns: DataFrame, batch: BatchId
) -> MergeCounts:
    """Add newly posted transactions to the totals per merchant and month, idempotently per batch.

    ``action`` is 'kept' for rows unchanged since the initial load, else 'inserted' or 'updated'.
    """
    totals = (
        txns.filter("merchant_id IS NOT NULL AND txn_time IS NOT NULL")
        .groupBy("merchant_id", trunc("txn_time", "month").alias("month"))
        .agg(count("*").alias("txn_count"), sum_money("amount").alias("amount"))
        .withColumn("action", lit("inserted" if table.current() else "kept"))
    )
    on_match = build_additive_updates("txn_count", "amount") | {"action": "'updated'"}
    return merge(table, totals, ["merchant_id", "month"], on_match, batch=batch)


def summary_upsert(
    spark: SparkSession,
    data_dir: str,
    loaded_until: date | str = date(2026, 1, 19),
    output_dir: str | None = None,
) -> DataFrame:
    """Load ``monthly_summary`` as of ``loaded_until``, then apply later postings in one upsert.

    Late-arriving rows update the month of their event time. The affected row counts are appended
    to ``merge_log``.
    """
    base_dir = output_dir or storage.new_scratch_path(spark, "summary")
    table = _open_table(spark, base_dir, "monthly_summary")
    txns = read_table(spark, data_dir, "txns")
    before_cutoff = col("posted_at") < timestamp_ntz_literal(parse_day(loaded_until))
    upsert_monthly_totals(table, txns.filter(before_cutoff), BatchId("postings", 0))
    counts = upsert_monthly_totals(
        table, txns.filter(~before_cutoff), BatchId("postings", 1)
    )
    _log_merge_counts(spark, base_dir, counts)
    return table.read()


def _log_merge_counts(spark: SparkSession, folder: str, counts: MergeCounts) -> None:
    counts_df = create_local_df(
        spark, [counts], "inserted bigint, updated bigint, deleted bigint"
    )
    _open_table(spark, folder, "merge_log").append(counts_df)
