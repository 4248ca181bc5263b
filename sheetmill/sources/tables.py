"""Schemas and readers for the payment service and reporting Parquet tables."""

from __future__ import annotations

from collections.abc import Iterable
from functools import cache

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from sheetmill import storage

SCHEMAS = {
    "txns": (
        "txn_id bigint, merchant_id bigint, user_id bigint, branch_id bigint,"
        " txn_time timestamp_ntz, posted_at timestamp_ntz, txn_type string, status string,"
        " channel string, amount decimal(18,2), units int, price_factor double, is_promo boolean,"
        " orig_txn_id bigint, extra string, remark string"
    ),
    "txn_changes": (
        "change_id bigint, txn_id bigint, op string, changed_at timestamp_ntz, merchant_id bigint,"
        " txn_time timestamp_ntz, status string, amount decimal(18,2)"
    ),
    "merchants": (
        "merchant_id bigint, merchant_name string, category string, branch_id bigint,"
        " opened_on date, report_name string"
    ),
    "branches": "branch_id bigint, parent_id bigint, branch_name string, region string",
    "app_users": (
        "user_id bigint, user_name string, email string, branch_id bigint,"
        " registered_at timestamp_ntz, referrer_id bigint, tier string, score double,"
        " verified boolean"
    ),
    "logins": "user_id bigint, login_at timestamp_ntz, device string, succeeded boolean",
    "ledger_lines": (
        "line_id bigint, txn_id bigint, branch_id bigint, booked_on string, payer string,"
        " account_code string, units string, amount string, note string"
    ),
    "fetched_records": (
        "record_id bigint, fetched_at timestamp_ntz,"
        " entries array<struct<name: string, value: string>>"
    ),
    "report_scripts": "file_name string, sql_text string",
    "upkeep_scripts": "file_name string, sql_text string",
    "report_templates": "file_name string, content binary",
    "archived_workbooks": "file_name string, modified_at timestamp_ntz, content binary",
    "designed_workbooks": "file_name string, merchant_id bigint, content binary",
    "deposit_slips": "slip_id bigint, book_id bigint, branch_id bigint, paid_on string",
    "form_cells": (
        "merchant_id bigint, sheet string, row_no int, col_no int, kind string, cell_value string,"
        " number_format string, style_no int"
    ),
}

# Tables queried by report scripts.
BUSINESS_TABLES = ("txns", "merchants", "branches", "app_users", "logins")


@cache
def schema_of(name: str) -> StructType:
    """Return the declared schema of a table."""
    return StructType.fromDDL(SCHEMAS[name])


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the file or folder ``<data_dir>/<name>.parquet``, using its declared schema if any."""
    reader = spark.read.schema(SCHEMAS[name]) if name in SCHEMAS else spark.read
    return reader.parquet(_table_path(data_dir, name))


def read_tables(
    spark: SparkSession, data_dir: str, names: Iterable[str] = BUSINESS_TABLES
) -> dict[str, DataFrame]:
    """Read multiple tables into a dict keyed by table name."""
    return {name: read_table(spark, data_dir, name) for name in names}


def list_tables(spark: SparkSession, data_dir: str) -> list[str]:
    """List the names of the Parquet tables in ``data_dir``."""
    entries = storage.list_names(storage.qualify_path(spark, data_dir))
    return [
        entry.removesuffix(".parquet")
        for entry in entries
        if entry.endswith(".parquet")
    ]


def check_schema(spark: SparkSession, data_dir: str, name: str) -> None:
    """Raise ``ValueError`` if a declared column is missing from the table or has the wrong type."""
    actual_types = dict(spark.read.parquet(_table_path(data_dir, name)).dtypes)
    mismatches = [
        f"{field.name} is {actual_types.get(field.name, 'absent')}, not {field.dataType.simpleString()}"
        for field in schema_of(name)
        if actual_types.get(field.name) != field.dataType.simpleString()
    ]
    if mismatches:
        raise ValueError(f"table {name}: {'; '.join(mismatches)}")


def _table_path(data_dir: str, name: str) -> str:
    return storage.join(data_dir, f"{name}.parquet")
