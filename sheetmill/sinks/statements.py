"""Execute INSERT, UPDATE and DELETE statements against stored tables.

Spark does not support UPDATE or DELETE on Parquet and reports no row count for INSERT. Statements
are therefore split into clauses, and Spark evaluates the queries and expressions in those clauses.
"""

from __future__ import annotations

import re
from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql.functions import expr, lit

from sheetmill.functions.sql_text import outline, split_outside, statement_of
from sheetmill.sinks import row_changes
from sheetmill.sinks.stored_table import BatchId, StoredTable

_STATEMENT_HEAD_PATTERN = (
    r"(?P<preamble>WITH\b.+?)?\b(?P<verb>INSERT|UPDATE|DELETE|MERGE|REPLACE|TRUNCATE)\s+"
    r"(?P<link>(?:(?:INTO|OVERWRITE|FROM|TABLE)\s+)*)(?P<table>\w+)(?![\w.])"
)
_ALIAS_PATTERN = r"(?:\s+(?:AS\s+)?(?!WHERE\b|SET\b)(?P<alias>\w+))?"
_WHERE_PATTERN = r"(?:\s+WHERE\b(?P<condition>.+))?"

# Patterns for the clauses after the table name, keyed by supported statement type.
_TAIL_PATTERNS = {
    "INSERT": r"\s*(?:\((?P<columns>_+)\)\s*(?=\(|SELECT\b|VALUES\b|WITH\b))?(?P<query>.+)",
    "UPDATE": rf"{_ALIAS_PATTERN}\s+SET\b(?P<assignments>.+?){_WHERE_PATTERN}",
    "DELETE": _ALIAS_PATTERN + _WHERE_PATTERN,
}

Clauses = Mapping[str, str]


def run_statement(
    sql: str, tables: Mapping[str, StoredTable], batch: BatchId | None = None
) -> int | None:
    """Execute and commit one DML statement and return the number of affected rows.

    Returns None if the statement does not write to any of ``tables``. The statement can read any
    view in the session. If it fails, the table is left unchanged.
    """
    sql = statement_of(sql)
    head = _parse_clauses(_STATEMENT_HEAD_PATTERN + ".*", sql)
    table = head and {n.lower(): t for n, t in tables.items()}.get(
        _unquote_identifier(head["table"]).lower()
    )
    if not table:
        return None
    operation = head["verb"].upper()
    clauses = operation in _TAIL_PATTERNS and _parse_clauses(
        _STATEMENT_HEAD_PATTERN + _TAIL_PATTERNS[operation], sql
    )
    if not clauses or "OVERWRITE" in head["link"].upper():
        raise ValueError(
            "a stored table takes INSERT INTO t [(columns)] query,"
            " UPDATE t SET ... [WHERE ...] and DELETE FROM t [WHERE ...]"
        )
    return {"INSERT": _insert, "UPDATE": _update, "DELETE": _delete}[operation](
        table, clauses, batch
    )


def _parse_clauses(pattern: str, sql: str) -> Clauses | None:
    match = re.fullmatch(pattern, outline(sql), re.I | re.S)
    return match and {name: sql[slice(*match.span(name))] for name in match.groupdict()}


def _insert(table: StoredTable, clauses: Clauses, batch: BatchId | None) -> int:
    all_columns = table.read().columns
    insert_columns = [
        _resolve_column(table, name)
        for name in split_outside(clauses["columns"], ",")
        if name
    ]
    source_df = table.spark.sql(f"{clauses['preamble']} {clauses['query']}")
    null_columns = {
        name: lit(None)
        for name in all_columns
        if insert_columns and name not in insert_columns
    }
    return table.append(
        source_df.toDF(*insert_columns or all_columns).withColumns(null_columns), batch
    )


def _update(table: StoredTable, clauses: Clauses, batch: BatchId | None) -> int:
    updates = {}
    for assignment in split_outside(clauses["assignments"], ","):
        name, *expr_parts = split_outside(assignment, "=")
        updates[_resolve_column(table, name)] = expr("=".join(expr_parts))
    return row_changes.update(
        table, _parse_condition(clauses), updates, _get_alias(clauses), batch
    )


def _delete(table: StoredTable, clauses: Clauses, batch: BatchId | None) -> int:
    return row_changes.delete(
        table, _parse_condition(clauses), _get_alias(clauses), batch
    )


def _parse_condition(clauses: Clauses) -> Column | None:
    return expr(f"({clauses['condition']})") if clauses["condition"] else None


def _get_alias(clauses: Clauses) -> str:
    return _unquote_identifier(clauses["alias"] or clauses["table"])


def _unquote_identifier(name: str) -> str:
    return statement_of(name).strip("`")


def _resolve_column(table: StoredTable, name: str) -> str:
    """Resolve ``column`` or ``alias.column`` to its name in the table schema, ignoring case."""
    column_name = _unquote_identifier(split_outside(name, ".")[-1])
    for field_name in table.current().struct.names:
        if field_name.lower() == column_name.lower():
            return field_name
    raise ValueError(f"{table.path} has no column {column_name!r}")
