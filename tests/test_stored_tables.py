"""Tests for stored table commits, DML statements, merges and snapshot isolation."""

from datetime import date
from pathlib import Path

import pytest
from pyspark.sql.functions import col, lit

from sheetmill import storage
from sheetmill.plans import maintenance
from sheetmill.sinks import row_changes
from sheetmill.sinks.row_changes import build_additive_updates, merge
from sheetmill.sinks.stored_table import (
    BatchId,
    ConcurrentWriteError,
    ConstraintViolationError,
    StoredTable,
)
from sheetmill.sources.tables import read_table
from tests.support.compare import assert_rows_equal, executed_plans, collect_rows

ROWS = [(1, "a", 10), (2, "b", None), (3, None, 30), (None, "d", 40)]


def create_df(spark, rows):
    return spark.createDataFrame(rows, "id int, name string, n bigint").coalesce(1)


@pytest.fixture
def table(spark, tmp_path):
    stored_table = StoredTable(spark, tmp_path / "a table [表] 100%")
    stored_table.append(create_df(spark, ROWS[:2]))
    stored_table.append(create_df(spark, ROWS[2:]))
    return stored_table


def test_merge_inserts_updates_and_deletes_in_one_commit(spark, table):
    source_df = spark.createDataFrame(
        [(1, None, 5, False), (None, "x", 1, None), (9, "i", 9, False)]
        + [(2, "", 0, True), (8, "", 0, True)],
        "id int, name string, n bigint, gone boolean",
    )
    for expected_counts in [(1, 2, 1), (0, 0, 0)]:
        assert (
            merge(
                table,
                source_df,
                ["id"],
                build_additive_updates("n"),
                "gone",
                BatchId("feed", 4),
            )
            == expected_counts
        )
        assert_rows_equal(
            table.read(), [(1, None, 15), ROWS[2], (None, "x", 41), (9, "i", 9)]
        )
    assert table.current().number == 3


def test_merge_pushes_down_key_range_filter(spark, table):
    with executed_plans(spark) as plans:
        merge(table, create_df(spark, [(2, "b", 2), (3, "c", 3)]), ["id"])
    assert "GreaterThanOrEqual(id,2), LessThanOrEqual(id,3)" in plans[1]


def test_row_changes_rewrite_only_affected_files(spark, table):
    affected_file, unaffected_file = table.current().files
    row_changes.update(table, col("id") == 1, {"n": lit(0)})
    merge(table, create_df(spark, [(2, "b", 2)]), ["id"])
    row_changes.delete(table, col("id") == 1)
    assert (
        unaffected_file in table.current().files
        and affected_file not in table.current().files
    )


def test_reads_have_snapshot_isolation(spark, table):
    snapshot_df = table.read()
    table.overwrite(spark.range(2))
    assert_rows_equal(snapshot_df, ROWS)
    assert_rows_equal(table.read(), [(0,), (1,)])


def test_not_null_constraint_persists_across_instances(spark, tmp_path):
    StoredTable(spark, tmp_path).overwrite(create_df(spark, ROWS[:1]), required=["n"])
    table = StoredTable(spark, tmp_path)
    with pytest.raises(ConstraintViolationError):
        table.append(create_df(spark, ROWS))
    with pytest.raises(ConstraintViolationError):
        row_changes.update(table, lit(True), {"n": lit(None)})
    assert collect_rows(table.read()) == ROWS[:1]


def test_commit_from_stale_version_raises(spark, table):
    stale_version = table.current()
    table.append(create_df(spark, ROWS[:1]))
    with pytest.raises(ConcurrentWriteError):
        table.commit(stale_version, create_df(spark, ROWS))
    assert table.read().count() == 5


def test_concurrent_publish_fails_one_writer(spark, table, monkeypatch):
    def publish_after_concurrent_append(*args):
        monkeypatch.undo()
        table.append(create_df(spark, ROWS[:1]))
        return storage.publishing(*args)

    monkeypatch.setattr(storage, "publishing", publish_after_concurrent_append)
    with pytest.raises(ConcurrentWriteError):
        table.append(create_df(spark, ROWS))
    assert_rows_equal(table.read(), [*ROWS, ROWS[0]])


@pytest.mark.parametrize(
    "job",
    [
        maintenance.insert_statement,
        maintenance.update_statement,
        maintenance.delete_statement,
    ],
)
def test_dml_statements_are_idempotent(spark, sample_dir, tmp_path, job):
    first_run_df = job(spark, sample_dir, output_dir=str(tmp_path))
    rerun_df = job(spark, sample_dir, output_dir=str(tmp_path))
    assert first_run_df.first().affected_rows > 0
    assert_rows_equal(rerun_df, [(*row[:-1], 0) for row in first_run_df.collect()])


@pytest.mark.parametrize(
    "job", [maintenance.change_feed_merge, maintenance.summary_upsert]
)
def test_merge_jobs_are_idempotent(spark, sample_dir, tmp_path, job):
    first_run_rows = collect_rows(job(spark, sample_dir, output_dir=str(tmp_path)))
    (counts,) = StoredTable(spark, tmp_path / "merge_log").read().collect()
    assert counts.inserted > 0 and counts.updated > 0
    assert_rows_equal(job(spark, sample_dir, output_dir=str(tmp_path)), first_run_rows)


def test_merge_reconciles_row_counts_and_quarantines_invalid_changes(
    spark, data_dir, tmp_path
):
    merged_df = maintenance.change_feed_merge(spark, data_dir, str(tmp_path))
    counts = StoredTable(spark, tmp_path / "merge_log").read().first()
    initial_count = read_table(spark, data_dir, "txns").count()
    assert merged_df.count() == initial_count + counts.inserted - counts.deleted
    assert (
        merged_df.filter("change_id IS NOT NULL").count()
        == counts.inserted + counts.updated
    )
    changes = set(read_table(spark, data_dir, "txn_changes").collect())
    invalid_changes = [
        c
        for c in changes
        if c.txn_id is None or c.op not in ("insert", "update", "delete")
    ]
    assert_rows_equal(
        StoredTable(spark, tmp_path / "invalid_changes").read(), invalid_changes
    )


def test_rolled_back_statement_logs_error(spark, sample_dir, tmp_path):
    maintenance.failed_write_rollback(spark, sample_dir, output_dir=str(tmp_path))
    log_rows = (
        StoredTable(spark, tmp_path / "statement_log")
        .read()
        .orderBy("statement_no")
        .collect()
    )
    assert [row.outcome for row in log_rows] == [
        "committed",
        "rolled_back",
        "committed",
    ]
    assert [bool(row.error) for row in log_rows] == [False, True, False]
    assert "amount" in log_rows[1].error
