"""Tests for streaming jobs, covering incremental input and recovery from post-commit failures."""

import os
import time
from datetime import date, datetime
from decimal import Decimal
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from sheetmill.sinks.stored_table import StoredTable
from sheetmill.sources.tables import schema_of
from sheetmill.streaming.feeds import Feed
from sheetmill.streaming.publishing import publish_closed_weeks
from sheetmill.streaming.summaries import refresh_weekly_summary, track_user_activity
from tests.support.compare import assert_rows_equal
from tests.support.workbooks import InspectedWorkbook, list_file_names


class Stopped(Exception):
    pass


def march_datetime(day, hour=0):
    return datetime(2026, 3, day, hour)


def create_table_df(spark, table_name, rows):
    return spark.createDataFrame(rows, schema_of(table_name))


@pytest.fixture
def feed(tmp_path):
    (tmp_path / "landing").mkdir()
    return Feed(str(tmp_path / "landing"), files_per_batch=1)


@pytest.fixture
def output(tmp_path):
    return str(tmp_path / "out")


@pytest.fixture
def land(spark, feed):
    def write_input_file(table_name, *rows):
        create_table_df(spark, table_name, rows).coalesce(1).write.mode(
            "append"
        ).parquet(feed.folder)

    return write_input_file


@pytest.fixture(params=["undisturbed", "stopped after each table's commit"])
def finish(request, monkeypatch):
    """Return a runner that retries a job until it completes.

    The fault-injection variant raises once per table, right after its first commit in a run.
    """
    original_commit = StoredTable.commit
    interrupted_paths = set()

    def commit_then_fail(table, *args, **kwargs):
        count = original_commit(table, *args, **kwargs)
        if table.path not in interrupted_paths:
            interrupted_paths.add(table.path)
            raise Stopped
        return count

    if request.param != "undisturbed":
        monkeypatch.setattr(StoredTable, "commit", commit_then_fail)

    def run_with_retries(job, *args):
        interrupted_paths.clear()
        for _ in range(5):
            try:
                return job(*args)
            except (Stopped, StreamingQueryException) as error:
                assert isinstance(error, Stopped) or "Stopped" in str(error)
        raise AssertionError("the job never finished")

    return run_with_retries


def make_transaction(txn_id, txn_time, posted_at=None, amount=None, **extra_fields):
    amount = amount and Decimal(amount)
    return dict(
        txn_id=txn_id,
        txn_time=txn_time,
        posted_at=posted_at or txn_time,
        amount=amount,
        **extra_fields,
    )


def test_late_rows_update_their_week_and_preserve_other_groups(
    spark, feed, output, land, finish
):
    assert refresh_weekly_summary(spark, feed, output).count() == 0
    land(
        "txns",
        make_transaction(1, march_datetime(1), amount=4, channel="app"),
        make_transaction(2, march_datetime(2), channel=""),
    )
    finish(refresh_weekly_summary, spark, feed, output)
    land(
        "txns",
        make_transaction(3, march_datetime(30), channel=None),
        make_transaction(4, None, march_datetime(30), channel="app"),
    )
    land(
        "txns",
        make_transaction(5, march_datetime(1), march_datetime(31), 1, channel="app"),
    )
    assert_rows_equal(
        finish(refresh_weekly_summary, spark, feed, output),
        [
            (date(2026, 3, 2), "app", 2, Decimal("5.00"), 2.5),
            (date(2026, 3, 9), "", 1, Decimal("0.00"), None),
        ],
    )


def test_ingests_file_with_old_modification_time(spark, feed, output, land):
    land("txns", make_transaction(1, march_datetime(2), channel="app"))
    refresh_weekly_summary(spark, feed, output)
    land("txns", make_transaction(2, march_datetime(2), channel="app"))
    for path in Path(feed.folder).glob("*.parquet"):
        os.utime(path, (1e9, 1e9))
    assert refresh_weekly_summary(spark, feed, output).first().amount_size == 2


def test_rejects_non_incremental_aggregation(spark, feed, output):
    with pytest.raises(ValueError):
        refresh_weekly_summary(spark, feed, output, spec={"amount": "median"})


def test_deduplicates_logins_and_users_across_batches(
    spark, feed, output, land, finish
):
    users_df = create_table_df(spark, "app_users", [dict(user_id=1, tier="gold")])
    known_user_login = (1, march_datetime(2), None, True)
    unknown_user_login = (9, march_datetime(2), "ios", True)
    land(
        "logins",
        known_user_login,
        known_user_login,
        unknown_user_login,
        (1, march_datetime(3), None, False),
        (None, march_datetime(3), None, True),
    )
    finish(track_user_activity, spark, feed, users_df, output)
    land(
        "logins",
        known_user_login,
        unknown_user_login,
        (1, march_datetime(2), "ios", True),
        (8, march_datetime(8), None, True),
    )
    assert_rows_equal(
        finish(track_user_activity, spark, feed, users_df, output),
        [(date(2026, 3, 9), "gold", 2, 1), (date(2026, 3, 9), None, 2, 2)],
    )


def test_publishes_week_exactly_once_when_stream_reaches_due_time(
    spark, feed, output, land, finish, tmp_path
):
    due_time = march_datetime(9, 9)
    file_name = "branch_week_20260309.xlsx"
    on_time_txns = make_transaction(
        1, march_datetime(8), amount=2, branch_id=7
    ), make_transaction(2, march_datetime(9, 8), amount=3, branch_id=7)
    land("txns", *on_time_txns)
    assert finish(publish_closed_weeks, spark, feed, output).count() == 0
    land(
        "txns",
        make_transaction(3, None, due_time),
        make_transaction(4, due_time, march_datetime(9, 8), 1, branch_id=7),
    )
    finish(publish_closed_weeks, spark, feed, output)
    original_mtime = (tmp_path / "out" / file_name).stat().st_mtime_ns

    land(
        "txns",
        make_transaction(5, march_datetime(8), march_datetime(10), 9, branch_id=7),
        make_transaction(6, march_datetime(8), branch_id=8),
    )
    published_df = finish(publish_closed_weeks, spark, feed, output)
    assert_rows_equal(published_df, [(due_time, 7, 2, Decimal("5.00"), file_name)])
    assert_rows_equal(
        StoredTable(spark, f"{output}/late_txns").read().select("txn_id"), [(5,), (6,)]
    )
    assert list_file_names(output) == [file_name]
    assert (tmp_path / "out" / file_name).stat().st_mtime_ns == original_mtime
    values = InspectedWorkbook(tmp_path / "out" / file_name).values()
    assert [values[address] for address in ("B1", "E4", "F4", "G4")] == [
        "2026-03-09 09:00:00",
        7,
        2,
        5,
    ]
