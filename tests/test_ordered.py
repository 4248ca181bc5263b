"""Compare row numbers, prefix sums and previous non-null values on sliced groups with plain Python."""

import random
from collections import defaultdict
from datetime import datetime, timedelta
from decimal import Decimal

import pytest
from pyspark.sql.functions import col, spark_partition_id

from sheetmill.operators import ordered
from tests.support.compare import assert_rows_equal, settings

VALUES_BY_TYPE = {
    "double": [float("-inf"), -1.5, 0.0, 2.0, 1e300],
    "string": ["", 'a"b', "a\\", "é", "～", "😀"],
    "decimal(18,2)": [
        Decimal("-0.01"),
        Decimal("9999999999999999.99"),
        Decimal("1.00"),
    ],
    "timestamp_ntz": [
        datetime(2026, 3, 8, 2) + timedelta(microseconds=n) for n in range(4)
    ],
}


@pytest.fixture(autouse=True)
def small_slices(monkeypatch):
    monkeypatch.setattr(ordered, "MIN_SLICE_ROWS", 20)


def make_skewed_rows(values, count=1500):
    rng = random.Random(3)
    keys = ["hot"] * 12 + [None] * 8 + list("abcdefghij")
    return [
        (
            rng.choice(keys),
            rng.choice([*values, None]),
            row_id,
            rng.choice([None] * 30 + [1, 5]),
        )
        for row_id in rng.sample(range(count), count)
    ]


def group_sorted_rows(rows, key=lambda row: row[0]):
    groups = defaultdict(list)
    for row in sorted(rows, key=lambda row: (row[1] is None, row[1], row[2])):
        groups[key(row)].append(row)
    return groups.values()


def make_df(spark, rows, order_type="double"):
    return spark.createDataFrame(
        rows, f"key string, at {order_type}, id bigint, value bigint"
    )


@pytest.mark.parametrize("kind", VALUES_BY_TYPE)
def test_rows_are_numbered_within_each_group(spark, kind):
    rows = make_skewed_rows(VALUES_BY_TYPE[kind])
    expected = [
        (*row, n) for group in group_sorted_rows(rows) for n, row in enumerate(group)
    ]
    assert_rows_equal(
        ordered.add_row_numbers(make_df(spark, rows, kind), ["key"], ["at", "id"]),
        expected,
    )


@pytest.mark.parametrize("count", [0, 1, 50, 1500])
def test_row_numbers_are_global_without_partition_keys(spark, count):
    rows = make_skewed_rows(VALUES_BY_TYPE["double"], count)
    expected = [
        (*row, n)
        for group in group_sorted_rows(rows, lambda _: 0)
        for n, row in enumerate(group)
    ]
    assert_rows_equal(
        ordered.add_row_numbers(make_df(spark, rows), [], ["at", "id"]), expected
    )


def test_tied_rows_get_consecutive_row_numbers(spark):
    df = spark.range(1000).withColumn("at", col("id") % 3)
    numbered_rows = (
        ordered.add_row_numbers(df, [], ["at"]).orderBy("position").collect()
    )
    assert [row.position for row in numbered_rows] == list(range(1000))
    assert [row.at for row in numbered_rows] == sorted(n % 3 for n in range(1000))


def test_prefix_sum_accumulates_across_slices(spark):
    rows = [
        (*row[:3], row[3] or 2) for row in make_skewed_rows(VALUES_BY_TYPE["double"])
    ]
    expected = [
        (*row, sum(r[3] for r in group[:n]), sum(r[3] for r in group))
        for group in group_sorted_rows(rows)
        for n, row in enumerate(group)
    ]
    assert_rows_equal(
        ordered.add_prefix_sum(make_df(spark, rows), ["key"], ["at", "id"], "value"),
        expected,
    )


@pytest.mark.parametrize("misleading_sample", [False, True])
def test_previous_non_null_propagates_across_all_null_slices(spark, misleading_sample):
    rows = make_skewed_rows(VALUES_BY_TYPE["double"])
    expected = [
        (*row, next((r[3] for r in reversed(group[:n]) if r[3]), None))
        for group in group_sorted_rows(rows)
        for n, row in enumerate(group)
    ]
    sample_df = (
        make_df(spark, make_skewed_rows([-7.0, 1.0, 1.1]))
        if misleading_sample
        else None
    )
    df = make_df(spark, rows)
    assert_rows_equal(
        ordered.add_previous_non_null(
            df, ["key"], ["at", "id"], df.value, "v", sample_df
        ),
        expected,
    )


def test_skewed_group_is_distributed_across_partitions(spark):
    df = spark.range(60_000).selectExpr("id", "'hot' AS key", "0 AS at")
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": False}):
        numbered_df = ordered.add_row_numbers(df, ["key"], ["at", "id"]).filter(
            "position = id"
        )
        partition_sizes = [
            row[1]
            for row in numbered_df.groupBy(spark_partition_id()).count().collect()
        ]
    assert sum(partition_sizes) == 60_000
    assert max(partition_sizes) < 20_000
