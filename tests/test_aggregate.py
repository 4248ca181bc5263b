"""Tests for aggregation specs, using pandas as the reference implementation."""

import random
from datetime import date, datetime
from decimal import Decimal
from unittest.mock import patch

import pandas as pd
import pytest
from pyspark.errors import PythonException
from pyspark.sql import functions as F
from pyspark.sql.functions import col, format_string

from sheetmill.operators import ordered
from sheetmill.operators.aggregate import aggregate
from sheetmill.operators.reducers import (
    NAMED_REDUCERS,
    Reducer,
    SeriesReducer,
    quantile,
)
from sheetmill.operators.series import aggregate_weekly
from sheetmill.plans import profiles
from tests.support.compare import assert_rows_equal, collect_rows, settings

NAN = float("nan")


@pytest.fixture(scope="module")
def sample():
    rng = random.Random(5)
    pairs = [
        ("A", None),
        ("A", 1.0),
        ("A", 2.0),
        ("A", 10.0),
        ("B", None),
        ("B", NAN),
        ("C", 5.0),
    ]
    pairs += [(None, 99.0), ("D", 0.0), ("D", 3.0), *[("E", 0.5)] * 4]
    pairs += [
        ("hot", rng.choice([0.5, 1.0, 2.0, -1.25, 0.75, None, NAN])) for _ in range(400)
    ]
    return pd.DataFrame(
        [(n, *pair) for n, pair in enumerate(pairs)], columns=["ord", "k", "v"]
    )


@pytest.fixture(scope="module")
def table(spark, sample):
    rows = [
        (n, k, None if pd.isna(v) and n % 2 else v)
        for n, k, v in sample.values.tolist()
    ]
    return spark.createDataFrame(rows[::-1], "ord long, k string, v double")


def pandas_to_records(pdf):
    return [
        [None if pd.isna(v) else v for v in row]
        for row in pdf.reset_index().values.tolist()
    ]


def test_reducer_list_adds_column_suffixes_and_single_reducer_does_not(spark):
    rows = [("B", 30), ("A", 10), ("A", 20), ("B", 40)]
    df = spark.createDataFrame(rows, ["category", "value"])
    result = aggregate(df, "category", {"value": ["sum", "mean"]}, sort=True)
    assert result.columns == ["category", "value_sum", "value_mean"]
    assert collect_rows(result) == [("A", 30, 15.0), ("B", 70, 35.0)]
    assert aggregate(df, "category", {"value": "median"}).columns == [
        "category",
        "value",
    ]


@pytest.mark.parametrize("dropna", [True, False])
def test_named_reducers_match_pandas(table, sample, dropna, monkeypatch):
    monkeypatch.setattr(ordered, "MIN_SLICE_ROWS", 10)
    names = [name for name in NAMED_REDUCERS if not name.startswith("idx")]
    expected = sample.groupby("k", dropna=dropna)["v"].agg(names)
    assert_rows_equal(
        aggregate(table, "k", {"v": names}, "ord", dropna), pandas_to_records(expected)
    )


def test_idxmin_and_idxmax_match_pandas(table, sample):
    expected = pandas_to_records(
        sample.dropna().groupby("k")["v"].agg(["idxmin", "idxmax"])
    )
    spec = {"v": ["idxmin", "idxmax"]}
    assert_rows_equal(
        aggregate(table, "k", spec, "ord"), [*expected, ("B", None, None)]
    )
    labelled_df = table.withColumn("ord", format_string("%04d", "ord"))
    expected_labels = [
        (key, f"{min_idx:04d}", f"{max_idx:04d}") for key, min_idx, max_idx in expected
    ]
    assert_rows_equal(
        aggregate(labelled_df, "k", spec, "ord"), [*expected_labels, ("B", None, None)]
    )


@pytest.mark.parametrize("level", [0, 0.1, 0.9, 1])
def test_quantiles_match_pandas(table, sample, level):
    expected = pandas_to_records(sample.groupby("k")["v"].quantile(level))
    assert_rows_equal(aggregate(table, "k", {"v": quantile(level)}), expected)


def test_python_reducer_mixes_with_named_reducers_and_receives_ordered_rows(
    table, sample
):
    def second(values):
        return values.iloc[1] if len(values) > 1 else None

    result = aggregate(table, "k", {"v": ["count", second, "median"]}, order_by="ord")
    expected = sample.groupby("k")["v"].agg(
        ["count", lambda v: second(v.dropna()), "median"]
    )
    assert result.columns == ["k", "v_count", "v_second", "v_median"]
    assert_rows_equal(result, pandas_to_records(expected))


@pytest.mark.parametrize("dropna", [True, False])
def test_python_only_spec_keeps_null_key_and_all_null_groups(table, sample, dropna):
    spec = {"v": [len, SeriesReducer("in_pieces", len, combine=sum, piece_size=25)]}
    expected = (
        sample.groupby("k", dropna=dropna)["v"].agg(whole="count", in_pieces="count")
        * 2
    )
    assert_rows_equal(
        aggregate(table.union(table), "k", spec, dropna=dropna),
        pandas_to_records(expected),
    )


@pytest.mark.parametrize("batch_size", [1, 7, 10_000])
def test_groups_stay_complete_and_ordered_across_arrow_batches(spark, batch_size):
    rng = random.Random(2)
    keys = [(a, b) for a in (None, 2**53, 2**53 + 1) for b in (None, "", "x", "x ")]
    rows = [(*rng.choice(keys), n, rng.choice([None, 1, 2**53 + 1])) for n in range(60)]
    rows += [(0, "hot", n, n) for n in range(60, 90)] + [
        (0, "hot", None, -1),
        (1, "", 90, None),
    ]
    groups = {
        row[:2]: [r[3] for r in rows if r[:2] == row[:2] and r[3]] for row in rows
    }
    df = spark.createDataFrame(rows[::-1], "a long, `b.c` string, ord int, `v.w` long")
    spec = {"v.w": lambda values: str(values.to_dict())}
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": batch_size}):
        assert_rows_equal(
            aggregate(df, ["a", "b.c"], spec, "ord", dropna=False),
            [(*key, str(dict(enumerate(values)))) for key, values in groups.items()],
        )


@pytest.mark.parametrize(
    "key",
    [
        "element_at(array(-0.0D, 0.0D, 1.5D), id)",
        "array(id div 3, NULL)",
        "named_struct('third', id div 3)",
        "timestamp_seconds(id div 3)",
        "decimal(id div 3)",
        "binary(string(id div 3))",
        "id = 3",
    ],
)
def test_python_reducers_support_any_key_type(spark, key):
    df = spark.range(1, 4).selectExpr("int(id) AS id").selectExpr(f"{key} AS k", "id")
    assert_rows_equal(
        aggregate(df, "k", {"id": sum}), df.groupBy("k").sum("id").collect()
    )


def test_values_are_isolated_between_groups_and_reducers(spark):
    def overwriting(values):
        values[:] = "changed"
        return values[0]

    rows = [(1, "a", [2**53 + 1]), (2, "b", [None])]
    df = spark.createDataFrame(rows, "k int, s string, items array<long>")
    strings_df = aggregate(df, "k", {"s": [overwriting, min]})
    assert_rows_equal(strings_df, [(1, "changed", "a"), (2, "changed", "b")])
    first_items_df = aggregate(df, "k", {"items": lambda items: str(items[0][0])})
    assert_rows_equal(first_items_df, [(1, str(2**53 + 1)), (2, "nan")])


def test_reducer_with_combine_step_processes_large_groups_in_chunks(table, sample):
    sum_of_squares = SeriesReducer(
        "squares", lambda v: (v * v).sum(), combine=sum, piece_size=25
    )
    max_chunk_size = SeriesReducer("piece", len, "bigint", combine=max, piece_size=25)
    result = aggregate(table, "k", {"v": [sum_of_squares, max_chunk_size]})
    assert_rows_equal(
        result.drop("v_piece"), pandas_to_records((sample.v**2).groupby(sample.k).sum())
    )
    assert result.agg(F.max("v_piece")).first()[0] < 40


def test_duplicate_rows_are_distributed_across_chunks(spark):
    duplicates_df = spark.range(0, 800, 1, 8).selectExpr("'hot' AS k", "1 AS v")
    max_chunk_size = SeriesReducer("piece", len, combine=max, piece_size=10)
    assert aggregate(duplicates_df, "k", {"v": max_chunk_size}).first().v <= 300


def test_lambdas_preserve_precision_and_result_types(spark):
    large_int = 2**53 + 1
    noon = datetime(2026, 3, 8, 12)
    rows = [
        (1, large_int, "b", Decimal("0.10"), noon),
        (1, None, "a", Decimal("0.20"), None),
    ]
    rows += [(1, 2, "b", None, None), (2, None, None, None, None)]
    df = spark.createDataFrame(
        rows, "k int, n long, s string, d decimal(5,2), t timestamp_ntz"
    )
    spec = {
        "n": [max, lambda n: n.min(), lambda n: n.min() / 4],
        "s": lambda s: s.mode()[0],
        "d": lambda d: d.sum(),
        "t": lambda t: t[0].date(),
    }
    result = aggregate(df, "k", spec, sort=True)
    assert result.dtypes == aggregate(df.limit(0), "k", spec).dtypes
    assert result.dtypes[1:] == [
        *[("n_max", "bigint"), ("n_lambda_0", "bigint"), ("n_lambda_1", "double")],
        *[("s_lambda", "string"), ("d_lambda", "decimal(38,2)"), ("t_lambda", "date")],
    ]
    assert collect_rows(result) == [
        (1, large_int, 2, 0.5, "b", Decimal("0.30"), noon.date()),
        (2, None, None, None, None, 0, None),
    ]


def test_behavior_aggs_handle_ties_duplicates_nulls_and_pre_epoch_timestamps(spark):
    max_long = 2**63 - 1
    pre_epoch = datetime(1969, 12, 31, 23, 59, 58, 500_000)
    post_epoch = datetime(1970, 1, 1, 0, 0, 1)
    rows = [
        (1, "a", max_long, post_epoch),
        (1, "B", max_long - 1, pre_epoch),
        (1, None, None, None),
    ]
    rows += [(2, "", -5, post_epoch), (2, "", -5, post_epoch), (2, " ", -6, None)]
    rows += [
        (3, "web", 7, pre_epoch),
        (4, None, None, None),
        (None, "app", 1, pre_epoch),
    ]
    rows += [(5, None, None, datetime.min), (5, None, None, datetime.max)]
    schema = "merchant_id long, channel string, user_id long, txn_time string"
    txns = spark.createDataFrame(
        [(*row[:3], row[3] and str(row[3])) for row in rows], schema
    )
    txns = txns.withColumn("txn_time", col("txn_time").cast("timestamp_ntz"))
    assert collect_rows(
        aggregate(txns, "merchant_id", profiles.BEHAVIOR_AGGS, sort=True)
    ) == [
        (1, "B", max_long - 1, pre_epoch.date(), 2),
        (2, "", -5, post_epoch.date(), 0),
        (3, "web", 7, pre_epoch.date(), None),
        (4, None, None, None, None),
        (5, None, None, date.min, 315_537_897_599),
    ]


def test_behavior_aggs_create_no_intermediate_series():
    times = pd.to_datetime(["2026-03-08 12:00", "2026-03-09 12:00"])
    columns = dict(
        pd.DataFrame({"channel": ["a", "b"], "user_id": [1, 2], "txn_time": times})
    )
    with patch.object(
        pd.Series, "__finalize__", side_effect=AssertionError("a new Series")
    ):
        results = [
            func(columns[name])
            for name, funcs in profiles.BEHAVIOR_AGGS.items()
            for func in funcs
        ]
    assert results == ["a", 1, date(2026, 3, 8), 86_400]


def test_result_type_mismatch_raises_instead_of_truncating(table):
    half_count = SeriesReducer("half", lambda v: len(v) / 2, "bigint")
    with pytest.raises(PythonException, match="which is no bigint"):
        aggregate(table, "k", {"v": half_count}).collect()


def test_rank_based_trimmed_mean_matches_python_reducer(spark, sample_dir):
    def trimmed_mean(values):
        trim_count = len(values) // 10
        return values.sort_values().iloc[trim_count : len(values) - trim_count].mean()

    expected_df = profiles.group_custom_reducer(spark, sample_dir, trimmed_mean)
    assert_rows_equal(
        profiles.group_custom_reducer(spark, sample_dir), collect_rows(expected_df)
    )


def test_expression_reducer_handles_special_column_names(spark):
    df = spark.createDataFrame([(1.0, 2), (1.0, 7), (NAN, 1)], ["a.b", "value"])
    span = Reducer("span", lambda values: F.max(values.value) - F.min(values.value))
    assert collect_rows(aggregate(df, "a.b", {"value": [span, "median"]})) == [
        (1.0, 5, 4.5)
    ]


@pytest.mark.parametrize(
    ("keys", "spec"),
    [
        ("k", {"v": "mode"}),
        ("k", {"w": "sum"}),
        ("x", {"v": "sum"}),
        ("k", {"v": "first"}),
        ("k", {"v": "idxmax"}),
        ("k", {"v": ["sum", "sum"]}),
        ("k", {}),
    ],
)
def test_rejects_invalid_spec(table, keys, spec):
    with pytest.raises(ValueError):
        aggregate(table, keys, spec)


def test_aggregate_weekly_supports_custom_weekday_and_keeps_empty_weeks(spark):
    times = [
        datetime(2026, 3, 5, 23, 59),
        datetime(2026, 3, 13),
        datetime(2026, 3, 20),
        None,
    ]
    sales = spark.createDataFrame(
        [(1, ts, 4) for ts in times], "shop int, at timestamp_ntz, n int"
    )
    shops = spark.createDataFrame([(1,)], "shop int")
    spec = {"n": ["sum", "max"]}
    assert_rows_equal(
        aggregate_weekly(sales, "at", shops, spec, "2026-03-01", "2026-03-20", "fri"),
        [
            (date(2026, 3, 6), 1, 4, 4),
            (date(2026, 3, 13), 1, 0, None),
            (date(2026, 3, 20), 1, 4, 4),
        ],
    )
    assert (
        aggregate_weekly(sales, "at", shops, spec, "2026-03-03", "2026-03-04").count()
        == 0
    )
