"""Statistical profiles of merchants and users, each defined by an aggregation spec."""

from __future__ import annotations

import math
from collections.abc import Sequence
from statistics import multimode

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import floor, when

from sheetmill.functions.measures import safe_divide
from sheetmill.operators.aggregate import ReducerSpec, AggregationSpec, aggregate
from sheetmill.operators.reducers import RankReducer, RankContext, SeriesReducer
from sheetmill.sources.tables import read_table

CHANNEL_TOTALS_AGGS = {
    "amount": ["sum", "count", "mean", "size"],
    "units": ["sum"],
    "price_factor": ["sum", "count", "mean"],
}


def _trimmed_mean(ranks: RankContext) -> Column:
    trim_count = floor(ranks.size / 10)
    retained_count = ranks.copies_between(trim_count, ranks.size - trim_count)
    return safe_divide(
        F.sum(when(retained_count > 0, ranks.value * retained_count)),
        F.sum(retained_count),
    )


TRIMMED_MEAN = RankReducer("trimmed_mean", _trimmed_mean)


def _gcd_cents(amounts: pd.Series) -> int:
    return math.gcd(*(int(amount * 100) for amount in amounts))


PRICE_STEP = SeriesReducer(
    "step_cents", _gcd_cents, "bigint", combine=lambda divisors: math.gcd(*divisors)
)


def _mode(values: np.ndarray) -> np.generic:
    """Return the most frequent value, breaking ties by the smallest."""
    unique_values, counts = np.unique(values, return_counts=True)
    return unique_values[counts.argmax()]


def _inter_event_seconds(timestamps: np.ndarray) -> np.ndarray:
    """Sort the timestamps and return the gaps between consecutive ones in whole seconds."""
    return np.diff(np.sort(timestamps)) // np.timedelta64(1, "s")


# These reducers use the underlying NumPy arrays: each pandas method builds a new Series, and that
# overhead dominates for all but the largest merchants. Strings use multimode to avoid a slow sort.
BEHAVIOR_AGGS = {
    "channel": [lambda channels: min(multimode(channels.to_numpy()))],
    "user_id": [lambda user_ids: _mode(user_ids.to_numpy())],
    "txn_time": [
        lambda times: pd.Timestamp(_mode(times.to_numpy("datetime64[D]"))).date(),
        lambda times: (
            _inter_event_seconds(times.to_numpy()).max() if len(times) > 1 else None
        ),
    ],
}


def group_sum_count_mean(
    spark: SparkSession,
    data_dir: str,
    keys: Sequence[str] = ("merchant_id", "channel"),
    spec: AggregationSpec = CHANNEL_TOTALS_AGGS,
) -> DataFrame:
    """Compute transaction sums, counts and means, by default per merchant and channel."""
    return aggregate(read_table(spark, data_dir, "txns"), keys, spec)


def group_spread(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the dispersion and skewness of each merchant's amounts."""
    spec = {"amount": ["min", "max", "var", "std", "sem", "skew"]}
    return aggregate(read_table(spark, data_dir, "txns"), "merchant_id", spec)


def group_median_distinct(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact medians and exact distinct user and channel counts per merchant."""
    spec = {
        "amount": ["median"],
        "price_factor": ["quantile"],
        "user_id": ["nunique"],
        "channel": ["nunique"],
    }
    return aggregate(read_table(spark, data_dir, "txns"), "merchant_id", spec)


def group_first_last(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each merchant's first/last channel and price factor, and min/max transactions."""
    spec = {
        "channel": ["first", "last"],
        "price_factor": ["first", "last"],
        "amount": ["idxmin", "idxmax"],
    }
    return aggregate(
        read_table(spark, data_dir, "txns"), "merchant_id", spec, order_by="txn_id"
    )


def group_product_truth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each user's product of price factors and any/all flags for promos and units."""
    spec = {
        "price_factor": ["prod"],
        "is_promo": ["any", "all"],
        "units": ["any", "all"],
    }
    return aggregate(read_table(spark, data_dir, "txns"), "user_id", spec)


def group_custom_reducer(
    spark: SparkSession, data_dir: str, reducer: ReducerSpec = TRIMMED_MEAN
) -> DataFrame:
    """Aggregate each merchant's amounts with count, sum and a custom reducer.

    The default is a trimmed mean, which drops the lowest and highest 10% to be robust to outliers.
    It is rank-based, so even the largest merchant is distributed across many tasks.
    """
    spec = {"amount": ["count", "sum", reducer]}
    return aggregate(read_table(spark, data_dir, "txns"), "merchant_id", spec)


def group_python_reducer(
    spark: SparkSession, data_dir: str, reducer: ReducerSpec = PRICE_STEP
) -> DataFrame:
    """Aggregate each branch's amounts with count and a Python reducer.

    The default is the greatest common divisor of the amounts in cents, which identifies branches
    that record only whole or rounded amounts. Spark has no built-in GCD aggregate.
    """
    spec = {"amount": ["count", reducer]}
    return aggregate(
        read_table(spark, data_dir, "txns"), "branch_id", spec, order_by="txn_id"
    )


def group_typed_reducers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each merchant's most frequent channel, user and day, and its longest gap in seconds.

    The reducers are plain lambdas over a pandas Series, and their result types are preserved. Each
    receives all of a merchant's values for its column. Ties resolve to the smallest value.
    """
    behavior_df = aggregate(
        read_table(spark, data_dir, "txns"), "merchant_id", BEHAVIOR_AGGS
    )
    output_cols = "usual_channel", "usual_user_id", "busiest_day", "longest_pause"
    return behavior_df.toDF("merchant_id", *output_cols)
