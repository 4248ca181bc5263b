"""Compute weekly aggregates over a date range in a single job."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, lit

from sheetmill.functions.columns import column
from sheetmill.functions.weeks import (
    WEEK,
    explode_dates,
    parse_day,
    next_run_date,
    get_run_dates,
    in_time_range,
)
from sheetmill.operators.aggregate import AggregationSpec, aggregate, parse_measures


def aggregate_weekly(
    df: DataFrame,
    time_column: str,
    groups_df: DataFrame,
    spec: AggregationSpec,
    first: date | str,
    last: date | str,
    weekday: str = "mon",
    order_by: str | None = None,
) -> DataFrame:
    """Aggregate ``df`` per group for each ``weekday`` run date from ``first`` to ``last``.

    ``groups_df`` holds the distinct groups to report on, and its columns are the grouping keys.
    Each run date covers the preceding seven days. Weeks without rows are filled with each reducer's
    default for empty input, such as 0 for a sum and null for a mean.
    """
    run_dates = get_run_dates(first, last, weekday)
    start = run_dates[0] if run_dates else parse_day(first)
    keys = ["run_date", *groups_df.columns]
    in_range_df = df.filter(
        in_time_range(time_column, start - WEEK, start + WEEK * (len(run_dates) - 1))
    )
    bucketed_df = in_range_df.withColumn(
        "run_date", next_run_date(time_column, weekday)
    )
    date_spine = groups_df.select(
        explode_dates(start, len(run_dates), 7).alias("run_date"), "*"
    )
    filled_cols = {
        name: coalesce(column(name), lit(reducer.of_nothing))
        for name, _, reducer in parse_measures(spec)
    }
    return date_spine.join(
        aggregate(bucketed_df, keys, spec, order_by), keys, "left"
    ).withColumns(filled_cols)
