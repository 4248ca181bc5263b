"""Run dates and weekly reporting periods. All times are timezone-naive wall-clock times."""

from __future__ import annotations

import re
from dataclasses import dataclass
from datetime import date, datetime, time, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import col, expr, next_day, substring_index

WEEKDAYS = ("mon", "tue", "wed", "thu", "fri", "sat", "sun")
WEEK = timedelta(days=7)


def parse_day(day: date | str) -> date:
    """Convert a date or ``yyyy-MM-dd`` string to a date, raising ``ValueError`` if invalid."""
    if isinstance(day, date):
        return date(day.year, day.month, day.day)
    if not re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2}", day):
        raise ValueError(f"not a yyyy-MM-dd date: {day!r}")
    return date.fromisoformat(day)


def resolve_run_time(run_at: datetime | date | str | None) -> datetime:
    """Return the logical run time: now by default, or midnight if only a date is given."""
    if run_at is None:
        return datetime.now().replace(microsecond=0)
    return (
        run_at
        if isinstance(run_at, datetime)
        else datetime.combine(parse_day(run_at), time())
    )


def timestamp_ntz_literal(timestamp: datetime | date | str) -> Column:
    """Build a literal that ignores the session time zone and allows Parquet predicate pushdown."""
    return expr(f"TIMESTAMP_NTZ '{resolve_run_time(timestamp).isoformat(sep=' ')}'")


def in_time_range(
    col_name: str, start: datetime | date, end: datetime | date
) -> Column:
    """Check whether the column is between ``start`` (inclusive) and ``end`` (exclusive)."""
    return (col(col_name) >= timestamp_ntz_literal(start)) & (
        col(col_name) < timestamp_ntz_literal(end)
    )


def format_timestamp(value: Column) -> Column:
    """Format a date or timestamp as ``yyyy-MM-dd HH:mm:ss``, truncating fractional seconds."""
    return substring_index(value.cast("timestamp_ntz").cast("string"), ".", 1)


def next_run_date(value: str | Column, weekday: str = "mon") -> Column:
    """Return the date of the run that covers ``value``: the first ``weekday`` after its date."""
    return next_day(value, WEEKDAYS[_weekday_number(weekday)])


def get_run_dates(
    start_date: date | str, end_date: date | str, weekday: str = "mon"
) -> list[date]:
    """Return every ``weekday`` from ``start_date`` to ``end_date``, inclusive."""
    start_date, end_date = parse_day(start_date), parse_day(end_date)
    first_run = start_date + timedelta(
        days=(_weekday_number(weekday) - start_date.weekday()) % 7
    )
    return [
        first_run + WEEK * week for week in range((end_date - first_run).days // 7 + 1)
    ]


def explode_dates(start_date: date, count: int, step: int = 1) -> Column:
    """Explode each row into ``count`` dates, ``step`` days apart, starting at ``start_date``."""
    end_date = start_date + timedelta(days=step * max(count - 1, 0))
    dates_sql = (
        f"sequence(DATE '{start_date}', DATE '{end_date}', INTERVAL {step} DAYS)"
    )
    return expr(f"explode(slice({dates_sql}, 1, {count}))")


def _weekday_number(weekday: str) -> int:
    if weekday.lower() not in WEEKDAYS:
        raise ValueError(f"the weekday must be one of {WEEKDAYS}, not {weekday!r}")
    return WEEKDAYS.index(weekday.lower())


@dataclass(frozen=True)
class Schedule:
    """A schedule that runs once a week, on a given weekday and time."""

    weekday: str = "mon"
    at: time = time(9)
    enabled: bool = True

    def __post_init__(self) -> None:
        _weekday_number(self.weekday)

    def due_times(
        self, start: date | str, end: datetime | date | str
    ) -> list[datetime]:
        """Return the run times from the ``start`` date through ``end``; empty if disabled."""
        run_dates = get_run_dates(start, end, self.weekday) if self.enabled else []
        run_times = [datetime.combine(day, self.at) for day in run_dates]
        return [
            run_at
            for run_at in run_times
            if not isinstance(end, datetime) or run_at <= end
        ]

    def next_due(self, col_name: str) -> Column:
        """Return the first scheduled run time strictly after the timestamp in ``col_name``."""
        offset = expr(f"INTERVAL '{self.at:%H:%M:%S}' HOUR TO SECOND")
        return (
            next_run_date(col(col_name) - offset, self.weekday).cast("timestamp_ntz")
            + offset
        )
