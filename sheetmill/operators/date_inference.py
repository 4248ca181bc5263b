"""Infer date formats and parse date columns whose format is unknown."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, lit, struct, when

from sheetmill.functions.columns import column
from sheetmill.functions.conversions import trimmed_text
from sheetmill.functions.dates import looks_like, try_date
from sheetmill.operators.joins import join_group_summary
from sheetmill.storage import materialize

# Optional time-of-day suffix, accepted after any date format.
TIME_PART = "[ H:mm[:ss[.S]]]['T'HH:mm[:ss[.S]]]"

# Formats to try, in priority order: the earlier one wins a tie.
CANDIDATE_FORMATS = (
    "yyyy-M-d",
    "yyyy/M/d",
    "yyyy.M.d",
    "yyyy年M月d日",
    "yyyyMMdd",
    "M/d/yyyy",
    "d/M/yyyy",
    "M-d-yyyy",
    "d-M-yyyy",
    "d.M.yyyy",
    "M.d.yyyy",
    "d MMM yyyy",
    "d-MMM-yyyy",
    "d MMMM yyyy",
    "MMM d[,] yyyy",
    "MMMM d[,] yyyy",
)
_MONTH_FIRST_FORMATS = ("M/d/yyyy", "M-d-yyyy", "M.d.yyyy")
_DAY_FIRST_FORMATS = ("d/M/yyyy", "d-M-yyyy", "d.M.yyyy")


def infer_date_formats(
    df: DataFrame, col_name: str, candidates: Sequence[str] = CANDIDATE_FORMATS
) -> list[str]:
    """Return the date formats used in column ``col_name``, most frequent first.

    Each value counts toward every format it matches. Among conflicting formats, such as
    ``M/d/yyyy`` and ``d/M/yyyy``, only the one with the most matches is kept, so that
    ``03/04/2026`` is parsed consistently with the column's unambiguous values.
    """
    value_counts_df = df.groupBy(trimmed_text(column(col_name)).alias("text")).agg(
        F.count("*").alias("rows")
    )
    matches = [looks_like(col("text"), fmt + TIME_PART) for fmt in candidates]
    match_counts = value_counts_df.agg(
        *[F.sum(when(is_match, col("rows"))) for is_match in matches]
    ).first()
    best_formats: dict[str, str] = {}
    for fmt, count in sorted(
        zip(candidates, match_counts), key=lambda pair: -(pair[1] or 0)
    ):
        if count:
            best_formats.setdefault(fmt.replace("M", "d"), fmt)
    return list(best_formats.values())


def parse_date_column(
    df: DataFrame, col_name: str, formats: Sequence[str]
) -> DataFrame:
    """Add ``day``, the date parsed from ``col_name``, and ``date_form``, the matching format."""
    text = trimmed_text(column(col_name))
    format_matches = [when(looks_like(text, fmt + TIME_PART), fmt) for fmt in formats]
    matched_format = coalesce(*format_matches, lit(None).cast("string"))
    parsed_df = df.withColumn(
        "day", try_date(text, [fmt + TIME_PART for fmt in formats])
    )
    return parsed_df.withColumn(
        "date_form", when(col("day").isNotNull(), matched_format)
    )


def parse_dates_by_source_convention(
    df: DataFrame, col_name: str, source_cols: Sequence[str]
) -> DataFrame:
    """Add ``day`` and ``decided_by``, resolving day-first or month-first order per source.

    Unambiguous values are parsed directly and marked 'value'. Ambiguous values use the majority
    convention of their source's unambiguous values, from the first of ``source_cols`` that has a
    majority, and otherwise fall back to month-first, marked 'default'. A null source has no
    convention. Both output columns are null for unparseable values.
    """
    text = trimmed_text(column(col_name))
    unambiguous_formats = [
        fmt
        for fmt in CANDIDATE_FORMATS
        if fmt not in _MONTH_FIRST_FORMATS + _DAY_FIRST_FORMATS
    ]
    format_groups = {
        "_plain": unambiguous_formats,
        "_month_first": _MONTH_FIRST_FORMATS,
        "_day_first": _DAY_FIRST_FORMATS,
    }
    parse_exprs = {
        name: try_date(text, [fmt + TIME_PART for fmt in formats])
        for name, formats in format_groups.items()
    }
    result_df = parsed_df = materialize(df.withColumns(parse_exprs))

    net_votes = F.sum(
        expr("int(_day_first IS NOT NULL) - int(_month_first IS NOT NULL)")
    )
    convention_cols = [f"_habit_{i}" for i in range(len(source_cols))]
    for source_col, convention in zip(source_cols, convention_cols):
        majority = struct(
            (net_votes > 0).alias("day_first"), lit(source_col).alias("of")
        )
        conventions_df = (
            parsed_df.groupBy(column(source_col))
            .agg(when(net_votes != 0, majority).alias(convention))
            .dropna()
        )
        result_df = join_group_summary(result_df, conventions_df, [source_col], "left")

    convention = coalesce(
        *convention_cols, expr("struct(false AS day_first, 'default' AS of)")
    )
    is_ambiguous = col("_month_first") != col("_day_first")
    day = when(is_ambiguous & convention["day_first"], col("_day_first")).otherwise(
        coalesce(*format_groups)
    )
    decided_by = when(is_ambiguous, convention["of"]).when(day.isNotNull(), "value")
    return result_df.withColumns({"day": day, "decided_by": decided_by}).drop(
        *format_groups, *convention_cols
    )
