"""Match reports to templates by name."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_distinct,
    coalesce,
    col,
    collect_set,
    concat,
    count,
    explode,
    flatten,
    get,
    lit,
    sequence,
    size,
    transform,
    when,
)

from sheetmill.functions.columns import column
from sheetmill.functions.file_names import WORKBOOK_EXTENSION, is_top_level_file, stem
from sheetmill.functions.measures import coalesce_zero
from sheetmill.operators.joins import join_group_summary

MAX_INLINE_TEMPLATES = 200


def route_reports(
    reports: DataFrame,
    templates: DataFrame,
    name_column: str,
    max_inline: int = MAX_INLINE_TEMPLATES,
) -> DataFrame:
    """Add each report's best-matching ``template`` and the ``match_count`` of candidates.

    A template matches if its ``file_name`` contains the report name, or the report name contains
    the template's stem, as a literal substring. An exact stem match takes priority, then the
    lexicographically smallest file name. Only top-level ``.xlsx`` files are considered.

    Up to ``max_inline`` file names are inlined and tested against each row. Above that threshold,
    containment is rewritten as equi-joins on substrings to avoid a cross join.
    """
    files_df = templates.filter(
        is_top_level_file("file_name", WORKBOOK_EXTENSION)
    ).select("file_name")
    file_names = sorted(
        row.file_name for row in files_df.limit(max_inline + 1).collect()
    )
    if len(file_names) <= max_inline:
        return _route_by_list(reports, column(name_column), file_names)
    return _route_by_substrings(reports, name_column, files_df)


def _route_by_list(
    reports: DataFrame, report_name: Column, file_names: list[str]
) -> DataFrame:
    candidates = lit(file_names).cast("array<string>")
    matches = F.filter(
        candidates,
        lambda file: file.contains(report_name) | report_name.contains(stem(file)),
    )
    exact_match = concat(report_name, lit(WORKBOOK_EXTENSION))
    best_match = when(array_contains("_matches", exact_match), exact_match).otherwise(
        get("_matches", 0)
    )
    return (
        reports.withColumn("_matches", matches)
        .withColumns({"template": best_match, "match_count": size("_matches")})
        .drop("_matches")
    )


def _route_by_substrings(
    reports: DataFrame, name_column: str, files_df: DataFrame
) -> DataFrame:
    report_names = (
        reports.select(column(name_column).alias("report")).dropna().distinct()
    )
    stems = files_df.withColumn("part", stem("file_name"))
    stem_lengths = stems.agg(collect_set(F.length("part"))).first()[0]

    all_lengths = sequence(lit(0), F.length("file_name"))
    file_substrings = files_df.withColumn(
        "report", _explode_substrings("file_name", all_lengths)
    )
    name_substrings = report_names.withColumn(
        "part", _explode_substrings("report", lit(stem_lengths))
    )
    matches = file_substrings.join(report_names, "report").unionByName(
        name_substrings.join(stems, "part").drop("part")
    )

    exact_match = when(stem("file_name") == col("report"), col("file_name"))
    routes = (
        matches.distinct()
        .groupBy(col("report").alias(name_column))
        .agg(
            coalesce(F.min(exact_match), F.min("file_name")).alias("template"),
            count("*").cast("int").alias("match_count"),
        )
    )
    routed_df = join_group_summary(reports, routes, [name_column], "left")
    return routed_df.select(
        *map(column, reports.columns),
        "template",
        coalesce_zero("match_count").alias("match_count"),
    )


def _explode_substrings(text_column: str, lengths: Column) -> Column:
    def build_substrings(length: Column) -> Column:
        starts = sequence(lit(1), F.length(text_column) - length + 1)
        return transform(starts, lambda start: col(text_column).substr(start, length))

    valid_lengths = F.filter(lengths, lambda length: length <= F.length(text_column))
    return explode(array_distinct(flatten(transform(valid_lengths, build_substrings))))
