"""Line-level deduplication using only built-in DataFrame functions.

Every sliding window of consecutive lines is hashed. An aggregation finds the first occurrence of
each duplicated window, and all later occurrences are merged into line spans and removed. Only the
hashes are grouped; the texts are shuffled once, to join them with their spans.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    coalesce,
    col,
    count,
    exists,
    flatten,
    get,
    inline,
    lit,
    sequence,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from sheetmill.functions.columns import column
from sheetmill.llm.columns import map_span_gaps, let, merge_spans, enrich_from_lookup
from sheetmill.llm.staging import stage
from sheetmill.operators.joins import join_group_summary


def remove_repeated_lines(
    docs: DataFrame, window: int = 3, *, doc_id: str = "doc_id", text: str = "text"
) -> DataFrame:
    """Remove every run of ``window`` consecutive lines that duplicates an earlier run.

    Lines are split on line feeds and compared exactly. Occurrences are ordered by document id,
    then by line number. Windows overlap and are evaluated on the original input, not on the text
    left after removal. Windows of only blank lines are treated as formatting and never count as
    duplicates.

    Returns every input row with its deduplicated text, ``n_lines`` and ``n_removed``, overwriting
    any existing columns with these names. A text becomes empty if all its lines are removed. Null
    and empty texts have zero lines and are returned unchanged. Rows with a null id are excluded
    from deduplication and also returned unchanged. Rows that share an id are ordered by line
    number only, so duplicate rows get the same result.
    """
    if window < 1:
        raise ValueError("a window has at least one line")
    text_col = column(text)
    join_keys = {"doc_id": column(doc_id), "version": xxhash64(text_col)}
    windows = stage(
        docs.select(
            *[value.alias(key) for key, value in join_keys.items()],
            text_col.alias("text"),
        )
        .filter(col("doc_id").isNotNull())
        .select(
            *join_keys,
            inline(
                let(
                    _split_lines(col("text")),
                    lambda lines: _hash_line_windows(lines, window),
                )
            ),
        )
    )
    position = struct("doc_id", "start")
    first_occurrences = (
        windows.groupBy("high", "low")
        .agg(F.min(position).alias("first"), count("*").alias("occurrences"))
        .filter(col("occurrences") > 1)
    )
    duplicates = join_group_summary(windows, first_occurrences, ["high", "low"]).filter(
        position > col("first")
    )
    duplicate_spans = merge_spans(
        duplicates.withColumn("end", col("start") + window), list(join_keys)
    )

    def build_output_columns(match: Column) -> dict[str, Column]:
        spans = match["spans"]
        num_removed = aggregate(
            spans, lit(0), lambda acc, span: acc + span["end"] - span["start"]
        )
        deduped_text = let(
            _split_lines(text_col), lambda lines: _remove_line_spans(lines, spans)
        )
        return {
            text: when(match.isNull(), text_col).otherwise(deduped_text),
            "n_lines": when(text_col != "", F.size(_split_lines(text_col)))
            .otherwise(0)
            .cast("long"),
            "n_removed": coalesce(num_removed, lit(0)).cast("long"),
        }

    return enrich_from_lookup(docs, duplicate_spans, join_keys, build_output_columns)


def _split_lines(text: Column) -> Column:
    return split(coalesce(text, lit("")), "\n")


def _hash_line_windows(lines: Column, size: int) -> Column:
    """Return the start line and 128-bit hash (``high``, ``low``) of each non-blank window."""

    def get_window_lines(start: Column) -> list[Column]:
        return [get(lines, start + offset) for offset in range(size)]

    def is_valid_window(start: Column) -> Column:
        has_content = exists(
            array(*get_window_lines(start)), lambda line: line.rlike(r"\S")
        )
        return (start + size <= F.size(lines)) & has_content

    def hash_window(start: Column) -> Column:
        halves = (
            xxhash64(lit(half), *get_window_lines(start)).alias(half)
            for half in ("high", "low")
        )
        return struct(start.alias("start"), *halves)

    return transform(
        F.filter(sequence(lit(0), F.size(lines) - 1), is_valid_window), hash_window
    )


def _remove_line_spans(lines: Column, spans: Column) -> Column:
    """Drop the lines covered by ``spans`` and join the rest with line feeds."""
    segments = map_span_gaps(
        spans, F.size(lines), lambda start, end: F.slice(lines, start + 1, end - start)
    )
    return array_join(flatten(segments), "\n")
