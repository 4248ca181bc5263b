"""Column expressions and joins shared by the corpus operators. None of them uses a Python UDF."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    coalesce,
    col,
    collect_list,
    concat,
    lag,
    lead,
    lit,
    make_valid_utf8,
    sha2,
    sort_array,
    substring,
    transform,
    unhex,
    when,
    zip_with,
)

from sheetmill.functions.columns import column


def sanitize_text(col_name: str) -> Column:
    """Replace null with an empty string and invalid UTF-8 with U+FFFD so Python can decode it."""
    return make_valid_utf8(coalesce(column(col_name), lit("")))


def fingerprint(value: Column) -> Column:
    """Return a 16-byte hash of a text for use as a join or grouping key."""
    return unhex(substring(sha2(value, 256), 1, 32))


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once even if array functions reuse it."""
    return transform(array(value), lambda x: body(x))[0]


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column in ``df``."""
    existing_names = {col_name.lower() for col_name in df.columns}
    name = f"_{name}"
    while name in existing_names:
        name = f"_{name}"
    return name


def expand_struct(df: DataFrame, struct: Column) -> DataFrame:
    """Add each field of ``struct`` as a top-level column, replacing any column of the same name."""
    struct_col = unique_column_name(df, "fields")
    struct_df = df.withColumn(struct_col, struct)
    fields = struct_df.schema[struct_col].dataType.names
    return struct_df.withColumns(
        {field: col(struct_col)[field] for field in fields}
    ).drop(struct_col)


def enrich_from_lookup(
    docs: DataFrame,
    lookup_df: DataFrame,
    join_keys: dict[str, Column],
    derive_columns: Callable[[Column], dict[str, Column]],
) -> DataFrame:
    """Left join ``docs`` to ``lookup_df`` and add the columns returned by ``derive_columns``.

    ``lookup_df`` must have one row per key, and ``join_keys`` maps each of its key columns to an
    expression on ``docs``. ``derive_columns`` receives the matching row as a struct, or null if
    unmatched. The join is structured so that adaptive query execution can split skewed keys.
    """
    key_aliases = {key: unique_column_name(docs, f"key_{key}") for key in join_keys}
    match_col = unique_column_name(docs, "match")
    keyed_df = docs.withColumns(
        {key_aliases[key]: value for key, value in join_keys.items()}
    )
    lookup_struct_df = lookup_df.select(*join_keys, F.struct("*")).toDF(
        *key_aliases.values(), match_col
    )
    joined_df = keyed_df.join(
        lookup_struct_df.hint("rebalance"), list(key_aliases.values()), "left"
    )
    return joined_df.withColumns(derive_columns(col(match_col))).drop(
        match_col, *key_aliases.values()
    )


def merge_spans(spans_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Merge overlapping or adjacent [``start``, ``end``) intervals for each key.

    No interval may be strictly contained in another. The result has one row per key, with the
    sorted, merged intervals in ``spans``.
    """
    window = Window.partitionBy(*keys).orderBy("start", "end")
    start, end = col("start"), col("end")
    is_span_start = coalesce(start > lag(end).over(window), lit(True))
    is_span_end = coalesce(lead(start).over(window) > end, lit(True))
    return (
        spans_df.select(
            *keys,
            when(is_span_start, start).alias("start"),
            when(is_span_end, end).alias("end"),
        )
        .groupBy(*keys)
        .agg(
            *[
                sort_array(collect_list(bound)).alias(bound)
                for bound in ("start", "end")
            ]
        )
        .select(*keys, arrays_zip("start", "end").alias("spans"))
    )


def map_span_gaps(
    spans: Column, size: Column, func: Callable[[Column, Column], Column]
) -> Column:
    """Apply ``func(start, end)`` to each gap in [0, ``size``) left by the sorted ``spans``."""
    starts = concat(array(lit(0)), spans["end"])
    ends = concat(spans["start"], array(size))
    return zip_with(starts, ends, lambda start, end: func(start, end))
