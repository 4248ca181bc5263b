"""Grouped aggregation driven by a specification such as ``{"amount": ["sum", "mean"]}``."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping, Sequence
from typing import Any, NamedTuple

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.functions import ceil, col, count, expr, spark_partition_id, xxhash64
from pyspark.sql.types import DecimalType, DoubleType

from sheetmill.functions.cells import nan_to_null_sql
from sheetmill.functions.columns import column, has_exact_equality, require_columns
from sheetmill.operators.joins import null_safe_join
from sheetmill.operators.ordered import add_prefix_sum
from sheetmill.operators.python_reducers import (
    Reduction,
    infer_result_types,
    series_aggregate,
)
from sheetmill.operators.reducers import (
    NAMED_REDUCERS,
    RankReducer,
    RankContext,
    Reducer,
    SeriesReducer,
    ValueContext,
)
from sheetmill.session import ship_package
from sheetmill.storage import materialize_with_metrics

AnyReducer = Reducer | RankReducer | SeriesReducer
ReducerSpec = str | AnyReducer | Callable[[pd.Series], Any]
AggregationSpec = Mapping[str, ReducerSpec | Sequence[ReducerSpec]]


class Measure(NamedTuple):
    """An output column, defined by its name, source column and reducer."""

    name: str
    source: str
    reducer: AnyReducer


def parse_measures(spec: AggregationSpec) -> list[Measure]:
    """Parse ``spec`` into measures named ``<column>_<reducer>``, or ``<column>`` if it has no lists.

    Multiple lambdas on the same column are numbered: ``lambda_0``, ``lambda_1``.
    """
    has_lists = any(isinstance(entry, (list, tuple)) for entry in spec.values())
    measures = []
    for source, entry in spec.items():
        reducers = list(
            map(
                _resolve_reducer, entry if isinstance(entry, (list, tuple)) else [entry]
            )
        )
        lambda_indices = [
            i for i, reducer in enumerate(reducers) if reducer.name == "lambda"
        ]
        for i, reducer in enumerate(reducers):
            suffix = (
                f"_{lambda_indices.index(i)}"
                if i in lambda_indices and len(lambda_indices) > 1
                else ""
            )
            name = f"{source}_{reducer.name}{suffix}" if has_lists else source
            measures.append(Measure(name, source, reducer))
    return measures


def aggregate(
    df: DataFrame,
    group_by: str | Sequence[str],
    spec: AggregationSpec,
    order_by: str | None = None,
    dropna: bool = True,
    sort: bool = False,
) -> DataFrame:
    """Return one row per group, with the grouping keys and a column for each reducer in ``spec``.

    A reducer is a name from ``NAMED_REDUCERS``, a reducer object, or a function of a pandas Series.
    ``order_by`` names a unique column that orders rows for order-sensitive reducers like 'first'.
    Rows with a missing key are dropped unless ``dropna`` is false; ``sort`` sorts groups by key.
    """
    keys = [group_by] if isinstance(group_by, str) else list(group_by)
    measures = parse_measures(spec)
    output_columns = [*keys, *[measure.name for measure in measures]]
    require_columns(df, [*keys, *spec, *filter(None, [order_by])])
    if not keys or not measures or len(set(output_columns)) < len(output_columns):
        raise ValueError(
            f"need keys and reducers that give distinct column names, not {output_columns}"
        )

    clean_df = df.withColumns(
        {name: expr(nan_to_null_sql(df.schema[name])) for name in [*keys, *spec]}
    )
    for key in keys if dropna else ():
        clean_df = clean_df.where(column(key).isNotNull())

    result = _aggregate_by_expression(clean_df, keys, measures, order_by)
    agg_dfs = [
        *_aggregate_by_rank(clean_df, keys, measures),
        *_aggregate_by_function(clean_df, keys, measures, order_by),
    ]
    if all(
        isinstance(m.reducer, SeriesReducer) for m in measures
    ) and has_exact_equality(clean_df, keys):
        # Python reducers return a row for every group, so skip the extra scan for the group keys.
        result = agg_dfs.pop()
    for agg_df in agg_dfs:
        if dropna:
            result = result.join(agg_df, keys, "left")
        else:
            result = null_safe_join(result, agg_df, keys, "left")
    result = result.select(*map(column, output_columns))
    return (
        result.orderBy(*[column(key).asc_nulls_last() for key in keys])
        if sort
        else result
    )


def _resolve_reducer(spec: ReducerSpec) -> AnyReducer:
    if isinstance(spec, AnyReducer):
        return spec
    if callable(spec):
        return SeriesReducer(getattr(spec, "__name__", "custom").strip("<>"), spec)
    if spec not in NAMED_REDUCERS:
        raise ValueError(
            f"unknown reducer {spec!r}; the names are {sorted(NAMED_REDUCERS)}"
        )
    return NAMED_REDUCERS[spec]


def _aggregate_by_expression(
    df: DataFrame, keys: list[str], measures: list[Measure], order_by: str | None
) -> DataFrame:
    order_args = (column(order_by), df.schema[order_by].dataType) if order_by else ()
    agg_exprs = [
        reducer.build(
            ValueContext(column(source), df.schema[source].dataType, *order_args)
        ).alias(name)
        for name, source, reducer in measures
        if isinstance(reducer, Reducer)
    ]
    return df.groupBy(*map(column, keys)).agg(count("*").alias("_rows"), *agg_exprs)


def _aggregate_by_rank(
    df: DataFrame, keys: list[str], measures: list[Measure]
) -> Iterator[DataFrame]:
    """Compute value counts for all columns in one scan, ranking each once for all its reducers."""
    rank_measures = [
        measure for measure in measures if isinstance(measure.reducer, RankReducer)
    ]
    value_aliases = {
        measure.source: f"_value_{i}" for i, measure in enumerate(rank_measures)
    }
    if not value_aliases:
        return
    key_aliases = [f"_key_{i}" for i in range(len(keys))]
    grouping_sets = [[*key_aliases, value_col] for value_col in value_aliases.values()]
    value_counts_df, row_counts = materialize_with_metrics(
        df.select(*map(column, [*keys, *value_aliases]))
        .toDF(*key_aliases, *value_aliases.values())
        .groupingSets(grouping_sets, *key_aliases, *value_aliases.values())
        .agg(count("*").alias("copies")),
        **{value_col: count(value_col) for value_col in value_aliases.values()},
    )
    for source, value_col in value_aliases.items():
        distinct_df = value_counts_df.select(*key_aliases, value_col, "copies").where(
            col(value_col).isNotNull()
        )
        ranked_df = add_prefix_sum(
            distinct_df, key_aliases, [value_col], "copies", row_counts[value_col]
        )
        context = RankContext(*map(col, (value_col, "copies", "before", "overall")))
        agg_exprs = [
            m.reducer.build(context).alias(m.name)
            for m in rank_measures
            if m.source == source
        ]
        yield ranked_df.groupBy(*key_aliases).agg(*agg_exprs).withColumnsRenamed(
            dict(zip(key_aliases, keys))
        )


def _aggregate_by_function(
    df: DataFrame, keys: list[str], measures: list[Measure], order_by: str | None
) -> Iterator[DataFrame]:
    """Run Python reducers separately, since they cannot share an aggregation with built-in ones."""
    single_stage_reductions, double_casts = [], {}
    for name, source, reducer in measures:
        if not isinstance(reducer, SeriesReducer):
            continue
        ship_package(df.sparkSession)
        partial_type, return_type = infer_result_types(
            reducer, df.select(column(source))
        )
        value_col = source
        if (
            isinstance(df.schema[source].dataType, DecimalType)
            and return_type == DoubleType()
        ):
            value_col = f"_double_{source}"
            double_casts[value_col] = column(source).cast("double")
        if reducer.combine is None:
            single_stage_reductions.append(
                Reduction(
                    name, value_col, reducer.function, return_type, reducer.of_nothing
                )
            )
            continue
        partial_reduction = Reduction(
            "_partial", value_col, reducer.function, partial_type
        )
        final_reduction = Reduction(
            name, "_partial", reducer.combine, return_type, reducer.of_nothing
        )
        salted_df = _salt_groups(df, keys, order_by, reducer.piece_size).withColumns(
            double_casts
        )
        partials_df = series_aggregate(
            salted_df, [*keys, "_piece"], [partial_reduction]
        )
        yield series_aggregate(partials_df, keys, [final_reduction], "_piece")
    if single_stage_reductions:
        yield series_aggregate(
            df.withColumns(double_casts), keys, single_stage_reductions, order_by
        )


def _salt_groups(
    df: DataFrame, keys: list[str], order_by: str | None, bucket_size: int
) -> DataFrame:
    """Add a ``_piece`` salt that splits each group into buckets of about ``bucket_size`` rows.

    Without a unique column, duplicate rows are distinguished by partition ID, which is stable
    across retries.
    """
    bucket_counts_df = df.groupBy(*map(column, keys)).agg(
        ceil(count("*") / bucket_size).alias("_pieces")
    )
    hash_columns = [order_by] if order_by else [*df.columns, spark_partition_id()]
    hashed_df = df.withColumn("_piece", xxhash64(*map(column, hash_columns)))
    joined_df = null_safe_join(
        hashed_df, bucket_counts_df.where("_pieces > 1").hint("rebalance"), keys, "left"
    )
    return joined_df.withColumn("_piece", expr("pmod(_piece, nvl(_pieces, 1))"))
