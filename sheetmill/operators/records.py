"""Convert key-value records to DataFrames."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_position, get, map_keys, map_values, reverse
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import MapType

from sheetmill.functions.columns import column


def spread_entries(
    records: DataFrame,
    columns: Sequence[str],
    entries: str = "entries",
    keep: Sequence[str] = (),
) -> DataFrame:
    """Pivot key-value entries into ``columns``, in that order, after the ``keep`` columns.

    ``entries`` is a map or an array of ``name``/``value`` structs. Names must match exactly.
    Duplicate names take the last value, missing names yield null, and unlisted names are dropped.
    """
    entries_col = column(entries)
    if isinstance(records.schema[entries].dataType, MapType):
        names = map_keys(entries_col)
        values = map_values(entries_col)
    else:
        names = reverse(entries_col["name"])
        values = reverse(entries_col["value"])
    passthrough_cols = [column(name) for name in keep]
    value_cols = [
        get("_values", array_position("_names", name).cast("int") - 1).alias(name)
        for name in columns
    ]
    arrays_df = records.select(
        *passthrough_cols, names.alias("_names"), values.alias("_values")
    )
    return arrays_df.select(*passthrough_cols, *value_cols)


def table_from_dicts(
    spark: SparkSession, records: Iterable[Mapping[str, Any]], columns: Sequence[str]
) -> DataFrame:
    """Create a DataFrame with ``columns`` from in-memory records, inferring the types."""
    records = list(records)
    table = pa.table(
        {name: [record.get(name) for record in records] for name in columns}
    )
    fields = [
        f.with_type(pa.string()) if pa.types.is_null(f.type) else f
        for f in table.schema
    ]
    table = table.cast(pa.schema(fields))
    return spark.createDataFrame(
        table, from_arrow_schema(table.schema, prefer_timestamp_ntz=True)
    )
