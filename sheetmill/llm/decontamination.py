"""Benchmark decontamination: detect exact and approximate matches of items in documents."""

from __future__ import annotations

from collections import defaultdict
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    collect_set,
    inline,
    lit,
    octet_length,
    pmod,
    sort_array,
    struct,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from sheetmill.functions.columns import column
from sheetmill.llm.columns import fingerprint, sanitize_text, enrich_from_lookup
from sheetmill.llm.edit_search import EditIndex, normalize
from sheetmill.llm.staging import stage
from sheetmill.llm.tasks import make_batch_udf

_BYTES_PER_ID = 16


def find_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    edit_share: float = 0.1,
    target_recall: float = 0.95,
    *,
    index_bytes: int = 1 << 20,
    text: str = "text",
    item_id: str = "item_id",
    item_text: str = "text",
) -> DataFrame:
    """Add a ``leaks`` column with the ``item_id`` and ``edits`` of each item found in the text.

    The full text is searched, ignoring case and ASCII punctuation. An item matches if its
    byte-level edit distance to some substring is at most ``edit_share`` of the item's length.
    Every match is verified exactly. Exact matches that start at a word boundary are always found;
    matches at the maximum edit distance are found with probability ``target_recall``. See
    :mod:`edit_search`.

    An index of up to ``index_bytes`` of items is broadcast, so the corpus is not shuffled. A
    larger benchmark is split into shards of that size, with one corpus scan per shard.

    Null and empty texts have no leaks, and items without letters or digits never match. Duplicate
    items are reported once per id, including a null id. Duplicate rows each get a result. An
    existing ``leaks`` column is overwritten, and all other columns are preserved.
    """
    if not (0 <= edit_share < 0.5 and 0 < target_recall < 1):
        raise ValueError(
            "the share of edits lies in [0, 0.5), and the recall in (0, 1)"
        )
    items = benchmark.select(
        column(item_id).alias("item_id"), sanitize_text(item_text).alias("text")
    )
    total_bytes = items.agg(F.sum(octet_length("text") + _BYTES_PER_ID)).first()[0] or 0
    num_shards = total_bytes // index_bytes + 1

    def match_shard(shard: int) -> Column:
        shard_items = items.where(
            pmod(xxhash64("item_id", "text"), lit(num_shards)) == shard
        )
        return _match_benchmark_items(
            shard_items.distinct(), sanitize_text(text), edit_share, target_recall
        )

    if num_shards == 1:
        return docs.withColumn("leaks", sort_array(array_distinct(match_shard(0))))
    key = fingerprint(sanitize_text(text))
    hits = (
        stage(docs.select(key.alias("key"), inline(match_shard(shard))))
        for shard in range(num_shards)
    )
    leaks_agg = sort_array(collect_set(struct("item_id", "edits"))).alias("leaks")
    lookup = reduce(DataFrame.union, hits).groupBy("key").agg(leaks_agg)
    return enrich_from_lookup(
        docs,
        lookup,
        {"key": key},
        lambda match: {"leaks": coalesce(match["leaks"], array())},
    )


def _match_benchmark_items(
    items: DataFrame, text: Column, edit_share: float, target_recall: float
) -> Column:
    """Return an array column of the items found in ``text``. ``items`` must fit on the driver."""
    id_type = items.schema["item_id"].dataType.simpleString()
    return_type = f"array<struct<item_id: {id_type}, edits: int>>"
    arrow_type = to_arrow_type(DataType.fromDDL(return_type))
    ids_by_text = defaultdict(list)
    for row in items.collect():
        ids_by_text[normalize(row.text)].append(row.item_id)
    patterns = sorted(filter(None, ids_by_text))
    if not patterns:
        return array().cast(return_type)

    def search_batch(model: tuple[EditIndex, list[list]], texts: pa.Array) -> pa.Array:
        index, item_ids = model
        leaks = [
            [
                (id_, edits)
                for item_idx, edits in matches.items()
                for id_ in item_ids[item_idx]
            ]
            for matches in index.search(texts)
        ]
        return pa.array(leaks, arrow_type)

    model = EditIndex(patterns, edit_share, target_recall), [
        ids_by_text[pattern] for pattern in patterns
    ]
    return make_batch_udf(items, model, search_batch, return_type)(text)
