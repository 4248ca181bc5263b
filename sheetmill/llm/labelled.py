"""Sampling of labelled texts for classifier training."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, xxhash64

from sheetmill.functions.columns import column
from sheetmill.llm.columns import sanitize_text


def sample_labelled_texts(
    docs: DataFrame,
    labels: DataFrame,
    label: str,
    max_labelled: int,
    doc_id: str,
    text: str,
) -> DataFrame:
    """Return ``doc_id``, ``label`` and ``text`` for up to ``max_labelled`` hash-sampled documents.

    The limit also bounds the broadcast of the sampled ids, which avoids shuffling the corpus. Null
    ids and labels other than 0 and 1 are ignored. An id with both labels resolves to 1, and an id
    with multiple texts keeps the first in sort order.
    """
    sampled_labels = (
        labels.select(
            column(doc_id).alias("doc_id"), column(label).cast("double").alias("label")
        )
        .filter(col("doc_id").isNotNull() & col("label").isin(0.0, 1.0))
        .groupBy("doc_id")
        .agg(F.max("label").cast("int").alias("label"))
        .orderBy(xxhash64("doc_id"), "doc_id")
        .limit(max_labelled)
    )
    return (
        docs.select(column(doc_id).alias("doc_id"), column(text).alias("text"))
        .join(broadcast(sampled_labels), "doc_id")
        .groupBy("doc_id", "label")
        .agg(F.min(sanitize_text("text")).alias("text"))
    )
