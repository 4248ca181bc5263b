"""Predefined jobs that run each corpus operator on a full table with standard parameters.

The data directory contains ``documents`` (doc_id, text), ``labels`` (doc_id, quality, toxic),
``benchmark`` (item_id, text) and ``embeddings`` (vec_id, embedding). Jobs whose operator produces
a new text or a long list return its digest, so that two runs can be compared cheaply.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_join, array_min, col, crc32, expr, sha2, size

from sheetmill import storage
from sheetmill.llm.byte_bpe import ByteBpe, round_trip
from sheetmill.llm.decontamination import find_leaks
from sheetmill.llm.jaccard_join import jaccard_components
from sheetmill.llm.line_dedup import remove_repeated_lines
from sheetmill.llm.multi_index import nearest_neighbours
from sheetmill.llm.pii import (
    find_personal_data,
    fit_detector,
    format_spans,
    build_weak_annotations,
)
from sheetmill.llm.pii_rules import KINDS
from sheetmill.llm.quality import QualityModel, fit_quality, score_quality
from sheetmill.llm.suffix_dedup import remove_repeated_passages
from sheetmill.llm.token_counts import UnigramModel, count_tokens
from sheetmill.llm.toxicity import fit_toxicity, score_toxicity
from sheetmill.llm.vocabulary import read_ranks
from sheetmill.sources.tables import read_table

THRESHOLD = 0.3
RANK_FILE = "byte_bpe_50k.tiktoken"

# (number of folds, index of the fold held out from training)
TOXICITY_HOLD_OUT = 4, 2
QUALITY_HOLD_OUT = 5, 0


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity with a classifier trained on 75% of the labels."""
    docs = read_documents(spark, data_dir)
    held_out = _in_fold(*TOXICITY_HOLD_OUT)
    model = fit_toxicity(docs, read_table(spark, data_dir, "labels").filter(~held_out))
    return _select_predictions(score_toxicity(docs, model), "toxicity", held_out)


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect PII per document, returning counts and a digest of rule matches, plus all spans."""
    docs = read_documents(spark, data_dir)
    pii_df = find_personal_data(docs, fit_detector(build_weak_annotations(docs)))

    def count_rule_spans(kind: str) -> Column:
        matching_spans = F.filter("rule_spans", lambda span: span["kind"] == kind)
        return size(matching_spans).cast("long").alias(f"n_{kind}")

    return pii_df.select(
        "doc_id",
        *map(count_rule_spans, KINDS),
        sha2(format_spans(col("rule_spans")), 256).alias("base_sha256"),
        format_spans(col("spans")).alias("spans"),
    )


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode each document, returning its token count and digests of both results."""
    round_trip_df = round_trip(
        read_documents(spark, data_dir), ByteBpe(load_standard_ranks()), packed=True
    )
    return round_trip_df.select(
        "doc_id",
        expr("length(token_ids) div 4").alias("n_tokens"),
        sha2("token_ids", 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def deduplicated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate passages of 50+ bytes, returning removal counts and a digest of the rest."""
    return remove_repeated_passages(read_documents(spark, data_dir)).select(
        "doc_id",
        "n_bytes",
        "n_removed",
        size("removed_spans").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top 20 neighbours by inner product for embeddings whose id is divisible by 20."""
    embeddings = read_table(spark, data_dir, "embeddings")
    return nearest_neighbours(
        embeddings, embeddings.filter(col("vec_id") % 20 == 0), k=20
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents using five-word shingles and a Jaccard threshold of 0.75."""
    components = jaccard_components(read_documents(spark, data_dir))
    return components.select("doc_id", "n_shingles", "component_id", "n_links")


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove previously seen three-line sequences from each document."""
    docs = remove_repeated_lines(read_table(spark, data_dir, "documents"))
    return docs.select("doc_id", "n_lines", "n_removed", "text")


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag contaminated documents, with the matched benchmark items and minimum edit distance."""
    docs = find_leaks(
        read_documents(spark, data_dir), read_table(spark, data_dir, "benchmark")
    )
    return docs.select(
        "doc_id",
        (size("leaks") > 0).alias("contaminated"),
        size("leaks").cast("long").alias("n_items"),
        array_join(col("leaks.item_id").cast("array<string>"), ",").alias("items"),
        array_min("leaks.edits").alias("least_edits"),
    )


def unigram_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's tokens with a unigram model of the standard vocabulary."""
    model = UnigramModel.from_ranks(load_standard_ranks())
    counts_df = count_tokens(read_documents(spark, data_dir), model)
    return counts_df.select("doc_id", "n_pre_tokens", "n_tokens", "log_probability")


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality with a classifier trained on 80% of the labels."""
    docs = read_documents(spark, data_dir)
    scored_df = score_quality(docs, fit_quality_model(docs, data_dir))
    return _select_predictions(scored_df, "quality", _in_fold(*QUALITY_HOLD_OUT))


def fit_quality_model(docs: DataFrame, data_dir: str) -> QualityModel:
    """Train the quality classifier for ``docs``, excluding the held-out labels."""
    labels = read_table(docs.sparkSession, data_dir, "labels")
    return fit_quality(docs, labels.filter(~_in_fold(*QUALITY_HOLD_OUT)))


def load_standard_ranks(tokenizer_dir: str | None = None) -> dict[bytes, int]:
    """Load the vocabulary from ``tokenizer_dir``, which defaults to ``$TOKENIZER_DIR``."""
    tokenizer_dir = tokenizer_dir or os.environ.get("TOKENIZER_DIR")
    if not tokenizer_dir:
        raise RuntimeError(f"set TOKENIZER_DIR to the folder that holds {RANK_FILE}")
    return read_ranks(storage.join(tokenizer_dir, RANK_FILE))


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the documents, repartitioning a single file since it may have only one row group."""
    docs = read_table(spark, data_dir, "documents")
    if len(docs.inputFiles()) == 1:
        return docs.repartition(spark.sparkContext.defaultParallelism)
    return docs


def _in_fold(num_folds: int, fold: int) -> Column:
    """Return whether a row's ``doc_id`` hashes to the given fold. Null ids are in no fold."""
    return (crc32(col("doc_id").cast("string")) % num_folds).eqNullSafe(fold)


def _select_predictions(
    scored_df: DataFrame, score_col: str, held_out: Column
) -> DataFrame:
    predicted = (col(score_col) >= THRESHOLD).cast("int")
    return scored_df.select(
        "doc_id",
        held_out.alias("held_out"),
        col(score_col).alias("score"),
        predicted.alias("predicted"),
    )
