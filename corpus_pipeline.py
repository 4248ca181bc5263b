"""Corpus pipeline from raw documents to training tokens: filter, dedupe, decontaminate, tokenize.

Each stage takes the session, the previous stage's output and the table directory. All stages but
the last preserve the input columns, regardless of their names, and return no rows for empty input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, size, when

from sheetmill import storage
from sheetmill.llm.byte_bpe import ByteBpe, round_trip
from sheetmill.llm.columns import sanitize_text
from sheetmill.llm.decontamination import find_leaks
from sheetmill.llm.jaccard_join import jaccard_components
from sheetmill.llm.line_dedup import remove_repeated_lines
from sheetmill.llm.quality import score_quality
from sheetmill.llm.queries import (
    THRESHOLD,
    fit_quality_model,
    read_documents,
    load_standard_ranks,
)
from sheetmill.sources.tables import read_table


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out documents rejected by the quality classifier. Without labels, all are kept.

    Null text is scored as empty text, and rows with identical text get the same result.
    """
    scored_df = score_quality(
        _rename_passthrough_columns(docs), fit_quality_model(docs, sf_dir)
    )
    return _restore_input_columns(scored_df.filter(col("quality") >= THRESHOLD), docs)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove duplicate three-line spans and drop documents that become blank as a result.

    ``n_chars`` is recomputed for modified text. Rows with no lines removed pass through unchanged,
    including rows with null or empty text and rows without an id.
    """
    is_modified = col("n_removed") > 0
    deduped_df = remove_repeated_lines(_rename_passthrough_columns(docs)).filter(
        ~is_modified | col("text").rlike(r"\S")
    )
    if "n_chars" in docs.columns:
        length = F.length("text").cast(docs.schema["n_chars"].dataType)
        deduped_df = deduped_df.withColumn(
            "n_chars", when(is_modified, length).otherwise(col("n_chars"))
        )
    return _restore_input_columns(deduped_df, docs)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest id in each cluster of near-duplicates.

    Duplicate rows are kept once. Texts with no words are not clustered and are all kept. If the
    smallest id is null or not unique, one row is kept for each distinct text with that id.
    """
    components_df = jaccard_components(_rename_passthrough_columns(docs))
    canonical_df = components_df.filter(col("doc_id").eqNullSafe(col("component_id")))
    # Only duplicate ids can leave multiple rows per cluster, so checking first may avoid a shuffle.
    if docs.groupBy("doc_id").count().filter("count > 1").count():
        linked_df = canonical_df.filter("n_links > 0").dropDuplicates(
            ["doc_id", "text"]
        )
        canonical_df = canonical_df.filter("n_links = 0").unionByName(linked_df)
    return _restore_input_columns(canonical_df, docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item. Null and empty texts are kept."""
    leaks_df = find_leaks(
        _rename_passthrough_columns(docs), read_table(spark, sf_dir, "benchmark")
    )
    return _restore_input_columns(leaks_df.filter(size("leaks") == 0), docs)


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each row, returning ``doc_id``, ``token_ids``, ``n_tokens`` and ``round_trip``.

    ``round_trip`` is true if the ids decode back to the text. Null text is encoded as empty text.
    """
    return round_trip(docs, ByteBpe(load_standard_ranks())).select(
        "doc_id",
        "token_ids",
        size("token_ids").cast("long").alias("n_tokens"),
        (col("decoded") == sanitize_text("text").cast("binary")).alias("round_trip"),
    )


STAGES = [
    ("quality", keep_good_quality),
    ("line_dedup", drop_repeated_lines),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("byte_bpe", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, materializing each output to shared storage."""
    docs = read_documents(spark, sf_dir)
    for stage_name, stage_fn in STAGES:
        staging_path = storage.new_staging_path(spark, stage_name)
        with storage.scratch_scope():
            stage_fn(spark, docs, sf_dir).write.parquet(staging_path)
        docs = spark.read.parquet(storage.escape_glob(staging_path))
    return docs


def _get_working_column_names(docs: DataFrame) -> list[str]:
    core_columns = ("doc_id", "text", "n_chars")
    return [
        name if name in core_columns else f"other_{i}"
        for i, name in enumerate(docs.columns)
    ]


def _rename_passthrough_columns(docs: DataFrame) -> DataFrame:
    """Rename passthrough columns so that operator output columns cannot overwrite them."""
    return docs.toDF(*_get_working_column_names(docs))


def _restore_input_columns(result_df: DataFrame, docs: DataFrame) -> DataFrame:
    return result_df.select(*_get_working_column_names(docs)).toDF(*docs.columns)
