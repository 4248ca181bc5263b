"""Per-stage and end-to-end tests for the corpus pipeline."""

from __future__ import annotations

import random

import pytest
from pyspark.sql.functions import length, lit

import corpus_pipeline
from sheetmill.llm.byte_bpe import ByteBpe, decode
from sheetmill.llm.queries import load_standard_ranks
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    sort_rows,
    prose,
    collect_results,
    replace_random_words,
    read_table_rows,
)

OUTPUT_COLUMNS = (
    "quality",
    "n_removed",
    "component_id",
    "n_links",
    "leaks",
    "token_ids",
)


def make_docs_with_output_columns(spark, rows):
    docs_df = make_documents_df(spark, rows).withColumn(
        "n_chars", length("text").cast("long")
    )
    return docs_df.withColumns({name: lit("given") for name in OUTPUT_COLUMNS})


@pytest.mark.parametrize(("name", "apply"), corpus_pipeline.STAGES)
def test_stages_handle_edge_case_rows_and_empty_input(spark, sample_dir, name, apply):
    docs_df = make_docs_with_output_columns(
        spark, [*enumerate(EDGE_CASE_TEXTS), (None, "x"), (3, "x")]
    )
    result_df = apply(spark, docs_df, sample_dir)
    if name == corpus_pipeline.STAGES[-1][0]:
        assert [row.round_trip for row in result_df.collect()] == [True] * 8
    else:
        assert result_df.dtypes == docs_df.dtypes
        assert set(result_df.collect()) <= set(docs_df.collect())
    assert apply(spark, docs_df.limit(0), sample_dir).collect() == []


def test_line_dedup_updates_length_and_drops_emptied_documents(spark, sample_dir):
    rows = [(1, "a\nb\nc"), (2, "a\nb\nc"), (3, "own\na\nb\nc"), (4, ""), (5, None)]
    deduped_df = corpus_pipeline.drop_repeated_lines(
        spark, make_docs_with_output_columns(spark, rows), sample_dir
    )
    expected = [(1, "a\nb\nc", 5), (3, "own", 3), (4, "", 0), (5, None, None)]
    assert collect_results(deduped_df, "doc_id", "text", "n_chars") == expected


def test_keeps_one_document_per_near_duplicate_cluster(spark, sample_dir):
    rng = random.Random(0)
    text = prose(rng, 200)
    other_text = prose(rng, 200)
    expected = [(1, text), (3, other_text), (4, ""), (5, ""), (None, "no id")]
    rows = [
        *expected,
        (1, text),
        (2, replace_random_words(rng, text, 2)),
        (None, other_text),
        (None, "no id"),
    ]
    deduped_df = corpus_pipeline.drop_near_duplicates(
        spark, make_docs_with_output_columns(spark, rows), sample_dir
    )
    assert collect_results(deduped_df, "doc_id", "text") == sort_rows(expected)


def test_pipeline_end_to_end(spark, corpus_dir):
    tokens_df = corpus_pipeline.run(spark, corpus_dir)
    rows = decode(tokens_df, ByteBpe(load_standard_ranks())).collect()
    output_texts = {row.doc_id: row.decoded.decode() for row in rows}
    input_texts = dict(read_table_rows(corpus_dir, "documents", "doc_id", "text"))
    low_quality_ids = {
        doc_id
        for doc_id, quality in read_table_rows(
            corpus_dir, "labels", "doc_id", "quality"
        )
        if not quality
    }
    benchmark_items = [
        text for text, in read_table_rows(corpus_dir, "benchmark", "text")
    ]

    assert all(row.round_trip and row.n_tokens == len(row.token_ids) for row in rows)
    assert (
        0.65 * len(input_texts)
        < len(output_texts)
        == len(rows)
        == len(set(output_texts.values()))
    )
    assert len(low_quality_ids & output_texts.keys()) <= 0.05 * len(low_quality_ids)
    assert not any(
        item in text for item in benchmark_items for text in output_texts.values()
    )
    assert all(
        set(text.split("\n")) <= set(input_texts[doc_id].split("\n"))
        for doc_id, text in output_texts.items()
    )
