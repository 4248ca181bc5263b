"""Tests for exact substring deduplication against a brute-force reference."""

from __future__ import annotations

import hashlib
import random
import re

import pytest

from sheetmill.llm import queries
from sheetmill.llm.seed_ranks import SHARD_POSITIONS
from sheetmill.llm.suffix_dedup import remove_repeated_passages
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    sort_rows,
    prose,
    collect_results,
    replace_random_words,
    read_table_rows,
)
from tests.support.compare import assert_rows_equal


def reference_substring_dedup(rows: list[tuple], min_length: int):
    """Yield each row's ID, byte count, removed byte count, removed spans and retained bytes."""
    encoded_docs = [(doc_id, (text or "").encode()) for doc_id, text in rows]
    first_doc_ids = {}
    for doc_id, content in sorted(row for row in encoded_docs if row[0] is not None):
        for offset in range(len(content) - min_length + 1):
            first_doc_ids.setdefault(content[offset : offset + min_length], doc_id)
    for doc_id, content in encoded_docs:
        removal_mask = bytearray(len(content))
        for offset in range(0 if doc_id is None else len(content) - min_length + 1):
            if first_doc_ids[content[offset : offset + min_length]] < doc_id:
                removal_mask[offset : offset + min_length] = b"x" * min_length
        retained = bytes(
            byte
            for byte, is_removed in zip(content, removal_mask, strict=True)
            if not is_removed
        )
        spans = [match.span() for match in re.finditer(b"x+", removal_mask)]
        yield doc_id, len(content), len(content) - len(retained), spans, retained


def assert_matches_reference(spark, rows, min_length, **options):
    deduped_df = remove_repeated_passages(
        make_documents_df(spark, rows), min_length, **options
    )
    actual = collect_results(
        deduped_df, "doc_id", "n_bytes", "n_removed", "removed_spans", "kept"
    )
    actual = [(*row[:3], list(map(tuple, row[3])), row[4]) for row in actual]
    assert sort_rows(actual) == sort_rows(reference_substring_dedup(rows, min_length))


def test_handles_duplicates_shared_passages_and_edge_case_rows(spark):
    rng = random.Random(0)
    original = prose(rng, 300)
    passage = prose(rng, 60)
    digits = "0123456789" * 5
    texts = [
        replace_random_words(rng, original, n_edits) for n_edits in (9, 0, 0, 1, 3, 40)
    ]
    texts += [
        f"{prose(rng, 20)} {passage[n:]} {prose(rng, n)}" for n in range(0, 90, 9)
    ]
    texts += [digits, f"x{digits}y", f"x{digits[:49]}y", "é" * 60, "è" + "é" * 40 + "ê"]
    texts += [
        *EDGE_CASE_TEXTS,
        "b" + "a" * 500,
        "ha " * 400,
        "ha " * 30,
        prose(rng, 30) * 3,
    ]
    rows = [
        *enumerate(texts, -2),
        (None, original),
        (-2, texts[0]),
        (-2, original + passage),
    ]
    assert_matches_reference(spark, rows, 50)


@pytest.mark.parametrize(("length", "seed"), [(11, 1), (1, 1), (16, 9)])
def test_binary_alphabet_texts_match_reference(spark, length, seed):
    rng = random.Random(length)
    texts = ["".join(rng.choices("ab", k=rng.randint(0, 300))) for _ in range(25)]
    assert_matches_reference(spark, list(enumerate(texts)), length, seed=seed)


def test_removes_duplicate_spanning_shard_boundary(spark):
    filler = random.Random(0).randbytes(SHARD_POSITIONS // 2 + 100).hex()
    start = SHARD_POSITIONS - 15
    assert_matches_reference(
        spark, [(1, filler), (2, f"<{filler[start : start + 50]}>")], 50
    )


@pytest.mark.parametrize("rows", [[], [(1, prose(random.Random(0), 99)), (2, "short")]])
def test_input_without_duplicates_is_unchanged(spark, rows):
    assert_matches_reference(spark, rows, 50)


def test_sample_corpus_matches_reference(spark, corpus_dir):
    rows = read_table_rows(corpus_dir, "documents", "doc_id", "text")
    expected = [
        (*id_and_counts, len(spans), hashlib.sha256(retained).hexdigest())
        for *id_and_counts, spans, retained in reference_substring_dedup(rows, 50)
    ]
    assert_rows_equal(queries.deduplicated_passages(spark, corpus_dir), expected)
