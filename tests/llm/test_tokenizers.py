"""Tests for byte-level BPE against tiktoken, and unigram counts against brute-force segmentation."""

from __future__ import annotations

import hashlib
import random
import struct
from functools import cache

import pyarrow as pa
import pytest
import regex
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from sheetmill.llm import queries
from sheetmill.llm.byte_bpe import ByteBpe, decode, encode, round_trip
from sheetmill.llm.perfect_hash import PerfectHash
from sheetmill.llm.token_counts import UnigramModel, count_tokens
from sheetmill.llm.vocabulary import SPLIT_PATTERN
from sheetmill.session import create_local_df
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    sort_rows,
    prose,
    collect_results,
    read_table_rows,
)
from tests.support.compare import assert_rows_equal

TOKEN_SCORES = {
    b"a": -1,
    b"b": -1,
    b"ab": -2,
    b"ba": -1.5,
    b"aab": -2.5,
    b" a": -3.0,
    b"bbbb": -4.5,
}


@cache
def tokenizers() -> tuple[ByteBpe, tiktoken.Encoding]:
    ranks = queries.load_standard_ranks()
    reference = tiktoken.Encoding(
        "own", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    return ByteBpe(ranks), reference


@given(st.sets(st.binary(max_size=4), max_size=200), st.binary(max_size=5))
@settings(deadline=None)
def test_perfect_hash_is_minimal_and_rejects_unknown_keys(keys, probe_key):
    mapping = {key: i for i, key in enumerate(keys)}
    table = PerfectHash(mapping)
    assert sorted(map(table.slot, keys)) == list(range(len(keys)))
    assert [table.get(key) for key in [*keys, probe_key]] == [
        *mapping.values(),
        mapping.get(probe_key),
    ]


@given(st.text() | st.text("ab 's\n\t1é!\x1c\x85\xa0"))
@settings(deadline=None, max_examples=300, derandomize=True)
def test_encoding_matches_tiktoken(text):
    tokenizer, reference = tokenizers()
    assert tokenizer.encode(pa.array([text])).to_pylist() == [
        reference.encode_ordinary(text)
    ]


def test_edge_case_rows_round_trip(spark):
    tokenizer, reference = tokenizers()
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, "<|endoftext|> it's"),
        (7, "twice"),
        (7, "twice"),
    ]
    docs_df = make_documents_df(spark, rows)
    expected = [
        (doc_id, reference.encode_ordinary(text or ""), (text or "").encode())
        for doc_id, text in rows
    ]
    for decoded_df in (
        decode(encode(docs_df, tokenizer), tokenizer),
        round_trip(docs_df, tokenizer),
    ):
        assert collect_results(
            decoded_df, "doc_id", "token_ids", "decoded"
        ) == sort_rows(expected)
    assert (
        decode(encode(make_documents_df(spark, []), tokenizer), tokenizer).collect()
        == []
    )


def test_unknown_token_ids_decode_to_null(spark):
    token_id_lists = [[0], None, [0, None], [-1], [10**6], [127]]
    token_ids_df = create_local_df(spark, zip(token_id_lists), "token_ids array<int>")
    decoded = [row.decoded for row in decode(token_ids_df, tokenizers()[0]).collect()]
    assert decoded == [b"!", b"", None, None, None, b"\xc3"]


def test_vocabulary_must_cover_all_bytes():
    with pytest.raises(ValueError, match="256"):
        ByteBpe({b"a": 0})


def test_sample_corpus_digests_match_tiktoken(spark, corpus_dir):
    def build_expected_row(doc_id, text):
        token_ids = tokenizers()[1].encode_ordinary(text)
        packed = struct.pack(f"<{len(token_ids)}I", *token_ids)
        return (
            doc_id,
            len(token_ids),
            *(hashlib.sha256(x).hexdigest() for x in (packed, text.encode())),
        )

    rows = read_table_rows(corpus_dir, "documents", "doc_id", "text")
    assert_rows_equal(
        queries.bpe_round_trip(spark, corpus_dir),
        [build_expected_row(*row) for row in rows],
    )


def enumerate_segmentations(word: bytes):
    if not word:
        yield 0.0, 0
    for prefix_length in range(1, len(word) + 1):
        score = TOKEN_SCORES.get(
            word[:prefix_length], -14.5 if prefix_length == 1 else None
        )
        if score is not None:
            yield from (
                (cost - score, count + 1)
                for cost, count in enumerate_segmentations(word[prefix_length:])
            )


def by_all_cuts(text: str) -> tuple[int, int, float]:
    best = [
        min(enumerate_segmentations(word.encode()))
        for word in regex.findall(SPLIT_PATTERN, text)
    ]
    return (
        len(best),
        sum(count for _, count in best),
        0.0 - sum(cost for cost, _ in best),
    )


@given(st.lists(st.text("aab bé", max_size=12), max_size=8), st.sampled_from([4, 1000]))
@settings(deadline=None)
def test_prefix_caching_does_not_change_counts(texts, trie_nodes):
    model = UnigramModel(TOKEN_SCORES, trie_nodes=trie_nodes)
    assert list(map(model.measure, texts)) == list(map(by_all_cuts, texts))


def test_counts_tokens_in_edge_case_rows(spark):
    rows = [
        *enumerate(EDGE_CASE_TEXTS[:-1]),
        (None, "ab"),
        *[(8, prose(random.Random(1), 20))] * 2,
    ]
    expected = [(doc_id, *by_all_cuts(text or "")) for doc_id, text in rows]
    docs_df = make_documents_df(spark, [*rows, (9, "ba" * 50_000)])
    counts_df = count_tokens(
        docs_df.withColumn("n_tokens", docs_df.text), UnigramModel(TOKEN_SCORES)
    )
    actual = collect_results(
        counts_df, "doc_id", "n_pre_tokens", "n_tokens", "log_probability"
    )
    assert actual == sort_rows([*expected, (9, 1, 50_000, -75_000.0)])
    assert (
        count_tokens(make_documents_df(spark, []), UnigramModel(TOKEN_SCORES)).collect()
        == []
    )


def test_unigram_counts_approximate_bpe_counts(spark, sample_dir):
    texts = dict(read_table_rows(sample_dir, "documents", "doc_id", "text"))
    unigram_counts = queries.unigram_token_counts(spark, sample_dir).collect()
    assert sorted(row.doc_id for row in unigram_counts) == sorted(texts)
    bpe_token_count = sum(
        len(tokenizers()[1].encode_ordinary(text)) for text in texts.values()
    )
    assert sum(row.n_tokens for row in unigram_counts) == pytest.approx(
        bpe_token_count, rel=0.03
    )
