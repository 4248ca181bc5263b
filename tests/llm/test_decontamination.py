"""Tests for benchmark leak detection. The items and the typos in their copies are synthetic."""

from __future__ import annotations

import random

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from sheetmill.llm import queries
from sheetmill.llm.decontamination import find_leaks
from sheetmill.llm.edit_search import EditIndex, least_edits, normalize
from sheetmill.session import create_local_df
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    sort_rows,
    prose,
    collect_results,
    read_table_rows,
)

BENCHMARK_SCHEMA = "item_id long, text string"


def reference_edit_distance(item: bytes, window: bytes) -> int:
    row = [0] * (len(window) + 1)
    for i, item_byte in enumerate(item, 1):
        prev_row, row = row, [i]
        for j, window_byte in enumerate(window):
            row.append(
                min(
                    row[-1] + 1,
                    prev_row[j + 1] + 1,
                    prev_row[j] + (item_byte != window_byte),
                )
            )
    return min(row)


def inject_typos(rng: random.Random, text: str, num_typos: int) -> str:
    for _ in range(num_typos):
        pos = rng.randrange(len(text))
        text = text[:pos] + rng.choice(["", "z", "z" + text[pos]]) + text[pos + 1 :]
    return text


@given(st.text("abc", min_size=1, max_size=70), st.text("abc", max_size=90))
@settings(deadline=None, max_examples=300)
def test_bit_parallel_distance_matches_dynamic_programming(item, window):
    assert least_edits(item.encode(), window.encode()) == reference_edit_distance(
        item.encode(), window.encode()
    )


def test_search_meets_recall_target_with_exact_distances():
    rng = random.Random(0)
    items = [prose(rng, rng.randint(12, 25)) for _ in range(30)]
    index = EditIndex([normalize(item) for item in items], 0.1, 0.95)
    noisy_copies = [
        inject_typos(rng, item, rng.randint(0, len(item) // 6)) for item in items * 6
    ]
    texts = [f"{prose(rng, 5)} {copy} {prose(rng, 5)}" for copy in noisy_copies]
    num_expected = num_missed = 0
    for i, matches in enumerate(index.search(pa.array(texts))):
        item = normalize(items[i % 30])
        distance = reference_edit_distance(item, normalize(texts[i]))
        expected = {i % 30: distance} if distance <= len(item) // 10 else {}
        assert matches == expected or (distance and not matches)
        num_expected = num_expected + len(expected)
        num_missed = num_missed + (matches != expected)
    assert (
        index.recall >= 0.95
        and 80 < num_expected < len(texts)
        and num_missed <= 0.05 * num_expected
    )


def test_handles_very_long_and_repetitive_items():
    rng = random.Random(2)
    long_item = prose(rng, 3000)
    repetitive_item = "ha " * 5000
    index = EditIndex([normalize(long_item), normalize(repetitive_item)], 0.1, 0.95)
    texts = [
        f"so {inject_typos(rng, long_item, 900)}",
        long_item[: len(long_item) // 2],
        repetitive_item * 2,
        repetitive_item[:9000],
    ]
    typo_hits, half_hits, doubled_hits, prefix_hits = index.search(pa.array(texts))
    assert 700 < typo_hits[0] <= 900 and (half_hits, doubled_hits, prefix_hits) == (
        {},
        {1: 0},
        {},
    )


@pytest.mark.parametrize("index_bytes", [1 << 20, 400])
def test_handles_edge_cases_with_single_or_sharded_index(spark, index_bytes):
    rng = random.Random(1)
    first = prose(rng, 30)
    second = prose(rng, 30)
    chinese = "每周报表自动生成并且保存到输出目录"
    items = [
        (1, first),
        (1, first),
        (2, second),
        (None, chinese),
        (4, None),
        (5, "?!"),
        (6, "zq"),
    ]
    cases = [
        (f"{prose(rng, 30_000)} {first}", [(1, 0)]),
        (f"{second.upper()}\n{first.replace(' ', ' | ')}", [(1, 0), (2, 0)]),
        (first[:-9] + "z" + first[-9:], [(1, 1)]),
        (f"glued{second}", [(2, 0)]),
        (f"前言{chinese}后记", [(None, 0)]),
        ("the zq", [(6, 0)]),
        (first[: len(first) // 2], []),
        *[(text, []) for text in EDGE_CASE_TEXTS],
    ]
    rows = [(n % 4 or None, *case) for n, case in enumerate([*cases, cases[1]])]
    docs_df = make_documents_df(spark, [row[:2] for row in rows])
    benchmark_df = create_local_df(spark, items, BENCHMARK_SCHEMA)
    leaks_df = find_leaks(
        docs_df.withColumn("leaks", docs_df.text), benchmark_df, index_bytes=index_bytes
    )
    assert collect_results(leaks_df, "doc_id", "text", "leaks") == sort_rows(rows)


def test_handles_empty_tables(spark):
    empty_df, single_item_df = (
        create_local_df(spark, rows, BENCHMARK_SCHEMA)
        for rows in ([], [(1, "some words")])
    )
    assert collect_results(
        find_leaks(make_documents_df(spark, [(1, "some words")]), empty_df), "leaks"
    ) == [([],)]
    assert find_leaks(make_documents_df(spark, []), single_item_df).collect() == []


def test_finds_leaks_in_sample_corpus(spark, corpus_dir):
    items = [
        normalize(text) for text, in read_table_rows(corpus_dir, "benchmark", "text")
    ]
    input_rows = read_table_rows(corpus_dir, "documents", "doc_id", "text")
    texts = {doc_id: normalize(text) for doc_id, text in input_rows}
    exact_match_ids = {
        n for n, text in texts.items() if any(item in text for item in items)
    }
    rows = queries.benchmark_leaks(spark, corpus_dir).collect()
    assert len(rows) == len(texts) and exact_match_ids
    assert {row.doc_id for row in rows if row.least_edits == 0} == exact_match_ids
    assert sum(row.contaminated for row in rows) <= 1.1 * len(exact_match_ids)
