"""Tests for the Jaccard join and its building blocks against brute-force all-pairs comparison."""

from __future__ import annotations

import random
from fractions import Fraction
from importlib import resources

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from sheetmill.llm import parcels, queries
from sheetmill.llm.components import connected_components
from sheetmill.llm.divide_skip import InvertedLists
from sheetmill.llm.jaccard_join import jaccard_components
from sheetmill.llm.tasks import prepare_session
from sheetmill.session import create_local_df
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    sort_rows,
    prose,
    collect_results,
    replace_random_words,
)
from tests.support.compare import assert_equals_sql, assert_rows_equal

TOKEN_SETS = st.sets(st.integers(0, 11), min_size=1)
RECORDS = st.lists(TOKEN_SETS, min_size=1, max_size=30)


def reference_jaccard_join(
    rows: list[tuple], threshold: Fraction, shingle_size: int
) -> list[tuple]:
    def get_shingles(text):
        words = (text or "").encode().lower().split()
        return {
            tuple(words[i : i + shingle_size])
            for i in range(max(len(words) - shingle_size + 1, 1))
        } - {()}

    def is_similar(left, right):
        return left and len(left & right) >= threshold * len(left | right)

    shingle_sets = [get_shingles(text) for _, text in rows]
    neighbors = [
        {n for n, right in enumerate(shingle_sets) if is_similar(left, right)}
        for left in shingle_sets
    ]
    expected = []
    for node, (doc_id, _) in enumerate(rows):
        component = {node}
        while (
            expanded := component.union(*(neighbors[n] for n in component))
        ) != component:
            component = expanded
        component_id = min(
            (rows[n][0] for n in component if rows[n][0] is not None), default=None
        )
        expected.append(
            (
                doc_id,
                len(shingle_sets[node]),
                len(neighbors[node] - {node}),
                component_id,
            )
        )
    return sort_rows(expected)


@given(RECORDS, TOKEN_SETS, st.integers(1, 20), st.integers(0, 30))
@settings(deadline=None, max_examples=400)
def test_divide_skip_finds_all_records_meeting_min_overlap(
    records, query, min_overlap, record_limit
):
    tokens = np.array(list(query))
    index = InvertedLists([np.array(list(record)) for record in records])
    matches = zip(
        *index.search(tokens, tokens % 4 + 1, min_overlap, record_limit), strict=True
    )
    overlaps = [
        sum(token % 4 + 1 for token in record & query)
        for record in records[:record_limit]
    ]
    assert list(matches) == [
        pair for pair in enumerate(overlaps) if pair[1] >= min_overlap
    ]


@pytest.mark.parametrize(
    ("threshold", "size", "tile_nodes"), [("3/4", 5, 7), ("2/5", 1, 512)]
)
def test_matches_all_pairs_reference(spark, monkeypatch, threshold, size, tile_nodes):
    monkeypatch.setattr("sheetmill.llm.jaccard_join.MAX_BROADCAST_NUMBERS", tile_nodes)
    rng = random.Random(size)
    base_text = prose(rng, 90)
    shared_prefix = prose(rng, 60)
    texts = [prose(rng, 80)]
    for _ in range(12):
        texts.append(replace_random_words(rng, texts[-1], 2))
    texts += [
        replace_random_words(rng, base_text, rng.randint(0, 3)) for _ in range(50)
    ]
    texts += [
        f"{shared_prefix} {prose(rng, extra_words)}" for extra_words in range(0, 30, 2)
    ]
    texts += [" ".join(rng.sample("pqrstuvwxyz", rng.randint(1, 4))) for _ in range(30)]
    texts += [
        "a b c d e f g",
        "A\tb c\nd e f g h",
        "a b c d e f g h i j",
        "É b",
        "é b",
        "",
    ]
    texts += [
        long_text := prose(rng, 5000),
        replace_random_words(rng, long_text, 100),
        *EDGE_CASE_TEXTS,
    ]
    rng.shuffle(texts)
    rows = [
        *enumerate(texts),
        (None, base_text),
        (None, "lone words"),
        (3, texts[3]),
        (3, shared_prefix),
    ]
    docs_df = make_documents_df(spark, rows)
    threshold = Fraction(threshold)
    components_df = jaccard_components(
        docs_df, float(threshold), size, tile_nodes=tile_nodes
    )
    actual = collect_results(
        components_df, "doc_id", "n_shingles", "n_links", "component_id"
    )
    assert actual == reference_jaccard_join(rows, threshold, size)


def test_large_near_duplicate_cluster_skips_pairwise_comparison(spark, monkeypatch):
    def assert_no_tiles(similarity, batches):
        assert not any(map(len, batches))
        return iter(())

    monkeypatch.setattr("sheetmill.llm.jaccard_join._search_tiles", assert_no_tiles)
    rng = random.Random(0)
    text = prose(rng, 200)
    rows = [(n, replace_random_words(rng, text, n % 3)) for n in range(1500)]
    actual = collect_results(
        jaccard_components(make_documents_df(spark, rows)), "n_links", "component_id"
    )
    assert actual == [(1499, 0)] * 1500


@pytest.mark.parametrize("rows", [[], [(1, None), (2, " ")]])
def test_handles_empty_input_and_blank_texts(spark, rows):
    components_df = jaccard_components(make_documents_df(spark, rows))
    assert collect_results(components_df, "doc_id", "n_shingles", "component_id") == [
        (n, 0, n) for n, _ in rows
    ]


def test_connected_components_of_path_and_star_graphs(spark):
    path = random.Random(0).sample(range(40), 40)
    edges = [
        *zip(path, path[1:], strict=False),
        *[(n, 99) for n in range(50, 60)],
        (70, 70),
    ]
    expected = [(n, 0) for n in range(1, 40)] + [(n, 50) for n in (*range(51, 60), 99)]
    assert_rows_equal(
        connected_components(create_local_df(spark, edges, "a long, b long")), expected
    )


def test_packed_shuffle_routes_records_to_buckets_over_multiple_rounds(spark):
    shuffle = parcels.PackedShuffle({"number": "<i8"}, buckets=23, fan_out=3)

    def pack_batches(batches):
        for batch in batches:
            values = batch["id"].to_numpy()
            yield from shuffle.pack(values % 23, number=values).to_batches()

    def sum_bucket(bucket):
        total = shuffle.unpack(bucket)["number"].sum()
        return pa.table({"bucket": bucket["address"][:1], "total": [total]})

    packed_df = prepare_session(spark.range(1000, numPartitions=2)).mapInArrow(
        pack_batches, parcels.SCHEMA
    )
    totals_df = shuffle.deliver(packed_df).applyInArrow(
        sum_bucket, "bucket int, total long"
    )
    assert_rows_equal(totals_df, [(n, sum(range(n, 1000, 23))) for n in range(23)])


def test_sample_corpus_matches_reference_sql(spark, corpus_dir):
    sql = (
        resources.files("sheetmill.llm")
        .joinpath("sql/near_duplicate_groups.sql")
        .read_text()
    )
    assert_equals_sql(queries.near_duplicate_groups(spark, corpus_dir), sql, corpus_dir)
