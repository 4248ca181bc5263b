"""Tests for nearest-neighbour search against a brute-force reference."""

from __future__ import annotations

import math

import numpy as np

from sheetmill.llm import queries
from sheetmill.llm.multi_index import (
    Codebooks,
    build_index,
    nearest_neighbours,
    filter_valid_vectors,
)
from sheetmill.session import create_local_df
from tests.llm.corpus import read_table_rows
from tests.support.compare import assert_rows_equal

EMBEDDINGS_SCHEMA = "vec_id long, embedding array<double>"


def brute_force_knn(vectors: dict, query_ids: list[int], k: int) -> list[tuple]:
    neighbours = []
    for query_id in query_ids:
        scores = {
            vec_id: np.cumsum(np.multiply(v, vectors[query_id]))[-1]
            for vec_id, v in vectors.items()
        }
        top_k = sorted(
            scores.keys() - {query_id}, key=lambda vec_id: (-scores[vec_id], vec_id)
        )[:k]
        neighbours += [
            (query_id, rank, vec_id, float(scores[vec_id]))
            for rank, vec_id in enumerate(top_k, 1)
        ]
    return neighbours


def test_traverses_cells_by_descending_inner_product():
    rng = np.random.default_rng(0)
    codebooks = Codebooks(rng.normal(size=(6, 2)), rng.normal(size=(6, 3)))
    query = rng.normal(size=5)
    inner_products = (codebooks.first @ query[:2])[:, None] + codebooks.second @ query[
        2:
    ]
    assert (
        list(codebooks.traverse(query)) == np.argsort(-inner_products.ravel()).tolist()
    )


def test_exhaustive_search_is_exact_and_skewed_cell_is_sharded(spark):
    rng = np.random.default_rng(1)
    embeddings = rng.normal(size=(600, 5)) * rng.uniform(0.1, 3, (600, 1))
    embeddings[::3] = embeddings[0]
    vectors = dict(enumerate(embeddings.tolist()))
    vectors_df = filter_valid_vectors(
        create_local_df(spark, vectors.items(), EMBEDDINGS_SCHEMA)
    )
    index = build_index(vectors_df, shard_values=300)
    assert (
        max(row["count"] for row in index.entries.groupBy("shard").count().collect())
        < 100
    )
    result_df = index.search(
        vectors_df.filter("vec_id % 50 = 0"), 7, 1.0, block_queries=5
    ).drop("cell")
    assert sorted(map(tuple, result_df.collect())) == brute_force_knn(
        vectors, [*range(0, 600, 50)], 7
    )


def test_ignores_invalid_and_duplicate_rows(spark):
    valid_vectors = {0: [1.0, 2.0], 1: [3.0, 0.0], 2: [1.0, 1.0], 3: [-1.0, 0.0]}
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [math.nan, 1.0],
        [1.0, -math.inf],
    ]
    rows = [
        *valid_vectors.items(),
        *enumerate(invalid_vectors, 4),
        (None, [9.0, 9.0]),
        (2, [1.0, 1.0]),
        (1, [3.0]),
    ]
    df = create_local_df(spark, rows, EMBEDDINGS_SCHEMA).selectExpr(
        "*", "1 AS vector", "2 AS cell"
    )
    assert_rows_equal(
        nearest_neighbours(df, df, 20),
        brute_force_knn(valid_vectors, list(valid_vectors), 20),
    )


def test_empty_and_single_row_tables_have_no_neighbours(spark):
    empty_df, single_row_df = (
        create_local_df(spark, rows, EMBEDDINGS_SCHEMA) for rows in ([], [(0, [1.0])])
    )
    for vectors_df, queries_df in (
        (empty_df, empty_df),
        (empty_df, single_row_df),
        (single_row_df, single_row_df),
    ):
        assert nearest_neighbours(vectors_df, queries_df, 3).collect() == []


def test_recall_on_sample_embeddings(spark, data_root):
    data_dir = str(data_root / "sf0.1")
    vectors = dict(read_table_rows(data_dir, "embeddings", "vec_id", "embedding"))
    ranking = brute_force_knn(
        vectors, [vec_id for vec_id in vectors if vec_id % 20 == 0], len(vectors)
    )
    ground_truth = {
        (query_id, vec_id): (rank, score) for query_id, rank, vec_id, score in ranking
    }
    actual = queries.nearest_embeddings(spark, data_dir).collect()
    assert sorted(row[:2] for row in actual) == sorted(
        row[:2] for row in ranking if row[1] <= 20
    )
    assert all(row.score == ground_truth[row.query_id, row.vec_id][1] for row in actual)
    assert (
        np.mean([ground_truth[row.query_id, row.vec_id][0] <= 20 for row in actual])
        >= 0.95
    )
