"""Inner-product nearest neighbour search with an inverted multi-index (Babenko and Lempitsky 2012).

The two halves of a vector are quantised separately, and the pair of centroids identifies its cell.
A query probes cells in order of summed distance (the negated inner product with the two centroids)
until they cover a given fraction of all rows. Their entries are then reranked by exact score.

Entries are ordered by cell and split into equal-sized shards, so a large cell spans several shards.
Queries are routed in blocks to only the shards they probe, and each shard returns its local top k.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property
from heapq import heappop, heappush

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, GroupedData, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    broadcast,
    ceil,
    coalesce,
    collect_list,
    concat,
    desc,
    exists,
    expr,
    floor,
    forall,
    lit,
    pmod,
    row_number,
    size,
    xxhash64,
)

from sheetmill.functions.columns import column
from sheetmill.llm.arrays import to_list_array, to_matrix, concat_ranges, find_runs
from sheetmill.llm.staging import get_shuffle_partitions, stage, stage_with_metrics
from sheetmill.llm.tasks import make_batch_udf
from sheetmill.operators.joins import join_group_summary

MAX_CENTROIDS = 512

_ROWS_PER_CELL = 32
_KMEANS_ITERATIONS = 12
_QUERY_BATCH_SIZE = 128
_TASK_KEYS = "shard", "block"
_CANDIDATE_SCHEMA = pa.schema(
    {
        "query_id": pa.int64(),
        "vec_id": pa.int64(),
        "cell": pa.int32(),
        "score": pa.float64(),
    }
)


@dataclass(frozen=True)
class Codebooks:
    """K-means centroids for the first and second halves of the vectors."""

    first: np.ndarray
    second: np.ndarray

    @classmethod
    def fit(cls, sample: np.ndarray, num_centroids: int) -> Codebooks:
        """Run k-means on each half, initialising the centroids from the sample's first rows."""
        codebooks = []
        for half in np.split(sample, [sample.shape[1] // 2], axis=1):
            centroids = (
                half[:num_centroids].copy()
                if len(half)
                else np.zeros((1, half.shape[1]))
            )
            for _ in range(_KMEANS_ITERATIONS):
                assignments = _assign_centroids(centroids, half)
                order = np.argsort(assignments, kind="stable")
                starts, counts = find_runs(assignments[order])
                sums = np.add.reduceat(half[order], starts)
                centroids[assignments[order[starts]]] = sums / counts[:, None]
            codebooks.append(centroids)
        return cls(*codebooks)

    @property
    def width(self) -> int:
        """The vector dimension."""
        return self.first.shape[1] + self.second.shape[1]

    def cells(self, vectors: pa.Array) -> pa.Array:
        """Return the cell id of each vector."""
        first, second = np.split(
            to_matrix(vectors, self.width), [self.first.shape[1]], axis=1
        )
        cells = _assign_centroids(self.first, first) * len(
            self.second
        ) + _assign_centroids(self.second, second)
        return pa.array(cells, pa.int32())

    def traverse(self, query: np.ndarray) -> Iterator[int]:
        """Yield all cell ids, nearest first. A pair is pushed only after a nearer one is popped."""
        first, second = np.split(query, [self.first.shape[1]])
        rows, columns = (
            sorted(zip((-codebook @ half).tolist(), range(len(codebook)), strict=True))
            for codebook, half in ((self.first, first), (self.second, second))
        )
        heap = [(rows[0][0] + columns[0][0], 0, 0)]
        while heap:
            _, row, col = heappop(heap)
            yield rows[row][1] * len(columns) + columns[col][1]
            if col == 0 and row + 1 < len(rows):
                heappush(heap, (rows[row + 1][0] + columns[0][0], row + 1, 0))
            if col + 1 < len(columns):
                heappush(heap, (rows[row][0] + columns[col + 1][0], row, col + 1))


@dataclass(frozen=True)
class CellDirectory:
    """The codebooks and the start offset of each cell when entries are ordered by cell."""

    codebooks: Codebooks
    starts: np.ndarray
    shard_rows: int

    @cached_property
    def sizes(self) -> list[int]:
        """The number of entries in each cell."""
        return np.diff(self.starts).tolist()

    def depths(self, query: np.ndarray, max_depth: float = 1.0) -> dict[int, float]:
        """Map each cell the query probes to the fraction of all rows scanned before that cell."""
        sizes = self.sizes
        total_rows = int(self.starts[-1])
        depth_by_cell, scanned_rows = {}, 0
        for cell in self.codebooks.traverse(query):
            if scanned_rows > max_depth * total_rows:
                break
            if sizes[cell]:
                depth_by_cell[cell], scanned_rows = (
                    scanned_rows / total_rows,
                    scanned_rows + sizes[cell],
                )
        return depth_by_cell

    def routes(self, queries: pa.Array, depth: float) -> pa.Array:
        """Return each query's target shards and the cells to probe in each shard."""
        shards, cells, counts = [], [], []
        for query in to_matrix(queries, self.codebooks.width):
            probed_cells = np.sort(np.fromiter(self.depths(query, depth), np.int32))
            first_shards = self.starts[probed_cells] // self.shard_rows
            shard_counts = (
                (self.starts[probed_cells + 1] - 1) // self.shard_rows
                - first_shards
                + 1
            )
            shard_ids, cell_counts = np.unique(
                concat_ranges(first_shards, shard_counts), return_counts=True
            )
            shards.append(shard_ids)
            counts.append(cell_counts)
            cells.append(np.repeat(probed_cells, shard_counts))
        fields = [
            np.concatenate(shards),
            to_list_array(np.concatenate(cells), np.concatenate(counts)),
        ]
        routes = pa.StructArray.from_arrays(fields, ["shard", "cells"])
        return to_list_array(routes, [len(shard_ids) for shard_ids in shards])


@dataclass(frozen=True)
class MultiIndex:
    """The indexed rows (``vec_id``, ``vector``, ``cell``, ``shard``) and their cell directory."""

    entries: DataFrame
    directory: CellDirectory

    def search(
        self, queries: DataFrame, k: int, depth: float, block_queries: int = 16_384
    ) -> DataFrame:
        """Return the top ``k`` entries from the nearest cells covering a fraction ``depth`` of rows.

        ``queries`` must come from :func:`filter_valid_vectors`. The result has ``query_id``,
        ``rank`` (1-based), ``vec_id``, ``score`` and ``cell``. Scores are exact, ties are broken by
        the smaller id, and a query never matches its own id. A depth of 1 is a brute-force search.
        Each shard is replicated once per ``block_queries`` queries routed to it.
        """
        directory = self.directory
        width = self.directory.codebooks.width
        depth = max(depth, k / max(directory.starts[-1], 1)) * (1 + 1e-12)
        route_udf = make_batch_udf(
            queries,
            directory,
            lambda cell_directory, vectors: cell_directory.routes(vectors, depth),
            "array<struct<shard: long, cells: array<int>>>",
        )
        routed_df = _pad_or_truncate(queries, width).withColumn(
            "routes", route_udf("vector")
        )
        shard_queries = stage(
            routed_df.selectExpr(
                "vec_id AS query_id", "vector AS query", "inline(routes)"
            )
        )
        block_counts = shard_queries.groupBy("shard").agg(
            ceil(F.count("*") / block_queries).alias("blocks")
        )

        def group_by_block(df: DataFrame, block_expr: str) -> GroupedData:
            df = join_group_summary(df, block_counts, ["shard"]).withColumn(
                "block", expr(block_expr)
            )
            return (
                df.drop("blocks")
                .repartition(get_shuffle_partitions(df), *_TASK_KEYS)
                .groupBy(*_TASK_KEYS)
            )

        shard_queries = group_by_block(
            shard_queries, "pmod(xxhash64(query_id), blocks)"
        )
        shard_entries = group_by_block(
            self.entries, "explode(sequence(0L, blocks - 1))"
        )
        candidates_df = shard_queries.cogroup(shard_entries).applyInArrow(
            lambda block, shard: _rerank(block, shard, k, width),
            "query_id long, vec_id long, cell int, score double",
        )
        rank_window = Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
        rank = row_number().over(rank_window)
        ranked_df = candidates_df.select(
            "query_id", rank.alias("rank"), "vec_id", "score", "cell"
        )
        return ranked_df.filter(F.col("rank") <= k)

    def depth_for_recall(
        self, queries: DataFrame, k: int, recall: float, sample_size: int = 200
    ) -> float:
        """Return the minimum depth that reaches ``recall`` on up to ``sample_size`` queries.

        Ground-truth neighbours are computed by brute force over all rows.
        """
        sample = stage(
            queries.orderBy(xxhash64("vec_id", lit("trial"))).limit(sample_size)
        )
        query_rows = _pad_or_truncate(sample, self.directory.codebooks.width).collect()
        ground_truth_df = (
            self.search(sample, k, 1.0).groupBy("query_id").agg(collect_list("cell"))
        )
        cells_by_query = dict(ground_truth_df.collect())
        required_depths = []
        for query in query_rows:
            depths = self.directory.depths(np.array(query.vector))
            required_depths += [
                depths[cell] for cell in cells_by_query.get(query.vec_id, ())
            ]
        return (
            float(np.quantile(required_depths, recall, method="higher"))
            if required_depths
            else 1.0
        )


def filter_valid_vectors(
    df: DataFrame, vec_id: str = "vec_id", vector: str = "embedding"
) -> DataFrame:
    """Return the valid rows, with ``vec_id`` as a long and ``vector`` as an array of doubles.

    Drops rows with a null id, and vectors that are null, all zero, or contain a null or non-finite
    component. Rows are deduplicated by id, keeping the first vector in sort order.
    """
    values = F.col("vector")
    all_finite = forall(
        values, lambda value: coalesce(F.abs(value) < math.inf, lit(False))
    )
    return (
        df.select(column(vec_id).cast("long"), column(vector).cast("array<double>"))
        .toDF("vec_id", "vector")
        .filter(
            F.col("vec_id").isNotNull()
            & all_finite
            & exists(values, lambda value: value != 0)
        )
        .groupBy("vec_id")
        .agg(F.min(values).alias("vector"))
    )


def build_index(
    vectors: DataFrame, sample_values: int = 2_000_000, shard_values: int = 1_000_000
) -> MultiIndex:
    """Index the output of :func:`filter_valid_vectors`, zero-padding shorter vectors.

    The codebooks are fitted on a sample of at most ``sample_values`` components, and each shard
    holds about ``shard_values`` components. Apart from the sample, only cell sizes are collected
    to the driver, at most ``MAX_CENTROIDS`` squared of them.
    """
    vectors, metrics = stage_with_metrics(
        vectors, rows=F.count("*"), width=F.max(size("vector"))
    )
    width = max(metrics["width"] or 0, 2)
    vectors = _pad_or_truncate(vectors, width)
    sample = (
        vectors.orderBy(xxhash64("vec_id")).limit(sample_values // width + 1).toArrow()
    )
    num_centroids = min(
        math.isqrt(metrics["rows"] // _ROWS_PER_CELL) + 1, MAX_CENTROIDS
    )
    codebooks = Codebooks.fit(to_matrix(sample["vector"], width), num_centroids)

    cell_udf = make_batch_udf(vectors, codebooks, Codebooks.cells, "int")
    entries = stage(vectors.withColumn("cell", cell_udf("vector")))
    cell_counts = entries.groupBy("cell").count().toArrow()
    sizes = np.zeros(len(codebooks.first) * len(codebooks.second), np.int64)
    sizes[cell_counts["cell"].to_numpy()] = cell_counts["count"].to_numpy()
    directory = CellDirectory(
        codebooks, np.append(0, np.cumsum(sizes)), shard_values // width + 1
    )

    cells = np.arange(len(sizes), dtype=np.int32)
    extents = pa.table({"cell": cells, "start": directory.starts[:-1], "size": sizes})
    offset = F.col("start") + pmod(xxhash64("vec_id"), F.col("size"))
    joined_df = entries.join(
        broadcast(vectors.sparkSession.createDataFrame(extents)), "cell"
    )
    shard = floor(offset / directory.shard_rows).alias("shard")
    return MultiIndex(joined_df.select("vec_id", "vector", "cell", shard), directory)


def nearest_neighbours(
    df: DataFrame,
    queries: DataFrame,
    k: int,
    target_recall: float = 0.97,
    *,
    vec_id: str = "vec_id",
    vector: str = "embedding",
) -> DataFrame:
    """Find each query's approximate top ``k`` as ``query_id``, ``rank``, ``vec_id`` and ``score``.

    The search depth is calibrated against brute force to reach ``target_recall``. A query matches
    all other rows if there are fewer than ``k``, and empty inputs produce no rows. Other columns
    are ignored. Ties are broken by the smaller id. See :func:`filter_valid_vectors` for how invalid
    and duplicate rows are handled.
    """
    if k < 1 or not 0 < target_recall <= 1:
        raise ValueError("k is at least 1, and the recall lies in (0, 1]")
    index = build_index(filter_valid_vectors(df, vec_id, vector))
    valid_queries = stage(
        filter_valid_vectors(queries, vec_id, vector).repartition(
            get_shuffle_partitions(queries)
        )
    )
    return index.search(
        valid_queries, k, index.depth_for_recall(valid_queries, k, target_recall)
    ).drop("cell")


def _pad_or_truncate(vectors: DataFrame, width: int) -> DataFrame:
    """Zero-pad or truncate to ``width``. Truncated components would only be multiplied by zero."""
    padded = concat("vector", array_repeat(lit(0.0), width - size("vector")))
    return vectors.withColumn("vector", F.slice(padded, 1, width))


def _assign_centroids(centroids: np.ndarray, points: np.ndarray) -> np.ndarray:
    half_sq_norms = (centroids**2).sum(axis=1) / 2
    blocks = np.array_split(points, len(points) // 4096 + 1)
    return np.concatenate(
        [(block @ centroids.T - half_sq_norms).argmax(axis=1) for block in blocks]
    )


def _rerank(queries: pa.Table, shard: pa.Table, k: int, width: int) -> pa.Table:
    """Return each query's top ``k`` entries from the cells it probes in one shard."""
    results = []
    if len(queries) and len(shard):
        shard = _drop_excess_duplicates(shard, k + 1, width)
        ids = shard["vec_id"].to_numpy()
        cells = shard["cell"].to_numpy()
        entries = to_matrix(shard["vector"], width)
        tolerance = 4 * width * np.finfo(float).eps * np.abs(entries).max(axis=0)
        for batch in queries.to_batches(_QUERY_BATCH_SIZE):
            query_ids = batch["query_id"].to_numpy()
            vectors = to_matrix(batch["query"], width)
            scores = _score_visited_cells(vectors, batch["cells"], entries, cells)
            for query_id, query, approx_scores in zip(
                query_ids, vectors, scores, strict=True
            ):
                candidates = np.flatnonzero(
                    ~np.isnan(approx_scores) & (ids != query_id)
                )
                if len(candidates) > k:
                    threshold = (
                        np.partition(approx_scores[candidates], -k)[-k]
                        - np.abs(query) @ tolerance
                    )
                    candidates = candidates[approx_scores[candidates] >= threshold]
                # Sum in component order so that identical vectors get exactly the same score.
                exact_scores = (entries[candidates] * query).cumsum(axis=1)[:, -1]
                top_k = np.lexsort((ids[candidates], -exact_scores))[:k]
                rows = candidates[top_k]
                results.append(
                    (
                        np.full(len(top_k), query_id),
                        ids[rows],
                        cells[rows],
                        exact_scores[top_k],
                    )
                )
    columns = [np.concatenate(parts) for parts in zip(*results, strict=True)]
    return (
        pa.table(columns, schema=_CANDIDATE_SCHEMA)
        if results
        else _CANDIDATE_SCHEMA.empty_table()
    )


def _drop_excess_duplicates(shard: pa.Table, max_copies: int, width: int) -> pa.Table:
    """Sort by cell and keep the ``max_copies`` smallest ids per vector. The rest lose tie-breaks."""
    shard = shard.sort_by([("cell", "ascending"), ("vec_id", "ascending")])
    vector_bytes = (
        np.ascontiguousarray(to_matrix(shard["vector"], width))
        .view(f"V{8 * width}")
        .ravel()
    )
    order = np.argsort(vector_bytes, kind="stable")
    starts, counts = find_runs(vector_bytes[order])
    return shard.take(
        np.sort(order[concat_ranges(starts, np.minimum(counts, max_copies))])
    )


def _score_visited_cells(
    queries: np.ndarray,
    cells_per_query: pa.Array,
    entries: np.ndarray,
    cells: np.ndarray,
) -> np.ndarray:
    """Return the query-by-entry inner products, with NaN for cells a query does not probe."""
    scores = np.full((len(queries), len(entries)), np.nan)
    probed_cells = pc.list_flatten(cells_per_query).to_numpy()
    query_indices = np.repeat(
        np.arange(len(queries)), pc.list_value_length(cells_per_query).to_numpy()
    )
    order = np.argsort(probed_cells, kind="stable")
    starts, counts = find_runs(probed_cells[order])
    lows, highs = (
        cells.searchsorted(probed_cells[order[starts]], side)
        for side in ("left", "right")
    )
    for start, count, low, high in zip(starts, counts, lows, highs, strict=True):
        rows = query_indices[order[start : start + count]]
        scores[rows, low:high] = queries[rows] @ entries[low:high].T
    return scores
