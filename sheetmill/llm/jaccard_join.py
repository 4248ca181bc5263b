"""Exact Jaccard self-join on word shingles, using T-occurrence search over inverted lists.

1. A shingle that occurs in only one text contributes to no overlap. Texts with too many unique
   shingles to reach the threshold, which is most texts, are pruned up front.
2. Identical shingle sets are deduplicated into one node. Posting lists with the same nodes are
   merged into one weighted list, so a shared passage counts as one list regardless of its length.
3. Each node is indexed in one block, its ``home``, shared with the nodes in its rarest lists. It
   queries its home block and any other block in which one of those lists occurs (prefix filtering).
4. Large blocks are split into tiles of bounded size. Within a tile, DivideSkip finds the nodes that
   reach the required overlap. A tile emits link counts and a spanning forest, never all pairs.
5. In a multi-tile block, the nodes closest to the block's consensus provably form a clique. Other
   nodes query this core, but comparisons within it are skipped to avoid quadratic time.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from fractions import Fraction
from functools import partial
from itertools import batched, groupby, pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    bit_xor,
    broadcast,
    ceil,
    coalesce,
    collect_list,
    concat,
    count_if,
    desc,
    explode,
    inline,
    lit,
    monotonically_increasing_id,
    octet_length,
    pmod,
    sequence,
    struct,
    transform,
    when,
    xxhash64,
)
from xxhash import xxh3_128_digest

from sheetmill.functions.columns import column
from sheetmill.llm import parcels
from sheetmill.llm.arrays import to_list_array, mix64, find_runs
from sheetmill.llm.columns import fingerprint, sanitize_text, enrich_from_lookup
from sheetmill.llm.components import connected_components
from sheetmill.llm.divide_skip import InvertedLists
from sheetmill.llm.parcels import PackedShuffle, compute_bucket_count
from sheetmill.llm.shingles import shingle_sets
from sheetmill.llm.staging import get_shuffle_partitions, stage, stage_with_metrics
from sheetmill.llm.tasks import make_batch_udf, prepare_session
from sheetmill.operators.joins import join_group_summary

# Maximum number of candidate text ids to broadcast. Larger sets use a shuffle join.
MAX_BROADCAST_NUMBERS = 2_000_000

_BYTES_PER_WORD = 6
_TEXTS_PER_COUNT_GROUP = 256
_LINKS_SCHEMA = pa.schema({"node": pa.int64(), "root": pa.int64(), "links": pa.int64()})


class _NodeRecord(NamedTuple):
    tile: tuple[int, int, int]
    indexed: bool
    core: bool
    home: int
    node: int
    size: int
    copies: int
    tokens: np.ndarray
    weights: np.ndarray


def jaccard_components(
    docs: DataFrame,
    threshold: float = 0.75,
    shingle_words: int = 5,
    *,
    tile_nodes: int = 512,
    doc_id: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Link the rows whose shingle sets have a Jaccard similarity of at least ``threshold``.

    Returns every input row with ``n_shingles``, ``n_links`` (the number of other rows linked to
    it) and ``component_id`` (the minimum id in its connected component, including its own).
    Existing columns with these names are overwritten. See :func:`shingle_sets` for tokenization
    and the handling of short texts; shingles are compared by their 64-bit hashes.

    Null texts and texts without words have no links. Duplicate rows are linked to each other. Rows
    with a null id are linked as usual, and ``component_id`` is null only if every id in the
    component is null. ``tile_nodes`` controls how work is partitioned and does not affect results.
    """
    if not 0 < threshold <= 1 or shingle_words < 1:
        raise ValueError(
            "the threshold lies in (0, 1], and a shingle has at least one word"
        )
    similarity = Fraction(threshold).limit_denominator(10_000)
    key = fingerprint(sanitize_text(text))
    texts = prepare_session(docs).select(
        column(doc_id).alias("doc_id"), sanitize_text(text).alias("text")
    )

    distinct_texts = stage(_versions(texts, similarity, shingle_words))
    nodes = stage(
        distinct_texts.groupBy("set", "size", "shingles")
        .agg(F.min("first_id").alias("first_id"), F.sum("copies").alias("copies"))
        .withColumn("node", monotonically_increasing_id())
    )
    records = stage(_build_node_records(nodes, similarity))
    cores = _find_core_cliques(records, similarity, tile_nodes)
    links = stage(
        _links(records, cores, similarity, tile_nodes).union(_build_core_links(cores))
    )
    lookup = join_group_summary(
        distinct_texts.select("key", "set"), _assign_components(nodes, links), ["set"]
    )

    def build_output_columns(match: Column) -> dict[str, Column]:
        return {
            "n_shingles": coalesce(match["size"], lit(0)),
            "n_links": coalesce(match["links"], lit(0)),
            "component_id": coalesce(match["component_id"], column(doc_id)),
        }

    return enrich_from_lookup(docs, lookup, {"key": key}, build_output_columns)


def _versions(texts: DataFrame, similarity: Fraction, words: int) -> DataFrame:
    """Return one row per distinct text with words, including shingles only for join candidates."""
    distinct_texts, text_metrics = stage_with_metrics(
        texts.groupBy("text")
        .agg(F.min("doc_id").alias("first_id"), F.count("*").alias("copies"))
        .withColumn("key", fingerprint(F.col("text")))
        .withColumn("number", monotonically_increasing_id()),
        bytes=F.sum(octet_length("text")),
    )
    num_shared = F.col("size") - F.col("unique")
    is_candidate = (
        num_shared * similarity.denominator >= F.col("size") * similarity.numerator
    )
    counts = _count_shingles(distinct_texts, words, text_metrics["bytes"] or 0).filter(
        "size > 0"
    )
    counts, count_metrics = stage_with_metrics(counts, hopeful=count_if(is_candidate))

    pruned = distinct_texts.drop("text").join(counts.filter(~is_candidate), "number")
    candidate_ids = counts.filter(is_candidate).select("number")
    if count_metrics["hopeful"] <= MAX_BROADCAST_NUMBERS:
        candidate_ids = broadcast(candidate_ids)
    shingle_udf = make_batch_udf(
        texts,
        words,
        _compute_shingle_sets,
        "struct<set: binary, shingles: array<long>>",
    )
    candidates = distinct_texts.join(candidate_ids, "number", "left_semi").withColumn(
        "own", shingle_udf("text")
    )
    common_cols = "key", "first_id", "copies"
    return candidates.selectExpr(
        *common_cols, "size(own.shingles) AS size", "own.*"
    ).unionByName(
        pruned.selectExpr(*common_cols, "size", "key AS set"), allowMissingColumns=True
    )


def _count_shingles(texts: DataFrame, words: int, total_bytes: int) -> DataFrame:
    """Count each text's distinct shingles (``size``) and those in no other text (``unique``).

    Text ids (``number``) are consecutive within a batch, so they compress well in the packed
    shuffle. A posting with a non-zero ``size`` is a sentinel rather than a shingle: it only carries
    the set size through to the final aggregation.
    """
    num_buckets = compute_bucket_count(texts, total_bytes // _BYTES_PER_WORD)
    posting_shuffle = PackedShuffle(
        {"number": "<i8", "size": "<u4", "shingle": "<u4"}, num_buckets
    )
    count_shuffle = PackedShuffle(
        {"number": "<i8", "size": "<u4", "unique": "<u4"}, num_buckets
    )

    def emit_postings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Emit at most two postings per shingle per batch, enough to prove that it is shared."""
        for batch in batches:
            sets, text_ids = (
                list(shingle_sets(batch["text"], words)),
                batch["number"].to_numpy(),
            )
            sizes = np.array([len(s) for s in sets])
            shingles = np.concatenate(sets)
            order = np.argsort(shingles)
            sorted_shingles = shingles[order]
            keep_mask = np.ones(len(order), bool)
            keep_mask[order[2:][sorted_shingles[2:] == sorted_shingles[:-2]]] = False
            hashes = np.append(shingles[keep_mask], mix64(text_ids.view(np.uint64)))
            yield from posting_shuffle.pack(
                (hashes >> 32) % num_buckets,
                number=np.append(np.repeat(text_ids, sizes)[keep_mask], text_ids),
                size=np.pad(sizes, (keep_mask.sum(), 0)),
                shingle=hashes,
            ).to_batches()

    def count_unique(bucket: pa.Table) -> pa.Table:
        """Count unique shingles per text. Truncated-hash collisions can only undercount them."""
        records = posting_shuffle.unpack(bucket)
        order = np.argsort(np.ascontiguousarray(records["shingle"]))
        starts, frequencies = find_runs(records["shingle"][order])
        is_unique = np.zeros(len(records), bool)
        is_unique[order[starts[frequencies == 1]]] = True
        sums = _sum_counts_by_text(
            records["number"], records["size"], is_unique & (records["size"] == 0)
        )
        group_ids = sums["number"].view(np.uint64) // _TEXTS_PER_COUNT_GROUP
        return count_shuffle.pack(mix64(group_ids) % num_buckets, **sums)

    def merge_counts(bucket: pa.Table) -> pa.Table:
        records = count_shuffle.unpack(bucket)
        records = records.take(np.argsort(records["number"], kind="stable"))
        return pa.table(
            _sum_counts_by_text(records["number"], records["size"], records["unique"])
        )

    postings = texts.select("number", "text").mapInArrow(emit_postings, parcels.SCHEMA)
    partial_counts = posting_shuffle.deliver(postings).applyInArrow(
        count_unique, parcels.SCHEMA
    )
    return count_shuffle.deliver(partial_counts).applyInArrow(
        merge_counts, "number long, size long, unique long"
    )


def _sum_counts_by_text(
    text_ids: np.ndarray, sizes: np.ndarray, unique: np.ndarray
) -> dict[str, np.ndarray]:
    """Sum the counts over each run of consecutive records with the same text id."""
    starts, _ = find_runs(text_ids)
    sum_runs = partial(np.add.reduceat, indices=starts, dtype=np.int64)
    return {
        "number": text_ids[starts],
        "size": sum_runs(sizes),
        "unique": sum_runs(unique),
    }


def _compute_shingle_sets(words: int, texts: pa.Array) -> pa.Array:
    sets = list(shingle_sets(texts, words))
    digests = pa.array([xxh3_128_digest(s.tobytes()) for s in sets], pa.binary())
    shingles = to_list_array(
        np.concatenate(sets).view(np.int64), [len(s) for s in sets]
    )
    return pa.StructArray.from_arrays([digests, shingles], ["set", "shingles"])


def _build_node_records(nodes: DataFrame, similarity: Fraction) -> DataFrame:
    """Return each node's weighted posting lists (``tokens``), ``prefix`` and ``home`` block.

    Lists are ordered rarest first. For two linked nodes, the weight from their first shared list
    onward must reach the threshold in both. A node's prefix consists of the lists with enough
    remaining weight to meet that condition.
    """
    postings = nodes.select("node", explode("shingles").alias("token"))
    weighted_lists = (
        postings.groupBy("token")
        .agg(
            F.count("*").alias("length"),
            F.min("node").alias("head"),
            bit_xor(xxhash64("node")).alias("members"),
        )
        .filter("length > 1")
        .groupBy("length", "head", "members")
        .agg(F.min("token").alias("token"), F.count("*").alias("weight"))
    )
    suffix_window = Window.partitionBy("node").orderBy(desc("length"), "token")
    suffix_window = suffix_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    scaled_suffix_weight = F.sum("weight").over(suffix_window) * similarity.denominator
    return (
        join_group_summary(postings, weighted_lists, ["token"])
        .join(nodes.select("node", "size", "copies"), "node")
        .withColumn(
            "leads", scaled_suffix_weight >= F.col("size") * similarity.numerator
        )
        .groupBy("node", "size", "copies")
        .agg(
            collect_list(struct("token", "weight")).alias("lists"),
            collect_list(when(F.col("leads"), F.col("token"))).alias("prefix"),
            F.min(when(F.col("leads"), F.col("head"))).alias("home"),
        )
        .filter("home IS NOT NULL")
        .withColumns({"tokens": F.col("lists.token"), "weights": F.col("lists.weight")})
        .drop("lists")
    )


def _min_overlap_fraction(similarity: Fraction) -> tuple[int, int]:
    """Return the minimum overlap for two sets to link, as a fraction of their summed sizes."""
    return (similarity / (1 + similarity)).as_integer_ratio()


def _find_core_cliques(
    records: DataFrame, similarity: Fraction, tile_nodes: int
) -> DataFrame:
    """Return ``home``, ``node`` and ``copies`` for the nodes in each large block's core clique.

    A block's consensus is the set of lists that contain a majority of its nodes. If its total
    weight is w, two nodes that cover weights a and b of it overlap by at least
    (a - w/2) + (b - w/2). A node is in the core if its term meets its share of the required
    overlap.
    """
    large_blocks = records.groupBy("home").agg(F.count("*").alias("members"))
    large_blocks = large_blocks.filter(F.col("members") > tile_nodes)
    # Without staging, the count would reuse the join's partitioning and run each block in one task.
    postings = stage(
        join_group_summary(records.drop("prefix"), large_blocks, ["home"])
    ).select(
        "home",
        "members",
        "node",
        "size",
        "copies",
        inline(arrays_zip("tokens", "weights")),
    )
    token_counts = postings.groupBy("home", "members", "tokens", "weights").count()
    consensus = token_counts.filter("2 * count > members").select(
        "home",
        "tokens",
        F.sum("weights").over(Window.partitionBy("home")).alias("consensus"),
    )
    numerator, denominator = _min_overlap_fraction(similarity)
    return stage(
        join_group_summary(postings, consensus, ["home", "tokens"])
        .groupBy("home", "node", "size", "copies", "consensus")
        .agg(F.sum("weights").alias("held"))
        .filter(f"(2 * held - consensus) * {denominator} >= size * {2 * numerator}L")
        .select("home", "node", "copies")
    )


def _build_core_links(cores: DataFrame) -> DataFrame:
    """Return each core node with the core's minimum node id and its other nodes' row count."""
    totals = cores.groupBy("home").agg(
        F.min("node").alias("root"), F.sum("copies").alias("total")
    )
    return join_group_summary(cores, totals, ["home"]).selectExpr(
        "node", "root", "total - copies"
    )


def _links(
    records: DataFrame, cores: DataFrame, similarity: Fraction, tile_nodes: int
) -> DataFrame:
    """Run all tile searches. Across blocks, the node with the larger ``home`` is the query."""
    prefixes = records.select("node", "home", explode("prefix").alias("token"))
    token_blocks = prefixes.select("token", F.col("home").alias("host")).distinct()
    cross_block = (
        join_group_summary(prefixes, token_blocks, ["token"])
        .filter("host < home")
        .select("node", "host")
    )
    assignments = stage(cross_block.distinct().union(records.select("node", "home")))

    is_home_block = F.col("host") == F.col("home")
    is_query = ~(is_home_block & F.col("core"))
    block_records = (
        assignments.join(records.drop("prefix"), "node")
        .join(cores.selectExpr("node", "true AS core"), "node", "left")
        .fillna({"core": False})
    )
    grid = block_records.groupBy("host").agg(
        ceil(count_if(is_home_block) / tile_nodes).alias("rows"),
        ceil(count_if(is_query) / tile_nodes).alias("columns"),
    )

    def assign_tiles(replicate_axis: str, indexed: bool) -> Column:
        """Replicate a node across a row of tiles for indexing, or a column for querying."""
        coords = {
            axis: pmod(xxhash64("node"), F.col(axis)) for axis in ("rows", "columns")
        }

        def build_tile(position: Column) -> Column:
            row, col = (coords | {replicate_axis: position}).values()
            role = lit(indexed).alias("indexed")
            return struct(row.alias("row"), col.alias("column"), role)

        return transform(sequence(lit(0), F.col(replicate_axis) - 1), build_tile)

    query_tiles = assign_tiles("rows", False)
    index_tiles = assign_tiles("columns", True)
    tiles = when(~is_query, index_tiles).when(
        is_home_block, concat(query_tiles, index_tiles)
    )
    return (
        join_group_summary(block_records, grid.filter("columns > 0"), ["host"])
        .select("*", inline(tiles.otherwise(query_tiles)))
        .repartition(get_shuffle_partitions(records), "host", "row", "column")
        .sortWithinPartitions("host", "row", "column", desc("core"), "node")
        .mapInArrow(
            partial(_search_tiles, similarity), "node long, root long, links long"
        )
    )


def _search_tiles(
    similarity: Fraction, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    tiles = groupby(
        (record for batch in batches for record in _iter_records(batch)),
        lambda r: r.tile,
    )
    link_rows = (
        row for _, records in tiles for row in _search_tile(list(records), similarity)
    )
    for rows in batched(link_rows, 10_000):
        yield pa.record_batch(
            list(np.array(rows, np.int64).T.copy()), schema=_LINKS_SCHEMA
        )


def _iter_records(batch: pa.RecordBatch) -> Iterator[_NodeRecord]:
    def read_scalars(*names: str) -> list[list]:
        return [batch[name].to_pylist() for name in names]

    def read_arrays(name: str) -> list[np.ndarray]:
        values = batch[name].values.to_numpy()
        offsets = batch[name].offsets.to_pylist()
        return [values[start:end] for start, end in pairwise(offsets)]

    tiles = zip(*read_scalars("host", "row", "column"), strict=True)
    scalars = read_scalars("indexed", "core", "home", "node", "size", "copies")
    return map(
        _NodeRecord, tiles, *scalars, read_arrays("tokens"), read_arrays("weights")
    )


def _search_tile(
    records: list[_NodeRecord], similarity: Fraction
) -> Iterator[tuple[int, int, int]]:
    """Yield ``(node, spanning tree root, linked row count)`` for the linked nodes in a tile.

    Core nodes come first in the index. In its home block, a node is compared only with the nodes
    that precede it.
    """
    indexed = [record for record in records if record.indexed]
    if not indexed:
        return
    index = InvertedLists([record.tokens for record in indexed])
    nodes, sizes, copies = np.array([(r.node, r.size, r.copies) for r in indexed]).T
    roots = nodes.copy()
    link_counts = np.zeros_like(nodes)
    query_results = []
    num_core = sum(record.core for record in indexed)
    numerator, denominator = _min_overlap_fraction(similarity)

    for query in (record for record in records if not record.indexed):
        min_size = max(int(sizes.min()), math.ceil(query.size * similarity))
        min_overlap = -(-(query.size + min_size) * numerator // denominator)
        is_home_block = query.home == query.tile[0]
        id_limit = (
            num_core + int(nodes[num_core:].searchsorted(query.node))
            if is_home_block
            else len(nodes)
        )
        matches, overlaps = index.search(
            query.tokens, query.weights, min_overlap, id_limit
        )
        matches = matches[
            overlaps * denominator >= (query.size + sizes[matches]) * numerator
        ]
        if len(matches):
            link_counts[matches] += query.copies
            roots_to_merge = np.append(roots[matches], roots[nodes == query.node])
            roots[np.isin(roots, roots_to_merge)] = roots_to_merge.min()
            query_results.append((query.node, matches[0], copies[matches].sum()))

    yield from (
        (node, roots[neighbor], count) for node, neighbor, count in query_results
    )
    yield from zip(
        nodes[link_counts > 0],
        roots[link_counts > 0],
        link_counts[link_counts > 0],
        strict=True,
    )


def _assign_components(nodes: DataFrame, links: DataFrame) -> DataFrame:
    """Return each shingle set's size, link count per row, and its component's minimum id."""
    roots = connected_components(links.select("node", "root"))
    members = stage(
        nodes.drop("shingles")
        .join(roots, "node", "left")
        .join(links.groupBy("node").agg(F.sum("links").alias("links")), "node", "left")
        .withColumn("root", coalesce("root", "node"))
        .withColumn("links", coalesce("links", lit(0)) + F.col("copies") - 1)
    )
    component_ids = members.groupBy("root").agg(F.min("first_id").alias("component_id"))
    return join_group_summary(members, component_ids, ["root"]).select(
        "set", "size", "links", "component_id"
    )
