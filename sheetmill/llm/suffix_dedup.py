"""Exact substring deduplication across documents, using prefix doubling over all suffixes.

Distinct texts are concatenated in id order, giving each byte a global position. The rank of a
position is the smallest position whose suffix starts with the same h bytes. Each iteration pairs
the ranks at p and p + h, sorts the pairs in Spark and reranks by them, which doubles h. Positions
with a unique pair are dropped. Once h reaches the minimum match length, a rank that points into an
earlier document marks a duplicate.

Within a duplicated passage, ranks increase by one with the position, so they are run-length
encoded: the row (``low``, ``high``, ``shift``) gives each position p in [low, high) the rank
p - shift. An iteration therefore costs one row per passage rather than per byte.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    array_union,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    expr,
    get,
    greatest,
    inline,
    least,
    lit,
    sequence,
    sort_array,
    struct,
    substring,
    transform,
    when,
    xxhash64,
    zip_with,
)

from sheetmill.functions.columns import column
from sheetmill.llm.columns import (
    map_span_gaps,
    fingerprint,
    let,
    merge_spans,
    enrich_from_lookup,
)
from sheetmill.llm.seed_ranks import (
    SHARD_POSITIONS,
    compute_seed_ranks,
    find_candidate_spans,
)
from sheetmill.llm.staging import stage, stage_with_metrics
from sheetmill.llm.tasks import prepare_session
from sheetmill.operators.ordered import add_prefix_sum

# Runs are split at block boundaries, which turns range joins into equi-joins and bounds group size.
_BLOCK_SIZE = 256
_TEXT_BLOCK_SIZE = 4096


def remove_repeated_passages(
    docs: DataFrame,
    length: int = 50,
    *,
    seed: int | None = None,
    doc_id: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Remove every ``length``-byte substring that also occurs in a document with a smaller id.

    Texts are compared as UTF-8 bytes. Matches never cross document boundaries and are always
    evaluated against the original input. Prefix doubling starts from ranks of ``seed`` bytes, 40%
    of ``length`` by default. Shorter seeds give the same result, but cause chance matches that
    fragment the runs.

    Every row is returned with ``n_bytes``, ``n_removed``, ``removed_spans`` (maximal spans, as
    start and end) and ``kept``, which is binary because a removal may split a character. Existing
    columns with these names are replaced. Null text is treated as empty. Rows with the same id are
    not deduplicated against each other, and rows with a null id are excluded from matching.
    """
    seed = math.ceil(length * 2 / 5) if seed is None else seed
    if not 1 <= seed <= length:
        raise ValueError("the seed has at least one byte, and at most the length")
    text_bytes = coalesce(column(text), lit("")).cast("binary")
    texts = (
        prepare_session(docs)
        .select(column(doc_id).alias("doc_id"), text_bytes.alias("bytes"))
        .filter(col("doc_id").isNotNull() & (F.length("bytes") >= length))
        .withColumn("version", xxhash64("bytes"))
    )
    text_offsets, total_bytes = _assign_text_offsets(texts)
    candidate_spans = stage(
        find_candidate_spans(texts, length, total_bytes).join(text_offsets, "version")
    )
    fragments, metrics = stage_with_metrics(
        _pieces(texts, candidate_spans, seed), size=F.sum(F.length("bytes"))
    )

    num_shards = total_bytes // SHARD_POSITIONS + 1
    ranks = stage(
        compute_seed_ranks(fragments, seed, length, metrics["size"] or 0, num_shards)
    )
    prefix_length = seed
    while prefix_length < length and not ranks.isEmpty():
        offset = min(prefix_length, length - prefix_length)
        ranks = stage(_rerank(_build_rank_pairs(ranks, offset)))
        prefix_length = prefix_length + offset
    lookup_df = text_offsets.select("key", "doc_id").join(
        _find_duplicate_spans(ranks, text_offsets, length), "key", "left"
    )

    def build_output_columns(match: Column) -> dict[str, Column]:
        size = F.length(text_bytes)
        full_span = array(struct(lit(0).alias("start"), size.alias("end")))
        spans = coalesce(
            when(column(doc_id) > match["doc_id"], full_span),
            when(column(doc_id).isNotNull(), match["spans"]),
            array(),
        )
        n_removed = aggregate(
            spans, lit(0), lambda acc, span: acc + (span["end"] - span["start"])
        )
        return {
            "n_bytes": size.cast("long"),
            "n_removed": n_removed.cast("long"),
            "removed_spans": spans,
            "kept": let(text_bytes, lambda data: _remove_byte_spans(data, spans)),
        }

    return enrich_from_lookup(
        docs, stage(lookup_df), {"key": fingerprint(text_bytes)}, build_output_columns
    )


def _assign_text_offsets(texts: DataFrame) -> tuple[DataFrame, int]:
    """Assign each distinct text a global offset ``base``, and also return the total size.

    Texts are ordered by their smallest id. Each is followed by one position of padding, so that no
    rank pair crosses into the next text. ``earlier`` is the end offset of texts with smaller ids.
    """
    key = fingerprint(col("bytes")).alias("key")
    size = F.length("bytes").alias("size")
    distinct_df = texts.groupBy(key, "version", size).agg(
        F.min("doc_id").alias("doc_id")
    )
    distinct_df, metrics = stage_with_metrics(
        distinct_df.selectExpr("*", "size + 1L room"), size=F.sum("room")
    )
    prefix_sums = add_prefix_sum(distinct_df, [], ["doc_id", "version"], "room")
    earlier_end = F.min("before").over(Window.partitionBy("doc_id")).alias("earlier")
    text_offsets = prefix_sums.select(
        *distinct_df.columns, col("before").alias("base"), earlier_end
    )
    return stage(text_offsets), metrics["size"] or 0


def _pieces(texts: DataFrame, candidate_spans: DataFrame, seed: int) -> DataFrame:
    """Split the candidate spans' bytes into fragments whose seeds all start in one shard."""

    def extract_spans(text_bytes: Column) -> Column:
        def extract_span(start: Column, end: Column) -> Column:
            span_bytes = substring(text_bytes, start + 1, end - start)
            return struct(
                (col("base") + start).alias("origin"), span_bytes.alias("bytes")
            )

        return zip_with("starts", "ends", extract_span)

    joined_df = texts.join(candidate_spans, ["doc_id", "version"])
    spans_df = joined_df.select(inline(let(col("bytes"), extract_spans)))
    origin = col("origin")
    low = col("low")
    high = col("high")
    seed_ranges = spans_df.withColumns(
        {"low": origin, "high": origin + F.length("bytes") - (seed - 1)}
    )
    fragment = substring(
        "bytes", (low - origin + 1).cast("int"), (high - low + seed - 1).cast("int")
    )
    return (
        _split_into_blocks(seed_ranges, SHARD_POSITIONS)
        .select(
            expr("int(block) AS address"),
            low.alias("position"),
            fragment.alias("bytes"),
        )
        .distinct()
    )


def _split_into_blocks(intervals: DataFrame, block_size: int) -> DataFrame:
    """Split the intervals [``low``, ``high``) so that each lies within one ``block``."""
    blocks = sequence(
        expr(f"low div {block_size}"), expr(f"(high - 1) div {block_size}")
    )
    start = col("block") * block_size
    return intervals.withColumn("block", explode(blocks)).withColumns(
        {"low": greatest("low", start), "high": least("high", start + block_size)}
    )


def _shift_intervals(intervals: DataFrame, offset: Column) -> DataFrame:
    return intervals.withColumns(
        {"low": col("low") + offset, "high": col("high") + offset}
    )


def _intersect_intervals(
    left: DataFrame, right: DataFrame, join_keys: list[str]
) -> DataFrame:
    """Join overlapping intervals on ``join_keys`` and return their intersections."""
    right = right.withColumnsRenamed({"low": "other_low", "high": "other_high"})
    return (
        left.join(right, join_keys)
        .filter("low < other_high AND other_low < high")
        .withColumns(
            {"low": greatest("low", "other_low"), "high": least("high", "other_high")}
        )
        .drop("other_low", "other_high")
    )


def _build_rank_pairs(ranks: DataFrame, offset: int) -> DataFrame:
    """Pair each position's rank with the rank ``offset`` positions ahead, if neither is unique.

    A row represents the positions r + ``shift`` with the pair (r, r + ``gap``), for every first
    rank r in [``low``, ``high``).
    """
    next_ranks = (
        _shift_intervals(ranks, lit(-offset))
        .filter("high > 0")
        .selectExpr("greatest(low, 0) AS low", "high", "shift AS next_shift")
    )
    pairs = _intersect_intervals(
        _split_into_blocks(ranks, _BLOCK_SIZE),
        _split_into_blocks(next_ranks, _BLOCK_SIZE),
        ["block"],
    )
    gap = offset + col("shift") - col("next_shift")
    by_rank = _shift_intervals(pairs, -col("shift")).select(
        "low", "high", "shift", gap.alias("gap")
    )
    return stage(_split_into_blocks(by_rank, _BLOCK_SIZE))


def _rerank(pairs: DataFrame) -> DataFrame:
    """Rank each position by the smallest position with the same pair, dropping unique pairs.

    Identical runs are pre-aggregated before the shuffle, and the number of distinct runs per block
    is bounded, so group size does not grow with the number of duplicates. Spark can split skewed
    partitions in the join back to ``pairs``.
    """
    keys = ["block", "gap"]
    sorted_runs = sort_array(collect_list(struct("shift", "low", "high", "copies")))
    leaders = (
        pairs.groupBy(*keys, "low", "high")
        .agg(F.min("shift").alias("shift"), count("*").alias("copies"))
        .groupBy(*keys)
        .agg(sorted_runs.alias("runs"), F.sum("copies").alias("copies"))
        .filter("copies > 1")
        .select(*keys, inline(_split_by_leading_run(col("runs"))))
        .filter("leader IS NOT NULL")
    )
    matched_df = _shift_intervals(
        _intersect_intervals(pairs, leaders.hint("rebalance"), keys), col("shift")
    )
    return matched_df.select(
        "low", "high", (col("shift") - col("leader")).alias("shift")
    )


def _split_by_leading_run(runs: Column) -> Column:
    """Split a block into intervals wherever the first covering run in sorted ``runs`` changes.

    ``leader`` is that run's shift, or null where fewer than two positions share the pair.
    """

    def find_leader_at(boundary: Column) -> Column:
        def get_leader_shift(covering_runs: Column) -> Column:
            first_run = get(covering_runs, 0)
            return when(
                (F.size(covering_runs) > 1) | (first_run["copies"] > 1),
                first_run["shift"],
            )

        leader = let(
            F.filter(
                runs, lambda run: (run["low"] <= boundary) & (boundary < run["high"])
            ),
            get_leader_shift,
        )
        return struct(boundary.alias("edge"), leader.alias("leader"))

    def filter_change_points(points: Column) -> Column:
        def is_leader_change(point: Column, i: Column) -> Column:
            return ~point["leader"].eqNullSafe(get(points, i - 1)["leader"])

        return F.filter(points, is_leader_change)

    def to_intervals(points: Column) -> Column:
        def to_interval(point: Column, i: Column) -> Column:
            low = point["edge"]
            high = get(points, i + 1)["edge"]
            return struct(
                low.alias("low"), high.alias("high"), point["leader"].alias("leader")
            )

        return transform(points, to_interval)

    boundaries = sort_array(array_union(runs["low"], runs["high"]))
    return let(
        let(transform(boundaries, find_leader_at), filter_change_points), to_intervals
    )


def _find_duplicate_spans(
    ranks: DataFrame, text_offsets: DataFrame, length: int
) -> DataFrame:
    """Find each text's spans covered by substrings whose rank points into an earlier document."""
    extents = text_offsets.withColumns(
        {"low": col("base"), "high": col("base") + col("size")}
    )
    extents = _split_into_blocks(
        extents.select("key", "base", "earlier", "low", "high"), _TEXT_BLOCK_SIZE
    )
    duplicates = _intersect_intervals(
        _split_into_blocks(ranks.filter("shift > 0"), _TEXT_BLOCK_SIZE),
        extents,
        ["block"],
    )
    start = col("low") - col("base")
    end = col("high") - col("base") + (length - 1)
    spans_df = duplicates.filter("low - shift < earlier").select(
        "key", start.cast("int").alias("start"), end.cast("int").alias("end")
    )
    return merge_spans(spans_df, ["key"])


def _remove_byte_spans(text_bytes: Column, spans: Column) -> Column:
    """Return the bytes outside ``spans``. Joining them as strings leaves the bytes unchanged."""

    def slice_as_string(start: Column, end: Column) -> Column:
        return substring(text_bytes, start + 1, end - start).cast("string")

    return array_join(
        map_span_gaps(spans, F.length(text_bytes), slice_as_string), ""
    ).cast("binary")
