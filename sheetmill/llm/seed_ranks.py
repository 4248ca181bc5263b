"""Initial ranks for prefix doubling.

Nearly all suffixes of a corpus are unique within a few dozen bytes, so doubling would sort them
only to discard them. Winnowing (Schleimer, Wilkerson and Aiken 2003) filters them out first, at a
tenth of the cost: equal substrings have equal minimizers (anchors), so a substring whose minimizer
occurs in no other text cannot be a duplicate. Positions in the remaining candidate spans are then
ranked by their seed, a fixed-length prefix.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from sheetmill.llm import parcels
from sheetmill.llm.arrays import (
    GOLDEN_RATIO_64,
    to_list_array,
    mix64,
    chunk_texts,
    concat_ranges,
    find_runs,
)
from sheetmill.llm.parcels import (
    PackedShuffle,
    compute_bucket_count,
    repartition_by_address,
)

SHARD_POSITIONS = 1 << 21

# Hash bits that identify a seed within its bucket, whose size is bounded. A collision causes a
# false removal only if the two substrings also match on all their other seeds.
_NAME_BITS = 40

_CHUNK_SIZE = 1 << 16
_CANDIDATE_SPANS_SCHEMA = "version long, starts array<int>, ends array<int>"


def find_candidate_spans(texts: DataFrame, length: int, total_bytes: int) -> DataFrame:
    """Find disjoint spans per text that cover every possibly shared ``length``-byte substring.

    ``texts`` has the columns ``bytes`` and ``version`` (the content hash). The result has
    ``version`` and the spans' ``starts`` and ``ends``. Hash collisions only enlarge the spans.
    """
    num_buckets = compute_bucket_count(
        texts, 2 * total_bytes // (length - _minimizer_size(length) + 2)
    )
    location_fields = {"version": "<i8", "start": "<i4", "size": "<i4"}
    anchors = PackedShuffle(
        {"anchor": "<u4", "shared": "?", **location_fields}, num_buckets
    )
    hit_shuffle = PackedShuffle(location_fields, num_buckets)
    # Sorting keeps batches deterministic across task retries and makes duplicates adjacent.
    sorted_df = texts.select("version", "bytes").sortWithinPartitions("version")
    minimizers_df = sorted_df.mapInArrow(
        partial(_route_minimizers, anchors, length), parcels.SCHEMA
    )
    hits_df = anchors.deliver(minimizers_df).applyInArrow(
        lambda bucket: _route_hits(anchors.unpack(bucket), hit_shuffle), parcels.SCHEMA
    )
    return hit_shuffle.deliver(hits_df).applyInArrow(
        lambda bucket: _merge_hits(hit_shuffle.unpack(bucket), length),
        _CANDIDATE_SPANS_SCHEMA,
    )


def compute_seed_ranks(
    fragments: DataFrame,
    seed_length: int,
    length: int,
    total_bytes: int,
    num_shards: int,
) -> DataFrame:
    """Rank positions by a hash of their first ``seed_length`` bytes.

    Only positions that may be part of a ``length``-byte duplicate are kept. ``fragments`` has the
    columns ``bytes``, ``position`` (of the first byte) and ``address`` (the shard in which all of
    the fragment's seeds start). The result is run-length encoded as described in
    :mod:`suffix_dedup`. Each shard sends one request per distinct seed, so a very frequent seed
    does not cause bucket skew.
    """
    request_shuffle = PackedShuffle(
        {"name": "<u8", "position": "<i8"}, compute_bucket_count(fragments, total_bytes)
    )
    response_shuffle = PackedShuffle({"position": "<i8", "shift": "<i8"}, num_shards)

    def build_requests(shard: pa.Table) -> pa.Table:
        positions, hashes, first_idx = _seeds(shard, seed_length)
        distinct_idx = np.flatnonzero(first_idx == np.arange(len(first_idx)))
        hashes = hashes[distinct_idx]
        seed_keys = hashes >> (64 - _NAME_BITS)
        return request_shuffle.pack(
            hashes % request_shuffle.buckets,
            name=seed_keys,
            position=positions[distinct_idx],
        )

    def build_responses(bucket: pa.Table) -> pa.Table:
        records = request_shuffle.unpack(bucket)
        records = records.take(np.argsort(records["position"], kind="stable"))
        first_idx = _first_occurrence_indices(records["name"])
        duplicate_idx = np.flatnonzero(np.bincount(first_idx)[first_idx] > 1)
        positions = records["position"][duplicate_idx]
        shifts = positions - records["position"][first_idx[duplicate_idx]]
        return response_shuffle.pack(
            positions // SHARD_POSITIONS, position=positions, shift=shifts
        )

    def rank_shard(shard: pa.Table, shard_responses: pa.Table) -> pa.Table:
        positions, _, first_idx = _seeds(shard, seed_length)
        records = response_shuffle.unpack(shard_responses)
        response_idx = positions.searchsorted(records["position"])
        ranks = positions.copy()
        is_duplicate = np.bincount(first_idx, minlength=len(first_idx)) > 1
        ranks[response_idx] -= records["shift"]
        is_duplicate[response_idx] = True
        candidate_idx = np.flatnonzero(is_duplicate[first_idx])
        candidate_idx = candidate_idx[
            _consecutive_run_mask(positions[candidate_idx], length - seed_length + 1)
        ]
        positions, shifts = (
            positions[candidate_idx],
            positions[candidate_idx] - ranks[first_idx[candidate_idx]],
        )
        starts, sizes = find_runs(positions - np.arange(len(positions)), shifts)
        lows = positions[starts]
        return pa.table({"low": lows, "high": lows + sizes, "shift": shifts[starts]})

    by_shard = repartition_by_address(fragments).groupBy("address")
    requests = request_shuffle.deliver(
        by_shard.applyInArrow(build_requests, parcels.SCHEMA)
    )
    responses = response_shuffle.deliver(
        requests.applyInArrow(build_responses, parcels.SCHEMA)
    )
    return by_shard.cogroup(responses).applyInArrow(
        rank_shard, "low long, high long, shift long"
    )


def _minimizer_size(length: int) -> int:
    return math.ceil(0.63 * length)


def _hash_ngrams(data: bytes, size: int) -> np.ndarray:
    """Hash every ``size``-byte n-gram in ``data``."""
    width = 8 if size >= 8 else 1
    hashes = np.ndarray(len(data) - width + 1, f"<u{width}", data, strides=(1,)).astype(
        np.uint64
    )
    while width < size:
        step = min(width, size - width)
        hashes = (
            mix64(hashes[:-step] + np.uint64(width)) + hashes[step:] * GOLDEN_RATIO_64
        )
        width += step
    return hashes


def _find_minimizers(texts: pa.Array, length: int) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield the row, start, size and minimizer of each run of windows that share a minimizer."""
    for first_row, chunk in chunk_texts(texts, 16 * _CHUNK_SIZE):
        sizes = pc.binary_length(chunk).to_numpy()
        data = b"".join(chunk.to_pylist())
        ends = np.cumsum(sizes)
        for offset in range(0, len(data) - length + 1, _CHUNK_SIZE):
            width = _minimizer_size(length)
            min_hashes = _hash_ngrams(
                data[offset : offset + _CHUNK_SIZE + length - 1], width
            )
            while width < length:
                step = min(width - _minimizer_size(length) + 1, length - width)
                min_hashes = np.minimum(min_hashes[:-step], min_hashes[step:])
                width = width + step
            is_run_start = np.append(True, min_hashes[1:] != min_hashes[:-1])
            is_run_start[
                ends[(offset <= ends) & (ends < offset + len(min_hashes))] - offset
            ] = True
            starts = offset + np.flatnonzero(is_run_start)
            rows = ends.searchsorted(starts, "right")
            stops = np.minimum(
                np.append(starts[1:], offset + len(min_hashes)), ends[rows] - length + 1
            )
            columns = (
                rows + first_row,
                starts - (ends - sizes)[rows],
                stops - starts,
                min_hashes[is_run_start],
            )
            yield tuple(values[stops > starts] for values in columns)


def _route_minimizers(
    anchors: PackedShuffle, length: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Route each run to its minimizer's bucket.

    If several texts in the batch already share a minimizer, one run goes to that bucket to mark it
    as shared. The others are salted, so that a passage common to many texts does not cause skew.
    """
    for batch in batches:
        versions, distinct_idx = np.unique(
            batch["version"].to_numpy(), return_index=True
        )
        column_chunks = zip(
            *_find_minimizers(batch["bytes"].take(distinct_idx), length), strict=True
        )
        rows, starts, sizes, hashes = map(np.concatenate, column_chunks)
        hashes = mix64(hashes)
        first_idx = _first_occurrence_indices(hashes)
        is_shared = _any_in_group(rows != rows[first_idx], first_idx)
        salt = np.where(is_shared, np.arange(len(first_idx)) - first_idx, 0).astype(
            np.uint64
        )
        bucket_ids = ((hashes >> 32) + salt) % anchors.buckets
        locations = {"version": versions[rows], "start": starts, "size": sizes}
        yield from anchors.pack(
            bucket_ids, anchor=hashes, shared=is_shared, **locations
        ).to_batches()


def _route_hits(records: np.ndarray, hit_shuffle: PackedShuffle) -> pa.Table:
    """Route runs whose minimizer occurs in multiple texts to their text's bucket."""
    first_idx = _first_occurrence_indices(records["anchor"])
    is_shared = records["shared"] | (
        records["version"] != records["version"][first_idx]
    )
    locations = {
        name: records[name][_any_in_group(is_shared, first_idx)]
        for name in hit_shuffle.fields
    }
    return hit_shuffle.pack(locations["version"] % hit_shuffle.buckets, **locations)


def _merge_hits(records: np.ndarray, length: int) -> pa.Table:
    """Merge the byte ranges covered by each text's runs into disjoint spans."""
    versions, text_idx = np.unique(records["version"], return_inverse=True)
    starts = text_idx << 32 | records["start"]
    starts, ends = np.sort(starts), np.sort(starts + records["size"] + length - 1)
    gaps = starts[1:] > ends[:-1]
    starts, ends = starts[np.append(True, gaps)], ends[np.append(gaps, True)]
    counts = np.bincount(starts >> 32)
    starts, ends = (
        to_list_array(bounds.astype(np.int32), counts) for bounds in (starts, ends)
    )
    return pa.table({"version": versions, "starts": starts, "ends": ends})


def _seeds(
    shard: pa.Table, seed_length: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return a shard's sorted positions, their seed hashes and the first index of each hash."""
    shard = shard.sort_by("position")
    sizes = pc.binary_length(shard["bytes"]).to_numpy().astype(np.int64)
    data = b"".join(shard["bytes"].to_pylist())
    counts = sizes - seed_length + 1
    chunks = (
        data[i : i + _CHUNK_SIZE + seed_length - 1]
        for i in range(0, len(data) - seed_length + 1, _CHUNK_SIZE)
    )
    hashes = np.concatenate(
        [mix64(_hash_ngrams(chunk, seed_length)) for chunk in chunks]
    )
    hashes = hashes[concat_ranges(np.cumsum(sizes) - sizes, counts)]
    return (
        concat_ranges(shard["position"].to_numpy(), counts),
        hashes,
        _first_occurrence_indices(hashes),
    )


def _consecutive_run_mask(positions: np.ndarray, min_run_length: int) -> np.ndarray:
    """Return a mask of the positions in consecutive runs of at least ``min_run_length``.

    Runs at a shard boundary are also included, since they may continue in the adjacent shard.
    Every seed of a duplicated substring is itself duplicated, so other positions can be dropped.
    """
    starts, sizes = find_runs(positions - np.arange(len(positions)))
    offsets = positions[starts] % SHARD_POSITIONS
    at_boundary = (offsets == 0) | (offsets + sizes == SHARD_POSITIONS)
    return np.repeat((sizes >= min_run_length) | at_boundary, sizes)


def _first_occurrence_indices(values: np.ndarray) -> np.ndarray:
    """Return the index of each value's first occurrence."""
    values = np.ascontiguousarray(values)
    order = np.argsort(values)
    starts, sizes = find_runs(values[order])
    first_idx = np.empty_like(order)
    first_idx[order] = np.repeat(np.minimum.reduceat(order, starts), sizes)
    return first_idx


def _any_in_group(flags: np.ndarray, group_ids: np.ndarray) -> np.ndarray:
    group_flags = np.zeros(len(group_ids), bool)
    group_flags[group_ids[flags]] = True
    return group_flags[group_ids]
