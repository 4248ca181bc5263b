"""T-occurrence search over weighted inverted lists using DivideSkip (Li, Lu and Lu 2008)."""

from __future__ import annotations

import math
from bisect import bisect_right
from collections.abc import Iterator, Sequence
from heapq import heapify, heappop, heappush

import numpy as np

from sheetmill.llm.arrays import concat_ranges, find_runs

# Cost of probing relative to merging, from the paper. Determines the fraction of long lists.
_MU = 0.0085
_LISTS_PER_PROBE = 256


class InvertedLists:
    """Inverted index mapping each token to the sorted ids of the records that contain it."""

    def __init__(self, records: Sequence[np.ndarray]):
        self._size = len(records)
        record_ids = np.repeat(
            np.arange(len(records)), [len(record) for record in records]
        )
        self._tokens, list_ids = np.unique(np.concatenate(records), return_inverse=True)
        self._entries = np.sort(list_ids * self._size + record_ids)
        self._lengths = np.bincount(list_ids)
        self._ends = np.cumsum(self._lengths)
        self._edges: dict[int, list[int]] = {}

    def search(
        self, tokens: np.ndarray, weights: np.ndarray, min_overlap: int, id_limit: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the ids and weighted overlaps of the records that reach ``min_overlap``.

        Only ids below ``id_limit`` are considered. The longest posting lists, with a total weight
        below ``min_overlap``, are excluded from the merge. The short lists are merged to generate
        candidates, and only those candidates are probed in the long lists.
        """
        positions = np.minimum(self._tokens.searchsorted(tokens), len(self._tokens) - 1)
        matched = np.flatnonzero(self._tokens[positions] == tokens)
        longest_first = matched[
            np.argsort(-self._lengths[positions[matched]], kind="stable")
        ]
        list_ids = positions[longest_first]
        weights = weights[longest_first]
        if not id_limit or weights.sum() < min_overlap:
            return np.zeros(0, np.int64), np.zeros(0, np.int64)

        long_budget = min_overlap / (_MU * math.log2(self._lengths[list_ids[0]]) + 1)
        num_long = int(
            np.cumsum(weights).searchsorted(min(long_budget, min_overlap - 1), "right")
        )
        short_lists = [
            self._edges_of(list_id) for list_id in list_ids[num_long:].tolist()
        ]
        min_short_overlap = min_overlap - int(weights[:num_long].sum())
        runs = list(
            merge_skip(
                short_lists, weights[num_long:].tolist(), min_short_overlap, id_limit
            )
        )
        starts, sizes, run_weights = np.array(runs, np.int64).reshape(-1, 3).T
        candidates = concat_ranges(starts, sizes)
        overlaps = np.repeat(run_weights, sizes)

        while num_long and len(candidates):
            batch = slice(max(num_long - _LISTS_PER_PROBE, 0), num_long)
            probes = list_ids[batch, None] * self._size + candidates
            hits = (
                self._entries.take(self._entries.searchsorted(probes), mode="clip")
                == probes
            )
            overlaps, num_long = overlaps + weights[batch] @ hits, batch.start
            can_qualify = overlaps + weights[:num_long].sum() >= min_overlap
            candidates = candidates[can_qualify]
            overlaps = overlaps[can_qualify]
        return candidates, overlaps

    def _edges_of(self, list_id: int) -> list[int]:
        if list_id not in self._edges:
            end = self._ends[list_id]
            record_ids = (
                self._entries[end - self._lengths[list_id] : end] - list_id * self._size
            )
            starts, sizes = find_runs(record_ids - np.arange(len(record_ids)))
            boundaries = np.column_stack(
                [record_ids[starts], record_ids[starts] + sizes]
            )
            self._edges[list_id] = boundaries.ravel().tolist()
        return self._edges[list_id]


def merge_skip(
    posting_lists: Sequence[Sequence[int]],
    weights: Sequence[int],
    min_overlap: int,
    id_limit: int,
) -> Iterator[tuple[int, int, int]]:
    """Yield ``(start, size, weight)`` for each run of records that reaches ``min_overlap``.

    Each posting list is run-length encoded as the alternating start and end boundaries of its runs
    of consecutive ids, which keeps dense lists short. Lists are popped from the heap until their
    combined weight could reach ``min_overlap``, then all skip to the position of the last one.
    """
    heap = [
        (boundaries[0], list_id) for list_id, boundaries in enumerate(posting_lists)
    ]
    heapify(heap)
    in_run, weight = [0] * len(posting_lists), 0
    while heap:
        popped = []
        max_weight = weight
        position = heap[0][0]
        while heap and (max_weight < min_overlap or heap[0][0] == position):
            position, list_id = heappop(heap)
            popped.append(list_id)
            max_weight += 0 if in_run[list_id] else weights[list_id]
        if position >= id_limit:
            return
        for list_id in popped:
            boundaries = posting_lists[list_id]
            cursor = bisect_right(boundaries, position)
            weight += weights[list_id] * (cursor % 2 - in_run[list_id])
            in_run[list_id] = cursor % 2
            if cursor < len(boundaries):
                heappush(heap, (boundaries[cursor], list_id))
        if weight >= min_overlap:
            yield position, min(heap[0][0], id_limit) - position, weight
