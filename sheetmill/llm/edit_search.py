"""Approximate substring search under edit distance, using CGK embedding and bit sampling.

The embedding (Chakraborty, Goldenberg and Koucky 2016) is a random walk over a string: each step
emits the current byte, and a random bit keyed by step and byte decides whether to advance. Two
walks diverge after an edit but soon resynchronize, so similar strings have embeddings with a small
Hamming distance. Each hash table samples a subset of the steps, and a window is a candidate for
every item that it matches at all sampled steps.

A window starts at every word of a text. Its walk continues while it still matches some item, so
the window length adapts to the item, and most windows are pruned after a few samples. A walk does
not tolerate many edits near its start, so items are also indexed from their later words, as in
EmbedJoin+ (Zhang and Zhang 2017). It does not tolerate hundreds of edits either, so an item longer
than ``_MAX_WALK_STEPS`` is indexed as overlapping segments of that length. Verification always
uses the full item.
"""

from __future__ import annotations

import logging
import math
import random
from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa

from sheetmill.llm.arrays import GOLDEN_RATIO_64, chunk_texts

log = logging.getLogger(__name__)

_END, _SPACE = 0, 32
_MIN_WIDE_LEAD_BYTE = 0xE0
_PUNCTUATION_TO_SPACE = bytes(
    b if b > 127 or chr(b).isalnum() else _SPACE for b in range(256)
)

_GOES_ON, _ENDS = 1, 2
_BITS_PER_SAMPLE = 2.7
_SPARE_BITS = 10
_STEPS_PER_SAMPLE = 4
_MAX_WALK_STEPS = 432
_TRIALS = 1000
_TRIAL_BYTES = 2 << 20
_MAX_TABLES = 64
_WINDOW_BATCH_SIZE = 1 << 17


def normalize(text: str) -> bytes:
    """Return lowercase UTF-8, collapsing runs of ASCII punctuation and whitespace to one space."""
    return b" ".join(text.lower().encode().translate(_PUNCTUATION_TO_SPACE).split())


def least_edits(item: bytes, window: bytes) -> int:
    """Return the minimum edit distance from ``item`` to a substring of ``window`` (Myers 1999)."""
    if item in window:
        return 0
    match_masks = [0] * 256
    for i, byte in enumerate(item):
        match_masks[byte] |= 1 << i
    mask = (1 << len(item)) - 1
    top_bit = len(item) - 1
    v_pos = mask
    v_neg = 0
    distance = len(item)
    min_distance = len(item)
    for byte in window:
        eq = match_masks[byte] | v_neg
        diag_zero = (((eq & v_pos) + v_pos) ^ v_pos) | eq
        h_pos = v_neg | ~(diag_zero | v_pos) & mask
        h_neg = v_pos & diag_zero
        distance += (h_pos >> top_bit) - (h_neg >> top_bit)
        min_distance = min(min_distance, distance)
        v_pos = (h_neg << 1 | ~(diag_zero | h_pos << 1)) & mask
        v_neg = h_pos << 1 & diag_zero & mask
    return min_distance


class _PackedStrings:
    """Concatenated normalized strings, with the start position of each word or wide character."""

    def __init__(self, strings: Sequence[bytes]):
        self.data = np.frombuffer(bytes([_END]).join([b"", *strings, b""]), np.uint8)
        self._origins = np.flatnonzero(self.data == _END) + 1
        current, previous = self.data[1:], self.data[:-1]
        is_start = (previous <= _SPACE) & (current > _SPACE) | (
            current >= _MIN_WIDE_LEAD_BYTE
        )
        self.starts = np.flatnonzero(is_start) + 1

    def locate(self, positions: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Map buffer positions to string indices and offsets within those strings."""
        indices = self._origins.searchsorted(positions, "right") - 1
        return indices, positions - self._origins[indices]


class _SignatureTable:
    """Hash table of item signatures for one random walk and one sample of its steps.

    The first samples are closely spaced and are enough to prune most windows. After that, one
    sample is drawn from each interval, with bounds growing by a factor of three to cover the item.
    """

    def __init__(
        self, items: _PackedStrings, starts: np.ndarray, max_length: int, number: int
    ):
        rng = np.random.default_rng(number)
        num_dense_samples = math.ceil(
            (math.log2(len(starts)) + _SPARE_BITS) / _BITS_PER_SAMPLE
        )
        bounds = [sample * _STEPS_PER_SAMPLE for sample in range(num_dense_samples + 1)]
        while bounds[-1] < 2 * max_length:
            bounds.append(3 * bounds[-1])
        samples = rng.integers(bounds[:-1], bounds[1:])
        if number == 0:
            # The first table samples step 0 so that even single-character items have a signature.
            samples[0] = 0
        moves = rng.integers(0, 2, (samples[-1], 256), np.uint8)
        moves[:, _END] = 0
        self._legs = np.split(moves, samples[:-1])

        bits = (16 * len(starts) * len(samples)).bit_length()
        self._shift = np.uint64(64 - bits)
        self._flags = np.zeros(1 << bits, np.uint8)
        self._entries: dict[int, dict[int, tuple[int, int]]] = defaultdict(dict)
        positions = starts.copy()
        signatures = np.zeros(len(starts), np.uint64)
        for segment in self._legs:
            next_signatures = _advance_walk(items.data, positions, signatures, segment)
            active = items.data[positions] != _END
            self._enter(signatures[~active], *items.locate(starts[~active]))
            self._flags[signatures[active] >> self._shift] |= _GOES_ON
            starts = starts[active]
            positions = positions[active]
            signatures = next_signatures[active]
        self._enter(signatures, *items.locate(starts))

    def candidates(self, texts: _PackedStrings) -> Iterator[tuple[int, int, int, int]]:
        """Yield ``(text index, item index, min start, max start)`` for each signature match."""
        for batch_start in range(0, len(texts.starts), _WINDOW_BATCH_SIZE):
            starts = texts.starts[batch_start : batch_start + _WINDOW_BATCH_SIZE]
            positions = starts.copy()
            signatures = np.zeros(len(starts), np.uint64)
            for segment in self._legs:
                signatures = _advance_walk(texts.data, positions, signatures, segment)
                flags = self._flags.take((signatures >> self._shift).view(np.int64))
                hits = np.flatnonzero(flags >= _ENDS)
                for signature, text_idx, offset in _rows(
                    signatures[hits], *texts.locate(starts[hits])
                ):
                    for item_idx, (min_offset, max_offset) in self._entries.get(
                        signature, {}
                    ).items():
                        yield text_idx, item_idx, offset - max_offset, offset - min_offset
                active = np.flatnonzero((flags & _GOES_ON).view(bool))
                if not len(active):
                    break
                starts = starts[active]
                positions = positions[active]
                signatures = signatures[active]

    def _enter(
        self, signatures: np.ndarray, items: np.ndarray, offsets: np.ndarray
    ) -> None:
        self._flags[signatures >> self._shift] |= _ENDS
        for signature, item_idx, offset in _rows(signatures, items, offsets):
            min_offset, _ = self._entries[signature].get(item_idx, (offset, offset))
            self._entries[signature][item_idx] = min_offset, offset


class EditIndex:
    """Index for finding items with an edit distance of up to ``edit_share`` of their byte length.

    Items must be normalized and non-empty. Tables are added until ``target_recall`` is reached on
    trial copies with the maximum allowed number of random edits. ``recall`` is the measured value,
    and a warning is logged if it is still below the target at ``_MAX_TABLES``. Exact copies are
    always found.
    """

    def __init__(self, items: Sequence[bytes], edit_share: float, target_recall: float):
        self._items = items
        self._allowed = [int(len(item) * edit_share) for item in items]
        packed = _PackedStrings(items)
        sizes = np.array([len(item) for item in items])
        item_indices, offsets = packed.locate(packed.starts)
        min_suffix_lengths = np.minimum(sizes / 2, _MAX_WALK_STEPS)
        starts = packed.starts[offsets < (sizes - min_suffix_lengths)[item_indices]]
        max_length = min(sizes.max(), _MAX_WALK_STEPS)

        rng = random.Random(0)
        num_trials = min(_TRIALS, int(_TRIAL_BYTES / sizes.mean()) + 1)
        sources = rng.choices(range(len(items)), k=num_trials)
        trials = _PackedStrings(
            [_apply_random_edits(items[i], self._allowed[i], rng) for i in sources]
        )
        self.tables: list[_SignatureTable] = []
        self.recall, found = 0.0, set()
        while self.recall < target_recall and len(self.tables) < _MAX_TABLES:
            self.tables.append(
                _SignatureTable(packed, starts, max_length, len(self.tables))
            )
            found |= {
                i
                for i, item_idx, *_ in self.tables[-1].candidates(trials)
                if item_idx == sources[i]
            }
            self.recall = len(found) / num_trials
        if self.recall < target_recall:
            log.warning(
                "only %.0f%% of the most edited copies are found", 100 * self.recall
            )

    def search(self, texts: pa.Array) -> Iterator[dict[int, int]]:
        """For each text, yield a mapping from matched item index to exact edit distance."""
        for _, chunk in chunk_texts(texts, 6 * _WINDOW_BATCH_SIZE):
            normalized = [normalize(text) for text in chunk.to_pylist()]
            packed = _PackedStrings(normalized)
            windows = defaultdict(set)
            for table in self.tables:
                for text_idx, item_idx, min_start, max_start in table.candidates(
                    packed
                ):
                    size = len(self._items[item_idx])
                    slack = self._allowed[item_idx]
                    windows[text_idx, item_idx].add(
                        (max(min_start - slack, 0), max_start + size + slack)
                    )
            matches: list[dict[int, int]] = [{} for _ in normalized]
            for (text_idx, item_idx), spans in windows.items():
                item, max_edits = self._items[item_idx], self._allowed[item_idx]
                substrings = (
                    normalized[text_idx][start:end]
                    for start, end in _merge_windows(spans)
                )
                distances = [
                    least_edits(item, s)
                    for s in substrings
                    if len(s) >= len(item) - max_edits
                ]
                if distances and min(distances) <= max_edits:
                    matches[text_idx][item_idx] = min(distances)
            yield from matches


def _merge_windows(windows: Iterable[tuple[int, int]]) -> list[list[int]]:
    """Merge overlapping windows so that no byte is verified twice for the same item."""
    merged: list[list[int]] = []
    for start, end in sorted(windows):
        if merged and start < merged[-1][1]:
            merged[-1][1] = max(merged[-1][1], end)
        else:
            merged.append([start, end])
    return merged


def _advance_walk(
    data: np.ndarray, positions: np.ndarray, signatures: np.ndarray, segment: np.ndarray
) -> np.ndarray:
    """Advance ``positions`` in place to the next sampled step and return the updated signatures."""
    for moves in segment:
        positions += np.frombuffer(
            data.take(positions).tobytes().translate(moves), np.uint8
        )
    return (signatures + data.take(positions)) * GOLDEN_RATIO_64


def _rows(*columns: np.ndarray) -> Iterator[tuple]:
    return zip(*(values.tolist() for values in columns), strict=True)


def _apply_random_edits(item: bytes, num_edits: int, rng: random.Random) -> bytes:
    """Return a copy of ``item`` with random insertions, deletions and substitutions."""
    edited = bytearray(item)
    for _ in range(num_edits):
        pos, (removed, added) = rng.randrange(len(edited)), rng.choice(
            [(0, 1), (1, 0), (1, 1)]
        )
        edited[pos : pos + removed] = rng.choices(item, k=added)
    return bytes(edited)
