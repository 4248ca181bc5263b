"""NumPy building blocks for the work inside a task."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


def mix64(values: np.ndarray) -> np.ndarray:
    """Scramble unsigned 64-bit values one to one, so that every bit depends on all."""
    mixed = values + GOLDEN_RATIO_64
    for multiplier in _MIX_MULTIPLIERS:
        mixed ^= mixed >> np.uint64(30)
        mixed *= multiplier
    mixed ^= mixed >> np.uint64(31)
    return mixed


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The concatenation of ``arange(start, start + size)`` for each start and size."""
    return np.repeat(starts - (np.cumsum(sizes) - sizes), sizes) + np.arange(
        sizes.sum()
    )


def find_runs(*columns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The start and the size of each run of rows that are equal in all ``columns``."""
    first = np.zeros(len(columns[0]), bool)
    first[:1] = True
    for values in columns:
        first[1:] |= values[1:] != values[:-1]
    starts = np.flatnonzero(first)
    return starts, np.diff(starts, append=len(first))


def chunk_texts(texts: pa.Array, size: int) -> Iterator[tuple[int, pa.Array]]:
    """Cut a column into slices of whole texts of about ``size`` bytes, each with its first row."""
    ends = np.cumsum(pc.binary_length(texts).to_numpy())
    for start, count in zip(*find_runs(ends // size), strict=True):
        yield int(start), texts.slice(start, count)


def to_matrix(vectors: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    """A column of lists with ``width`` numbers each, as the rows of a matrix."""
    return np.asarray(pc.list_flatten(vectors)).reshape(len(vectors), width)


def to_list_array(values: np.ndarray | pa.Array, sizes: np.ndarray) -> pa.ListArray:
    """Consecutive ``values`` as a column of lists with the given sizes."""
    return pa.ListArray.from_arrays(
        np.append(0, np.cumsum(sizes)).astype(np.int32), values
    )
