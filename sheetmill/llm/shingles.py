"""Sets of word shingles, represented as 64-bit hashes."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh3_64_intdigest

from sheetmill.llm.arrays import mix64, chunk_texts, find_runs

_CHUNK_BYTES = 1 << 20


def shingle_sets(texts: pa.Array, shingle_size: int) -> Iterator[np.ndarray]:
    """Yield the sorted, distinct hashes of each text's ``shingle_size``-word shingles.

    Texts are split on ASCII whitespace, and ASCII letters are lowercased. A text with fewer words
    produces a single shingle of all its words, and a text with no words produces none.
    """
    for _, chunk in chunk_texts(texts, _CHUNK_BYTES):
        word_hashes, offsets = _hash_words(chunk)
        ngram_hashes = [word_hashes]
        for step in range(1, shingle_size):
            ngram_hashes.append(mix64(ngram_hashes[-1][:-1]) + word_hashes[step:])
        for start, end in pairwise(offsets):
            width = min(max(end - start, 1), shingle_size)
            hashes = np.sort(ngram_hashes[width - 1][start : end - width + 1])
            yield hashes[find_runs(hashes)[0]]


def _hash_words(texts: pa.Array) -> tuple[np.ndarray, list[int]]:
    """Return a flat array of word hashes and each text's offset into it."""
    word_lists = pc.ascii_split_whitespace(pc.ascii_lower(texts))
    words = pc.list_flatten(word_lists)
    non_empty = pc.binary_length(words).to_numpy() > 0
    encoded = words.dictionary_encode()
    distinct_words = encoded.dictionary.cast(pa.binary()).to_numpy(zero_copy_only=False)
    hashes = np.fromiter(
        map(xxh3_64_intdigest, distinct_words), np.uint64, len(distinct_words)
    )
    offsets = np.append(0, np.cumsum(non_empty))[word_lists.offsets.to_numpy()]
    return hashes[encoded.indices.to_numpy()[non_empty]], offsets.tolist()
