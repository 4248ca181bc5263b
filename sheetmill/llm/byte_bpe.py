"""Byte-level BPE encoding and decoding, without a shuffle.

Most pre-tokens are already in the vocabulary and are found with a single minimal perfect hash
lookup. The rest are split into a linked list of bytes, and adjacent pairs are merged in rank order
using a min-heap, so encoding is O(n log n) even for a word of a million bytes.
"""

from __future__ import annotations

from array import array
from collections.abc import Callable, Mapping
from functools import cached_property, lru_cache
from heapq import heapify, heappop, heappush
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame

from sheetmill.functions.columns import column
from sheetmill.llm.arrays import to_list_array
from sheetmill.llm.columns import sanitize_text, expand_struct
from sheetmill.llm.perfect_hash import PerfectHash
from sheetmill.llm.tasks import make_batch_udf
from sheetmill.llm.vocabulary import SPLIT_PATTERN

_PRE_TOKEN_CACHE_SIZE = 1 << 18
_NO_TOKEN = -1


class ByteBpe:
    """A byte-level BPE tokenizer whose ``ranks`` serve as both token ids and merge priorities."""

    def __init__(self, ranks: Mapping[bytes, int], pattern: str = SPLIT_PATTERN):
        single_bytes = [bytes([byte]) for byte in range(256)]
        if not all(byte in ranks for byte in single_bytes):
            raise ValueError(
                "a byte-level vocabulary needs a token for each of the 256 bytes"
            )
        self._pattern = regex.compile(pattern)
        self._whole = PerfectHash(ranks)
        self._byte_ids = [ranks[byte] for byte in single_bytes]
        self._merges = {
            (ranks[token[:i]], ranks[token[i:]]): rank
            for token, rank in ranks.items()
            for i in range(1, len(token))
            if token[:i] in ranks and token[i:] in ranks
        }
        id_to_token = {rank: token for token, rank in ranks.items()}
        self._tokens = pa.array(
            map(id_to_token.get, range(max(id_to_token) + 1)), pa.binary()
        )

    def encode(self, texts: pa.Array) -> pa.Array:
        """Encode each text as a list of token ids."""
        split = self._pattern.findall
        encode_cached = self._remembering
        packed = [
            b"".join(map(encode_cached, split(text.as_py(), concurrent=False)))
            for text in texts
        ]
        sizes = np.fromiter(map(len, packed), np.int64) // 4
        return to_list_array(np.frombuffer(b"".join(packed), np.int32), sizes)

    def decode(self, id_lists: pa.Array) -> pa.Array:
        """Decode each list of token ids to bytes."""
        ids = pc.list_flatten(id_lists).fill_null(_NO_TOKEN).to_numpy()
        tokens = self._tokens.take(
            pa.array(ids, mask=(ids < 0) | (ids >= len(self._tokens)))
        )
        sizes = pc.list_value_length(id_lists).fill_null(0).to_numpy()
        return pc.binary_join(to_list_array(tokens, sizes), b"")

    @cached_property
    def _remembering(self) -> Callable[[str], bytes]:
        return lru_cache(_PRE_TOKEN_CACHE_SIZE)(self._resolve)

    def _resolve(self, pre_token: str) -> bytes:
        """Encode one pre-token as token ids packed into 32-bit integers."""
        piece = pre_token.encode()
        token_id = self._whole.get(piece)
        return array(
            "i", self._merge(piece) if token_id is None else [token_id]
        ).tobytes()

    def _merge(self, piece: bytes) -> list[int]:
        """Merge adjacent pairs in rank order until no merge applies, breaking ties leftmost first."""
        get_rank = self._merges.get
        ids = [*map(self._byte_ids.__getitem__, piece), _NO_TOKEN]
        prev_pos = list(range(-1, len(ids)))
        next_pos = list(range(1, len(ids) + 1))
        heap = [
            (r, pos)
            for pos, r in enumerate(map(get_rank, pairwise(ids)))
            if r is not None
        ]
        heapify(heap)
        while heap:
            rank, pos = heappop(heap)
            second_pos = next_pos[pos]
            if get_rank((ids[pos], ids[second_pos])) != rank:
                continue
            ids[pos], ids[second_pos] = rank, _NO_TOKEN
            left, right = prev_pos[pos], next_pos[second_pos]
            next_pos[pos], prev_pos[right] = right, pos
            if (merge_rank := get_rank((ids[left], rank))) is not None:
                heappush(heap, (merge_rank, left))
            if (merge_rank := get_rank((rank, ids[right]))) is not None:
                heappush(heap, (merge_rank, pos))
        return [token for token in ids if token != _NO_TOKEN]

    def __getstate__(self) -> dict:
        return {
            name: value for name, value in vars(self).items() if name != "_remembering"
        }


def encode(docs: DataFrame, tokenizer: ByteBpe, text_col: str = "text") -> DataFrame:
    """Add or replace a ``token_ids`` column containing the token ids of each full text.

    Null or empty text yields an empty list. Special token strings are encoded as ordinary text.
    Each row is encoded independently, including duplicates, and all other columns are preserved.
    """
    encode_udf = make_batch_udf(docs, tokenizer, ByteBpe.encode, "array<int>")
    return docs.withColumn("token_ids", encode_udf(sanitize_text(text_col)))


def decode(
    docs: DataFrame, tokenizer: ByteBpe, ids_col: str = "token_ids"
) -> DataFrame:
    """Add or replace a ``decoded`` column containing the bytes decoded from the token ids.

    The output is binary because slicing a list of ids may split a multi-byte character. A null list
    is treated as empty; a list containing a null or an out-of-vocabulary id decodes to null.
    """
    decode_udf = make_batch_udf(docs, tokenizer, ByteBpe.decode, "binary")
    return docs.withColumn("decoded", decode_udf(column(ids_col)))


def round_trip(
    docs: DataFrame, tokenizer: ByteBpe, text_col: str = "text", packed: bool = False
) -> DataFrame:
    """Apply :func:`encode` and then :func:`decode`, using one Python worker per task instead of two.

    If ``packed``, ``token_ids`` is binary: little-endian int32 values for data loaders to memory-map.
    """

    def encode_and_decode(tokenizer: ByteBpe, texts: pa.Array) -> pa.Array:
        ids = tokenizer.encode(texts)
        decoded = tokenizer.decode(ids)
        if packed:
            ids = pa.array(
                [row_ids.values.to_numpy().astype("<u4").tobytes() for row_ids in ids]
            )
        return pa.StructArray.from_arrays([ids, decoded], ["token_ids", "decoded"])

    return_type = (
        f"struct<token_ids: {'binary' if packed else 'array<int>'}, decoded: binary>"
    )
    return expand_struct(
        docs,
        make_batch_udf(docs, tokenizer, encode_and_decode, return_type)(
            sanitize_text(text_col)
        ),
    )
