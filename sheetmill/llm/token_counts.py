"""Token counting with a unigram model, which segments each pre-token into its most likely pieces.

The best segmentation of a prefix does not depend on what follows it. Each task therefore inserts
its distinct pre-tokens into a trie, computes the forward score once per node, and caches the count
at the terminal node. Counting a document then takes one lookup per pre-token and no shuffle.
"""

from __future__ import annotations

import math
from collections.abc import Mapping
from functools import cached_property, lru_cache

import regex
from pyspark.sql import DataFrame

from sheetmill.llm.columns import sanitize_text, expand_struct
from sheetmill.llm.tasks import make_row_udf
from sheetmill.llm.vocabulary import SPLIT_PATTERN

# A score packs the negative log-probability (in millionths of a nat) into the high bits and the
# piece count into the low bits. Adding scores sums both exactly, and the minimum score is the most
# likely segmentation, with ties broken by fewest pieces.
_UNITS_PER_NAT = 1_000_000
_COUNT_BITS = 32

_UNKNOWN_BYTE_PENALTY = 10.0
_STEP_CACHE_SIZE = 1 << 16


class UnigramModel:
    """A unigram model of piece log-probabilities. Out-of-vocabulary bytes are very rare pieces.

    A task's trie is reset once it exceeds ``trie_nodes`` nodes, which bounds memory usage without
    affecting the counts.
    """

    def __init__(
        self,
        log_probabilities: Mapping[bytes, float],
        pattern: str = SPLIT_PATTERN,
        trie_nodes: int = 1 << 19,
    ):
        unknown_log_prob = (
            min(log_probabilities.values(), default=0.0) - _UNKNOWN_BYTE_PENALTY
        )
        pieces = {
            **{bytes([byte]): unknown_log_prob for byte in range(256)},
            **log_probabilities,
        }
        self._scores = {
            piece: (round(-log_probability * _UNITS_PER_NAT) << _COUNT_BITS) + 1
            for piece, log_probability in pieces.items()
        }
        self._pattern = regex.compile(pattern)
        self._trie_nodes = trie_nodes

    @classmethod
    def from_ranks(
        cls, ranks: Mapping[bytes, int], pattern: str = SPLIT_PATTERN
    ) -> UnigramModel:
        """Build a model from a ranked vocabulary, assuming its pieces follow Zipf's law."""
        normalizer = math.fsum(1 / (rank + 1) for rank in ranks.values())
        return cls(
            {
                piece: -math.log((rank + 1) * normalizer)
                for piece, rank in ranks.items()
            },
            pattern,
        )

    def measure(self, text: str) -> tuple[int, int, float]:
        """Return the text's pre-token count, token count and total log-probability."""
        pre_tokens = self._pattern.findall(text, concurrent=False)
        cost, n_tokens = divmod(
            sum(map(self._trie.__getitem__, pre_tokens)), 1 << _COUNT_BITS
        )
        return len(pre_tokens), n_tokens, -cost / _UNITS_PER_NAT

    @cached_property
    def _trie(self) -> _PreTokenTrie:
        return _PreTokenTrie(self._scores, self._trie_nodes)

    def __getstate__(self) -> dict:
        return {name: value for name, value in vars(self).items() if name != "_trie"}


class _PreTokenTrie(dict):
    """Maps each pre-token to the score at its terminal node, inserting it on a cache miss."""

    def __init__(self, scores: dict[bytes, int], capacity: int):
        super().__init__()
        self._scores, self._capacity = scores, capacity
        self._beginnings = {
            piece[: size + 1] for piece in scores for size in range(len(piece))
        }
        self._step = lru_cache(_STEP_CACHE_SIZE)(self._pieces_after)
        self._start_afresh()

    def _start_afresh(self) -> None:
        self.clear()
        self._children: dict[int, int] = {}
        self._forward, self._tails = [0], [b""]

    def __missing__(self, pre_token: str) -> int:
        if len(self._forward) > self._capacity:
            self._start_afresh()
        children = self._children
        forward = self._forward
        tails = self._tails
        node, path_scores = 0, [0]
        for byte in pre_token.encode():
            child = children.get(node << 8 | byte)
            if child is None:
                child = children[node << 8 | byte] = len(forward)
                tail, pieces = self._step(tails[node], byte)
                forward.append(
                    min([path_scores[-size] + score for size, score in pieces])
                )
                tails.append(tail)
            path_scores.append(forward[child])
            node = child
        self[pre_token] = forward[node]
        return forward[node]

    def _pieces_after(
        self, tail: bytes, byte: int
    ) -> tuple[bytes, list[tuple[int, int]]]:
        """Extend a node's tail (its longest suffix that is a prefix of some piece) by one byte.

        Returns the new tail, and the length and score of each piece that ends at that byte.
        """
        tail += bytes([byte])
        while tail not in self._beginnings:
            tail = tail[1:]
        suffixes = (tail[start:] for start in range(len(tail)))
        return tail, [
            (len(suffix), self._scores[suffix])
            for suffix in suffixes
            if suffix in self._scores
        ]


def count_tokens(
    docs: DataFrame, model: UnigramModel, text_col: str = "text"
) -> DataFrame:
    """Add ``n_pre_tokens``, ``n_tokens`` and ``log_probability`` columns for each full text.

    Ties between equally likely segmentations go to the one with the fewest tokens. Null or empty
    text gives zero in all three columns. Rows are counted independently, including duplicates.
    Existing columns with these names are replaced, and all others are preserved.
    """
    return_type = "struct<n_pre_tokens: long, n_tokens: long, log_probability: double>"
    measure_udf = make_row_udf(docs, model, UnigramModel.measure, return_type)
    return expand_struct(docs, measure_udf(sanitize_text(text_col)))
