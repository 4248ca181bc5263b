"""Text statistics that separate prose from low-quality text in any space-delimited language."""

from __future__ import annotations

import math
import unicodedata
from collections import Counter
from functools import cache

import numpy as np

_CHARACTER_KINDS = (
    "lower_case",
    "upper_case",
    "digits",
    "spaces",
    "punctuation",
    "symbols",
)
STATISTICS = (
    *_CHARACTER_KINDS,
    "log_words",
    "log_word_length",
    "log_words_per_line",
    "short_words",
    "distinct_words",
    "commonest_word",
    "repeated_trigrams",
    "repeated_lines",
    "finished_lines",
)

# Punctuation common in prose; all other punctuation counts as symbols.
_PROSE_PUNCTUATION = ".,;:?'\"()-’“”。，、"
_SENTENCE_TERMINATORS = tuple('.?!"”。？！')
_SHORT_WORD_LENGTH = 3


def compute_text_statistics(text: str) -> list[float]:
    """Compute ``STATISTICS`` for a whole text. All but the log features are ratios in [0, 1]."""
    code_points = np.frombuffer(text.encode("utf-32-le"), "<u4")
    kind_counts = np.bincount(
        _build_character_kind_table().take(code_points, mode="clip"),
        minlength=len(_CHARACTER_KINDS),
    )
    words = text.split()
    word_lengths = np.fromiter(map(len, words), np.int64, len(words))
    word_counts = Counter(words)
    num_trigrams = max(len(words) - 2, 0)
    lines = [line for line in map(str.strip, text.splitlines()) if line]
    return [
        *(kind_counts / max(len(text), 1)).tolist(),
        math.log1p(len(words)),
        math.log1p(_safe_ratio(int(word_lengths.sum()), len(words))),
        math.log1p(_safe_ratio(len(words), len(lines))),
        _safe_ratio(int((word_lengths <= _SHORT_WORD_LENGTH).sum()), len(words)),
        _safe_ratio(len(word_counts), len(words)),
        _safe_ratio(max(word_counts.values(), default=1) - 1, len(words)),
        _safe_ratio(
            num_trigrams - len(set(zip(words, words[1:], words[2:], strict=False))),
            num_trigrams,
        ),
        _safe_ratio(len(lines) - len(set(lines)), len(lines)),
        _safe_ratio(
            sum(line.endswith(_SENTENCE_TERMINATORS) for line in lines), len(lines)
        ),
    ]


def _safe_ratio(numerator: int, denominator: int) -> float:
    return numerator / denominator if denominator else 0.0


@cache
def _build_character_kind_table() -> np.ndarray:
    """Map each Basic Multilingual Plane code point to its kind. Higher ones count as symbols."""
    kinds = (
        _CHARACTER_KINDS.index(_classify_character(chr(code)))
        for code in range(0x10000)
    )
    return np.fromiter(kinds, np.uint8)


def _classify_character(character: str) -> str:
    if character.isspace():
        return "spaces"
    if character in _PROSE_PUNCTUATION:
        return "punctuation"
    if unicodedata.category(character)[0] in "LM":
        return "upper_case" if character.isupper() else "lower_case"
    return "digits" if character.isdigit() else "symbols"
