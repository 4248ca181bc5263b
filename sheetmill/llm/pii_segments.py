"""Candidate segment generation and feature extraction for PII detection.

A segment is up to ``MAX_ATOMS`` connected atoms (alphanumeric tokens). Adjacent atoms are connected
if they are joined by punctuation without a space, if both are numbers, or if one is a spelled-out
"at" or "dot". A segment must contain a cue: a digit, an at-sign, or a spelled-out "at" or "dot".
Plain prose has no cues, so it costs only a single scan.
"""

from __future__ import annotations

import ipaddress
import re
from collections.abc import Iterator
from functools import lru_cache
from itertools import pairwise

from sheetmill.llm.pii_rules import is_address, is_card_number
from sheetmill.llm.semi_crf import Segment

MAX_ATOMS = 12
MAX_CHARACTERS = 96
CUE_PATTERN = r"[0-9@]|[\[({](?:at|AT)[\])}]|[ \[({](?:dot|DOT)[ \])}]"

_MAX_GAP = 3
_SPELLED_OUT_SYMBOLS = {"at", "dot"}

_CUE_RE = re.compile(CUE_PATTERN)
_ATOM_RE = re.compile(r"[^\W_]+")
_AT_RE = re.compile(r" ?(?:@|[ \[({]at[ \])}]) ?")
_DOT_RE = re.compile(r" ?(?:\[\.\]|[ \[({]dot[ \])}]) ?")
_EMAIL_RE = re.compile(r"[\w.%+-]+@[\w-]+(?:\.[\w-]+)*\.[a-z]{2,}")
_LETTERS = re.compile(r"[^\W\d_]+")
_NUMBER = re.compile("0+")
_DIGITS_TO_ZERO = str.maketrans("123456789", "0" * 9)


def find_atom_chains(text: str) -> Iterator[list[re.Match]]:
    """Yield the maximal chains of connected atoms around the text's cues."""
    for start, end in _find_cue_windows(text):
        chain: list[re.Match] = []
        for atom in _ATOM_RE.finditer(text, start, end):
            if chain and not _are_atoms_connected(text, chain[-1], atom):
                yield from _keep_chain_with_cue(text, chain)
                chain = []
            chain.append(atom)
        yield from _keep_chain_with_cue(text, chain)


def generate_segments(text: str, chain: list[re.Match]) -> Iterator[Segment]:
    """Yield the candidate segments in one chain, ordered by end offset."""
    for last, last_atom in enumerate(chain):
        for first in range(max(last - MAX_ATOMS + 1, 0), last + 1):
            start, end = chain[first].start(), last_atom.end()
            if end - start > MAX_CHARACTERS or not _CUE_RE.search(text, start, end):
                continue
            place = f"{first == 0}/{last == len(chain) - 1}"
            yield Segment(start, end, _extract_features(text, start, end, place))
            if start and text[start - 1] in "+(":
                yield Segment(
                    start - 1, end, _extract_features(text, start - 1, end, place)
                )


def _find_cue_windows(text: str) -> Iterator[tuple[int, int]]:
    """Yield disjoint windows covering every segment with a cue, padded to detect its boundaries."""
    padding = 2 * MAX_CHARACTERS
    cues = [cue.start() for cue in _CUE_RE.finditer(text)]
    gaps = [pair for pair in pairwise(cues) if pair[1] - pair[0] > 2 * padding]
    boundaries = [*cues[:1], *(cue for pair in gaps for cue in pair), *cues[-1:]]
    for first, last in zip(boundaries[::2], boundaries[1::2], strict=True):
        yield max(first - padding, 0), last + padding


def _keep_chain_with_cue(text: str, chain: list[re.Match]) -> list[list[re.Match]]:
    return (
        [chain]
        if chain and _CUE_RE.search(text, chain[0].start(), chain[-1].end())
        else []
    )


def _are_atoms_connected(text: str, left: re.Match, right: re.Match) -> bool:
    gap = text[left.end() : right.start()]
    if len(gap) > _MAX_GAP or not gap.isprintable():
        return False
    if " " not in gap or "@" in gap or (left[0].isdigit() and right[0].isdigit()):
        return True
    return (
        left[0].lower() in _SPELLED_OUT_SYMBOLS
        or right[0].lower() in _SPELLED_OUT_SYMBOLS
    )


def _extract_features(text: str, start: int, end: int, place: str) -> tuple[str, ...]:
    """Extract features from the segment's layout, format checks and surrounding context."""
    value = _deobfuscate(text[start:end])
    layout = _to_char_layout(value)
    is_numeric = "a" not in layout
    checks = (
        "@" in layout and _EMAIL_RE.fullmatch(value) is not None,
        (is_numeric and layout.count(".") == 3 and is_address(value))
        or _is_ipv6_address(value),
        is_numeric and is_card_number(value),
    )
    context = *_left_context_features(
        text[max(start - 24, 0) : start]
    ), _right_context_feature(text[end : end + 6])
    return _format_features(
        layout, value[0] if is_numeric else "a", checks, place, *context
    )


@lru_cache(1 << 14)
def _format_features(
    layout: str,
    opening: str,
    checks: tuple,
    place: str,
    word: str,
    left: str,
    right: str,
) -> tuple[str, ...]:
    shape = _NUMBER.sub("0", layout)
    is_numeric = "a" not in layout
    symbols = "".join(sorted(set(shape)))
    return (
        "bias",
        f"layout={layout}",
        f"layout,checks={layout},{checks}",
        f"shape={shape}",
        f"signs,digits={symbols},{min(layout.count('0'), 20)}",
        f"opening={opening}",
        f"checks={checks}",
        f"checks,signs={checks},{symbols}",
        f"checks,place={checks},{place}",
        f"left={left},{is_numeric}",
        f"right={right},{is_numeric}",
        f"word={word}",
    )


@lru_cache
def _left_context_features(context: str) -> tuple[str, str]:
    """Return the last word before a segment and the layout of the characters just before it."""
    return (
        "".join(_LETTERS.findall(context.lower())[-1:]),
        _to_char_layout(_deobfuscate(context))[-2:],
    )


@lru_cache
def _right_context_feature(context: str) -> str:
    return _to_char_layout(_deobfuscate(context))[:2]


def _deobfuscate(value: str) -> str:
    """Lowercase the value and normalise obfuscated at-signs and dots to ``@`` and ``.``."""
    return _DOT_RE.sub(".", _AT_RE.sub("@", value.lower()))


def _to_char_layout(value: str) -> str:
    """Replace each digit with ``0`` and each run of letters with ``a``."""
    return _LETTERS.sub("a", value).translate(_DIGITS_TO_ZERO)


def _is_ipv6_address(value: str) -> bool:
    try:
        return value.count(":") > 2 and ipaddress.IPv6Address(value) is not None
    except ValueError:
        return False
