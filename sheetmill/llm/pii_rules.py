"""Rule-based detection of PII in standard formats, using regexes and checksums."""

from __future__ import annotations

import re

import regex

from sheetmill.llm.semi_crf import Span

_NON_DIGIT_PATTERN = re.compile(r"[^0-9]+")

# Maps each digit to the digit sum of its double, for the Luhn check.
_LUHN_DOUBLED_DIGITS = str.maketrans("0123456789", "0246813579")


def extract_digits(value: str) -> str:
    """Remove all non-digit characters from the value."""
    return _NON_DIGIT_PATTERN.sub("", value)


def is_address(value: str) -> bool:
    """Return whether the value has four IPv4 octets, each at most 255."""
    octets = [octet.lstrip("0") for octet in _NON_DIGIT_PATTERN.split(value)]
    return len(octets) == 4 and all(
        len(octet) <= 3 and int(octet or 0) <= 255 for octet in octets
    )


def is_card_number(value: str) -> bool:
    """Return whether the value has 13 to 19 digits that pass the Luhn check."""
    digits = extract_digits(value)
    luhn_digits = digits[::-2] + digits[-2::-2].translate(_LUHN_DOUBLED_DIGITS)
    return 13 <= len(digits) <= 19 and sum(map(int, luhn_digits)) % 10 == 0


def is_phone_number(value: str) -> bool:
    """Return whether the value has 9 to 15 digits."""
    return 9 <= len(extract_digits(value)) <= 15


# The regex and validator for each kind. A pattern that fails after its first run of characters
# would fail from any position in that run, so (*SKIP) skips the run to keep the search linear.
_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+(*SKIP)@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+", bool),
    "ip": (r"[0-9]+(*SKIP)\.[0-9]+\.[0-9]+\.[0-9]+", is_address),
    "card": (r"[0-9](?:[ -]?[0-9])+", is_card_number),
    "phone": (r"\+[0-9][ ().0-9-]+[0-9]", is_phone_number),
}
_PATTERNS = {kind: regex.compile(pattern) for kind, (pattern, _) in _RULES.items()}
KINDS = tuple(_RULES)


def find_rule_spans(text: str) -> list[Span]:
    """Return each kind's leftmost non-overlapping matches, excluding any that fail validation."""
    return [
        Span(kind, *match.span())
        for kind, (_, is_valid) in _RULES.items()
        for match in _PATTERNS[kind].finditer(text, concurrent=False)
        if is_valid(match[0])
    ]
