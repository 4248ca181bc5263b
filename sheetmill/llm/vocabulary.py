"""Load byte-level tokenizer vocabularies from rank files."""

from __future__ import annotations

import base64

from sheetmill import storage

# Pre-tokenization pattern: matches contractions, words, numbers, punctuation and whitespace.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# The vocabulary is sent to every executor, so cap its size. Published ones are far smaller.
MAX_VOCABULARY_BYTES = 64 << 20


def read_ranks(path: str) -> dict[bytes, int]:
    """Read token ranks from a ``.tiktoken`` file, which has one base64 token and rank per line."""
    content = storage.read_bytes(path)
    if len(content) > MAX_VOCABULARY_BYTES:
        raise ValueError(f"{path} has {len(content)} bytes, too many for a vocabulary")
    entries = (line.split() for line in content.splitlines() if line.strip())
    return {base64.b64decode(token): int(rank) for token, rank in entries}
