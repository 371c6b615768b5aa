"""Words of a text as 64-bit hashes, and hashes of word runs.

A word is a longest run of bytes other than space and ``\\t \\n \\v \\f \\r``, after
lower-casing A-Z only, which is what ``bytes.split`` and ``bytes.lower`` do.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from xxhash import xxh3_64_intdigest

WHITE_SPACE = b" \t\n\v\f\r"
PIECE_BYTES = 1 << 20
MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def pieces(text: bytes, size: int = PIECE_BYTES) -> Iterator[bytes]:
    """``text`` in parts of about ``size`` bytes, cut at white space only, so that the word
    list of a very long text is never held whole."""
    start = 0
    while start < len(text):
        end = start + size
        while end < len(text) and text[end] not in WHITE_SPACE:
            end += 1
        yield text[start:end]
        start = end


def word_hashes(text: bytes | None) -> np.ndarray:
    """One 64-bit hash per word of ``text`` in order; empty for null or blank text."""
    parts = []
    for piece in pieces(text or b""):
        words = piece.lower().split()
        parts.append(np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words)))
    if len(parts) == 1:
        return parts[0]
    return np.concatenate(parts) if parts else np.empty(0, np.uint64)


def matched_hashes(text: bytes | None, pattern: re.Pattern[str]) -> np.ndarray:
    """One 64-bit hash per match of ``pattern`` in the lower-cased text, in order.  The pattern
    must not match white space."""
    parts = [np.empty(0, np.uint64)]
    for piece in pieces(text or b""):
        found = pattern.findall(piece.decode("utf-8", "replace").lower())
        parts.append(np.fromiter(map(xxh3_64_intdigest, found), np.uint64, len(found)))
    return np.concatenate(parts)


def mix(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every output bit depends on every input bit."""
    values = (values ^ (values >> np.uint64(32))) * MULTIPLIER
    values = (values ^ (values >> np.uint64(29))) * MULTIPLIER
    return values ^ (values >> np.uint64(32))


def run_hashes(words: np.ndarray, width: int) -> np.ndarray:
    """Hash of each run of ``width`` consecutive words; empty when there are fewer words."""
    count = len(words) - width + 1
    if count <= 0:
        return np.empty(0, np.uint64)
    total = np.zeros(count, np.uint64)
    for offset in range(width):
        total = total * MULTIPLIER + words[offset : offset + count]
    return mix(total)


def shingles(words: np.ndarray, width: int) -> np.ndarray:
    """Sorted distinct hashes of the ``width``-word shingles of a text.  A text with fewer
    words has its whole word sequence as its one shingle; a text without words has none."""
    if 0 < len(words) < width:
        return run_hashes(words, len(words)) ^ np.uint64(len(words))
    return np.unique(run_hashes(words, width))


def text_bytes(column: pa.Array) -> Iterator[bytes | None]:
    """The values of an Arrow text column as UTF-8 bytes, one at a time."""
    kind = pa.large_binary() if pa.types.is_large_string(column.type) else pa.binary()
    return (value.as_py() for value in column.cast(kind))
