"""Words of a text column as arrays of hashes, without a Python object per word.

An Arrow string column is one buffer of UTF-8 bytes and an array of offsets. Words are found and
hashed on that buffer with a few numpy passes, which costs some nanoseconds per byte. Used inside
``mapInArrow`` functions; a batch is worked off in pieces of a few MB, so memory stays bounded by
the longest single text.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

# Separators are the ASCII white space and control characters. ASCII letters are hashed in lower case.
WHITE_SPACE = np.arange(256, dtype=np.uint8)
WHITE_SPACE[65:91] += 32
WHITE_SPACE[:33] = 0

# Everything in ASCII but letters separates.
LETTERS = WHITE_SPACE.copy()
LETTERS[:97] = 0
LETTERS[65:91] = np.arange(97, 123)
LETTERS[123:128] = 0

PIECE_BYTES = 2_000_000
_BASE = 0x9E3779B97F4A7C15 | 1
_INVERSE = pow(_BASE, -1, 1 << 64)
_powers: dict[int, np.ndarray] = {}


def _power(base: int, n: int) -> np.ndarray:
    """1, base, base², … modulo 2⁶⁴, at least n of them."""
    if base not in _powers or len(_powers[base]) < n:
        row = np.full(max(n, PIECE_BYTES), base, np.uint64)
        row[0] = 1
        _powers[base] = np.multiply.accumulate(row)
    return _powers[base]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly over all 64-bit values (a bijection)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


@dataclass
class Words:
    """Words of consecutive texts. Word i of text t has index rows[t] + i."""

    data: np.ndarray  # the texts' bytes, one after another
    hashes: np.ndarray  # uint64, one per word
    starts: np.ndarray  # where each word begins in data
    rows: np.ndarray  # first word of each text, and the number of words at the end
    limits: np.ndarray  # first byte of each text, and the number of bytes at the end
    folded: np.ndarray  # data with separators as 0

    def __len__(self) -> int:
        return len(self.rows) - 1

    def counts(self) -> np.ndarray:
        return np.diff(self.rows)

    def text(self, word: int) -> bytes:
        """The bytes of a word, as hashed."""
        start = self.starts[word]
        end = self.starts[word + 1] if word + 1 < len(self.starts) else len(self.data)
        return self.folded[start:end].tobytes().split(b"\0", 1)[0]


def buffers(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Bytes and offsets of a string or binary column; nulls are empty."""
    if column.null_count:
        column = column.fill_null("" if pa.types.is_string(column.type) or pa.types.is_large_string(column.type) else b"")
    wide = pa.types.is_large_string(column.type) or pa.types.is_large_binary(column.type)
    _, offsets, data = column.buffers()
    at = np.frombuffer(offsets, np.int64 if wide else np.int32)[column.offset : column.offset + len(column) + 1].astype(np.int64)
    raw = np.frombuffer(data, np.uint8) if data is not None else np.empty(0, np.uint8)
    return raw[at[0] : at[-1]], at - at[0]


def pieces(column: pa.Array, size: int = PIECE_BYTES) -> Iterator[tuple[int, int]]:
    """Row ranges of a column that hold about ``size`` bytes each, or one longer text."""
    _, at = buffers(column)
    first = 0
    while first < len(column):
        last = max(first + 1, int(np.searchsorted(at, at[first] + size, "right")) - 1)
        yield first, last
        first = last


def hash_runs(data: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """A hash of each run of bytes from one start to the next. Bytes of 0 at a run's end don't count."""
    if not len(starts):
        return np.empty(0, np.uint64)
    sums = np.add.reduceat(data * _power(_BASE, len(data))[: len(data)], starts)
    return mix(sums * _power(_INVERSE, len(data))[starts])


def find_words(column: pa.Array, table: np.ndarray = WHITE_SPACE, kinds: np.ndarray | None = None) -> Words:
    """Words of each text: runs of bytes that ``table`` doesn't map to 0, hashed as it maps them.

    With ``kinds`` a word also ends where two neighbouring bytes are of different kinds above 0.
    """
    data, limits = buffers(column)
    folded = table[data]
    inside = folded != 0
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    if kinds is not None:
        kind = kinds[data]
        begins[1:] |= inside[1:] & (kind[1:] != kind[:-1]) & (kind[1:] > 0) & (kind[:-1] > 0)
    heads = limits[:-1][np.diff(limits) > 0]
    begins[heads] = inside[heads]
    starts = np.flatnonzero(begins)
    hashes = hash_runs(folded, starts)
    return Words(data, hashes, starts, np.searchsorted(starts, limits), limits, folded)


def shingles(words: Words, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``width`` words within a text, and where each text's runs begin.

    A text of fewer words has one run of all its words; a text without words has none.
    """
    counts, n = words.counts(), len(words.hashes)
    runs = np.where(counts > 0, np.maximum(counts - width + 1, 1), 0)
    rows = np.concatenate([[0], np.cumsum(runs)])
    first = np.arange(rows[-1]) - np.repeat(rows[:-1] - words.rows[:-1], runs)
    left = np.repeat(words.rows[1:], runs) - first
    total = np.zeros(rows[-1], np.uint64)
    for i in range(width):
        part = mix(words.hashes[np.minimum(first + i, max(n - 1, 0))] + np.uint64(i + 1)) if n else total
        total += part if i == 0 else np.where(left > i, part, np.uint64(0))
    return mix(total), rows
