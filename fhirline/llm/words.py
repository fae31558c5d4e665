"""Words and shingles of many texts at once, as 64-bit hashes in numpy arrays.

The texts of an Arrow batch lie one after another in one buffer. Word borders come from a table
of byte values, and a word's hash is the difference of two prefix sums of a polynomial over the
bytes, so no Python object is made per word.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SPACES = b" \t\n\v\f\r"
_BYTES = np.arange(256, dtype=np.uint8)
#: Bytes of words that white space alone separates.
BETWEEN_SPACES = ~np.isin(_BYTES, np.frombuffer(SPACES, np.uint8))
#: Bytes of words of letters and digits; every byte of a non-ASCII character counts as a letter.
LETTERS_AND_DIGITS = np.array([b >= 128 or chr(b).isalnum() for b in range(256)])
AS_IS = _BYTES
ASCII_LOWER = np.frombuffer(bytes(range(256)).lower(), np.uint8)

_BASE = 0x9E3779B97F4A7C15
_BYTE_CODE = np.random.Generator(np.random.PCG64(7)).integers(1, 2**63, 256, np.uint64)
_powers: list[np.ndarray] = []


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every bit of each 64-bit value over all bits (a bijection)."""
    x = x ^ (x >> np.uint64(33))
    x *= np.uint64(0xFF51AFD7ED558CCD)
    x ^= x >> np.uint64(33)
    x *= np.uint64(0xC4CEB9FE1A85EC53)
    return x ^ (x >> np.uint64(33))


def _power_tables(n: int) -> list[np.ndarray]:
    """Powers of the base and of its inverse, modulo 2^64, for at least n positions."""
    if not _powers or len(_powers[0]) < n:
        n, tables = max(n, 1 << 20), []
        for base in (_BASE, pow(_BASE, -1, 2**64)):
            table = np.full(n, base, np.uint64)
            table[0] = 1
            tables.append(np.cumprod(table, dtype=np.uint64))
        _powers[:] = tables
    return _powers


@dataclass
class Words:
    """Words of some texts: text i has the words first[i] to first[i + 1]."""

    data: np.ndarray  # the bytes of all texts
    begin: np.ndarray  # where each word begins in data
    end: np.ndarray
    hashes: np.ndarray
    first: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    def text(self, i: int) -> bytes:
        return self.data[self.begin[i]:self.end[i]].tobytes()


def pieces(texts: pa.Array | pa.ChunkedArray, size: int = 1 << 20) -> Iterator[tuple[int, pa.Array]]:
    """(first row, texts) for runs of rows of about `size` bytes; null becomes empty.

    A longer text is a run of its own: texts are never cut.
    """
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    ends = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    row = 0
    while row < len(texts):
        upto = max(row + 1, int(np.searchsorted(ends, ends[row] + size, "right")) - 1)
        yield row, texts.slice(row, upto - row)
        row = upto


def split_words(texts: pa.Array, word_bytes: np.ndarray = LETTERS_AND_DIGITS,
                case: np.ndarray = ASCII_LOWER, apart: np.ndarray | None = None) -> Words:
    """Words of large_string texts without nulls: runs of `word_bytes`, their bytes mapped by `case`.

    `apart` gives bytes of two kinds, 1 and 2 (0: neither); a word also ends where these meet.
    """
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    body = texts.buffers()[2]
    data = np.frombuffer(body, np.uint8)[offsets[0]:offsets[-1]] if body is not None else np.empty(0, np.uint8)
    offsets = offsets - offsets[0]
    n = len(data)
    if n == 0:
        none = np.empty(0, np.int64)
        return Words(data, none, none, np.empty(0, np.uint64), np.zeros(len(offsets), np.int64))
    data = case[data]
    inside = word_bytes[data]
    before = np.concatenate([[False], inside[:-1]])
    before[offsets[offsets < n]] = False
    after = np.concatenate([inside[1:], [False]])
    after[offsets[offsets > 0] - 1] = False
    if apart is not None:
        kinds = apart[data]
        joints = np.flatnonzero((kinds[:-1] ^ kinds[1:]) == 3)
        after[joints] = before[joints + 1] = False
    begin, end = np.flatnonzero(inside & ~before), np.flatnonzero(inside & ~after) + 1
    powers, inverse = _power_tables(n)
    sums = _BYTE_CODE[data]
    sums *= powers[:n]
    np.cumsum(sums, out=sums)
    hashes = sums[end - 1]
    later = begin > 0
    hashes[later] -= sums[begin[later] - 1]
    hashes *= inverse[begin]
    return Words(data, begin, end, mix(hashes), np.searchsorted(begin, offsets))


def shingles(words: Words, size: int = 5) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of every run of `size` words, and where each text's runs begin (as Words.first).

    A text with fewer words has one run of all it has; a text without words has none.
    """
    n = len(words.hashes)
    ends = np.repeat(words.first[1:], words.counts)
    starts = np.repeat(words.first[:-1], words.counts)
    at = np.arange(n)
    kept = np.flatnonzero((at + size <= ends) | (at == starts))
    padded = np.concatenate([words.hashes, np.zeros(size, np.uint64)])
    out = np.zeros(len(kept), np.uint64)
    for j in range(size):
        word = padded[kept + j]
        word[kept + j >= ends[kept]] = 0
        out = mix(out + word) if j else word.copy()
    return out, np.searchsorted(kept, words.first)
