"""Sorted integers in Elias-Fano form: near the smallest space, searched without unpacking.

Each value's low bits are stored as they are. Its high part h and position i set bit h + i of a bit
vector, so the values that share a high part lie between two clear bits.
"""

from __future__ import annotations

import numpy as np

_U = np.uint64


def _select(words: np.ndarray, rank: np.ndarray) -> np.ndarray:
    """Position of the set bit number `rank` (from 0) in each 64-bit word."""
    words, rank, at = words.copy(), rank.astype(np.int64), np.zeros(len(words), np.int64)
    for width in (32, 16, 8, 4, 2, 1):
        below = np.bitwise_count(words & _U((1 << width) - 1)).astype(np.int64)
        beyond = rank >= below
        rank -= np.where(beyond, below, 0)
        at += np.where(beyond, width, 0)
        words = np.where(beyond, words >> _U(width), words)
    return at


class EliasFano:
    """Reads what `encode` wrote, from any buffer."""

    def __init__(self, body: memoryview | bytes):
        self.count, self.bits, low, high = (int(x) for x in np.frombuffer(body, np.int64, 4))
        self.low = np.frombuffer(body, _U, low, 32)
        self.high = np.frombuffer(body, _U, high, 32 + 8 * low)
        ones = np.cumsum(np.bitwise_count(self.high), dtype=np.int64)
        self.ones = np.concatenate([[0], ones])[:-1] if high else np.zeros(1, np.int64)
        self.zeros = np.arange(len(self.ones)) * 64 - self.ones
        self.buckets = high * 64 - self.count

    @staticmethod
    def encode(values: np.ndarray, universe: int) -> bytes:
        """`values`: ascending, below `universe`."""
        n = len(values)
        bits = max(0, (universe // max(n, 1)).bit_length() - 1)
        packed = []
        for part in range(0, n if bits else 0, 1 << 16):  # each part fills whole bytes
            some = values[part:part + (1 << 16)].astype(_U)
            packed.append(np.packbits((some[:, None] >> np.arange(bits, dtype=_U) & _U(1)).astype(np.uint8).reshape(-1), bitorder="little").tobytes())
        low = b"".join(packed)
        low += bytes(-len(low) % 8 + 8)
        set_bits = (values.astype(_U) >> _U(bits)).astype(np.int64) + np.arange(n)
        vector = np.zeros((n + (universe >> bits) + 1) // 64 * 8 + 8, np.uint8)
        np.bitwise_or.at(vector, set_bits >> 3, np.left_shift(1, set_bits & 7).astype(np.uint8))
        return np.array([n, bits, len(low) // 8, len(vector) // 8], np.int64).tobytes() + low + vector.tobytes()

    def _low(self, at: np.ndarray) -> np.ndarray:
        if not self.bits:
            return np.zeros(len(at), _U)
        bit = at * self.bits
        word, shift = bit >> 6, (bit & 63).astype(_U)
        rest = np.where(shift > 0, self.low[word + 1] << (_U(64) - np.maximum(shift, _U(1))), _U(0))
        return (self.low[word] >> shift | rest) & _U((1 << self.bits) - 1)

    def value(self, at: np.ndarray) -> np.ndarray:
        """The values at these positions."""
        word = np.searchsorted(self.ones, at, "right") - 1
        high = word * 64 + _select(self.high[word], at - self.ones[word]) - at
        return high.astype(_U) << _U(self.bits) | self._low(at)

    def _upto(self, high: np.ndarray) -> np.ndarray:
        """How many values have a high part of at most `high`."""
        word = np.searchsorted(self.zeros, high, "right") - 1
        return word * 64 + _select(~self.high[word], high - self.zeros[word]) - high

    def find(self, values: np.ndarray) -> np.ndarray:
        """Position of each value, or -1: the first entry not below it, if that is equal."""
        if not self.count:
            return np.full(len(values), -1)
        high, wanted = (values >> _U(self.bits)).astype(np.int64), values & _U((1 << self.bits) - 1)
        end = self._upto(high)
        begin = np.where(high > 0, self._upto(np.maximum(high - 1, 0)), 0)
        low, up = begin, end.copy()
        while len(open_ := np.flatnonzero(low < up)):
            middle = (low[open_] + up[open_]) // 2
            less = self._low(middle) < wanted[open_]
            low[open_[less]] = middle[less] + 1
            up[open_[~less]] = middle[~less]
        found = np.flatnonzero(low < end)
        found = found[self._low(low[found]) == wanted[found]]
        out = np.full(len(values), -1)
        out[found] = low[found]
        return out
