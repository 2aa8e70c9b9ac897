"""Sorted integers in little memory, read at any place without unpacking the rest."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np


class EliasFano(NamedTuple):
    """A non-decreasing sequence: packed low bits, and high parts as the gaps between the ones of a bit vector."""

    size: int
    low_bits: int
    low: np.ndarray
    high: np.ndarray
    ones: np.ndarray

    @classmethod
    def of(cls, values: np.ndarray) -> EliasFano:
        values = np.asarray(values, np.int64)
        n, top = len(values), int(values[-1]) if len(values) else 0
        low_bits = max(0, int(top // max(1, n)).bit_length() - 1)
        low = values & ((1 << low_bits) - 1)
        parts = [np.packbits(((low[i:i + 4096, None] >> np.arange(low_bits)) & 1).astype(np.uint8).ravel(), bitorder="little")
                 for i in range(0, n, 4096)]  # 4096 values fill whole bytes
        high = np.zeros(-(-((top >> low_bits) + n + 1) // 64) * 64, np.uint8)
        high[(values >> low_bits) + np.arange(n)] = 1
        words = np.packbits(high, bitorder="little").view(np.uint64)
        ones = np.append(0, np.cumsum(np.bitwise_count(words), dtype=np.int64)).astype(np.uint32)
        return cls(n, low_bits, np.concatenate([*parts, np.zeros(8, np.uint8)]), words, ones)

    def at(self, places: np.ndarray) -> np.ndarray:
        """Values at places."""
        word = np.searchsorted(self.ones, places, side="right") - 1
        left = places - self.ones[word]
        bits, base = self.high[word], np.zeros(len(places), np.int64)
        for width in (32, 16, 8, 4, 2, 1):  # find the one by halves of its word
            below = np.bitwise_count(bits & np.uint64((1 << width) - 1)).astype(np.int64)
            skip = below <= left
            left, base = left - below * skip, base + width * skip
            bits = np.where(skip, bits >> np.uint64(width), bits)
        high = word * 64 + base - places
        start = places * self.low_bits
        window = np.zeros(len(places), np.uint64)
        for k in range(8):
            window |= self.low[(start >> 3) + k].astype(np.uint64) << np.uint64(8 * k)
        low = (window >> (start & 7).astype(np.uint64)) & np.uint64((1 << self.low_bits) - 1)
        return high << self.low_bits | low.astype(np.int64)

    def successor(self, values: np.ndarray, begin: np.ndarray, end: np.ndarray) -> np.ndarray:
        """First place from begin on, and before end, whose value is not below the given one; else end."""
        begin, end = begin.copy(), end.copy()
        while (open_ := np.flatnonzero(begin < end)).size:
            middle = (begin[open_] + end[open_]) // 2
            less = self.at(middle) < values[open_]
            begin[open_[less]], end[open_[~less]] = middle[less] + 1, middle[~less]
        return begin
