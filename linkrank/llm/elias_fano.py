"""Elias-Fano coding of sorted numbers: near-minimal space, with direct access to each number.

The low bits of every number are stored as they are. The high bits become a
bitmap with one set bit per number, after as many clear bits as the high part
has grown. Number ``i`` is read back from the position of set bit ``i``, which
running counts of set bits per 64-bit word find without decoding the rest.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np


@dataclass
class EliasFano:
    """A sorted sequence of ``n`` numbers; ``low`` and ``high`` are packed bits."""

    n: int
    low_bits: int
    low: np.ndarray
    high: np.ndarray

    def __post_init__(self) -> None:
        self.ones = np.cumsum(np.bitwise_count(self.high.reshape(-1, 8)).sum(axis=1, dtype=np.int64))

    @classmethod
    def encode(cls, values: np.ndarray) -> EliasFano:
        """Code non-negative numbers in ascending order; equal ones may follow each other."""
        values = np.asarray(values, np.uint64)
        n = len(values)
        top = int(values[-1]) if n else 0
        low_bits = max(0, (top // max(1, n)).bit_length() - 1)
        bits = np.unpackbits(values.view(np.uint8).reshape(n, 8), axis=1, bitorder="little")
        low = np.packbits(bits[:, :low_bits], bitorder="little")
        places = (values >> np.uint64(low_bits)).astype(np.int64) + np.arange(n)
        bits = np.zeros(-(-(int(places[-1]) + 1 if n else 0) // 64) * 64, np.uint8)
        bits[places] = 1
        return cls(n, low_bits, low, np.packbits(bits, bitorder="little"))

    def select(self, i: int) -> int:
        """Number ``i`` alone."""
        word = int(np.searchsorted(self.ones, i, side="right"))
        before = int(self.ones[word - 1]) if word else 0
        bits = np.unpackbits(self.high[8 * word : 8 * word + 8], bitorder="little")
        place = 64 * word + int(np.flatnonzero(bits)[i - before])
        first = i * self.low_bits
        piece = int.from_bytes(self.low[first // 8 : (first + self.low_bits) // 8 + 1].tobytes(), "little")
        return (place - i) << self.low_bits | (piece >> first % 8) & ((1 << self.low_bits) - 1)

    def values(self) -> np.ndarray:
        """All numbers."""
        places = np.flatnonzero(np.unpackbits(self.high, bitorder="little"))
        high = (places - np.arange(self.n)).astype(np.uint64) << np.uint64(self.low_bits)
        bits = np.zeros((self.n, 64), np.uint8)
        low = np.unpackbits(self.low, count=self.n * self.low_bits, bitorder="little")
        bits[:, : self.low_bits] = low.reshape(self.n, self.low_bits)
        return high | np.packbits(bits, axis=1, bitorder="little").view(np.uint64)[:, 0]
