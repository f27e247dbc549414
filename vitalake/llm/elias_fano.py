"""Elias-Fano coding of non-decreasing integers: near-minimal space, any value by its index.

A value's low bits are stored as they are; its high bits, plus its index, name a set bit of a
bit string. ``select`` finds the i-th set bit through the running counts of the bytes.
"""

from __future__ import annotations

import struct

import numpy as np

HEADER = "<QQQ"


class EliasFano:
    def __init__(self, n: int, low_bits: int, low: np.ndarray, high: np.ndarray):
        self.n, self.low_bits, self.low, self.high = n, low_bits, low, high
        self.counts = np.cumsum(np.bitwise_count(high), dtype=np.int64)

    @classmethod
    def of(cls, values: np.ndarray) -> EliasFano:
        """Code ``values``: unsigned and non-decreasing."""
        values = np.asarray(values, np.uint64)
        n = len(values)
        if not n:
            return cls(0, 0, np.zeros(0, np.uint8), np.zeros(0, np.uint8))
        low_bits = max(0, (int(values[-1]) // n).bit_length() - 1)
        places = np.arange(low_bits, dtype=np.uint64)
        low = np.packbits(((values[:, None] >> places) & np.uint64(1)).astype(np.uint8), bitorder="little")
        marks = (values >> np.uint64(low_bits)).astype(np.int64) + np.arange(n)
        bits = np.zeros(int(marks[-1]) + 1, np.uint8)
        bits[marks] = 1
        return cls(n, low_bits, low, np.packbits(bits, bitorder="little"))

    def select(self, index: np.ndarray) -> np.ndarray:
        """The values at the given indexes."""
        index = np.asarray(index, np.int64)
        byte = np.searchsorted(self.counts, index, side="right")
        rank = index - np.where(byte > 0, self.counts[byte - 1], 0)
        inside = np.cumsum(np.unpackbits(self.high[byte][:, None], axis=1, bitorder="little"), axis=1)
        mark = byte * 8 + np.argmax(inside == rank[:, None] + 1, axis=1)
        place = index[:, None] * self.low_bits + np.arange(self.low_bits)
        bit = (self.low[place >> 3] >> (place & 7).astype(np.uint8)) & 1
        low = (bit.astype(np.uint64) << np.arange(self.low_bits, dtype=np.uint64)).sum(axis=1, dtype=np.uint64)
        return ((mark - index).astype(np.uint64) << np.uint64(self.low_bits)) | low

    def to_bytes(self) -> bytes:
        return struct.pack(HEADER, self.n, self.low_bits, len(self.high)) + self.low.tobytes() + self.high.tobytes()

    @classmethod
    def read(cls, buffer: bytes, at: int) -> tuple[EliasFano, int]:
        """The list stored at an offset, and the offset behind it."""
        n, low_bits, high_size = struct.unpack_from(HEADER, buffer, at)
        at += struct.calcsize(HEADER)
        low_size = -(-n * low_bits // 8)
        low = np.frombuffer(buffer, np.uint8, low_size, at)
        high = np.frombuffer(buffer, np.uint8, high_size, at + low_size)
        return cls(n, low_bits, low, high), at + low_size + high_size
