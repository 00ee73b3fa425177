"""Elias-Fano coding of ascending integers, with select.

A value splits into ``low_bits`` stored as they are and a high part stored in
unary: bit ``high(i) + i`` is set for value number ``i``.  That takes about
``2 + log2(largest / count)`` bits a value instead of 64.  For select, the
position of every ``SAMPLE``-th set bit is kept as 32 bits, and the bytes after
it are counted.
"""

from __future__ import annotations

import struct
from functools import cached_property

import numpy as np

SAMPLE = 512
_HEAD = struct.Struct("<QQBQ")


class EliasFano:
    """Ascending, non-negative integers (repeats allowed), read from their encoded bytes."""

    def __init__(self, data: bytes | memoryview):
        self.count, self.base, self.low_bits, self.high_bytes = _HEAD.unpack_from(data)
        low_bytes = (self.count * self.low_bits + 7) // 8
        at = _HEAD.size
        self.low = np.frombuffer(data, np.uint8, low_bytes, at)
        self.high = np.frombuffer(data, np.uint8, self.high_bytes, at + low_bytes)
        self.samples = np.frombuffer(data, "<u4", -(-self.count // SAMPLE), at + low_bytes + self.high_bytes)

    @staticmethod
    def encode(values) -> bytes:
        """Encode ascending integers; the smallest is stored apart, so negative ones are fine."""
        given = np.asarray(values, dtype=np.int64)
        if given.size and (np.diff(given) < 0).any():
            raise ValueError("the values must be ascending")
        base = int(given[0]) if given.size else 0
        v = (given - base).astype(np.uint64)
        n, most = v.size, int(v[-1]) if v.size else 0
        low_bits = max(0, (most // n).bit_length() - 1) if n else 0
        places = (v >> np.uint64(low_bits)) + np.arange(n, dtype=np.uint64)
        high = np.zeros(int(places[-1]) // 8 + 1 if n else 0, np.uint8)
        np.bitwise_or.at(high, places >> np.uint64(3), (1 << (places & np.uint64(7))).astype(np.uint8))
        low = (v[:, None] >> np.arange(low_bits, dtype=np.uint64)) & np.uint64(1)
        return b"".join([_HEAD.pack(n, base & (2 ** 64 - 1), low_bits, high.size),
                         np.packbits(low.astype(np.uint8).ravel(), bitorder="little").tobytes(),
                         high.tobytes(), places[::SAMPLE].astype("<u4").tobytes()])

    def __len__(self) -> int:
        return self.count

    @cached_property
    def _shift(self) -> int:
        return self.base - 2 ** 64 if self.base >= 2 ** 63 else self.base

    def _join(self, first: int, places: np.ndarray) -> np.ndarray:
        """Values number ``first`` and on, given the places of their set bits."""
        index = np.arange(first, first + places.size, dtype=np.int64)
        value = places.astype(np.int64) - index
        if self.low_bits:
            at = index[:, None] * self.low_bits + np.arange(self.low_bits)
            bits = (self.low[at >> 3] >> (at & 7).astype(np.uint8)) & 1
            value = (value << self.low_bits) | (bits.astype(np.int64) << np.arange(self.low_bits)).sum(axis=1)
        return value + self._shift

    def select(self, i: int) -> int:
        """Value number ``i``: start at the sample before it and count set bits."""
        if not 0 <= i < self.count:
            raise IndexError(i)
        return int(self.slice(i, i + 1)[0])

    def slice(self, start: int, stop: int) -> np.ndarray:
        """Values number ``start`` to ``stop`` (excluded) without decoding the others."""
        stop = min(stop, self.count)
        if start >= stop:
            return np.zeros(0, np.int64)
        first, last = start // SAMPLE, (stop - 1) // SAMPLE + 1
        begin = int(self.samples[first]) // 8
        end = int(self.samples[last]) // 8 + 1 if last < self.samples.size else self.high.size
        places = np.flatnonzero(np.unpackbits(self.high[begin:end], bitorder="little")) + begin * 8
        skip = start - first * SAMPLE + int(np.searchsorted(places, int(self.samples[first])))
        return self._join(start, places[skip:skip + stop - start])
