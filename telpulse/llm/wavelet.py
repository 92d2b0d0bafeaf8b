"""A wavelet matrix over token ids: compressed, yet open to direct questions."""

from __future__ import annotations

import struct

import numpy as np
import zstandard

#: Bits between two stored counts of ones.
SAMPLE = 512


class WaveletMatrix:
    """Bit-planes of a sequence, each sorted stably by the planes above it.

    Any token can be read, counted up to a position or found again by its
    number without decoding the others.  ``to_bytes`` holds everything needed,
    counts of ones included."""

    def __init__(self, n: int, planes: np.ndarray, zeros: np.ndarray, ones: np.ndarray):
        self.n, self.planes, self.zeros, self.ones = n, planes, zeros, ones

    @classmethod
    def build(cls, values: np.ndarray) -> "WaveletMatrix":
        v = np.asarray(values, np.uint32)
        bits = max(1, int(v.max(initial=0)).bit_length())
        v = v.astype(np.uint16) if bits <= 16 else v
        width = -(-max(1, len(v)) // SAMPLE) * SAMPLE // 8
        planes, zeros = np.zeros((bits, width), np.uint8), np.zeros(bits, np.int64)
        for level in range(bits):
            bit = (v >> v.dtype.type(bits - 1 - level) & v.dtype.type(1)).astype(bool)
            packed = np.packbits(bit)
            planes[level, :len(packed)] = packed
            low = np.compress(~bit, v)
            zeros[level] = len(low)
            v = np.concatenate((low, np.compress(bit, v)))
        counts = np.bitwise_count(planes.reshape(bits, -1, SAMPLE // 8)).sum(axis=2, dtype=np.uint32)
        ones = np.zeros((bits, counts.shape[1] + 1), np.uint32)
        np.cumsum(counts, axis=1, out=ones[:, 1:])
        return cls(len(v), planes, zeros, ones)

    def to_bytes(self) -> bytes:
        head = struct.pack("<QI", self.n, len(self.planes)) + self.zeros.astype("<i8").tobytes()
        body = self.ones.astype("<u4").tobytes() + self.planes.tobytes()
        return head + zstandard.compress(body, 1)

    @classmethod
    def from_bytes(cls, data: bytes) -> "WaveletMatrix":
        n, bits = struct.unpack_from("<QI", data)
        zeros = np.frombuffer(data, "<i8", bits, 12)
        body = zstandard.decompress(data[12 + 8 * bits:])
        blocks = -(-max(1, n) // SAMPLE)
        ones = np.frombuffer(body, "<u4", bits * (blocks + 1)).reshape(bits, -1)
        planes = np.frombuffer(body, np.uint8, offset=ones.nbytes).reshape(bits, -1)
        return cls(n, planes, zeros, ones)

    def _rank(self, level: int, i: int) -> int:
        """Ones before position ``i`` of a plane."""
        block, rest = divmod(i, SAMPLE)
        at = block * SAMPLE // 8
        part = self.planes[level, at:at + rest // 8]
        out = int(self.ones[level, block]) + int(np.bitwise_count(part).sum())
        return out + (int(self.planes[level, at + rest // 8]) >> 8 - rest % 8).bit_count() if rest % 8 else out

    def _select(self, level: int, k: int, one: bool) -> int:
        """Position of the ``k``-th one (or zero) of a plane, from 0."""
        row = self.ones[level].astype(np.int64)
        seen = row if one else np.arange(len(row)) * SAMPLE - row
        block = int(np.searchsorted(seen, k, side="right")) - 1
        at = block * SAMPLE // 8
        bits = np.unpackbits(self.planes[level, at:at + SAMPLE // 8])
        return block * SAMPLE + int(np.flatnonzero(bits == one)[k - int(seen[block])])

    def __getitem__(self, i: int) -> int:
        if not 0 <= i < self.n:
            raise IndexError(i)
        value = 0
        for level in range(len(self.planes)):
            one = self.planes[level, i // 8] >> 7 - i % 8 & 1
            rank = self._rank(level, i)
            i = int(self.zeros[level]) + rank if one else i - rank
            value = value << 1 | int(one)
        return value

    def _range(self, value: int, end: int) -> tuple[int, int]:
        """Where the copies of ``value`` before ``end`` lie below the last plane."""
        bits, start = len(self.planes), 0
        if value >> bits:
            return 0, 0
        for level in range(bits):
            a, b = self._rank(level, start), self._rank(level, end)
            if value >> bits - 1 - level & 1:
                start, end = int(self.zeros[level]) + a, int(self.zeros[level]) + b
            else:
                start, end = start - a, end - b
        return start, end

    def count(self, value: int, end: int | None = None) -> int:
        """Copies of ``value`` before position ``end``."""
        start, stop = self._range(value, self.n if end is None else end)
        return stop - start

    def find(self, value: int, k: int) -> int:
        """Position of the ``k``-th copy of ``value``, from 0."""
        start, end = self._range(value, self.n)
        if not 0 <= k < end - start:
            raise IndexError(k)
        i = start + k
        for level in reversed(range(len(self.planes))):
            one = i >= int(self.zeros[level])
            i = self._select(level, i - int(self.zeros[level]) if one else i, one)
        return i

    def decode(self) -> np.ndarray:
        """The whole sequence."""
        bits = len(self.planes)
        v = np.zeros(self.n, np.uint16 if bits <= 16 else np.uint32)
        for level in reversed(range(bits)):
            bit, zeros = np.unpackbits(self.planes[level], count=self.n).astype(bool), int(self.zeros[level])
            above = np.empty_like(v)
            above[~bit], above[bit] = v[:zeros], v[zeros:] | v.dtype.type(1 << bits - 1 - level)
            v = above
        return v.astype(np.uint32)
