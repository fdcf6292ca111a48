"""64-bit hashes of many substrings of one byte string at once.

``SubstringHasher`` keeps a polynomial prefix hash over bytes that a seeded
table turns into random 64-bit values, so the hash of any substring costs two
lookups and one multiplication, and equal substrings hash alike wherever they
stand. Arithmetic wraps at 2**64; the final mix spreads the entropy of the high
bits over the whole word. Every process computes the same values.
"""

from __future__ import annotations

import numpy as np

_SEED = 20_240_817
_BASE = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))
_TABLE = np.random.default_rng(_SEED).integers(1, 1 << 63, 256, dtype=np.uint64)


def mix64(values: np.ndarray) -> np.ndarray:
    """A bijective scramble of 64-bit values."""
    x = values ^ (values >> np.uint64(32))
    x *= np.uint64(0xD6E8FEB86659FD93)
    x ^= x >> np.uint64(32)
    x *= np.uint64(0xD6E8FEB86659FD93)
    x ^= x >> np.uint64(32)
    return x


class _Powers:
    """Powers of a base modulo 2**64, extended when a longer text arrives."""

    def __init__(self, base: np.uint64):
        self.base, self.values = base, np.ones(1, np.uint64)

    def upto(self, n: int) -> np.ndarray:
        if len(self.values) < n:
            size = max(n, 2 * len(self.values), 1 << 16)
            steps = np.full(size, self.base, np.uint64)
            steps[0] = 1
            self.values = np.multiply.accumulate(steps)
        return self.values[:n]


_POWERS, _INVERSES = _Powers(_BASE), _Powers(_INVERSE)


class SubstringHasher:
    """Hashes substrings of ``data`` given as arrays of start and end offsets."""

    def __init__(self, data: bytes):
        codes = np.frombuffer(data, np.uint8)
        self.size = len(codes)
        self.prefix = np.zeros(self.size + 1, np.uint64)
        np.cumsum(_TABLE[codes] * _POWERS.upto(self.size), out=self.prefix[1:])

    def spans(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        """The hash of ``data[start:end]`` for each pair of offsets."""
        return mix64((self.prefix[end] - self.prefix[start]) * _INVERSES.upto(self.size + 1)[start])

    def windows(self, length: int) -> np.ndarray:
        """The hash of every substring of ``length`` bytes, by start."""
        n = self.size - length + 1
        if n <= 0:
            return np.empty(0, np.uint64)
        return mix64((self.prefix[length:] - self.prefix[:n]) * _INVERSES.upto(n))
