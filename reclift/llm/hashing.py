"""Hashes of many spans of one buffer at once, with NumPy."""

from __future__ import annotations

import numpy as np

_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_VALUES = np.random.default_rng(2024).integers(1, 1 << 63, size=(2, 256), dtype=np.uint64) | np.uint64(1)
_POWERS: dict[int, np.ndarray] = {}


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit values over all others."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def lower_bytes(data: np.ndarray) -> np.ndarray:
    """Lower-case A-Z in an array of bytes."""
    return _LOWER[data]


def _powers(base: int, n: int) -> np.ndarray:
    known = _POWERS.get(base)
    if known is None or len(known) < n:
        size = 1 << max(n - 1, 1).bit_length()
        known = np.full(size, base, np.uint64)
        known[0] = 1
        known = _POWERS[base] = np.multiply.accumulate(known)
    return known[:n]


class SpanHasher:
    """64-bit hashes of any spans of a byte array, from running polynomial sums."""

    def __init__(self, data: np.ndarray, variety: int = 0):
        terms = _VALUES[variety][data] * _powers(_BASE, len(data))
        self.sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(terms, dtype=np.uint64)])

    def spans(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        inverse = _powers(_INVERSE, len(self.sums))
        return mix((self.sums[ends] - self.sums[starts]) * inverse[starts] + (ends - starts).astype(np.uint64))
