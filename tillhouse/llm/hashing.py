"""Vectorized 64-bit polynomial hashing of array spans, in constant time per span."""

from __future__ import annotations

import numpy as np

# The base is odd so that it is invertible modulo 2**64. The multiplier is SplitMix64's first.
_BASE = 0x9E3779B97F4A7C15
_MIX_MULTIPLIER = np.uint64(0xBF58476D1CE4E5B9)

# The 32-bit FNV prime, and the prime nearest to 2**32 divided by the golden ratio.
_STEP_32 = np.uint32(0x01000193)
_SPREAD_32 = np.uint32(0x9E3779B1)

Positions = np.ndarray | slice


def mix64(values: np.ndarray) -> np.ndarray:
    """Mix unsigned 64-bit values bijectively, so that each output bit depends on all input bits."""
    mixed = (values ^ (values >> np.uint64(32))) * _MIX_MULTIPLIER
    mixed ^= mixed >> np.uint64(29)
    return mixed


def extend_hashes(hashes: np.ndarray, characters: np.ndarray) -> np.ndarray:
    """Extend cheap 32-bit hashes of short strings by one character each."""
    return (hashes * _STEP_32 ^ characters) * _SPREAD_32


class SpanHasher:
    """Hashes spans of the most recently loaded array. Hashes depend on content, not position.

    Use one instance per task so that its power tables are reused.
    """

    def __init__(self) -> None:
        self._powers = self._inverses = self._prefixes = np.zeros(0, np.uint64)

    def load(self, values: np.ndarray) -> SpanHasher:
        """Load an array of unsigned integers and precompute its prefix hashes."""
        size = len(values)
        if size >= len(self._powers):
            capacity = size + size // 8 + 1
            self._powers = np.cumprod(np.full(capacity, _BASE, np.uint64))
            self._inverses = np.cumprod(
                np.full(capacity, pow(_BASE, -1, 2**64), np.uint64)
            )
        terms = values + np.uint64(1)
        terms *= self._powers[:size]
        self._prefixes = np.zeros(size + 1, np.uint64)
        np.cumsum(terms, out=self._prefixes[1:])
        return self

    def spans(self, starts: Positions, ends: Positions) -> np.ndarray:
        """Return the hash of each half-open span ``[start, end)``."""
        return mix64(
            (self._prefixes[ends] - self._prefixes[starts]) * self._inverses[starts]
        )

    def grams(self, length: int) -> np.ndarray:
        """Return the hash of every n-gram of the given length, in order."""
        count = max(len(self._prefixes) - length, 0)
        return self.spans(slice(0, count), slice(length, length + count))
