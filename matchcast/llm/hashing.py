"""64-bit hashes of byte runs, from prefix sums over a buffer."""

from __future__ import annotations

import numpy as np

_random = np.random.default_rng(20)
BYTE_VALUES = _random.integers(0, 2**64, 256, dtype=np.uint64)
_BASE = int(_random.integers(0, 2**62)) * 4 + 1
_powers = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def mix(h: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (multiply and shift)."""
    h = (h ^ (h >> np.uint64(31))) * np.uint64(0x9E3779B97F4A7C15)
    h = (h ^ (h >> np.uint64(29))) * np.uint64(0xD6E8FEB86659FD93)
    return h ^ (h >> np.uint64(32))


class RunHashes:
    """Hashes of any runs of a buffer; equal bytes give equal hashes wherever they stand."""

    def __init__(self, data: np.ndarray, values: np.ndarray = BYTE_VALUES):
        n = len(data) + 1
        if len(_powers[0]) < n:
            for i, base in enumerate((_BASE, pow(_BASE, -1, 2**64))):
                steps = np.full(n, base, dtype=np.uint64)
                steps[0] = 1
                _powers[i] = np.multiply.accumulate(steps)
        self._sums = np.zeros(n, dtype=np.uint64)
        np.cumsum(values[data] * _powers[0][:len(data)], out=self._sums[1:])

    def runs(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Hash of data[start:end] for each pair."""
        return mix((self._sums[ends] - self._sums[starts]) * _powers[1][starts] + (ends - starts).astype(np.uint64))

    def windows(self, length: int) -> np.ndarray:
        """Hash of every run of this length, in order of its start."""
        n = max(0, len(self._sums) - length)
        return mix((self._sums[length:] - self._sums[:n]) * _powers[1][:n])


def first_minima(keys: np.ndarray, width: int) -> np.ndarray:
    """Where each run of `width` neighbouring keys has its smallest one, the first of equals.

    Keys are 64-bit; only as many of their top bits count as positions leave free.
    """
    places = np.uint64(len(keys).bit_length())
    low = (keys >> places << places) | np.arange(len(keys), dtype=np.uint64)
    reach = 1
    while 2 * reach <= width:
        low = np.minimum(low[:-reach], low[reach:])
        reach *= 2
    low = np.minimum(low[:len(low) - width + reach], low[width - reach:])
    return (low & ((np.uint64(1) << places) - np.uint64(1))).astype(np.int64)
