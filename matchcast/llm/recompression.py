"""Longest common extensions in a sequence of whole numbers, by recompression.

The sequence is shortened in turns. A block turn replaces every run of one symbol
by a single new symbol, a pair turn splits the alphabet in two halves and replaces
every neighbouring pair (left half, right half). Equal stretches are replaced
alike, except near their ends. Together the turns are a run-length grammar of the
sequence with a logarithmic number of levels.

To compare what follows two positions, both climb the levels while their symbols
agree, and come down again where they first differ. Every step covers one level,
and any number of queries take it together.
"""

from __future__ import annotations

import numpy as np

_BLOCKS, _PAIRS = 0, 1


def _numbered(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Equal pairs (a, b) get equal new symbols from 0."""
    return np.unique(a.astype(np.int64) << 32 | b, return_inverse=True)[1].astype(np.int32).reshape(-1)


class Grammar:
    """Levels of a recompressed sequence. Its first and last symbols must occur nowhere else."""

    def __init__(self, symbols: np.ndarray):
        # Per level: symbols, kind of turn that made the next one, starts of its symbols here, its symbol by position here.
        self._levels = []
        rng = np.random.default_rng(12)
        symbols = symbols.astype(np.int32)
        while len(symbols) > 1:
            starts = np.flatnonzero(np.concatenate([[True], symbols[1:] != symbols[:-1]]))
            if len(starts) < len(symbols):
                symbols = self._add(symbols, _BLOCKS, starts, np.diff(np.append(starts, len(symbols))))
                continue
            # At least every fourth neighbouring pair is of the two halves for some split; a draw seldom misses a fifth.
            while True:
                left = rng.random(int(symbols.max()) + 1) < 0.5
                paired = left[symbols[:-1]] & ~left[symbols[1:]]
                if 5 * np.count_nonzero(paired) >= len(symbols) - 1:
                    break
            starts = np.flatnonzero(np.concatenate([[True], ~paired]))
            second = np.where(np.append(paired, False)[starts], np.append(symbols[1:], 0)[starts] + 1, 0)
            symbols = self._add(symbols, _PAIRS, starts, second)
        self._top = symbols

    def _add(self, symbols: np.ndarray, kind: int, starts: np.ndarray, second: np.ndarray) -> np.ndarray:
        begins = np.zeros(len(symbols) + 1, dtype=np.int32)
        begins[starts] = 1
        begins[-1] = 1
        # Where a symbol of the next level begins, its number; elsewhere that of the next one to begin.
        above = np.cumsum(begins, dtype=np.int32) - begins
        self._levels.append((symbols, kind, np.append(starts, len(symbols)).astype(np.int32), above, begins.astype(bool)))
        return _numbered(symbols[starts], second)

    def extend(self, a: np.ndarray, b: np.ndarray, back: bool = False) -> np.ndarray:
        """How many symbols from positions a on agree with those from b on, for a != b.

        With back, symbols before a and b are compared, going backwards.
        """
        origin, step, at = a, -1 if back else 1, -1 if back else 0
        a, b = a.astype(np.int64), b.astype(np.int64)
        waiting, left = [], np.arange(len(a))
        for symbols, kind, starts, above, begins in self._levels:
            differ = symbols[a + at] != symbols[b + at]
            inside = ~differ & ~(begins[a] & begins[b])
            if kind == _PAIRS:
                a, b = a + step * inside, b + step * inside
            else:
                rest_a, rest_b = self._rest(starts, above, begins, a, back), self._rest(starts, above, begins, b, back)
                common = np.minimum(rest_a, rest_b) * inside
                a, b = a + step * common, b + step * common
                differ |= inside & (rest_a != rest_b)
            waiting.append((left[differ], a[differ], b[differ]))
            left, a, b = left[~differ], above[a[~differ]].astype(np.int64), above[b[~differ]].astype(np.int64)
            if not len(left):
                break
        who, a, b = (np.concatenate(c) for c in zip(waiting.pop()))
        while waiting:
            symbols, kind, starts, _, _ = self._levels[len(waiting) - 1]
            size = np.diff(starts)
            first_a, first_b = starts[a].astype(np.int64), starts[b].astype(np.int64)
            same = symbols[first_a + at] == symbols[first_b + at]
            common = same * (1 if kind == _PAIRS else np.minimum(size[a + at], size[b + at]))
            held = waiting.pop()
            who, a, b = (np.concatenate(c) for c in zip((who, first_a + step * common, first_b + step * common), held))
        out = np.empty(len(origin), dtype=np.int64)
        out[who] = np.abs(a - origin[who])
        return out

    @staticmethod
    def _rest(starts: np.ndarray, above: np.ndarray, begins: np.ndarray, at: np.ndarray, back: bool) -> np.ndarray:
        """Symbols left of the block that is entered at a position."""
        # above gives the block that begins at or after the position.
        n = above[at]
        if back:
            return at - starts[n - 1]
        return starts[np.minimum(n + begins[at], len(starts) - 1)] - at
