"""Marginals of linear-chain conditional random fields by the forward-backward algorithm.

All chains of a batch are laid end to end. The line is cut into pieces of equal
length that are worked through side by side: first how each piece as a whole passes
weight on, then, with what enters it from both ends, every position. A batch of n
positions so takes about 4 * sqrt(n) steps over arrays, whatever the lengths of its chains.
"""

from __future__ import annotations

import numpy as np


# Log weights count as no less than this below the largest. So many steps then stay far from the smallest double.
_LEAST, _UNSCALED, _TINY = -20.0, 8, 1e-300


def _scaled(x: np.ndarray, axis) -> np.ndarray:
    return x / np.maximum(x.sum(axis=axis, keepdims=True), _TINY)


def marginals(emissions: np.ndarray, transitions: np.ndarray, opens: np.ndarray,
              changes: bool = True) -> tuple[np.ndarray, np.ndarray | None]:
    """Probability of every label at every position and, with changes, the expected number of each change.

    emissions: log weights by position and label; transitions: log weights from one
    label to the next; opens: whether a chain begins at a position.
    """
    n, k = emissions.shape
    if not n or not k:
        return np.zeros((n, k)), np.zeros((k, k))
    width = max(1, int(np.sqrt(n)))
    pieces = -(-n // width)
    own = np.ones((pieces * width, k))
    own[:n] = np.exp(np.maximum(emissions - emissions.max(axis=1, keepdims=True), _LEAST))
    change = np.exp(np.maximum(transitions - transitions.max(), _LEAST))
    # By place within a piece: weights of all pieces there, and the pieces where a chain begins.
    steps = np.ascontiguousarray(own.reshape(pieces, width, k).transpose(1, 0, 2))
    begins = np.flatnonzero(np.append(opens, [True] * (len(own) > n)))
    order = np.argsort(begins % width, kind="stable")
    fresh = np.split(begins[order] // width, np.searchsorted(begins[order] % width, np.arange(1, width)))

    # What a whole piece makes of the weight that enters it.
    whole = np.tile(np.eye(k), (pieces, 1, 1))
    for t in range(width):
        moved = (whole.reshape(-1, k) @ change).reshape(pieces, k, k)
        if len(fresh[t]):
            moved[fresh[t]] = whole[fresh[t]].sum(axis=2, keepdims=True)
        moved *= steps[t][:, None, :]
        whole = _scaled(moved, (1, 2)) if t % _UNSCALED == 0 else moved
    whole = _scaled(whole, (1, 2))
    into, back = np.ones((pieces, k)), np.ones((pieces, k))
    for p in range(1, pieces):
        into[p] = _scaled(into[p - 1] @ whole[p - 1], 0)
        back[-p - 1] = _scaled(whole[-p] @ back[-p], 0)
    forward, backward = np.empty_like(steps), np.empty_like(steps)
    for t in range(width):
        moved = into @ change
        moved[fresh[t]] = 1.0
        moved *= steps[t]
        forward[t] = into = _scaled(moved, 1) if t % _UNSCALED == 0 else moved
    for t in range(width - 1, -1, -1):
        backward[t] = back
        moved = steps[t] * back
        back = moved @ change.T
        back[fresh[t]] = moved[fresh[t]].sum(axis=1, keepdims=True)
        if t % _UNSCALED == 0:
            back = _scaled(back, 1)
    forward, backward = (x.transpose(1, 0, 2).reshape(-1, k)[:n] for x in (forward, backward))
    found = _scaled(forward * backward, 1)
    if not changes:
        return found, None
    later = np.flatnonzero(~opens[1:]) + 1
    right, left = own[later] * backward[later], forward[later - 1]
    total = ((left @ change) * right).sum(axis=1, keepdims=True)
    return found, change * (left.T @ (right / np.maximum(total, _TINY)))
