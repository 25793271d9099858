"""Singular values and right singular vectors of a small triangular matrix.

Householder reflections make the matrix bidiagonal. The qd algorithm with
shifts then finds the squared singular values, each to high relative accuracy,
since it never subtracts what it could keep positive. Each vector comes from a
factorisation that runs from both ends and meets ("twists") where it fits best.
"""

from __future__ import annotations

import numpy as np

EPS = np.finfo(float).eps


def bidiagonalize(r: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Diagonal, superdiagonal and V of a square matrix ``r`` = U B V'."""
    b, n = r.astype(float), len(r)
    v = np.eye(n)
    for i in range(n):
        _reflect(b[i:, i:], None)
        if i < n - 2:
            _reflect(b[i:, i + 1:].T, v[:, i + 1:].T)
    return np.diag(b).copy(), np.diag(b, 1).copy(), v


def _reflect(a: np.ndarray, kept: np.ndarray | None) -> None:
    """Clear the first column of ``a`` below its top by a reflection, applied to ``kept`` too."""
    x = a[:, 0].copy()
    if not x[1:].any():
        return
    x[0] += np.copysign(np.linalg.norm(x), x[0])
    x /= np.linalg.norm(x)
    a -= np.outer(2 * x, x @ a)
    a[1:, 0] = 0
    if kept is not None:
        kept -= np.outer(2 * x, x @ kept)


def _sweep(q: list[float], e: list[float], shift: float) -> tuple[list[float], list[float]] | None:
    """One qd transformation; None if ``shift`` exceeds the smallest value."""
    d, new_q, new_e = q[0] - shift, [], []
    for next_q, x in zip(q[1:], e):
        if d < 0:
            return None
        top = d + x
        new_q.append(top)
        # Where x is 0 the matrix falls apart, and the next part starts afresh.
        ratio = next_q / top if x else 0.0
        new_e.append(x * ratio)
        d = (d * ratio if x else next_q) - shift
    return None if d < 0 else ([*new_q, d], new_e)


def squared_values(diagonal: np.ndarray, above: np.ndarray) -> np.ndarray:
    """Squared singular values of a bidiagonal matrix, largest first."""
    found: list[float] = []
    parts = [((diagonal ** 2).tolist(), (above ** 2).tolist(), 0.0)]
    while parts:
        q, e, moved = parts.pop()
        while len(q) > 1:
            cut = next((i for i in range(len(e) - 1, -1, -1) if e[i] <= (4 * EPS) ** 2 * (moved + min(q[i], q[i + 1]))
                        or e[i] <= EPS ** 2 * (moved + max(q[i], q[i + 1])) * EPS), None)
            if cut is not None:
                parts.append((q[:cut + 1], e[:cut], moved))
                q, e = q[cut + 1:], e[cut + 1:]
                continue
            # The last entry, less what its neighbour can add, is the best guess once it has settled.
            low, high, best = 0.0, min(a + b for a, b in zip(q, [*e, 0.0])), None
            guess = q[-1] - (e[-1] * q[-1]) ** 0.5
            for _ in range(8):
                if not low < guess < high:
                    guess = (low + high) / 2
                tried = _sweep(q, e, guess)
                if tried:
                    low, best = guess, tried
                    if high - low < 0.1 * high or guess > 0.9 * q[-1]:
                        break
                else:
                    high = guess
                guess = (low + high) / 2
            q, e = best or _sweep(q, e, 0.0)
            moved += low
        found.append(moved + q[0])
    return np.sort(found)[::-1]


def _twisted(diagonal: np.ndarray, above: np.ndarray, value: float, found: np.ndarray) -> np.ndarray:
    """Eigenvector of B'B for ``value``, at right angles to the vectors ``found`` before (as columns)."""
    n, tiny = len(diagonal), np.finfo(float).tiny / EPS
    d = diagonal ** 2
    step = above / np.where(diagonal[:-1] == 0, tiny ** 0.5, diagonal[:-1])
    down, up = np.zeros(n), np.zeros(n)
    lower, upper = np.zeros(max(n - 1, 0)), np.zeros(max(n - 1, 0))
    down[0], up[-1] = -value, d[-1] - value
    for i in range(n - 1):
        pivot = down[i] + d[i] or tiny
        lower[i] = d[i] * step[i] / pivot
        down[i + 1] = lower[i] * step[i] * down[i] - value
    for i in range(n - 2, -1, -1):
        pivot = d[i] * step[i] ** 2 + up[i + 1] or tiny
        upper[i] = d[i] * step[i] / pivot
        up[i] = d[i] * (up[i + 1] / pivot if step[i] else 1) - value
    # Among equal values, prefer a place that the earlier vectors leave free.
    free = np.maximum(1 - (found ** 2).sum(1), EPS)
    at = int(np.argmin((np.abs(down + up + value) + EPS * value) / free))
    z = np.zeros(n)
    z[at] = 1
    for i in range(at - 1, -1, -1):
        z[i] = -lower[i] * z[i + 1]
    for i in range(at, n - 1):
        z[i + 1] = -upper[i] * z[i]
    z /= np.linalg.norm(z)
    own = z - found @ (found.T @ z)
    if np.linalg.norm(own) < 0.1:
        # The value is there more than once: solve from the direction that is still free.
        own = np.random.default_rng(n).standard_normal(n)
        full = np.diag(diagonal) + np.diag(above, 1)
        shifted = full.T @ full - value * (1 + n * EPS) * np.eye(n)
        for _ in range(3):
            own -= found @ (found.T @ own)
            own = np.linalg.solve(shifted, own / np.linalg.norm(own))
    for _ in range(2):
        own /= np.linalg.norm(own)
        own -= found @ (found.T @ own)
    return own / np.linalg.norm(own)


def right_singular(r: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """All squared singular values of a square matrix, largest first, and the first ``count`` vectors as columns.

    Only vectors of values above rounding error are given.
    """
    diagonal, above, v = bidiagonalize(r)
    # Entries of the size of rounding errors hold no direction; without them equal values lie apart.
    above[np.abs(above) <= len(r) * EPS * np.minimum(np.abs(diagonal[:-1]), np.abs(diagonal[1:]))] = 0
    values = squared_values(diagonal, above)
    count = min(count, int((values > values[0] * len(r) * EPS).sum()))
    vectors = np.zeros((len(r), count))
    for i in range(count):
        near = values[:i] - values[i] <= 1e-3 * values[i]
        vectors[:, i] = _twisted(diagonal, above, values[i], vectors[:, :i][:, near])
    return values, v @ vectors
