"""Singular values and right singular vectors of a small square matrix.

Householder reflections bring the matrix to upper bidiagonal form, shifted
quotient-difference sweeps (dqds) find its singular values to high relative
accuracy, and twisted factorisations of the shifted product give the vectors.
"""

from __future__ import annotations

import numpy as np

#: Stand in for zeros of sweeps and of pivots, so that quotients stay finite (values are scaled to 1).
TINY, LEAST_PIVOT = 1e-290, 1e-31


def bidiagonalise(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``matrix`` = left @ B @ right.T for orthogonal left and right: the diagonal of B, the
    diagonal above it, and right."""
    a = np.array(matrix, np.float64)
    n = len(a)
    right = np.eye(n)

    def reflector(x: np.ndarray) -> np.ndarray:
        v = x.copy()
        v[0] += np.copysign(np.linalg.norm(x), x[0])
        size = np.linalg.norm(v)
        return v / size if size else v

    for i in range(n):
        v = reflector(a[i:, i])
        a[i:, i:] -= 2 * np.outer(v, v @ a[i:, i:])
        if i < n - 2:
            v = reflector(a[i, i + 1 :])
            a[i:, i + 1 :] -= 2 * np.outer(a[i:, i + 1 :] @ v, v)
            right[:, i + 1 :] -= 2 * np.outer(right[:, i + 1 :] @ v, v)
    return np.diag(a).copy(), np.diag(a, 1).copy(), right


def _sweep(q: list[float], e: list[float], shift: float) -> tuple[list[float], list[float], float] | None:
    """One quotient-difference sweep: the next q and e, and a lower bound of the least
    eigenvalue (only from a sweep without shift).  None if ``shift`` was too large."""
    d = q[0] - shift
    new_q, new_e, inverse = [], [], 0.0
    for k in range(len(e)):
        if d < 0:
            return None
        inverse += 1 / max(d, TINY)
        total = max(d + e[k], TINY)
        ratio = q[k + 1] / total
        new_q.append(total)
        new_e.append(e[k] * ratio)
        d = d * ratio - shift
    if d < 0:
        return None
    new_q.append(d)
    return new_q, new_e, 1 / (inverse + 1 / max(d, TINY))


def singular_values(diagonal: np.ndarray, above: np.ndarray) -> np.ndarray:
    """Singular values of an upper bidiagonal matrix, largest first.

    A sweep without shift bounds the least eigenvalue from below, and the next
    one shifts by that bound, so no shift ever passes an eigenvalue.
    """
    scale = max(np.abs(diagonal).max(initial=0), np.abs(above).max(initial=0))
    if not scale:
        return np.zeros(len(diagonal))
    q, e = ((diagonal / scale) ** 2).tolist(), ((above / scale) ** 2).tolist()
    found, shifted = [], 0.0
    while q:
        while e and e[-1] <= 1e-32 * (shifted + q[-1]) + TINY:
            found.append(shifted + q.pop())
            e.pop()
        if not e:
            found.append(shifted + q.pop())
            break
        if q[0] < q[-1]:  # small values last
            q, e = q[::-1], e[::-1]
        q, e, bound = _sweep(q, e, 0.0)
        moved = _sweep(q, e, bound * (1 - 1e-15))
        if moved and bound > 1e-17 * shifted:
            q, e, _ = moved
            shifted += bound * (1 - 1e-15)
    return scale * np.sqrt(np.sort(found)[::-1])


class Twisted:
    """B.T @ B less a multiple of the identity, factored from both ends up to the row
    where the ends meet with the least remainder."""

    def __init__(self, diagonal: np.ndarray, above: np.ndarray, value: float):
        n = len(diagonal)
        top, bottom = np.zeros(n), np.zeros(n)  # pivots of the two factorisations
        self.down, self.up = np.zeros(n), np.zeros(n)  # their multipliers: row i to i + 1, and i + 1 to i
        square = diagonal**2
        part = -value
        meets = np.full(n, value)
        for i in range(n):
            meets[i] += part
            top[i] = part + square[i] or LEAST_PIVOT
            if i < n - 1:
                self.down[i] = diagonal[i] * above[i] / top[i]
                part = part * above[i] ** 2 / top[i] - value
        part = square[-1] - value
        meets[-1] += part
        for i in range(n - 2, -1, -1):
            bottom[i + 1] = part + above[i] ** 2 or LEAST_PIVOT
            self.up[i] = diagonal[i] * above[i] / bottom[i + 1]
            part = part * square[i] / bottom[i + 1] - value
            meets[i] += part
        self.at = int(np.nanargmin(np.abs(meets)))
        self.pivots = np.where(np.arange(n) < self.at, top, bottom)
        self.pivots[self.at] = meets[self.at] or LEAST_PIVOT

    def solve(self, x: np.ndarray) -> np.ndarray:
        y, n, k = x.astype(np.float64), len(x), self.at
        for i in range(k):
            y[i + 1] -= self.down[i] * y[i]
        for i in range(n - 1, k, -1):
            y[i - 1] -= self.up[i - 1] * y[i]
        y /= self.pivots
        for i in range(k - 1, -1, -1):
            y[i] -= self.down[i] * y[i + 1]
        for i in range(k, n - 1):
            y[i + 1] -= self.up[i] * y[i]
        return y


def right_vectors(diagonal: np.ndarray, above: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Right singular vectors (columns) for some singular values, largest first.

    Vectors of nearly equal values are kept at right angles to each other.
    """
    scale = values[0]
    diagonal, above, squares = diagonal / scale, above / scale, (values / scale) ** 2
    found = np.zeros((len(diagonal), len(values)))
    draw = np.random.default_rng(0)
    for j, value in enumerate(squares):
        factors = Twisted(diagonal, above, value)
        near = found[:, :j][:, squares[:j] - value < 1e-3 * squares[:j]]
        x = np.zeros(len(diagonal))
        x[factors.at] = 1.0
        for turn in range(4):
            x = factors.solve(x)
            x /= np.linalg.norm(x)
            for _ in range(2):
                x -= near @ (near.T @ x)
            if np.linalg.norm(x) < 1e-3 and turn < 3:
                x = draw.standard_normal(len(x))
                x -= near @ (near.T @ x)
            x /= np.linalg.norm(x)
        found[:, j] = x
    return found


def leading_directions(matrix: np.ndarray, most: int, least: float = 1e-11) -> tuple[np.ndarray, np.ndarray]:
    """The ``most`` largest singular values of a square matrix and their right singular
    vectors (columns); values below ``least`` times the largest count as zero and are left out."""
    diagonal, above, right = bidiagonalise(matrix)
    values = singular_values(diagonal, above)
    values = values[values > least * values.max(initial=0)][:most]
    if not len(values):
        return values, np.zeros((len(matrix), 0))
    return values, right @ right_vectors(diagonal, above, values)
