"""Singular values and right singular vectors of a small matrix by way of a bidiagonal one.

Householder reflections make the matrix bidiagonal. Shifted quotient-difference steps (dqds) find its
singular values to high relative accuracy, and twisted factorisations the vectors that belong to them.
"""

from __future__ import annotations

import numpy as np

#: Smallest squared entry kept, as a share of the largest: it keeps quotients finite where a matrix is singular.
_FLOOR = 1e-100
_CLOSE = 1e-3


def bidiagonalise(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray, list[np.ndarray]]:
    """Diagonal, superdiagonal and right-hand reflectors of a square matrix's upper bidiagonal form."""
    a = np.array(matrix, float)
    n = len(a)
    reflectors = []

    def reflector(x: np.ndarray) -> np.ndarray:
        v = x.copy()
        v[0] += np.copysign(np.linalg.norm(x), x[0])
        size = np.linalg.norm(v)
        return v / size if size else v

    for i in range(n):
        v = reflector(a[i:, i])
        a[i:, i:] -= 2 * np.outer(v, v @ a[i:, i:])
        if i < n - 2:
            w = reflector(a[i, i + 1 :])
            a[i:, i + 1 :] -= 2 * np.outer(a[i:, i + 1 :] @ w, w)
            reflectors.append(w)
    return np.diag(a).copy(), np.diag(a, 1).copy(), reflectors


def _step(q: list[float], e: list[float], shift: float) -> tuple[list[float], list[float], list[float]]:
    """One dqds step; its pivots are all positive if ``shift`` lies below the smallest value left."""
    d = q[0] - shift
    pivots, new_q, new_e = [d], [], []
    for i in range(len(e)):
        top = d + e[i]
        if not top > 0:
            return [-1.0], q, e
        new_q.append(top)
        new_e.append(e[i] * (q[i + 1] / top))
        d = d * (q[i + 1] / top) - shift
        pivots.append(d)
    return pivots, [*new_q, d], new_e


def squared_singular_values(diagonal: np.ndarray, above: np.ndarray) -> np.ndarray:
    """Squares of all singular values of an upper bidiagonal matrix, in falling order."""
    scale = max(np.square(diagonal).max(initial=0), np.square(above).max(initial=0))
    if not scale:
        return np.zeros(len(diagonal))
    found = []
    waiting = [(np.maximum(np.square(diagonal) / scale, _FLOOR).tolist(), (np.square(above) / scale).tolist(), 0.0)]
    while waiting:
        q, e, moved = waiting.pop()
        shift = 0.0
        while len(q) > 1:
            cut = next((i for i in range(len(e) - 1, -1, -1) if e[i] <= 1e-32 * (moved + q[i + 1]) or e[i] < 1e-50), None)
            if cut is not None:  # the matrix falls into two
                waiting.append((q[: cut + 1], e[:cut], moved))
                q, e, shift = q[cut + 1 :], e[cut + 1 :], 0.0
                continue
            pivots, new_q, new_e = _step(q, e, shift)
            if min(pivots) <= 0:
                if not shift:  # rounding only: the last value is zero
                    new_q = [max(x, _FLOOR) for x in new_q]
                else:
                    shift = 0.0
                    continue
            q, e, moved = new_q, new_e, moved + shift
            # After a step without shift, the pivots give a bound below the smallest value.
            shift = 0.0 if shift else (1 - 1e-10) / sum(1 / max(p, _FLOOR) for p in pivots)
        found.append(q[0] + moved)
    return np.sort(np.array(found))[::-1] * scale


class Twisted:
    """T - value * I for T = transpose(B) B, factored from both ends up to the row where they meet best."""

    def __init__(self, diagonal: np.ndarray, above: np.ndarray, value: float):
        n = len(diagonal)
        d = np.maximum(np.square(diagonal), _FLOOR * max(np.square(diagonal).max(), np.square(above).max(initial=0)))
        low = above / np.sqrt(d[:-1]) * np.where(diagonal[:-1] < 0, -1, 1)
        tiny = np.finfo(float).eps * max(value, d.max())
        self.down, self.up = np.zeros(n), np.zeros(n)
        self.to_next, self.to_last = np.zeros(n), np.zeros(n)
        s, left, right = -value, np.zeros(n), np.zeros(n)
        for i in range(n):
            if abs(s + d[i]) <= tiny:
                s += 2 * tiny
            left[i] = s
            self.down[i] = s + d[i]
            if i < n - 1:
                self.to_next[i] = d[i] * low[i] / self.down[i]
                s = self.to_next[i] * low[i] * s - value
        p = d[-1] - value
        for i in range(n - 1, -1, -1):
            square = d[i - 1] * low[i - 1] ** 2 if i else 0.0
            if abs(square + p) <= tiny:
                p += 2 * tiny
            right[i] = p
            if i:
                self.up[i] = square + p
                self.to_last[i] = d[i - 1] * low[i - 1] / self.up[i]
                p = p * d[i - 1] / self.up[i] - value
        meet = left + right + value
        self.at = int(np.abs(meet).argmin())
        self.pivot = meet[self.at] if abs(meet[self.at]) > tiny else tiny

    def vector(self) -> np.ndarray:
        """The null vector of the factors without their middle pivot: an eigenvector of T."""
        z = np.zeros(len(self.down))
        z[self.at] = 1
        return self._back(z)

    def _back(self, z: np.ndarray) -> np.ndarray:
        for i in range(self.at - 1, -1, -1):
            z[i] -= self.to_next[i] * z[i + 1]
        for i in range(self.at + 1, len(z)):
            z[i] -= self.to_last[i] * z[i - 1]
        return z / np.linalg.norm(z)

    def solve(self, x: np.ndarray) -> np.ndarray:
        """The direction that solves (T - value * I) z = x."""
        y = x.copy()
        for i in range(self.at):
            y[i + 1] -= self.to_next[i] * y[i]
        for i in range(len(x) - 1, self.at, -1):
            y[i - 1] -= self.to_last[i] * y[i]
        y[: self.at] /= self.down[: self.at]
        y[self.at + 1 :] /= self.up[self.at + 1 :]
        y[self.at] /= self.pivot
        return self._back(y)


def leading_directions(matrix: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray, float]:
    """The largest squared singular values, their right singular vectors as columns, and the sum of all.

    Values that are zero to rounding are left out, so fewer than ``count`` may return. Directions of
    equal values are an orthonormal choice among many.
    """
    diagonal, above, reflectors = bidiagonalise(matrix)
    values = squared_singular_values(diagonal, above)
    kept = values[:count][values[:count] > values.sum() * 1e-24]
    vectors: list[np.ndarray] = []
    for i, value in enumerate(kept):
        near = [vectors[j] for j in range(i) if kept[j] - value <= _CLOSE * kept[0]]
        factors = Twisted(diagonal, above, value)
        z = factors.vector()
        if near:  # close values need vectors that are kept apart
            basis = np.stack(near)
            for turn in range(5):
                z = z - basis.T @ (basis @ z)
                if np.linalg.norm(z) < 0.1:
                    z = np.random.default_rng([i, turn]).standard_normal(len(z))
                    z -= basis.T @ (basis @ z)
                z = factors.solve(z / np.linalg.norm(z))
            z -= basis.T @ (basis @ z)
            z -= basis.T @ (basis @ z)
            z /= np.linalg.norm(z)
        vectors.append(z)
    out = np.stack(vectors, 1) if vectors else np.zeros((len(diagonal), 0))
    for i in range(len(reflectors) - 1, -1, -1):
        w = reflectors[i]
        out[i + 1 :] -= 2 * np.outer(w, w @ out[i + 1 :])
    return kept, out, float(values.sum())
