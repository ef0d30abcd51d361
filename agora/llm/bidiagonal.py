"""Right singular vectors of a small square matrix by way of its bidiagonal form.

Householder reflections make the matrix bidiagonal. The differential qd algorithm with shifts
(dqds) finds its singular values with high relative accuracy, small ones included. Each vector
then comes from a twisted factorisation: two eliminations that meet where the vector is large.
"""

from __future__ import annotations

import numpy as np

EPS = np.finfo(float).eps
#: Squared singular values closer than this share of the larger one get vectors made orthogonal to each other.
CLOSE = 1e-3


def bidiagonalise(a: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Diagonal and upper diagonal of ``U' a V``, and V."""
    a, n = np.array(a, float), len(a)
    v = np.eye(n)
    for i in range(n):
        _reflect(a[i:, i:])
        if i < n - 2:
            u = _reflect(a[i:, i + 1 :].T)
            v[:, i + 1 :] -= 2 * np.outer(v[:, i + 1 :] @ u, u)
    return a.diagonal().copy(), a.diagonal(1).copy(), v


def _reflect(a: np.ndarray) -> np.ndarray:
    """Mirror the rows of ``a``, in place, so that its first column is zero below the first entry."""
    u = a[:, 0].copy()
    u[0] += np.copysign(np.linalg.norm(u), u[0])
    length = np.linalg.norm(u)
    if length:
        u /= length
        a -= 2 * np.outer(u, u @ a)
    return u


def squared_singular_values(diagonal: np.ndarray, upper: np.ndarray) -> np.ndarray:
    """All squared singular values of a bidiagonal matrix by dqds, largest first."""
    found, parts = [], [(diagonal**2, upper**2, 0.0)]
    while parts:
        q, e, shifted = parts.pop()
        while len(q):
            small = np.flatnonzero(e <= EPS**2 * (shifted + np.minimum(q[1:], q[:-1])))
            if len(small):  # the matrix falls apart here
                cut = small[-1] + 1
                parts.append((q[:cut], e[: cut - 1], shifted))
                q, e = q[cut:], e[cut:]
            elif len(q) == 1:
                found.append(q[0] + shifted)
                break
            else:
                q, e, shift = _dqds(q, e)
                shifted += shift
    return np.sort(found)[::-1]


def _dqds(q: np.ndarray, e: np.ndarray) -> tuple[np.ndarray, np.ndarray, float]:
    """One qd transform, shifted by as much as keeps all values positive."""
    if 1.5 * q[0] < q[-1]:  # small values settle at the end; the reversed matrix has the same ones
        q, e = q[::-1], e[::-1]
    # The smaller eigenvalue of the last two rows is never below the smallest of all.
    above = e[-2] if len(e) > 1 else 0.0
    a, c = q[-2] + above, q[-1] + e[-1]
    shift = (q[-2] * q[-1] + above * c) / ((a + c) / 2 + np.hypot((a - c) / 2, np.sqrt(q[-2] * e[-1]))) * (1 - 4 * EPS)
    for guess in range(4):
        new_q, new_e, d = [], [], q[0] - shift
        for own, off in zip(q[1:].tolist(), e.tolist()):
            if d < 0:
                break
            new_q.append(d + off)
            ratio = own / new_q[-1]
            new_e.append(off * ratio)
            d = d * ratio - shift
        if d >= 0:
            return np.array([*new_q, d]), np.array(new_e), shift
        # Too far. If only the last value fell below zero, it tells by how much.
        shift = 0.0 if guess == 2 else max(0.0, shift + d) * (1 - 4 * EPS) if len(new_e) == len(e) else shift / 4
    raise ArithmeticError("a qd transform without a shift keeps all values positive")


def _twisted(q: np.ndarray, e: np.ndarray, value: float) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Eliminations of ``B'B - value`` from the top and from the bottom, and what remains where they meet."""
    n, tiny = len(q), np.finfo(float).tiny / EPS
    factor = np.sqrt(e / q[:-1])
    top, bottom, down, up = np.empty(n), np.empty(n), np.empty(n - 1), np.empty(n - 1)
    top[0], bottom[-1] = -value, q[-1] - value
    for i in range(n - 1):
        pivot = top[i] + q[i] or tiny
        down[i] = q[i] * factor[i] / pivot
        top[i + 1] = down[i] * factor[i] * top[i] - value
    for i in range(n - 2, -1, -1):
        bottom[i + 1] = bottom[i + 1] or tiny
        ratio = q[i] / (e[i] + bottom[i + 1] or tiny)
        up[i] = factor[i] * ratio
        bottom[i] = bottom[i + 1] * ratio - value
    return down, up, top + bottom + value


def singular_vectors(a: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``count`` largest squared singular values of ``a``, and its right singular vectors as columns.

    Directions without any variance are left out, so fewer may come back.
    """
    largest = np.abs(a).max()
    if not largest:
        return np.zeros(0), np.zeros((len(a), 0))
    diagonal, upper, v = bidiagonalise(a / largest)
    values = squared_singular_values(diagonal, upper)
    values = values[:count][values[:count] > len(a) * EPS**2 * values[0]]
    q, e = np.maximum(diagonal**2, EPS**4), upper**2
    signs = np.cumprod(np.append(1.0, np.where(diagonal[:-1] * upper < 0, -1.0, 1.0)))
    found = np.zeros((len(a), 0))
    for i, value in enumerate(values):
        down, up, left_over = _twisted(q, e, value)
        near = found[:, values[:i] - value < CLOSE * value]
        best = None
        for r in np.argsort(np.abs(left_over)):
            z = np.zeros(len(a))
            z[r] = 1.0
            for j in range(r - 1, -1, -1):
                z[j] = -down[j] * z[j + 1]
            for j in range(r, len(a) - 1):
                z[j + 1] = -up[j] * z[j]
            z /= np.linalg.norm(z)
            own = z - near @ (near.T @ z)
            size = np.linalg.norm(own)
            if best is None or size > best[0]:
                best = size, own
            if size > 0.1:  # else the same vector as before: its twin is large elsewhere
                break
        own = best[1] / best[0]
        own -= near @ (near.T @ own)
        found = np.column_stack([found, own / np.linalg.norm(own)])
    return values * largest**2, v @ (signs[:, None] * found)
