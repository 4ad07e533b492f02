"""Leading eigenpairs of a symmetric matrix: tridiagonal form, bisection, inverse iteration."""

from __future__ import annotations

import numpy as np

EPS = np.finfo(float).eps
# Eigenvalues closer than this share of the largest are orthogonalised against each other.
CLUSTER = 1e-3
SWEEPS = 5


def tridiagonal(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray, list[np.ndarray]]:
    """Householder reduction: diagonal, off-diagonal, and the unit reflectors in the order of use."""
    a = np.array(matrix, dtype=float)
    reflectors = []
    for k in range(len(a) - 2):
        v = a[k + 1:, k].copy()
        length = np.linalg.norm(v)
        if length:
            v[0] += np.copysign(length, v[0])
            v /= np.linalg.norm(v)
            rest = a[k + 1:, k + 1:]
            p = rest @ v
            p -= (v @ p) * v
            rest -= 2 * (np.outer(v, p) + np.outer(p, v))
            a[k + 1:, k] -= 2 * v * (v @ a[k + 1:, k])
        reflectors.append(v)
    return np.diag(a).copy(), np.diag(a, -1).copy(), reflectors


def leading_values(diagonal: np.ndarray, beside: np.ndarray, count: int) -> np.ndarray:
    """The ``count`` largest eigenvalues, falling, by bisection on Sturm counts.

    The number of negative pivots of T - x equals the number of eigenvalues
    below x. All values are narrowed down together.
    """
    n = len(diagonal)
    radius = np.abs(np.concatenate(([0.0], beside))) + np.abs(np.concatenate((beside, [0.0])))
    low = np.full(count, (diagonal - radius).min())
    high = np.full(count, (diagonal + radius).max())
    least = max(np.abs(low).max(), np.abs(high).max()) * EPS**2 + np.finfo(float).tiny
    wanted = n - 1 - np.arange(count)
    while True:
        middle = (low + high) / 2
        if not ((middle > low) & (middle < high)).any():
            return middle
        below = np.zeros(count, int)
        pivot = np.ones(count)
        for k in range(n):
            pivot = diagonal[k] - middle - (beside[k - 1] ** 2 / pivot if k else 0.0)
            pivot = np.where(np.abs(pivot) < least, -least, pivot)
            below += pivot < 0
        above = below > wanted
        high, low = np.where(above, middle, high), np.where(above, low, middle)


def _solve(diagonal: np.ndarray, beside: np.ndarray, right: np.ndarray, least: float) -> np.ndarray:
    """Solve a tridiagonal system by elimination with row exchanges; a zero pivot counts as ``least``."""
    n = len(diagonal)
    rows = [[diagonal[k], beside[k] if k < n - 1 else 0.0, 0.0, right[k]] for k in range(n)]
    for k in range(n - 1):
        this, below = rows[k], [beside[k], *rows[k + 1][:2], right[k + 1]]
        if abs(below[0]) > abs(this[0]):
            this, below = below, this
        this[0] = this[0] or least
        share = below[0] / this[0]
        rows[k] = this
        rows[k + 1] = [below[1] - share * this[1], below[2] - share * this[2], 0.0, below[3] - share * this[3]]
    x = np.zeros(n + 2)
    for k in range(n - 1, -1, -1):
        a, b, c, r = rows[k]
        x[k] = (r - b * x[k + 1] - c * x[k + 2]) / (a or least)
    return x[:n]


def leading_pairs(matrix: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``count`` largest eigenvalues, falling, and their unit eigenvectors as columns.

    Vectors of eigenvalues that lie close together are kept orthogonal in every
    sweep, so repeated eigenvalues get a full basis.
    """
    n = len(matrix)
    count = min(count, n)
    if not count:
        return np.empty(0), np.empty((n, 0))
    scale = np.abs(matrix).max() or 1.0
    diagonal, beside, reflectors = tridiagonal(matrix / scale)
    values = leading_values(diagonal, beside, count)
    size = max(np.abs(values).max(), EPS)
    vectors = np.zeros((n, count))
    start = np.random.default_rng(0)
    first = 0
    for k in range(count):
        if k and values[k - 1] - values[k] > CLUSTER * size:
            first = k
        near = vectors[:, first:k]
        v = start.standard_normal(n)
        for _ in range(SWEEPS):
            v -= near @ (near.T @ v)
            v -= near @ (near.T @ v)
            v = _solve(diagonal - values[k], beside, v / np.linalg.norm(v), EPS * size)
        v /= np.linalg.norm(v)
        v -= near @ (near.T @ v)
        vectors[:, k] = v / np.linalg.norm(v)
    for k in range(len(reflectors) - 1, -1, -1):
        v = reflectors[k]
        vectors[k + 1:] -= 2 * np.outer(v, v @ vectors[k + 1:])
    return values * scale, vectors
