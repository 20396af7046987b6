"""Leading eigenvalues and eigenvectors of a real symmetric matrix of moderate size.

Householder reflections bring the matrix into tridiagonal form.  Counting sign changes (Sturm's
theorem) tells how many eigenvalues lie below a number, which bisection turns into the leading
eigenvalues.  Inverse iteration finds their eigenvectors; those of equal or nearly equal
eigenvalues are kept orthogonal to each other, and the reflections carry them back.
"""

from __future__ import annotations

import numpy as np

#: Eigenvalues closer than this part of the matrix norm belong to one cluster.
CLUSTERED = 1e-3


def tridiagonal(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Diagonal and side diagonal of a similar tridiagonal matrix, and the orthogonal change of basis."""
    a = np.array(matrix, float)
    n = len(a)
    basis = np.eye(n)
    for k in range(n - 2):
        v = a[k + 1:, k].copy()
        size = np.linalg.norm(v)
        if not np.any(v[1:]) or not size:
            continue
        v[0] += np.copysign(size, v[0])
        v /= np.linalg.norm(v)
        a[k + 1:] -= 2 * np.outer(v, v @ a[k + 1:])
        a[:, k + 1:] -= 2 * np.outer(a[:, k + 1:] @ v, v)
        basis[:, k + 1:] -= 2 * np.outer(basis[:, k + 1:] @ v, v)
    return np.diag(a).copy(), np.diag(a, -1).copy(), basis


def count_below(diagonal: np.ndarray, side: np.ndarray, at: np.ndarray) -> np.ndarray:
    """How many eigenvalues of a tridiagonal matrix are smaller than each number of ``at``."""
    tiny = np.finfo(float).tiny / np.finfo(float).eps
    below = np.zeros(len(at), int)
    pivot = np.ones(len(at))
    for i, d in enumerate(diagonal):
        pivot = d - at - (side[i - 1] ** 2 / pivot if i else 0)
        pivot = np.where(np.abs(pivot) < tiny, -tiny, pivot)
        below += pivot < 0
    return below


def leading_eigenvalues(diagonal: np.ndarray, side: np.ndarray, k: int) -> np.ndarray:
    """The ``k`` largest eigenvalues in falling order, by bisection of all at once."""
    n = len(diagonal)
    reach = np.abs(np.append(side, 0)) + np.abs(np.append(0, side))
    margin = np.finfo(float).eps * (np.abs(diagonal) + reach).max() * n
    low = np.full(k, (diagonal - reach).min() - margin)
    high = np.full(k, (diagonal + reach).max() + margin)
    wanted = n - 1 - np.arange(k)  # so many eigenvalues are smaller
    while True:
        middle = (low + high) / 2
        if np.all((middle <= low) | (middle >= high)):
            return middle
        above = count_below(diagonal, side, middle) > wanted
        high, low = np.where(above, middle, high), np.where(above, low, middle)


def _solve(diagonal: np.ndarray, side: np.ndarray, shift: float, right: np.ndarray, least: float) -> np.ndarray:
    """Solve ``(T - shift) x = right`` by elimination with row exchanges; tiny pivots become ``least``."""
    n = len(diagonal)
    upper = np.zeros((n, 3))  # the pivot and the two entries right of it
    x = right.copy()
    row = np.array([diagonal[0] - shift, side[0] if n > 1 else 0.0, 0.0])
    for i in range(n - 1):
        below = np.array([side[i], diagonal[i + 1] - shift, side[i + 1] if i + 2 < n else 0.0])
        if abs(below[0]) > abs(row[0]):
            row, below = below, row
            x[i], x[i + 1] = x[i + 1], x[i]
        if abs(row[0]) < least:
            row[0] = least
        upper[i] = row
        factor = below[0] / row[0]
        x[i + 1] -= factor * x[i]
        row = np.array([below[1] - factor * row[1], below[2] - factor * row[2], 0.0])
    upper[-1] = row if abs(row[0]) >= least else [least, 0, 0]
    for i in range(n - 1, -1, -1):
        for j in (1, 2):
            if i + j < n:
                x[i] -= upper[i, j] * x[i + j]
        x[i] /= upper[i, 0]
    return x


def leading_eigenpairs(matrix: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``k`` largest eigenvalues, falling, and their unit eigenvectors as rows."""
    n = len(matrix)
    k = min(k, n)
    if not k or not np.any(matrix):
        return np.zeros(k), np.eye(n)[:k]
    scale = np.abs(matrix).max()
    diagonal, side, basis = tridiagonal(matrix / scale)
    values = leading_eigenvalues(diagonal, side, k)
    norm = np.abs(values).max() + np.abs(side).max(initial=0)
    least = np.finfo(float).eps * norm
    start = np.random.default_rng(0)
    vectors = np.zeros((k, n))
    first = 0
    for i in range(k):
        if i and values[i - 1] - values[i] > CLUSTERED * norm:
            first = i
        x = start.standard_normal(n)
        for _ in range(5):
            # Equal eigenvalues are told apart by a shift of a few rounding errors.
            x = _solve(diagonal, side, values[i] - (i - first) * 2 * least, x / np.linalg.norm(x), least)
            x /= np.linalg.norm(x)
            for _ in range(2):
                x -= vectors[first:i].T @ (vectors[first:i] @ x)
            x /= np.linalg.norm(x)
        vectors[i] = x
    return values * scale, vectors @ basis.T
