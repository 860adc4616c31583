"""Leading eigenvectors of a symmetric matrix by spectrum slicing.

The LDLᵀ factors of a shifted matrix have as many negative pivots as there are
eigenvalues below the shift. Such counts halve intervals until each holds one
eigenvalue; Rayleigh quotient iteration then finds it with its vector, and the
counts at both sides of the result certify that it is the one looked for.
"""

from __future__ import annotations

import numpy as np

EPS = np.finfo(float).eps


def eigenvalues_below(matrix: np.ndarray, shift: float) -> int:
    """How many eigenvalues of ``matrix`` are less than ``shift``, by the inertia of LDLᵀ.

    Pivots are single diagonal entries or blocks of two rows, whichever is larger.
    """
    a = matrix - shift * np.eye(len(matrix))
    tiny, negative = EPS * (np.abs(a).max(initial=0) or 1), 0
    while len(a):
        k = int(np.argmax(np.abs(a.diagonal())))
        i, j = divmod(int(np.argmax(np.abs(np.triu(a, 1)))), len(a))
        if abs(a[k, k]) >= 0.64 * abs(a[i, j]):
            pivot = a[k, k] if abs(a[k, k]) > tiny else tiny  # at an eigenvalue: counts as above the shift
            negative += pivot < 0
            rest = np.delete(np.arange(len(a)), k)
            a = a[np.ix_(rest, rest)] - np.outer(a[rest, k] / pivot, a[k, rest])
        else:  # such a block always has one negative and one positive eigenvalue
            negative += 1
            rest = np.delete(np.arange(len(a)), [i, j])
            a = a[np.ix_(rest, rest)] - a[np.ix_(rest, [i, j])] @ np.linalg.solve(a[np.ix_([i, j], [i, j])], a[np.ix_([i, j], rest)])
    return negative


def leading_eigenvectors(matrix: np.ndarray, most: int) -> tuple[np.ndarray, np.ndarray]:
    """The largest positive eigenvalues, falling, ``most`` at most, and their unit vectors as columns.

    Eigenvalues that rounding cannot tell from 0 are left out. Those that it cannot
    tell apart share a subspace, in which any orthogonal vectors are returned.
    """
    n = len(matrix)
    radius = np.abs(matrix).sum(axis=1).max(initial=0)
    least = 4 * n * EPS * radius
    if not radius:
        return np.zeros(0), np.zeros((n, 0))
    below: dict[float, int] = {least: eigenvalues_below(matrix, least), radius * (1 + 1e-9): n}
    values, vectors = [], np.zeros((n, 0))
    rng = np.random.default_rng(0)
    for number in range(min(most, n - below[least])):
        place = n - 1 - number  # eigenvalues smaller than the one looked for
        while True:
            low = max(x for x, count in below.items() if count <= place)
            high = min(x for x, count in below.items() if count > place)
            alone = below[high] - below[low] == 1
            found = _iterate(matrix, vectors, low, high, rng) if alone or high - low <= least else None
            if found is not None:
                value, vector = found
                for side in (value - least, value + least):
                    below.setdefault(side, eigenvalues_below(matrix, side))
                if below[value - least] <= place < below[value + least]:
                    break
            middle = (low + high) / 2
            below[middle] = eigenvalues_below(matrix, middle)
        values.append(value)
        vectors = np.column_stack([vectors, vector])
    return np.array(values), vectors


def _iterate(matrix, found, low, high, rng) -> tuple[float, np.ndarray] | None:
    """Rayleigh quotient iteration from the middle of an interval, away from the vectors already found."""
    shift, vector = (low + high) / 2, rng.standard_normal(len(matrix))
    scale, before = np.abs(matrix).sum(axis=1).max(), np.inf
    for _ in range(60):
        try:
            vector = np.linalg.solve(matrix - shift * np.eye(len(matrix)), vector)
        except np.linalg.LinAlgError:  # the shift is an eigenvalue: step off it by a rounding error
            shift += 4 * EPS * scale
            continue
        vector /= np.abs(vector).max()
        for _ in range(2):
            vector -= found @ (found.T @ vector)
        vector /= np.linalg.norm(vector)
        value = vector @ matrix @ vector
        error = np.linalg.norm(matrix @ vector - value * vector)
        if error <= 16 * EPS * scale or (error >= before / 2 and error <= 1e-13 * scale):
            return value, vector
        before = error
        if low <= value <= high:  # else it may run to a neighbour: stay with plain inverse iteration
            shift = value
    return None
