"""Leading eigenpairs of a symmetric matrix by spectrum slicing.

How many eigenvalues lie above a shift is read off the signs of D in an LDL'
factorisation of the shifted matrix (Sylvester's law of inertia). Such counts
bracket each leading eigenvalue until it is alone, a Rayleigh quotient iteration
converges inside the bracket, and counts on both sides of the result certify its
number. The matrix is brought to tridiagonal form first: it has the same
eigenvalues, its factorisation is a short recurrence, and that needs no pivoting.
"""

from __future__ import annotations

import numpy as np

EPSILON = np.finfo(float).eps


def tridiagonal(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Diagonal and off-diagonal of a tridiagonal matrix with the same eigenvalues (Householder reflections)."""
    a = np.array(matrix, float)
    for k in range(len(a) - 2):
        column = a[k + 1 :, k].copy()
        length = np.linalg.norm(column)
        if not length:
            continue
        column[0] += np.copysign(length, column[0])
        column /= np.linalg.norm(column)
        a[k + 1 :] -= 2 * np.outer(column, column @ a[k + 1 :])
        a[:, k + 1 :] -= 2 * np.outer(a[:, k + 1 :] @ column, column)
    return np.diag(a).copy(), np.diag(a, 1).copy()


def count_above(diagonal: np.ndarray, beside: np.ndarray, shift: float) -> int:
    """How many eigenvalues of a tridiagonal matrix lie above `shift`: the positive pivots of its LDL' factorisation."""
    smallest = EPSILON * (np.abs(diagonal).max() + np.abs(beside).max(initial=0)) + np.finfo(float).tiny
    count, pivot, squares = 0, 1.0, [0.0, *(beside**2).tolist()]
    for value, square in zip(diagonal.tolist(), squares, strict=True):
        pivot = value - shift - square / pivot
        if abs(pivot) < smallest:
            pivot = -smallest
        count += pivot > 0
    return count


def _without(vector: np.ndarray, found: list[np.ndarray]) -> np.ndarray:
    """The unit vector along the part of `vector` that is orthogonal to those found before."""
    for _ in range(2):
        for other in found:
            vector = vector - (other @ vector) * other
    return vector / np.linalg.norm(vector)


def _iterate(matrix: np.ndarray, low: float, high: float, vector: np.ndarray, found: list[np.ndarray], exact: float):
    """Value and vector of a Rayleigh quotient iteration from the middle of a bracket; None if it leaves the bracket."""
    shift, last = (low + high) / 2, np.inf
    for _ in range(30):
        try:
            solved = np.linalg.solve(matrix - shift * np.eye(len(matrix)), vector)
        except np.linalg.LinAlgError:
            shift += exact
            continue
        vector = _without(solved / np.linalg.norm(solved), found)
        value = vector @ matrix @ vector
        # One step beyond the wanted residual costs little and gains the last digits.
        if last <= exact:
            return (value, vector) if low - exact <= value <= high + exact else None
        last = np.linalg.norm(matrix @ vector - value * vector)
        shift = min(max(value, low), high)
    return None


def leading_eigenpairs(matrix: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """The `count` greatest eigenvalues, falling, and their unit eigenvectors as columns.

    Eigenvalues that are equal up to rounding share a bracket; their vectors are
    kept orthogonal to each other. Raises if counts never certify a result.
    """
    count, size = min(count, len(matrix)), np.abs(matrix).max(initial=0)
    if not size:
        return np.zeros(count), np.eye(len(matrix))[:, :count]
    matrix = matrix / size
    diagonal, beside = tridiagonal(matrix)
    around = np.abs(np.concatenate(([0], beside))) + np.abs(np.concatenate((beside, [0])))
    lowest, highest = (diagonal - around).min(), (diagonal + around).max()
    exact = 16 * len(matrix) * EPSILON * max(abs(lowest), abs(highest))
    start = np.random.default_rng(5).normal(size=(len(matrix), len(matrix)))
    values, found = [], []

    def is_number(number: int, value: float) -> bool:
        above = count_above(diagonal, beside, value + 4 * exact)
        return above <= number < count_above(diagonal, beside, value - 4 * exact)

    for number in range(count):
        low, high = lowest - exact, (values[-1] if values else highest) + exact
        below, above, pair = len(matrix), -1, None
        while pair is None:
            if below == number + 1 and above == number or high - low <= exact:
                pair = _iterate(matrix, low, high, _without(start[number], found), found, exact)
                if pair is not None and not is_number(number, pair[0]):
                    pair = None
                if pair is None and high - low <= exact:
                    raise ArithmeticError(f"eigenvalue {number + 1} did not converge")
            # Halve the bracket; near an eigenvalue outside it, the iteration needs a narrower one.
            middle = (low + high) / 2
            counted = count_above(diagonal, beside, middle)
            low, below, high, above = (middle, counted, high, above) if counted > number else (low, below, middle, counted)
        values.append(pair[0])
        found.append(pair[1])
    return size * np.array(values), np.array(found).reshape(len(found), len(matrix)).T
