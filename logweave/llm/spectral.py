"""Eigenvectors of a symmetric matrix by spectral divide and conquer.

The polar factor of a shifted matrix has eigenvalue 1 for every eigenvalue above the shift and -1
for every one below. It gives the projector on the space above the shift, which splits the matrix
into two smaller ones. Splitting goes on until each space is a single direction.
"""

from __future__ import annotations

import numpy as np

EPSILON = np.finfo(float).eps


def polar_factor(a: np.ndarray) -> np.ndarray:
    """The orthogonal polar factor of a symmetric matrix, by the QR-based dynamically weighted Halley iteration.

    ``low`` bounds the smallest singular value from below. The weights are the best ones for
    that bound, so even a nearly singular matrix needs only a few steps.
    """
    n = len(a)
    x = a / np.linalg.norm(a)
    low = EPSILON
    while True:
        square = low * low
        d = np.cbrt(4 * (1 - square) / square**2)
        root = np.sqrt(1 + d)
        wa = root + np.sqrt(8 - 4 * d + 8 * (2 - square) / (square * root)) / 2
        wb = (wa - 1) ** 2 / 4
        wc = wa + wb - 1
        q, _ = np.linalg.qr(np.vstack([np.sqrt(wc) * x, np.eye(n)]))
        after = wb / wc * x + (wa - wb / wc) / np.sqrt(wc) * q[:n] @ q[n:].T
        after = (after + after.T) / 2
        low = min(1.0, low * (wa + wb * square) / (1 + wc * square))
        moved = np.linalg.norm(after - x)
        x = after
        if abs(1 - low) < 10 * EPSILON and moved < np.cbrt(EPSILON):
            return x


def _split(a: np.ndarray) -> tuple[np.ndarray, np.ndarray] | None:
    """Bases of the spaces of larger and of smaller eigenvalues; none if all eigenvalues are equal."""
    n = len(a)
    spread = a - np.trace(a) / n * np.eye(n)
    if np.linalg.norm(spread) <= 4 * n * EPSILON * np.linalg.norm(a):
        return None
    # Not all eigenvalues differ from their mean in the same direction, so both spaces have members.
    projector = (polar_factor(spread) + np.eye(n)) / 2
    rank = min(n - 1, max(1, round(np.trace(projector))))
    basis = np.random.default_rng(n).standard_normal((n, rank))
    for _ in range(3):
        basis, _ = np.linalg.qr(projector @ basis)
    full, _ = np.linalg.qr(basis, mode="complete")
    return basis, full[:, rank:]


def leading_eigenvectors(a: np.ndarray, count: int) -> np.ndarray:
    """Unit eigenvectors of the ``count`` largest eigenvalues, as columns by falling eigenvalue."""
    spaces, found = [np.eye(len(a))], []
    while spaces and len(found) < count:
        space = spaces.pop()
        inner = space.T @ a @ space
        parts = _split((inner + inner.T) / 2) if len(inner) > 1 else None
        if parts is None:
            found.extend(space.T)
        else:
            upper, lower = parts
            spaces += [space @ lower, space @ upper]
    return np.array(found[:count]).reshape(min(count, len(found)), len(a)).T
