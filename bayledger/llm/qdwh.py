"""Eigendecomposition of a symmetric matrix by spectral divide-and-conquer.

Based on Nakatsukasa and Higham, "Stable and Efficient Spectral Divide and Conquer Algorithms for
the Symmetric Eigenvalue Decomposition and the SVD" (2013). The polar factor of a shifted matrix is
+1 on eigenvectors with eigenvalues above the shift and -1 on those below, so it gives a projector
onto the former. The matrix is split into the two invariant subspaces, and each is split recursively.
"""

from collections.abc import Iterator

import numpy as np

EPSILON = np.finfo(float).eps

_MAX_SHIFT_ATTEMPTS = 32


def polar_factor(matrix: np.ndarray) -> np.ndarray:
    """Compute the orthogonal polar factor of a square matrix.

    Uses the QR-based dynamically weighted Halley (QDWH) iteration. ``lower_bound`` bounds the
    singular values from below. Each iteration's weights raise it as far as a rational function of
    that degree can, and six iterations take it from machine epsilon to 1.
    """
    size = len(matrix)
    current = matrix / np.linalg.norm(matrix)
    lower_bound = EPSILON
    while 1 - lower_bound > 5 * EPSILON:
        a, b, c = _halley_weights(lower_bound)
        q = np.linalg.qr(np.vstack([np.sqrt(c) * current, np.eye(size)])).Q
        current = b / c * current + (a - b / c) / np.sqrt(c) * (q[:size] @ q[size:].T)
        lower_bound *= (a + b * lower_bound**2) / (1 + c * lower_bound**2)
    return current


def _halley_weights(lower_bound: float) -> tuple[float, float, float]:
    bound_sq = lower_bound**2
    d = np.cbrt(4 * (1 - bound_sq) / bound_sq**2)
    a = np.sqrt(1 + d) + np.sqrt(
        2 - d + 2 * (2 - bound_sq) / (bound_sq * np.sqrt(1 + d))
    )
    b = (a - 1) ** 2 / 4
    return a, b, a + b - 1


def eigenpairs(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return a symmetric matrix's eigenvalues in descending order and unit eigenvectors as columns.

    Repeated eigenvalues get an arbitrary orthonormal basis of their eigenspace. The result is
    deterministic, and each eigenvector's largest-magnitude entry is positive.
    """
    size = len(matrix)
    scale = np.abs(matrix).max(initial=0)
    if scale == 0:
        return np.zeros(size), np.eye(size)
    matrix = matrix / scale
    tolerance = 4 * np.sqrt(size) * EPSILON * np.linalg.norm(matrix)
    rng = np.random.default_rng(0)

    values = []
    vectors = []
    stack = [(matrix, np.eye(size))]
    while stack:
        block, basis = stack.pop()
        if np.linalg.norm(np.triu(block, 1)) <= tolerance:
            values.append(np.diag(block))
            vectors.append(basis)
            continue
        for subspace in _split_spectrum(block, tolerance, rng):
            projected = subspace.T @ block @ subspace
            stack.append(((projected + projected.T) / 2, basis @ subspace))

    values = np.concatenate(values)
    vectors = np.hstack(vectors)
    vectors *= np.sign(vectors[np.abs(vectors).argmax(axis=0), np.arange(size)])
    descending_order = np.argsort(-values, kind="stable")
    return values[descending_order] * scale, vectors[:, descending_order]


def _split_spectrum(
    block: np.ndarray, tolerance: float, rng: np.random.Generator
) -> tuple[np.ndarray, np.ndarray]:
    """Return orthonormal bases of the invariant subspaces above and below a shift.

    A shift that coincides with an eigenvalue does not yield a valid projector. This is detected
    from the off-diagonal coupling between the two subspaces, and the next shift is tried.
    """
    size, identity = len(block), np.eye(len(block))
    centred = block - np.trace(block) / size * identity
    for shift in _generate_shifts(centred, rng):
        projector = (polar_factor(centred - shift * identity) + identity) / 2
        rank = round(np.trace(projector))
        if not 0 < rank < size:
            continue
        upper_basis = np.linalg.qr(projector @ rng.standard_normal((size, rank))).Q
        upper_basis, lower_basis = np.hsplit(
            np.linalg.qr(projector @ upper_basis, "complete").Q, [rank]
        )
        if np.linalg.norm(lower_basis.T @ centred @ upper_basis) <= tolerance:
            return upper_basis, lower_basis
    raise np.linalg.LinAlgError("no shift splits the spectrum")


def _generate_shifts(centred: np.ndarray, rng: np.random.Generator) -> Iterator[float]:
    """Yield the diagonal's median, which tends to bisect the spectrum, then random shifts near its mean."""
    yield np.median(np.diag(centred))
    spread = np.linalg.norm(centred) / np.sqrt(len(centred))
    yield from rng.uniform(-spread / 2, spread / 2, _MAX_SHIFT_ATTEMPTS)
