"""Symmetric eigendecomposition, computed in single precision and refined to double using matrix products.

Implements Ogita and Aishima, "Iterative refinement for symmetric eigenvalue decomposition" (2018), and its
second part, on clustered eigenvalues (2019).
"""

from itertools import pairwise

import numpy as np

_EPSILON = np.finfo(np.float64).eps
_MAX_ITERATIONS = 30

# A Newton step only separates eigenvalues whose gap exceeds their error by this factor.
_SEPARATION_FACTOR = 100


def compute_eigenpairs(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the eigenvalues in descending order and the unit eigenvectors as columns.

    The sign of each eigenvector is chosen so that its largest-magnitude entry is positive.
    """
    scale = _power_of_two_scale(matrix)
    values, vectors = refine_eigenvectors(
        matrix / scale, approximate_eigenvectors(matrix)
    )
    largest_entries = vectors[np.abs(vectors).argmax(axis=0), np.arange(len(vectors))]
    return values * scale, vectors * np.sign(largest_entries)


def approximate_eigenvectors(matrix: np.ndarray) -> np.ndarray:
    """Compute eigenvectors in single precision, first scaling the matrix so that its entries fit in float32."""
    return np.linalg.eigh(
        (matrix / _power_of_two_scale(matrix)).astype(np.float32)
    ).eigenvectors


def refine_eigenvectors(
    matrix: np.ndarray, vectors: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Refine approximate eigenvectors until they are orthonormal and diagonalize the matrix to within rounding error.

    Convergence is quadratic for well-separated eigenvalues. Within a cluster, a step can only restore orthogonality,
    so the matrix is shifted by the cluster's midpoint, which widens the relative gaps, and solved again.
    """
    vectors = vectors.astype(np.float64)
    size = len(matrix)
    norm = np.linalg.norm(matrix)
    previous_error = np.inf
    for _ in range(_MAX_ITERATIONS):
        gram_residual = _symmetrize(np.eye(size) - vectors.T @ vectors)
        projected = _symmetrize(vectors.T @ matrix @ vectors)
        values = np.diag(projected) / (1 - np.diag(gram_residual))
        order = np.argsort(-values, kind="stable")

        error = np.linalg.norm(projected - np.diag(values)) / (
            norm or 1
        ) + np.linalg.norm(gram_residual)
        if error <= 4 * _EPSILON or previous_error / 2 < error <= 64 * size * _EPSILON:
            return values[order], vectors[:, order]
        previous_error = error

        # For relative gaps below sqrt(machine epsilon), rounding error alone would corrupt a Newton step.
        min_gap = norm * max(
            2 * _SEPARATION_FACTOR * error / np.sqrt(size), np.sqrt(_EPSILON)
        )
        cluster_bounds = [
            0,
            *np.flatnonzero(-np.diff(values[order]) > min_gap) + 1,
            size,
        ]
        cluster_ids = np.empty(size, int)
        cluster_ids[order] = np.repeat(
            np.arange(len(cluster_bounds) - 1), np.diff(cluster_bounds)
        )

        is_separated = cluster_ids != cluster_ids[:, None]
        correction = np.divide(
            projected + values * gram_residual,
            values - values[:, None],
            out=gram_residual / 2,
            where=is_separated,
        )
        vectors += vectors @ correction
        for members in (
            order[start:end]
            for start, end in pairwise(cluster_bounds)
            if end - start > 1
        ):
            vectors[:, members] = _solve_cluster(
                matrix, vectors[:, members], values[members[[0, -1]]].mean()
            )
    raise ArithmeticError("The eigenvectors did not converge.")


def _solve_cluster(matrix: np.ndarray, basis: np.ndarray, shift: float) -> np.ndarray:
    """Rotate a basis of a cluster's subspace into eigenvectors, reorthogonalizing the rotation in double precision."""
    rotation = approximate_eigenvectors(
        _symmetrize(basis.T @ (matrix @ basis - shift * basis))
    ).astype(np.float64)
    for _ in range(2):
        rotation += rotation @ (np.eye(len(rotation)) - rotation.T @ rotation) / 2
    return basis @ rotation


def _symmetrize(matrix: np.ndarray) -> np.ndarray:
    return (matrix + matrix.T) / 2


def _power_of_two_scale(matrix: np.ndarray) -> float:
    """Return a power of two near the largest absolute entry, so that scaling introduces no rounding error."""
    return float(np.ldexp(0.5, np.frexp(np.abs(matrix).max())[1]))
