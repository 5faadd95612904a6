"""Symmetric eigendecomposition with mixed-precision refinement (Ogita and Aishima, 2018, 2019)."""

import numpy as np

# Eigenvalues form a cluster if their gaps are below this multiple of the initial estimate's error.
_CLUSTER_MARGIN = 100
# Convergence is quadratic, so a correction this small leaves only rounding error.
_CONVERGENCE_TOLERANCE = 1e-9
_MAX_ITERATIONS = 10


def compute_refined_eigenpairs(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return a symmetric matrix's eigenvalues (descending) and unit eigenvectors (as columns).

    Eigenvectors are computed in single precision and refined to double. Each vector's entry of
    largest magnitude is positive. Repeated eigenvalues get an arbitrary orthonormal basis.
    """
    if not len(matrix):
        return np.empty(0), matrix
    vectors = _compute_eigenvectors(matrix)
    values = np.sum(vectors * (matrix @ vectors), axis=0)
    signs = np.sign(vectors[np.abs(vectors).argmax(axis=0), np.arange(len(values))])
    order = np.argsort(-values, kind="stable")
    return values[order], (vectors * signs)[:, order]


def _compute_eigenvectors(matrix: np.ndarray) -> np.ndarray:
    """Refine each eigenvalue cluster's subspace, then recursively solve the projected problem.

    Shifting and scaling preserve the eigenvectors while separating clustered eigenvalues.
    """
    identity = np.eye(len(matrix))
    matrix = (matrix + matrix.T) / 2 - np.trace(matrix) / len(matrix) * identity
    if not matrix.any():
        return identity
    matrix /= np.abs(matrix).max()
    vectors = np.linalg.eigh(matrix.astype(np.float32)).eigenvectors.astype(np.float64)

    cluster_ids = None
    for _ in range(_MAX_ITERATIONS):
        ortho_residual = identity - vectors.T @ vectors
        projected = vectors.T @ matrix @ vectors
        values = np.diag(projected) / (1 - np.diag(ortho_residual))
        if cluster_ids is None:
            error = _spectral_norm(projected - np.diag(values)) + np.abs(
                values
            ).max() * _spectral_norm(ortho_residual)
            cluster_ids = np.cumsum(
                np.diff(values, prepend=values[0]) > _CLUSTER_MARGIN * error
            )
        is_cross_cluster = cluster_ids != cluster_ids[:, None]
        gaps = values - values[:, None]
        coupling = (projected + projected.T) / 2 + values * ortho_residual
        correction = np.divide(
            coupling, gaps, out=ortho_residual / 2, where=is_cross_cluster
        )
        vectors += vectors @ correction
        if np.abs(correction).max() < _CONVERGENCE_TOLERANCE:
            break
    else:
        raise np.linalg.LinAlgError("The eigenvectors did not converge")

    for cluster_id, size in enumerate(np.bincount(cluster_ids)):
        if 1 < size < len(matrix):
            basis = vectors[:, cluster_ids == cluster_id]
            vectors[:, cluster_ids == cluster_id] = basis @ _compute_eigenvectors(
                basis.T @ matrix @ basis
            )
    return vectors


def _spectral_norm(matrix: np.ndarray) -> float:
    return np.linalg.norm(matrix, 2)
