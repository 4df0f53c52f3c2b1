"""Matrix-free computation of the leading eigenpairs of a covariance matrix, using only products with narrow blocks.

Implements Chebyshev-filtered subspace iteration (Zhou, Saad, Tiago and Chelikowsky, 2006). A polynomial filter that
damps the unwanted part of the spectrum and grows rapidly above it is applied to a block of vectors. The block is then
orthonormalized, and Rayleigh-Ritz extracts approximate eigenvectors from it. Each matrix product is a pass over the
data, and the filter needs roughly the square root of the number of passes that power iteration would.
"""

from collections.abc import Callable
from typing import NamedTuple

import numpy as np

MatrixMultiply = Callable[[np.ndarray], np.ndarray]

# Maximum amplification of one direction by the filter before the others would be lost to rounding error.
_MAX_GROWTH = 1e8
# If more than this fraction of the residual remains after filtering, the block is too small for an eigenvalue cluster.
_STALL_RATIO = 0.5


class RitzPairs(NamedTuple):
    """Ritz ``values`` in descending order, orthonormal column ``vectors``, and their ``products`` with the matrix."""

    values: np.ndarray
    vectors: np.ndarray
    products: np.ndarray

    @property
    def residuals(self) -> np.ndarray:
        return self.products - self.vectors * self.values

    def error(self, k: int) -> float:
        """Return an error bound for the top ``k`` eigenvalue estimates, relative to the largest one."""
        return float(
            np.linalg.norm(self.residuals[:, :k], axis=0).max() / self.values[0]
        )


def compute_leading_eigenpairs(
    matmul: MatrixMultiply, dim: int, k: int, spare: int, degree: int, tolerance: float
) -> RitzPairs:
    """Compute the top ``k`` eigenpairs of a non-zero positive semidefinite matrix to the given residual tolerance.

    The block is oversampled by ``spare`` columns. Its size doubles whenever convergence stalls, which guarantees
    termination because a block as wide as the matrix gives the exact solution.
    """
    rng = np.random.default_rng(0)
    pairs = _rayleigh_ritz(matmul, rng.standard_normal((dim, min(dim, k + spare))))
    lower_bound = max(0.0, pairs.values[-1] - np.linalg.norm(pairs.residuals, 2))
    while pairs.error(k) > tolerance and len(pairs.values) < dim:
        filtered = _rayleigh_ritz(
            matmul, _apply_chebyshev_filter(matmul, pairs, lower_bound, degree)
        )
        if filtered.values[-1] < lower_bound and lower_bound > 0:
            # The bound was too high, so the filter also amplified small eigenvalues. 0 is always a valid lower bound.
            lower_bound = 0.0
        elif filtered.error(k) > max(_STALL_RATIO * pairs.error(k), tolerance):
            expanded = np.hstack(
                [filtered.vectors, rng.standard_normal(filtered.vectors.shape)]
            )
            pairs = _rayleigh_ritz(matmul, expanded[:, :dim])
            lower_bound = 0.0
        else:
            pairs = filtered
    return RitzPairs(pairs.values[:k], pairs.vectors[:, :k], pairs.products[:, :k])


def _rayleigh_ritz(matmul: MatrixMultiply, block: np.ndarray) -> RitzPairs:
    basis = np.linalg.qr(block).Q
    products = matmul(basis)
    projected = basis.T @ products
    values, rotation = np.linalg.eigh((projected + projected.T) / 2)
    return RitzPairs(
        values[::-1], basis @ rotation[:, ::-1], products @ rotation[:, ::-1]
    )


def _apply_chebyshev_filter(
    matmul: MatrixMultiply, pairs: RitzPairs, lower_bound: float, degree: int
) -> np.ndarray:
    """Damp the spectrum between ``lower_bound`` and the smallest Ritz value using the three-term recurrence."""
    radius = max(
        (pairs.values[-1] - lower_bound) / 2, pairs.values[0] * np.finfo(float).eps
    )
    centre = lower_bound + radius
    growth_rate = np.arccosh(max((pairs.values[0] - centre) / radius, 1.0))
    previous = pairs.vectors
    current = (pairs.products - centre * pairs.vectors) / radius
    for order in range(2, degree + 1):
        if order * growth_rate > np.log(_MAX_GROWTH):
            break
        previous, current = (
            current,
            2 * (matmul(current) - centre * current) / radius - previous,
        )
    return current
