"""Scatter matrix eigendecomposition by pivoted Cholesky and one-sided Jacobi (Veselic, Hari 1989).

Rotating the columns of the Cholesky factor without forming their Gram matrix keeps small
eigenvalues accurate. This matters because whitening divides by their square roots.
"""

import numpy as np

MAX_SWEEPS = 60

_EPSILON = np.finfo(np.float64).eps


def principal_axes(scatter: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the eigenvalues above rounding error in descending order, and their eigenvectors.

    The eigenvectors are unit-length columns, signed so their largest-magnitude entry is positive.
    """
    permutation, factor = pivoted_cholesky(scatter)
    columns = np.empty_like(factor)
    columns[permutation] = orthogonalize_columns(factor)
    norms = np.linalg.norm(columns, axis=0)
    descending = np.argsort(-norms, kind="stable")
    axes = (columns / norms)[:, descending]
    signs = [np.sign(axis[np.abs(axis).argmax()]) for axis in axes.T]
    return norms[descending] ** 2, axes * signs


def pivoted_cholesky(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return a permutation ``p`` and lower triangular ``L`` with ``L @ L.T == matrix[p][:, p]``.

    Each step pivots on the dimension with the largest residual variance. Dimensions whose residual
    is within rounding error are skipped, so the number of columns in ``L`` is the numerical rank.
    """
    size = len(matrix)
    permutation = np.arange(size)
    factor = np.zeros((size, size))
    residual = np.diag(matrix).copy()
    tolerance = 16 * size * _EPSILON * residual
    for step in range(size):
        candidates = np.where(residual > tolerance, residual, 0)[permutation[step:]]
        if not candidates.any():
            return permutation, factor[:, :step]
        swap = [step + candidates.argmax(), step]
        permutation[swap], factor[swap] = permutation[swap[::-1]], factor[swap[::-1]]
        remaining = permutation[step:]
        column = (
            matrix[remaining, remaining[0]] - factor[step:, :step] @ factor[step, :step]
        )
        factor[step:, step] = column / np.sqrt(residual[remaining[0]])
        residual[remaining] -= factor[step:, step] ** 2
    return permutation, factor


def orthogonalize_columns(factor: np.ndarray) -> np.ndarray:
    """Apply Jacobi rotations until all columns are orthogonal, preserving ``factor @ factor.T``."""
    columns = factor.T.copy()
    tolerance = len(factor) * _EPSILON
    rounds = _round_robin_pairs(len(columns))
    for _ in range(MAX_SWEEPS):
        if not sum(_rotate(columns, left, right, tolerance) for left, right in rounds):
            return columns.T
    raise ArithmeticError(f"the columns are not orthogonal after {MAX_SWEEPS} sweeps")


def _rotate(
    columns: np.ndarray, left: np.ndarray, right: np.ndarray, tolerance: float
) -> int:
    """Orthogonalize disjoint column pairs in place and return the number of pairs rotated."""
    x, y = columns[left], columns[right]
    xx, yy, xy = (np.einsum("ij,ij->i", a, b) for a, b in ((x, x), (y, y), (x, y)))
    needs_rotation = np.abs(xy) > tolerance * np.sqrt(xx) * np.sqrt(yy)
    ratio = (yy - xx)[needs_rotation] / (2 * xy[needs_rotation])
    tangent = (np.copysign(1, ratio) / (np.abs(ratio) + np.hypot(1, ratio)))[:, None]
    cosine, x, y = 1 / np.hypot(1, tangent), x[needs_rotation], y[needs_rotation]
    columns[left[needs_rotation]] = cosine * (x - tangent * y)
    columns[right[needs_rotation]] = cosine * (y + tangent * x)
    return np.count_nonzero(needs_rotation)


def _round_robin_pairs(n_columns: int) -> list[tuple[np.ndarray, np.ndarray]]:
    """Return rounds of disjoint index pairs that together cover every column pair exactly once."""
    left = np.arange(n_columns)
    partners = ((round_index - left) % n_columns for round_index in range(n_columns))
    return [(left[left < right], right[left < right]) for right in partners]
