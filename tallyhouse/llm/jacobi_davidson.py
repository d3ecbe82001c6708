"""Matrix-free solver for the largest eigenpairs of a symmetric matrix (Sleijpen and van der Vorst, 1996).

Each matrix product costs one pass over the data, regardless of its number of columns. This module therefore uses
the block Jacobi-Davidson method: all correction equations are iterated together and share each product.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np

MatrixOperator = Callable[[np.ndarray], np.ndarray]

EPSILON = np.finfo(np.float64).eps


@dataclass(frozen=True)
class SolverSettings:
    """Tuning parameters for the solver. They do not affect the precision of the result.

    ``guards`` extra pairs are corrected along with the requested ones, which helps with clustered eigenvalues. Each
    correction runs ``inner_steps`` MINRES iterations. The search space restarts from its leading Ritz vectors, at
    about half its size, once its dimension reaches ``blocks_kept`` times the block size.
    """

    guards: int = 8
    inner_steps: int = 3
    blocks_kept: int = 12


@dataclass(frozen=True)
class Eigenpairs:
    """Descending ``values``, unit column ``vectors``, norms of their ``residuals``, and the count of matrix ``products``."""

    values: np.ndarray
    vectors: np.ndarray
    residuals: np.ndarray
    products: int


def tolerance(size: int) -> float:
    """Return the residual norm attainable in double precision, relative to the largest eigenvalue."""
    return 8 * EPSILON * np.sqrt(size)


def find_largest_eigenpairs(
    matmul: MatrixOperator,
    size: int,
    k: int,
    settings: SolverSettings = SolverSettings(),
) -> Eigenpairs:
    """Return the ``k`` largest eigenpairs of the positive semi-definite matrix that ``matmul`` applies to columns.

    A pair is locked once it and all larger pairs are within :func:`tolerance`: it is removed from the search space,
    and later directions are orthogonalized against it. There is no iteration limit. The solver stops when all pairs
    are locked, or when the full space is spanned, in which case the pairs are exact up to rounding error.
    """
    n_products = 0

    def counting_matmul(block: np.ndarray) -> np.ndarray:
        nonlocal n_products
        n_products += 1
        return matmul(block)

    k, rng = min(k, size), np.random.default_rng(0)
    locked = locked_images = basis = images = np.zeros((size, 0))
    directions, scale = rng.standard_normal((size, k + settings.guards)), 0.0
    while locked.shape[1] < k:
        new_vectors = _orthonormalize(directions, np.hstack([locked, basis]), rng)
        basis, images = np.hstack([basis, new_vectors]), np.hstack(
            [images, counting_matmul(new_vectors)]
        )
        values, basis, images = _rayleigh_ritz(basis, images)
        scale, n_remaining = max(scale, values[0]), k - locked.shape[1]
        residuals = _project_out(images - basis * values, locked)
        is_converged = np.linalg.norm(residuals, axis=0) <= tolerance(size) * scale
        n_converged = (
            n_remaining
            if locked.shape[1] + len(values) == size
            else np.cumprod(is_converged[:n_remaining]).sum()
        )
        locked, locked_images = np.hstack([locked, basis[:, :n_converged]]), np.hstack(
            [locked_images, images[:, :n_converged]]
        )
        if n_converged < n_remaining:
            active = slice(n_converged, n_remaining + settings.guards)
            deflation_basis = np.hstack([locked, basis[:, active]])
            directions = _solve_correction_equations(
                counting_matmul,
                deflation_basis,
                values[active],
                residuals[:, active],
                settings.inner_steps,
            )
            max_dim = settings.blocks_kept * (k + settings.guards)
            retained = slice(
                n_converged,
                None if len(values) < max_dim else n_converged + max_dim // 2,
            )
            basis, images = basis[:, retained], images[:, retained]
    values, vectors, images = _rayleigh_ritz(locked, locked_images)
    return Eigenpairs(
        values, vectors, np.linalg.norm(images - vectors * values, axis=0), n_products
    )


def minres(matmul: MatrixOperator, rhs: np.ndarray, steps: int) -> np.ndarray:
    """Return the minimum-residual solution for each column of ``rhs`` after ``steps`` Lanczos iterations.

    ``matmul`` may apply a different symmetric, possibly indefinite, matrix to each column (Paige and Saunders, 1975).
    """
    residual_norm = np.linalg.norm(rhs, axis=0)
    vector = _safe_divide(rhs, residual_norm)
    solution = prev_vector = direction = prev_direction = np.zeros_like(rhs)
    beta = sine = prev_sine = np.zeros_like(residual_norm)
    cosine = prev_cosine = np.ones_like(residual_norm)
    for _ in range(steps):
        next_vector = matmul(vector) - beta * prev_vector
        diagonal = np.vecdot(vector, next_vector, axis=0)
        next_vector -= diagonal * vector
        next_beta = np.linalg.norm(next_vector, axis=0)
        # Apply the last two Givens rotations to the tridiagonal matrix's new column; a third zeroes its subdiagonal.
        superdiag2 = prev_sine * beta
        superdiag1 = cosine * prev_cosine * beta + sine * diagonal
        diagonal = cosine * diagonal - sine * prev_cosine * beta
        pivot = np.hypot(diagonal, next_beta)
        prev_cosine = cosine
        prev_sine = sine
        cosine = _safe_divide(diagonal, pivot)
        sine = _safe_divide(next_beta, pivot)
        prev_direction, direction = direction, _safe_divide(
            vector - superdiag1 * direction - superdiag2 * prev_direction, pivot
        )
        solution = solution + cosine * residual_norm * direction
        residual_norm = -sine * residual_norm
        prev_vector = vector
        vector = _safe_divide(next_vector, next_beta)
        beta = next_beta
    return solution


def _solve_correction_equations(
    matmul: MatrixOperator,
    deflation_basis: np.ndarray,
    values: np.ndarray,
    residuals: np.ndarray,
    steps: int,
) -> np.ndarray:
    """Approximately solve P (A - value) P t = -residual for each pair, where P projects out ``deflation_basis``."""
    return minres(
        lambda block: _project_out(matmul(block) - block * values, deflation_basis),
        -_project_out(residuals, deflation_basis),
        steps,
    )


def _rayleigh_ritz(
    basis: np.ndarray, images: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the Ritz values, vectors and images (A @ vectors) for a nearly orthonormal ``basis``, largest first."""
    # Re-orthonormalize so that rounding errors from earlier rotations do not accumulate.
    inv_cholesky = np.linalg.inv(np.linalg.cholesky(basis.T @ basis)).T
    projected = inv_cholesky.T @ (basis.T @ images) @ inv_cholesky
    values, rotation = np.linalg.eigh((projected + projected.T) / 2)
    rotation = inv_cholesky @ rotation[:, ::-1]
    return values[::-1], basis @ rotation, images @ rotation


def _orthonormalize(
    directions: np.ndarray, basis: np.ndarray, rng: np.random.Generator
) -> np.ndarray:
    """Orthonormalize ``directions`` against ``basis``, up to full rank, replacing dependent ones with random vectors."""
    extended = basis
    for direction in directions.T[: len(basis) - basis.shape[1]]:
        while np.linalg.norm(
            orthogonal := _project_out(direction, extended)
        ) <= 1e-6 * np.linalg.norm(direction):
            direction = rng.standard_normal(len(basis))
        orthogonal = _project_out(orthogonal, extended)
        extended = np.column_stack([extended, orthogonal / np.linalg.norm(orthogonal)])
    return extended[:, basis.shape[1] :]


def _project_out(block: np.ndarray, basis: np.ndarray) -> np.ndarray:
    return block - basis @ (basis.T @ block)


def _safe_divide(values: np.ndarray, divisors: np.ndarray) -> np.ndarray:
    return np.divide(values, divisors, out=np.zeros_like(values), where=divisors != 0)
