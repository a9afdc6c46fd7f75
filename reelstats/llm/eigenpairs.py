"""Leading eigenpairs of a symmetric matrix that is known only by its products, by a block Jacobi-Davidson method."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np

TOLERANCE = 1e-13  # of a residual, against the largest eigenvalue
GUARDS = 4  # pairs sought beyond the wanted ones, so that close eigenvalues don't hold them up
INNER_STEPS = 4  # products spent on each correction equation
BASIS_BLOCKS = 6  # times the sought pairs that the search basis may hold before it is restarted


def orthonormal(new: np.ndarray, *known: np.ndarray) -> np.ndarray:
    """An orthonormal basis of what the columns of ``new`` add to the orthonormal columns ``known``."""
    known = np.hstack([np.zeros((len(new), 0)), *known])
    norms = np.linalg.norm(new, axis=0)
    new = new[:, norms > 0] / norms[norms > 0]
    for _ in range(3):  # repeated, as one pass leaves rounding errors of nearly dependent columns
        new = new - known @ (known.T @ new)
        new, sizes, _ = np.linalg.svd(new, full_matrices=False)
        new = new[:, sizes > 1e-8]
    return new[:, : len(new) - known.shape[1]]


def corrections(product: Callable, shifts: np.ndarray, residuals: np.ndarray, known: np.ndarray) -> np.ndarray:
    """MINRES solutions of the projected equations ``(A - shift) t = -residual``, one for each column.

    All columns share each product with the matrix. A column's solution has
    the smallest residual within its own Lanczos basis.
    """

    def project(x: np.ndarray) -> np.ndarray:
        return x - known @ (known.T @ x)

    start = -project(residuals)
    size = np.linalg.norm(start, axis=0)
    basis = [start / np.maximum(size, np.finfo(float).tiny)]
    wide = np.zeros((start.shape[1], INNER_STEPS + 1, INNER_STEPS))
    for k in range(INNER_STEPS):
        ahead = project(product(basis[k]) - shifts * basis[k])
        for i, v in enumerate(basis):  # a full sweep keeps the short recurrence orthogonal
            along = (v * ahead).sum(axis=0)
            wide[:, i, k] = along
            ahead = ahead - along * v
        length = np.linalg.norm(ahead, axis=0)
        wide[:, k + 1, k] = length
        basis.append(np.where(length > 1e-14 * np.abs(shifts), ahead / np.maximum(length, np.finfo(float).tiny), 0))
    out = np.zeros_like(start)
    for j in range(start.shape[1]):
        goal = np.zeros(INNER_STEPS + 1)
        goal[0] = size[j]
        weights = np.linalg.lstsq(wide[j], goal, rcond=None)[0]
        out[:, j] = sum(w * v[:, j] for w, v in zip(weights, basis))
    return out


def leading_eigenpairs(product: Callable[[np.ndarray], np.ndarray], dims: int, wanted: int, seed: int = 7) -> tuple[np.ndarray, np.ndarray]:
    """(values, vectors) of the ``wanted`` largest eigenvalues, falling, of a matrix without negative ones.

    ``product`` multiplies the matrix by a block of columns. Each round takes
    the best pairs within the search basis (Rayleigh-Ritz), locks the leading
    ones whose residuals have reached double precision, and widens the basis
    by corrections for the others. Once locked pairs and basis span the whole
    space, the pairs are as exact as the products.
    """
    wanted = min(wanted, dims)
    sought = min(dims, wanted + GUARDS)
    locked, values = np.zeros((dims, 0)), np.zeros(0)
    basis = orthonormal(np.random.default_rng(seed).normal(size=(dims, sought)))
    images = product(basis)
    while True:
        inner = basis.T @ images
        found, turns = np.linalg.eigh((inner + inner.T) / 2)
        found, turns = found[::-1], turns[:, ::-1]
        basis, images = basis @ turns, images @ turns
        residuals = images - basis * found
        residuals -= locked @ (locked.T @ residuals)
        exact = np.linalg.norm(residuals, axis=0) <= TOLERANCE * max(found[0], *values[:1], np.finfo(float).tiny)
        if locked.shape[1] + basis.shape[1] >= dims:
            exact[:] = True
        done = min(int(np.argmin(exact)) if not exact.all() else len(exact), wanted - len(values))
        locked, values = np.hstack([locked, basis[:, :done]]), np.concatenate([values, found[:done]])
        if len(values) == wanted:
            order = np.argsort(-values, kind="stable")
            return values[order], locked[:, order]
        basis, images, residuals, found = basis[:, done:], images[:, done:], residuals[:, done:], found[done:]
        open_pairs = sought - len(values)
        if basis.shape[1] + open_pairs > BASIS_BLOCKS * sought:
            basis, images = basis[:, : 2 * sought], images[:, : 2 * sought]
        near = np.hstack([locked, basis[:, :open_pairs]])
        widened = orthonormal(corrections(product, found[:open_pairs], residuals[:, :open_pairs], near), locked, basis)
        if not widened.shape[1]:
            widened = orthonormal(np.random.default_rng(seed + basis.shape[1]).normal(size=(dims, 1)), locked, basis)
        basis, images = np.hstack([basis, widened]), np.hstack([images, product(widened)])
