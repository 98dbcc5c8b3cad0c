"""Eigenvectors of a symmetric matrix: found in single precision, then refined."""

from __future__ import annotations

import numpy as np

_STEPS = 12
_EXACT = 1e-16


def _norm(matrix: np.ndarray) -> float:
    return np.linalg.norm(matrix.astype(np.float64), 2)


def _clusters(values: np.ndarray, width: float) -> list[slice]:
    """Runs of two or more ascending values whose neighbours are at most ``width`` apart."""
    cuts = [0, *(np.flatnonzero(np.diff(values) > width) + 1), len(values)]
    return [slice(a, b) for a, b in zip(cuts[:-1], cuts[1:]) if b - a > 1]


def refined_eigenvectors(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Falling eigenvalues and their unit eigenvectors, in columns, to double precision.

    Single-precision eigenvectors are corrected by the iteration of Ogita and
    Aishima, which takes only matrix products, here in extended precision, and
    doubles the correct digits each time.  It can't tell apart eigenvalues that
    lie closer than its error, so each cluster of them is solved by itself
    within the space that its vectors span.  Of two eigenvectors with opposite
    signs, the one whose largest entry is positive is returned.
    """
    scale = np.abs(matrix).max(initial=0) or 1.0
    exact = (matrix / scale).astype(np.longdouble)
    _, start = np.linalg.eigh(exact.astype(np.float32))
    vectors, unit, size = start.astype(np.longdouble), np.eye(len(matrix), dtype=np.longdouble), _norm(exact)
    for _ in range(_STEPS):
        skew = unit - vectors.T @ vectors
        turned = vectors.T @ exact @ vectors
        # Unequal halves would be blown up by small gaps between eigenvalues.
        skew, turned = (skew + skew.T) / 2, (turned + turned.T) / 2
        values = np.diag(turned) / (1 - np.diag(skew))
        width = 2 * (_norm(turned - np.diag(values)) + size * _norm(skew))
        gaps = values[None, :] - values[:, None]
        apart = np.abs(gaps) > width
        change = np.where(apart, (turned + values * skew) / np.where(apart, gaps, 1), skew / 2)
        vectors = vectors + vectors @ change
        order = np.argsort(values, kind="stable")
        vectors, values = vectors[:, order], values[order]
        for own in _clusters(values, width):
            middle = values[own].mean()
            small = vectors[:, own].T @ (exact @ vectors[:, own] - middle * vectors[:, own])
            _, turn = np.linalg.eigh(small.astype(np.float64))
            vectors[:, own] = vectors[:, own] @ turn
        if np.abs(change).max(initial=0) < _EXACT:
            break
    values = np.einsum("ij,ij->j", vectors, exact @ vectors)
    order = np.argsort(-values, kind="stable")
    vectors = vectors[:, order] / np.sqrt((vectors[:, order] ** 2).sum(0))
    signs = np.sign(np.take_along_axis(vectors, np.abs(vectors).argmax(0)[None, :], 0))
    return (values[order] * scale).astype(np.float64), (vectors * signs).astype(np.float64)
