"""Eigenvectors of a symmetric matrix, refined from single precision.

A cheap float32 decomposition is corrected by the iteration of Ogita and Aishima:
matrix products in higher precision measure how far the vectors are from being
orthogonal and from diagonalising the matrix, and both errors fall to their square
with every step. Vectors whose eigenvalues are too close to be told apart that way
are first rotated among themselves by a small decomposition of their own, of the
matrix less their mean eigenvalue.
"""

from __future__ import annotations

import numpy as np

_STEPS = 30


def _correction(a: np.ndarray, x: np.ndarray):
    """The eigenvalues seen by ``x``, the matrix E with ``x + x E`` nearer to the eigenvectors, and the gap that it can resolve."""
    identity = np.eye(len(a), dtype=a.dtype)
    skew = identity - x.T @ x
    seen = x.T @ (a @ x)
    values = np.diag(seen) / (1 - np.diag(skew))
    off = seen - np.diag(values)
    gap = 2 * (np.linalg.norm(off.astype(float)) + float(np.abs(values).max()) * np.linalg.norm(skew.astype(float)))
    apart = values[None, :] - values[:, None]
    close = np.abs(apart) <= gap
    step = np.where(close, skew / 2, (seen + values[None, :] * skew) / np.where(close, 1, apart))
    return values, step, gap


def _clusters(values: np.ndarray, gap: float):
    """Groups of two or more neighbouring eigenvalues with no gap between them."""
    order = np.argsort(values)
    cuts = np.flatnonzero(np.diff(values[order]) > gap) + 1
    return [group for group in np.split(order, cuts) if len(group) > 1]


def _refined(a: np.ndarray, x: np.ndarray, enough: float) -> np.ndarray:
    """Repeat the correction, in the precision of ``a``, until it moves no entry by more than ``enough``."""
    x, last = x.astype(a.dtype), np.inf
    for _ in range(_STEPS):
        values, _, gap = _correction(a, x)
        for group in _clusters(values, gap):
            part = x[:, group]
            inner = part.T @ (a @ part) - values[group].mean() * (part.T @ part)
            scale = np.abs(inner).max()
            if scale > 0:
                x[:, group] = part @ np.linalg.eigh((inner / scale).astype(float))[1]
        _, step, _ = _correction(a, x)
        x = x + x @ step
        change = float(np.abs(step).max())
        if change < enough or change >= last / 2 and change < 1e-4:
            break
        last = change
    for _ in range(3):
        x = x @ (3 * np.eye(len(a), dtype=a.dtype) - x.T @ x) / 2
    return x


def symmetric_eigenvectors(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues, falling, and unit eigenvectors, as columns, to double precision."""
    size = float(np.abs(matrix).max()) or 1.0
    a = (matrix / size).astype(np.float64)
    x = _refined(a, np.linalg.eigh(a.astype(np.float32))[1], 1e-10)
    a = a.astype(np.longdouble)
    x = _refined(a, x, 1e-17)
    values = (x * (a @ x)).sum(axis=0)
    order = np.argsort(-values, kind="stable")
    return (values[order] * size).astype(float), x[:, order].astype(float)
