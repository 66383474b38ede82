"""Least-squares designs: their columns, rank and what a fit leaves unexplained."""

from __future__ import annotations

import numpy as np


def rounding(rows: np.ndarray) -> float:
    """Part of a column's length below which a value is rounding noise."""
    return max(rows.shape) * np.finfo(float).eps


def full_rank(columns: np.ndarray, noise: float) -> bool:
    """Whether columns are independent, whatever their units, given the noise in columns of length 1."""
    length = np.linalg.norm(columns, axis=0)
    if not (length > 0).all():
        return False
    values = np.linalg.svd(np.linalg.qr(columns / length, mode="r"), compute_uv=False)
    return len(values) == columns.shape[1] and values[-1] > values[0] * noise


def residual_squares(rows: np.ndarray, noise: float) -> float | None:
    """Squared residuals of the last column's least-squares fit on the others; None if these are dependent.

    Rows may be replaced by the triangular factor of their QR decomposition.
    """
    if not full_rank(rows[:, :-1], noise):
        return None
    length = np.linalg.norm(rows, axis=0)
    factor = np.linalg.qr(rows / np.where(length > 0, length, 1.0), mode="r")
    left = abs(factor[-1, -1]) if len(factor) == rows.shape[1] else 0.0
    return float((left * length[-1]) ** 2) if left > noise else 0.0


def lagged(values: np.ndarray, lags: int) -> np.ndarray:
    """Columns of ``values`` 1 to ``lags`` rows earlier; NaN where there is no such row."""
    out = np.full((len(values), lags), np.nan)
    for k in range(1, min(lags, len(values) - 1) + 1):
        out[k:, k - 1] = values[:-k]
    return out
