"""Shared NumPy helpers that operators run on executors."""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa


def to_matrix(columns: Sequence[pa.Array]) -> np.ndarray:
    """Copy Arrow columns into a float64 matrix of shape ``(n_columns, n_rows)``. Nulls become NaN."""
    return np.array(
        [column.to_numpy(zero_copy_only=False) for column in columns], dtype=np.float64
    )


def splitmix64_mix(keys: np.ndarray) -> np.ndarray:
    """Hash 64-bit counters to pseudorandom bits using the SplitMix64 finalizer."""
    mixed = keys ^ (keys >> np.uint64(30))
    mixed *= np.uint64(0xBF58476D1CE4E5B9)
    mixed ^= mixed >> np.uint64(27)
    mixed *= np.uint64(0x94D049BB133111EB)
    mixed ^= mixed >> np.uint64(31)
    return mixed


def expit(log_odds: np.ndarray) -> np.ndarray:
    """Convert log odds to probabilities."""
    return 1 / (1 + np.exp(-np.maximum(log_odds, -700)))


def logistic_loss(log_odds: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Compute per-row log loss directly from log odds to avoid overflow."""
    return (
        np.log1p(np.exp(-np.abs(log_odds)))
        + np.maximum(log_odds, 0)
        - labels * log_odds
    )


def solve_normal_equations(gram: np.ndarray, moments: np.ndarray) -> np.ndarray:
    """Solve ``gram @ x = moments``, normalizing for feature scale. Collinear columns share their weight."""
    diagonal = np.diag(gram)
    scale = np.sqrt(np.where(diagonal > 0, diagonal, np.inf))
    return (
        np.linalg.lstsq(gram / np.outer(scale, scale), moments / scale, rcond=1e-13)[0]
        / scale
    )
