"""Helpers for validating embedding columns and computing cosine similarity in double precision."""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from auscult.errors import SizeLimitError

MAX_DIMENSIONS = 4_096

# Well above the floating-point difference between two methods of computing the same cosine similarity.
ROUNDING_TOLERANCE = 1e-10


def is_valid_vector(column_name: str) -> Column:
    """Check that a vector is non-null, non-zero and has only finite components."""
    all_finite = F.forall(
        column_name, lambda component: F.abs(component) < float("inf")
    )
    return F.coalesce(
        all_finite & F.exists(column_name, lambda component: component != 0),
        F.lit(False),
    )


def get_embedding_shape(vectors: DataFrame) -> tuple[int, int]:
    """Return the row count and the maximum ``embedding`` dimension (at least 1)."""
    n_rows, n_dimensions = vectors.agg(F.count("*"), F.max(F.size("embedding"))).first()
    if (n_dimensions or 1) > MAX_DIMENSIONS:
        raise SizeLimitError(
            f"Vectors may have at most {MAX_DIMENSIONS} components, not {n_dimensions}"
        )
    return n_rows, n_dimensions or 1


def to_padded_matrix(vectors: pa.ListArray, n_dimensions: int) -> np.ndarray:
    """Convert vectors to a zero-padded matrix with one row per vector.

    Each row is scaled by a power of two, which prevents overflow without affecting cosine similarity.
    """
    matrix = np.zeros((len(vectors), n_dimensions))
    matrix[np.arange(n_dimensions) < vectors.value_lengths().to_numpy()[:, None]] = (
        vectors.flatten().to_numpy()
    )
    return np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1])


def to_list_array(matrix: np.ndarray) -> pa.ListArray:
    """Convert a matrix to an Arrow list array with one list per row."""
    return pa.ListArray.from_arrays(
        np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1], matrix.ravel()
    )


def normalise_rows(matrix: np.ndarray) -> np.ndarray:
    """Scale each row to unit L2 norm."""
    return matrix / _norms(matrix)[:, None]


def cosine_similarities(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Compute pairwise cosine similarities between the rows of ``left`` and ``right``.

    Unlike with matrix multiplication, rounding does not depend on row position, so identical vectors tie exactly.
    """
    return np.vecdot(left[:, None, :], right[None, :, :]) / np.outer(
        _norms(left), _norms(right)
    )


def meets_cosine_threshold(
    left: np.ndarray, right: np.ndarray, threshold: float
) -> np.ndarray:
    """Return a boolean mask of the pairs whose cosine similarity is at least ``threshold``.

    Uses matrix multiplication for speed, falling back to :func:`cosine_similarities` if any pair is within
    ``ROUNDING_TOLERANCE`` of the threshold.
    """
    approx = normalise_rows(left) @ normalise_rows(right).T
    mask = approx >= threshold - ROUNDING_TOLERANCE
    return (
        mask
        if (approx[mask] > threshold + ROUNDING_TOLERANCE).all()
        else cosine_similarities(left, right) >= threshold
    )


def _norms(matrix: np.ndarray) -> np.ndarray:
    return np.sqrt(np.vecdot(matrix, matrix))
