"""Shared vector utilities for the embedding operators."""

from collections.abc import Iterable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, exists, expr, forall, get, lit


def is_valid_vector(vector: Column) -> Column:
    """Check that a vector is non-null, non-zero and contains only finite numbers."""
    all_finite = forall(vector, lambda component: F.abs(component) < float("inf"))
    return coalesce(
        all_finite & exists(vector, lambda component: component != 0), lit(False)
    )


def lookup_by_index(values: Iterable[int], index_col: str) -> Column:
    """Return the element of a short integer list at the zero-based index in ``index_col``."""
    return get(expr(f"array({', '.join(map(str, values))})"), index_col)


def to_matrix(vectors: pa.Array | pa.ChunkedArray, dim: int) -> np.ndarray:
    """Convert valid vectors to a float64 matrix, zero-padding or truncating each row to length ``dim``."""
    lengths = pc.list_value_length(vectors).to_numpy()
    matrix = np.zeros((len(lengths), lengths.max(initial=dim)))
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = pc.list_flatten(
        vectors
    ).to_numpy()
    return matrix[:, :dim]


def rescale_rows(matrix: np.ndarray) -> np.ndarray:
    """Scale each row by a power of two so that its largest absolute value is near 1.

    This prevents overflow when squaring, without introducing rounding error.
    """
    return np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1])


def l2_normalise(matrix: np.ndarray) -> np.ndarray:
    """Scale each row to unit L2 norm, leaving all-zero rows unchanged."""
    matrix = rescale_rows(matrix)
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True).clip(
        np.finfo(float).tiny
    )


def inner_products(
    left: np.ndarray, left_idx: np.ndarray, right: np.ndarray, right_idx: np.ndarray
) -> np.ndarray:
    """Compute row-wise dot products of ``left[left_idx]`` and ``right[right_idx]``, summing in component order.

    Rounding in a matrix multiplication depends on row position, so identical vectors could get different scores.
    """
    total = np.zeros(len(left_idx))
    for x, y in zip(left.T, right.T):
        total += x[left_idx] * y[right_idx]
    return total
