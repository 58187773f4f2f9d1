"""Embedding column utilities, including Arrow/NumPy conversion in Python workers."""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import array_contains, array_max, array_min, lit, size


def is_valid_vector(vector: Column | str, dimensions: int) -> Column:
    """Return whether a vector is nonzero and has exactly ``dimensions`` finite, non-null values."""
    low = array_min(vector)
    high = array_max(vector)
    # ``array_contains`` is false only if the array contains neither the value nor a null.
    no_nan_or_null = array_contains(vector, lit(math.nan).cast("float")).eqNullSafe(
        False
    )
    is_finite = (low > -math.inf) & (high < math.inf)
    return (
        (size(vector) == dimensions)
        & no_nan_or_null
        & is_finite
        & ((low != 0) | (high != 0))
    )


def to_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert a non-empty Arrow array of equal-length vectors to the rows of a float64 matrix."""
    if isinstance(vectors, pa.ChunkedArray):
        vectors = vectors.combine_chunks()
    return vectors.flatten().to_numpy().astype(np.float64).reshape(len(vectors), -1)


def from_matrix(matrix: np.ndarray) -> pa.ListArray:
    """Convert a matrix to an Arrow list array with one vector per row."""
    offsets = np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1]
    return pa.ListArray.from_arrays(offsets, matrix.ravel())


def normalize_rows(matrix: np.ndarray) -> np.ndarray:
    """L2-normalize each row, leaving all-zero rows unchanged."""
    norms = np.sqrt((matrix * matrix).sum(axis=1, keepdims=True))
    return matrix / np.where(norms > 0, norms, 1.0)
