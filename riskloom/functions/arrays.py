"""Executor-side conversion between Arrow columns of equal-length arrays and NumPy matrices."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from riskloom.workspace import register_module_by_value

register_module_by_value(__name__)


def to_matrix(arrays: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert a non-empty, null-free list column to a matrix with one row per array."""
    if isinstance(arrays, pa.ChunkedArray):
        arrays = arrays.combine_chunks()
    return arrays.flatten().to_numpy().reshape(len(arrays), -1)


def to_list_array(matrix: np.ndarray) -> pa.Array:
    """Convert a matrix to an Arrow list column with one array per row."""
    return pa.ListArray.from_arrays(
        np.arange(0, matrix.size + 1, matrix.shape[1]), matrix.ravel()
    )
