"""Conversions between Arrow columns and NumPy arrays, for use inside tasks."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def vectors_to_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert a non-empty column of equal-length vectors to a writable matrix with one row per vector."""
    return np.asarray(pc.list_flatten(vectors)).reshape(len(vectors), -1).copy()


def matrix_to_vectors(matrix: np.ndarray) -> pa.Array:
    """Convert a matrix to an Arrow list array of its rows. Inverse of `vectors_to_matrix`."""
    return pa.ListArray.from_arrays(
        np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1], matrix.ravel()
    )
