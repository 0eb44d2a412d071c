"""Helpers for embedding vectors stored as columns or matrices."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F


def is_finite(vector: str | Column) -> Column:
    """Check that a vector is non-null with no null, NaN or infinite entries. Never returns null."""
    return F.coalesce(
        F.forall(vector, lambda entry: F.abs(entry) < float("inf")), F.lit(False)
    )


def as_matrix(lists: pa.Array, width: int = 0, dtype=np.float64, fill=0) -> np.ndarray:
    """Convert lists to matrix rows, padded to the larger of ``width`` and the longest list."""
    lengths = pc.list_value_length(lists).to_numpy()
    width = max(width, int(lengths.max(initial=0)))
    matrix = np.full((len(lists), width), fill, dtype)
    matrix[np.arange(width) < lengths[:, None]] = pc.list_flatten(lists).to_numpy()
    return matrix


def as_lists(matrix: np.ndarray, lengths: np.ndarray | None = None) -> pa.Array:
    """Convert a matrix to an Arrow list array, optionally truncating rows to ``lengths``."""
    if lengths is None:
        lengths = np.full(len(matrix), matrix.shape[1])
    offsets = np.concatenate([[0], np.cumsum(lengths)]).astype(np.int32)
    return pa.ListArray.from_arrays(
        offsets, matrix[np.arange(matrix.shape[1]) < lengths[:, None]]
    )
