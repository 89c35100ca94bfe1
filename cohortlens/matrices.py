"""Convert between Arrow list columns and NumPy matrices inside a task."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Distances are computed in square tiles that fit in the CPU cache.
TILE_SIZE = 256
# Squared distances below this fraction of the squared norms suffer catastrophic cancellation.
CANCELLATION_TOLERANCE = 1e-10


def to_matrix(lists: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return pc.list_flatten(lists).to_numpy().reshape(len(lists), -1)


def to_lists(matrix: np.ndarray) -> pa.ListArray:
    offsets = np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1]
    return pa.ListArray.from_arrays(offsets, matrix.ravel())


def tile_slices(length: int) -> list[slice]:
    return [slice(start, start + TILE_SIZE) for start in range(0, length, TILE_SIZE)]


def squared_norms(points: np.ndarray) -> np.ndarray:
    return np.einsum("ij,ij->i", points, points)
