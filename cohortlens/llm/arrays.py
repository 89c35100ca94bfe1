"""Executor-side conversions between variable-length Arrow arrays and flat NumPy arrays."""

from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

CHUNK_BYTES = 2 << 20


def iter_chunks(
    batches: Iterable[pa.RecordBatch], column: str
) -> Iterator[pa.RecordBatch]:
    """Yield batch slices with about ``CHUNK_BYTES`` of ``column`` each, to bound memory usage."""
    for batch in batches:
        starts = lengths_to_offsets(pc.binary_length(batch[column]).to_numpy())[:-1]
        for row_slice in find_key_runs(starts // CHUNK_BYTES):
            yield batch[row_slice]
            # Workers are reused, and Arrow's allocator would otherwise hold peak memory across tasks.
            pa.default_memory_pool().release_unused()


def map_chunks(values: pa.Array, func: Callable[[pa.Array], pa.Array]) -> pa.Array:
    """Apply ``func`` to a string or binary array in chunks and concatenate the results."""
    chunks = iter_chunks([pa.record_batch({"value": values})], "value")
    return pa.concat_arrays([func(chunk["value"]) for chunk in chunks])


def find_key_runs(keys: np.ndarray) -> list[slice]:
    """Return a slice for each run of equal consecutive ``keys``."""
    boundaries = [*np.flatnonzero(run_start_mask(keys)).tolist(), len(keys)]
    return [slice(start, end) for start, end in pairwise(boundaries)]


def run_start_mask(keys: np.ndarray) -> np.ndarray:
    """Return a boolean mask marking the start of each run of equal consecutive ``keys``."""
    mask = np.ones(len(keys), bool)
    np.not_equal(keys[1:], keys[:-1], out=mask[1:])
    return mask


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each item, followed by the end offset of the last."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def flatten_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the byte buffer and value offsets of a string or binary array that has no nulls."""
    values = values.cast(pa.large_binary())
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(values) + 1, 8 * values.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.BinaryArray:
    """Build a binary array by splitting ``values`` at ``offsets`` (in elements, not bytes)."""
    byte_offsets = offsets.astype(np.int64) * values.itemsize
    buffers = [
        None,
        pa.py_buffer(byte_offsets),
        pa.py_buffer(np.ascontiguousarray(values)),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def concat_lists(lists: pa.ListArray, offsets: np.ndarray) -> pa.ListArray:
    """Concatenate the lists between consecutive ``offsets``."""
    return list_array(lists.values, lists.offsets.to_numpy()[offsets])
