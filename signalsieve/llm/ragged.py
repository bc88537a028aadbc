"""Ragged arrays backed by a flat numpy array. Sequence ``i`` is ``flat[bounds[i]:bounds[i + 1]]``."""

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa

Values = pa.Array | pa.ChunkedArray

CHUNK_BYTES = 2 << 20


def lengths_to_bounds(lengths: np.ndarray) -> np.ndarray:
    """Convert sequence lengths to bounds (cumulative offsets starting at 0)."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def parent_indices(bounds: np.ndarray) -> np.ndarray:
    """Return the index of the sequence that each element belongs to."""
    return np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + length)`` for each start and length."""
    bounds = lengths_to_bounds(lengths)
    return np.arange(bounds[-1]) + np.repeat(starts - bounds[:-1], lengths)


def run_start_mask(*columns: np.ndarray) -> np.ndarray:
    """Return a mask marking the first row of each run of equal rows."""
    is_run_start = np.zeros(len(columns[0]), dtype=bool)
    is_run_start[:1] = True
    for column in columns:
        is_run_start[1:] |= column[1:] != column[:-1]
    return is_run_start


def run_bounds(*columns: np.ndarray) -> np.ndarray:
    """Return the bounds of the runs of equal rows."""
    return np.append(np.flatnonzero(run_start_mask(*columns)), len(columns[0]))


def window_starts(bounds: np.ndarray, width: int) -> np.ndarray:
    """Return the start of every window of ``width`` elements that fits within one sequence."""
    return concat_ranges(bounds[:-1], np.maximum(np.diff(bounds) - width + 1, 0))


def flatten(
    column: Values, dtype: np.dtype | type | str = np.uint8
) -> tuple[np.ndarray, ...]:
    """Return the flat values and bounds of a string or binary column that has no nulls."""
    array = column.cast(pa.large_binary())
    if isinstance(array, pa.ChunkedArray):
        array = array.combine_chunks()
    if not len(array):
        return np.empty(0, dtype), np.zeros(1, np.int64)
    _, offsets, data = array.buffers()
    bounds = np.frombuffer(offsets, np.int64, len(array) + 1, 8 * array.offset)
    flat = np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]].view(dtype)
    return flat, (bounds - bounds[0]) // flat.itemsize


def to_binary_array(flat: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """Build a binary column from the raw bytes of each sequence; the inverse of :func:`flatten`."""
    offsets = np.asarray(bounds, np.int64) * flat.itemsize
    buffers = [
        None,
        pa.py_buffer(offsets),
        pa.py_buffer(np.ascontiguousarray(flat).view(np.uint8)),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(bounds) - 1, buffers).cast(
        pa.binary()
    )


def to_list_array(flat: np.ndarray | pa.Array, bounds: np.ndarray) -> pa.Array:
    """Build an array column with one list per sequence."""
    return pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), flat)


def to_struct_array(**fields: np.ndarray | pa.Array) -> pa.Array:
    """Build a struct column from the given fields."""
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def chunk_batches(
    batches: Iterable[pa.RecordBatch], column: str, chunk_bytes: int = CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches so that each holds at most ``chunk_bytes`` of ``column``, plus one value."""
    for batch in batches:
        starts = flatten(batch[column])[1][:-1]
        for start_row, end_row in pairwise(run_bounds(starts // chunk_bytes)):
            yield batch.slice(start_row, end_row - start_row)
