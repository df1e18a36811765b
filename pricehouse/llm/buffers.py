"""Helpers for slicing Arrow text batches and converting NumPy arrays to and from binary columns."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def slice_by_bytes(texts: pa.Array, slice_bytes: int = 1 << 20) -> Iterator[slice]:
    """Split a batch into row slices of about ``slice_bytes`` of text to keep copies small."""
    slice_ids = np.cumsum(pc.binary_length(texts).to_numpy()) // slice_bytes
    starts = np.flatnonzero(np.diff(slice_ids, prepend=-1)).tolist()
    return map(slice, starts, [*starts[1:], len(texts)])


def pack_binary_column(values: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """Build a binary column whose row ``n`` contains ``values[bounds[n]:bounds[n + 1]]``."""
    offsets = bounds.astype(np.int64) * values.itemsize
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(np.ascontiguousarray(values))]
    return pa.Array.from_buffers(pa.large_binary(), len(bounds) - 1, buffers).cast(
        pa.binary()
    )


def unpack_binary_column(
    column: pa.ChunkedArray, dtype: np.dtype | str
) -> tuple[np.ndarray, np.ndarray]:
    """Return a binary column's values and row bounds; the inverse of ``pack_binary_column``."""
    rows = column.cast(pa.large_binary()).combine_chunks()
    if not len(rows):
        return np.empty(0, dtype), np.zeros(1, np.int64)
    _, offsets, data = rows.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(rows) + 1, rows.offset * 8)
    values = np.frombuffer(data[offsets[0] : offsets[-1]], dtype)
    return values, (offsets - offsets[0]) // values.itemsize
