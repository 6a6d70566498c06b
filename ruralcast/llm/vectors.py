"""Reading vector columns from Arrow batches, with the odd rows sorted out."""

from __future__ import annotations

import numpy as np
import pyarrow as pa


def dense_rows(column: pa.Array) -> dict[int, tuple[np.ndarray, np.ndarray]]:
    """Usable vectors by length: ``{length: (row numbers, matrix of doubles)}``.

    NULL and empty vectors, and those with a NULL, NaN or infinite component, are left out.
    """
    rows = np.flatnonzero(column.is_valid().to_numpy(zero_copy_only=False))
    lists = column.take(pa.array(rows))
    sizes = lists.value_lengths().to_numpy(zero_copy_only=False).astype(np.int64)
    values = lists.flatten().to_numpy(zero_copy_only=False).astype(np.float64)  # NULL becomes NaN
    starts = np.concatenate([[0], np.cumsum(sizes)[:-1]]) if len(sizes) else sizes
    found = {}
    for size in np.unique(sizes[sizes > 0]).tolist():
        own = np.flatnonzero(sizes == size)
        matrix = values[starts[own][:, None] + np.arange(size)]
        fine = np.isfinite(matrix).all(axis=1)
        if fine.any():
            found[size] = rows[own[fine]], matrix[fine]
    return found


def packed_rows(matrix: np.ndarray) -> pa.Array:
    """Each row of a matrix as a binary value."""
    step = matrix.shape[1] * matrix.itemsize
    offsets = pa.array(np.arange(len(matrix) + 1, dtype=np.int64) * step)
    data = pa.py_buffer(np.ascontiguousarray(matrix).tobytes())
    return pa.Array.from_buffers(pa.large_binary(), len(matrix), [None, offsets.buffers()[1], data]).cast(pa.binary())


def unpacked_rows(column: pa.ChunkedArray | pa.Array, kind: str) -> np.ndarray:
    """The matrix behind binary values of equal length."""
    return np.frombuffer(b"".join(column.to_pylist()), kind).reshape(len(column), -1)
