"""Conversions between Arrow batches and NumPy arrays within a task, in chunks of bounded size."""

from collections.abc import Iterable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 1 << 20
_ROW_BYTES = 256


def slice_text_batches(
    batches: Iterable[pa.RecordBatch], max_bytes: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches at row boundaries into slices with at most ``max_bytes`` of ``text``, excluding their last row."""
    for batch in batches:
        row_offsets = lengths_to_offsets(
            pc.binary_length(batch["text"]).to_numpy() + _ROW_BYTES
        )[:-1]
        for start, stop in pairwise(run_bounds(row_offsets // max_bytes)):
            yield batch.slice(start, stop - start)


def rebatch_by_group(
    batches: Iterable[pa.RecordBatch], keys: Sequence[str]
) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Rebatch input sorted by numeric keys so that no group spans batches. Yields each batch and its group bounds."""
    pending: list[pa.RecordBatch] = []
    for batch in batches:
        if batch.num_rows:
            rows = pa.concat_batches([*pending, batch])
            bounds = run_bounds(*(rows[key].to_numpy() for key in keys))
            pending = [rows.slice(bounds[-2])]
            if len(bounds) > 2:
                yield rows.slice(0, bounds[-2]), bounds[:-1]
    for rows in pending:
        yield rows, np.array([0, rows.num_rows])


def run_bounds(*columns: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal rows, followed by the row count."""
    is_boundary = np.ones(len(columns[0]) + 1, bool)
    is_boundary[1:-1] = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in columns]
    )
    return np.flatnonzero(is_boundary)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert lengths to cumulative start offsets, followed by the total length."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges with the given starts and lengths."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def as_bytes(values: pa.Array) -> np.ndarray:
    """Convert a string or binary array to ``bytes`` objects. Spark strings may contain invalid UTF-8."""
    return values.cast(pa.large_binary()).to_numpy(zero_copy_only=False)


def unpack(
    values: pa.Array, dtype: np.typing.DTypeLike = np.uint8
) -> tuple[np.ndarray, np.ndarray]:
    """Return a flat numeric view of a string or binary array, and each value's offset into it."""
    values = values.cast(pa.large_binary())
    _, offset_buffer, data_buffer = values.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64, len(values) + 1, 8 * values.offset)
    data = np.frombuffer(data_buffer or b"", np.uint8)[offsets[0] : offsets[-1]].view(
        dtype
    )
    return data, (offsets - offsets[0]) // data.itemsize


def pack(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Pack each slice between consecutive offsets into one binary value. Inverse of ``unpack``."""
    byte_offsets = pa.array(offsets * values.itemsize).cast(pa.int32()).buffers()[1]
    data = pa.py_buffer(np.ascontiguousarray(values))
    return pa.Array.from_buffers(
        pa.binary(), len(offsets) - 1, [None, byte_offsets, data]
    )


def pack_rows(matrix: np.ndarray) -> pa.Array:
    """Pack each row of a matrix into one binary value."""
    return pack(matrix.ravel(), np.arange(len(matrix) + 1) * matrix.shape[1])


def unpack_rows(values: pa.Array, dtype: np.typing.DTypeLike) -> np.ndarray:
    """Unpack binary values into a matrix. Inverse of ``pack_rows``; requires at least one row."""
    return unpack(values, dtype)[0].reshape(len(values), -1)
