"""Conversions between Arrow list columns and NumPy arrays that avoid per-row Python objects."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

ArrowColumn = pa.Array | pa.ChunkedArray
# Delta encoding pays off once ascending runs reach this average length: the small deltas within
# runs outweigh the large ones between them.
_MIN_AVG_RUN_LENGTH = 16


def to_matrix(column: ArrowColumn) -> np.ndarray:
    """Convert a non-empty column of equal-length lists to a matrix with one row per list."""
    return pc.list_flatten(column).to_numpy().reshape(len(column), -1)


def from_matrix(matrix: np.ndarray) -> pa.Array:
    """Convert a matrix to a list column."""
    n_rows, n_cols = matrix.shape
    return pa.ListArray.from_arrays(
        np.arange(n_rows + 1, dtype=np.int32) * n_cols, matrix.ravel()
    )


def to_values(column: ArrowColumn) -> np.ndarray:
    """Flatten a list column into a one-dimensional array."""
    return pc.list_flatten(column).to_numpy()


def to_entries(column: ArrowColumn) -> tuple[np.ndarray, np.ndarray]:
    """Explode a list column into parallel arrays of row indices and values."""
    lengths = pc.list_value_length(column).fill_null(0).to_numpy()
    return (
        np.repeat(np.arange(len(column)), lengths),
        pc.list_flatten(column).to_numpy(),
    )


def from_entries(row_indices: np.ndarray, values: np.ndarray, n_rows: int) -> pa.Array:
    """Rebuild a list column from `to_entries` output, preserving value order within each row."""
    offsets = np.concatenate(
        [[0], np.cumsum(np.bincount(row_indices, minlength=n_rows))]
    )
    values_by_row = values[np.argsort(row_indices, kind="stable")]
    return pa.ListArray.from_arrays(offsets.astype(np.int32), values_by_row)


def to_bytes(table: pa.Table) -> bytes:
    """Serialize a table of non-null numeric and numeric list columns to compressed bytes.

    Mostly increasing integers are delta-encoded, as the deltas stay small however large IDs get.
    """
    sink = pa.BufferOutputStream()
    columns = []
    delta_flags = []
    for column in table.columns:
        values = _numbers(column)
        delta_flags.append(_is_mostly_increasing(values))
        if delta_flags[-1]:
            values = np.diff(values, prepend=values.dtype.type(0))
        # Byte shuffle: bytes of equal significance are similar and compress better when grouped.
        byte_planes = values.view(np.uint8).reshape(-1, values.itemsize).T
        columns.append(_replace_values(column, byte_planes.ravel().view(values.dtype)))
    encoded = pa.table(
        columns, table.column_names, metadata={"rising": bytes(delta_flags).hex()}
    )
    options = pa.ipc.IpcWriteOptions(compression="zstd", use_threads=False)
    with pa.ipc.new_stream(sink, encoded.schema, options=options) as writer:
        writer.write_table(encoded)
    return sink.getvalue().to_pybytes()


def from_bytes(packed: bytes) -> pa.Table:
    """Deserialize a table written by `to_bytes`."""
    encoded = pa.ipc.open_stream(
        packed, options=pa.ipc.IpcReadOptions(use_threads=False)
    ).read_all()
    columns = []
    delta_flags = bytes.fromhex(encoded.schema.metadata[b"rising"].decode())
    for column, is_delta_encoded in zip(encoded.columns, delta_flags):
        byte_planes = _numbers(column)
        values = np.stack(
            np.split(byte_planes.view(np.uint8), byte_planes.itemsize), axis=1
        )
        values = values.ravel().view(byte_planes.dtype)
        columns.append(
            _replace_values(
                column,
                values.cumsum(dtype=values.dtype) if is_delta_encoded else values,
            )
        )
    return pa.table(columns, encoded.column_names)


def _is_mostly_increasing(values: np.ndarray) -> bool:
    n_runs = 1 + int(np.count_nonzero(values[1:] < values[:-1]))
    return values.dtype.kind == "i" and len(values) >= _MIN_AVG_RUN_LENGTH * n_runs


def _numbers(column: ArrowColumn) -> np.ndarray:
    return to_values(column) if pa.types.is_list(column.type) else column.to_numpy()


def _replace_values(column: ArrowColumn, values: np.ndarray) -> pa.Array:
    """Build an Arrow array from flat `values`, keeping the list structure of `column`, if any."""
    if not pa.types.is_list(column.type):
        return pa.array(values)
    offsets = np.append(0, pc.list_value_length(column).to_numpy().cumsum())
    return pa.ListArray.from_arrays(offsets.astype(np.int32), values)
