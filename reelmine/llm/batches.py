"""NumPy views of Arrow text columns, for the steps that run inside tasks."""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# A step's working arrays take up to a hundred times the text that it is given at once.
BATCH_BYTES = 1 << 20
_ROWS_PER_STEP = 512
# 2^64 divided by the golden ratio: the usual odd multiplier for hashing.
HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def split_batches(
    batches: Iterable[pa.RecordBatch], column: str, n_bytes: int = BATCH_BYTES
) -> Iterator[pa.RecordBatch]:
    """Cut batches so that each has at most `n_bytes` in `column`, besides its last value."""
    for batch in batches:
        sizes = pc.binary_length(batch[column]).fill_null(0).to_numpy()
        starts = run_starts(lengths_to_offsets(sizes)[:-1] // n_bytes)
        for start, stop in pairwise([*starts, len(batch)]):
            yield batch.slice(start, stop - start)
        # Workers are reused, and an idle one would keep what Arrow has pooled.
        pa.default_memory_pool().release_unused()


def to_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    """The rows of the batches as tuples, converted a few at a time."""
    for batch in batches:
        for first in range(0, len(batch), _ROWS_PER_STEP):
            columns = batch.slice(first, _ROWS_PER_STEP).columns
            yield from zip(*(column.to_pylist() for column in columns))


def from_rows(rows: Iterable[tuple], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    """The inverse of `to_rows`, in batches of about `BATCH_BYTES`."""
    gathered, size = [], 0
    for row in rows:
        gathered.append(row)
        size += sum(
            len(value) if isinstance(value, (str, bytes)) else 32 for value in row
        )
        if size >= BATCH_BYTES:
            yield pa.record_batch(list(map(list, zip(*gathered))), schema=schema)
            gathered, size = [], 0
    if gathered:
        yield pa.record_batch(list(map(list, zip(*gathered))), schema=schema)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Where consecutive items of these lengths start, followed by where the last one ends."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def run_starts(values: np.ndarray) -> np.ndarray:
    """The positions at which a run of equal values starts."""
    is_start = np.ones(len(values), bool)
    is_start[1:] = values[1:] != values[:-1]
    return np.flatnonzero(is_start)


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The positions of all the given ranges, one range after the other."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def to_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a string or binary column, and each value's offsets. Null is empty."""
    values = values.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(values) + 1, values.offset * 8)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def from_bytes(data: np.ndarray, offsets: np.ndarray, kind: pa.DataType) -> pa.Array:
    """The inverse of `to_bytes`, as a column of the type `pa.string()` or `pa.binary()`."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(kind, len(offsets) - 1, buffers)


def combine_hashes(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each ordered pair of 64-bit hashes."""
    combined = left * HASH_MULTIPLIER
    combined ^= combined >> np.uint64(32)
    combined += right
    combined *= HASH_MULTIPLIER
    return combined


@dataclass(frozen=True)
class Words:
    """The words of a batch of texts, in order, as `codes` into the batch's `distinct` words.

    Work on a word is then done once per batch, however often the word occurs.
    """

    rows: np.ndarray
    codes: np.ndarray
    distinct: pa.Array
    per_row: np.ndarray

    @classmethod
    def split(cls, texts: pa.Array) -> "Words":
        """Split at ASCII white space. Null has no words."""
        pieces = pc.ascii_split_whitespace(texts.fill_null(""))
        is_word = pc.not_equal(pieces.flatten(), "")
        encoded = pieces.flatten().filter(is_word).dictionary_encode()
        rows = pc.list_parent_indices(pieces).filter(is_word).to_numpy()
        per_row = np.bincount(rows, minlength=len(texts))
        return cls(rows, encoded.indices.to_numpy(), encoded.dictionary, per_row)
