"""NumPy and Arrow helpers for ragged arrays, stored as flat values and one length per row."""

import tempfile
from collections.abc import Iterable, Iterator, Sequence
from itertools import chain

import numpy as np
import pyarrow as pa

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


def hash_uint64(values: np.ndarray) -> np.ndarray:
    """Hash unsigned 64-bit integers with SplitMix64, which is collision-free."""
    hashed = values + GOLDEN_GAMMA
    hashed ^= hashed >> 30
    hashed *= _MULTIPLIERS[0]
    hashed ^= hashed >> 27
    hashed *= _MULTIPLIERS[1]
    hashed ^= hashed >> 31
    return hashed


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each row, followed by the end offset of the last row."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def parent_indices(lengths: np.ndarray) -> np.ndarray:
    """Return the row index of each flattened value."""
    return np.repeat(np.arange(len(lengths)), lengths)


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``arange(start, start + length)`` for all rows."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def run_starts(sorted_values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values."""
    is_run_start = np.ones(len(sorted_values), bool)
    is_run_start[1:] = sorted_values[1:] != sorted_values[:-1]
    return np.flatnonzero(is_run_start)


def slices(row_sizes: np.ndarray, target_size: int) -> Iterator[slice]:
    """Group consecutive rows into slices of about ``target_size``, never splitting a row."""
    starts = run_starts(lengths_to_offsets(row_sizes)[:-1] // target_size).tolist()
    return map(slice, starts, [*starts[1:], len(row_sizes)])


def to_list_array(
    values: np.ndarray, lengths: np.ndarray, null_mask: pa.Array | None = None
) -> pa.Array:
    return pa.ListArray.from_arrays(
        lengths_to_offsets(lengths).astype(np.int32), values, mask=null_mask
    )


def from_list_array(
    list_array: pa.Array | pa.ChunkedArray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the flat values and row lengths of a list array, treating null lists as empty."""
    list_array = combine_chunks(list_array)
    values = list_array.flatten().to_numpy(zero_copy_only=False)
    return values, list_array.value_lengths().fill_null(0).to_numpy().astype(np.int64)


def to_binary(values: np.ndarray, lengths: np.ndarray) -> pa.Array:
    """Pack each row's values into raw bytes, which Spark transfers without per-element overhead."""
    offsets = pa.array(
        lengths_to_offsets(lengths) * values.itemsize, pa.int32()
    ).buffers()[1]
    data = pa.py_buffer(np.ascontiguousarray(values))
    return pa.Array.from_buffers(pa.binary(), len(lengths), [None, offsets, data])


def from_binary(
    column: pa.Array | pa.ChunkedArray, dtype: str
) -> tuple[np.ndarray, np.ndarray]:
    """Unpack a binary array into flat values and row lengths. Inverse of ``to_binary``."""
    column = combine_chunks(column).cast(pa.large_binary())
    _, offsets, data = column.buffers()
    bounds = np.frombuffer(offsets, np.int64)[
        column.offset : column.offset + len(column) + 1
    ]
    values = np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]].view(dtype)
    return values, np.diff(bounds) // values.itemsize


def combine_chunks(column: pa.Array | pa.ChunkedArray) -> pa.Array:
    return column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column


def prefetch(
    chunks: Iterable[Sequence[pa.Array]], max_memory_bytes: int = 1 << 26
) -> Iterator[list[pa.Array]]:
    """Buffer all input chunks, then yield them unchanged.

    A Python worker that writes a large result while Spark is still sending it input fills the
    socket buffers in both directions, which can stall the task. The compressed buffer spills to a
    temporary file once it exceeds ``max_memory_bytes``.
    """
    batches = (
        pa.record_batch(list(chunk), list(map(str, range(len(chunk)))))
        for chunk in chunks
    )
    if (first_batch := next(batches, None)) is None:
        return
    options = pa.ipc.IpcWriteOptions(compression="lz4", use_threads=False)
    schema = first_batch.schema
    batches = chain(iter([first_batch]), batches)
    del first_batch
    with tempfile.SpooledTemporaryFile(max_memory_bytes) as buffer:
        with pa.ipc.new_stream(buffer, schema, options=options) as writer:
            for batch in batches:
                writer.write_batch(batch)
        buffer.seek(0)
        for batch in pa.ipc.open_stream(buffer):
            yield batch.columns


class HashIndex:
    """Index over a fixed set of sorted, distinct hashes. A bitmap prefilter rejects most misses."""

    def __init__(self, sorted_hashes: np.ndarray):
        self.hashes = sorted_hashes
        self._maybe = np.zeros(1 << 20, bool)
        self._maybe[self._slots(sorted_hashes)] = True

    def find(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the positions of matching hashes in the input and in the index."""
        input_pos = np.flatnonzero(self._maybe[self._slots(hashes)])
        index_pos = np.searchsorted(self.hashes, hashes[input_pos]).clip(
            max=len(self.hashes) - 1
        )
        is_match = self.hashes[index_pos] == hashes[input_pos]
        return input_pos[is_match], index_pos[is_match]

    @staticmethod
    def _slots(hashes: np.ndarray) -> np.ndarray:
        return (hashes >> 44).view(np.int64)
