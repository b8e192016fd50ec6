"""Vectorized utilities for processing a task's Arrow batches in bounded memory."""

from collections.abc import Iterable, Iterator
from itertools import groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Fixed per-row overhead, so that chunks of empty strings are also bounded in size.
_ROW_BYTES = 32


def chunk_by_bytes(
    batches: Iterable[pa.RecordBatch], column: str, chunk_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Rebatch rows, ending each chunk at the row where ``column`` reaches ``chunk_bytes`` in total.

    Chunk boundaries depend only on the rows, not on the input batch boundaries.
    """
    pending, remaining_bytes = [], chunk_bytes
    for batch in batches:
        offsets = lengths_to_offsets(
            pc.binary_length(batch[column]).to_numpy() + _ROW_BYTES
        )
        start = 0
        while start < len(batch):
            stop = min(
                int(np.searchsorted(offsets, offsets[start] + remaining_bytes)),
                len(batch),
            )
            pending.append(batch.slice(start, stop - start))
            remaining_bytes -= offsets[stop] - offsets[start]
            start = stop
            if remaining_bytes <= 0:
                yield pa.concat_batches(pending)
                pending, remaining_bytes = [], chunk_bytes
    if pending:
        yield pa.concat_batches(pending)


def align_batches_to_groups(
    batches: Iterable[pa.RecordBatch], column: str
) -> Iterator[pa.RecordBatch]:
    """Rebatch rows so that no run of equal values in an integer column spans two batches."""
    carryover = []
    for batch in batches:
        combined = pa.concat_batches([*carryover, batch])
        if last_run_start := find_run_starts(combined[column].to_numpy())[-1]:
            yield combined.slice(0, last_run_start)
        carryover = [combined.slice(last_run_start)]
    yield from carryover


def runs(
    batches: Iterable[pa.RecordBatch], column: str
) -> Iterator[tuple[int, Iterator[pa.RecordBatch]]]:
    """Group consecutive rows by an integer column, yielding each key and a lazy batch iterator."""

    def iter_run_slices() -> Iterator[tuple[int, pa.RecordBatch]]:
        for batch in batches:
            keys = batch[column].to_numpy()
            for start, stop in pairwise([*find_run_starts(keys).tolist(), len(keys)]):
                yield int(keys[start]), batch.slice(start, stop - start)

    for key, run in groupby(iter_run_slices(), key=itemgetter(0)):
        yield key, map(itemgetter(1), run)


def find_run_starts(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values."""
    is_start = np.ones(len(values), bool)
    is_start[1:] = values[1:] != values[:-1]
    return np.flatnonzero(is_start)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert item lengths to start offsets, with the total length as the last element."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def enumerate_counts(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the pairs (i, 0) through (i, counts[i] - 1) for every i, as two arrays."""
    indices = np.repeat(np.arange(len(counts)), counts)
    return indices, np.arange(len(indices)) - lengths_to_offsets(counts)[indices]


def from_binary(
    values: pa.Array, dtype: type | str = np.uint8
) -> tuple[np.ndarray, np.ndarray]:
    """Convert a string or binary array without nulls to a flat NumPy array and its offsets."""
    values = values.cast(pa.large_binary())
    _, offsets_buffer, data_buffer = values.buffers()
    offsets = np.frombuffer(
        offsets_buffer, np.int64, len(values) + 1, 8 * values.offset
    )
    flat = np.frombuffer(data_buffer or b"", np.uint8)[offsets[0] : offsets[-1]].view(
        dtype
    )
    return flat, (offsets - offsets[0]) // flat.itemsize


def to_binary(flat: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from a flat array and offsets. Inverse of ``from_binary``."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int64) * flat.itemsize),
        pa.py_buffer(flat),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )
