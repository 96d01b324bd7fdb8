"""Vectorized helpers for batches of texts or id lists within a task, stored as a flat array plus row offsets."""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa

GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Hash unsigned 64-bit integers with the SplitMix64 finalizer, which is bijective."""
    mixed = values + GOLDEN_GAMMA
    mixed ^= mixed >> 30
    mixed *= 0xBF58476D1CE4E5B9
    mixed ^= mixed >> 27
    mixed *= 0x94D049BB133111EB
    mixed ^= mixed >> 31
    return mixed


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return each row's start offset, followed by the last row's end offset."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def element_row_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the row index of each element."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def element_positions(offsets: np.ndarray) -> np.ndarray:
    """Return the position of each element within its row."""
    return np.arange(offsets[-1]) - np.repeat(offsets[:-1], np.diff(offsets))


def split_rows(values: np.ndarray, offsets: np.ndarray) -> Iterator[np.ndarray]:
    """Split a flat array into one view per row."""
    return (values[start:end] for start, end in pairwise(offsets.tolist()))


def count_distinct(
    values: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each row's distinct values in ascending order, their counts within the row, and the new offsets."""
    values = values.copy()
    for row in split_rows(values, offsets):
        row.sort()
    is_run_start = np.ones(len(values) + 1, bool)
    is_run_start[1:-1] = values[1:] != values[:-1]
    is_run_start[offsets] = True
    run_starts = np.flatnonzero(is_run_start)
    return (
        values[run_starts[:-1]],
        np.diff(run_starts),
        np.searchsorted(run_starts, offsets),
    )


def flatten_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the bytes and row offsets of a string or binary array, treating nulls as empty."""
    values = values.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        values.offset : values.offset + len(values) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array with each row's elements as a single value."""
    offsets_buffer = pa.array(offsets * values.itemsize).cast(pa.int32()).buffers()[1]
    return pa.Array.from_buffers(
        pa.binary(), len(offsets) - 1, [None, offsets_buffer, pa.py_buffer(values)]
    )


def deduplicate_chunks(
    data: np.ndarray, offsets: np.ndarray, boundaries: np.ndarray
) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Split texts at the byte offsets in ``boundaries`` and deduplicate the chunks so each is processed once.

    Returns the distinct chunks, the dictionary index of each occurrence, and each text's offset into those indices.
    """
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[boundaries] = is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    chunks = to_binary_array(data, boundaries).dictionary_encode()
    return (
        chunks.dictionary,
        chunks.indices.to_numpy(),
        np.searchsorted(boundaries, offsets),
    )


def slice_by_size(lengths: np.ndarray, target_size: int) -> Iterator[slice]:
    """Batch consecutive rows into slices with a total length of about ``target_size``. Rows are never split."""
    batch_ids = lengths_to_offsets(lengths)[:-1] // target_size
    boundaries = [
        *np.flatnonzero(np.diff(batch_ids, prepend=-1)).tolist(),
        len(lengths),
    ]
    return (slice(start, end) for start, end in pairwise(boundaries))
