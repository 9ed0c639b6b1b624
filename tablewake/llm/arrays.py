"""Helpers for ragged data stored as a flat NumPy array of values plus a count or offset per document."""

from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_LENGTH = 4 << 20


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    """Return the start offset of each run, followed by the total length."""
    return np.concatenate(([0], np.cumsum(counts, dtype=np.int64)))


def run_indices(counts: np.ndarray) -> np.ndarray:
    """Return the index of the run that each value belongs to."""
    return np.repeat(np.arange(len(counts)), counts)


def positions_in_run(counts: np.ndarray) -> np.ndarray:
    """Return each value's position within its run."""
    offsets = counts_to_offsets(counts)
    return np.arange(offsets[-1]) - np.repeat(offsets[:-1], counts)


def run_starts(*columns: np.ndarray) -> np.ndarray:
    """Return a mask marking the first row of each run of equal rows."""
    is_start = np.ones(len(columns[0]), bool)
    is_start[1:] = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in columns]
    )
    return is_start


def in_duplicate_run(is_start: np.ndarray) -> np.ndarray:
    """Return a mask of the rows in runs longer than one, given the output of ``run_starts``."""
    return ~(is_start & np.roll(is_start, -1))


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply a bijective bit mixer to 64-bit values, using the SplitMix64 shifts and multipliers."""
    values = values.view(np.uint64)
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def flatten_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes and offsets of a string or binary array, which must not contain nulls."""
    texts = texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a binary array from bytes and offsets. This is the inverse of ``flatten_bytes``."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def flatten_lists(lists: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the flattened values and the length of each list. Null lists are treated as empty."""
    return lists.flatten().to_numpy(), pc.list_value_length(lists).fill_null(
        0
    ).to_numpy().astype(np.int64)


def to_list_array(values: np.ndarray, counts: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(
        pa.array(counts_to_offsets(counts), pa.int32()), values
    )


def bounded_slices(values: pa.Array) -> list[slice]:
    """Return slices of about ``SLICE_LENGTH`` bytes or elements, never splitting an individual string or list."""
    length_fn = (
        pc.list_value_length if pa.types.is_nested(values.type) else pc.binary_length
    )
    starts = counts_to_offsets(length_fn(values).fill_null(0).to_numpy())[:-1]
    boundaries = np.flatnonzero(np.diff(starts // SLICE_LENGTH)) + 1
    return [
        slice(start, end)
        for start, end in pairwise([0, *boundaries.tolist(), len(values)])
    ]
