"""Helpers for processing Arrow text batches as flat NumPy arrays in size-bounded blocks."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Intermediate arrays use tens of bytes per text byte and are fastest when they fit in CPU cache.
BLOCK_BYTES = 1 << 18

# The odd number nearest to 2**64 divided by the golden ratio.
_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def split_into_blocks(texts: pa.Array, max_bytes: int = BLOCK_BYTES) -> list[slice]:
    """Split rows into contiguous slices of at most `max_bytes`, excluding each slice's last row."""
    lengths = pc.binary_length(texts).fill_null(0).to_numpy().astype(np.int64)
    boundaries = [
        *find_run_starts(start_offsets(lengths) // max_bytes).tolist(),
        len(texts),
    ]
    return [slice(start, end) for start, end in pairwise(boundaries)]


def flatten_text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of `texts` and their offsets, treating nulls as empty."""
    values = texts.cast(pa.large_binary()).fill_null(b"")
    _, offsets_buffer, data = values.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64)[values.offset :][
        : len(values) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(data: np.ndarray, lengths: np.ndarray) -> pa.Array:
    """Build an Arrow binary array by splitting `data` into values of the given lengths."""
    offsets = np.append(0, np.cumsum(lengths)).astype(np.int64)
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(lengths), buffers)


def sliding_uint64(data: np.ndarray) -> np.ndarray:
    """Read a zero-padded little-endian uint64 at each byte offset, including `len(data)`."""
    padded = np.append(data, np.zeros(8, np.uint8))
    return np.ndarray(len(data) + 1, "<u8", padded, strides=1)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply a bijective 64-bit hash mixer that diffuses each input bit across the output."""
    values = values * _MULTIPLIER
    values ^= values >> np.uint64(32)
    values *= _MULTIPLIER
    values ^= values >> np.uint64(29)
    return values


def start_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each segment (the exclusive prefix sum of `lengths`)."""
    return np.cumsum(lengths) - lengths


def segment_ids(lengths: np.ndarray) -> np.ndarray:
    """Return the segment index of each element, given the lengths of consecutive segments."""
    return np.repeat(np.arange(len(lengths)), lengths)


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges with the given starts and lengths."""
    return np.repeat(starts - start_offsets(lengths), lengths) + np.arange(
        lengths.sum()
    )


def run_start_mask(values: np.ndarray) -> np.ndarray:
    """Return a boolean mask marking the first element of each run of equal values."""
    is_run_start = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=is_run_start[1:])
    return is_run_start


def find_run_starts(values: np.ndarray) -> np.ndarray:
    return np.flatnonzero(run_start_mask(values))


def iter_runs_by_key(
    batches: Iterable[pa.RecordBatch], key_col: str
) -> Iterator[tuple[int, pa.RecordBatch]]:
    """Yield (key, rows) for each run of equal integer keys. Runs never span batches."""
    for batch in batches:
        keys = batch[key_col].to_numpy()
        for start, end in pairwise([*find_run_starts(keys).tolist(), len(keys)]):
            yield keys[start], batch[start:end]
