"""NumPy helpers for ragged arrays: variable-length segments stored in one flat array."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from numpy.typing import DTypeLike

# Odd multipliers with well-distributed bits, from the SplitMix64 generator.
_GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIER = np.uint64(0xBF58476D1CE4E5B9)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each segment, followed by the end offset of the last."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the ranges ``[start, start + length)`` for each start and length."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def segment_ids(lengths: np.ndarray) -> np.ndarray:
    """Return the segment index of each element."""
    return np.repeat(np.arange(len(lengths)), lengths)


def segment_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum the integer or boolean values in each segment."""
    return np.diff(lengths_to_offsets(values)[offsets])


def run_start_mask(values: np.ndarray) -> np.ndarray:
    """Return a boolean mask marking the first element of each run of equal values."""
    mask = np.ones(len(values), bool)
    mask[1:] = values[1:] != values[:-1]
    return mask


def sliding_reduce(
    values: np.ndarray, width: int, combine: Callable[..., np.ndarray]
) -> np.ndarray:
    """Reduce each sliding window of ``width`` values by doubling. Subwindows may overlap."""
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = combine(values[:-step], values[step:])
        current_width += step
    return values


def hash_pairs(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Compute a 64-bit hash of each ordered pair of uint64 values."""
    hashes = left * _GOLDEN_RATIO_64 + right
    hashes ^= hashes >> np.uint64(32)
    hashes *= _MIX_MULTIPLIER
    hashes ^= hashes >> np.uint64(29)
    return hashes


def flatten_strings(
    strings: pa.Array, dtype: DTypeLike = np.uint8
) -> tuple[np.ndarray, np.ndarray]:
    """Flatten an Arrow string or binary array into values and offsets, treating nulls as empty."""
    strings = strings.cast(pa.large_binary()).fill_null(b"")
    _, offsets_buffer, data_buffer = strings.buffers()
    if not len(strings) or data_buffer is None:
        return np.empty(0, dtype), np.zeros(len(strings) + 1, np.int64)
    byte_offsets = np.frombuffer(
        offsets_buffer, np.int64, len(strings) + 1, 8 * strings.offset
    )
    values = np.frombuffer(data_buffer, np.uint8)[
        byte_offsets[0] : byte_offsets[-1]
    ].view(dtype)
    return values, (byte_offsets - byte_offsets[0]) // values.itemsize


def to_binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Convert each segment to an Arrow binary value; the inverse of :func:`flatten_strings`."""
    byte_offsets = np.asarray(offsets, np.int64) * values.itemsize
    buffers = [
        None,
        pa.py_buffer(byte_offsets),
        pa.py_buffer(np.ascontiguousarray(values)),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def extract_binary_slices(
    values: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> pa.Array:
    """Extract possibly overlapping slices of ``values`` as an Arrow binary array."""
    data, itemsize = values.tobytes(), values.itemsize
    spans = zip((starts * itemsize).tolist(), ((starts + lengths) * itemsize).tolist())
    return pa.array([data[start:end] for start, end in spans], pa.large_binary())
