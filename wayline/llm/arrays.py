"""NumPy array utilities."""

from __future__ import annotations

import struct
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa

GOLDEN_RATIO = np.uint64(0x9E3779B97F4A7C15)

_ZSTD = pa.Codec("zstd", compression_level=1)
_COLUMN_HEADER = struct.Struct("<3sI")
_PLANE_HEADER = struct.Struct("<I")


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each consecutive segment, followed by the end offset of the last."""
    return np.concatenate(([0], np.cumsum(lengths, dtype=np.int64)))


def ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges defined by `starts` and `lengths`."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def run_starts(*columns: np.ndarray) -> np.ndarray:
    """Return the start index of each run of consecutive equal rows."""
    is_run_start = np.zeros(len(columns[0]), bool)
    is_run_start[:1] = True
    for column in columns:
        is_run_start[1:] |= column[1:] != column[:-1]
    return np.flatnonzero(is_run_start)


def group_indices_by_value(values: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each distinct value and its indices, in ascending order. Values must be non-negative."""
    order = np.argsort(
        values.astype(np.min_scalar_type(values.max(initial=0))), kind="stable"
    )
    for start, end in pairwise([*run_starts(values[order]), len(order)]):
        yield int(values[order[start]]), order[start:end]


def fibonacci_hash(values: np.ndarray, num_bits: int) -> np.ndarray:
    """Hash integers to `num_bits` bits using golden-ratio multiplicative hashing."""
    return (
        values.astype(np.uint64, copy=False) * GOLDEN_RATIO >> np.uint64(64 - num_bits)
    ).view(np.int64)


def find_sorted(keys: np.ndarray, targets: np.ndarray) -> np.ndarray:
    """Return the index of each target in the sorted `keys`, or -1 if it is not found."""
    if not len(keys):
        return np.full(len(targets), -1)
    indices = np.minimum(np.searchsorted(keys, targets), len(keys) - 1)
    return np.where(keys[indices] == targets, indices, -1)


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from the slices of `data` between consecutive element offsets."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int64) * data.itemsize),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def get_bytes_and_offsets(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the data bytes and value offsets of an Arrow string or binary array."""
    values = values.cast(pa.large_binary())
    if not len(values):
        return np.empty(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        values.offset : values.offset + len(values) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def pack(*columns: np.ndarray) -> bytes:
    """Serialize numeric arrays into one compressed binary value for a shuffle.

    Spark's shuffle codec compresses numeric data poorly. Compressing each byte
    plane separately (the first byte of every value, then the second, and so on)
    brings small or sorted numbers close to their entropy limit.
    """
    parts = []
    for column in columns:
        parts.append(_COLUMN_HEADER.pack(column.dtype.str.encode(), len(column)))
        for plane in (
            np.ascontiguousarray(column).view(np.uint8).reshape(-1, column.itemsize).T
        ):
            compressed = (
                _ZSTD.compress(plane.tobytes(), asbytes=True) if plane.any() else b""
            )
            parts += [_PLANE_HEADER.pack(len(compressed)), compressed]
    return b"".join(parts)


def unpack(packed: bytes) -> list[np.ndarray]:
    """Deserialize the arrays serialized by `pack`."""
    columns, reader = [], pa.BufferReader(packed)
    while header := reader.read(_COLUMN_HEADER.size):
        dtype_code, length = _COLUMN_HEADER.unpack(header)
        column = np.zeros(length, dtype_code.decode())
        for plane in column.view(np.uint8).reshape(-1, column.itemsize).T:
            (compressed_size,) = _PLANE_HEADER.unpack(reader.read(_PLANE_HEADER.size))
            if compressed_size:
                plane[:] = np.frombuffer(
                    _ZSTD.decompress(reader.read_buffer(compressed_size), length),
                    np.uint8,
                )
        columns.append(column)
    return columns
