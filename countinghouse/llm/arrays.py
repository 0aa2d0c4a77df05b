"""NumPy and Arrow array helpers shared by the operators' tasks.

Variable-length rows are stored in one flat array, with ``offsets`` that mark the start of each row
and the end of the last one.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def lengths_to_offsets(lengths) -> np.ndarray:
    """Convert row lengths to offsets."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def lengths_to_row_indices(lengths) -> np.ndarray:
    """Return the row index of each element, given the row lengths."""
    return np.repeat(np.arange(len(lengths)), lengths)


def find_row_indices(offsets: np.ndarray, positions: np.ndarray) -> np.ndarray:
    """Return the index of the row that contains each position."""
    return np.searchsorted(offsets, positions, "right") - 1


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + length)`` for each start and length."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def split_by_size(sizes, max_size: int) -> Iterator[slice]:
    """Yield consecutive slices totalling at most ``max_size``; a larger item gets its own slice."""
    offsets, start = lengths_to_offsets(sizes), 0
    while start < len(sizes):
        stop = max(int(find_row_indices(offsets, offsets[start] + max_size)), start + 1)
        yield slice(start, stop)
        start = stop


def is_run_start(values: np.ndarray) -> np.ndarray:
    """Return a mask that is true at the start of each run of equal values."""
    mask = np.ones(len(values), bool)
    mask[1:] = values[1:] != values[:-1]
    return mask


def runs(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Run-length encode ``values``, returning the value of each run and the run offsets."""
    starts = np.flatnonzero(is_run_start(values))
    return values[starts], np.append(starts, len(values))


def flatten_bytes(values: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the flat bytes and offsets of a string or binary array, treating null as empty."""
    values = values.cast(pa.large_binary()).fill_null(b"")
    if isinstance(values, pa.ChunkedArray):
        values = values.combine_chunks()
    if not len(values):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(values) + 1, 8 * values.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def pack_rows(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Pack each row of numbers or records into one binary value, which Spark treats as opaque."""
    values = np.ascontiguousarray(values)
    raw_buffers = offsets.astype(np.int64) * values.itemsize, values.view(np.uint8)
    buffers = [None, *map(pa.py_buffer, raw_buffers)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def unpack_rows(
    packed: pa.Array | pa.ChunkedArray, dtype
) -> tuple[np.ndarray, np.ndarray]:
    """Unpack the output of :func:`pack_rows` into values and offsets."""
    data, offsets = flatten_bytes(packed)
    return data.view(dtype), offsets // np.dtype(dtype).itemsize


def to_list_array(values, offsets: np.ndarray) -> pa.ListArray:
    """Build an Arrow list array from flat values and offsets."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def get_lengths(values: pa.Array) -> np.ndarray:
    """Return the length of each list, or the byte length of each string, treating null as empty."""
    length_fn = (
        pc.list_value_length if pa.types.is_nested(values.type) else pc.binary_length
    )
    return length_fn(values).fill_null(0).to_numpy()


def to_code_points(text: str) -> np.ndarray:
    """Convert text to an array of Unicode code points."""
    return np.frombuffer(text.encode("utf-32-le"), "<u4")


def mix64(values: np.ndarray) -> np.ndarray:
    """Hash 64-bit integers with the bijective SplitMix64 finaliser."""
    values = values.astype(np.uint64) + np.uint64(0x9E3779B97F4A7C15)
    values ^= values >> 30
    values *= np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> 27
    values *= np.uint64(0x94D049BB133111EB)
    values ^= values >> 31
    return values


def hash_bytes(values: pa.Array) -> np.ndarray:
    """Compute a 64-bit hash of each string by summing the hashes of its (position, byte) pairs."""
    data, offsets = flatten_bytes(values)
    positions = np.arange(len(data)) - np.repeat(offsets[:-1], np.diff(offsets))
    prefix_sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(mix64(positions << 8 | data), out=prefix_sums[1:])
    return mix64(np.diff(prefix_sums[offsets]))
