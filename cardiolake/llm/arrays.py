"""NumPy helpers for hashing and ragged arrays.

A ragged array stores groups as flat values plus offsets (*bounds*): group ``i`` is ``values[bounds[i]:bounds[i + 1]]``.
"""

import numpy as np
import pyarrow as pa

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_FIRST = np.uint64(0xBF58476D1CE4E5B9)
_SECOND = np.uint64(0x94D049BB133111EB)

_LOW_BYTE_MASKS = np.array([256**size - 1 for size in range(9)], np.uint64)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finalizer to uint64 values, so each output bit depends on every input bit."""
    values = (values ^ (values >> np.uint64(30))) * _FIRST
    values = (values ^ (values >> np.uint64(27))) * _SECOND
    return values ^ (values >> np.uint64(31))


def hash_slices(data: bytes, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Compute a 64-bit hash of each byte slice, reading one 8-byte word at a time."""
    words = np.ndarray(len(data) + 1, "<u8", data + bytes(8), strides=1)
    hashes = mix64(
        (words[starts] & _LOW_BYTE_MASKS[np.minimum(sizes, 8)])
        + sizes.astype(np.uint64) * GOLDEN_RATIO_64
    )
    long_slices = np.flatnonzero(sizes > 8)
    bounds = sizes_to_bounds((sizes[long_slices] - 1) // 8)
    slice_ids = long_slices[owners(bounds)]
    offsets = 8 * (places(bounds) + 1)
    remaining = sizes[slice_ids] - offsets
    tail_hashes = mix64(
        (words[starts[slice_ids] + offsets] & _LOW_BYTE_MASKS[np.minimum(remaining, 8)])
        + remaining.astype(np.uint64) * GOLDEN_RATIO_64
    )
    hashes[long_slices] += reduce_groups(np.add, tail_hashes, bounds)
    return hashes


def sizes_to_bounds(sizes: np.ndarray) -> np.ndarray:
    """Convert group sizes to bounds (cumulative offsets starting at 0)."""
    return np.concatenate(([0], np.cumsum(sizes, dtype=np.int64)))


def owners(bounds: np.ndarray) -> np.ndarray:
    """Return the group index of each value."""
    return np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))


def places(bounds: np.ndarray) -> np.ndarray:
    """Return the zero-based index of each value within its group."""
    return np.arange(bounds[-1]) - np.repeat(bounds[:-1], np.diff(bounds))


def reduce_groups(
    ufunc: np.ufunc, values: np.ndarray, bounds: np.ndarray
) -> np.ndarray:
    """Reduce each group to one value, or 0 if it is empty. Summing booleans counts the true values."""
    non_empty = bounds[:-1] < bounds[1:]
    reduced = np.zeros(
        len(non_empty), np.int64 if values.dtype == bool else values.dtype
    )
    reduced[non_empty] = ufunc.reduceat(
        values, bounds[:-1][non_empty], dtype=reduced.dtype
    )
    return reduced


def factorize(values: np.ndarray | pa.Array) -> np.ndarray:
    """Encode values as zero-based codes in order of first appearance. Values are compared, not just their hashes."""
    return pa.array(values).dictionary_encode().indices.to_numpy().astype(np.int64)


def as_lists(values: np.ndarray | pa.Array, bounds: np.ndarray) -> pa.Array:
    """Build an Arrow list array from flat values and their bounds."""
    return pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(values))


def as_structs(**fields: np.ndarray | pa.Array) -> pa.Array:
    """Combine equal-length arrays into an Arrow struct array."""
    return pa.StructArray.from_arrays(
        [pa.array(values) for values in fields.values()], list(fields)
    )


def as_binary(data: bytes, bounds: np.ndarray) -> pa.Array:
    """Build a zero-copy Arrow binary array from bytes and their bounds."""
    buffers = [
        None,
        pa.py_buffer(np.ascontiguousarray(bounds, np.int64)),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(bounds) - 1, buffers)


def from_binary(column: pa.Array) -> tuple[bytes, np.ndarray]:
    """Extract the bytes and bounds from an Arrow string or binary array, which must not contain nulls."""
    column = column.cast(pa.large_binary())
    if not len(column):
        return b"", np.zeros(1, np.int64)
    _, offsets, data = column.buffers()
    bounds = np.frombuffer(offsets, np.int64, len(column) + 1, 8 * column.offset)
    return bytes(memoryview(data or b"")[bounds[0] : bounds[-1]]), bounds - bounds[0]
