"""Utilities for ragged arrays stored as flat values and offsets, including conversion between NumPy and Arrow."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

# Fibonacci hashing multiplier (2**64 / golden ratio): an odd constant that mixes every input bit into the high bits.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each segment, followed by the end offset of the last one."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def offsets_to_segment_ids(offsets: np.ndarray) -> np.ndarray:
    """Return the segment index of each value."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges with the given starts and lengths."""
    offsets = lengths_to_offsets(lengths)
    positions = np.repeat(starts - offsets[:-1], lengths)
    positions += np.arange(offsets[-1])
    return positions


def segment_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum each segment using a 64-bit accumulator. Empty segments sum to 0."""
    dtype = np.float64 if values.dtype.kind == "f" else np.int64
    sums = np.zeros((len(offsets) - 1, *values.shape[1:]), dtype)
    non_empty = np.diff(offsets) > 0
    sums[non_empty] = np.add.reduceat(values, offsets[:-1][non_empty], dtype=dtype)
    return sums


def to_binary(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array with one element per segment, without copying the values."""
    buffers = [None, pa.py_buffer(offsets * values.itemsize), pa.py_buffer(values)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def from_binary(
    strings: pa.Array, dtype: type = np.uint8
) -> tuple[np.ndarray, np.ndarray]:
    """Return the flat values and offsets of an Arrow string or binary array, which must not contain nulls."""
    strings = strings.cast(pa.large_binary())
    _, offset_buffer, value_buffer = strings.buffers()
    offsets = np.frombuffer(
        offset_buffer, np.int64, len(strings) + 1, 8 * strings.offset
    )
    values = np.frombuffer(value_buffer or b"", np.uint8)[
        offsets[0] : offsets[-1]
    ].view(dtype)
    return values, (offsets - offsets[0]) // values.itemsize


def to_lists(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow list array with one list per segment."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def from_lists(lists: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the flat values and offsets of an Arrow list array. Null lists are treated as empty."""
    return to_numpy(pc.list_flatten(lists)), lengths_to_offsets(
        to_numpy(pc.list_value_length(lists).fill_null(0))
    )


def to_numpy(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert an Arrow column to NumPy. For string and binary data this is many times faster than ``to_pylist``."""
    return column.to_numpy(zero_copy_only=False)


def hash_strings(strings: pa.Array) -> np.ndarray:
    """Compute a 64-bit hash of each byte string."""
    return np.fromiter(
        map(xxhash.xxh3_64_intdigest, to_numpy(strings)), np.uint64, len(strings)
    )


def combine_hashes(prefix_hashes: np.ndarray, item_hashes: np.ndarray) -> np.ndarray:
    """Hash each sequence by combining the hash of its prefix with the hash of its last item."""
    mixed = prefix_hashes * GOLDEN_RATIO_64
    mixed ^= mixed >> 29
    mixed += item_hashes
    return mixed


def hash_to_buckets(hashes: np.ndarray, n_bits: int) -> np.ndarray:
    """Map each hash to one of ``2 ** n_bits`` buckets."""
    mixed = hashes * GOLDEN_RATIO_64
    mixed >>= 64 - n_bits
    return mixed.view(np.int64)
