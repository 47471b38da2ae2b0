"""NumPy helpers for ragged arrays, where a chunk's rows are concatenated into one flat array."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.typing import DTypeLike

# The five primes of the XXH64 hash function.
_PRIMES = (
    0x9E3779B185EBCA87,
    0xC2B2AE3D27D4EB4F,
    0x165667B19E3779F9,
    0x85EBCA77C2B2AE63,
    0x27D4EB2F165667C5,
)
# Odd multipliers for two independent polynomial hashes.
FIRST_BASE = 0xD1342543DE82EF95
SECOND_BASE = 0xAF251AF3B0F025B5


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return each row's start offset in the flat array, followed by the final end offset."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def lengths_to_row_indices(lengths: np.ndarray) -> np.ndarray:
    """Return the row index of each element in the flat array."""
    return np.repeat(np.arange(len(lengths)), lengths)


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges defined by ``starts`` and ``lengths``."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def to_list_array(values: np.ndarray | pa.Array, lengths: np.ndarray) -> pa.ListArray:
    """Build an Arrow list array from flat values and row lengths."""
    return pa.ListArray.from_arrays(
        lengths_to_offsets(lengths).astype(np.int32), values
    )


def to_binary_array(values: np.ndarray, lengths: np.ndarray) -> pa.BinaryArray:
    """Build an Arrow binary array from the raw bytes of each row's values."""
    offsets = (lengths_to_offsets(lengths) * values.itemsize).astype(np.int32)
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(np.ascontiguousarray(values))]
    return pa.Array.from_buffers(pa.binary(), len(lengths), buffers)


def from_binary_array(
    blobs: pa.Array, dtype: DTypeLike = np.uint8
) -> tuple[np.ndarray, np.ndarray]:
    """Return the flat values and row lengths of a binary or string array; nulls have length 0."""
    blobs = blobs.cast(pa.large_binary()).fill_null(b"")
    _, offsets_buffer, data_buffer = blobs.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64)[
        blobs.offset : blobs.offset + len(blobs) + 1
    ]
    values = np.frombuffer(data_buffer or b"", np.uint8)[offsets[0] : offsets[-1]].view(
        dtype
    )
    return values, np.diff(offsets) // values.itemsize


def factorise(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the index of one occurrence per distinct value, and each element's dictionary code."""
    encoded = pc.dictionary_encode(pa.array(values))
    codes = encoded.indices.to_numpy()
    unique_indices = np.empty(len(encoded.dictionary), np.int64)
    unique_indices[codes] = np.arange(len(values))
    return unique_indices, codes


def mix_bits(values: np.ndarray) -> np.ndarray:
    """Apply the XXH64 avalanche to uint64 values, so every input bit affects every output bit."""
    values = (values ^ (values >> 33)) * _PRIMES[1]
    values = (values ^ (values >> 29)) * _PRIMES[2]
    return values ^ (values >> 32)


def hash_longs(*columns: np.ndarray) -> np.ndarray:
    """Hash columns of 64-bit integers, matching Spark's ``xxhash64``."""
    state = np.full(len(columns[0]), 42, np.uint64)
    for column in columns:
        lane = column.astype(np.uint64) * _PRIMES[1]
        state = (state + (_PRIMES[4] + 8)) ^ ((lane << 31 | lane >> 33) * _PRIMES[0])
        state = mix_bits((state << 27 | state >> 37) * _PRIMES[0] + _PRIMES[3])
    return state.view(np.int64)


def rolling_hashes(
    tokens: np.ndarray, window_size: int, base: int = FIRST_BASE
) -> np.ndarray:
    """Compute the Rabin-Karp hash, modulo 2**64, of each sliding window of ``window_size`` tokens.

    Each hash is the difference of two prefix sums of ``token * base**position``, multiplied by the
    inverse power, so the cost does not depend on the window size.
    """
    num_windows = len(tokens) - window_size + 1
    if num_windows <= 0:
        return np.empty(0, np.int64)
    powers = np.cumprod(np.full(len(tokens), base, np.uint64))
    prefix_sums = np.zeros(len(tokens) + 1, np.uint64)
    np.cumsum(tokens.view(np.uint64) * powers, out=prefix_sums[1:])
    inv_powers = np.cumprod(np.full(num_windows, pow(base, -1, 2**64), np.uint64))
    return ((prefix_sums[window_size:] - prefix_sums[:-window_size]) * inv_powers).view(
        np.int64
    )
