"""NumPy helpers for hashing and ragged arrays. A ragged array is stored as flattened values plus row lengths."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_GAMMA = 0x9E3779B97F4A7C15
_MULTIPLIERS = (np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB))


def mix64(values: np.ndarray) -> np.ndarray:
    """Hash integers to unsigned 64-bit values with the bijective SplitMix64 mixing function."""
    mixed = values.astype(np.uint64) + np.uint64(GOLDEN_GAMMA)
    for shift, multiplier in zip((30, 27), _MULTIPLIERS):
        mixed ^= mixed >> np.uint64(shift)
        mixed *= multiplier
    return mixed ^ (mixed >> np.uint64(31))


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each row, followed by the end offset of the last row."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def row_indices(lengths: np.ndarray) -> np.ndarray:
    """Return the row index of each flattened value."""
    return np.repeat(np.arange(len(lengths)), lengths)


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges with the given starts and lengths."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def row_sums(values: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Sum each row of integers or booleans. Unsigned sums wrap around on overflow."""
    prefix_sums = np.zeros(
        len(values) + 1, np.uint64 if values.dtype == np.uint64 else np.int64
    )
    np.cumsum(values, dtype=prefix_sums.dtype, out=prefix_sums[1:])
    return np.diff(prefix_sums[lengths_to_offsets(lengths)])


def find_true_runs(mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and exclusive end index of each run of true values."""
    boundaries = np.flatnonzero(np.diff(mask, prepend=False, append=False))
    return boundaries[::2], boundaries[1::2]


def to_list_array(values: np.ndarray, lengths: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(
        pa.array(lengths_to_offsets(lengths), pa.int32()), pa.array(values)
    )


def from_list_array(
    column: pa.Array | pa.ChunkedArray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the flattened values and row lengths of a list column, which must not contain nulls."""
    return pc.list_flatten(column).to_numpy(), pc.list_value_length(
        column
    ).to_numpy().astype(np.int64)


def to_binary_array(values: np.ndarray, lengths: np.ndarray) -> pa.Array:
    """Serialize each row to a binary value, which Spark transfers far more cheaply than arrays or exploded rows."""
    buffers = [
        None,
        pa.py_buffer(values.itemsize * lengths_to_offsets(lengths)),
        pa.py_buffer(values.tobytes()),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(lengths), buffers)


def from_binary_array(
    column: pa.Array | pa.ChunkedArray, dtype: np.dtype
) -> tuple[np.ndarray, np.ndarray]:
    values = np.frombuffer(b"".join(column.to_numpy(zero_copy_only=False)), dtype)
    return (
        values,
        pc.binary_length(column).to_numpy().astype(np.int64) // values.itemsize,
    )


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Split on ASCII whitespace and return the vocabulary, each word's index in it, and the word count per text."""
    tokens = pc.ascii_split_whitespace(texts)
    encoded = tokens.flatten().dictionary_encode()
    indices = encoded.indices.to_numpy()
    is_word = (pc.binary_length(encoded.dictionary).to_numpy() > 0)[indices]
    return (
        encoded.dictionary,
        indices[is_word],
        row_sums(is_word, pc.list_value_length(tokens).to_numpy()),
    )


class SpanHashes:
    """Polynomial rolling hash over a sequence of positive integers. Hashes any span in constant time."""

    def __init__(self, values: np.ndarray):
        powers = np.cumprod(np.broadcast_to(np.uint64(GOLDEN_GAMMA), len(values)))
        self._inverses = np.cumprod(
            np.broadcast_to(np.uint64(pow(GOLDEN_GAMMA, -1, 2**64)), len(values) + 1)
        )
        self._sums = np.zeros(len(values) + 1, np.uint64)
        np.cumsum(
            np.multiply(powers, values.view(np.uint64), out=powers), out=self._sums[1:]
        )

    def between(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mix64((self._sums[ends] - self._sums[starts]) * self._inverses[starts])
