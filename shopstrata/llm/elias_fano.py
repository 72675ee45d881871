"""Elias-Fano encoding of sorted integer sequences.

Each value is split in two. The low bits are stored verbatim and the high part in unary: the i-th value sets the bit at
its high part plus i. For n values below u this takes under 3 + log2(u / n) bits per value, close to the theoretical
minimum. The position of every 256th set bit is stored as a 32-bit select hint, so a lookup reads only a few bytes.
"""

from __future__ import annotations

import struct
from dataclasses import dataclass

import numpy as np

SELECT_STEP = 256
MAX_VALUES = 2**30
_HEADER = struct.Struct("<IBI")


@dataclass(frozen=True)
class EliasFano:
    count: int
    low_width: int
    low: np.ndarray
    high: np.ndarray
    select_hints: np.ndarray

    @classmethod
    def encode(cls, values: np.ndarray) -> EliasFano:
        """Encode unsigned 64-bit values sorted in ascending order. Duplicates are allowed."""
        values = np.ascontiguousarray(values, "<u8")
        if len(values) > MAX_VALUES or np.any(values[1:] < values[:-1]):
            raise ValueError(
                f"Expected at most {MAX_VALUES} values in ascending order."
            )
        low_width = max(
            (int(values.max(initial=0)) // max(len(values), 1)).bit_length() - 1, 0
        )
        low_bits = np.unpackbits(
            values.view(np.uint8).reshape(-1, 8),
            axis=1,
            count=low_width,
            bitorder="little",
        )
        set_bits = (values >> np.uint64(low_width)).astype(np.int64) + np.arange(
            len(values)
        )
        unary = np.zeros(set_bits.max(initial=-1) + 1, bool)
        unary[set_bits] = True
        low, high = (np.packbits(part, bitorder="little") for part in (low_bits, unary))
        return cls(
            len(values), low_width, low, high, set_bits[::SELECT_STEP].astype("<u4")
        )

    def select(self, start: int, stop: int) -> np.ndarray:
        """Decode the values at indices ``[start, stop)``, in time independent of the total sequence length."""
        if not 0 <= start <= stop <= self.count:
            raise IndexError(
                f"There are no values {start} to {stop} among {self.count}."
            )
        if start == stop:
            return np.zeros(0, np.uint64)
        next_hint = -(-stop // SELECT_STEP)
        first_bit = int(self.select_hints[start // SELECT_STEP])
        end_bit = (
            int(self.select_hints[next_hint])
            if next_hint < len(self.select_hints)
            else 8 * len(self.high)
        )
        set_bits = (
            first_bit
            + np.flatnonzero(_unpack_bits(self.high, first_bit, end_bit))[
                start % SELECT_STEP :
            ][: stop - start]
        )
        low = np.zeros((stop - start, 64), np.uint8)
        low_bits = _unpack_bits(self.low, start * self.low_width, stop * self.low_width)
        low[:, : self.low_width] = low_bits.reshape(stop - start, self.low_width)
        high = (set_bits - np.arange(start, stop)).astype(np.uint64) << np.uint64(
            self.low_width
        )
        return high | np.packbits(low, bitorder="little").view("<u8")

    def __len__(self) -> int:
        return self.count

    def __getitem__(self, index: int) -> int:
        return int(self.select(index, index + 1)[0])

    def to_bytes(self) -> bytes:
        header = _HEADER.pack(self.count, self.low_width, len(self.high))
        return b"".join(
            [
                header,
                self.low.tobytes(),
                self.high.tobytes(),
                self.select_hints.tobytes(),
            ]
        )

    @classmethod
    def from_bytes(cls, data: bytes) -> EliasFano:
        count, low_width, high_bytes = _HEADER.unpack_from(data)
        body = np.frombuffer(data, np.uint8)[_HEADER.size :]
        low, high, hints = np.split(
            body, np.cumsum([-(-count * low_width // 8), high_bytes])
        )
        return cls(count, low_width, low, high, np.frombuffer(hints.tobytes(), "<u4"))


def _unpack_bits(packed: np.ndarray, start: int, stop: int) -> np.ndarray:
    return np.unpackbits(packed[start // 8 : -(-stop // 8)], bitorder="little")[
        start % 8 :
    ][: stop - start]
