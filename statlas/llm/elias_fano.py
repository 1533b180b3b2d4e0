"""Elias-Fano encoding of non-decreasing integers, with random access.

For n values spanning a range u, the low log2(u / n) bits of each value are stored verbatim. The high bits are
unary-coded: the value at index i sets bit `high + i` in a bit vector of fewer than 3n bits. This takes about
2 + log2(u / n) bits per value, within one bit of the information-theoretic minimum. Reading value i is a select
query for the i-th set bit, accelerated by sampling the position of every 256th set bit.
"""

import math
import struct

import numpy as np

SELECT_STEP = 256
_HEADER_FORMAT = "<qIB"


def _unpack_bits(packed: np.ndarray, start: int, stop: int) -> np.ndarray:
    return np.unpackbits(packed[start // 8 : (stop + 7) // 8], bitorder="little")[
        start % 8 :
    ][: stop - start]


def encode(values: np.ndarray) -> bytes:
    """Encode sorted values as a header (base, count, low-bit width), select samples, low bits and high bits."""
    values = np.asarray(values, "<i8")
    if (values[1:] < values[:-1]).any():
        raise ValueError("the values must not descend")
    count = len(values)
    base = int(values[0]) if len(values) else 0
    offsets = (values - base).view("<u8")
    low_width = max((int(offsets.max(initial=0)) // max(count, 1)).bit_length() - 1, 0)
    low_bits = np.unpackbits(
        offsets.view(np.uint8).reshape(count, 8), axis=1, bitorder="little"
    )[:, :low_width]

    set_bit_positions = (offsets >> low_width).astype(np.int64) + np.arange(count)
    high_bits = np.bincount(set_bit_positions).astype(bool)
    samples = np.append(set_bit_positions[::SELECT_STEP], len(high_bits)).astype("<u4")
    sections = (
        samples,
        np.packbits(low_bits, bitorder="little"),
        np.packbits(high_bits, bitorder="little"),
    )
    return struct.pack(_HEADER_FORMAT, base, count, low_width) + b"".join(
        section.tobytes() for section in sections
    )


class EliasFano:
    """A random-access reader for the output of `encode` that decodes only the requested values."""

    def __init__(self, encoded: bytes):
        self._base, self._count, self._low_width = struct.unpack_from(
            _HEADER_FORMAT, encoded
        )
        body = np.frombuffer(encoded, np.uint8, offset=struct.calcsize(_HEADER_FORMAT))
        self._samples = np.frombuffer(
            body, "<u4", math.ceil(self._count / SELECT_STEP) + 1
        )
        self._low, self._high = np.split(
            body[self._samples.nbytes :], [(self._count * self._low_width + 7) // 8]
        )

    def __len__(self) -> int:
        return self._count

    def values(self, start: int, stop: int) -> np.ndarray:
        """Decode the values in the index range `[start, stop)`."""
        if not 0 <= start <= stop <= self._count:
            raise IndexError(f"no values {start} to {stop} among {self._count}")
        count, width = stop - start, self._low_width
        high_bits = (self._select(start, stop) - np.arange(start, stop)).astype(
            np.uint64
        )
        low_bits = _unpack_bits(self._low, start * width, stop * width).reshape(
            count, width
        ) @ 2 ** np.arange(width, dtype="u8")
        return (high_bits << width | low_bits).view(np.int64) + self._base

    def _select(self, start: int, stop: int) -> np.ndarray:
        """Locate set bits `[start, stop)` in the high-bit vector, scanning only between the enclosing samples."""
        start_bit, end_bit = self._samples[
            [start // SELECT_STEP, math.ceil(stop / SELECT_STEP)]
        ].tolist()
        return (
            start_bit
            + np.flatnonzero(_unpack_bits(self._high, start_bit, end_bit))[
                start % SELECT_STEP :
            ][: stop - start]
        )
