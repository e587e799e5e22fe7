"""Elias-Fano encoding of a non-decreasing integer sequence, with random access.

``n`` values up to ``u`` take about ``2 + log2(u / n)`` bits each. The low bits of each value are
stored verbatim. Value ``i`` sets bit ``high + i`` of a second bit array, so its high bits equal
the position of the ``i``-th set bit minus ``i``. Sampling those positions reduces finding that
bit (the select operation) to a short scan.
"""

import struct
from dataclasses import dataclass
from typing import Self

import numpy as np

# Store one 32-bit position per this many set bits, an overhead of 1/8 bit per value.
_SAMPLE_INTERVAL = 256
_SAMPLE_TYPE = np.dtype("<u4")

# Header fields: value count, size of the high bit array in bytes, and low bits per value.
_HEADER = struct.Struct("<IIB")


@dataclass(frozen=True)
class EliasFano:
    """An encoded sequence that supports indexing and ``bisect`` without full decoding."""

    count: int
    low_width: int
    samples: np.ndarray
    high_bits: np.ndarray
    low_bits: np.ndarray

    @classmethod
    def encode(cls, values: np.ndarray) -> Self:
        """Encode one or more unsigned 64-bit values."""
        values = np.asarray(values, np.uint64)
        if len(values) == 0 or (values[1:] < values[:-1]).any():
            raise ValueError(
                "expected at least one value, and none smaller than the one before"
            )
        low_width = max(0, (int(values[-1]) // len(values)).bit_length() - 1)
        positions = (values >> low_width).astype(np.int64) + np.arange(len(values))
        high = np.zeros(positions[-1] + 1, bool)
        high[positions] = True
        low = (values[:, None] >> np.arange(low_width, dtype=np.uint64)) & 1
        samples = positions[::_SAMPLE_INTERVAL].astype(_SAMPLE_TYPE)
        return cls(
            len(values),
            low_width,
            samples,
            _pack_bits(high),
            _pack_bits(low.astype(bool)),
        )

    @classmethod
    def from_bytes(cls, data: bytes | memoryview) -> Self:
        """Deserialize the output of ``to_bytes`` as a zero-copy view."""
        count, high_bytes, low_width = _HEADER.unpack_from(data)
        samples = np.frombuffer(
            data, _SAMPLE_TYPE, -(-count // _SAMPLE_INTERVAL), _HEADER.size
        )
        bits = np.frombuffer(data, np.uint8, offset=_HEADER.size + samples.nbytes)
        return cls(count, low_width, samples, bits[:high_bytes], bits[high_bytes:])

    def to_bytes(self) -> bytes:
        """Serialize the header, samples, high bits and low bits, in that order."""
        header = _HEADER.pack(self.count, len(self.high_bits), self.low_width)
        return b"".join([header, self.samples, self.high_bits, self.low_bits])

    def __len__(self) -> int:
        return self.count

    def __getitem__(self, index: int) -> int:
        if not 0 <= index < self.count:
            raise IndexError(index)
        offset, shift = divmod(index * self.low_width, 8)
        low = (
            int.from_bytes(self.low_bits[offset : offset + 9].tobytes(), "little")
            >> shift
        )
        return (self._select(index) - index) << self.low_width | low % (
            1 << self.low_width
        )

    def _select(self, rank: int) -> int:
        """Return the position of the set bit with the given zero-based ``rank``."""
        sample, remainder = divmod(rank, _SAMPLE_INTERVAL)
        start = int(self.samples[sample])
        stop = (
            int(self.samples[sample + 1]) // 8 + 1
            if sample + 1 < len(self.samples)
            else None
        )
        bits = np.unpackbits(self.high_bits[start // 8 : stop], bitorder="little")[
            start % 8 :
        ]
        return start + int(np.flatnonzero(bits)[remainder])


def _pack_bits(bits: np.ndarray) -> np.ndarray:
    return np.packbits(bits, axis=None, bitorder="little")
