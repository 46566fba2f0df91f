"""Elias-Fano encoding: near-optimal compression of sorted integers with random access.

Follows Elias (1974), Fano (1971) and Vigna, "Quasi-succinct indices" (2013). Each value's low bits
are stored verbatim, and its high bits as a unary-coded gap in a bit vector. This takes at most
`2 + log2(largest / count)` bits per value, rounded up. The position of every 256th set bit is
stored as a 32-bit sample, so selecting a value scans only the relevant segment of the vector.
"""

import struct

import numpy as np

_HEADER_FORMAT = "<IIB"
_SAMPLE_INTERVAL = 256
MAX_VALUES = 1 << 30


def encode(values: np.ndarray) -> bytes:
    """Encode up to `MAX_VALUES` non-decreasing unsigned 64-bit values.

    The layout is: count, length of the high vector in bits, number of low bits, select samples,
    high vector, low bits. Everything is little-endian.
    """
    values = np.asarray(values, "<u8")
    count = len(values)
    if count > MAX_VALUES or (values[1:] < values[:-1]).any():
        raise ValueError(f"expected at most {MAX_VALUES} values in ascending order")
    width = max((int(values[-1]) // count).bit_length() - 1, 0) if count else 0
    set_bits = (values >> np.uint64(width)).astype(np.int64) + np.arange(count)
    high = np.zeros(set_bits[-1] + 1 if count else 0, np.uint8)
    high[set_bits] = 1
    low = np.unpackbits(values.view(np.uint8).reshape(count, 8), 1, width, "little")
    return b"".join(
        [
            struct.pack(_HEADER_FORMAT, count, len(high), width),
            set_bits[::_SAMPLE_INTERVAL].astype("<u4").tobytes(),
            np.packbits(high, bitorder="little").tobytes(),
            np.packbits(low, bitorder="little").tobytes(),
        ]
    )


class EliasFano:
    """A view of an encoded sequence in `data`, starting at `offset` and ending at `self.end`."""

    def __init__(self, data: bytes, offset: int = 0):
        self._count, self._high_bits, self._width = struct.unpack_from(
            _HEADER_FORMAT, data, offset
        )
        self.end = offset + struct.calcsize(_HEADER_FORMAT)
        self._samples = self._take(data, "<u4", -(-self._count // _SAMPLE_INTERVAL))
        self._high = self._take(data, "u1", -(-self._high_bits // 8))
        self._low = self._take(data, "u1", -(-self._count * self._width // 8))

    def __len__(self) -> int:
        return self._count

    def select(self, start: int, stop: int) -> np.ndarray:
        """Return the values at indices `[start, stop)` without decoding the rest."""
        if not 0 <= start <= stop <= self._count:
            raise IndexError(
                f"places {start} to {stop} are not within {self._count} values"
            )
        if start == stop:
            return np.empty(0, np.uint64)
        sample, skip = divmod(start, _SAMPLE_INTERVAL)
        tail = self._samples[-(-stop // _SAMPLE_INTERVAL) :]
        begin = int(self._samples[sample])
        end = int(tail[0]) if len(tail) else self._high_bits
        set_bits = (
            begin
            + np.flatnonzero(_unpack_bits(self._high, begin, end))[skip:][
                : stop - start
            ]
        )
        high = (set_bits - np.arange(start, stop)).astype(np.uint64) << np.uint64(
            self._width
        )
        low = _unpack_bits(self._low, start * self._width, stop * self._width)
        bit_weights = np.uint64(1) << np.arange(self._width, dtype=np.uint64)
        return high | (low.reshape(stop - start, self._width) @ bit_weights)

    def _take(self, data: bytes, dtype: str, count: int) -> np.ndarray:
        section = np.frombuffer(data, dtype, count, self.end)
        self.end += section.nbytes
        return section


def _unpack_bits(packed: np.ndarray, begin: int, end: int) -> np.ndarray:
    bits = np.unpackbits(packed[begin // 8 : -(-end // 8)], bitorder="little")
    return bits[begin % 8 :][: end - begin]
