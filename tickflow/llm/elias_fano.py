"""Rising sequences of whole numbers in few bits, searched without unpacking.

The low bits of the values are stored as they are. The remaining high parts are
written in unary: a one for each value and a zero for each step of the high part.
The k-th one or zero is found from running counts, one for 64 bits.
"""

from __future__ import annotations

import numpy as np

_LOW_TYPES = {0: np.uint8, 8: np.uint8, 16: np.uint16, 32: np.uint32, 63: np.uint64}


def _nth_one(words: np.ndarray, n: np.ndarray) -> np.ndarray:
    """The place of the n-th one (from 0) in each 64-bit word."""
    place = np.zeros(len(words), np.int64)
    for half in (32, 16, 8, 4, 2, 1):
        ones = np.bitwise_count(words & np.uint64((1 << half) - 1))
        above = n >= ones
        n = n - np.where(above, ones, 0)
        words = np.where(above, words >> np.uint64(half), words)
        place += half * above
    return place


class EliasFano:
    """``values`` (rising, from 0 to below ``universe``) in about two bits each besides their low bits."""

    def __init__(self, values: np.ndarray, universe: int):
        self.low_bits = next(bits for bits in (0, 8, 16, 32, 63) if universe >> bits <= 8 * len(values) + 64)
        self.size, values = len(values), values.astype(np.uint64)
        self.low = (values & np.uint64((1 << self.low_bits) - 1)).astype(_LOW_TYPES[self.low_bits])
        high = (values >> np.uint64(self.low_bits)).astype(np.int64)
        bits = np.zeros(((universe >> self.low_bits) + len(values)) // 64 * 64 + 128, np.uint8)
        bits[high + np.arange(len(values))] = 1
        self._open(np.packbits(bits, bitorder="little").view("<u8"))

    def _open(self, high: np.ndarray) -> None:
        self.high = high
        self.ones = np.append(0, np.cumsum(np.bitwise_count(high), dtype=np.int64))
        self.zeros = 64 * np.arange(len(self.ones)) - self.ones

    def to_bytes(self) -> bytes:
        """The sequence as one flat buffer: two numbers, the high parts and the low bits."""
        return np.array([self.size, self.low_bits, len(self.high)], "<u8").tobytes() + self.high.tobytes() + self.low.tobytes()

    @classmethod
    def mapped(cls, buffer: bytes) -> EliasFano:
        """A sequence that lies in ``buffer``; nothing is copied."""
        it = cls.__new__(cls)
        it.size, it.low_bits, words = (int(x) for x in np.frombuffer(buffer, "<u8", 3))
        it.low = np.frombuffer(buffer, _LOW_TYPES[it.low_bits], -1, 24 + 8 * words)
        it._open(np.frombuffer(buffer, "<u8", words, 24))
        return it

    def values(self) -> np.ndarray:
        """All values."""
        places = np.flatnonzero(np.unpackbits(self.high.view(np.uint8), bitorder="little"))
        return ((places - np.arange(self.size)).astype(np.uint64) << np.uint64(self.low_bits)) | self.low

    def __getitem__(self, at: np.ndarray) -> np.ndarray:
        """The values at the given places."""
        word = np.searchsorted(self.ones, at, side="right") - 1
        place = 64 * word + _nth_one(self.high[word], at - self.ones[word])
        return ((place - at) << self.low_bits) | self.low[at].astype(np.int64)

    def _with_high_part(self, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The first place, and the end, of the values with each high part: the ones behind the zero that ends the part before."""
        nth = np.maximum(high - 1, 0)
        word = np.searchsorted(self.zeros, nth, side="right") - 1
        bit = 64 * word + _nth_one(~self.high[word], nth - self.zeros[word]) + 1
        bit[high == 0] = 0
        first, ones = bit - high, np.zeros(len(high), np.int64)
        reading = slice(None)
        while True:
            rest = self.high[bit >> 6] >> (bit & 63).astype(np.uint64)
            more = np.bitwise_count(rest & ~(rest + np.uint64(1))).astype(np.int64)
            ones[reading] += more
            on = np.flatnonzero((bit & 63) + more == 64)
            if not len(on):
                return first, first + ones
            bit = bit[on] + more[on]
            reading = on if isinstance(reading, slice) else reading[on]

    def find(self, wanted: np.ndarray) -> np.ndarray:
        """The place of each wanted value, or -1 where it is missing."""
        high, low = wanted >> self.low_bits, wanted & ((1 << self.low_bits) - 1)
        first, end = self._with_high_part(high)
        found = np.full(len(wanted), -1, np.int64)
        query = np.flatnonzero(first < end)
        first, end, low = first[query], end[query] - 1, low[query]
        while True:
            single = first == end
            at = first[single]
            found[query[single]] = np.where(self.low[at] == low[single], at, -1)
            query, first, end, low = (part[~single] for part in (query, first, end, low))
            if not len(query):
                return found
            middle = (first + end) >> 1
            less = self.low[middle] < low
            first, end = np.where(less, middle + 1, first), np.where(less, end, middle)
