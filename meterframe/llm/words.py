"""Words of whole text columns as flat NumPy arrays, with hashes of words and word windows.

A word is a run of bytes other than space, tab, line feed, vertical tab, form feed and carriage
return, so every other character, also a no-break space, belongs to a word. The functions here work
on Arrow string columns a few megabytes at a time; a single longer text is one piece of its own.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

PIECE_BYTES = 2 << 20
HASHED_BYTES = 1 << 18

SPACE = np.zeros(256, dtype=bool)
SPACE[[9, 10, 11, 12, 13, 32]] = True
# Maps A-Z to a-z and leaves every other byte as it is.
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32

_BASE = 0x9E3779B97F4A7C15
_BYTE_CODES = np.random.Generator(np.random.PCG64(20)).integers(1, 1 << 63, 256, dtype=np.uint64)
_powers = np.ones(1, dtype=np.uint64), np.ones(1, dtype=np.uint64)


def mix(x: np.ndarray) -> np.ndarray:
    """Spreads every input bit over all 64 output bits (a one-to-one mapping)."""
    x = x ^ (x >> np.uint64(33))
    x *= np.uint64(0xFF51AFD7ED558CCD)
    x ^= x >> np.uint64(33)
    x *= np.uint64(0xC4CEB9FE1A85EC53)
    x ^= x >> np.uint64(33)
    return x


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of an odd number and of its inverse modulo 2**64, at least ``n`` of each."""
    global _powers
    if len(_powers[0]) < n:
        size = max(n, 1 << 16)
        tables = []
        for base in (_BASE, pow(_BASE, -1, 1 << 64)):
            steps = np.full(size, base, dtype=np.uint64)
            steps[0] = 1
            tables.append(np.cumprod(steps))
        _powers = tables[0], tables[1]
    return _powers


def byte_codes(data: np.ndarray) -> np.ndarray:
    """A fixed random 64-bit code for each byte."""
    return _BYTE_CODES[data]


class RangeHash:
    """Hashes of any ranges of a sequence of 64-bit codes; equal ranges have equal hashes."""

    def __init__(self, codes: np.ndarray) -> None:
        up, self._down = _power_tables(len(codes) + 1)
        self._sums = np.zeros(len(codes) + 1, dtype=np.uint64)
        np.cumsum(codes * up[: len(codes)], out=self._sums[1:])

    def between(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return mix((self._sums[end] - self._sums[start]) * self._down[start])

    def windows(self, size: int) -> np.ndarray:
        """The hash of each run of ``size`` codes, by first position."""
        n = len(self._sums) - size
        if n <= 0:
            return np.zeros(0, dtype=np.uint64)
        return mix((self._sums[size:] - self._sums[:n]) * self._down[:n])


def range_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, lower: bool = False) -> np.ndarray:
    """Hashes of byte ranges in ascending order; with ``lower``, those of the same bytes with A-Z in lower case.

    Hashing takes 40 bytes of memory for each byte, so only a part of the data is looked at at a time.
    """
    hashes = np.empty(len(starts), dtype=np.uint64)
    lo = 0
    while lo < len(starts):
        hi = max(lo + 1, int(np.searchsorted(starts, starts[lo] + HASHED_BYTES)))
        first = starts[lo]
        part = data[first : ends[hi - 1]]
        codes = RangeHash(byte_codes(LOWER[part] if lower else part))
        hashes[lo:hi] = codes.between(starts[lo:hi] - first, ends[lo:hi] - first)
        lo = hi
    return hashes


@dataclass
class Words:
    """Words of several texts: ``bounds[i]:bounds[i + 1]`` are those of text ``i``."""

    data: np.ndarray
    offsets: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    def hashes(self, lower: bool = False) -> np.ndarray:
        return range_hashes(self.data, self.starts, self.ends, lower)

    def counts(self) -> np.ndarray:
        return np.diff(self.bounds)

    def numbered(self, lower: bool = False) -> tuple[np.ndarray, pa.Array]:
        """A number for each word, equal for equal words, and the different words in order of number."""
        inside = np.zeros(len(self.data) + 1, dtype=np.int8)
        inside[self.starts] += 1
        inside[self.ends] -= 1
        packed = self.data[np.cumsum(inside[:-1], dtype=np.int8).astype(bool)]
        offsets = np.concatenate([[0], np.cumsum(self.ends - self.starts)]).astype(np.int64)
        buffers = [None, pa.py_buffer(offsets), pa.py_buffer(LOWER[packed] if lower else packed)]
        coded = pa.Array.from_buffers(pa.large_string(), len(self.starts), buffers).dictionary_encode()
        return coded.indices.to_numpy().astype(np.int64), coded.dictionary


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of a string column end to end, and where each text starts; null is empty."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    _, offsets, data = texts.buffers()
    if len(texts) == 0:
        return np.zeros(0, dtype=np.uint8), np.zeros(1, dtype=np.int64)
    where = np.frombuffer(offsets, dtype=np.int64)[texts.offset : texts.offset + len(texts) + 1]
    flat = np.frombuffer(data, dtype=np.uint8) if data is not None else np.zeros(0, dtype=np.uint8)
    return flat[where[0] : where[-1]], where - where[0]


def find_words(data: np.ndarray, offsets: np.ndarray, gaps: np.ndarray = SPACE) -> Words:
    """Word positions in texts laid end to end; no word reaches over the end of its text.

    ``gaps`` tells for each byte whether it separates words.
    """
    solid = ~gaps[data]
    before = np.zeros(len(data) + 1, dtype=bool)
    before[1:] = solid
    before[offsets] = False
    after = np.zeros(len(data) + 1, dtype=bool)
    after[:-1] = solid
    after[offsets] = False
    starts = np.flatnonzero(solid & ~before[:-1])
    ends = np.flatnonzero(solid & ~after[1:]) + 1
    return Words(data, offsets, starts, ends, np.searchsorted(starts, offsets))


def pieces(texts: pa.Array, most: int = PIECE_BYTES, gaps: np.ndarray = SPACE) -> Iterator[tuple[int, int, Words]]:
    """Consecutive ranges of texts holding about ``most`` bytes each, with their words."""
    data, offsets = text_bytes(texts)
    lo, n = 0, len(offsets) - 1
    while lo < n:
        hi = max(lo + 1, int(np.searchsorted(offsets, offsets[lo] + most, side="right")) - 1)
        yield lo, hi, find_words(data[offsets[lo] : offsets[hi]], offsets[lo : hi + 1] - offsets[lo], gaps)
        lo = hi


def distinct(values: np.ndarray) -> np.ndarray:
    """The different values in ascending order, by sorting, which beats NumPy's hash table here."""
    values = np.sort(values)
    new = np.ones(len(values), dtype=bool)
    new[1:] = values[1:] != values[:-1]
    return values[new]


def per_text(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Sums of ``values[bounds[i] : bounds[i + 1]]`` for every text."""
    sums = np.zeros(len(values) + 1, dtype=np.float64 if values.dtype.kind == "f" else np.int64)
    np.cumsum(values, out=sums[1:])
    return sums[bounds[1:]] - sums[bounds[:-1]]


def owners(bounds: np.ndarray) -> np.ndarray:
    """For each item, the number of the text it belongs to."""
    return np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))


def covered(first: np.ndarray, length: int, n: int) -> np.ndarray:
    """Which of ``n`` items lie in a window of ``length`` items starting at any of ``first``."""
    steps = np.zeros(n + 1, dtype=np.int64)
    np.add.at(steps, first, 1)
    np.add.at(steps, np.minimum(first + length, n), -1)
    return np.cumsum(steps[:-1]) > 0
