"""Words of many texts at once, as numpy arrays over an Arrow column's UTF-8 bytes.

A text of any length costs a few passes over its bytes; no Python object is
made per word.  Batches are cut into slices of bounded size, so memory
follows the longest single text, not the batch.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

SLICE_BYTES = 2 << 20
_ODD = np.uint64(0x9E3779B97F4A7C15)
_ODD_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))
_BYTES = np.arange(256)

#: Space, tab, line feed, vertical tab, form feed, carriage return.
WHITE = np.isin(_BYTES, [32, 9, 10, 11, 12, 13])
#: Every ASCII character that is neither a letter nor a digit.
NOT_ALNUM = (_BYTES < 128) & ~np.array([chr(c).isalnum() for c in _BYTES])
NEWLINE = _BYTES == 10

_AS_IS = np.random.default_rng(20).integers(1, 1 << 63, 256, dtype=np.uint64)
_LOWERED = _AS_IS.copy()
_LOWERED[65:91] = _AS_IS[97:123]
_powers = {"up": np.ones(1, np.uint64), "down": np.ones(1, np.uint64)}


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit values over all bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _power(which: str, base: np.uint64, n: int) -> np.ndarray:
    if len(_powers[which]) < n:
        steps = np.full(max(n, SLICE_BYTES + 1), base)
        steps[0] = 1
        _powers[which] = np.multiply.accumulate(steps)
    return _powers[which][:n]


@dataclass
class Texts:
    """UTF-8 bytes of some texts, one after the other; text i is data[bounds[i]:bounds[i + 1]]."""

    data: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, column: pa.Array) -> Texts:
        """Null texts count as empty."""
        column = column.cast(pa.large_string()).fill_null("")
        _, offsets, data = column.buffers()
        bounds = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
        data = np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]]
        return cls(data, bounds - bounds[0])

    def count(self, member: np.ndarray) -> np.ndarray:
        """Per text, the bytes for which the 256-entry table ``member`` (or a mask over the data) is true."""
        mask = member[self.data] if len(member) == 256 and len(self.data) != 256 else member
        running = np.concatenate(([0], np.cumsum(mask, dtype=np.int64)))
        return np.diff(running[self.bounds])

    def pieces(self, separators: np.ndarray, lower: bool) -> Pieces:
        """Longest runs without separators; a run never crosses from one text into the next."""
        inside = ~separators[self.data]
        first = np.zeros(len(inside) + 1, bool)
        first[self.bounds] = True
        before = np.concatenate(([False], inside[:-1])) if len(inside) else inside
        after = np.concatenate((inside[1:], [False])) if len(inside) else inside
        starts = np.flatnonzero(inside & (~before | first[:-1]))
        ends = np.flatnonzero(inside & (~after | first[1:])) + 1
        values = (_LOWERED if lower else _AS_IS)[self.data]
        sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(values * _power("up", _ODD, len(values)))))
        hashes = mix((sums[ends] - sums[starts]) * _power("down", _ODD_INVERSE, len(values) + 1)[starts])
        return Pieces(hashes, np.searchsorted(starts, self.bounds), starts, ends)


@dataclass
class Pieces:
    """Hashes of the words (or lines) of some texts; those of text i are at bounds[i]:bounds[i + 1]."""

    hashes: np.ndarray
    bounds: np.ndarray
    starts: np.ndarray
    ends: np.ndarray

    def text_of(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.bounds) - 1), np.diff(self.bounds))

    def windows(self, size: int) -> np.ndarray:
        """Hash of the ``size`` pieces from each position on; positions near a text's end are not meaningful."""
        n = len(self.hashes) - size + 1
        if n <= 0:
            return np.zeros(0, np.uint64)
        value = np.zeros(n, np.uint64)
        for k in range(size):
            value = (value + self.hashes[k : k + n]) * _ODD
        return mix(value)


def shingle_sets(texts: Texts, size: int) -> list[np.ndarray]:
    """Per text, the sorted distinct hashes of its ``size``-word shingles in lower case (A-Z).

    A text with fewer words has its whole sequence as the only element; a text
    without words has none.
    """
    words = texts.pieces(WHITE, lower=True)
    windows = words.windows(size)
    sets = []
    for a, b in zip(words.bounds[:-1], words.bounds[1:]):
        if b - a >= size:
            items = np.sort(windows[a : b - size + 1])
            sets.append(items[np.append(True, items[1:] != items[:-1])])
        elif b > a:
            value = np.array([b - a], np.uint64)
            for h in words.hashes[a:b]:
                value = (value + h) * _ODD
            sets.append(mix(value))
        else:
            sets.append(np.zeros(0, np.uint64))
    return sets


def column_slices(texts: pa.Array, slice_bytes: int = SLICE_BYTES) -> Iterator[pa.Array]:
    """The same texts in arrays of about ``slice_bytes``, and at least one text."""
    start = held = 0
    for i, size in enumerate(np.diff(Texts.of(texts).bounds)):
        if held and held + size > slice_bytes:
            yield texts.slice(start, i - start)
            start, held = i, 0
        held += int(size) + 1
    if start < len(texts):
        yield texts.slice(start)


def text_slices(batches: Iterator[pa.RecordBatch], column: str = "text") -> Iterator[pa.RecordBatch]:
    """The same rows in batches of about SLICE_BYTES of text, and at least one row."""
    for batch in batches:
        start = 0
        for part in column_slices(batch.column(column)):
            yield batch.slice(start, len(part))
            start += len(part)
