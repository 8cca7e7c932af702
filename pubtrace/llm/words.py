"""Array operations on Arrow text columns: words, word hashes and shingles of many texts at once.

Texts are handled as the UTF-8 bytes of an Arrow column, in slices of about ``SLICE_BYTES``, so the
memory of a task is bounded by its longest text rather than by its number of rows. Words are maximal
runs of characters other than space and the control characters U+0009 to U+000D.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa

SLICE_BYTES = 1 << 18
_SPACE = np.zeros(256, bool)
_SPACE[[32, *range(9, 14)]] = True
_RANDOM = np.random.default_rng(20_241)
_BYTE = _RANDOM.integers(1, 2**64, 256, dtype=np.uint64)
_FOLDED = _BYTE.copy()
_FOLDED[65:91] = _BYTE[97:123]
_STEPS = _RANDOM.integers(1, 2**63, 64, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_BASE = 0x9E3779B97F4A7C15
_powers: dict[str, np.ndarray] = {}


def _power(kind: str, n: int) -> np.ndarray:
    """The first ``n`` powers modulo 2**64 of an odd base (``up``) or of its inverse (``down``)."""
    have = _powers.get(kind)
    if have is None or len(have) < n:
        base = _BASE if kind == "up" else pow(_BASE, -1, 2**64)
        out = np.full(max(n, SLICE_BYTES * 2), base, np.uint64)
        out[0] = 1
        _powers[kind] = have = np.multiply.accumulate(out)
    return have[:n]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values, so that any part of the result serves as a hash."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


@dataclass
class Texts:
    """Consecutive texts: their first row, joined bytes, and where each text begins and ends."""

    row: int
    data: np.ndarray
    bounds: np.ndarray

    def __len__(self) -> int:
        return len(self.bounds) - 1

    def count(self, marked: np.ndarray) -> np.ndarray:
        """Per text, the number of marked bytes."""
        sums = np.concatenate([[0], np.cumsum(marked)])
        return sums[self.bounds[1:]] - sums[self.bounds[:-1]]

    @cached_property
    def inside(self) -> np.ndarray:
        """Whether each byte belongs to a word."""
        return ~_SPACE[self.data]

    @cached_property
    def _edges(self) -> tuple[np.ndarray, np.ndarray]:
        inside = np.zeros(len(self.data) + 1, bool)
        inside[:-1] = self.inside
        before = np.concatenate([[False], inside[:-1]])
        cut = self.bounds
        starts = inside & ~before
        starts[cut] = inside[cut]
        ends = ~inside & before
        ends[cut] = before[cut]
        return np.flatnonzero(starts), np.flatnonzero(ends)

    @property
    def starts(self) -> np.ndarray:
        """First byte of each word."""
        return self._edges[0]

    @property
    def ends(self) -> np.ndarray:
        """Byte after each word."""
        return self._edges[1]

    @cached_property
    def text_of(self) -> np.ndarray:
        """The text (from 0) that holds each word."""
        return np.searchsorted(self.bounds, self.starts, "right") - 1

    def hashes(self, fold_case: bool = False) -> np.ndarray:
        """A 64-bit hash of each word; with ``fold_case``, a-z and A-Z count as equal."""
        return self.hashes_between(self.starts, self.ends, fold_case)

    def hashes_between(self, starts: np.ndarray, ends: np.ndarray, fold_case: bool = False) -> np.ndarray:
        """A 64-bit hash of the bytes from each start to its end."""
        n = len(self.data)
        sums = np.zeros(n + 1, np.uint64)
        np.cumsum((_FOLDED if fold_case else _BYTE)[self.data] * _power("up", n), out=sums[1:])
        return mix((sums[ends] - sums[starts]) * _power("down", n + 1)[starts])

    def shingles(self, hashes: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
        """Hashes of every ``size`` consecutive words of one text, and the first word of each."""
        n = len(hashes) - size + 1
        if n <= 0:
            return np.zeros(0, np.uint64), np.zeros(0, np.int64)
        first = np.flatnonzero(self.text_of[:n] == self.text_of[size - 1:])
        joined = np.zeros(n, np.uint64)
        for k in range(size):
            joined += hashes[k:k + n] * _STEPS[k]
        return mix(joined[first]), first


def slices(column: pa.Array, most: int = SLICE_BYTES) -> Iterator[Texts]:
    """Split an Arrow text column into runs of whole texts of about ``most`` bytes; null counts as empty."""
    if column.null_count:
        column = column.fill_null("")
    if not len(column):
        return
    wide = pa.types.is_large_string(column.type) or pa.types.is_large_binary(column.type)
    _, places, content = column.buffers()
    bounds = np.frombuffer(places, np.int64 if wide else np.int32)[column.offset:column.offset + len(column) + 1].astype(np.int64)
    data = np.frombuffer(content, np.uint8) if content is not None else np.zeros(0, np.uint8)
    row = 0
    while row < len(column):
        end = max(row + 1, int(np.searchsorted(bounds, bounds[row] + most, "right")) - 1)
        yield Texts(row, data[bounds[row]:bounds[end]], bounds[row:end + 1] - bounds[row])
        row = end
