"""Words of whole text columns as numpy arrays of 64-bit hashes.

A word is a run of bytes other than ASCII white space.  A hash is a polynomial
over the word's bytes, taken from one running sum per slice of texts, so no
Python object is made per word.  A text costs about 50 bytes of memory per
byte while it is worked on; slices hold whole texts of about a megabyte.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 1 << 20
BASE = 0x9E3779B97F4A7C15
INVERSE = pow(BASE, -1, 1 << 64)

SPACE = np.zeros(256, bool)
SPACE[[0x20, *range(0x09, 0x0E)]] = True
BYTE_VALUES = np.random.default_rng(20240229).integers(1, 1 << 63, 256, dtype=np.uint64)
FOLDED_VALUES = BYTE_VALUES.copy()
FOLDED_VALUES[ord("A"):ord("Z") + 1] = BYTE_VALUES[ord("a"):ord("z") + 1]

_powers: dict[str, np.ndarray] = {}


def powers(name: str, base: int, n: int) -> np.ndarray:
    """``base`` to the powers 0 .. n-1, modulo 2**64; kept between calls unless very long."""
    known = _powers.get(name)
    if known is None or len(known) < n:
        known = np.full(max(n, 1024), base, np.uint64)
        known[0] = 1
        known = np.multiply.accumulate(known)
        if n <= 4 * SLICE_BYTES:
            _powers[name] = known
    return known[:n]


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the entropy of every value over all its bits."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def span_hashes(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash of each run ``values[start:end]``, equal for equal runs wherever they lie."""
    sums = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * powers("up", BASE, len(values)), out=sums[1:])
    return mix((sums[ends] - sums[starts]) * powers("down", INVERSE, len(values) + 1)[starts])


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of a text column, and where each text starts and the last ends; null is empty."""
    column = pc.fill_null(column, "").cast(pa.large_string())
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset:column.offset + len(column) + 1]
    data = column.buffers()[2]
    data = np.frombuffer(data, np.uint8) if data else np.empty(0, np.uint8)
    return data[offsets[0]:offsets[-1]], offsets - offsets[0]


def slices(batches: Iterator[pa.RecordBatch], column: str, size: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """The same rows in batches whose texts take about ``size`` bytes; a longer text comes alone."""
    for batch in batches:
        _, offsets = text_bytes(batch.column(column))
        at = 0
        while at < batch.num_rows:
            end = int(np.searchsorted(offsets, offsets[at] + size, "right")) - 1
            end = min(max(end, at + 1), batch.num_rows)
            yield batch.slice(at, end - at)
            at = end


@dataclass
class Words:
    """Words of a slice of texts: text i has the words ``bounds[i]:bounds[i+1]``."""

    hashes: np.ndarray
    bounds: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    data: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.bounds)

    def window_starts(self, size: int) -> np.ndarray:
        """First words of all runs of ``size`` words that stay within one text."""
        text_end = np.repeat(self.bounds[1:], self.counts)
        return np.flatnonzero(np.arange(len(self.hashes)) + size <= text_end)

    def shingles(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """Hashes of all runs of ``size`` words, and the bounds of each text's.

        A text with fewer words has one shingle of them all; one without words has none.
        """
        counts = self.counts
        first = self.window_starts(size)
        last = first + size
        short = np.flatnonzero((counts > 0) & (counts < size))
        if len(short):
            at = np.searchsorted(first, self.bounds[short])
            first = np.insert(first, at, self.bounds[short])
            last = np.insert(last, at, self.bounds[short + 1])
        per_text = np.where(counts >= size, counts - size + 1, counts > 0)
        return span_hashes(self.hashes, first, last), np.concatenate([[0], np.cumsum(per_text)])


def split_words(column: pa.Array, fold_case: bool = False) -> Words:
    """Words of every text, with A-Z read as a-z if ``fold_case``."""
    data, offsets = text_bytes(column)
    n = len(data)
    if not n:
        none = np.empty(0, np.int64)
        return Words(none.astype(np.uint64), np.zeros(len(column) + 1, np.int64), none, none, data)
    inside = ~SPACE[data]
    before, after = np.ones(n, bool), np.ones(n, bool)
    before[1:], after[:-1] = ~inside[:-1], ~inside[1:]
    before[offsets[offsets < n]] = True
    after[offsets[offsets > 0] - 1] = True
    starts, ends = np.flatnonzero(inside & before), np.flatnonzero(inside & after) + 1
    hashes = span_hashes((FOLDED_VALUES if fold_case else BYTE_VALUES)[data], starts, ends)
    return Words(hashes, np.searchsorted(starts, offsets), starts, ends, data)
