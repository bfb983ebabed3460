"""Words of whole Arrow string columns as numpy arrays, without a Python object per word."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

# Bytes of text worked on at once, few enough for the processor's cache; one longer text is still taken whole.
CHUNK_BYTES = 256 << 10

_rng = np.random.default_rng(7)
BYTE_VALUES = _rng.integers(1, 2**64, 256, dtype=np.uint64)
_BASE = np.uint64(0xD6E8FEB86659FD93)
_BASE_INVERSE = np.uint64(pow(int(_BASE), -1, 2**64))
WHITE_SPACE = np.zeros(256, bool)
WHITE_SPACE[[0x20, *range(0x09, 0x0E)]] = True
_powers = {}


def _power(base: np.uint64, n: int) -> np.ndarray:
    """``base ** i`` modulo 2**64 for i below ``n``."""
    known = _powers.get(base)
    if known is None or len(known) < n:
        steps = np.full(max(n, CHUNK_BYTES), base, np.uint64)
        steps[0] = 1
        known = _powers[base] = np.multiply.accumulate(steps)
    return known[:n]


def mixed(h: np.ndarray) -> np.ndarray:
    """Spread every bit of the hashes over all others."""
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0x9FB21C651E98DF25)
    h = (h ^ (h >> np.uint64(29))) * np.uint64(0xA24BAED4963EE407)
    return h ^ (h >> np.uint64(32))


def span_hashes(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash of ``values[start:end]`` for each span, by one running sum over all values."""
    n = len(values)
    sums = np.zeros(n + 1, np.uint64)
    np.cumsum(values * _power(_BASE, n), out=sums[1:])
    return mixed((sums[ends] - sums[starts]) * _power(_BASE_INVERSE, n + 1)[starts])


@dataclass
class Words:
    """Words of a run of texts.  ``doc`` is each word's row; ``first`` each row's first word.

    ``bounds`` says where in ``data`` each row's bytes start, and where the last row's end.
    """

    rows: slice
    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    doc: np.ndarray
    first: np.ndarray
    bounds: np.ndarray

    def hashes(self) -> np.ndarray:
        return span_hashes(BYTE_VALUES[self.data], self.starts, self.ends)

    def pieces(self, size: int) -> Words:
        """The words cut into pieces of at most ``size`` bytes."""
        counts = -(-(self.ends - self.starts) // size)
        word = np.repeat(np.arange(len(counts)), counts)
        nth = np.arange(len(word)) - np.repeat(np.cumsum(counts) - counts, counts)
        starts = self.starts[word] + nth * size
        doc = self.doc[word]
        return Words(
            self.rows, self.data, starts, np.minimum(starts + size, self.ends[word]), doc,
            np.searchsorted(doc, np.arange(len(self.first))), self.bounds,
        )


def find_words(texts: pa.Array) -> Iterator[Words]:
    """Runs of non-white-space bytes of each text; white space is space and 0x09 to 0x0D."""
    texts = texts.cast(pa.large_string())
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    # An array of empty strings may have no data buffer.
    whole = np.frombuffer(texts.buffers()[2] or b"", np.uint8)
    row = 0
    while row < len(texts):
        stop = int(np.searchsorted(offsets, offsets[row] + CHUNK_BYTES, "right")) - 1
        stop = min(max(stop, row + 1), len(texts))
        data = whole[offsets[row] : offsets[stop]]
        bounds = offsets[row : stop + 1] - offsets[row]
        word = np.zeros(len(data) + 1, bool)
        word[:-1] = ~WHITE_SPACE[data]
        before = np.zeros(len(data) + 1, bool)
        before[1:] = word[:-1]
        before[bounds] = False
        starts = np.flatnonzero(word & ~before)
        after = word.copy()
        after[bounds] = False
        ends = np.flatnonzero(word[:-1] & ~after[1:]) + 1
        doc = np.searchsorted(bounds, starts, "right") - 1
        yield Words(slice(row, stop), data, starts, ends, doc, np.searchsorted(doc, np.arange(stop - row)), bounds)
        row = stop
