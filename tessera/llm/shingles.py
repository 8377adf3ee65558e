"""Word shingles of a text as sorted 64-bit hashes, and their min-hash sketch."""

from __future__ import annotations

import numpy as np
import xxhash

_MIX = np.uint64(0x9E3779B97F4A7C15)
_MIX2 = np.uint64(0xD6E8FEB86659FD93)
_HALF = np.uint64(32)


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit values over all others."""
    h = (h ^ (h >> _HALF)) * _MIX2
    h = (h ^ (h >> _HALF)) * _MIX2
    return h ^ (h >> _HALF)


def shingle_hashes(text: str | None, size: int) -> np.ndarray:
    """Sorted distinct hashes of the runs of ``size`` words of a text.

    Words are runs without ASCII white space, compared with A-Z in lower case.
    A text of fewer words has one shingle, the whole sequence; one without
    words has none.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return np.empty(0, np.uint64)
    h = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))
    size = min(size, len(words))
    last = len(words) - size + 1
    out = np.full(last, size, np.uint64)
    for i in range(size):
        out = mix(out * _MIX + h[i:i + last])
    return np.unique(out)


class Sketcher:
    """One-permutation min-hash with optimal densification, cut into bands.

    The hash range is split into ``bands * rows`` bins, and a bin's value is the
    smallest hash in it.  An empty bin takes the value of the first filled bin
    in a random order of its own, which keeps the chance that two sets agree in
    any bin at their Jaccard similarity, for sets of one shingle as well.
    """

    def __init__(self, bands: int, rows: int):
        self.bands, self.rows, bins = bands, rows, bands * rows
        self._bins = np.uint64(bins)
        self._order = np.random.default_rng(7).random((bins, bins), dtype=np.float32)
        self._band = np.arange(bands, dtype=np.uint64)

    def band_keys(self, hashes: np.ndarray) -> np.ndarray:
        """A 64-bit key for each band; equal keys make two sets candidates."""
        bins = ((hashes >> _HALF) * self._bins) >> _HALF  # rises with the hash
        filled, first = np.unique(bins, return_index=True)
        sketch = np.zeros(int(self._bins), np.uint64)
        sketch[filled] = hashes[first]
        if len(filled) < len(sketch):
            empty = np.ones(len(sketch), bool)
            empty[filled] = False
            donors = self._order[np.ix_(empty, ~empty)].argmin(1)
            sketch[empty] = hashes[first][donors]
        key = self._band
        for column in sketch.reshape(self.bands, self.rows).T:
            key = mix(key * _MIX + column)
        return key.view(np.int64)
