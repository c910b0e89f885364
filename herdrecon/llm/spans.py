"""Word hashes and rolling span hashes of many texts at once, on Arrow and numpy arrays.

A batch of texts is split into words (runs of anything but the ASCII blanks), the words are hashed
once per distinct word, and every span of words gets a 128-bit hash from prefix sums. All arithmetic
is modulo 2^64.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

_BASES = (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4D)
_BASES_INVERSE = tuple(pow(b, -1, 1 << 64) for b in _BASES)


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """All words of all texts in order, and the offsets of each text's words. A null text has none."""
    parts = pc.ascii_split_whitespace(pc.fill_null(texts.cast(pa.large_string()), ""))
    words, ends = parts.flatten(), parts.offsets.to_numpy()
    full = pc.greater(pc.binary_length(words), 0)
    before = np.concatenate(([0], np.cumsum(full.to_numpy(zero_copy_only=False))))
    return words.filter(full), before[ends - ends[0]]


def hash_words(words: pa.Array) -> np.ndarray:
    """A 64-bit hash of each word, computed once per distinct word."""
    coded = words.dictionary_encode()
    digest = xxhash.xxh3_64_intdigest
    known = np.fromiter((digest(w) for w in coded.dictionary.to_pylist()), np.uint64, len(coded.dictionary))
    return known[coded.indices.to_numpy()] if len(known) else np.zeros(0, np.uint64)


class SpanHashes:
    """128-bit hashes of any spans ``[start, end)`` of a sequence of hashed words."""

    def __init__(self, hashed: np.ndarray):
        self._sums, self._back = [], []
        for base, inverse, values in zip(_BASES, _BASES_INVERSE, (hashed, mixed(hashed)), strict=True):
            sums = np.zeros(len(hashed) + 1, np.uint64)
            np.cumsum(values * self._powers(base, len(hashed)), out=sums[1:])
            self._sums.append(sums)
            self._back.append(self._powers(inverse, len(hashed) + 1))

    @staticmethod
    def _powers(base: int, n: int) -> np.ndarray:
        steps = np.full(n, base, np.uint64)
        steps[:1] = 1
        return np.multiply.accumulate(steps)

    def of(self, start: np.ndarray, end: np.ndarray, part: int) -> np.ndarray:
        sums = self._sums[part]
        return mixed((sums[end] - sums[start]) * self._back[part][start])


def sliding_least(x: np.ndarray, width: int) -> np.ndarray:
    """The least of each ``width`` consecutive values."""
    reach = 1
    while reach * 2 <= width:
        x = np.minimum(x[:-reach], x[reach:])
        reach *= 2
    return np.minimum(x[:len(x) - (width - reach)], x[width - reach:])
