"""Words of many texts at once, as numpy arrays over Arrow's own string buffers.

A word is a run of bytes other than space and ``\\t``-``\\r``.  Words, lines and word windows are
compared by 64-bit hashes: sums of random byte values times powers of an odd number, so that a span's
hash comes from two prefix sums and no Python object is made for a word.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

U64 = np.uint64
SPACE = np.zeros(256, bool)
SPACE[[9, 10, 11, 12, 13, 32]] = True
_BASE = 0x9E3779B97F4A7C15


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values; a bijection."""
    x = (x ^ (x >> U64(30))) * U64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> U64(27))) * U64(0x94D049BB133111EB)
    return x ^ (x >> U64(31))


_EXACT = mix(np.arange(1, 257, dtype=U64) * U64(_BASE))
_FOLDED = _EXACT.copy()
_FOLDED[65:91] = _EXACT[97:123]  # A-Z count as a-z


@lru_cache(maxsize=1)
def _powers_upto(n: int) -> tuple[np.ndarray, np.ndarray]:
    def table(base: int) -> np.ndarray:
        out = np.full(n, base, U64)
        out[0] = 1
        return np.cumprod(out, dtype=U64)

    return table(_BASE), table(pow(_BASE, -1, 1 << 64))


def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    return _powers_upto(1 << max(21, int(n).bit_length()))


class TextChunk:
    """Some whole texts: their bytes in one array, and where each text begins and ends in it."""

    def __init__(self, first: int, data: np.ndarray, offsets: np.ndarray) -> None:
        self.first, self.data, self.offsets = first, data, offsets
        self.n_texts = len(offsets) - 1
        self.starts, self.ends = self._runs(SPACE[data])
        self.text_of = np.searchsorted(offsets, self.starts, "right") - 1
        self.n_words = np.bincount(self.text_of, minlength=self.n_texts)

    def _runs(self, gap: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Starts and ends of the runs of bytes that are no gap; none runs on into the next text."""
        if not len(gap):
            return np.empty(0, np.int64), np.empty(0, np.int64)
        inner = self.offsets[(self.offsets > 0) & (self.offsets < len(gap))]
        before, after = np.empty(len(gap), bool), np.empty(len(gap), bool)
        before[0], before[1:] = True, gap[:-1]
        after[-1], after[:-1] = True, gap[1:]
        before[inner], after[inner - 1] = True, True
        return np.flatnonzero(~gap & before), np.flatnonzero(~gap & after) + 1

    def count(self, flags: np.ndarray) -> np.ndarray:
        """How many bytes of each text are flagged."""
        total = np.concatenate(([0], np.cumsum(flags, dtype=np.int64)))
        return total[self.offsets[1:]] - total[self.offsets[:-1]]

    def hashes(self, starts: np.ndarray, ends: np.ndarray, fold_case: bool) -> np.ndarray:
        """A 64-bit hash of each span; with ``fold_case``, A-Z count as a-z."""
        power, inverse = _powers(len(self.data) + 1)
        values = (_FOLDED if fold_case else _EXACT)[self.data] * power[: len(self.data)]
        total = np.concatenate((np.zeros(1, U64), np.cumsum(values, dtype=U64)))
        return mix((total[ends] - total[starts]) * inverse[starts])

    def words(self, fold_case: bool = True) -> np.ndarray:
        return self.hashes(self.starts, self.ends, fold_case)

    def lines(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Starts, ends and text numbers of the ``\\n``-separated lines that hold a word."""
        starts, ends = self._runs(self.data == 10)
        filled = np.searchsorted(self.starts, ends) > np.searchsorted(self.starts, starts)
        starts, ends = starts[filled], ends[filled]
        return starts, ends, np.searchsorted(self.offsets, starts, "right") - 1


def chunks(texts: pa.Array, size: int = 1 << 20) -> Iterator[TextChunk]:
    """Whole texts in chunks of about ``size`` bytes; a longer text is a chunk of its own.  Null counts as empty."""
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    if not len(texts):
        return
    _, where, data = texts.buffers()
    offsets = np.frombuffer(where, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.empty(0, np.uint8)
    first = 0
    while first < len(texts):
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + size, "right")) - 1)
        last = min(last, len(texts))
        yield TextChunk(first, data[offsets[first] : offsets[last]], offsets[first : last + 1] - offsets[first])
        first = last


def windows(words: np.ndarray, width: int) -> np.ndarray:
    """A hash of every ``width`` consecutive words."""
    n = len(words) - width + 1
    if n <= 0:
        return np.empty(0, U64)
    out = np.zeros(n, U64)
    for k in range(width):
        out = (out ^ words[k : k + n]) * U64(_BASE)
        out ^= out >> U64(29)
    return mix(out)


def repeats(keys: np.ndarray, groups: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Flags of the entries whose key occurs elsewhere in their group, and of those equal to an earlier one."""
    order = np.argsort(mix(keys ^ mix(groups.astype(U64) + U64(1))), kind="stable")
    k, g = keys[order], groups[order]
    same = (k[1:] == k[:-1]) & (g[1:] == g[:-1])
    later, twice = np.zeros(len(keys), bool), np.zeros(len(keys), bool)
    later[order[1:][same]] = True
    twice[order[1:][same]] = True
    twice[order[:-1][same]] = True
    return twice, later
