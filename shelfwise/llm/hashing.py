"""64-bit hashes of words and word shingles, computed on whole Arrow text buffers."""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa

BASE = 0x9E3779B97F4A7C15 | 1
SLICE_BYTES = 1 << 17

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_SPACE = np.zeros(256, dtype=bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits (a bijection)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


@cache
def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, dtype=np.uint64)
    out[0] = 1
    return np.cumprod(out)


def _powers_of(base: int, n: int) -> np.ndarray:
    return _powers(base, max(SLICE_BYTES * 2, 1 << int(n).bit_length()))


def word_places(column: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The bytes of a text column, where its words start and end in them, and where each row's words begin.

    Words are runs of characters other than space, tab and line breaks. NULL and empty texts have
    no words. The last array has one entry more than the column has rows.
    """
    column = column.cast(pa.large_binary()).fill_null(b"")
    offsets = np.frombuffer(column.buffers()[1], dtype=np.int64)[column.offset : column.offset + len(column) + 1]
    first, last = int(offsets[0]), int(offsets[-1])
    if first == last:
        none = np.zeros(0, dtype=np.int64)
        return np.zeros(0, dtype=np.uint8), none, none, np.zeros(len(column) + 1, dtype=np.int64)
    data = np.frombuffer(column.buffers()[2], dtype=np.uint8)[first:last]
    bounds = offsets - first
    inside = ~_SPACE[data]
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    texts = bounds[:-1][bounds[:-1] < len(data)]
    begins[texts] = inside[texts]
    starts = np.flatnonzero(begins)
    ends = inside.copy()
    ends[:-1] &= ~inside[1:] | begins[1:]
    return data, starts, np.flatnonzero(ends) + 1, np.searchsorted(starts, bounds)


def hashes_at(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hashes of the words between the given places, with A-Z in lower case."""
    hashes = np.empty(len(starts), dtype=np.uint64)
    at = 0
    while at < len(starts):
        until = max(at + 1, int(np.searchsorted(ends, starts[at] + SLICE_BYTES, side="right")))
        begin, end = starts[at], ends[until - 1]
        values = _LOWER[data[begin:end]].astype(np.uint64) + np.uint64(1)
        sums = np.zeros(len(values) + 1, dtype=np.uint64)
        np.cumsum(values * _powers_of(BASE, len(values))[: len(values)], out=sums[1:])
        own = starts[at:until] - begin
        inverse = _powers_of(pow(BASE, -1, 1 << 64), len(values))
        hashes[at:until] = (sums[ends[at:until] - begin] - sums[own]) * inverse[own]
        at = until
    return mix(hashes)


def word_hashes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words of a text column, and where each row's words begin (see `word_places`)."""
    data, starts, ends, at = word_places(column)
    return hashes_at(data, starts, ends), at


def shingle_sets(column: pa.Array, words: int) -> Iterator[np.ndarray]:
    """For each row, the sorted distinct hashes of its runs of `words` words.

    A text with fewer words has its whole word sequence as its only run; one without words has none.
    """
    hashes, at = word_hashes(column)
    for i in range(len(column)):
        own = hashes[at[i] : at[i + 1]]
        if not len(own):
            yield own
            continue
        size = min(words, len(own))
        runs = np.full(len(own) - size + 1, size, dtype=np.uint64)
        for k in range(size):
            runs = mix(runs * np.uint64(BASE) + own[k : len(own) - size + 1 + k])
        yield np.unique(runs)


def list_column(parts: list[np.ndarray], kind: pa.DataType) -> pa.Array:
    """An Arrow list column from one array for each row."""
    offsets = np.concatenate([[0], np.cumsum([len(p) for p in parts])]).astype(np.int32)
    values = np.concatenate(parts) if parts else np.zeros(0)
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(values, type=kind))
