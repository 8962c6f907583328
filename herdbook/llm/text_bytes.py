"""Texts of an Arrow batch as byte arrays, so that tasks can scan them with numpy instead of character loops.

Positions are byte offsets in UTF-8. Long texts are hashed in slices, so working memory stays near the size of
the text itself.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa

SLICE = 1 << 20
SPACES = np.zeros(256, dtype=bool)
SPACES[[0x20, *range(0x09, 0x0E)]] = True
LOWER = np.arange(256, dtype=np.uint8)
LOWER[ord("A"):ord("Z") + 1] += 32
_BYTE_VALUES = np.random.default_rng(20240607).integers(1, 2**63, 256, dtype=np.uint64)
_BASE = np.uint64(0x9E3779B97F4A7C15)
_BASE_INVERSE = np.uint64(pow(int(_BASE), -1, 2**64))


def text_groups(column: pa.Array, limit: int = 2 << 20) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Runs of consecutive texts of at most ``limit`` bytes together (or one longer text).

    Yields (index of the first text, their bytes, offsets of each text in these bytes with the end as last). Null
    texts count as empty.
    """
    texts = column.fill_null("") if column.null_count else column
    texts = texts.cast(pa.large_string())
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)
    first = 0
    while first < len(texts):
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + limit, "right")) - 1)
        yield first, data[offsets[first]:offsets[last]], offsets[first:last + 1] - offsets[first]
        first = last


def mix(values: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit hashes (the finishing step of splitmix64)."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


@lru_cache(maxsize=2)
def _powers(base: int, count: int) -> np.ndarray:
    powers = np.full(count, base, dtype=np.uint64)
    powers[0] = 1
    return np.multiply.accumulate(powers)


def _size_class(count: int) -> int:
    return max(SLICE + 4096, 1 << int(count).bit_length())


def _prefix_sums(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    size = _size_class(len(data) + 1)
    sums = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum(_BYTE_VALUES[data] * _powers(int(_BASE), size)[:len(data)], out=sums[1:])
    return sums, _powers(int(_BASE_INVERSE), size)


def range_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """64-bit polynomial hashes of the byte ranges [start, end) of ``data``; equal bytes give equal hashes."""
    sums, inverse = _prefix_sums(data)
    return mix((sums[ends] - sums[starts]) * inverse[starts])


def gram_hashes(data: np.ndarray, width: int) -> tuple[np.ndarray, Callable[[np.ndarray, np.ndarray], np.ndarray]]:
    """Hashes of all strings of ``width`` bytes, and a function that hashes any ranges of the same bytes."""
    sums, inverse = _prefix_sums(data)
    return (mix((sums[width:] - sums[:-width]) * inverse[:len(data) - width + 1]),
            lambda starts, ends: mix((sums[ends] - sums[starts]) * inverse[starts]))


def word_ranges(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of all words (runs of bytes other than ASCII white space); no word spans two texts."""
    inside = np.zeros(len(data) + 1, dtype=bool)
    inside[:-1] = ~SPACES[data]
    begins = inside[:-1].copy()
    begins[1:] &= ~inside[:-2]
    heads = offsets[:-1][offsets[:-1] < len(data)]
    begins[heads] = inside[heads]
    ends = inside[:-1] & ~inside[1:]
    tails = heads[heads > 0] - 1
    ends[tails] = inside[tails]
    return np.flatnonzero(begins), np.flatnonzero(ends) + 1


def word_hashes(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every word with A-Z lower-cased, and for each text the index of its first word (with the end)."""
    starts, ends = word_ranges(data, offsets)
    hashes = np.empty(len(starts), dtype=np.uint64)
    first = 0
    while first < len(starts):
        last = max(first + 1, int(np.searchsorted(ends, starts[first] + SLICE, "right")))
        low, high = starts[first], ends[last - 1]
        hashes[first:last] = range_hashes(LOWER[data[low:high]], starts[first:last] - low, ends[first:last] - low)
        first = last
    return hashes, np.searchsorted(starts, offsets)
