"""Words of whole Arrow text columns as arrays: byte spans and 64-bit hashes.

A worker gets texts as Arrow batches, whose bytes lie in one buffer. Splitting
and hashing that buffer with array operations handles all texts of a slice at
once, without a Python object per word.

Two sequences of words are taken as equal when their 64-bit hashes are equal.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 2 << 20

_PRIME = np.uint64(0x9E3779B97F4A7C15)


def _byte_table(separators: np.ndarray, lower_ascii: bool) -> np.ndarray:
    """A random 64-bit value for each byte, 0 for separators."""
    table = np.random.default_rng(20200801).integers(1, 2**64, 256, dtype=np.uint64)
    if lower_ascii:
        table[65:91] = table[97:123]
    table[separators] = 0
    return table


def _white_space() -> np.ndarray:
    found = np.zeros(256, bool)
    found[[0x20, *range(0x09, 0x0E)]] = True
    return found


def _not_alphanumeric() -> np.ndarray:
    found = np.ones(256, bool)
    found[[*range(48, 58), *range(65, 91), *range(97, 123), *range(128, 256)]] = False
    return found


WHITE_SPACE = _white_space()
NOT_ALPHANUMERIC = _not_alphanumeric()


def mix(values: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def _powers(base: np.uint64, n: int) -> np.ndarray:
    powers = np.full(n, base, np.uint64)
    powers[:1] = 1
    return np.cumprod(powers, dtype=np.uint64)


def text_slices(texts: pa.Array | pa.ChunkedArray, max_bytes: int = SLICE_BYTES, max_rows: int = 1 << 16) -> Iterator[tuple[int, int]]:
    """Row ranges of at most ``max_rows`` whose texts have ``max_bytes`` bytes together at most, or of one row."""
    sizes = pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False) if len(texts) else []
    ends = np.cumsum(sizes, dtype=np.int64)
    start = 0
    while start < len(ends):
        before = ends[start - 1] if start else 0
        end = max(start + 1, min(start + max_rows, int(np.searchsorted(ends, before + max_bytes, "right"))))
        yield start, end
        start = end


def text_buffer(texts: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts and the offset where each begins, plus the end; null counts as empty."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = texts.cast(pa.large_binary())
    if texts.null_count:
        texts = pc.fill_null(texts, b"")
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    if not len(texts):
        return np.empty(0, np.uint8), np.zeros(1, np.int64)
    data = texts.buffers()[2]
    data = np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]] if data is not None else np.empty(0, np.uint8)
    return data, offsets - offsets[0]


@dataclass
class Words:
    """Words of several texts in order.

    ``first[d]`` to ``first[d + 1]`` are the words of text ``d``; ``start`` and
    ``end`` are byte offsets in ``data``.
    """

    data: np.ndarray
    first: np.ndarray
    start: np.ndarray
    end: np.ndarray
    hash: np.ndarray

    @classmethod
    def of_hashes(cls, texts: list[np.ndarray]) -> Words:
        """Texts given by the hashes of their words, without bytes."""
        none = np.empty(0, np.int64)
        return cls(np.empty(0, np.uint8), np.cumsum([0, *map(len, texts)]), none, none, np.concatenate(texts))

    @property
    def text(self) -> np.ndarray:
        """The text that each word belongs to."""
        return np.repeat(np.arange(len(self.first) - 1), np.diff(self.first))

    def windows(self, length: int) -> tuple[np.ndarray, np.ndarray]:
        """First word and hash of every window of ``length`` consecutive words of one text."""
        n = len(self.hash)
        if n < length:
            return np.empty(0, np.int64), np.empty(0, np.uint64)
        left = np.repeat(self.first[1:], np.diff(self.first)) - np.arange(n)
        at = np.flatnonzero(left >= length)
        sums = np.zeros(n + 1, np.uint64)
        np.cumsum(self.hash * _powers(_PRIME, n), dtype=np.uint64, out=sums[1:])
        inverse = np.uint64(pow(int(_PRIME), -1, 2**64))
        return at, mix((sums[at + length] - sums[at]) * _powers(inverse, n)[at])


def split_words(texts: pa.Array | pa.ChunkedArray, separators: np.ndarray = WHITE_SPACE, lower_ascii: bool = False) -> Words:
    """Maximal runs of bytes other than ``separators`` in each text, with their hashes."""
    data, offsets = text_buffer(texts)
    inside = ~separators[data]
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    ends = inside.copy()
    ends[:-1] &= ~inside[1:]
    borders = offsets[(offsets > 0) & (offsets < len(data))]
    begins[borders] = inside[borders]
    ends[borders - 1] = inside[borders - 1]
    start = np.flatnonzero(begins)
    end = np.flatnonzero(ends) + 1
    first = np.searchsorted(start, offsets)
    if not len(start):
        return Words(data, first, start, end, np.empty(0, np.uint64))
    sizes = np.diff(start, append=len(data))
    place = np.arange(start[0], len(data)) - np.repeat(start, sizes)
    values = _byte_table(separators, lower_ascii)[data[start[0] :]] * _powers(_PRIME, int(sizes.max()))[place]
    return Words(data, first, start, end, mix(np.add.reduceat(values, start - start[0])))
