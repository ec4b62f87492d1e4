"""Words and word hashes of many texts at once, for operators that run inside Arrow batches.

A word is a maximal run of characters other than space, tab, line feed, vertical tab, form
feed and carriage return. Words are hashed straight from the UTF-8 bytes with a rolling
polynomial hash, so a batch costs a few array passes and no Python object per word.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

# Bytes of text handled at once; a longer text is a slice of its own.
SLICE_BYTES = 1 << 20

_SPACE = np.zeros(256, dtype=bool)
_SPACE[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32

_BASE = 0x9E3779B97F4A7C15
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)
_SHINGLE_BASE = np.uint64(0xD6E8FEB86659FD93)


def mix(x: np.ndarray, seed: int = 0) -> np.ndarray:
    """Scramble 64-bit values so that every bit depends on every input bit."""
    x = x ^ np.uint64((seed * _BASE + 0x632BE59BD9B4E019) % (1 << 64))
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_BYTE_VALUES = mix(np.arange(256, dtype=np.uint64), 1)
_powers: dict[int, np.ndarray] = {}


def _power_table(base: int, n: int) -> np.ndarray:
    """The first ``n`` powers of ``base`` modulo 2^64, kept between calls."""
    table = _powers.get(base)
    if table is None or len(table) < n:
        table = np.full(max(n, SLICE_BYTES + 1), base, dtype=np.uint64)
        table[0] = 1
        table = np.cumprod(table, dtype=np.uint64)
        if n <= SLICE_BYTES + 1:
            _powers[base] = table
    return table[:n]


@dataclass
class Words:
    """The words of consecutive texts.

    ``starts`` and ``ends`` are byte positions in ``data``; the words of text ``i`` are
    ``bounds[i]:bounds[i + 1]``. ``summed`` holds the running byte hash that gives the hash of any
    stretch of bytes.
    """

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray
    hashes: np.ndarray
    summed: np.ndarray


def split_words(data: np.ndarray, offsets: np.ndarray, lower: bool = False) -> Words:
    """Find and hash the words of the texts that lie end to end in ``data``."""
    n = len(data)
    if lower:
        data = _LOWER[data]
    if n == 0:
        none = np.zeros(0, dtype=np.int64)
        return Words(data, none, none, np.zeros(len(offsets), dtype=np.int64), *[none.astype(np.uint64)] * 2)
    inside = ~_SPACE[data]
    cut = np.zeros(n + 1, dtype=bool)
    cut[offsets] = True
    begins = inside.copy()
    begins[1:] &= ~inside[:-1] | cut[1:n]
    stops = inside.copy()
    stops[:-1] &= ~inside[1:] | cut[1:n]
    starts = np.flatnonzero(begins)
    ends = np.flatnonzero(stops) + 1
    summed = np.zeros(n + 1, dtype=np.uint64)
    np.cumsum(_BYTE_VALUES[data] * _power_table(_BASE, n), out=summed[1:])
    hashes = mix((summed[ends] - summed[starts]) * _power_table(_BASE_INVERSE, n)[starts])
    return Words(data, starts, ends, np.searchsorted(starts, offsets), hashes, summed)


def prefix_hashes(words: Words, length: int) -> np.ndarray:
    """A hash of the first ``length`` bytes of each word."""
    ends = np.minimum(words.ends, words.starts + length)
    start_powers = _power_table(_BASE_INVERSE, len(words.data))[words.starts]
    return mix((words.summed[ends] - words.summed[words.starts]) * start_powers, length)


def text_slices(texts: pa.Array) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Cut a string column into slices of about ``SLICE_BYTES``: first row, end row, bytes, offsets.

    Null texts count as empty.
    """
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    _, offset_buffer, data_buffer = texts.buffers()
    n = len(texts)
    if n == 0:
        return
    offsets = np.frombuffer(offset_buffer, dtype=np.int64)[texts.offset : texts.offset + n + 1]
    data = np.frombuffer(data_buffer, dtype=np.uint8) if data_buffer is not None else np.zeros(0, np.uint8)
    first = 0
    while first < n:
        end = int(np.searchsorted(offsets, offsets[first] + SLICE_BYTES, side="right")) - 1
        end = min(max(end, first + 1), n)
        yield first, end, data[offsets[first] : offsets[end]], offsets[first : end + 1] - offsets[first]
        first = end


def text_words(texts: pa.Array, lower: bool = False) -> Iterator[tuple[int, int, Words]]:
    """The words of a string column, slice by slice."""
    for first, end, data, offsets in text_slices(texts):
        yield first, end, split_words(data, offsets, lower)


def sequence_hashes(hashes: np.ndarray, length: int) -> np.ndarray:
    """A hash for each run of ``length`` consecutive words; runs may cross texts."""
    n = max(0, len(hashes) - length + 1)
    out = np.zeros(n, dtype=np.uint64)
    for i in range(length):
        out = out * _SHINGLE_BASE + hashes[i : i + n]
    return mix(out, length)
