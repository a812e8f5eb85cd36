"""Vectorised hashing of many texts at once, for functions that map Arrow batches.

An Arrow string column is one buffer of UTF-8 bytes with offsets. The functions
here work on slices of that buffer that hold whole texts, so that NumPy handles
hundreds of texts per call and memory stays bounded by the slice, or by a single
text where one is longer.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

SLICE_BYTES = 1 << 19
_BASE = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(int(_BASE), -1, 1 << 64))

SPACE = np.zeros(256, bool)
SPACE[[0x20, *range(0x09, 0x0E)]] = True
LOWER = np.arange(256, dtype=np.uint8)
LOWER[ord("A") : ord("Z") + 1] += 32

_powers: dict[int, np.ndarray] = {}


def _power_table(base: np.uint64, n: int) -> np.ndarray:
    """base**0 to base**(n-1), modulo 2**64."""
    table = _powers.get(int(base))
    if table is None or len(table) < n:
        steps = np.full(max(n, SLICE_BYTES + 1), base, np.uint64)
        steps[0] = 1
        table = np.cumprod(steps, dtype=np.uint64)
        if n <= 1 << 24:
            _powers[int(base)] = table
    return table[:n]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of each 64-bit value over the whole word."""
    x = x ^ (x >> np.uint64(32))
    x *= np.uint64(0xD6E8FEB86659FD93)
    x ^= x >> np.uint64(32)
    x *= np.uint64(0xD6E8FEB86659FD93)
    x ^= x >> np.uint64(32)
    return x


def prefix_hash(symbols: np.ndarray) -> np.ndarray:
    """Sums from which ``range_hash`` gets the hash of any range of ``symbols``."""
    out = np.zeros(len(symbols) + 1, np.uint64)
    np.cumsum((symbols.astype(np.uint64) + np.uint64(1)) * _power_table(_BASE, len(symbols)), out=out[1:])
    return out


def range_hash(prefix: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Hashes of the ranges from start to end; equal contents have equal hashes."""
    return mix((prefix[end] - prefix[start]) * _power_table(_INVERSE, len(prefix))[start] + (end - start).astype(np.uint64))


def slices(texts: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Slices of a string column: first row, bytes, and offsets of its texts in them.

    Null texts are empty.
    """
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = texts.cast(pa.large_string()).fill_null("")
    if not len(texts):
        return
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    first = 0
    while first < len(texts):
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + SLICE_BYTES, "right")) - 1)
        yield first, data[offsets[first] : offsets[last]], offsets[first : last + 1] - offsets[first]
        first = last


def words(data: np.ndarray, offsets: np.ndarray, gaps: np.ndarray = SPACE) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Text number, start and end of each word in a slice; ``gaps`` marks the bytes between words."""
    inside = np.zeros(len(data) + 2, bool)
    inside[1:-1] = ~gaps[data]
    starts = inside[1:-1] & ~inside[:-2]
    ends = inside[1:-1] & ~inside[2:]
    borders = offsets[(offsets > 0) & (offsets < len(data))]
    starts[borders] = inside[1:-1][borders]
    ends[borders - 1] = inside[1:-1][borders - 1]
    start, end = np.flatnonzero(starts), np.flatnonzero(ends) + 1
    return np.searchsorted(offsets, start, "right") - 1, start, end


def shingles(data: np.ndarray, offsets: np.ndarray, size: int, gaps: np.ndarray = SPACE) -> tuple[np.ndarray, np.ndarray]:
    """Distinct word shingles of each text of a slice: text number and hash, sorted.

    Words are compared with A to Z in lower case. A text with fewer words than
    ``size`` has its whole word sequence as one shingle, one without words none.
    """
    text, start, end = words(data, offsets, gaps)
    if not len(text):
        return text, np.zeros(0, np.uint64)
    word = range_hash(prefix_hash(LOWER[data]), start, end)
    counts = np.bincount(text, minlength=len(offsets) - 1)
    length = np.minimum(size, counts[text])
    left = np.cumsum(counts)[text] - np.arange(len(text))
    first = np.flatnonzero(left >= length)
    total = np.zeros(len(first), np.uint64)
    for k in range(size):
        more = k < length[first]
        at = np.minimum(first + k, len(word) - 1)
        total = np.where(more, mix(total + word[at]), total)
    return distinct(text[first], total)


def distinct(text: np.ndarray, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct pairs of text number and hash, sorted."""
    order = np.lexsort((hashes, text))
    text, hashes = text[order], hashes[order]
    new = np.ones(len(text), bool)
    new[1:] = (text[1:] != text[:-1]) | (hashes[1:] != hashes[:-1])
    return text[new], hashes[new]
