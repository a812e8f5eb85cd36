"""Find passages of a benchmark in a corpus, allowing for small edits.

A benchmark item of n bytes that occurs with at most e edits still shares
n - q + 1 - q * e of its grams of q bytes with the text, and all of them lie in
a narrow band of diagonals (text position minus item position). Shared grams are
counted in overlapping bands; a band that reaches the bound is verified by
aligning the item with the text in that band. Nothing within the edit budget is
missed.

Defined results for odd rows: null and empty texts have no matches; A to Z match
in either case; repeated items are found each for themselves; an item shorter
than one gram identifies nothing and is not searched.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trendloom.llm import textbytes
from trendloom.session import ship_package

GRAM = 8
#: Edits allowed per byte of an item.
EDIT_RATE = 0.05
#: Benchmark bytes that are searched for in one pass over the corpus.
BLOCK_BYTES = 8 << 20
FILTER_BITS = 22
#: Shared grams that are counted at once; more are counted in parts.
SHARED = 1 << 20


def _grams(data: np.ndarray) -> np.ndarray:
    """The GRAM = 8 bytes from each position as one number."""
    out = np.empty(max(0, len(data) - GRAM + 1), np.uint64)
    for shift in range(min(GRAM, len(out))):
        part = out[shift::GRAM]
        part[:] = np.frombuffer(data[shift : shift + GRAM * len(part)].tobytes(), np.uint64)
    return out


def _slot(grams: np.ndarray) -> np.ndarray:
    return (grams * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - FILTER_BITS)


class Items:
    """Benchmark items with an index of their grams."""

    def __init__(self, ids: list[int], texts: list[str]):
        self.ids = ids
        self.bytes = [textbytes.LOWER[np.frombuffer(t.encode(), np.uint8)] for t in texts]
        self.length = np.array([len(b) for b in self.bytes], np.int64)
        self.budget = np.minimum((self.length * EDIT_RATE).astype(np.int64), (self.length - GRAM) // GRAM)
        self.needed = self.length - GRAM + 1 - GRAM * self.budget
        self.band = self.budget + 1
        grams = [_grams(b) for b in self.bytes]
        sizes = [len(g) for g in grams]
        every = np.concatenate([np.zeros(0, np.uint64), *grams])
        item = np.repeat(np.arange(len(ids)), sizes)
        at = np.concatenate([np.zeros(0, np.int64), *[np.arange(n) for n in sizes]])
        # A gram that repeats in an item counts once for each stretch of positions as long as the band is wide.
        stretch = at // self.band[item] if len(item) else at
        order = np.lexsort((at, stretch, item, every))
        every, item, at, stretch = every[order], item[order], at[order], stretch[order]
        new = np.ones(len(every) + 1, bool)
        new[1:-1] = (every[1:] != every[:-1]) | (item[1:] != item[:-1]) | (stretch[1:] != stretch[:-1])
        first = np.flatnonzero(new)
        self.item, self.first_at, self.last_at = item[first[:-1]], at[first[:-1]], at[first[1:] - 1]
        self.grams, self.first, self.count = np.unique(every[first[:-1]], return_index=True, return_counts=True)
        self.filter = np.zeros(1 << FILTER_BITS, bool)
        self.filter[_slot(self.grams)] = True

    def candidates(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Rows (text, item, first diagonal) of the bands with enough shared grams."""
        grams = _grams(data)
        place = np.flatnonzero(self.filter[_slot(grams)])
        index = np.minimum(np.searchsorted(self.grams, grams[place]), len(self.grams) - 1)
        real = self.grams[index] == grams[place]
        place, index = place[real], index[real]
        text = np.searchsorted(offsets, place, "right") - 1
        real = place + GRAM <= offsets[text + 1]
        place, index, text = place[real], index[real], text[real]
        shared = np.cumsum(self.count[index])
        cuts = np.searchsorted(shared, np.arange(SHARED, shared[-1] if len(shared) else 0, SHARED))
        sums = np.zeros((4, 0), np.int64)
        for part in np.split(np.arange(len(place)), cuts):
            sums = _added(np.concatenate([sums, self._bands(place[part], index[part], text[part])], axis=1))
        found = sums[:3, sums[3] >= self.needed[sums[1]]]
        found[2] *= self.band[found[1]]
        return found.T

    def _bands(self, place: np.ndarray, index: np.ndarray, text: np.ndarray) -> np.ndarray:
        """Columns (text, item, band, 1) for each band in which a gram of the text meets one of an item."""
        count = self.count[index]
        entry = np.arange(count.sum()) + np.repeat(self.first[index] - np.cumsum(count) + count, count)
        item, place = self.item[entry], np.repeat(place, count)
        high, low = ((place - at[entry]) // self.band[item] for at in (self.first_at, self.last_at))
        # Bands are twice as wide as the item's budget and start at every width, so that each hit lies in two.
        hits = np.stack([np.repeat(text, count), item, high, np.ones(len(item), np.int64)])
        below, lower = hits.copy(), hits[:, low < high].copy()
        below[2] -= 1
        lower[2] -= 2
        return _added(np.concatenate([hits, below, lower], axis=1))


def _added(hits: np.ndarray) -> np.ndarray:
    """Columns equal in all rows but the last become one, with the sum of the last."""
    hits = hits[:, np.lexsort(hits[2::-1])]
    new = np.ones(hits.shape[1], bool)
    new[1:] = (hits[:3, 1:] != hits[:3, :-1]).any(axis=0)
    start = np.flatnonzero(new)
    return np.concatenate([hits[:3, start], np.add.reduceat(hits[3:], start, axis=1)]) if len(start) else hits


def align(item: np.ndarray, region: np.ndarray, band: int) -> list[tuple[int, int, int]]:
    """Fewest edits between ``item`` and any part of ``region``, with that part's start and end.

    The item starts within the first 4 * ``band`` bytes and is at most ``band``
    edits away; only diagonals that this leaves open are computed. All parts
    that equal the item are returned, also where they overlap.
    """
    text, wanted, exact, at = region.tobytes(), item.tobytes(), [], -1
    while (at := text.find(wanted, at + 1)) >= 0:
        exact.append((0, at, at + len(item)))
    if exact:
        return exact
    end, edits = _best_end(item, region, 4 * band, band)
    back, _ = _best_end(item[::-1], region[:end][::-1], band, band, anchored=True)
    return [(edits, end - back, end)]


#: More edits than any item allows; also what no text byte equals.
NEVER = 1 << 30


def _best_end(item: np.ndarray, region: np.ndarray, ahead: int, behind: int, anchored: bool = False) -> tuple[int, int]:
    """Where the best match of ``item`` ends, and its edits, on the diagonals from -``behind`` to ``ahead``."""
    diagonal = np.arange(-behind, ahead + 1)
    padded = np.full(behind + len(region) + len(item) + ahead, NEVER)
    padded[behind : behind + len(region)] = region
    row = np.where(diagonal < 0, NEVER, diagonal if anchored else 0)
    for n, symbol in enumerate(item):
        kept = row + (padded[n : n + len(row)] != symbol)
        kept[:-1] = np.minimum(kept[:-1], row[1:] + 1)
        row = np.minimum.accumulate(kept - diagonal) + diagonal
        if n + 1 < behind:
            row[: behind - n - 1] = NEVER
    ends = len(item) + diagonal
    row = np.where((ends >= 0) & (ends <= len(region)), row, NEVER)
    best = int(np.argmin(row))
    return int(ends[best]), int(row[best])


def _search(items: Items):
    names = ["doc_id", "item_id", "start", "end", "edits"]
    types = [pa.int64(), pa.int64(), pa.int64(), pa.int64(), pa.int64()]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, rows = batch.column("doc_id"), set()
            for first, data, offsets in textbytes.slices(batch.column("text")):
                data = textbytes.LOWER[data]
                for text, item, diagonal in items.candidates(data, offsets):
                    band = items.band[item]
                    begin = max(offsets[text], diagonal - band)
                    region = data[begin : min(offsets[text + 1], diagonal + items.length[item] + 3 * band)]
                    at = int(begin - offsets[text])
                    for edits, start, end in align(items.bytes[item], region, band):
                        if edits <= items.budget[item]:
                            rows.add((first + int(text), items.ids[item], at + start, at + end, edits))
            rows = sorted(rows)
            columns = [[ids[r[0]].as_py() for r in rows], *([r[k] for r in rows] for k in range(1, 5))]
            yield pa.record_batch([pa.array(c, t) for c, t in zip(columns, types)], names=names)

    return run, "doc_id long, item_id long, start long, end long, edits long"


def _blocks(benchmark: DataFrame) -> Iterator[Items]:
    """The benchmark in blocks of bounded size, however large it is."""
    ids, texts, size = [], [], 0
    for item_id, text in benchmark.where(F.octet_length("text") >= GRAM).select("item_id", "text").toLocalIterator():
        ids.append(item_id)
        texts.append(text)
        size += len(text)
        if size >= BLOCK_BYTES:
            yield Items(ids, texts)
            ids, texts, size = [], [], 0
    yield Items(ids, texts)


def find_passages(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Every occurrence of a benchmark item: doc_id, item_id, start, end (bytes) and edits."""
    ship_package(docs.sparkSession)
    texts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    found = None
    for items in _blocks(benchmark):
        block = texts.mapInArrow(*_search(items))
        found = block if found is None else found.union(block)
    return found
