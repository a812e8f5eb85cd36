"""Score text quality with an additive model that can be read as tables.

A text is described by a few measures of its form. Each measure is cut into
bins, and a lookup table per measure is learned by cyclic boosting: in turn,
every measure gets a small regression tree on what the others leave unexplained,
scaled down and added to its table. The pairs of measures that explain most of
the rest then get tables of their own in the same way. A score is the sum of one
entry per table.

The model is fitted on a bounded sample of labelled rows and applied to all.
Defined results for odd rows: null and empty texts are scored like any other, by
measures of zero; rows with null labels are not learned from; with no labelled
rows at all every score is one half.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trendloom.llm import textbytes
from trendloom.session import ship_package

#: Labelled rows that are learned from at most; they are chosen by hash.
SAMPLE_ROWS = 20_000
BINS, PAIR_BINS, PAIRS = 32, 8, 6
ROUNDS, RATE, SMOOTHING = 150, 0.2, 5.0

_LETTER = np.isin(np.arange(256), [*range(65, 91), *range(97, 123), *range(128, 256)])
_KINDS = {
    "capitals": np.isin(np.arange(256), range(65, 91)),
    "digits": np.isin(np.arange(256), range(48, 58)),
    "stops": np.isin(np.arange(256), [ord(c) for c in ".,;:?"]),
    "line_ends": np.arange(256) == 10,
}
_KINDS["symbols"] = ~(_LETTER | textbytes.SPACE | _KINDS["digits"] | _KINDS["stops"])
MEASURES = ("words", "word_length", "distinct_words", "distinct_phrases", *_KINDS)


def measures(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """One row of MEASURES per text of a slice."""
    n = len(offsets) - 1
    size = np.maximum(np.diff(offsets), 1)
    text, start, end = textbytes.words(data, offsets)
    words = np.bincount(text, minlength=n)
    some = np.maximum(words, 1)
    columns = [np.log1p(words), np.bincount(text, end - start, n) / some]
    for length in (1, 3):
        distinct = np.bincount(textbytes.shingles(data, offsets, length)[0], minlength=n)
        columns.append(distinct / np.maximum(words - length + 1, 1))
    for kind in _KINDS.values():
        total = np.concatenate([[0], np.cumsum(kind[data])])
        columns.append((total[offsets[1:]] - total[offsets[:-1]]) / size)
    return np.stack(columns, axis=1)


def _tree(gradient: np.ndarray, weight: np.ndarray) -> np.ndarray:
    """The best regression tree with up to three leaves over ordered bins, as a value per bin."""

    def split(low: int, high: int) -> tuple[float, int]:
        g, w = np.cumsum(gradient[low:high]), np.cumsum(weight[low:high]) + SMOOTHING
        gain = g[:-1] ** 2 / w[:-1] + (g[-1] - g[:-1]) ** 2 / (w[-1] - w[:-1] + 2 * SMOOTHING) - g[-1] ** 2 / w[-1]
        return (float(gain.max()), low + 1 + int(gain.argmax())) if len(gain) else (0.0, low)

    cuts = [0, len(gradient)]
    first = split(*cuts)[1]
    cuts = sorted({0, first, len(gradient)})
    best = max((split(a, b) for a, b in zip(cuts, cuts[1:])), default=(0.0, 0))
    cuts = sorted({*cuts, best[1]})
    values = np.zeros(len(gradient))
    for a, b in zip(cuts, cuts[1:]):
        values[a:b] = gradient[a:b].sum() / (weight[a:b].sum() + SMOOTHING)
    return values


@dataclass
class AdditiveModel:
    edges: list[np.ndarray] = field(default_factory=list)
    tables: list[np.ndarray] = field(default_factory=list)
    pairs: list[tuple[int, int]] = field(default_factory=list)
    pair_tables: list[np.ndarray] = field(default_factory=list)
    base: float = 0.0

    def bins(self, x: np.ndarray) -> np.ndarray:
        return np.stack([np.searchsorted(edges, x[:, k], "right") for k, edges in enumerate(self.edges)], axis=1)

    def raw(self, bins: np.ndarray) -> np.ndarray:
        total = np.full(len(bins), self.base)
        for k, table in enumerate(self.tables):
            total += table[bins[:, k]]
        coarse = bins * PAIR_BINS // BINS
        for (a, b), table in zip(self.pairs, self.pair_tables):
            total += table[coarse[:, a], coarse[:, b]]
        return total

    def score(self, x: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-self.raw(self.bins(x)))) if self.edges else np.full(len(x), 0.5)


def fit(x: np.ndarray, label: np.ndarray) -> AdditiveModel:
    """Learn the tables from measures and 0/1 labels."""
    model = AdditiveModel()
    if not len(x):
        return model
    model.edges = [np.unique(np.quantile(column, np.linspace(0, 1, BINS + 1)[1:-1])) for column in x.T]
    model.base = float(np.log((label.sum() + 0.5) / (len(label) - label.sum() + 0.5)))
    model.tables = [np.zeros(BINS) for _ in model.edges]
    bins = model.bins(x)
    raw = model.raw(bins)

    def left() -> tuple[np.ndarray, np.ndarray]:
        p = 1 / (1 + np.exp(-raw))
        return label - p, p * (1 - p)

    for _ in range(ROUNDS):
        for k, table in enumerate(model.tables):
            gradient, weight = (np.bincount(bins[:, k], v, BINS) for v in left())
            step = RATE * _tree(gradient, weight)
            table += step
            raw += step[bins[:, k]]

    coarse = bins * PAIR_BINS // BINS
    cells = {(a, b): coarse[:, a] * PAIR_BINS + coarse[:, b] for a, b in combinations(range(x.shape[1]), 2)}
    gradient, weight = left()
    gain = {p: (np.bincount(c, gradient, PAIR_BINS**2) ** 2 / (np.bincount(c, weight, PAIR_BINS**2) + SMOOTHING)).sum() for p, c in cells.items()}
    model.pairs = sorted(gain, key=lambda p: (-gain[p], p))[:PAIRS]
    model.pair_tables = [np.zeros((PAIR_BINS, PAIR_BINS)) for _ in model.pairs]
    for _ in range(ROUNDS // 3):
        for pair, table in zip(model.pairs, model.pair_tables):
            gradient, weight = (np.bincount(cells[pair], v, PAIR_BINS**2).reshape(table.shape) for v in left())
            # A split of one measure, then of the other within each half.
            rows = _tree(gradient.sum(axis=1), weight.sum(axis=1))
            step = np.zeros(table.shape)
            for value in np.unique(rows):
                half = rows == value
                step[half] = RATE * _tree(gradient[half].sum(axis=0), weight[half].sum(axis=0))
            table += step
            raw += step.ravel()[cells[pair]]
    return model


def _measure_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for first, data, offsets in textbytes.slices(batch.column("text")):
            rows = measures(data, offsets)
            lists = pa.array(list(rows), pa.list_(pa.float64()))
            yield pa.record_batch([batch.column("label").slice(first, len(rows)), lists], names=["label", "measures"])


def train(docs: DataFrame, labels: DataFrame, sample_rows: int = SAMPLE_ROWS) -> AdditiveModel:
    """Fit a model to ``labels`` (doc_id, label), of which at most ``sample_rows`` are used."""
    ship_package(docs.sparkSession)
    known = labels.where("label is not null and doc_id is not null").select("doc_id", F.col("label").cast("double").alias("label"))
    sample = known.orderBy(F.xxhash64("doc_id"), "doc_id", "label").limit(sample_rows)
    texts = docs.select("doc_id", F.col("text").cast("string")).join(F.broadcast(sample), "doc_id").select("label", "text")
    rows = texts.mapInArrow(_measure_batches, "label double, measures array<double>").toPandas()
    x = np.array(rows["measures"].tolist(), float).reshape(len(rows), len(MEASURES))
    order = np.lexsort([*x.T, rows["label"]])
    return fit(x[order], rows["label"].to_numpy()[order])


def score(text: Column, model: AdditiveModel) -> Column:
    """The quality of a text, 0 to 1."""

    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            parts = [model.score(measures(data, offsets)) for _, data, offsets in textbytes.slices(texts)]
            yield pa.array(np.concatenate([np.zeros(0), *parts]))

    return F.arrow_udf(run, "double")(text.cast("string"))
