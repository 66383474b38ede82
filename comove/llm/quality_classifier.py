"""Text quality by a generalised additive model with pairwise interactions.

Every feature has a lookup table over its bins, and so have a few pairs of
features.  Shallow trees are boosted on one table after another, in cycles; a
tree only adds its leaves to the table, so that scoring is a sum of lookups.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from comove.llm.common import in_rows_of, map_batches
from comove.llm.quality_rules import STOP_WORDS

FEATURES = (
    "log_words", "word_length", "longest_word", "distinct_words", "distinct_pairs", "stop_words", "upper_case",
    "digits", "punctuation", "symbols", "bars", "lines", "repeated_lines", "non_ascii", "distinct_characters",
)
BINS = 32
PAIR_BINS = 8
_STOP_WORDS = frozenset(STOP_WORDS)
_SYMBOLS = np.frombuffer(b"#*$%&<>@^~{}[]\\", np.uint8)
_PUNCTUATION = np.frombuffer(b".,;:!?'\"()-", np.uint8)


def text_features(text: str) -> list[float]:
    """The numbers in ``FEATURES``; shares are per word or per byte."""
    words = text.split()
    n = max(len(words), 1)
    data = np.frombuffer(text.encode("utf-8", "surrogatepass"), np.uint8)
    count = np.bincount(data, minlength=256)
    size = max(len(data), 1)
    lines = [line for line in text.split("\n") if line.strip()]
    lengths = list(map(len, words)) or [0]
    distinct = set(words)
    return [
        np.log1p(len(words)), sum(lengths) / n, max(lengths), len(distinct) / n,
        len(set(zip(words, words[1:]))) / n, sum(map(_STOP_WORDS.__contains__, words)) / n,
        count[65:91].sum() / size, count[48:58].sum() / size, count[_PUNCTUATION].sum() / size,
        count[_SYMBOLS].sum() / size, count[124] / size, len(lines) / n,
        1 - len(set(lines)) / max(len(lines), 1), count[128:].sum() / size, np.count_nonzero(count) / np.sqrt(size),
    ]


@dataclass
class AdditiveModel:
    """Bin edges per feature, tables per feature, and (first, second, table) per pair."""

    bias: float
    edges: list[np.ndarray]
    tables: np.ndarray
    pairs: list[tuple[int, int, np.ndarray]]

    def score(self, features: np.ndarray) -> np.ndarray:
        """Probability of label 1 for every row of ``features``."""
        bins = _binned(features, self.edges)
        total = self.bias + self.tables[np.arange(bins.shape[1]), bins].sum(axis=1)
        coarse = bins * PAIR_BINS // BINS
        for a, b, table in self.pairs:
            total += table[coarse[:, a], coarse[:, b]]
        return 1 / (1 + np.exp(-total))


def _binned(features: np.ndarray, edges: list[np.ndarray]) -> np.ndarray:
    return np.stack([np.searchsorted(e, column, side="right") for e, column in zip(edges, features.T)], axis=1)


def _gain(g: np.ndarray, h: np.ndarray) -> np.ndarray:
    return g * g / (h + 1.0)


def _leaves(g: np.ndarray, h: np.ndarray, depth: int) -> np.ndarray:
    """Newton steps of a tree over ordered bins with sums ``g`` and ``h``, one value per bin."""
    if depth and len(g) > 1:
        left_g, left_h = np.cumsum(g)[:-1], np.cumsum(h)[:-1]
        gains = _gain(left_g, left_h) + _gain(g.sum() - left_g, h.sum() - left_h)
        cut = int(np.argmax(gains)) + 1
        if gains[cut - 1] > _gain(g.sum(), h.sum()) + 1e-9:
            return np.concatenate([_leaves(g[:cut], h[:cut], depth - 1), _leaves(g[cut:], h[cut:], depth - 1)])
    return np.full(len(g), g.sum() / (h.sum() + 1.0))


def _pair_leaves(g: np.ndarray, h: np.ndarray) -> tuple[np.ndarray, float]:
    """A tree over two features: one cut of the first, then one cut of the second on each side."""
    best, found = -1.0, np.zeros_like(g)
    for cut in range(1, len(g)):
        sides = [(g[s].sum(0), h[s].sum(0), s) for s in (slice(0, cut), slice(cut, None))]
        leaves = [_leaves(a, b, 1) for a, b, _ in sides]
        gain = sum(float((a * v - 0.5 * (b + 1.0 / len(b)) * v * v).sum()) for (a, b, _), v in zip(sides, leaves))
        if gain > best:
            best, found = gain, np.concatenate([np.tile(v, (len(g[s]), 1)) for (_, _, s), v in zip(sides, leaves)])
    return found, best


def fit_additive_model(
    features: np.ndarray, labels: np.ndarray, rounds: int = 150, rate: float = 0.15, n_pairs: int = 6
) -> AdditiveModel:
    """Boost tables in cycles: first one per feature, then one for each of the most telling pairs."""
    edges = [np.unique(np.quantile(column, np.linspace(0, 1, BINS + 1)[1:-1])) for column in features.T]
    bins, n = _binned(features, edges), features.shape[1]
    coarse = bins * PAIR_BINS // BINS
    share = (labels.sum() + 1) / (len(labels) + 2)
    model = AdditiveModel(float(np.log(share / (1 - share))), edges, np.zeros((n, BINS)), [])
    total = np.full(len(labels), model.bias)

    def sums(cell: np.ndarray, cells: int) -> tuple[np.ndarray, np.ndarray]:
        p = 1 / (1 + np.exp(-total))
        return np.bincount(cell, labels - p, cells), np.bincount(cell, p * (1 - p), cells)

    for _ in range(rounds):
        for j in range(n):
            step = rate * _leaves(*sums(bins[:, j], BINS), depth=2)
            model.tables[j] += step
            total += step[bins[:, j]]
    cells = {(a, b): coarse[:, a] * PAIR_BINS + coarse[:, b] for a, b in combinations(range(n), 2)}
    square = lambda pair: [x.reshape(PAIR_BINS, PAIR_BINS) for x in sums(cells[pair], PAIR_BINS**2)]
    chosen = sorted(cells, key=lambda pair: -_pair_leaves(*square(pair))[1])[:n_pairs]
    model.pairs = [(a, b, np.zeros((PAIR_BINS, PAIR_BINS))) for a, b in chosen]
    for _ in range(rounds // 3):
        for a, b, table in model.pairs:
            step = rate * _pair_leaves(*square((a, b)))[0]
            table += step
            total += step.ravel()[cells[a, b]]
    return model


def fit_quality(labelled: DataFrame) -> AdditiveModel:
    """Fit the model to ``text`` and ``quality`` (0 or 1) of a bounded sample.

    Executors turn texts into features; only these numbers reach the driver.
    """

    def measure(batches):
        for batch in batches:
            for part in in_rows_of(batch, 1000):
                rows = [text_features(text.as_py() or "") for text in part.column(0)]
                yield pa.RecordBatch.from_arrays([pa.array(rows, pa.list_(pa.float64())), part.column(1)], ["x", "y"])

    rows = map_batches(labelled.selectExpr("text", "CAST(quality AS INT) AS y"), measure, "x array<double>, y int").toPandas()
    features = np.array(rows["x"].tolist(), float).reshape(-1, len(FEATURES))
    order = np.lexsort(features.T) if len(rows) else []
    return fit_additive_model(features[order], rows["y"].to_numpy(float)[order]) if len(rows) else AdditiveModel(
        0.0, [np.zeros(0)] * len(FEATURES), np.zeros((len(FEATURES), BINS)), []
    )


def score_quality(docs: DataFrame, model: AdditiveModel) -> DataFrame:
    """``doc_id`` and ``score``, the probability of label 1, for every text.

    A null text counts as empty and is scored like any other.  Rows are scored one by one.
    """

    def rate(batches):
        for batch in batches:
            for part in in_rows_of(batch, 1000):
                features = np.array([text_features(text.as_py() or "") for text in part.column(1)], float)
                score = model.score(features.reshape(-1, len(FEATURES)))
                yield pa.RecordBatch.from_arrays([part.column(0), pa.array(score)], ["doc_id", "score"])

    return map_batches(docs.selectExpr("CAST(doc_id AS LONG) AS doc_id", "text"), rate, "doc_id long, score double")
