"""Text quality by a generalised additive model with pairwise interactions.

Shallow trees are boosted in turn over single features, and then over the pairs of features that
explain most of what is left. Trees on one feature add up to one lookup table over its bins, trees
on a pair to a small grid. A text's score is the sum of its table entries.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pickwise.llm.tables import fold, labelled_sample, read
from pickwise.llm.words import find_words, mix, portions, windows

FEATURES = ["log_words", "word_length", "upper_share", "sign_share", "digit_share", "symbols_per_word", "distinct_share", "repeat_share", "same_as_previous", "breaks_per_word", "short_words"]


def _share(chosen: np.ndarray, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    return np.diff(np.searchsorted(np.flatnonzero(chosen[data]), offsets)).astype(float)


def text_features(texts: pa.Array) -> np.ndarray:
    """One row per text, one column per name in FEATURES; null and empty texts have zeros."""
    words = find_words(texts)
    data, offsets, n, text = words.data, words.offsets, np.maximum(words.counts, 1), words.text
    count = lambda chosen: np.bincount(text[chosen], minlength=len(n))
    byte = np.arange(256)
    upper, lower, digit = (byte >= 65) & (byte <= 90), (byte >= 97) & (byte <= 122), (byte >= 48) & (byte <= 57)
    sign = (byte > 32) & (byte < 127) & ~upper & ~lower & ~digit
    size = np.maximum(np.diff(offsets), 1)
    uppers = _share(upper, data, offsets)
    hashes = words.hashes()
    keys = np.unique(mix(hashes ^ mix(text.astype(np.uint64))), return_index=True)[1]
    runs, first = windows(words, hashes, 8)
    runs = mix(runs ^ mix(text[first].astype(np.uint64)))
    _, place, times = np.unique(runs, return_inverse=True, return_counts=True)
    same = np.flatnonzero((hashes[1:] == hashes[:-1]) & (text[1:] == text[:-1])) if len(hashes) else np.empty(0, int)
    width = words.stop - words.start
    return np.stack(
        [
            np.log1p(words.counts),
            np.bincount(text, width, len(n)) / n,
            uppers / np.maximum(uppers + _share(lower, data, offsets), 1),
            _share(sign, data, offsets) / size,
            _share(digit, data, offsets) / size,
            _share(np.isin(byte, list(b"#*$%&|<>")), data, offsets) / n,
            count(keys) / n,
            count(first[times[place] > 1]) / n,
            count(same) / n,
            _share(byte == 10, data, offsets) / n,
            count(width <= 2) / n,
        ],
        axis=1,
    )


@dataclass
class AdditiveModel:
    """Lookup tables over binned features. edges[i] cuts feature i; coarse[i] cuts it for pairs."""

    edges: list[np.ndarray]
    coarse: list[np.ndarray]
    intercept: float = 0.0
    tables: list[np.ndarray] = field(default_factory=list)
    pairs: dict[tuple[int, int], np.ndarray] = field(default_factory=dict)

    def score(self, x: np.ndarray) -> np.ndarray:
        """Probability of label 1 for each row."""
        total = np.full(len(x), self.intercept)
        for i, table in enumerate(self.tables):
            total += table[np.searchsorted(self.edges[i], x[:, i])]
        for (i, j), grid in self.pairs.items():
            total += grid[np.searchsorted(self.coarse[i], x[:, i]), np.searchsorted(self.coarse[j], x[:, j])]
        return 1 / (1 + np.exp(-total))


def _tree(g: np.ndarray, h: np.ndarray, depth: int, penalty: float = 5.0) -> np.ndarray:
    """Value for each bin of the best tree of so many splits in a row, from sums of gradients and curvatures."""
    if depth and len(g) > 1:
        a, b = np.cumsum(g)[:-1], np.cumsum(h)[:-1]
        gain = a**2 / (b + penalty) + (g.sum() - a) ** 2 / (h.sum() - b + penalty)
        k = int(gain.argmax()) + 1
        if gain[k - 1] > g.sum() ** 2 / (h.sum() + penalty) + 1e-9:
            return np.concatenate([_tree(g[:k], h[:k], depth - 1), _tree(g[k:], h[k:], depth - 1)])
    return np.full(len(g), g.sum() / (h.sum() + penalty))


def _grid_tree(g: np.ndarray, h: np.ndarray) -> np.ndarray:
    """One split on the first feature, and on each side of it a split on the second."""
    best, value = -1.0, np.zeros_like(g)
    for k in range(1, len(g)):
        sides = [_tree(g[s].sum(axis=0), h[s].sum(axis=0), 1) for s in (slice(k), slice(k, None))]
        gain = sum(float((v * g[s].sum(axis=0)).sum()) for v, s in zip(sides, (slice(k), slice(k, None)), strict=True))
        if gain > best:
            best, value = gain, np.concatenate([np.tile(sides[0], (k, 1)), np.tile(sides[1], (len(g) - k, 1))])
    return value


def fit(x: np.ndarray, y: np.ndarray, bins: int = 32, grid: int = 8, rounds: int = 150, n_pairs: int = 6, rate: float = 0.15) -> AdditiveModel:
    """Fit the tables to labels 0 and 1. Without both labels, the score is the share of label 1."""
    cut = lambda n: [np.unique(np.quantile(x[:, i], np.arange(1, n) / n)) if len(x) else np.empty(0) for i in range(x.shape[1])]
    model = AdditiveModel(cut(bins), cut(grid))
    share = (y.sum() + 0.5) / (len(y) + 1)
    model.intercept = float(np.log(share / (1 - share)))
    model.tables = [np.zeros(len(e) + 1) for e in model.edges]
    if len(np.unique(y)) < 2:
        return model
    place = [np.searchsorted(e, x[:, i]) for i, e in enumerate(model.edges)]
    total = np.full(len(y), model.intercept)

    def slopes(at: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
        p = 1 / (1 + np.exp(-total))
        return np.bincount(at, y - p, size), np.bincount(at, p * (1 - p), size)

    for _ in range(rounds):
        for i, table in enumerate(model.tables):
            step = rate * _tree(*slopes(place[i], len(table)), depth=2)
            table += step
            total += step[place[i]]
    wide = [np.searchsorted(e, x[:, i]) for i, e in enumerate(model.coarse)]
    found = []
    for i, j in combinations(range(x.shape[1]), 2):
        shape = len(model.coarse[i]) + 1, len(model.coarse[j]) + 1
        at = wide[i] * shape[1] + wide[j]
        g, h = (s.reshape(shape) for s in slopes(at, shape[0] * shape[1]))
        found.append((float((_grid_tree(g, h) * g).sum()), (i, j), at, shape))
    chosen = sorted(found, key=lambda f: -f[0])[:n_pairs]
    model.pairs = {pair: np.zeros(shape) for _, pair, _, shape in chosen}
    for _ in range(rounds // 3):
        for _, pair, at, shape in chosen:
            step = rate * _grid_tree(*(s.reshape(shape) for s in slopes(at, shape[0] * shape[1])))
            model.pairs[pair] += step
            total += step.ravel()[at]
    return model


def _features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        x = text_features(batch.column(0))
        yield pa.RecordBatch.from_arrays([pa.array(list(x), pa.list_(pa.float64())), batch.column(1)], ["x", "label"])


def train(documents: DataFrame, labels: DataFrame, max_rows: int = 20_000) -> AdditiveModel:
    """Fit on at most max_rows labelled documents outside the held-out fold; only their features are collected."""
    sample = labelled_sample(documents, labels, "quality", max_rows)
    rows = sample.mapInArrow(_features, "x array<double>, label int").toPandas()
    order = np.lexsort(np.stack([*rows["x"], np.zeros(len(FEATURES))])[:-1].T) if len(rows) else []
    x = np.stack([*rows["x"], np.zeros(len(FEATURES))])[:-1][order]
    return fit(x, rows["label"].to_numpy()[order])


def score_column(model: AdditiveModel):
    """Function of a text column: probability that the text is of good quality."""

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        parts = portions(iter([pa.record_batch([texts], ["text"])]))
        return pa.array(np.concatenate([np.empty(0), *(model.score(text_features(p.column(0))) for p in parts)]))

    return score


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score of every document, null and empty texts included, and whether it is predicted to be good."""
    documents = read(spark, folder, "documents").select("doc_id", "text")
    model = train(documents, read(spark, folder, "labels"))
    scored = documents.select("doc_id", (fold("doc_id", 5) == 0).alias("held_out"), score_column(model)("text").alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.3).cast("int"))
