"""Quality classifier: a generalised additive model with pairwise interactions.

Shallow trees are boosted in turn on one feature at a time, so that the model
is a lookup table for each binned feature; then on the pairs of features that
explain most of what is left. A score is the sum of a text's table entries.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from macrolake.llm.batches import text_slices
from macrolake.llm.samples import labelled_texts
from macrolake.llm.words import words_of

FEATURES = ("log_bytes", "upper", "digits", "line_breaks", "stops", "exclamations", "symbols", "non_ascii",
            "word_bytes", "distinct_words", "repeated_neighbours", "capitals_per_word")

# Fitting uses at most this many labelled documents.
MAX_TRAINING_ROWS = 20_000


def _bytes_in(characters: str) -> np.ndarray:
    return np.isin(np.arange(256), list(characters.encode()))


_UPPER = _bytes_in("ABCDEFGHIJKLMNOPQRSTUVWXYZ")
_DIGIT = _bytes_in("0123456789")
_SYMBOL = _bytes_in("#$%&*+/<=>@[\\]^_`{|}~")


def text_features(texts: pa.Array) -> np.ndarray:
    """One row of FEATURES for each text of a ``large_string`` column; an empty text is all zeros."""
    words = words_of(texts)
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    offsets = offsets - offsets[0]
    n_bytes, n_words = np.diff(offsets), words.counts
    owner = words.texts

    def share(byte_class: np.ndarray) -> np.ndarray:
        total = np.concatenate(([0], np.cumsum(byte_class[words.data], dtype=np.int64)))
        return np.diff(total[offsets]) / np.maximum(n_bytes, 1)

    order = np.lexsort((words.hashes, owner))
    repeats = np.zeros(len(order), bool)
    repeats[1:] = (words.hashes[order[1:]] == words.hashes[order[:-1]]) & (owner[order[1:]] == owner[order[:-1]])
    neighbours = np.zeros(len(order), bool)
    neighbours[1:] = (words.hashes[1:] == words.hashes[:-1]) & (owner[1:] == owner[:-1])
    per_word = lambda flags: np.bincount(owner, flags, len(texts)) / np.maximum(n_words, 1)
    in_words = share(np.ones(256, bool) & ~_bytes_in(" \t\r\n"))
    return np.column_stack((
        np.log1p(n_bytes), share(_UPPER), share(_DIGIT), share(_bytes_in("\n")), share(_bytes_in(".,;:?")),
        share(_bytes_in("!")), share(_SYMBOL), share(np.arange(256) >= 128),
        in_words * n_bytes / np.maximum(n_words, 1), (n_words > 0) - per_word(repeats[np.argsort(order)]),
        per_word(neighbours), per_word(_UPPER[words.data[words.starts]])))


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -40, 40)))


@dataclass
class AdditiveModel:
    """Lookup tables over binned features, summed with an intercept into log-odds."""

    intercept: float = 0.0
    edges: list[np.ndarray] = field(default_factory=list)
    tables: list[np.ndarray] = field(default_factory=list)
    pairs: list[tuple[int, int]] = field(default_factory=list)
    pair_tables: list[np.ndarray] = field(default_factory=list)

    def bins(self, features: np.ndarray) -> np.ndarray:
        return np.column_stack([np.searchsorted(e, features[:, j], side="right") for j, e in enumerate(self.edges)])

    def predict(self, features: np.ndarray) -> np.ndarray:
        """The probability of label 1 for each row."""
        total = np.full(len(features), self.intercept)
        if self.edges:
            bins = self.bins(features)
            for j, table in enumerate(self.tables):
                total += table[bins[:, j]]
            for (a, b), table in zip(self.pairs, self.pair_tables):
                total += table[bins[:, a], bins[:, b]]
        return sigmoid(total)


def _gain(gradient: np.ndarray, weight: np.ndarray) -> np.ndarray:
    return gradient**2 / (weight + 1.0)


def _tree(gradient: np.ndarray, weight: np.ndarray, depth: int) -> np.ndarray:
    """Leaf values over the bins of one feature, cut greedily ``depth`` times."""
    total_g, total_w = gradient.sum(), weight.sum()
    left_g, left_w = np.cumsum(gradient)[:-1], np.cumsum(weight)[:-1]
    if depth and len(left_g):
        gains = _gain(left_g, left_w) + _gain(total_g - left_g, total_w - left_w) - _gain(total_g, total_w)
        cut = int(np.argmax(gains)) + 1
        if gains[cut - 1] > 1e-6:
            return np.concatenate((_tree(gradient[:cut], weight[:cut], depth - 1),
                                   _tree(gradient[cut:], weight[cut:], depth - 1)))
    return np.full(len(gradient), total_g / (total_w + 1.0))


def _quadrants(gradient: np.ndarray, weight: np.ndarray) -> tuple[float, np.ndarray]:
    """The best cut of a pair's grid into four parts: its gain and the value of each cell."""
    g, w = np.cumsum(np.cumsum(gradient, 0), 1), np.cumsum(np.cumsum(weight, 0), 1)

    def parts(t: np.ndarray) -> tuple[np.ndarray, ...]:
        inner = t[:-1, :-1]
        top, left = t[:-1, -1:] - inner, t[-1:, :-1] - inner
        return inner, top, left, t[-1, -1] - inner - top - left

    if min(g.shape) < 2:
        return 0.0, np.zeros_like(gradient)
    cells = list(zip(parts(g), parts(w)))
    gains = sum(_gain(x, y) for x, y in cells) - _gain(g[-1, -1], w[-1, -1])
    i, j = np.unravel_index(int(np.argmax(gains)), gains.shape)
    values = [x[i, j] / (y[i, j] + 1.0) for x, y in cells]
    table = np.empty_like(gradient)
    table[:i + 1, :j + 1], table[:i + 1, j + 1:], table[i + 1:, :j + 1], table[i + 1:, j + 1:] = values
    return float(gains[i, j]), table


def fit(features: np.ndarray, labels: np.ndarray, max_bins: int = 32, rounds: int = 150, pair_rounds: int = 60,
        max_pairs: int = 8, rate: float = 0.1) -> AdditiveModel:
    """Boost the tables on labelled feature rows. Without rows of both labels, the model is a constant."""
    share = (labels.sum() + 0.5) / (len(labels) + 1)
    model = AdditiveModel(float(np.log(share / (1 - share))))
    if not 0 < labels.sum() < len(labels):
        return model
    inner = np.linspace(0, 1, max_bins + 1)[1:-1]
    model.edges = [np.unique(np.quantile(column, inner)) for column in features.T]
    bins = model.bins(features)
    sizes = [len(e) + 1 for e in model.edges]
    total = np.full(len(labels), model.intercept)

    def slopes() -> tuple[np.ndarray, np.ndarray]:
        chance = sigmoid(total)
        return labels - chance, chance * (1 - chance)

    model.tables = [np.zeros(size) for size in sizes]
    for _ in range(rounds):
        for j, size in enumerate(sizes):
            g, w = slopes()
            step = rate * _tree(np.bincount(bins[:, j], g, size), np.bincount(bins[:, j], w, size), 2)
            model.tables[j] += step
            total += step[bins[:, j]]

    def grid(pair: tuple[int, int]) -> tuple[float, np.ndarray]:
        a, b = pair
        shape, cell = (sizes[a], sizes[b]), bins[:, a] * sizes[b] + bins[:, b]
        g, w = slopes()
        return _quadrants(*(np.bincount(cell, x, shape[0] * shape[1]).reshape(shape) for x in (g, w)))

    model.pairs = sorted(combinations(range(len(sizes)), 2), key=lambda pair: -grid(pair)[0])[:max_pairs]
    model.pair_tables = [np.zeros((sizes[a], sizes[b])) for a, b in model.pairs]
    for _ in range(pair_rounds):
        for (a, b), table in zip(model.pairs, model.pair_tables):
            step = rate * grid((a, b))[1]
            table += step
            total += step[bins[:, a], bins[:, b]]
    return model


def train(docs: DataFrame, labels: DataFrame, label: str = "quality",
          max_rows: int = MAX_TRAINING_ROWS) -> AdditiveModel:
    """Fit the model on at most ``max_rows`` labelled texts; only their features reach the driver."""

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, texts in text_slices(batches):
            found = text_features(texts)
            yield pa.RecordBatch.from_arrays(
                [pa.array(list(found), pa.list_(pa.float64())), rows.column("label")], ["features", "label"])

    rows = (labelled_texts(docs, labels, label, max_rows).mapInArrow(measure, "features array<double>, label int")
            .toArrow())
    features = rows.column("features").combine_chunks().flatten().to_numpy().reshape(-1, len(FEATURES))
    labels_found = rows.column("label").to_numpy()
    # Rows arrive in the order that tasks end; a fixed order makes the fit repeatable.
    order = np.lexsort((labels_found, *features.T))
    return fit(features[order], labels_found[order].astype(float))


def score(text: Column, model: AdditiveModel) -> Column:
    """The chance that a text has label 1, between 0 and 1; a null text is scored as an empty one."""

    @F.arrow_udf("double")
    def scored(column: pa.Array) -> pa.Array:
        batch = pa.RecordBatch.from_arrays([column], ["text"])
        parts = [model.predict(text_features(texts)) for _, texts in text_slices([batch])]
        return pa.array(np.concatenate(parts) if parts else [], pa.float64())

    return scored(text)
