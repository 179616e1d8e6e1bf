"""Document quality from a generalised additive model with pairwise interactions.

Each feature has a lookup table over its bins, and so has each chosen pair of
features. The tables are learned by cyclic boosting: feature after feature adds a
small step of a shallow tree, over and over, then the pairs do. A document's
score is the sum of the entries its bins select.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame

from tessera.llm.labelled import score_column, training_documents
from tessera.llm.shingles import buffers, mix64, text_batches, word_hashes
from tessera.workers import ship_package

TRAINING_ROWS = 20_000
"""Labelled documents used to fit the model; scoring covers every document."""

_GROUPS = [b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"!?", b"|", b"#$%&*+<=>@^_~\\", b".,;:", b"0123456789", b" ", b"\n",
           b"\"'()[]{}-/", bytes(range(128, 256))]
_GROUP = np.zeros(256, np.int64)
for _i, _chars in enumerate(_GROUPS, 1):
    _GROUP[list(_chars)] = _i
FEATURES = len(_GROUPS) + 6


def _distinct_share(values: np.ndarray, owner: np.ndarray, counts: np.ndarray) -> np.ndarray:
    order = np.lexsort((values, owner))
    values, owner = values[order], owner[order]
    fresh = np.ones(len(values), bool)
    fresh[1:] = (values[1:] != values[:-1]) | (owner[1:] != owner[:-1])
    return np.bincount(owner[fresh], minlength=len(counts)) / np.maximum(counts, 1)


def features(texts: pa.Array) -> np.ndarray:
    """One row of ``FEATURES`` numbers per text: character mix, word lengths and repetition."""
    data, offsets = buffers(texts)
    count, size = len(texts), np.diff(offsets)
    mix = np.bincount(np.repeat(np.arange(count), size) * (len(_GROUPS) + 1) + _GROUP[data],
                      minlength=count * (len(_GROUPS) + 1)).reshape(count, -1)[:, 1:] / np.maximum(size, 1)[:, None]
    hashes, words = word_hashes(data, offsets)
    owner = np.repeat(np.arange(count), words)
    follows = owner[1:] == owner[:-1]
    pairs = mix64(hashes[1:] * np.uint64(3) + hashes[:-1])[follows]
    repeats = np.bincount(owner[1:][follows & (hashes[1:] == hashes[:-1])], minlength=count)
    return np.column_stack([
        mix, np.log1p(size), np.log1p(words), size / np.maximum(words, 1), _distinct_share(hashes, owner, words),
        _distinct_share(pairs, owner[1:][follows], np.maximum(words - 1, 0)), repeats / np.maximum(words, 1)])


@dataclass
class AdditiveModel:
    """Bin edges per feature, a table per feature and a table per pair of features."""

    intercept: float
    edges: list[np.ndarray]
    tables: list[np.ndarray]
    pairs: dict[tuple[int, int], np.ndarray]

    def bins(self, x: np.ndarray) -> np.ndarray:
        return np.column_stack([np.searchsorted(e, x[:, f], side="right") for f, e in enumerate(self.edges)])

    def score(self, x: np.ndarray) -> np.ndarray:
        """Probability of label 1 for each row of features."""
        bins = self.bins(x)
        total = np.full(len(x), self.intercept)
        for f, table in enumerate(self.tables):
            total += table[bins[:, f]]
        for (f, g), table in self.pairs.items():
            total += table[bins[:, f], bins[:, g]]
        return 1 / (1 + np.exp(-total))


def _leaf(gradient, weight):
    return gradient / (weight + 1.0)


def _tree(gradient: np.ndarray, weight: np.ndarray) -> np.ndarray:
    """Values over the bins of one feature from a tree with up to three leaves."""
    cuts = [0, len(gradient)]
    for _ in range(2):
        best = (1e-9, None)
        for low, high in zip(cuts[:-1], cuts[1:]):
            g, w = np.cumsum(gradient[low:high]), np.cumsum(weight[low:high])
            gain = (g * _leaf(g, w) + (g[-1] - g) * _leaf(g[-1] - g, w[-1] - w) - g[-1] * _leaf(g[-1], w[-1]))[:-1]
            if len(gain) and gain.max() > best[0]:
                best = (gain.max(), low + int(gain.argmax()) + 1)
        if best[1] is None:
            break
        cuts = sorted([*cuts, best[1]])
    return np.concatenate([np.full(b - a, _leaf(gradient[a:b].sum(), weight[a:b].sum())) for a, b in zip(cuts[:-1], cuts[1:])])


def _quadrants(gradient: np.ndarray, weight: np.ndarray) -> tuple[float, np.ndarray]:
    """(gain, values over the bins of a pair) of the best cut into four quadrants."""
    g, w = gradient.cumsum(0).cumsum(1), weight.cumsum(0).cumsum(1)
    corners = [(g, w), (g[:, -1:] - g, w[:, -1:] - w), (g[-1:] - g, w[-1:] - w),
               (g[-1, -1] - g[:, -1:] - g[-1:] + g, w[-1, -1] - w[:, -1:] - w[-1:] + w)]
    gain = sum(a * _leaf(a, b) for a, b in corners)
    i, j = np.unravel_index(gain.argmax(), gain.shape)
    values = np.empty_like(gradient)
    for (a, b), where in zip(corners, ((slice(0, i + 1), slice(0, j + 1)), (slice(0, i + 1), slice(j + 1, None)),
                                       (slice(i + 1, None), slice(0, j + 1)), (slice(i + 1, None), slice(j + 1, None)))):
        values[where] = _leaf(a[i, j], b[i, j])
    return float(gain[i, j]), values


def fit(x: np.ndarray, y: np.ndarray, bins: int = 32, rounds: int = 150, pair_rounds: int = 50, pairs: int = 6,
        rate: float = 0.15) -> AdditiveModel:
    """Learn the tables from features ``x`` and 0/1 labels ``y``; without both labels every score is their mean."""
    base = np.clip(y.mean() if len(y) else 0.5, 0.001, 0.999)
    edges = [np.unique(np.quantile(c, np.arange(1, bins) / bins)) if len(c) else np.zeros(0) for c in x.T]
    model = AdditiveModel(float(np.log(base / (1 - base))), edges, [np.zeros(len(e) + 1) for e in edges], {})
    if len(np.unique(y)) < 2:
        return model
    codes = model.bins(x)
    total = np.full(len(y), model.intercept)

    def sums(code: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
        p = 1 / (1 + np.exp(-total))
        return np.bincount(code, y - p, size), np.bincount(code, p * (1 - p), size)

    for _ in range(rounds):
        for f, table in enumerate(model.tables):
            step = rate * _tree(*sums(codes[:, f], len(table)))
            table += step
            total += step[codes[:, f]]
    shapes = {(f, g): (len(model.tables[f]), len(model.tables[g])) for f, g in combinations(range(x.shape[1]), 2)}
    joint = {pair: codes[:, pair[0]] * shape[1] + codes[:, pair[1]] for pair, shape in shapes.items()}
    grid = lambda pair: [s.reshape(shapes[pair]) for s in sums(joint[pair], int(np.prod(shapes[pair])))]
    chosen = sorted(shapes, key=lambda pair: -_quadrants(*grid(pair))[0])[:pairs]
    model.pairs = {pair: np.zeros(shapes[pair]) for pair in chosen}
    for _ in range(pair_rounds):
        for pair, table in model.pairs.items():
            step = rate * _quadrants(*grid(pair))[1]
            table += step
            total += step.ravel()[joint[pair]]
    return model


def train(docs: DataFrame, labels: DataFrame, label: str = "quality", max_rows: int = TRAINING_ROWS) -> AdditiveModel:
    """Fit the model on a bounded sample of labelled documents (see :mod:`tessera.llm.labelled`)."""
    ship_package(docs.sparkSession)

    def measure(batches):
        for batch in text_batches(batches):
            yield pa.record_batch([pa.array(features(batch.column("text")).tolist(), pa.list_(pa.float64())),
                                   batch.column("label")], names=["x", "y"])

    rows = training_documents(docs, labels, label, max_rows).mapInArrow(measure, "x array<double>, y int").toPandas()
    x = np.stack(rows.x.to_numpy()) if len(rows) else np.zeros((0, FEATURES))
    order = np.lexsort(x.T)  # the model does not depend on the order in which rows arrive
    return fit(x[order], rows.y.to_numpy()[order])


def quality_score(docs: DataFrame, model: AdditiveModel) -> Column:
    """The quality (0 to 1) of the whole ``text`` of every row of ``docs``, NULL as empty."""
    ship_package(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast(model)
    return score_column(docs["text"], lambda texts: shared.value.score(features(texts)))


def with_quality(docs: DataFrame, model: AdditiveModel) -> DataFrame:
    """Add :func:`quality_score` as a column to every row.

    All other columns are kept, and one already named quality_score is replaced.
    """
    return docs.withColumn("quality_score", quality_score(docs, model))
