"""Toxicity scores from a bidirectional gated recurrent network, trained and run in NumPy.

A text is read in overlapping windows of words. Each word enters as the sum of the
embeddings of its whole form and of its first characters, as far as training knew
them, and as a profile of its character pairs. Two
gated recurrent layers read a window in both directions, attention pools their
states, and a document scores as high as its most toxic window.

Labels belong to documents, not windows. A toxic document teaches through the
window that currently looks worst, a clean one through its own worst window and
random others.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.llm.labelled import score_column, training_documents
from tessera.llm.shingles import buffers, hash_spans, mix64, text_batches, word_spans
from tessera.workers import ship_package

TRAINING_ROWS = 6_000
"""Labelled documents used to train the network; scoring covers every document."""
TRAINING_BYTES = 65_536
"""Longer documents are not trained on, since the driver holds the texts of the sample."""
WINDOW, STRIDE = 32, 16
HIDDEN, EMBEDDING, PROFILE = 8, 8, 8
PREFIXES = (4, 6)
"""Bytes at the start of a word that have embeddings of their own, so unknown words of a known stem count."""
MAX_FORMS = 16_384
"""Size of the vocabulary of words and word starts; other words enter by their characters alone."""

_BREAKS = np.ones(256, bool)
_BREAKS[[*range(65, 91), *range(97, 123), *range(128, 256)]] = False
_LOWER = np.arange(256, dtype=np.int64)
_LOWER[65:91] += 32
# eight values from 0 to 3 per character pair, in 16-bit lanes of two 64-bit numbers
_PAIR_CODES = mix64(np.arange(2 * 65536, dtype=np.uint64)).reshape(2, -1) & np.uint64(0x0003000300030003)


@dataclass
class Words:
    """All words of a batch of texts: hashes of the word and its starts, character profile, words per text."""

    hashes: np.ndarray
    profiles: np.ndarray
    counts: np.ndarray


def read_words(texts: pa.Array) -> Words:
    """Words are runs of letters; punctuation, digits and white space separate them."""
    padded, starts, ends, counts = word_spans(*buffers(texts), _BREAKS)
    lower = _LOWER[padded]
    pairs = np.append(lower[:-1] * 256 + lower[1:], 0)
    lanes = np.empty((len(starts), 2), np.uint64)
    for i in range(2):
        sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(_PAIR_CODES[i][pairs], dtype=np.uint64)])
        lanes[:, i] = sums[ends] - sums[starts]
    profiles = lanes.view("<u2").astype(np.float32) / (ends - starts)[:, None].astype(np.float32) - np.float32(1.5)
    spans = [hash_spans(padded, starts, ends)]
    spans += [mix64(hash_spans(padded, starts, np.minimum(starts + n, ends)) + np.uint64(n)) for n in PREFIXES]
    return Words(np.column_stack(spans), profiles, counts)


def windows(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(text, first word, length) of overlapping windows that cover every word of every text."""
    number = np.where(counts > WINDOW, -(-(counts - WINDOW) // STRIDE) + 1, (counts > 0).astype(np.int64))
    owner = np.repeat(np.arange(len(counts)), number)
    inside = np.arange(len(owner)) - np.repeat(np.cumsum(number) - number, number)
    # the last window ends with the text
    start = np.minimum(inside * STRIDE, np.maximum(counts[owner] - WINDOW, 0))
    return owner, (np.cumsum(counts) - counts)[owner] + start, np.minimum(counts[owner], WINDOW)


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def _read(inputs: np.ndarray, weights: np.ndarray, live: np.ndarray | None, keep: bool):
    """States of one direction, step by step, for inputs of shape (steps, windows, 3 * HIDDEN)."""
    steps, count, _ = inputs.shape
    state = np.zeros((count, HIDDEN), np.float32)
    states, saved = np.empty((steps, count, HIDDEN), np.float32), []
    for t in range(steps):
        back = state @ weights
        gates = _sigmoid(inputs[t, :, :2 * HIDDEN] + back[:, :2 * HIDDEN])
        update, reset = gates[:, :HIDDEN], gates[:, HIDDEN:]
        fresh = np.tanh(inputs[t, :, 2 * HIDDEN:] + reset * back[:, 2 * HIDDEN:])
        new = fresh + update * (state - fresh)
        if live is not None:
            new = np.where(live[t][:, None], new, state)
        if keep:
            saved.append((state, update, reset, fresh, back[:, 2 * HIDDEN:]))
        states[t] = state = new
    return states, saved


def _unread(slopes: np.ndarray, saved: list, weights: np.ndarray, live: np.ndarray):
    """Gradients of :func:`_read` for its inputs and weights, from those for its states."""
    into, total = np.empty((*slopes.shape[:2], 3 * HIDDEN), np.float32), np.zeros_like(weights)
    carry = np.zeros(slopes.shape[1:], np.float32)
    for t in range(len(slopes) - 1, -1, -1):
        state, update, reset, fresh, back = saved[t]
        slope, on = slopes[t] + carry, live[t][:, None]
        moved = slope * on
        d_fresh = moved * (1 - update) * (1 - fresh ** 2)
        d_update = moved * (state - fresh) * update * (1 - update)
        d_reset = d_fresh * back * reset * (1 - reset)
        into[t] = np.concatenate([d_update, d_reset, d_fresh], axis=1)
        through = np.concatenate([d_update, d_reset, d_fresh * reset], axis=1)
        total += state.T @ through
        carry = through @ weights.T + moved * update + slope * ~on
    return into, total


class Network:
    """Embeddings, one recurrent layer per direction, attention and an output unit."""

    def __init__(self, vocabulary: np.ndarray, leanings: np.ndarray, seed: int = 0):
        """``vocabulary``: ascending word hashes; ``leanings``: how much each word suggests label 1, a first guess."""
        rng = np.random.default_rng(seed)
        # leanings stay as they are: only the other coordinates are learned
        draw = lambda *shape: (rng.standard_normal(shape) / np.sqrt(shape[0])).astype(np.float32)
        self.vocabulary = vocabulary
        embedding = rng.standard_normal((len(vocabulary) + 1, EMBEDDING)).astype(np.float32) * np.float32(0.1)
        embedding[1:, 0] = leanings
        embedding[0] = 0
        self.weights = {"embedding": embedding, "attention": draw(2 * HIDDEN), "output": draw(2 * HIDDEN),
                        "bias": np.array([-2], np.float32)}
        for way in ("forward", "backward"):
            self.weights |= {f"{way}_in": draw(EMBEDDING + PROFILE, 3 * HIDDEN), f"{way}_state": draw(HIDDEN, 3 * HIDDEN),
                             f"{way}_bias": np.zeros(3 * HIDDEN, np.float32)}
        self._moments = {k: (np.zeros_like(v), np.zeros_like(v)) for k, v in self.weights.items()}
        self._steps = 0

    def numbers(self, hashes: np.ndarray) -> np.ndarray:
        """Position of each word in the embedding table, 0 for unknown ones."""
        if not len(self.vocabulary):
            return np.zeros(hashes.shape, np.int64)
        at = np.minimum(np.searchsorted(self.vocabulary, hashes), len(self.vocabulary) - 1)
        return np.where(self.vocabulary[at] == hashes, at + 1, 0)

    def _pool(self, states: np.ndarray, live: np.ndarray | None):
        w = self.weights
        focus = states @ w["attention"]
        if live is not None:
            focus = np.where(live, focus, -1e9)
        share = np.exp(focus - focus.max(axis=0))
        share /= share.sum(axis=0)
        values = states @ w["output"]
        return share, values, (share * values).sum(axis=0) + w["bias"][0]

    def score_windows(self, numbers: np.ndarray, profiles: np.ndarray, first: np.ndarray, length: np.ndarray,
                      batch: int = 2048) -> np.ndarray:
        """Logit of every window; windows are given in the order of their words."""
        w, out = self.weights, np.empty(len(first), np.float32)
        tables = [(w["embedding"] @ w[f"{way}_in"][:EMBEDDING], w[f"{way}_in"][EMBEDDING:], w[f"{way}_bias"])
                  for way in ("forward", "backward")]
        for i in range(0, len(first), batch):
            some = np.arange(i, min(i + batch, len(first)))
            low, high = first[some].min(), (first[some] + length[some]).max()
            projected = []
            for table, mix, bias in tables:
                words = profiles[low:high].astype(np.float32) @ mix + bias
                for form in numbers[low:high].T:
                    words += table[form]
                projected.append(words)
            whole = length[some] == WINDOW
            for group, inside in ((some[whole], None), (some[~whole], np.arange(WINDOW)[:, None])):
                if not len(group):
                    continue
                live = None if inside is None else inside < length[group]
                words = first[group] - low + (np.arange(WINDOW)[:, None] if live is None else np.where(live, inside, 0))
                ahead, _ = _read(projected[0][words], w["forward_state"], live, False)
                behind, _ = _read(projected[1][words[::-1]], w["backward_state"], None if live is None else live[::-1], False)
                out[group] = self._pool(np.concatenate([ahead, behind[::-1]], axis=2), live)[2]
        return out

    def learn(self, numbers: np.ndarray, profiles: np.ndarray, first: np.ndarray, length: np.ndarray,
              labels: np.ndarray, rate: float = 0.01) -> float:
        """One step of gradient descent with adaptive moments on a batch of windows; returns the loss before it."""
        w = self.weights
        inside = np.arange(WINDOW)[:, None]
        live = inside < length
        words = first + np.where(live, inside, 0)
        x = np.concatenate([w["embedding"][numbers[words]].sum(axis=2), profiles[words].astype(np.float32)], axis=2)
        into = {way: x @ w[f"{way}_in"] + w[f"{way}_bias"] for way in ("forward", "backward")}
        ahead, saved_ahead = _read(into["forward"], w["forward_state"], live, True)
        behind, saved_behind = _read(into["backward"][::-1], w["backward_state"], live[::-1], True)
        states = np.concatenate([ahead, behind[::-1]], axis=2)
        share, values, logits = self._pool(states, live)
        chance = _sigmoid(logits)
        slope = (chance - labels).astype(np.float32) / np.float32(len(labels))
        pooled = (share * values).sum(axis=0)
        d_focus, d_value = share * (values - pooled) * slope, share * slope
        d_states = d_focus[..., None] * w["attention"] + d_value[..., None] * w["output"]
        found = {"bias": slope.sum(keepdims=True), "attention": np.einsum("tb,tbh->h", d_focus, states),
                 "output": np.einsum("tb,tbh->h", d_value, states)}
        d_x = np.zeros_like(x)
        for way, saved, turn in (("forward", saved_ahead, 1), ("backward", saved_behind, -1)):
            part = d_states[..., :HIDDEN] if turn == 1 else d_states[::-1, :, HIDDEN:]
            d_in, found[f"{way}_state"] = _unread(part, saved, w[f"{way}_state"], live[::turn])
            d_in = d_in[::turn]
            found[f"{way}_in"] = np.einsum("tbi,tbo->io", x, d_in, optimize=True)
            found[f"{way}_bias"] = d_in.sum(axis=(0, 1))
            d_x += d_in @ w[f"{way}_in"].T
        found["embedding"] = np.zeros_like(w["embedding"])
        for form in range(numbers.shape[1]):
            np.add.at(found["embedding"], numbers[words, form][live], d_x[..., :EMBEDDING][live])
        found["embedding"][0] = found["embedding"][:, 0] = 0
        self._steps += 1
        for name, slope_of in found.items():
            mean, square = self._moments[name]
            mean += 0.1 * (slope_of - mean)
            square += 0.01 * (slope_of ** 2 - square)
            pace = rate / 10 if name == "embedding" else rate  # slow, or it learns its few documents by heart
            w[name] -= (pace * (mean / (1 - 0.9 ** self._steps)) / (np.sqrt(square / (1 - 0.99 ** self._steps)) + 1e-6)
                        ).astype(np.float32)
        return float(-np.log(np.where(labels > 0, chance, 1 - chance) + 1e-9).mean())

    def score(self, texts: pa.Array) -> np.ndarray:
        """Probability of label 1 for every text; a text without words scores 0."""
        words = read_words(texts)
        owner, first, length = windows(words.counts)
        worst = np.full(len(words.counts), -np.inf)
        np.maximum.at(worst, owner, self.score_windows(self.numbers(words.hashes), words.profiles, first, length))
        return _sigmoid(worst) * (words.counts > 0)


def _leanings(forms: np.ndarray, toxic: np.ndarray, base: float) -> tuple[np.ndarray, np.ndarray]:
    """(vocabulary, leaning of each form towards label 1), from forms in 5 documents or more.

    ``forms`` lists each form once per document, ``toxic`` that document's label. The
    leaning is how many standard deviations the toxic documents with the form exceed
    what chance would give, scaled and bounded.
    """
    vocabulary, which = np.unique(forms, return_inverse=True)
    total = np.bincount(which, minlength=len(vocabulary))
    excess = (np.bincount(which, toxic, len(vocabulary)) - total * base) / np.sqrt(total * base * (1 - base))
    kept = np.flatnonzero(total >= 5)
    kept = np.sort(kept[np.argsort(-np.abs(excess[kept]), kind="stable")[:MAX_FORMS]])
    return vocabulary[kept], np.clip(excess[kept] / 5, -1, 3).astype(np.float32)


def _document_forms(words: Words) -> list[np.ndarray]:
    ends = np.cumsum(words.counts)
    return [np.unique(words.hashes[a:b]) for a, b in zip(ends - words.counts, ends)]


def fit(texts: pa.Array, labels: np.ndarray, rounds: int = 4, steps: int = 120, batch: int = 256,
        seed: int = 0) -> Network:
    """Train on whole documents with 0/1 labels."""
    rng = np.random.default_rng(seed)
    slices = [texts.slice(i, 200) for i in range(0, len(texts), 200)]
    forms = [f for part in slices for f in _document_forms(read_words(part))]
    told = labels[np.array([len(f) > 0 for f in forms], bool)]
    if len(np.unique(told)) < 2:  # nothing to tell apart: every score is near the one label of the texts with words
        network = Network(np.zeros(0, np.uint64), np.zeros(0, np.float32), seed)
        network.weights["output"][:] = 0
        network.weights["bias"][:] = 4 if len(told) and told[0] else -4
        return network
    network = Network(*_leanings(np.concatenate(forms), np.repeat(labels, [len(f) for f in forms]), labels.mean()), seed)
    del forms
    read = []  # compact: the words of all training documents stay in memory
    for part in slices:
        words = read_words(part)
        read.append((network.numbers(words.hashes).astype(np.uint16), words.profiles.astype(np.float16), words.counts))
    numbers, profiles, counts = (np.concatenate(x) for x in zip(*read))
    del read
    owner, first, length = windows(counts)
    # before the network has learned anything, the window with the most suspicious word looks worst
    lean = network.weights["embedding"][:, 0][numbers].max(axis=1)
    looks = np.array([lean[a:a + n].max() for a, n in zip(first, length)])
    for turn in range(rounds):
        if turn:
            looks = network.score_windows(numbers, profiles, first, length)
        order = np.lexsort((-looks, owner))
        worst = order[np.concatenate([[True], np.diff(owner[order]) > 0])]
        toxic, clean = worst[labels[owner[worst]] == 1], worst[labels[owner[worst]] == 0]
        ordinary = np.flatnonzero(labels[owner] == 0)
        for _ in range(steps):
            some = np.concatenate([rng.choice(toxic, batch // 8), rng.choice(clean, batch // 2),
                                   rng.choice(ordinary, batch - batch // 8 - batch // 2)])
            network.learn(numbers, profiles, first[some], length[some], labels[owner[some]],
                          0.01 * (1 - turn / (rounds + 1)))
    return network


def train(docs: DataFrame, labels: DataFrame, label: str = "toxic", max_rows: int = TRAINING_ROWS) -> Network:
    """Train on a bounded sample of labelled documents (see :mod:`tessera.llm.labelled`)."""
    rows = training_documents(docs, labels, label, max_rows)
    rows = rows.where(F.coalesce(F.octet_length("text"), F.lit(0)) <= TRAINING_BYTES).toPandas()
    rows = rows.assign(text=rows.text.fillna("")).sort_values(["label", "text"], kind="stable")
    return fit(pa.array(rows.text, pa.large_string()), rows.label.to_numpy())


def toxicity_score(docs: DataFrame, network: Network) -> Column:
    """The toxicity (0 to 1) of the whole ``text`` of every row of ``docs``, NULL as empty.

    All windows of a text are scored. A text without words scores 0.
    """
    ship_package(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast(network)
    return score_column(docs["text"], lambda texts: shared.value.score(texts))


def with_toxicity(docs: DataFrame, network: Network) -> DataFrame:
    """Add :func:`toxicity_score` as a column to every row.

    All other columns are kept, and one already named toxicity_score is replaced.
    """
    return docs.withColumn("toxicity_score", toxicity_score(docs, network))
