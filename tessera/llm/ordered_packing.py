"""Order-preserving packing of documents into training sequences.

Documents follow each other in the order of the table, and the stream is cut into
sequences. Cuts lie between documents or sentences where possible. Dynamic
programming chooses those with the least padding plus penalties for cutting a
document; a queue of ever greater costs gives the best start for every end, so the
work is linear in the number of possible cuts.
"""

from __future__ import annotations

from collections import deque
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.llm.tokens import encoder, text_slices
from tessera.workers import ship_package

SENTENCE_CUT, WORD_CUT, SEQUENCE = 8, 64, 1
"""What a cut between sentences, a cut within one, and any sequence cost, in tokens of padding."""
BLOCK_TOKENS = 400_000
"""Tokens whose cuts are chosen together; the last sequence goes over to the next block."""

_PIECE = pa.schema([("doc_id", pa.int64()), ("start", pa.int64()), ("length", pa.int64()), ("ids", pa.binary()),
                    ("doc_tokens", pa.int64()), ("sequence_id", pa.int64()), ("offset", pa.int64())])


@lru_cache(maxsize=4)
def _marks(path: str) -> np.ndarray:
    """For every id: 1 if it ends a sentence when a space follows, 2 if it ends one anyway, plus 4 if it starts with a space."""
    tokenizer = encoder(path).tokenizer
    texts = tokenizer.decode_batch([[i] for i in range(tokenizer.get_vocab_size())], skip_special_tokens=False)
    marks = np.array([2 if "\n" in t or t.endswith(("。", "！", "？")) else t.rstrip("\"')]").endswith((".", "!", "?"))
                      for t in texts], np.uint8)
    spaced = np.array([t[:1].isspace() for t in texts])
    return marks + np.uint8(4) * (spaced if spaced.any() else ~spaced)


def cut_points(ids: np.ndarray, ends: np.ndarray, marks: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """(places where the stream ``ids`` may be cut, cost of each), 0 and the end included.

    Documents end at ``ends``. A stretch of over an eighth of the capacity without a
    sentence end may also be cut inside, at places a 64th apart.
    """
    kind = marks[ids]
    sentence = np.flatnonzero((kind[:-1] & 2 > 0) | ((kind[:-1] & 1 > 0) & (kind[1:] & 4 > 0))) + 1
    points = np.union1d(np.concatenate([[0], sentence]), ends)
    step = max(1, capacity // 64)
    more = np.maximum(0, (np.diff(points) - 1) // step) * (np.diff(points) > max(1, capacity // 8))
    inner = np.repeat(points[:-1], more) + step * (np.arange(more.sum()) - np.repeat(np.cumsum(more) - more, more) + 1)
    costs = np.concatenate([np.where(np.isin(points, ends), 0, SENTENCE_CUT), np.full(len(inner), WORD_CUT)])
    points = np.concatenate([points, inner])
    order = np.argsort(points, kind="stable")
    return points[order], costs[order]


def best_cuts(points: np.ndarray, costs: np.ndarray, capacity: int, unpadded: tuple[int, ...] = ()) -> np.ndarray:
    """The cheapest way from the first of ``points`` to the last in steps of at most ``capacity``.

    A step is padded to ``capacity`` unless its length is one of ``unpadded``. Neighbouring
    points are at most ``capacity`` apart.
    """
    pairs = [np.zeros((2, 0), np.int64)]
    for size in unpadded:
        at = np.searchsorted(points, points - size)
        hit = np.flatnonzero(points[at] == points - size)
        pairs.append(np.stack([hit, at[hit]]))
    pairs = np.concatenate(pairs, axis=1)
    exact_ends, exact_starts = pairs[:, np.lexsort(pairs[::-1])].tolist()
    exact_ends.append(-1)
    places, costs, k = points.tolist(), costs.tolist(), 0
    total, level, back = [0] * len(places), [0] * len(places), [0] * len(places)
    level[0] = places[0]
    queue = deque([0])
    for j in range(1, len(places)):
        place = places[j]
        while places[queue[0]] < place - capacity:
            queue.popleft()
        start = queue[0]
        least = level[start] + capacity - place
        while exact_ends[k] == j:
            if total[exact_starts[k]] < least:
                start = exact_starts[k]
                least = total[start]
            k += 1
        total[j], back[j] = least + costs[j] + SEQUENCE, start
        level[j] = total[j] + place
        while queue and level[queue[-1]] > level[j]:
            queue.pop()
        queue.append(j)
    chosen = [len(places) - 1]
    while chosen[-1]:
        chosen.append(back[chosen[-1]])
    return points[chosen[::-1]]


def pack_in_order(docs: DataFrame, tokenizer_path: str, end_id: int, capacity: int,
                  unpadded: tuple[int, ...] = (), block_tokens: int = BLOCK_TOKENS) -> DataFrame:
    """Pieces of all documents (doc_id, text) and their places in sequences of at most ``capacity`` tokens.

    Returns doc_id, start (the document's ids before the piece), length, ids (unsigned
    32-bit little-endian), doc_tokens, sequence_id and offset. Every document is closed
    by ``end_id``, which is all that NULL and empty texts hold. Sequences of the lengths
    ``unpadded`` need no padding. Each partition of the table is a stream of its own,
    so it adds one last sequence. Repeated rows are separate documents; other columns
    are left out, and an empty table gives no pieces.
    """
    ship_package(docs.sparkSession)

    def run(batches):
        coder, marks = encoder(tokenizer_path), _marks(tokenizer_path)
        sequences = TaskContext.get().partitionId() << 33
        held: list[tuple] = []  # doc_id, ids before, tokens of the document, ids

        def close(last: bool):
            nonlocal sequences, held
            ids = np.concatenate([h[3] for h in held])
            ends = np.cumsum([len(h[3]) for h in held])
            cuts = best_cuts(*cut_points(ids, ends, marks, capacity), capacity, unpadded)
            if not last and len(cuts) > 2:
                cuts = cuts[:-1]
            bounds = np.union1d(cuts, ends[ends < cuts[-1]])
            firsts = bounds[:-1]
            which = np.searchsorted(ends, firsts, side="right")
            sequence = np.searchsorted(cuts, firsts, side="right") - 1
            inside = firsts - np.concatenate([[0], ends])[which]
            before, tokens = (np.array([h[i] for h in held], np.int64) for i in (1, 2))
            data = ids.astype("<u4")
            columns = [[held[d][0] for d in which], before[which] + inside, np.diff(bounds),
                       [data[a:b].tobytes() for a, b in zip(firsts, bounds[1:])], tokens[which],
                       sequences + sequence, firsts - cuts[sequence]]
            sequences += len(cuts) - 1
            left = int(np.searchsorted(ends, cuts[-1], side="right"))
            held = held[left:]
            if held:
                doc, start, count, rest = held[0]
                used = len(rest) - int(ends[left] - cuts[-1])
                held[0] = (doc, start + used, count, rest[used:])
            return pa.record_batch([pa.array(c, t) for c, t in zip(columns, _PIECE.types)], schema=_PIECE)

        size = 0
        for batch in batches:
            doc_ids = batch.column("doc_id").to_pylist()
            for first, last, texts in text_slices(batch, "text"):
                ids, offsets = coder.encode(texts)
                for doc, a, b in zip(doc_ids[first:last], offsets[:-1], offsets[1:]):
                    held.append((doc, 0, int(b - a) + 1, np.append(ids[a:b], np.int32(end_id))))
                    size += len(held[-1][3])
                    if size >= block_tokens:
                        yield close(False)
                        size = sum(len(h[3]) for h in held)
        if held:
            yield close(True)

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        run, "doc_id long, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long")
