"""Byte-pair encoding with content-defined chunk reuse, and decoding.

A rolling hash over the text decides where chunks end, so passages that
documents share fall into the same chunks wherever they stand. A worker
encodes each distinct chunk once. A chunk border may cut a word or a run of
white space; the ids around each join are then repaired: the span from the
last safe place of the left chunk to the first safe place of the right one is
encoded anew, across several chunks if need be, until both ends agree with what
the tokenizer makes of the whole text.
"""

from __future__ import annotations

import re
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.llm.shingles import mix64
from tessera.llm.tokens import TextEncoder, encoder, text_slices
from tessera.workers import ship_package

WINDOW = 16
"""Bytes under the rolling hash."""
MAX_CHUNKS = 100_000
"""Chunks remembered per worker; beyond it the memory starts again, results do not change."""

_SAFE = re.compile(r"(?<=\S) ")
_CODES = mix64(np.arange(1, 257, dtype=np.uint64))
_TURN = np.array([pow(0x9E3779B97F4A7C15, k, 1 << 64) for k in range(WINDOW)], np.uint64)


def chunk_ends(data: np.ndarray, bits: int) -> np.ndarray:
    """Positions behind which chunks of about 2**bits bytes end, by the bytes before them alone."""
    codes = _CODES[data]
    rolling = np.zeros(max(0, len(data) - WINDOW + 1), np.uint64)
    for k in range(WINDOW):
        rolling += codes[k:k + len(rolling)] * _TURN[k]
    ends = np.flatnonzero(rolling >> np.uint64(64 - bits) == 0) + WINDOW
    ends = ends[ends < len(data)]
    return ends[data[ends] & 0xC0 != 0x80]  # never inside a character


class ChunkEncoder:
    """Encodes texts chunk by chunk; equal to encoding every text as a whole."""

    def __init__(self, coder: TextEncoder, bits: int):
        self.coder, self.bits = coder, bits
        self._known: dict[bytes, tuple[str, np.ndarray | None, str]] = {}

    def _chunks(self, text: str) -> list[bytes]:
        raw = text.encode("utf-8", "surrogatepass")
        cuts = [0, *chunk_ends(np.frombuffer(raw, np.uint8), self.bits).tolist(), len(raw)]
        return [raw[a:b] for a, b in zip(cuts[:-1], cuts[1:])]

    def _learn(self, chunks: list[bytes]) -> None:
        """Split new chunks at their first and last safe place and encode what lies between."""
        new, bodies = [], []
        for chunk in dict.fromkeys(c for c in chunks if c not in self._known):
            text = chunk.decode("utf-8", "surrogatepass")
            first = _SAFE.search(text)
            if first is None:
                self._known[chunk] = (text, None, "")
                continue
            last = text.rfind(" ")
            while text[last - 1].isspace():
                last = text.rfind(" ", 0, last)
            new.append((chunk, text[:first.start()], text[last:]))
            bodies.append(text[first.start():last])
        ids, offsets = self.coder.encode(bodies)
        for (chunk, head, tail), a, b in zip(new, offsets[:-1], offsets[1:]):
            self._known[chunk] = (head, ids[a:b].copy(), tail)

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        if len(self._known) > MAX_CHUNKS:
            self._known = {}
        chunked = [self._chunks(text) for text in texts]
        self._learn([c for chunks in chunked for c in chunks])
        # a span to repair ends at the next safe place, so chunks without one prolong it
        spans, plans = [], []
        for chunks in chunked:
            plan, open_span = [], ""
            for chunk in chunks:
                head, body, tail = self._known[chunk]
                open_span += head
                if body is not None:
                    plan += [len(spans), body]
                    spans.append(open_span)
                    open_span = tail
            plan.append(len(spans))
            spans.append(open_span)
            plans.append(plan)
        ids, offsets = self.coder.encode(spans)
        return [np.concatenate([ids[offsets[p]:offsets[p + 1]] if isinstance(p, int) else p for p in plan])
                for plan in plans]


@lru_cache(maxsize=4)
def _chunk_encoder(path: str, bits: int) -> ChunkEncoder:
    return ChunkEncoder(encoder(path), bits)


def encode_and_decode(docs: DataFrame, tokenizer_path: str, chunk_bits: int = 8) -> DataFrame:
    """doc_id, ``ids`` (array of int) of the whole text, and ``decoded``, the text made from them.

    Special tokens are not added, and those in a text are kept when decoding.
    NULL counts as an empty text, which has no ids and decodes to an empty text.
    Repeated rows are encoded as rows of their own; other columns are left out.
    """
    ship_package(docs.sparkSession)

    def run(batches):
        chunks = _chunk_encoder(tokenizer_path, chunk_bits)
        decode = chunks.coder.tokenizer.decode
        for batch in batches:
            doc_ids = batch.column("doc_id")
            for first, last, texts in text_slices(batch, "text"):
                ids = chunks.encode(texts)
                ends = np.concatenate([[0], np.cumsum([len(x) for x in ids])]).astype(np.int32)
                yield pa.record_batch(
                    [doc_ids.slice(first, last - first),
                     pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(ids).astype(np.int32))),
                     pa.array([decode(x.tolist(), skip_special_tokens=False) for x in ids], pa.string())],
                    names=["doc_id", "ids", "decoded"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, "doc_id long, ids array<int>, decoded string")
