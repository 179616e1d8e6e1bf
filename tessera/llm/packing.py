"""Best-fit packing of token pieces into fixed-length training sequences.

The work proceeds in bulk steps, longest pieces first. Pieces and open gaps
are sorted by size; all pieces of one length look up their successor, the
smallest gap that holds them, at once. Where several want the same gap, their
rank decides who gets which; the gaps shrink, and the next length follows.

Lengths are whole numbers up to the sequence length, so one step per length is
enough, and sizes with counts describe the sweep completely: it handles at
most ``capacity`` size classes however many pieces there are. Ranks and places
are worked out where the rows are.
"""

from __future__ import annotations

import bisect

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tessera.llm.tokens import encoder, text_slices
from tessera.llm.workspace import Workspace
from tessera.workers import ship_package


def token_pieces(docs: DataFrame, tokenizer_path: str, end_id: int, capacity: int) -> DataFrame:
    """Cut every document's ids, closed by ``end_id``, into pieces of at most ``capacity`` ids.

    Returns doc_id, piece (from 0), start (the document's ids before it), length
    and ids (unsigned 32-bit little-endian). NULL and empty texts give one piece
    holding the end id alone; repeated rows are separate documents.
    """
    ship_package(docs.sparkSession)

    def cut(batches):
        coder = encoder(tokenizer_path)
        for batch in batches:
            doc_ids = batch.column("doc_id").to_pylist()
            for first, last, texts in text_slices(batch, "text"):
                ids, offsets = coder.encode(texts)
                rows = []
                for doc, a, b in zip(doc_ids[first:last], offsets[:-1], offsets[1:]):
                    whole = np.append(ids[a:b], end_id).astype("<u4")
                    rows += [(doc, i, i * capacity, len(part), part.tobytes()) for i, part in
                             enumerate(whole[k:k + capacity] for k in range(0, len(whole), capacity))]
                columns = zip(*rows)
                yield pa.record_batch([pa.array(c, t) for c, t in zip(columns, _PIECES.types)], schema=_PIECES)

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        cut, "doc_id long, piece int, start long, length long, ids binary")


_PIECES = pa.schema([("doc_id", pa.int64()), ("piece", pa.int32()), ("start", pa.int64()),
                     ("length", pa.int64()), ("ids", pa.binary())])


def sweep(counts: dict[int, int], capacity: int) -> list[tuple[int, int, int, int, int]]:
    """Places for ``counts`` pieces of each length, as runs of equally filled sequences.

    A run (length, first rank, pieces per sequence, first sequence, offset) says:
    from that rank on, pieces of that length go to consecutive sequences, so many
    to each, behind what already lies there.
    """
    gaps: dict[int, list[tuple[int, int]]] = {}
    sizes: list[int] = []
    runs: list[tuple[int, int, int, int, int]] = []
    opened = 0

    def leave(size: int, first: int, count: int) -> None:
        if size and count:
            if size not in gaps:
                gaps[size] = []
                bisect.insort(sizes, size)
            gaps[size].append((first, count))

    for length in sorted(counts, reverse=True):
        rank, left = 0, counts[length]
        while left:
            successor = bisect.bisect_left(sizes, length)
            if successor < len(sizes):
                size = sizes[successor]
                first, count = gaps[size].pop()
                if not gaps[size]:
                    del gaps[size], sizes[successor]
            else:
                size, first = capacity, opened
                count = -(-left // (capacity // length))
                opened += count
            each = size // length
            full = min(count, left // each)
            if full:
                runs.append((length, rank, each, first, capacity - size))
                leave(size - each * length, first, full)
                rank, left = rank + full * each, left - full * each
            if full < count:
                if left:  # fewer than one sequence takes
                    runs.append((length, rank, left, first + full, capacity - size))
                    leave(size - left * length, first + full, 1)
                    full, left = full + 1, 0
                leave(size, first + full, count - full)
    return runs


def best_fit(pieces: DataFrame, capacity: int) -> DataFrame:
    """Give every row of ``pieces`` a ``sequence_id`` and an ``offset`` in that sequence.

    ``length`` (1 to ``capacity``) is the space a row needs; all other columns are
    kept, and columns already named like the new ones are replaced. Sequences are
    filled without gaps from offset 0. An empty table stays empty. Rows whose
    length is NULL or out of range raise an error.
    """
    spark = pieces.sparkSession
    ship_package(spark)
    work = Workspace(spark, "packing")
    kept = [c for c in pieces.columns if c.lower() not in ("sequence_id", "offset")]
    # the given columns stay together in one, so none of them clashes with those added here
    rows = work.save("pieces", pieces.select(F.struct(*kept).alias("piece"), F.col("length").cast("long").alias("length"),
                                             F.monotonically_increasing_id().alias("row")))
    # a row's rank among its length: rows of earlier parts plus its number within its part
    part = F.shiftright("row", 33)
    by_part = work.save("counts", rows.groupBy("length", part.alias("part")).agg(F.count("*").alias("rows")))
    counts = {r[0]: r[1] for r in by_part.groupBy("length").agg(F.sum("rows")).collect()}
    if any(n is None or not 1 <= n <= capacity for n in counts):
        raise ValueError(f"piece lengths must lie between 1 and {capacity}")
    runs = sorted(sweep(counts, capacity))
    before = by_part.select("length", "part", (F.sum("rows").over(
        Window.partitionBy("length").orderBy("part")) - F.col("rows")).alias("before"))
    place_in_part = F.row_number().over(Window.partitionBy("length", "part").orderBy("row"))
    ranked = (rows.withColumn("part", part).withColumn("place", place_in_part).join(before, ["length", "part"])
              .select("piece", "length", (F.col("place") - 1 + F.col("before")).alias("rank")))
    plan = spark.sparkContext.broadcast(np.array(runs, np.int64).reshape(-1, 5))

    def place(batches):
        length, rank, each, first, offset = plan.value.T
        key = length * (1 << 48) + rank
        for batch in batches:
            n, r = (batch.column(c).to_numpy() for c in ("length", "rank"))
            run = np.searchsorted(key, n * (1 << 48) + r, side="right") - 1
            inside = r - rank[run]
            yield pa.record_batch(
                [batch.column("piece"), pa.array(first[run] + inside // each[run]),
                 pa.array(offset[run] + inside % each[run] * n)],
                names=["piece", "sequence_id", "offset"])

    schema = rows.select("piece", F.lit(0).cast("long").alias("sequence_id"), F.lit(0).cast("long").alias("offset")).schema
    return ranked.mapInArrow(place, schema).select("piece.*", "sequence_id", "offset")
