"""Token files: frequency-ranked ids in a byte-aligned variable-length code.

Ids are replaced by their rank in the corpus, most frequent first, so common
ones take one byte. The byte counts (two bits each) stand apart from the data
bytes, four to a control byte, so NumPy decodes whole blocks by table lookup.

A folder of token files holds ``blocks`` (Parquet, one row per block of
documents in ascending doc_id order: document ids, their id counts, control
bytes, data bytes) and ``vocabulary`` (the id of every rank).
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.llm.tokens import encoder, text_slices
from tessera.llm.workspace import Workspace
from tessera.workers import ship_package

_BYTES = np.array([[(control >> 2 * i & 3) + 1 for i in range(4)] for control in range(256)], np.uint8)
_MASKS = np.array([0, 0xFF, 0xFFFF, 0xFFFFFF, 0xFFFFFFFF], np.uint32)

_BLOCK = pa.schema([("part", pa.int32()), ("block", pa.int32()), ("before", pa.int64()),
                    ("doc_ids", pa.list_(pa.int64())), ("counts", pa.list_(pa.int64())),
                    ("control", pa.binary()), ("data", pa.binary())])


def _places(counts: np.ndarray) -> np.ndarray:
    """Where the values of consecutive runs lie once every run starts at a control byte of its own."""
    room = -(-counts // 4) * 4
    return np.arange(counts.sum()) + np.repeat(np.cumsum(room - counts) - (room - counts), counts)


def _control(extra: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Control bytes of consecutive runs from the number of bytes that each value has beyond its first."""
    padded = np.zeros((-(-counts // 4)).sum() * 4, np.uint8)
    padded[_places(counts)] = extra
    return padded[::4] | padded[1::4] << 2 | padded[2::4] << 4 | padded[3::4] << 6


def _pack_runs(values: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(control bytes, data bytes, data bytes of each run) of consecutive runs of unsigned 32-bit values."""
    values = values.astype("<u4")
    extra = (values > 0xFF).astype(np.uint8) + (values > 0xFFFF) + (values > 0xFFFFFF)
    data = values.view(np.uint8).reshape(-1, 4)[np.arange(4) <= extra[:, None]]
    ends = np.concatenate([[0], np.cumsum(extra, dtype=np.int64)])[np.concatenate([[0], np.cumsum(counts)])]
    return _control(extra, counts), data, np.diff(ends) + counts


def pack_numbers(values: np.ndarray) -> tuple[bytes, bytes]:
    """(control bytes, data bytes) of unsigned 32-bit values."""
    control, data, _ = _pack_runs(values, np.array([len(values)]))
    return control.tobytes(), data.tobytes()


def _join_runs(control: bytes, counts: np.ndarray) -> bytes:
    """Control bytes of one run that holds the values of all given runs; their data bytes only need to be joined."""
    sizes = _BYTES[np.frombuffer(control, np.uint8)].reshape(-1)[_places(counts)]
    return _control(sizes - 1, np.array([len(sizes)])).tobytes()


def _binary(values: np.ndarray, lengths: np.ndarray) -> pa.Array:
    """Binary array whose entries are consecutive pieces of ``values``, of so many bytes each."""
    offsets = np.concatenate([[0], np.cumsum(lengths)]).astype(np.int64)
    whole = pa.py_buffer(np.ascontiguousarray(values))
    return pa.Array.from_buffers(pa.large_binary(), len(lengths), [None, pa.py_buffer(offsets), whole]).cast(pa.binary())


def _id_slices(batch: pa.RecordBatch, kind: np.dtype, max_bytes: int = 2 ** 22):
    """(first row, all ids in a row, ids of each row) of the batch's ``ids``, in slices of bounded size."""
    column = batch.column("ids").cast(pa.large_binary())
    _, offsets, data = column.buffers()
    ends = np.frombuffer(offsets, np.int64)[column.offset:column.offset + len(column) + 1]
    cuts = [0, *(np.flatnonzero(np.diff(ends[:-1] // max_bytes)) + 1), len(column)]
    for first, last in zip(cuts[:-1], cuts[1:]):
        if last > first:
            size = int(ends[last] - ends[first])
            yield (first, np.frombuffer(data, kind, size // kind.itemsize, int(ends[first])),
                   np.diff(ends[first:last + 1]) // kind.itemsize)


def unpack_numbers(control: bytes, data: bytes, count: int) -> np.ndarray:
    """The ``count`` values behind :func:`pack_numbers`."""
    sizes = _BYTES[np.frombuffer(control, np.uint8)].reshape(-1)[:count]
    starts = np.cumsum(sizes, dtype=np.int64) - sizes
    padded = np.frombuffer(data + b"\0\0\0", np.uint8).astype(np.uint32)
    words = padded[:-3] | padded[1:-2] << np.uint32(8) | padded[2:-1] << np.uint32(16) | padded[3:] << np.uint32(24)
    return words[starts] & _MASKS[sizes]


def _add_counts(counts: np.ndarray, more: np.ndarray) -> np.ndarray:
    longer, shorter = (counts, more) if len(counts) > len(more) else (more, counts)
    longer[:len(shorter)] += shorter
    return longer


def _encoded(docs: DataFrame, tokenizer_path: str, end_id: int, kind: np.dtype) -> DataFrame:
    """The ids of every document, as numbers of ``kind``; one more row per task has how often it used each id in ``uses``."""
    def encode(batches):
        coder, uses = encoder(tokenizer_path), np.zeros(0, np.int64)
        names = ["doc_id", "ids", "uses"]
        for batch in batches:
            doc_ids = batch.column("doc_id")
            for first, last, texts in text_slices(batch, "text"):
                ids, offsets = coder.encode(texts)
                closed = np.insert(ids.astype(kind), offsets[1:], end_id)
                uses = _add_counts(uses, np.bincount(closed))
                yield pa.record_batch([doc_ids.slice(first, last - first), _binary(closed, (np.diff(offsets) + 1) * kind.itemsize),
                                       pa.nulls(last - first, pa.binary())], names=names)
        yield pa.record_batch([pa.nulls(1, pa.int64()), pa.nulls(1, pa.binary()), pa.array([uses.tobytes()], pa.binary())], names=names)

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(encode, "doc_id long, ids binary, uses binary")


def _sum_uses(batches):
    counts = np.zeros(0, np.int64)
    for batch in batches:
        for uses in batch.column("uses").to_pylist():
            counts = _add_counts(counts, np.frombuffer(uses, np.int64).copy())
    used = np.flatnonzero(counts)
    yield pa.record_batch([pa.array(used), pa.array(counts[used])], names=["id", "uses"])


def write_token_files(docs: DataFrame, folder: str, tokenizer_path: str, end_id: int,
                      block_tokens: int = 1_000_000) -> None:
    """Encode ``docs`` (doc_id, text) and write token files to the new ``folder``.

    Every document closes with ``end_id``; NULL and empty texts hold it alone.
    Rows that repeat a doc_id are all written, next to each other; a NULL doc_id
    comes first. An empty table gives files without documents.
    """
    from tokenizers import Tokenizer
    spark = docs.sparkSession
    ship_package(spark)
    work = Workspace(spark, "token-files")
    largest = max(end_id, max(Tokenizer.from_file(tokenizer_path).get_vocab().values()))
    kind = np.dtype("<u2" if largest < 2 ** 16 else "<u4")
    coded = work.save("ids", _encoded(docs, tokenizer_path, end_id, kind))
    uses = (coded.select("uses").filter("uses IS NOT NULL").mapInArrow(_sum_uses, "id long, uses long")
            .groupBy("id").agg(F.sum("uses").alias("uses")).collect())  # one row per vocabulary entry at most
    ranked = np.array([r.id for r in sorted(uses, key=lambda r: (-r.uses, r.id))], np.int64)
    ranks = np.zeros(int(ranked.max(initial=0)) + 1, np.uint32)
    ranks[ranked] = np.arange(len(ranked))
    table = spark.sparkContext.broadcast(ranks)

    def rank(batches):
        for batch in batches:
            for first, ids, counts in _id_slices(batch, kind):
                control, data, sizes = _pack_runs(table.value[ids], counts)
                yield pa.record_batch([batch.column("doc_id").slice(first, len(counts)), pa.array(counts, pa.int64()),
                                       _binary(control, -(-counts // 4)), _binary(data, sizes)],
                                      names=["doc_id", "count", "control", "data"])

    def blocks(batches):
        part, number, before, held, size = TaskContext.get().partitionId(), 0, 0, [], 0

        def close():
            doc_ids, counts, control, data = zip(*held)
            row = ([part], [number], [before], [list(doc_ids)], [list(counts)],
                   [_join_runs(b"".join(control), np.array(counts))], [b"".join(data)])
            return pa.record_batch([pa.array(c, t) for c, t in zip(row, _BLOCK.types)], schema=_BLOCK)

        for batch in batches:
            for row in zip(*(batch.column(i).to_pylist() for i in range(4))):
                held.append(row)
                size += row[1]
                if size >= block_tokens:
                    yield close()
                    number, before, held, size = number + 1, before + size, [], 0
        if held:
            yield close()

    # ranks are short, so they are written before documents are sorted; finding the ranges reads that table only
    short = work.save("ranks", coded.filter("uses IS NULL").select("doc_id", "ids").mapInArrow(rank, "doc_id long, count long, control binary, data binary"))
    work.drop("ids")
    (short.repartitionByRange("doc_id").sortWithinPartitions("doc_id", "data", "control")
     .mapInArrow(blocks, "part int, block int, before long, doc_ids array<long>, counts array<long>, "
                         "control binary, data binary")
     .write.option("compression", "zstd").parquet(f"{folder}/blocks"))
    spark.createDataFrame([(ranked.astype("<u4").tobytes(),)], "ids binary").write.parquet(f"{folder}/vocabulary")
    work.drop("ranks")


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """The documents in ``folder``: doc_id, start (ids of all documents before it), n_tokens, ids.

    ``ids`` are unsigned 32-bit little-endian numbers and include the end id.
    """
    ship_package(spark)
    vocabulary = spark.read.parquet(f"{folder}/vocabulary").first().ids
    table = spark.sparkContext.broadcast(vocabulary)
    blocks = spark.read.parquet(f"{folder}/blocks")
    # one row per file: the ids in all files before it
    parts = blocks.groupBy("part").agg(F.sum(F.aggregate("counts", F.lit(0).cast("long"), lambda a, x: a + x)).alias("n"))
    earlier = parts.select("part", (F.sum("n").over(Window.orderBy("part")) - F.col("n")).alias("earlier"))

    def decode(batches):
        ids = np.frombuffer(table.value, "<u4")
        for batch in batches:
            for before, doc_ids, counts, control, data in zip(*(batch.column(i).to_pylist() for i in range(5))):
                values = ids[unpack_numbers(control, data, sum(counts))]
                ends = np.cumsum(counts)
                yield pa.record_batch(
                    [pa.array(doc_ids, pa.int64()), pa.array(before + ends - counts), pa.array(counts, pa.int64()),
                     _binary(values, np.array(counts) * 4)],
                    names=["doc_id", "start", "n_tokens", "ids"])

    return (blocks.join(F.broadcast(earlier), "part")
            .select((F.col("before") + F.col("earlier")).alias("before"), "doc_ids", "counts", "control", "data")
            .mapInArrow(decode, "doc_id long, start long, n_tokens long, ids binary"))
