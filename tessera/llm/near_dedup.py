"""Near-duplicate documents by HyperMinHash sketches and full comparison.

A document is the set of its distinct word shingles. For each of many hash
functions its sketch keeps the smallest hash in 16 bits: the count of leading
zeros and the ten bits after them. Documents whose sketches agree in a whole band
of registers become candidates; the share of equal registers, corrected for
chance collisions, estimates their similarity, and what remains is decided on the
full sets.

Equal sets are one class from the start, so copies are never compared. Classes
that share a band, and whose registers agree in about as many last bits as those
of similar sets do, are linked into families; sharing a band alone joins far less
similar sets too. Hot bands are cut into parts. A family is cut into blocks, and
pairs of blocks are compared inside tasks, which return no more links than classes.
"""

from __future__ import annotations

import hashlib
from itertools import chain
from math import comb

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.llm.components import connected_components
from tessera.llm.shingles import buffers, mix64, shingle_sets, text_batches
from tessera.llm.workspace import Workspace
from tessera.workers import ship_package

REGISTERS = 128
MISSED = 1e-7
"""Greatest probability that a pair at the similarity limit shares no band."""
MANTISSA = 10
_FACTORS = np.random.default_rng(7).integers(0, 2 ** 63, REGISTERS, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
FILTER_BITS = 2 ** 24
"""Size of the bitmap that tells which documents' texts are read again."""


def sketches(shingles: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """One row of 16-bit registers per set; an empty set has zeros."""
    filled = np.diff(offsets) > 0
    least = np.zeros((len(filled), len(_FACTORS)), np.uint64)
    if filled.any():
        for j, factor in enumerate(_FACTORS):
            least[filled, j] = np.minimum.reduceat(shingles * factor, offsets[:-1][filled])
    exponent = np.frexp(least.astype(np.float64))[1].clip(MANTISSA + 1, 64)
    zeros = (64 - exponent).astype(np.uint64)
    bits = (least << (zeros + np.uint64(1))) >> np.uint64(64 - MANTISSA)
    return (zeros << np.uint64(MANTISSA) | bits).astype(np.uint16)


def estimate(equal: np.ndarray, size: int, sizes: np.ndarray) -> np.ndarray:
    """Similarity from the share of equal registers, less what two unrelated minima agree by chance."""
    chance = 0.7213 / 2 ** MANTISSA * size * sizes / (size + sizes.astype(np.float64)) ** 2
    return (equal - chance) / (1 - chance)


def band_rows(percent: int) -> int:
    """Registers in a band: as many as find practically every pair that is ``percent`` % similar."""
    for rows in (4, 2):
        if (1 - (percent / 100) ** rows) ** (REGISTERS // rows) <= MISSED:
            return rows
    return 1


def differing_bits(percent: int) -> int:
    """Last bits of registers in which two sets that are ``percent`` % similar differ at most, but for MISSED of them."""
    differ, missed, bits = (1 - percent / 100) / 2, 1.0, -1  # registers of other elements agree in every second last bit
    while missed > MISSED:
        bits += 1
        missed -= comb(REGISTERS, bits) * differ ** bits * (1 - differ) ** (REGISTERS - bits)
    return bits


def _bands(rows: int):
    """One row per document and band: the band's hash and the last bits of all registers in two longs."""

    def run(batches):
        for batch in batches:
            sketch = np.frombuffer(b"".join(batch.column("sketch").to_pylist()), np.uint16).reshape(-1, REGISTERS)
            values = sketch.view(f"u{2 * rows}").astype(np.uint64)
            count = values.shape[1]
            band = mix64(values ^ mix64(np.arange(1, count + 1, dtype=np.uint64)))
            last = np.packbits(sketch & 1, axis=1).view(np.int64)
            ids = batch.column("doc_id").to_numpy()
            yield pa.record_batch([np.repeat(ids, count), band.ravel().view(np.int64), np.repeat(last[:, 0], count),
                                   np.repeat(last[:, 1], count)], names=["doc_id", "band", "last0", "last1"])

    return run


def alike_links(group: np.ndarray, last: np.ndarray, bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of row numbers that join the rows of each group as far as chains of differences up to ``bits`` reach.

    Rows of a group follow each other. There are fewer pairs than rows.
    """
    starts = np.flatnonzero(np.concatenate([[True], group[1:] != group[:-1]]))
    sizes = np.diff(np.append(starts, len(group)))
    leader = np.repeat(starts, sizes)
    near = np.bitwise_count(last ^ last[leader]).sum(axis=1) <= bits
    linked = np.flatnonzero(near & (leader != np.arange(len(group))))
    found = [(leader[linked], linked)]
    others = np.add.reduceat(~near, starts)
    for start, size in zip(starts[(others > 0) & (sizes > 2)], sizes[(others > 0) & (sizes > 2)]):
        rows = np.arange(start, start + size)
        reached, left = rows[near[rows]][1:].tolist(), rows[~near[rows]]
        while len(left):
            if not reached:
                reached, left = [left[0]], left[1:]
            row = reached.pop()
            hit = np.bitwise_count(last[left] ^ last[row]).sum(axis=1) <= bits
            found.append((np.full(hit.sum(), row), left[hit]))
            reached += left[hit].tolist()
            left = left[~hit]
    return tuple(np.concatenate(side) for side in zip(*found))


def _alike(bits: int):
    """Links between documents of the same group; rows arrive in the order of their groups."""

    def run(batches):
        kept = None
        for batch in chain(batches, [None]):
            rows = kept
            if batch is not None:
                fresh = np.stack([batch.column(c).to_numpy() for c in ("group", "doc_id", "last0", "last1")], axis=1)
                rows = fresh if kept is None else np.concatenate([kept, fresh])
            if rows is None or not len(rows):
                continue
            # the last group may go on in the next batch
            end = len(rows) if batch is None else int(np.argmax(rows[:, 0] == rows[-1, 0]))
            kept = rows[end:]
            if end:
                a, b = alike_links(rows[:end, 0], rows[:end, 2:].view(np.uint64), bits)
                yield pa.record_batch([rows[a, 1], rows[b, 1]], names=["a", "b"])

    return run


def _with_sets(docs: DataFrame, width: int, payload: str, pick=lambda batches: batches) -> DataFrame:
    """Replace ``text`` by set_key (hash of the whole set), n_shingles and ``payload``: sketch or shingles.

    ``pick`` may leave rows out before their texts are looked at.
    """

    def run(batches):
        for batch in text_batches(pick(batches)):
            values, offsets = shingle_sets(*buffers(batch.column("text")), width)
            sets = [values[a:b].tobytes() for a, b in zip(offsets[:-1], offsets[1:])]
            more = sets if payload == "shingles" else [row.tobytes() for row in sketches(values, offsets)]
            yield pa.record_batch(
                [*(batch.column(c) for c in kept), pa.array([hashlib.md5(s).digest() for s in sets], pa.binary()),
                 pa.array(np.diff(offsets)), pa.array(more, pa.binary())],
                names=[*kept, "set_key", "n_shingles", payload])

    kept = [c for c in docs.columns if c not in ("text", "bit")]
    schema = docs.select(*kept, F.lit(b"").alias("set_key"), F.lit(0).cast("long").alias("n_shingles"),
                         F.lit(b"").alias(payload)).schema
    return docs.mapInArrow(run, schema)


def _wanted_sets(docs: DataFrame, wanted: DataFrame, width: int) -> DataFrame:
    """Shingles of the rows of ``docs`` whose doc_id may be in ``wanted``: of all that are, and few others.

    The test is a bitmap of hashed ids, whose size is fixed, so texts that no one
    asks for are never shuffled.
    """
    place = F.pmod(F.xxhash64("doc_id"), F.lit(FILTER_BITS))
    words = (wanted.select(place.alias("bit")).groupBy(F.shiftright("bit", 5).alias("word"))
             .agg(F.expr("bit_or(shiftleft(1L, cast(bit & 31 as int)))").alias("bits")).toPandas())
    bitmap = np.zeros(FILTER_BITS // 32, np.uint32)
    bitmap[words.word.to_numpy()] = words.bits.to_numpy()
    shared = docs.sparkSession.sparkContext.broadcast(bitmap)

    def pick(batches):
        for batch in batches:
            bit = batch.column("bit").to_numpy()
            hit = shared.value[bit >> 5] >> (bit & 31).astype(np.uint32) & np.uint32(1)
            yield batch.filter(pa.array(hit.astype(bool)))

    return _with_sets(docs.withColumn("bit", place), width, "shingles", pick)


def _links(percent: int):
    """Compare the two blocks of a group and return links that join its classes as far as they are similar."""

    def run(key, rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values(["block", "doc_id"], kind="stable")
        sets = [np.frombuffer(s, np.uint64) for s in rows.shingles]
        registers = np.stack([np.frombuffer(s, np.uint16) for s in rows.sketch])
        sizes, block, keys = np.array([len(s) for s in sets]), rows.block.to_numpy(), rows.doc_id.to_numpy()
        flat = np.unique(np.concatenate(sets), return_inverse=True)[1]
        starts = np.cumsum(sizes) - sizes
        mark = np.zeros(flat.max() + 1, bool)
        group, found = np.arange(len(sets)), []
        crossing = key[1] != key[2]
        for i in range(len(sets)):
            after = np.arange(i + 1, len(sets))
            after = after[(group[after] != group[i]) & ((block[after] != block[i]) | (not crossing))]
            small, great = np.minimum(sizes[after], sizes[i]), np.maximum(sizes[after], sizes[i])
            after = after[100 * small >= percent * great]
            equal = (registers[after] == registers[i]).mean(axis=1)
            # more than five standard deviations below the limit: no link is lost to the estimate
            after = after[estimate(equal, sizes[i], sizes[after]) >= percent / 100 - 0.25]
            if not len(after):
                continue
            mark[flat[starts[i]:starts[i] + sizes[i]]] = True
            shared = np.array([np.count_nonzero(mark[flat[starts[j]:starts[j] + sizes[j]]]) for j in after])
            mark[flat[starts[i]:starts[i] + sizes[i]]] = False
            for j in after[100 * shared >= percent * (sizes[i] + sizes[after] - shared)]:
                if group[j] != group[i]:
                    found.append((keys[i], keys[j]))
                    group[group == group[j]] = group[i]
        return pd.DataFrame(found, columns=["a", "b"])

    return run


def near_duplicates(docs: DataFrame, width: int = 5, percent: int = 80, block_classes: int = 256,
                    part_rows: int = 1024) -> DataFrame:
    """doc_id, n_shingles, component_id and kept for every row of ``docs`` (doc_id, text).

    Two documents are linked if their sets of ``width``-word shingles have at least
    ``percent`` % (50 or more) of their union in common; component_id is the smallest
    doc_id a document is linked with, over any number of links, and kept marks the
    document that has it. Words are split at ASCII white space and A-Z count as a-z. A
    text with fewer words is one shingle. NULL texts and texts without words have
    no shingles and are linked with nothing. Rows with the same doc_id are one document,
    linked through any of its texts. A NULL doc_id is linked only with equal texts.
    Other columns are left out.
    """
    spark = docs.sparkSession
    ship_package(spark)
    work = Workspace(spark, "near-dedup")
    texts = docs.select(F.col("doc_id").cast("long"), "text")
    rows = work.save("sketches", _with_sets(texts, width, "sketch"))
    classes = work.save("classes", (
        rows.where("n_shingles > 0").groupBy("set_key").agg(F.min("doc_id").alias("doc_id"), F.count("*").alias("copies"))))
    # one row per class: the sketch of its first document, which stands for the class from here on
    first = work.save("first", (
        rows.select("doc_id", "set_key", "sketch").join(classes.select("doc_id", "set_key"), ["doc_id", "set_key"])
        .select("doc_id", "sketch")))
    bands = first.mapInArrow(_bands(band_rows(percent)), "doc_id long, band long, last0 long, last1 long")
    bands = bands.repartition("band")  # both sides of the join below read this one exchange
    shared = (bands.groupBy("band").agg(F.count("*").alias("n")).where("n > 1")
              .select("band", F.ceil(F.col("n") / part_rows).cast("int").alias("parts")))
    # every part of a hot band meets every other part in a group of their own
    part = F.pmod(F.xxhash64("doc_id"), F.col("parts")).cast("int")
    met = F.transform(F.sequence(F.lit(0), F.col("parts") - 1),
                      lambda other: F.xxhash64("band", F.least(part, other), F.greatest(part, other)))
    groups = (bands.join(shared, "band").select(F.explode(met).alias("group"), "doc_id", "last0", "last1")
              .repartition("group").sortWithinPartitions("group"))
    edges = groups.mapInArrow(_alike(differing_bits(percent)), "a long, b long")
    families = connected_components(edges, work, "families")
    sized = families.groupBy("component").agg(F.ceil(F.count("*") / block_classes).cast("int").alias("blocks"))
    members = work.save("members", (
        families.join(sized, "component")
        .select(F.col("node").alias("doc_id"), F.col("component").alias("family"), "blocks",
                F.pmod(F.xxhash64("node"), "blocks").cast("int").alias("block"))
        .join(first, "doc_id")))
    full = _wanted_sets(texts, members, width).select("doc_id", "shingles").join(members, "doc_id")
    other = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    pairs = (full.select("family", "block", "doc_id", "sketch", "shingles", other.alias("other"))
             .select("*", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high")))
    links = pairs.groupBy("family", "low", "high").applyInPandas(_links(percent), "a long, b long")
    # texts of the same document belong together; such documents are few
    several = (rows.where("n_shingles > 0").groupBy("doc_id").agg(F.min("set_key").alias("a"), F.max("set_key").alias("b"))
               .where("doc_id is not null and a <> b").select("doc_id"))
    own = (rows.where("n_shingles > 0").select("doc_id", "set_key").join(several, "doc_id")
           .join(classes.select("set_key", F.col("doc_id").alias("a")), "set_key").select("a", F.col("doc_id").alias("b")))
    joined = connected_components(links.union(own.where("a is not null")), work, "links")
    # a class of one document without links is its own component and needs no lookup
    named = (classes.join(joined, classes.doc_id == joined.node, "left").where("copies > 1 or component is not null")
             .select("set_key", F.coalesce("component", "doc_id").alias("found")))
    return (rows.select("doc_id", "set_key", "n_shingles").join(named, "set_key", "left")
            .select("doc_id", "n_shingles", F.coalesce("found", "doc_id").alias("component_id"))
            .withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id"))))
