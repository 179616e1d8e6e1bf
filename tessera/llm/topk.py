"""Exact top-k inner-product search with the threshold algorithm.

Vectors lie in segments. A segment keeps one list per dimension with its rows
in ascending order of that component. A query walks all lists at once from the
end that suits the sign of its own component, scores each row when it first
appears, and stops as soon as no unseen row can reach its k-th best score: the
values at the current depth of the lists bound every row further down.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tessera.llm.workspace import Workspace
from tessera.workers import ship_package


def threshold_search(query: np.ndarray, vectors: np.ndarray, lists: np.ndarray, ids: np.ndarray, k: int,
                     own: int | None = None) -> tuple[np.ndarray, np.ndarray]:
    """(row numbers, scores) of the k best rows for ``query``, ties to the smaller id.

    ``lists[d]`` orders the rows by component d. Rows whose id is ``own`` are left out.
    """
    rows = len(vectors)
    used = np.flatnonzero(query)
    seen = ids == own if own is not None else np.zeros(rows, bool)
    found, scores = np.zeros(0, np.int64), np.zeros(0, query.dtype)
    depth, reach = 0, max(1, rows // 32)
    while True:
        done = depth >= rows or not len(used)
        if done:
            fresh = np.flatnonzero(~seen)
        else:
            lower, upper = depth, min(rows, depth + reach)
            near = np.where(query[used, None] > 0, lists[used, ::-1][:, lower:upper], lists[used, lower:upper])
            mask = np.zeros(rows, bool)
            mask[near.ravel()] = True
            fresh = np.flatnonzero(mask & ~seen)
        seen[fresh] = True
        found, scores = np.append(found, fresh), np.append(scores, vectors[fresh] @ query)
        best = np.lexsort((ids[found], -scores))[:k]
        found, scores = found[best], scores[best]
        if done or seen.all():
            return found, scores
        bound = (query[used] * vectors[near[:, -1], used]).sum()
        if len(found) == k and bound < scores[-1]:
            return found, scores
        depth, reach = upper, reach * 2


def _largest(values: np.ndarray) -> int:
    return max(int(values.max(initial=0)), -int(values.min(initial=0)))


def _exact_type(bound: int) -> type:
    """The fastest type that is exact for sums up to ``bound``: floats, then 64-bit integers, then Python's."""
    return np.float64 if bound < 2 ** 52 else np.int64 if bound < 2 ** 63 else object


def _packed(values: np.ndarray) -> bytes:
    """Components in 32 bits each if all fit, else in 64."""
    return values.astype(np.int32 if _largest(values) < 2 ** 31 else np.int64).tobytes()


def _unpacked(data: bytes, rows: int, dims: int) -> np.ndarray:
    return np.frombuffer(data, f"i{len(data) // (rows * dims)}").reshape(rows, dims).astype(np.int64)


def top_products(queries: DataFrame, vectors: DataFrame, k: int, segment_rows: int = 4096,
                 block_queries: int = 1024) -> DataFrame:
    """The k vectors with the greatest inner product for every query.

    Both tables have vec_id (long) and vector (array of long). Returns query_id,
    rank (from 1), vec_id and score; a query with fewer than k candidates gets all
    of them. A query never finds rows with its own vec_id. Repeated rows count
    once; rows with the same vec_id and other values are candidates of their own.
    Vectors that are NULL, empty or hold NULL take no part, and only vectors of equal
    length are compared. Large components are multiplied exactly; a result whose score
    does not fit a long is an error.
    """
    spark = vectors.sparkSession
    ship_package(spark)
    work = Workspace(spark, "topk")
    fits = F.forall("vector", lambda x: x.isNotNull()) & (F.size("vector") > 0)
    clean = [work.save(name, df.select("vec_id", "vector").where(fits & F.col("vec_id").isNotNull())
                       .dropDuplicates().withColumn("dims", F.size("vector")))
             for name, df in (("queries", queries), ("vectors", vectors))]
    asked, stored = clean
    segments_of = (stored.groupBy("dims").agg(F.count("*").alias("rows"))
                   .select("dims", F.ceil(F.col("rows") / segment_rows).alias("segments")))

    def index(key, rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("vec_id", kind="stable")
        values = np.stack(rows.vector.to_numpy()).astype(np.int64)
        lists = np.argsort(values.T, axis=1, kind="stable").astype(np.int32)
        return pd.DataFrame({"dims": [key[0]], "segment": [key[1]], "ids": [rows.vec_id.to_numpy().tobytes()],
                             "rows": [_packed(values)], "lists": [lists.tobytes()]})

    segments = work.save("segments", (
        stored.join(F.broadcast(segments_of), "dims")  # one row per vector length
        .withColumn("segment", F.pmod(F.xxhash64("vec_id"), "segments"))
        .groupBy("dims", "segment").applyInPandas(
            index, "dims int, segment long, ids binary, rows binary, lists binary")))

    def block(key, rows: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame({"dims": [key[0]], "asked": [rows.vec_id.to_numpy().tobytes()],
                             "queries": [_packed(np.stack(rows.vector.to_numpy()).astype(np.int64))]})

    blocks = (asked.withColumn("block", F.pmod(F.xxhash64("vec_id"), F.lit(-(-max(1, asked.count()) // block_queries))))
              .groupBy("dims", "block").applyInPandas(block, "dims int, asked binary, queries binary"))
    pairs = (blocks.join(F.broadcast(segments_of), "dims")
             .withColumn("segment", F.explode(F.sequence(F.lit(0).cast("long"), F.col("segments") - 1)))
             .join(segments, ["dims", "segment"]))

    def search(batches):
        for batch in batches:
            for row in batch.itertuples():
                ids, asked_ids = np.frombuffer(row.ids, np.int64), np.frombuffer(row.asked, np.int64)
                values = _unpacked(row.rows, len(ids), row.dims)
                lists = np.frombuffer(row.lists, np.int32).reshape(row.dims, -1)
                most, typed = _largest(values) * row.dims, {}
                for query_id, query in zip(asked_ids, _unpacked(row.queries, len(asked_ids), row.dims)):
                    kind = _exact_type(_largest(query) * most)
                    if kind not in typed:
                        typed[kind] = values.astype(kind)
                    found, scores = threshold_search(query.astype(kind), typed[kind], lists, ids, k, query_id)
                    scores = scores.astype(np.int64 if kind is np.float64 else kind)
                    yield pd.DataFrame({"query_id": query_id, "vec_id": ids[found], "upper": (scores >> 63).astype(np.int64),
                                        "score": (scores & (2 ** 63 - 1)).astype(np.int64)})

    nearest = (pairs.select("dims", "ids", "rows", "lists", "asked", "queries")
               .mapInPandas(search, "query_id long, vec_id long, upper long, score long"))
    order = Window.partitionBy("query_id").orderBy(F.desc("upper"), F.desc("score"), "vec_id")
    # the score's 63 lower bits and what lies above them, which is only a sign if the score fits a long
    score = (F.when(F.col("upper") == 0, F.col("score")).when(F.col("upper") == -1, F.col("score") + F.lit(-2 ** 63))
             .otherwise(F.raise_error(F.lit("an inner product does not fit a long")).cast("long")))
    return (nearest.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", score.alias("score")))
