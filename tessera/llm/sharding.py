"""Uniform shuffle of a table into shards of exact sizes.

How many rows go from each partition to each shard is drawn first, from the
multivariate hypergeometric law that a full random permutation would follow.
Every partition then permutes its rows and cuts them at those counts, the rows
are exchanged, and each shard permutes what it received.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tessera.llm.workspace import Workspace


def hypergeometric(rng: np.random.Generator, good: int, bad: int, draws: int) -> int:
    """Good items among ``draws`` from ``good`` + ``bad``, for numbers of any size.

    The law is tabulated around its mean by the ratio of neighbouring terms; what
    lies beyond 12 standard deviations has no weight in double precision.
    """
    total = good + bad
    low, high = max(0, draws - bad), min(draws, good)
    if low == high:
        return low
    mean = draws * (good / total)
    spread = 12 * np.sqrt(mean * (bad / total) * ((total - draws) / max(1, total - 1))) + 12
    low, high = max(low, int(mean - spread)), min(high, int(mean + spread))
    k = np.arange(low, high, dtype=np.float64)
    steps = np.log(good - k) + np.log(draws - k) - np.log(k + 1) - np.log(bad - draws + k + 1)
    weights = np.concatenate([[0.0], np.cumsum(steps)])
    chances = np.cumsum(np.exp(weights - weights.max()))
    return low + int(np.searchsorted(chances, rng.random() * chances[-1], side="right"))


def communication_matrix(rng: np.random.Generator, parts: list[int], shards: list[int]) -> np.ndarray:
    """Rows from each partition to each shard; row sums are ``parts``, column sums ``shards``."""
    free = list(shards)
    matrix = np.zeros((len(parts), len(shards)), np.int64)
    for i, rows in enumerate(parts):
        open_rows = sum(free)
        for j, room in enumerate(free):
            matrix[i, j] = hypergeometric(rng, room, open_rows - room, rows)
            open_rows, rows = open_rows - room, rows - matrix[i, j]
        free = [room - taken for room, taken in zip(free, matrix[i].tolist())]
    return matrix


def shuffle_into_shards(df: DataFrame, shards: int, seed: int = 0, bucket_rows: int = 2000) -> DataFrame:
    """Give every row a random ``shard`` (from 0) and ``slot`` (its place there, gapless from 0).

    Shard sizes differ by one row at most, and every arrangement is equally likely.
    All columns are kept, whatever they hold; columns already named shard or slot are
    replaced. Repeated rows are dealt out one by one. An empty table stays empty.
    """
    spark = df.sparkSession
    work = Workspace(spark, "shards")
    kept = [c for c in df.columns if c.lower() not in ("shard", "slot")]
    # the given columns stay together in one, so none of them clashes with those added here
    rows = work.save("rows", df.select(F.struct(*kept).alias("given"), F.monotonically_increasing_id().alias("_row")))
    narrow = rows.select("_row", F.shiftright("_row", 33).alias("_part"))
    sizes = sorted((r[0], r[1]) for r in narrow.groupBy("_part").count().collect())  # one row per partition
    total = sum(n for _, n in sizes)
    rng = np.random.default_rng(seed)
    matrix = communication_matrix(rng, [n for _, n in sizes],
                                  [total // shards + (j < total % shards) for j in range(shards)])
    cuts = spark.createDataFrame([(part, row.tolist()) for (part, _), row in zip(sizes, np.cumsum(matrix, axis=1))],
                                 "_part long, _cuts array<long>")
    place = F.row_number().over(Window.partitionBy("_part").orderBy(F.xxhash64(F.lit(seed), "_row"), "_row")) - 1
    buckets = max(1, total // shards // bucket_rows)
    key = F.xxhash64(F.lit(seed), F.lit("slot"), "_row")
    dealt = work.save("dealt", (
        narrow.withColumn("_place", place).join(cuts, "_part")
        .select("_row", F.size(F.filter("_cuts", lambda cut: cut <= F.col("_place"))).alias("shard"), key.alias("_key"))
        .withColumn("_bucket", F.pmod(F.shiftright("_key", 20), F.lit(buckets)))))
    # rows of a shard in order of (bucket, key): earlier buckets first, then the place within the bucket
    filled = dealt.groupBy("shard", "_bucket").agg(F.count("*").alias("_rows"))
    before = filled.select("shard", "_bucket", (F.sum("_rows").over(
        Window.partitionBy("shard").orderBy("_bucket")) - F.col("_rows")).alias("_before"))
    within = F.row_number().over(Window.partitionBy("shard", "_bucket").orderBy("_key", "_row"))
    slots = (dealt.withColumn("_within", within).join(before, ["shard", "_bucket"])
             .select("_row", "shard", (F.col("_before") + F.col("_within") - 1).alias("slot")))
    return rows.join(slots, "_row").select("given.*", "shard", "slot")
