"""Exact, seeded sampling: splits, ranks, class rebalancing and epoch batches.

Every draw is a hash of (seed, key), so results depend neither on row order
nor on partitioning. Exact sizes come from exact ranks, and no operator here
sorts the whole table in one task:

* ``seeded_split`` finds the row at the cut with a histogram of hash prefixes
  (a few thousand counts reach the driver) and then splits with a plain
  comparison, so the rows themselves are never shuffled.
* ``exact_rank`` numbers rows inside hash-prefix buckets and adds each
  bucket's offset, so a window never holds more than one bucket, even when one
  group holds most of the rows.
"""

from __future__ import annotations

import math
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.functions.hashing import HASH_BITS, hash_u

LEVEL_BITS = 16
BOUNDARY_ROWS = 200_000
ROWS_PER_RANK_BUCKET = 250_000


def train_count(n: int, test_share: float) -> int:
    """floor(n * (1 - test_share)), computed exactly on the decimal share."""
    return math.floor(n * (1 - Fraction(str(test_share))))


def _kth_smallest(df: DataFrame, group_col: str, u_col: str, key_col: str,
                  targets: dict) -> dict:
    """For each group g with target k_g, the (u, key) of its k_g-th smallest row.

    Narrows down by 16-bit hash-prefix levels until the bucket holding the
    k-th row is small enough to bring its (u, key) pairs to the driver.
    Groups with k = 0 map to None.
    """
    result = {g: None for g, k in targets.items() if k <= 0}
    pending = {g: (k, None, 0) for g, k in targets.items() if k > 0}
    while pending:
        level_filters, nxt = [], {}
        cond = None
        for g, (k, prefix, bits) in pending.items():
            c = F.col(group_col) == F.lit(g)
            if prefix is not None:
                c = c & (F.shiftright(F.col(u_col), HASH_BITS - bits) == F.lit(prefix))
            cond = c if cond is None else (cond | c)
        scope = df.filter(cond)
        # bucket rows of each pending group at the next level
        bucket_exprs = F.lit(None)
        for g, (k, prefix, bits) in pending.items():
            new_bits = min(bits + LEVEL_BITS, HASH_BITS)
            bucket_exprs = F.when(F.col(group_col) == F.lit(g),
                                  F.shiftright(F.col(u_col), HASH_BITS - new_bits)
                                  ).otherwise(bucket_exprs)
        counts = (scope.groupBy(F.col(group_col).alias("g"), bucket_exprs.alias("b"))
                  .count().collect())
        by_group: dict = {}
        for row in counts:
            by_group.setdefault(row["g"], []).append((row["b"], row["count"]))
        small = []
        for g, (k, prefix, bits) in pending.items():
            new_bits = min(bits + LEVEL_BITS, HASH_BITS)
            seen = 0
            for b, cnt in sorted(by_group.get(g, [])):
                if seen + cnt >= k:
                    if cnt <= BOUNDARY_ROWS or new_bits == HASH_BITS:
                        small.append((g, b, new_bits, k - seen))
                    else:
                        nxt[g] = (k - seen, b, new_bits)
                    break
                seen += cnt
            else:
                result[g] = "all"
        if small:
            cond = None
            for g, b, bits, _ in small:
                c = (F.col(group_col) == F.lit(g)) & (
                    F.shiftright(F.col(u_col), HASH_BITS - bits) == F.lit(b))
                cond = c if cond is None else (cond | c)
            rows = df.filter(cond).select(F.col(group_col).alias("g"), u_col, key_col).collect()
            per: dict = {}
            for r in rows:
                per.setdefault(r["g"], []).append((r[u_col], r[key_col]))
            for g, b, bits, r in small:
                mine = sorted(p for p in per.get(g, [])
                              if p[0] >> (HASH_BITS - bits) == b)
                result[g] = mine[r - 1]
        pending = nxt
    return result


def _below_cut(cuts: dict, group_col: str, u_col: str, key_col: str) -> Column:
    expr = F.lit(False)
    for g, cut in cuts.items():
        if cut is None:
            inside = F.lit(False)
        elif cut == "all":
            inside = F.lit(True)
        else:
            u_cut, key_cut = cut
            inside = (F.col(u_col) < F.lit(u_cut)) | (
                (F.col(u_col) == F.lit(u_cut)) & (F.col(key_col) <= F.lit(key_cut)))
        expr = F.when(F.col(group_col) == F.lit(g), inside).otherwise(expr)
    return expr


def seeded_split(df: DataFrame, key: str, seeds, test_share: float = 0.2,
                 seed_col: str = "seed", split_col: str = "split") -> DataFrame:
    """Exactly sized seeded train/test split, one copy of ``df`` per seed.

    For each seed, u = hash_u(seed, key); rows are ordered by (u, key) and the
    first floor((1 - test_share) * n) are 'train', the rest 'test'. ``key``
    must be unique. The input is scanned three times (counts, the boundary
    bucket, the split itself), so pass a materialized DataFrame.
    """
    seeds = [int(s) for s in seeds]
    with_u = (df.withColumn(seed_col, F.explode(F.array(*[F.lit(s) for s in seeds])))
              .withColumn("_u", hash_u(F.col(seed_col), F.col(key))))
    keys = with_u.select(seed_col, "_u", key)
    totals = {r[seed_col]: r["n"] for r in
              keys.groupBy(seed_col).agg(F.count(F.lit(1)).alias("n")).collect()}
    targets = {s: train_count(totals.get(s, 0), test_share) for s in seeds}
    cuts = _kth_smallest(keys, seed_col, "_u", key, targets)
    inside = _below_cut(cuts, seed_col, "_u", key)
    return (with_u.withColumn(split_col, F.when(inside, F.lit("train")).otherwise(F.lit("test")))
            .drop("_u"))


def rank_bucket_bits(n: int, rows_per_bucket: int = ROWS_PER_RANK_BUCKET) -> int:
    """Hash-prefix bits so that a bucket holds about ``rows_per_bucket`` rows."""
    if n <= rows_per_bucket:
        return 0
    return min(24, math.ceil(math.log2(n / rows_per_bucket)))


def exact_rank(df: DataFrame, group_cols: list[str], u_col: str, key_cols: list[str],
               rank_col: str = "rank", bits: int | None = None) -> DataFrame:
    """1-based rank of each row within ``group_cols`` by (u, keys).

    Rows are numbered inside (group, hash-prefix bucket) windows and shifted
    by the sizes of the earlier buckets of their group, so no window holds a
    whole group. ``u`` must be a 52-bit hash.
    """
    if bits is None:
        bits = rank_bucket_bits(df.count())
    bucket = F.shiftright(F.col(u_col), HASH_BITS - bits) if bits else F.lit(0)
    with_b = df.withColumn("_bucket", bucket)
    part = [*group_cols, "_bucket"]
    counts = with_b.groupBy(*part).agg(F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy(*group_cols).orderBy("_bucket").rowsBetween(
        Window.unboundedPreceding, -1)
    offsets = counts.withColumn("_offset", F.coalesce(F.sum("_n").over(before), F.lit(0))
                                ).drop("_n")
    # offsets has at most (#groups x 2^bits) rows; 2^bits is capped above
    ranked = with_b.join(offsets, part, "inner")
    w = Window.partitionBy(*part).orderBy(F.col(u_col), *[F.col(k) for k in key_cols])
    return (ranked.withColumn(rank_col, (F.col("_offset") + F.row_number().over(w)).cast("long"))
            .drop("_bucket", "_offset"))


def rebalance_classes(df: DataFrame, label_col: str, key_col: str, targets: dict,
                      seed: int = 0, copy_col: str = "copy_no") -> DataFrame:
    """Resample classes to exact sizes.

    A class larger than or equal to its target keeps its ``target`` rows of
    smallest hash (without replacement). A smaller class keeps every row once
    (copy 0) and adds ``target - size`` seeded draws with replacement; copies
    of the same row are numbered 1, 2, ... Classes without a target pass
    through with copy 0. ``key_col`` must be unique.
    """
    spark = df.sparkSession
    sizes = {r[label_col]: r["n"] for r in
             df.groupBy(label_col).agg(F.count(F.lit(1)).alias("n")).collect()
             if r[label_col] is not None}
    targeted = {int(k): int(v) for k, v in targets.items()}
    is_target = F.col(label_col).isin(list(targeted)) if targeted else F.lit(False)
    passthrough = (df.filter(~is_target | F.col(label_col).isNull())
                   .withColumn(copy_col, F.lit(0)))
    scoped = df.filter(is_target).withColumn("_u", hash_u(seed, F.col(label_col), F.col(key_col)))
    ranked = exact_rank(scoped, [label_col], "_u", [key_col], "_rank")
    limit_expr = F.lit(None).cast("long")
    for lab, tgt in targeted.items():
        limit_expr = F.when(F.col(label_col) == F.lit(lab), F.lit(tgt)).otherwise(limit_expr)
    kept = (ranked.filter(F.col("_rank") <= limit_expr)
            .withColumn(copy_col, F.lit(0)).drop("_u", "_rank"))
    short = {lab: tgt - sizes[lab] for lab, tgt in targeted.items()
             if sizes.get(lab, 0) > 0 and tgt > sizes[lab]}
    parts = [passthrough, kept]
    if short:
        # draw ids 0..total-1 are spread over the short classes by offset
        labels = sorted(short)
        total = sum(short.values())
        lab_expr, start_expr, acc = F.lit(None).cast("int"), F.lit(None).cast("long"), 0
        for lab in labels:
            lo, hi = acc, acc + short[lab]
            inside = (F.col("id") >= lo) & (F.col("id") < hi)
            lab_expr = F.when(inside, F.lit(lab)).otherwise(lab_expr)
            start_expr = F.when(inside, F.lit(lo)).otherwise(start_expr)
            acc = hi
        size_expr = F.lit(None).cast("long")
        for lab in labels:
            size_expr = F.when(F.col(label_col) == F.lit(lab), F.lit(sizes[lab])).otherwise(size_expr)
        draws = (spark.range(0, total)
                 .withColumn(label_col, lab_expr)
                 .withColumn("_draw", F.col("id") - start_expr)
                 .withColumn("_rank", F.pmod(hash_u(seed, "draw", F.col(label_col), F.col("_draw")),
                                             size_expr) + 1)
                 .withColumn(copy_col, F.row_number().over(
                     Window.partitionBy(label_col, "_rank").orderBy("_draw")))
                 .select(label_col, "_rank", copy_col))
        drawn = (ranked.join(draws, [label_col, "_rank"], "inner").drop("_u", "_rank"))
        parts.append(drawn)
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def epoch_batches(df: DataFrame, key_cols: list[str], epochs: int, batch_size: int,
                  seed: int = 0) -> DataFrame:
    """A fresh seeded order of the items for each epoch, cut into batches.

    Returns one row per epoch and item with ``batch`` and ``position``; every
    batch holds ``batch_size`` items except the last of each epoch.
    """
    items = df.select(*key_cols)
    n = items.count()
    # epochs is a small parameter, so this is a bounded fan-out, not a pairing of rows
    per_epoch = items.withColumn("epoch", F.explode(F.sequence(F.lit(0), F.lit(epochs - 1))))
    per_epoch = per_epoch.withColumn(
        "_u", hash_u(seed, F.col("epoch"), *[F.col(k) for k in key_cols]))
    ranked = exact_rank(per_epoch, ["epoch"], "_u", key_cols, "_rank",
                        bits=rank_bucket_bits(n))
    return ranked.select(
        "epoch", *key_cols,
        F.floor((F.col("_rank") - 1) / batch_size).cast("int").alias("batch"),
        F.pmod(F.col("_rank") - 1, F.lit(batch_size)).cast("int").alias("position"))
