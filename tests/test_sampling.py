"""Exact sizes and order independence of the sampling operators."""

import hashlib

import pytest
from pyspark.sql import functions as F

from tessera.operators import sampling


def _u(seed, key):
    return int(hashlib.md5(f"{seed}:{key}".encode()).hexdigest()[:13], 16)


@pytest.mark.parametrize("n", [1, 2, 5, 424, 1000])
def test_split_is_exact_and_matches_hash_order(spark, n):
    df = spark.range(0, n).withColumnRenamed("id", "key").repartition(7)
    out = {r["key"]: r["split"] for r in sampling.seeded_split(df, "key", [42], 0.2).collect()}
    order = sorted(range(n), key=lambda k: (_u(42, k), k))
    k = (4 * n) // 5
    assert sum(v == "train" for v in out.values()) == k
    assert all(out[key] == "train" for key in order[:k])
    assert all(out[key] == "test" for key in order[k:])


def test_split_does_not_depend_on_partitioning(spark):
    base = spark.range(0, 2000).withColumnRenamed("id", "key")
    a = {r["key"]: r["split"] for r in sampling.seeded_split(base.repartition(1), "key", [7]).collect()}
    b = {r["key"]: r["split"] for r in sampling.seeded_split(base.repartition(13), "key", [7]).collect()}
    assert a == b


def test_424_rows_give_339_train(spark):
    df = spark.range(0, 424).withColumnRenamed("id", "key")
    counts = {r["split"]: r["count"] for r in
              sampling.seeded_split(df, "key", [1]).groupBy("split").count().collect()}
    assert counts == {"train": 339, "test": 85}


def test_several_seeds_are_independent(spark):
    df = spark.range(0, 300).withColumnRenamed("id", "key")
    out = sampling.seeded_split(df, "key", [45, 21, 2025])
    per_seed = {r["seed"]: r["count"] for r in out.filter(F.col("split") == "train").groupBy("seed").count().collect()}
    assert per_seed == {45: 240, 21: 240, 2025: 240}
    alone = sampling.seeded_split(df, "key", [21]).filter(F.col("split") == "train").select("key")
    together = out.filter((F.col("seed") == 21) & (F.col("split") == "train")).select("key")
    assert sorted(alone.collect()) == sorted(together.collect())


def test_boundary_search_narrows_large_buckets(spark, monkeypatch):
    monkeypatch.setattr(sampling, "BOUNDARY_ROWS", 3)
    df = spark.range(0, 500).withColumnRenamed("id", "key")
    out = {r["key"]: r["split"] for r in sampling.seeded_split(df, "key", [3]).collect()}
    order = sorted(range(500), key=lambda k: (_u(3, k), k))
    assert [out[k] for k in order] == ["train"] * 400 + ["test"] * 100


def test_exact_rank_with_buckets_equals_global_order(spark):
    df = (spark.range(0, 3000).withColumn("g", (F.col("id") % 3).cast("int"))
          .withColumn("u", F.conv(F.substring(F.md5(F.col("id").cast("string")), 1, 13), 16, 10).cast("long")))
    ranked = sampling.exact_rank(df, ["g"], "u", ["id"], bits=5).collect()
    for g in range(3):
        rows = sorted((r for r in ranked if r["g"] == g), key=lambda r: (r["u"], r["id"]))
        assert [r["rank"] for r in rows] == list(range(1, len(rows) + 1))


def test_rebalance_hits_exact_sizes(spark):
    # class 0: 50 rows (no target), 1: 30 rows (target 100), 2: 80 rows (target 20), 3: none (target 5)
    rows = [(f"s{i}", 0) for i in range(50)] + [(f"c{i}", 1) for i in range(30)] + \
           [(f"p{i}", 2) for i in range(80)] + [("n0", None)]
    df = spark.createDataFrame(rows, "source STRING, label INT")
    out = sampling.rebalance_classes(df, "label", "source", {1: 100, 2: 20, 3: 5}, seed=0).collect()
    by = {}
    for r in out:
        by.setdefault(r["label"], []).append(r)
    assert len(by[0]) == 50 and all(r["copy_no"] == 0 for r in by[0])
    assert len(by[1]) == 100 and len(by[2]) == 20 and 3 not in by
    assert {r["source"] for r in by[1] if r["copy_no"] == 0} == {f"c{i}" for i in range(30)}
    assert len({(r["source"], r["copy_no"]) for r in by[1]}) == 100
    assert len({r["source"] for r in by[2]}) == 20
    assert {r["source"] for r in by[1]} <= {f"c{i}" for i in range(30)}
    assert len(by[None]) == 1


def test_epoch_batches_laws(spark):
    items = spark.createDataFrame([(f"x{i}", i % 3) for i in range(150)], "source STRING, copy_no INT")
    out = sampling.epoch_batches(items, ["source", "copy_no"], 3, 64, seed=0).collect()
    for e in range(3):
        rows = [r for r in out if r["epoch"] == e]
        assert len(rows) == 150 and len({(r["source"], r["copy_no"]) for r in rows}) == 150
        sizes = {}
        for r in rows:
            sizes[r["batch"]] = sizes.get(r["batch"], 0) + 1
        assert sizes == {0: 64, 1: 64, 2: 22}
        assert {(r["batch"], r["position"]) for r in rows} == {(b, p) for b, n in sizes.items() for p in range(n)}
    first = [r["source"] for r in sorted((r for r in out if r["epoch"] == 0), key=lambda r: (r["batch"], r["position"]))]
    second = [r["source"] for r in sorted((r for r in out if r["epoch"] == 1), key=lambda r: (r["batch"], r["position"]))]
    assert first != second
