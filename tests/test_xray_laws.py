"""Laws of the X-ray jobs on the sf0.01 tables."""

import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from tessera.plans import xray


@pytest.fixture(scope="module")
def tables(data_root):
    return os.path.join(data_root, "sf0.01")


def test_ingest_and_rejects_partition_the_entries(spark, tables):
    imgs = {r["source"] for r in xray.ingest_xray_images(spark, tables).select("source").collect()}
    rejects = {r["source"] for r in xray.xray_reject_report(spark, tables).collect()}
    files = {r["path"] for r in spark.read.parquet(os.path.join(tables, "xray_files.parquet")).select("path").collect()}
    assert not imgs & rejects
    assert files <= imgs | rejects
    sizes = xray.ingest_xray_images(spark, tables).select("height", "width", F.size("pixels").alias("n")).distinct().collect()
    assert [(r["height"], r["width"], r["n"]) for r in sizes] == [(64, 64, 4096)]


def test_split_has_exact_size(spark, tables):
    split = xray.image_train_test_split(spark, tables).toPandas()
    n = len(split)
    assert (split.split == "train").sum() == (4 * n) // 5
    assert split.source.is_unique


def test_outlier_statistics_use_train_population_deviation(spark, tables):
    out = xray.pixel_sum_outliers(spark, tables).toPandas()
    train = out[out.split == "train"].pixel_sum.to_numpy(dtype=float)
    z = (out.pixel_sum - train.mean()) / train.std(ddof=0)
    assert np.allclose(out.z, z, rtol=1e-9)
    assert (out.outlier == (z.abs() > 3)).all()


def test_standardized_train_pixels_have_mean_zero_and_unit_deviation(spark, tables):
    df = xray.standardize_pixels(spark, tables).filter(F.col("split") == "train").toPandas()
    flat = np.concatenate(df.pixels_z.to_numpy())
    assert abs(flat.mean()) < 1e-9 and abs(flat.std() - 1) < 1e-9


def test_rebalanced_sizes_and_epoch_batches(spark, tables):
    items = xray.rebalance_image_classes(spark, tables).toPandas()
    counts = items.label.value_counts().to_dict()
    assert counts[1] == 3500 and counts[2] == 3500
    assert not items.duplicated(["source", "copy_no"]).any()
    batches = xray.epoch_batches(spark, tables).toPandas()
    assert len(batches) == 15 * len(items)
    per = batches.groupby(["epoch", "batch"]).size()
    for _, sizes in per.groupby(level=0):
        by_batch = sizes.sort_index().tolist()
        assert by_batch[:-1] == [64] * (len(by_batch) - 1) and 1 <= by_batch[-1] <= 64


def test_linear_flip_law(spark, tables):
    aug = xray.augment_images_linear(spark, tables).toPandas()
    base = {r["source"]: r["pixels"] for r in xray.ingest_xray_images(spark, tables).select("source", "pixels").collect()}
    for _, r in aug.iterrows():
        img = np.array(base[r.source]).reshape(64, 64)
        want = img[:, ::-1] if r.flipped else img
        assert np.array_equal(np.array(r.pixels).reshape(64, 64), want)
    assert not aug[aug.split == "test"].flipped.any()


def test_approximate_quantiles_within_rank_error(spark, data_root):
    from tessera.plans import posts
    tables = os.path.join(data_root, "sf0.01")
    got = posts.approx_interaction_quantiles(spark, tables).toPandas()
    clean = posts.ingest_posts(spark, tables).toPandas()
    for col, part in got.groupby("column"):
        vals = np.sort(clean[col].dropna().to_numpy())
        n = len(vals)
        prev = -np.inf
        for _, r in part.sort_values("q").iterrows():
            lo = np.searchsorted(vals, r.value, side="left") + 1
            hi = np.searchsorted(vals, r.value, side="right")
            target = np.ceil(r.q * n)
            assert lo <= hi and min(abs(lo - target), abs(hi - target)) <= 0.001 * n or lo <= target <= hi
            assert r.value >= prev
            prev = r.value


def test_nonlinear_augmentation_is_seeded_and_leaves_test_images(spark, tables):
    first = {r["source"]: r for r in xray.augment_images_nonlinear(spark, tables).collect()}
    again = {r["source"]: r["pixels"] for r in xray.augment_images_nonlinear(spark, tables).collect()}
    base = {r["source"]: r["pixels"] for r in xray.ingest_xray_images(spark, tables).select("source", "pixels").collect()}
    changed = 0
    for src, r in first.items():
        assert len(r["pixels"]) == 4096 and r["pixels"] == again[src]
        if r["split"] == "test":
            assert r["pixels"] == base[src] and r["angle"] is None
        else:
            assert -10 <= r["angle"] <= 10 and -10 <= r["rotation"] <= 10 and 0.9 <= r["scale"] <= 1.1
            assert abs(r["tx"]) <= 6.4 and abs(r["ty"]) <= 6.4
            changed += r["pixels"] != base[src]
    assert changed > 0


def test_upscale_gives_one_enlarged_image_per_class(spark, tables):
    rows = xray.image_upscale(spark, tables).collect()
    labels = {r["label"] for r in xray.image_train_test_split(spark, tables).filter(F.col("split") == "test").collect()}
    assert {r["label"] for r in rows} == labels and len(rows) == len(labels)
    base = {r["source"]: r["pixels"] for r in xray.ingest_xray_images(spark, tables).select("source", "pixels").collect()}
    for r in rows:
        img = np.array(r["pixels"]).reshape(256, 256)
        src = np.array(base[r["source"]]).reshape(64, 64)
        assert (r["height"], r["width"]) == (256, 256)
        assert abs(int(img[0, 0]) - int(src[0, 0])) <= 1 and abs(int(img[-1, -1]) - int(src[-1, -1])) <= 1
