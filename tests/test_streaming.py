"""Streams fed in several files and two runs equal the batch jobs on the same rows."""

import os
import tempfile

from pyspark.sql import functions as F

from tessera.plans import posts, scores, xray
from tessera.sources.tables import read_table
from tessera.streaming import logits as slog
from tessera.streaming import posts as sposts
from tessera.streaming import xray as sxray
from tests.oracle import assert_same_rows


def _waves(spark, df, folder, name, parts=6):
    """Write ``df`` as ``parts`` files in a shuffled order, split into two arrival waves."""
    shuffled = df.withColumn("_w", F.pmod(F.hash(*df.columns[:1]), F.lit(parts))).orderBy(F.rand(3))
    pieces = [shuffled.filter(F.col("_w") == i).drop("_w") for i in range(parts)]
    src = os.path.join(folder, "incoming")
    first, second = pieces[: parts // 2], pieces[parts // 2:]

    def wave(ps, tag):
        for i, p in enumerate(ps):
            p.coalesce(1).write.parquet(os.path.join(folder, f"stage_{tag}_{i}"))
            os.makedirs(src, exist_ok=True)
            for f in os.listdir(os.path.join(folder, f"stage_{tag}_{i}")):
                if f.endswith(".parquet"):
                    os.rename(os.path.join(folder, f"stage_{tag}_{i}", f), os.path.join(src, f"{name}-{tag}-{i}.parquet"))
    return src, lambda: wave(first, "a"), lambda: wave(second, "b")


def test_posts_upsert_survives_restart_and_replay(spark, data_root):
    tables = os.path.join(data_root, "odd")
    raw = read_table(spark, tables, "posts")
    folder = tempfile.mkdtemp(prefix="run-")
    src, wave1, wave2 = _waves(spark, raw, folder, "posts")
    work = os.path.join(folder, "work")
    wave1()
    sposts.run_posts_upsert(spark, src, work, max_files_per_trigger=1)
    wave2()
    sposts.run_posts_upsert(spark, src, work, max_files_per_trigger=1)
    sposts.run_posts_upsert(spark, src, work, max_files_per_trigger=1)
    got = sposts.upserted_posts(spark, work).toPandas()
    want = posts.ingest_posts(spark, tables).toPandas()
    assert_same_rows(got, want, ["post_id"])
    bad = sposts.quarantined_exports(spark, work).toPandas()
    assert_same_rows(bad, posts.post_validation_report(spark, tables).toPandas(), ["post_id"])


def test_logits_accuracy_counts_repeats_once(spark, data_root):
    tables = os.path.join(data_root, "odd")
    raw = read_table(spark, tables, "image_logits")
    folder = tempfile.mkdtemp(prefix="run-")
    src, wave1, wave2 = _waves(spark, raw.unionByName(raw.limit(50)), folder, "image_logits")
    work = os.path.join(folder, "work")
    wave1()
    slog.run_logits_accuracy(spark, src, tables, work, max_files_per_trigger=2)
    wave2()
    slog.run_logits_accuracy(spark, src, tables, work, max_files_per_trigger=2)
    got = slog.current_accuracy(spark, work).toPandas()
    want = scores.classification_accuracy(spark, tables).toPandas()
    assert_same_rows(got, want, ["model", "seed", "split"])


def test_xray_stream_matches_batch_ingest(spark, data_root):
    tables = os.path.join(data_root, "sf0.001")
    raw = read_table(spark, tables, "xray_files")
    folder = tempfile.mkdtemp(prefix="run-")
    src, wave1, wave2 = _waves(spark, raw, folder, "xray_files", parts=4)
    work = os.path.join(folder, "work")
    wave1()
    sxray.run_xray_ingest(spark, src, tables, work, max_files_per_trigger=1)
    wave2()
    sxray.run_xray_ingest(spark, src, tables, work, max_files_per_trigger=1)
    got = sxray.ingested_images(spark, work).toPandas()
    want = xray.ingest_xray_images(spark, tables).filter(F.col("file_id").isNotNull()).toPandas()
    assert_same_rows(got, want, ["source"])


def test_posts_upsert_replayed_batch_changes_nothing(spark, data_root):
    tables = os.path.join(data_root, "odd")
    raw = read_table(spark, tables, "posts")
    folder = tempfile.mkdtemp(prefix="run-")
    work = os.path.join(folder, "work")
    merge = sposts._merge(spark, os.path.join(work, "state"), 8)
    halves = raw.randomSplit([0.5, 0.5], seed=1)
    merge(halves[0], 0)
    merge(halves[1], 1)
    before = sposts.upserted_posts(spark, work).toPandas()
    merge(halves[1], 1)
    after = sposts.upserted_posts(spark, work).toPandas()
    assert_same_rows(after, before, ["post_id"])
    assert_same_rows(after, posts.ingest_posts(spark, tables).toPandas(), ["post_id"])


def test_streams_read_tables_that_are_folders(spark, data_root):
    """A table is one file or a folder of part files; both give the same rows."""
    tables, folder = os.path.join(data_root, "sf0.001"), tempfile.mkdtemp(prefix="run-")
    for name in ("posts", "image_logits", "xray_files", "xray_archives", "image_classes"):
        read_table(spark, tables, name).repartition(3).write.parquet(os.path.join(folder, f"{name}.parquet"))
    for stream, key in ((sposts.posts_stream_upsert, ["post_id"]), (slog.logits_stream_accuracy, ["model", "seed", "split"]),
                        (sxray.xray_stream_ingest, ["source"])):
        got = stream(spark, folder).toPandas()
        assert len(got)
        assert_same_rows(got, stream(spark, tables).toPandas(), key)
    scored = sxray.score_images_stream(spark, folder).select("source").toPandas()
    assert_same_rows(scored, sxray.xray_stream_ingest(spark, tables).select("source").toPandas(), ["source"])
