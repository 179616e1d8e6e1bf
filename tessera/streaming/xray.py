"""Incremental ingest of loose X-ray files as they arrive.

Each micro-batch decodes its files in Arrow batches exactly as the batch
ingest does, labels them from the static class table, and writes images and
rejects under its batch id; a replayed batch overwrites its own folder, so
files are neither lost nor repeated. Files that arrive late are simply
processed when they come: no aggregation waits on event time.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators import images as im
from tessera.operators.pixel_layer import Layer, with_logits
from tessera.plans.xray import IMAGE_COLUMNS, SIZE, label_decoded
from tessera.plans.xray_linear import stored_layer
from tessera.session import checkpoint_root
from tessera.sources.tables import read_stream, stream_place

IMAGE_SCHEMA = ("source STRING, file_id BIGINT, archive_id BIGINT, label INT, orig_height INT, "
                "orig_width INT, channels INT, height INT, width INT, pixels ARRAY<INT>")


def run_xray_ingest(spark: SparkSession, source_path: str, tables_dir: str, work_dir: str,
                    max_files_per_trigger: int | None = None,
                        glob: str | None = None) -> None:
    def write(batch: DataFrame, batch_id: int) -> None:
        entries = batch.select(F.col("path").alias("source"), "file_id",
                               F.lit(None).cast("long").alias("archive_id"), "path", "content")
        decoded = label_decoded(spark, tables_dir, im.decode_entries(entries, SIZE)).persist()
        decoded.filter(F.col("reason").isNull()).select(*IMAGE_COLUMNS).write.mode("overwrite").parquet(
            f"{work_dir}/images/batch={batch_id}")
        decoded.filter(F.col("reason").isNotNull()).select("source", "reason").write.mode("overwrite").parquet(
            f"{work_dir}/rejects/batch={batch_id}")
        decoded.unpersist()

    q = (read_stream(spark, source_path, "xray_files", max_files_per_trigger, glob).writeStream
         .foreachBatch(write).option("checkpointLocation", f"{work_dir}/checkpoint")
         .trigger(availableNow=True).start())
    q.awaitTermination()


def ingested_images(spark: SparkSession, work_dir: str) -> DataFrame:
    """Every image written so far (one folder per micro-batch)."""
    return spark.read.schema(IMAGE_SCHEMA).parquet(f"{work_dir}/images").select(*IMAGE_COLUMNS)


def xray_stream_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream the loose files of ``tables_dir`` into a fresh image table and return it."""
    work = f"{checkpoint_root(spark).rstrip('/')}/streams/xray_ingest/{uuid.uuid4().hex}"
    folder, glob = stream_place(spark, tables_dir, "xray_files")
    run_xray_ingest(spark, folder, tables_dir, work, glob=glob)
    return ingested_images(spark, work)


LOGITS_SCHEMA = "source STRING, file_id BIGINT, model STRING, logits ARRAY<DOUBLE>"


def run_xray_scoring(spark: SparkSession, source_path: str, tables_dir: str, work_dir: str,
                     layer: Layer, model_name: str, max_files_per_trigger: int | None = None,
                     glob: str | None = None) -> None:
    """Decode each arriving file and write one logits row per readable image.

    Output goes to ``<work_dir>/logits/batch=<id>``; a replayed batch
    overwrites its own folder, so rows survive restarts without repeats.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        entries = batch.select(F.col("path").alias("source"), "file_id",
                               F.lit(None).cast("long").alias("archive_id"), "path", "content")
        imgs = (label_decoded(spark, tables_dir, im.decode_entries(entries, SIZE))
                .filter(F.col("reason").isNull()).select("source", "file_id", "pixels"))
        (with_logits(imgs, layer)
         .select("source", "file_id", F.lit(model_name).alias("model"), "logits")
         .write.mode("overwrite").parquet(f"{work_dir}/logits/batch={batch_id}"))

    q = (read_stream(spark, source_path, "xray_files", max_files_per_trigger, glob).writeStream
         .foreachBatch(write).option("checkpointLocation", f"{work_dir}/checkpoint")
         .trigger(availableNow=True).start())
    q.awaitTermination()


def streamed_logits(spark: SparkSession, work_dir: str) -> DataFrame:
    return spark.read.schema(LOGITS_SCHEMA).parquet(f"{work_dir}/logits").select(
        "source", "file_id", "model", "logits")


def score_images_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score the loose files of ``tables_dir`` as a stream with the stored linear layer."""
    layer = stored_layer(spark, tables_dir)
    work = f"{checkpoint_root(spark).rstrip('/')}/streams/xray_scoring/{uuid.uuid4().hex}"
    folder, glob = stream_place(spark, tables_dir, "xray_files")
    run_xray_scoring(spark, folder, tables_dir, work, layer, "linear", glob=glob)
    return streamed_logits(spark, work)
