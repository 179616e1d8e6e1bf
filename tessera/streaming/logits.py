"""Running per-model accuracy over a stream of scoring rows.

Streaming de-duplication on ``score_id`` (its state lives in the checkpoint)
drops rows already seen in earlier batches; a stream-static join adds the
truth of the scored file, and a stateful grouped count keeps correct and
total per model, seed and split. Each batch writes the complete result as a
new table version.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions import logits as lg
from tessera.plans.scores import MULTICLASS_MODEL, file_truth
from tessera.session import checkpoint_root
from tessera.sources import versioned
from tessera.sources.tables import read_stream, stream_place

RESULT_SCHEMA = "model STRING, seed INT, split STRING, correct BIGINT, total BIGINT, accuracy DOUBLE"


def accuracy_stream(spark: SparkSession, source_path: str, tables_dir: str,
                    max_files_per_trigger: int | None = None, glob: str | None = None) -> DataFrame:
    scores = read_stream(spark, source_path, "image_logits", max_files_per_trigger, glob).dropDuplicates(["score_id"])
    judged = scores.join(file_truth(spark, tables_dir), "file_id")
    is_multi = F.col("model") == F.lit(MULTICLASS_MODEL)
    ok = lg.usable(F.col("logits"))
    pred = F.when(~ok, F.lit(None).cast("int")).when(is_multi, lg.argmax(F.col("logits"))).otherwise(
        lg.binary_prediction(F.col("logits")[0]))
    truth = F.when(is_multi, F.col("label")).otherwise(F.when(F.col("label") == 0, 0).otherwise(1))
    hit = F.coalesce(pred == truth, F.lit(False))
    return (judged.groupBy("model", "seed", "split")
            .agg(F.sum(F.when(hit, 1).otherwise(0)).cast("long").alias("correct"),
                 F.count(F.lit(1)).alias("total"))
            .withColumn("accuracy", F.col("correct") / F.col("total")))


def run_logits_accuracy(spark: SparkSession, source_path: str, tables_dir: str, work_dir: str,
                        max_files_per_trigger: int | None = None,
                        glob: str | None = None) -> None:
    result_dir = f"{work_dir}/result"

    def publish(batch: DataFrame, batch_id: int) -> None:
        done = versioned.current_version(spark, result_dir)
        if done is not None and done >= batch_id:
            return
        versioned.write_version(batch, result_dir, batch_id)

    q = (accuracy_stream(spark, source_path, tables_dir, max_files_per_trigger, glob)
         .writeStream.outputMode("complete").foreachBatch(publish)
         .option("checkpointLocation", f"{work_dir}/checkpoint").trigger(availableNow=True).start())
    q.awaitTermination()


def current_accuracy(spark: SparkSession, work_dir: str) -> DataFrame:
    return versioned.read_current(spark, f"{work_dir}/result", RESULT_SCHEMA)


def logits_stream_accuracy(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream the scoring rows of ``tables_dir`` and return the final accuracy table."""
    work = f"{checkpoint_root(spark).rstrip('/')}/streams/logits_accuracy/{uuid.uuid4().hex}"
    folder, glob = stream_place(spark, tables_dir, "image_logits")
    run_logits_accuracy(spark, folder, tables_dir, work, glob=glob)
    return current_accuracy(spark, work)
