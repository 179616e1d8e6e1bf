"""Reports over all scored image models: one published evaluation, and images whose label looks wrong."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.plans import scores, xray
from tessera.sources.versioned import publish, read_published, results_dir


def _long(df: DataFrame, metrics: list[str], model: str = "model", split: str = "split") -> DataFrame:
    """One row per model, seed, split and metric with a value."""
    return (df.select(F.expr(model).alias("model"), "seed", F.expr(split).alias("split"), F.explode(F.array(*(
        F.struct(F.lit(m).alias("metric"), F.col(m).cast("double").alias("value")) for m in metrics))).alias("m"))
        .select("model", "seed", "split", "m.*").filter(F.col("value").isNotNull()))


def model_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every metric of every model as (model, seed, split, metric, value)."""
    multi = f"'{scores.MULTICLASS_MODEL}'"
    accuracy = scores.classification_accuracy(spark, tables_dir).filter(F.col("model") == scores.MULTICLASS_MODEL)
    return reduce(DataFrame.unionByName, [
        _long(scores.precision_recall_f1(spark, tables_dir), scores.METRICS),
        _long(scores.binary_log_loss(spark, tables_dir), ["log_loss"]),
        _long(scores.brier_loss(spark, tables_dir), ["brier"]), _long(accuracy, ["accuracy"]),
        _long(scores.multiclass_cross_entropy(spark, tables_dir), ["cross_entropy"], model=multi),
        _long(scores.information_criteria(spark, tables_dir), ["aic", "bic"], split="'train'")])


def publish_model_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish metrics, confusion counts and the chosen model together and return the metrics.

    A reader of the current version finds three tables of the same run; a run that stops
    between them changes nothing.
    """
    root = results_dir(spark, tables_dir, "model_report")
    version = publish(spark, root, {"metrics": model_metrics(spark, tables_dir),
                                    "confusion": scores.confusion_matrix(spark, tables_dir),
                                    "choice": scores.compare_classifiers(spark, tables_dir)})
    return read_published(spark, root, "metrics", version)


def audit_image_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Images whose class folder is doubtful: most held-out decisions disagree, or a copy lies in another class.

    Only test rows with a prediction vote, and only for the scored file itself; copies
    share bytes, not votes.
    """
    images = xray.decoded_images(spark, tables_dir).select("source", "file_id", "label", "digest")
    held_out = scores.judged_scores(spark, tables_dir).filter((F.col("split") == "test") & F.col("prediction").isNotNull())
    votes = held_out.groupBy("file_id").agg(
        F.count("*").alias("votes"), F.count_if(F.col("prediction") != F.col("truth")).alias("against"))
    per_label = images.groupBy("digest", "label").agg(F.count("*").alias("alike"))
    copies = per_label.groupBy("digest").agg(F.sum("alike").alias("copies")).filter("copies > 1")
    conflicts = (per_label.join(copies, "digest").select("digest", "label", (F.col("copies") - F.col("alike")).alias("others"))
                 .filter("others > 0"))
    count = lambda name: F.coalesce(F.col(name), F.lit(0)).cast("long")
    return (images.join(votes, "file_id", "left").join(conflicts, ["digest", "label"], "left")
            .select("source", "file_id", "label", count("votes").alias("votes"), count("against").alias("against"),
                    count("others").alias("conflicting_copies"))
            .withColumn("suspect", (2 * F.col("against") > F.col("votes")) | (F.col("conflicting_copies") > 0)))
