"""Evaluation jobs over stored classifier outputs (``image_logits``).

Scoring rows are de-duplicated by ``score_id``, judged against the class
folder of the scored file, and aggregated per model, seed and split. All
metrics are grouped aggregations: partial sums are combined map-side, so no
group is ever collected into one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.functions import logits as lg
from tessera.operators.joins import broadcast_if_small
from tessera.operators.running import running_sums
from tessera.session import materialize
from tessera.sources.tables import read_table

BINARY_MODELS = ["linear", "cnn", "cnn_deep", "svc_poly", "svc_rbf"]
MULTICLASS_MODEL = "cnn_multiclass"
# Trainable parameter counts of the networks, for AIC and BIC.
PARAMETER_COUNTS = {"linear": 4097, "cnn": 35201, "cnn_deep": 2190785, "cnn_multiclass": 84356}
# (true label, predicted label) pairs worth an example: Opacity as Normal,
# COVID as Normal, Normal as Opacity.
ERROR_PAIRS = [(3, 0), (1, 0), (0, 3)]
METRICS = ["accuracy", "precision", "recall", "f1"]
PREVIEW_ROWS = 20
N_CLASSES = 4


def unique_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scoring rows with exact repeats removed.

    Repeats share every column, file_id included, so rows are hash
    partitioned by file_id once and de-duplicated within partitions; the
    later join on file_id reuses that partitioning instead of shuffling the
    scores again.
    """
    logits = read_table(spark, tables_dir, "image_logits")
    return logits.repartition("file_id").dropDuplicates(["file_id", "score_id"])


def file_truth(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(file_id, label) for files whose first path segment is a class folder."""
    files = read_table(spark, tables_dir, "xray_files").select("file_id", "path")
    classes = broadcast_if_small(read_table(spark, tables_dir, "image_classes"), 10_000)
    return (files.withColumn("folder", F.split_part(F.col("path"), F.lit("/"), F.lit(1)))
            .join(classes, "folder").select("file_id", "label"))


def judged_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Unique scores with label, truth and prediction for every model.

    Binary models are judged against 0 for Normal and 1 otherwise, the
    four-class model against the label. Rows without a usable prediction keep
    a NULL prediction.
    """
    scores = unique_scores(spark, tables_dir).join(file_truth(spark, tables_dir), "file_id")
    is_multi = F.col("model") == F.lit(MULTICLASS_MODEL)
    ok = lg.usable(F.col("logits"))
    z = F.col("logits")[0]
    pred = F.when(~ok, F.lit(None).cast("int")).when(is_multi, lg.argmax(F.col("logits"))).otherwise(
        lg.binary_prediction(z))
    truth = F.when(is_multi, F.col("label")).otherwise(
        F.when(F.col("label") == 0, F.lit(0)).otherwise(F.lit(1)))
    return scores.withColumn("usable", ok).withColumn("prediction", pred).withColumn("truth", truth)


def binary_decisions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sigmoid probability and 0/1 decision of each binary-model score."""
    scores = unique_scores(spark, tables_dir).filter(F.col("model").isin(BINARY_MODELS))
    ok = lg.usable(F.col("logits"))
    z = F.col("logits")[0]
    return scores.select("score_id", "file_id", "model", "seed", "split",
                         F.when(ok, lg.sigmoid(z)).alias("probability"),
                         F.when(ok, lg.binary_prediction(z)).alias("prediction"))


def _multiclass(scores: DataFrame) -> DataFrame:
    ok = lg.usable(F.col("logits"))
    return scores.filter(F.col("model") == MULTICLASS_MODEL).withColumns({
        "probabilities": F.when(ok, lg.softmax(F.col("logits"))),
        "prediction": F.when(ok, lg.argmax(F.col("logits")))})


def multiclass_decisions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Softmax probabilities and predicted class of each four-class score."""
    return _multiclass(unique_scores(spark, tables_dir)).select(
        "score_id", "file_id", "seed", "split", "probabilities", "prediction")


def classification_accuracy(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Correct, total and accuracy per model, seed and split."""
    hit = F.coalesce(F.col("prediction") == F.col("truth"), F.lit(False))
    return (judged_scores(spark, tables_dir).groupBy("model", "seed", "split")
            .agg(F.count_if(hit).alias("correct"), F.count(F.lit(1)).alias("total"))
            .withColumn("accuracy", F.col("correct") / F.col("total")))


def _ratio(num, den):
    return F.coalesce(F.try_divide(num.cast("double"), den.cast("double")), F.lit(0.0))


def precision_recall_f1(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Confusion counts and accuracy, precision, recall, F1 of the binary models.

    A missing prediction counts as the opposite of the truth.
    """
    judged = judged_scores(spark, tables_dir).filter(F.col("model").isin(BINARY_MODELS))
    pred = F.coalesce(F.col("prediction"), F.lit(1) - F.col("truth"))
    t, p = F.col("truth"), pred
    counts = judged.groupBy("model", "seed", "split").agg(
        F.count_if((t == 1) & (p == 1)).alias("tp"), F.count_if((t == 0) & (p == 1)).alias("fp"),
        F.count_if((t == 1) & (p == 0)).alias("fn"), F.count_if((t == 0) & (p == 0)).alias("tn"))
    tp, fp, fn, tn = (F.col(c) for c in ("tp", "fp", "fn", "tn"))
    return counts.select("model", "seed", "split", "tp", "fp", "fn", "tn",
                         _ratio(tp + tn, tp + fp + fn + tn).alias("accuracy"),
                         _ratio(tp, tp + fp).alias("precision"),
                         _ratio(tp, tp + fn).alias("recall"),
                         _ratio(2 * tp, 2 * tp + fp + fn).alias("f1"))


def recall_threshold_curve(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Confusion counts, precision and recall of each binary model on test rows, at every threshold that changes them.

    Rows with a logit of at least the threshold count as unhealthy. Rows without a usable
    logit are wrong at every threshold.
    """
    judged = judged_scores(spark, tables_dir).filter(F.col("model").isin(BINARY_MODELS) & (F.col("split") == "test"))
    sick = F.col("truth") == 1
    # adding 0.0 turns -0.0 into 0.0
    counts = judged.groupBy("model", "seed", F.when(F.col("usable"), F.col("logits")[0] + F.lit(0.0)).alias("threshold")).agg(
        F.count_if(sick).alias("tp"), F.count_if(~sick).alias("fp"))
    counts = materialize(counts)
    fixed = counts.groupBy("model", "seed").agg(
        F.sum("tp").alias("sick"), F.coalesce(F.sum(F.when(F.col("threshold").isNull(), F.col("fp"))), F.lit(0)).alias("lost"))
    curve = running_sums(counts.filter(F.col("threshold").isNotNull()), ["model", "seed"], F.desc("threshold"), ["tp", "fp"])
    return (curve.join(F.broadcast(fixed), ["model", "seed"])  # one row per model and seed
            .withColumn("fp", F.col("fp") + F.col("lost")).withColumn("fn", F.col("sick") - F.col("tp"))
            .select("model", "seed", "threshold", "tp", "fp", "fn", _ratio(F.col("tp"), F.col("tp") + F.col("fp")).alias("precision"),
                    _ratio(F.col("tp"), F.col("sick")).alias("recall")))


def confusion_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """True-by-predicted counts of the four-class model, zero cells included."""
    judged = judged_scores(spark, tables_dir).filter(F.col("model") == MULTICLASS_MODEL)
    # rows without a prediction fill no cell, but their seed and split still get a matrix
    counts = judged.groupBy("seed", "split", "label", F.col("prediction").alias("predicted")).agg(
        F.count(F.lit(1)).alias("count"))
    cells = F.sequence(F.lit(0), F.lit(N_CLASSES - 1))
    grid = (counts.select("seed", "split").distinct()
            .withColumn("label", F.explode(cells)).withColumn("predicted", F.explode(cells)))
    return (grid.join(counts, ["seed", "split", "label", "predicted"], "left")
            .withColumn("count", F.coalesce(F.col("count"), F.lit(0)).cast("long")))


def detection_rate_by_class(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of right binary decisions within each original class."""
    judged = judged_scores(spark, tables_dir).filter(F.col("model").isin(BINARY_MODELS))
    hit = F.coalesce(F.col("prediction") == F.col("truth"), F.lit(False))
    return (judged.groupBy("model", "seed", "split", "label")
            .agg(F.count(F.lit(1)).alias("rows"), F.avg(F.when(hit, 1.0).otherwise(0.0)).alias("rate")))


def _binary_losses(spark, tables_dir):
    judged = judged_scores(spark, tables_dir).filter(
        F.col("model").isin(BINARY_MODELS) & F.col("usable"))
    z = F.col("logits")[0]
    return judged.withColumns({"log_loss": lg.binary_log_loss(z, F.col("truth")),
                               "brier": F.pow(lg.sigmoid(z) - F.col("truth"), 2)})


def binary_log_loss(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean binary cross-entropy from logits per binary model, seed and split."""
    return (_binary_losses(spark, tables_dir).groupBy("model", "seed", "split")
            .agg(F.count(F.lit(1)).alias("rows"), F.avg("log_loss").alias("log_loss")))


def brier_loss(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean squared error of the sigmoid probability per binary model, seed and split."""
    return (_binary_losses(spark, tables_dir).groupBy("model", "seed", "split")
            .agg(F.count(F.lit(1)).alias("rows"), F.avg("brier").alias("brier")))


def _multiclass_losses(spark, tables_dir):
    judged = judged_scores(spark, tables_dir).filter(
        (F.col("model") == MULTICLASS_MODEL) & F.col("usable")
        & (F.size("logits") == N_CLASSES))
    return judged.withColumn("loss", lg.cross_entropy(F.col("logits"), F.col("label")))


def multiclass_cross_entropy(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean four-class cross-entropy per seed and split."""
    return (_multiclass_losses(spark, tables_dir).groupBy("seed", "split")
            .agg(F.count(F.lit(1)).alias("rows"), F.avg("loss").alias("cross_entropy")))


def information_criteria(spark: SparkSession, tables_dir: str) -> DataFrame:
    """AIC = 2k + 2 NLL and BIC = k ln n + 2 NLL on the training rows of the networks."""
    binary = (_binary_losses(spark, tables_dir).select("model", "seed", "split",
                                                       F.col("log_loss").alias("loss")))
    multi = _multiclass_losses(spark, tables_dir).select("model", "seed", "split", "loss")
    k_expr = F.lit(None).cast("long")
    for model, k in PARAMETER_COUNTS.items():
        k_expr = F.when(F.col("model") == model, F.lit(k)).otherwise(k_expr)
    sums = (binary.unionByName(multi)
            .filter((F.col("split") == "train") & F.col("model").isin(list(PARAMETER_COUNTS)))
            .groupBy("model", "seed").agg(F.count(F.lit(1)).alias("rows"), F.sum("loss").alias("nll"))
            .withColumn("k", k_expr))
    return sums.select("model", "seed", "k", "rows", "nll",
                       (2 * F.col("k") + 2 * F.col("nll")).alias("aic"),
                       (F.col("k") * F.log(F.col("rows").cast("double")) + 2 * F.col("nll")).alias("bic"))


def average_metrics_over_seeds(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Plain mean of each binary model's four metrics over the seeds."""
    prf = precision_recall_f1(spark, tables_dir)
    long = prf.select("model", "seed", "split", F.explode(F.array(*[
        F.struct(F.lit(m).alias("metric"), F.col(m).alias("value")) for m in METRICS])).alias("m"))
    return (long.groupBy("model", "split", F.col("m.metric").alias("metric"))
            .agg(F.avg("m.value").alias("value"), F.countDistinct("seed").cast("int").alias("seeds")))


def compare_classifiers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Binary models ranked by mean test recall (then accuracy, then name)."""
    avg = average_metrics_over_seeds(spark, tables_dir).filter(F.col("split") == "test")
    wide = avg.groupBy("model").pivot("metric", METRICS).agg(F.first("value"))
    # one row per model: the window sorts a handful of rows
    w = Window.orderBy(F.desc("recall"), F.desc("accuracy"), F.asc("model"))
    ranked = wide.withColumn("rank", F.row_number().over(w).cast("int"))
    return ranked.select("model", *METRICS, "rank", (F.col("rank") == 1).alias("chosen"))


def _multiclass_test(spark, tables_dir):
    return _multiclass(unique_scores(spark, tables_dir).join(file_truth(spark, tables_dir), "file_id")
                       ).filter(F.col("split") == "test")


def most_confident_images(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per seed and class, the test image given the highest probability of that class.

    A max over (probability, -file_id) structs is a hash aggregation, so the
    largest class never has to be sorted in one task.
    """
    rows = _multiclass_test(spark, tables_dir).filter(F.col("probabilities").isNotNull())
    per_class = rows.select("seed", "file_id", "label", "prediction",
                            F.posexplode("probabilities").alias("class", "probability"))
    best = per_class.groupBy("seed", "class").agg(F.max(F.struct(
        F.col("probability"), (-F.col("file_id")).alias("neg_id"), F.col("label"),
        F.col("prediction"))).alias("b"))
    return best.select("seed", F.col("class").cast("int"), (-F.col("b.neg_id")).alias("file_id"),
                       F.col("b.probability").alias("probability"), F.col("b.label").alias("label"),
                       F.col("b.prediction").alias("prediction"))


def top_confusions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The three largest off-diagonal test cells of the four-class model per seed."""
    cells = confusion_matrix(spark, tables_dir).filter(
        (F.col("split") == "test") & (F.col("label") != F.col("predicted")) & (F.col("count") > 0))
    # at most 12 cells per seed
    w = Window.partitionBy("seed").orderBy(F.desc("count"), "label", "predicted")
    return (cells.withColumn("rank", F.row_number().over(w).cast("int")).filter(F.col("rank") <= 3)
            .select("seed", "rank", "label", "predicted", "count"))


def error_examples(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Smallest file_id of each misclassification of interest, per seed."""
    rows = _multiclass_test(spark, tables_dir)
    wanted = F.lit(False)
    for t, p in ERROR_PAIRS:
        wanted = wanted | ((F.col("label") == t) & (F.col("prediction") == p))
    return (rows.filter(wanted).groupBy("seed", "label", F.col("prediction").alias("predicted"))
            .agg(F.min("file_id").alias("file_id")))


def preview_predictions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 test rows with the smallest file_id per model and seed, with a wrong flag.

    row_number <= 20 is planned as a window group limit: each partition keeps
    its own top 20 per group before the shuffle.
    """
    judged = judged_scores(spark, tables_dir).filter(F.col("split") == "test")
    w = Window.partitionBy("model", "seed").orderBy("file_id", "score_id")
    top = judged.withColumn("_rn", F.row_number().over(w)).filter(F.col("_rn") <= PREVIEW_ROWS)
    wrong = F.coalesce(F.col("prediction") != F.col("truth"), F.lit(True))
    return top.select("model", "seed", "file_id", "truth", "prediction", wrong.alias("wrong"))


def multiclass_per_class_accuracy(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accuracy of the four-class model within each true class."""
    judged = judged_scores(spark, tables_dir).filter(F.col("model") == MULTICLASS_MODEL)
    hit = F.coalesce(F.col("prediction") == F.col("label"), F.lit(False))
    return (judged.groupBy("seed", "split", "label")
            .agg(F.count(F.lit(1)).alias("rows"), F.count_if(hit).alias("correct"))
            .withColumn("accuracy", F.col("correct") / F.col("rows")))
