"""Evaluation jobs against their reference SQL."""

import os

import pytest

from tessera.plans import scores, xray
from tessera.plans import scores_sql as q
from tessera.sources.tables import SCHEMAS
from tests.oracle import assert_same_rows, duck_query

CASES = [
    (scores.binary_decisions, q.BINARY_DECISIONS_SQL, ["score_id"]),
    (scores.multiclass_decisions, q.MULTICLASS_DECISIONS_SQL, ["score_id"]),
    (scores.classification_accuracy, q.CLASSIFICATION_ACCURACY_SQL, ["model", "seed", "split"]),
    (scores.precision_recall_f1, q.PRECISION_RECALL_F1_SQL, ["model", "seed", "split"]),
    (scores.recall_threshold_curve, q.RECALL_THRESHOLD_CURVE_SQL, ["model", "seed", "threshold"]),
    (scores.confusion_matrix, q.CONFUSION_MATRIX_SQL, ["seed", "split", "label", "predicted"]),
    (scores.detection_rate_by_class, q.DETECTION_RATE_SQL, ["model", "seed", "split", "label"]),
    (scores.binary_log_loss, q.BINARY_LOG_LOSS_SQL, ["model", "seed", "split"]),
    (scores.brier_loss, q.BRIER_LOSS_SQL, ["model", "seed", "split"]),
    (scores.multiclass_cross_entropy, q.MULTICLASS_CROSS_ENTROPY_SQL, ["seed", "split"]),
    (scores.information_criteria, q.INFORMATION_CRITERIA_SQL, ["model", "seed"]),
    (scores.average_metrics_over_seeds, q.AVERAGE_METRICS_SQL, ["model", "split", "metric"]),
    (scores.compare_classifiers, q.COMPARE_CLASSIFIERS_SQL, ["model"]),
    (scores.most_confident_images, q.MOST_CONFIDENT_SQL, ["seed", "class"]),
    (scores.top_confusions, q.TOP_CONFUSIONS_SQL, ["seed", "rank"]),
    (scores.error_examples, q.ERROR_EXAMPLES_SQL, ["seed", "label", "predicted"]),
    (scores.preview_predictions, q.PREVIEW_PREDICTIONS_SQL, ["model", "seed", "file_id"]),
    (scores.multiclass_per_class_accuracy, q.MULTICLASS_PER_CLASS_SQL, ["seed", "split", "label"]),
    (xray.split_leakage_check, q.SPLIT_LEAKAGE_SQL, ["seed", "test_file_id"]),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql,keys", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, data_root, scale, job, sql, keys):
    tables = os.path.join(data_root, scale)
    got = job(spark, tables).toPandas()
    want = duck_query(tables, sql)
    assert_same_rows(got, want, keys, rtol=1e-9)


def test_confusion_matrix_of_a_split_without_predictions(spark, tmp_path):
    """Made-up scores: one right and one wrong train row, one test row without logits."""
    tables = {
        "image_classes": [{"folder": "Normal", "label": 0}, {"folder": "COVID", "label": 1}],
        "xray_files": [{"file_id": 1, "path": "Normal/a.png"}, {"file_id": 2, "path": "COVID/b.png"}],
        "image_logits": [
            {"score_id": i, "file_id": f, "model": "cnn_multiclass", "seed": 0, "split": split, "logits": logits}
            for i, (f, split, logits) in enumerate([(1, "train", [3.0, 0.0, 0.0, 0.0]), (2, "train", [0.0, 0.0, 5.0, 0.0]),
                                                    (1, "test", None)])],
    }
    for name, rows in tables.items():
        fields = spark.createDataFrame([], SCHEMAS[name]).schema.names
        spark.createDataFrame([tuple(r.get(f) for f in fields) for r in rows], SCHEMAS[name]).write.parquet(
            str(tmp_path / f"{name}.parquet"))
    got = scores.confusion_matrix(spark, str(tmp_path)).toPandas()
    assert got.groupby("split").size().to_dict() == {"train": 16, "test": 16}
    filled = got[got["count"] > 0]
    assert sorted(zip(filled.split, filled.label, filled.predicted, filled["count"])) == [
        ("train", 0, 0, 1), ("train", 1, 2, 1)]
