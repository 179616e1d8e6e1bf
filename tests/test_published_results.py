"""Several tables become current together, and jobs leave their results where readers find them."""

import pytest
from pyspark.sql import functions as F

from tessera.plans import engagement, posts, reports, scores, xray
from tessera.sources import versioned


def test_a_stopped_run_leaves_the_earlier_version(spark, tmp_path):
    root, rows = str(tmp_path / "report"), spark.range(5)
    with pytest.raises(ValueError):
        versioned.read_published(spark, root, "a")
    first = versioned.publish(spark, root, {"a": rows, "b": rows.limit(2)})
    broken = rows.select(F.raise_error(F.lit("stopped")).cast("long").alias("id"))
    with pytest.raises(Exception, match="stopped"):
        versioned.publish(spark, root, {"a": rows.limit(1), "b": broken})
    counts = lambda: [versioned.read_published(spark, root, t).count() for t in "ab"]
    assert versioned.current_version(spark, root) == first and counts() == [5, 2]
    again = versioned.publish(spark, root, {"a": rows.limit(1), "b": rows})
    assert again > first + 1 and counts() == [1, 5]
    assert versioned.read_published(spark, root, "a", first).count() == 5


def _published(spark, tables, job, name):
    return versioned.read_published(spark, versioned.results_dir(spark, tables, job), name)


def test_posts_and_quarantine_are_one_version(spark, sf001):
    kept = posts.publish_posts(spark, sf001)
    rejected = _published(spark, sf001, "posts", "quarantine")
    assert kept.count() + rejected.count() == posts.read_table(spark, sf001, "posts").select("post_id").distinct().count()
    assert rejected.exceptAll(posts.post_validation_report(spark, sf001)).count() == 0


def test_regression_publishes_coefficients_and_predictions(spark, sf001):
    errors = {r.model: r for r in engagement.post_engagement_regression(spark, sf001).collect()}
    predicted = _published(spark, sf001, "post_engagement_regression", "predictions")
    assert {r.model: r.n for r in predicted.groupBy("model").agg(F.count("*").alias("n")).collect()} == {
        m: r.n_test for m, r in errors.items()}
    terms = _published(spark, sf001, "post_engagement_regression", "coefficients")
    assert terms.where("model = 'multilinear'").count() == 8


def test_model_report_holds_three_tables_of_one_run(spark, sf001):
    metrics = reports.publish_model_report(spark, sf001).toPandas()
    assert not metrics.duplicated(["model", "seed", "split", "metric"]).any() and metrics.value.notna().all()
    f1 = {(r.model, r.seed, r.split): r.f1 for r in scores.precision_recall_f1(spark, sf001).collect()}
    assert {(r.model, r.seed, r.split): r.value for r in metrics[metrics.metric == "f1"].itertuples()} == f1
    assert _published(spark, sf001, "model_report", "confusion").count() == scores.confusion_matrix(spark, sf001).count()
    assert _published(spark, sf001, "model_report", "choice").where("chosen").count() == 1


def test_doubtful_labels(spark, sf001):
    rows = reports.audit_image_labels(spark, sf001).toPandas()
    images = xray.decoded_images(spark, sf001).select("source", "label", "digest").toPandas()
    assert sorted(rows.source) == sorted(images.source)
    pairs = images.merge(images, on="digest")
    conflicts = pairs[pairs.label_x != pairs.label_y].groupby("source_x").size()
    assert rows.set_index("source").conflicting_copies[lambda n: n > 0].to_dict() == conflicts.to_dict()
    assert (rows.suspect == ((2 * rows.against > rows.votes) | (rows.conflicting_copies > 0))).all()
    assert (rows[rows.file_id.isna()].votes == 0).all() and rows.votes.max() > 0


def test_balanced_items(spark, sf001):
    items = xray.balanced_training_set(spark, sf001)
    drawn = xray.rebalance_image_classes(spark, sf001).toPandas()
    kept = items.select("source", "copy_no", "label").toPandas()
    assert not kept.duplicated(["source", "copy_no"]).any() and 0 < len(kept) <= len(drawn)
    whole = drawn.groupby("source").size()
    assert (kept.groupby("source").size() == whole[kept.source.unique()].sort_index()).all()  # all copies or none
    sums = items.select("source", F.aggregate("pixels_z", F.lit(0.0), lambda a, x: a + x).alias("s")).toPandas()
    assert sums.groupby("source").s.nunique().max() == 1
    pixels = {r.source: r.pixels_z for r in xray.standardize_pixels(spark, sf001).where("split = 'train'").collect()}
    for row in items.limit(20).collect():
        assert row.pixels_z == pytest.approx(pixels[row.source])
