"""Intermediate image tables: only needed columns are read, and new files are seen."""

import shutil

import pytest

from tessera.plans import xray


@pytest.fixture
def tables(data_root, tmp_path):
    for name in ("xray_files", "xray_archives", "image_classes"):
        shutil.copy(f"{data_root}/sf0.001/{name}.parquet", tmp_path / f"{name}.parquet")
    return tmp_path


def test_labels_do_not_read_pixels(spark, tables):
    plan = xray.binary_labels(spark, str(tables))._jdf.queryExecution().executedPlan().toString()
    assert "ReadSchema" in plan and "pixels#" not in plan and "pixels:" not in plan


def test_changed_files_are_read_again(spark, tables):
    before = xray.binary_labels(spark, str(tables)).count()
    files = spark.read.parquet(str(tables / "xray_files.parquet"))
    more = files.unionByName(files.selectExpr("file_id + 1000000 as file_id", "replace(path, '/', '/again-') as path",
                                              "modified_at", "length", "content"))
    more.write.parquet(str(tables / "more"))
    (tables / "xray_files.parquet").unlink()
    (tables / "more").rename(tables / "xray_files.parquet")
    loose = xray.decoded_images(spark, str(tables)).filter("source like '%/again-%'").count()
    assert loose > 0
    assert xray.binary_labels(spark, str(tables)).count() == before + loose
