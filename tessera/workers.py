"""Prepare Spark's Python workers: the package they import and how much data they get at once."""

from __future__ import annotations

import os
import tempfile
import zipfile

from pyspark.sql import SparkSession

_SHIPPED: set = set()
BATCH_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch"


def small_batches(spark: SparkSession, limit: int = 8 * 2 ** 20) -> None:
    """Let Arrow batches end at ``limit`` bytes in this session, unless it has a limit of its own.

    Spark cuts batches by rows alone, and 10,000 rows of images or archives can be gigabytes.
    """
    if (spark.conf.get(BATCH_BYTES, None) or "-1").startswith("-"):
        spark.conf.set(BATCH_BYTES, str(limit))


def slices(batches, rows: int):
    """The record batches cut into pieces of at most ``rows`` rows; empty ones are left out."""
    for batch in batches:
        for start in range(0, batch.num_rows, rows):
            yield batch.slice(start, rows)


def ship_package(spark: SparkSession) -> None:
    """Add a zip of the ``tessera`` package to the job's Python path, once per context.

    Jobs whose Arrow batches run package code (image decoding, training)
    call this first, so executors need no separate installation.
    """
    sc = spark.sparkContext
    key = sc.applicationId
    if key in _SHIPPED:
        return
    pkg_dir = os.path.dirname(os.path.abspath(__file__))
    root = os.path.dirname(pkg_dir)
    fd, path = tempfile.mkstemp(prefix="tessera-", suffix=".zip")
    os.close(fd)
    with zipfile.ZipFile(path, "w", zipfile.ZIP_DEFLATED) as zf:
        for dirpath, _, files in os.walk(pkg_dir):
            for name in files:
                if name.endswith(".py") or name.endswith(".sql"):
                    full = os.path.join(dirpath, name)
                    zf.write(full, os.path.relpath(full, root))
    sc.addPyFile(path)
    _SHIPPED.add(key)
