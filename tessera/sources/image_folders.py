"""Labelled images from folders of files."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators.images import decode_entries


def read_image_folders(spark: SparkSession, folders: dict[str, int], sides: tuple[int, ...]) -> DataFrame:
    """Every file below ``folders`` (path -> label), however deep, as a labelled grey image.

    A complete PNG gives one row per side length; any other file gives one row with a
    ``reason`` and no pixels. ``file_id`` is the number that is the file's name, NULL for
    other names. Spark passes over empty files and names that begin with a dot or an
    underscore, so these give no row at all. A folder without files adds nothing; one that
    does not exist is an error.
    """
    listed = [spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(path)
              .select("path", "content", F.lit(label).alias("label")) for path, label in folders.items()]
    name = F.element_at(F.split("path", "/"), -1)
    # the label travels as the first path segment, which the decoder returns as the folder
    entries = reduce(DataFrame.unionByName, listed).select(
        F.col("path").alias("source"), F.regexp_extract(name, r"^(\d+)\.[^.]+$", 1).try_cast("long").alias("file_id"),
        F.lit(None).cast("long").alias("archive_id"), F.col("label").cast("string").alias("path"), "content")
    return decode_entries(entries, *sides).select(
        "source", "file_id", F.col("width").alias("side"), F.col("folder").cast("int").alias("label"), "reason",
        "orig_height", "orig_width", "pixels")
