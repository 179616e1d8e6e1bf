"""Declared schemas and readers for the raw input tables.

Inputs are read with a declared schema, never an inferred one, so a changed
upstream export fails loudly instead of silently changing column types.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.session import materialize
from tessera.sources.versioned import is_directory

POSTS_SCHEMA = T.StructType([
    T.StructField("post_id", T.LongType()),
    T.StructField("page_id", T.LongType()),
    T.StructField("page_total_likes", T.LongType()),
    T.StructField("type", T.IntegerType()),
    T.StructField("category", T.IntegerType()),
    T.StructField("post_month", T.IntegerType()),
    T.StructField("post_weekday", T.IntegerType()),
    T.StructField("post_hour", T.IntegerType()),
    T.StructField("paid", T.DoubleType()),
    T.StructField("total_reach", T.LongType()),
    T.StructField("total_interactions", T.LongType()),
    T.StructField("fetched_at", T.TimestampType()),
])

XRAY_FILES_SCHEMA = T.StructType([
    T.StructField("file_id", T.LongType()),
    T.StructField("path", T.StringType()),
    T.StructField("modified_at", T.TimestampType()),
    T.StructField("length", T.LongType()),
    T.StructField("content", T.BinaryType()),
])

XRAY_ARCHIVES_SCHEMA = T.StructType([
    T.StructField("archive_id", T.LongType()),
    T.StructField("name", T.StringType()),
    T.StructField("modified_at", T.TimestampType()),
    T.StructField("length", T.LongType()),
    T.StructField("content", T.BinaryType()),
])

IMAGE_CLASSES_SCHEMA = T.StructType([
    T.StructField("label", T.IntegerType()),
    T.StructField("folder", T.StringType()),
    T.StructField("class_name", T.StringType()),
])

IMAGE_LOGITS_SCHEMA = T.StructType([
    T.StructField("score_id", T.LongType()),
    T.StructField("file_id", T.LongType()),
    T.StructField("model", T.StringType()),
    T.StructField("seed", T.IntegerType()),
    T.StructField("split", T.StringType()),
    T.StructField("logits", T.ArrayType(T.DoubleType())),
])

SCHEMAS = {
    "posts": POSTS_SCHEMA,
    "xray_files": XRAY_FILES_SCHEMA,
    "xray_archives": XRAY_ARCHIVES_SCHEMA,
    "image_classes": IMAGE_CLASSES_SCHEMA,
    "image_logits": IMAGE_LOGITS_SCHEMA,
}


def table_path(tables_dir: str, name: str) -> str:
    """Location of table ``name`` under ``tables_dir`` (``<dir>/<name>.parquet``)."""
    return os.path.join(tables_dir, f"{name}.parquet")


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one input table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(tables_dir, name))


def read_stream(spark: SparkSession, folder: str, name: str,
                max_files_per_trigger: int | None = None, glob: str | None = None) -> DataFrame:
    """Read the Parquet files arriving in ``folder`` as a stream with the schema of ``name``.

    ``glob`` keeps only matching file names (for a folder shared by tables).
    """
    reader = spark.readStream.schema(SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    return reader.parquet(folder)


def stream_place(spark: SparkSession, tables_dir: str, name: str) -> tuple[str, str | None]:
    """(folder, file name pattern) that make a stream read table ``name`` under ``tables_dir``.

    A table is one file or a folder of files. A stream can only watch folders, so a single
    file is picked by its name from the folder that it shares with other tables.
    """
    path = table_path(tables_dir, name)
    return (path, None) if is_directory(spark, path) else (tables_dir, os.path.basename(path))


def read_csv_rows(spark: SparkSession, path: str, schema: T.StructType) -> tuple[DataFrame, DataFrame]:
    """(rows of headed CSV files in the types of ``schema``, lines that cannot be read as such).

    Columns are found by name in the header, which all files share; others, nameless ones
    included, are left out. An empty field is NULL. A line with a value that does not fit its
    type, or with fields missing or left over, is set aside whole as ``line``. The files are
    parsed once, all columns together, because a parser that skips columns also skips their errors.
    """
    header = spark.read.option("header", "true").csv(path).columns
    missing = [name for name in schema.names if name not in header]
    if missing:
        raise ValueError(f"no column {', '.join(missing)} in {path}")
    known = {field.name: field for field in schema.fields}
    fields = [known.get(name, T.StructField(name, T.StringType())) for name in header]
    parsed = materialize(
        spark.read.schema(T.StructType([*fields, T.StructField("_line", T.StringType())]))
        .options(header="true", mode="PERMISSIVE", columnNameOfCorruptRecord="_line").csv(path))
    return (parsed.where("_line is null").select(*schema.names),
            parsed.where("_line is not null").select(F.col("_line").alias("line")))
