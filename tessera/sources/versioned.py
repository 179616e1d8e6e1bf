"""Versioned table folders: write a new version, then make it current.

A table lives under ``<root>/<name>/`` as ``v=<number>`` folders. A version
counts once its writer has committed it (Spark's ``_SUCCESS`` marker), so
readers never see a half-written table, and rewriting the same version
number is idempotent. A version may also hold several tables, which become
current together. Paths go through Hadoop's FileSystem API, so they
may be on HDFS or an object store.
"""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import DataFrame, SparkSession

from tessera.session import checkpoint_root


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def is_directory(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return fs.exists(p) and fs.getFileStatus(p).isDirectory()


def input_state(spark: SparkSession, paths: list[str]) -> tuple:
    """Name, size and modification time of every file at ``paths``; it changes when their data does."""
    found = []
    for path in paths:
        fs, p = _fs(spark, path)
        files = fs.listFiles(p, True)
        while files.hasNext():
            st = files.next()
            found.append((st.getPath().toString(), st.getLen(), st.getModificationTime()))
    return tuple(sorted(found))


def versions(spark: SparkSession, table_dir: str) -> list[int]:
    """Committed version numbers, ascending."""
    fs, p = _fs(spark, table_dir)
    if not fs.exists(p):
        return []
    out = []
    for st in fs.listStatus(p):
        name = st.getPath().getName()
        if name.startswith("v=") and fs.exists(st.getPath().suffix("/_SUCCESS")):
            out.append(int(name[2:]))
    return sorted(out)


def version_path(table_dir: str, version: int) -> str:
    return f"{table_dir.rstrip('/')}/v={version:012d}"


def write_version(df: DataFrame, table_dir: str, version: int) -> None:
    """Write ``df`` as ``version`` (overwriting an uncommitted or replayed attempt)."""
    df.write.mode("overwrite").parquet(version_path(table_dir, version))


def current_version(spark: SparkSession, table_dir: str) -> int | None:
    vs = versions(spark, table_dir)
    return vs[-1] if vs else None


def read_current(spark: SparkSession, table_dir: str, schema) -> DataFrame:
    """The newest committed version, or an empty table with ``schema``."""
    v = current_version(spark, table_dir)
    if v is None:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(version_path(table_dir, v))


def results_dir(spark: SparkSession, tables_dir: str, job: str) -> str:
    """Where ``job`` publishes its results for the tables in ``tables_dir``.

    Below the folder named by ``spark.tessera.results``, else below the checkpoint folder.
    """
    root = spark.conf.get("spark.tessera.results", None) or f"{checkpoint_root(spark).rstrip('/')}/results"
    return f"{root.rstrip('/')}/{job}/{hashlib.md5(os.path.normpath(tables_dir).encode()).hexdigest()[:12]}"


def publish(spark: SparkSession, root: str, tables: dict[str, DataFrame]) -> int:
    """Write all ``tables`` as the next version under ``root`` and make them current in one step.

    The version counts from the moment its marker exists, which is created after the last
    table is written. A run that stops earlier leaves the version before it current, and its
    unfinished folder is never read; a later run takes a number of its own. Old versions stay
    for readers that still use them. Returns the version.
    """
    fs, folder = _fs(spark, root)
    taken = [int(st.getPath().getName()[2:]) for st in (fs.listStatus(folder) if fs.exists(folder) else [])
             if st.getPath().getName().startswith("v=")]
    version = max(taken, default=0) + 1
    path = version_path(root, version)
    for name, df in tables.items():
        df.write.parquet(f"{path}/{name}")
    fs.create(_fs(spark, f"{path}/_SUCCESS")[1], False).close()
    return version


def read_published(spark: SparkSession, root: str, name: str, version: int | None = None) -> DataFrame:
    """Table ``name`` of the current version under ``root``, or of a given one."""
    version = version or current_version(spark, root)
    if version is None:
        raise ValueError(f"nothing has been published under {root}")
    return spark.read.parquet(f"{version_path(root, version)}/{name}")
