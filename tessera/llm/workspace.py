"""Intermediate tables written to the cluster's shared folder.

A stage is written once as Parquet and read back, so later passes see fixed
rows whatever happens to the executors that produced them, and read only the
columns they need.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from tessera.session import checkpoint_root


class Workspace:
    """A new folder below ``spark.checkpoint.dir`` for the stages of one run."""

    def __init__(self, spark: SparkSession, label: str):
        self.spark = spark
        self.root = f"{checkpoint_root(spark).rstrip('/')}/{label}-{uuid.uuid4().hex}"
        self._made: dict[str, str] = {}
        self._count = 0

    def save(self, name: str, df: DataFrame) -> DataFrame:
        """Write ``df`` as stage ``name`` and return the written table."""
        path = f"{self.root}/{name}-{self._count}"
        self._count += 1
        df.write.option("compression", "zstd").parquet(path)
        self._made[name] = path
        return self.spark.read.schema(df.schema).parquet(path)

    def drop(self, name: str) -> None:
        """Delete a stage that this workspace wrote and that no later plan reads."""
        path = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(self._made.pop(name))
        path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)
