"""Whitening of embeddings with distributed block matrices.

Rows are centred exactly, indexed and laid out as blocks of a matrix. The
transposed matrix times itself gives the scatter, whose eigenvectors are found on
the driver (its size is the square of the vectors' length), and one more block
product projects every row on the scaled eigenvectors.
"""

from __future__ import annotations

import numpy as np
from pyspark import StorageLevel
from pyspark.ml.functions import array_to_vector
from pyspark.mllib.linalg import DenseMatrix
from pyspark.mllib.linalg.distributed import BlockMatrix, IndexedRowMatrix
from pyspark.mllib.util import MLUtils
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tessera.llm.workspace import Workspace
from tessera.workers import ship_package

BLOCK_ROWS = 1024
"""Rows of a matrix block."""
SPLIT_BLOCKS = 16
"""Blocks that one task multiplies with their transposes."""
LEAST_VARIANCE = 1e-12
"""Directions with a smaller share of the greatest variance are rounding errors and are left out."""

_SCHEMA = ("vec_id long, component int, n long, deviation long, whitened double, explained double, "
           "identity_error double")


def _matrix(rows: DataFrame, width: int) -> BlockMatrix:
    """Rows (index, values) as a matrix of one block column."""
    vectors = MLUtils.convertVectorColumnsFromML(rows.select("index", array_to_vector("values").alias("vector")), "vector")
    return IndexedRowMatrix(vectors).toBlockMatrix(BLOCK_ROWS, width)


def _scatter(rows: BlockMatrix) -> np.ndarray:
    """The transposed matrix times the matrix, added up from many tasks."""
    # the Python method lacks the number of parts into which the long side is split
    product = rows.transpose()._java_matrix_wrapper.call(
        "multiply", rows._java_matrix_wrapper._java_model, -(-rows.numRowBlocks // SPLIT_BLOCKS))
    return BlockMatrix(product, rows.colsPerBlock, rows.colsPerBlock).toLocalMatrix().toArray()


def _block_rows(block):
    (number, _), values = block
    return [(number * BLOCK_ROWS + i, row) for i, row in enumerate(values.toArray().tolist())]


def whiten(vectors: DataFrame, components: int = 32) -> DataFrame:
    """One row per vector and principal component, with the vector's whitened coordinate.

    ``vectors`` has vec_id and vector, an array of whole numbers (fixed point), so
    that means and deviations are exact. Returns vec_id, component (from 1, by falling
    variance), n (vectors in all), deviation (sum of squares of n times the vector less
    the sum of all), whitened, explained (the component's share of the variance) and
    identity_error (greatest difference of the whitened covariance from the identity).

    Vectors that are NULL, empty or hold NULL take no part, nor do those whose length
    is not the most frequent one (of equally frequent ones, the greater). Repeated rows
    count each. There are as many components as directions with variance, so equal
    vectors alone, or no vectors, give no rows. A deviation beyond a long is an error.
    """
    spark = vectors.sparkSession
    ship_package(spark)
    work = Workspace(spark, "whitening")
    whole = vectors.select("vec_id", "vector").where((F.size("vector") > 0) & F.forall("vector", lambda x: x.isNotNull()))
    width = whole.groupBy(F.size("vector").alias("width")).count().orderBy(F.desc("count"), F.desc("width")).first()
    if width is None:
        return spark.createDataFrame([], _SCHEMA)
    width = width.width
    rows = work.save("rows", whole.where(F.size("vector") == width).withColumn("row", F.monotonically_increasing_id()))
    sums = [r.total for r in rows.select(F.posexplode("vector").alias("at", "x")).groupBy("at")
            .agg(F.sum("x").alias("total")).orderBy("at").collect()]
    part = F.shiftright("row", 33).alias("part")
    parts = rows.groupBy(part).agg(F.min("row").alias("first"), F.count("*").alias("rows"))  # one row per partition
    total = rows.count()
    before = parts.select("part", (F.sum("rows").over(Window.orderBy("part")) - F.col("rows") - F.col("first")).alias("shift"))
    exact = F.zip_with("vector", F.array([F.lit(s).cast("long") for s in sums]), lambda x, s: x * F.lit(total).cast("long") - s)
    centred = work.save("centred", (
        rows.withColumn("part", part).join(F.broadcast(before), "part")
        .select((F.col("row") + F.col("shift")).alias("index"), "vec_id", exact.alias("exact"))
        .select("index", "vec_id", F.transform("exact", lambda d: d / F.lit(float(total))).alias("values"),
                F.aggregate("exact", F.lit(0).cast("long"), lambda done, d: done + d * d).alias("deviation"))))

    matrix = _matrix(centred, width).persist(StorageLevel.MEMORY_AND_DISK)  # read for the scatter and for the projection
    variances, axes = np.linalg.eigh(_scatter(matrix) / total)
    order = np.argsort(-variances, kind="stable")
    order = order[(variances[order] > 0) & (variances[order] > variances.max() * LEAST_VARIANCE)][:components]
    if not len(order):
        return spark.createDataFrame([], _SCHEMA)
    scaled = axes[:, order] / np.sqrt(variances[order])
    projection = BlockMatrix(spark.sparkContext.parallelize(
        [((0, 0), DenseMatrix(width, len(order), scaled.ravel(order="F")))], 1), width, len(order))
    projected = work.save("projected", spark.createDataFrame(
        matrix.multiply(projection).blocks.flatMap(_block_rows), "index long, values array<double>"))
    means = np.array([r.mean for r in projected.select(F.posexplode("values").alias("at", "x")).groupBy("at")
                      .agg(F.avg("x").alias("mean")).orderBy("at").collect()])
    covariance = _scatter(_matrix(projected, len(order))) / total - np.outer(means, means)
    error = float(np.abs(covariance - np.eye(len(order))).max())
    explained = F.array([F.lit(float(v)) for v in variances[order] / variances.sum()])
    return (centred.select("index", "vec_id", "deviation").join(projected, "index")
            .select("vec_id", "deviation", F.posexplode("values").alias("at", "whitened"))
            .select("vec_id", (F.col("at") + 1).alias("component"), F.lit(total).cast("long").alias("n"), "deviation",
                    "whitened", explained[F.col("at")].alias("explained"), F.lit(error).alias("identity_error")))
