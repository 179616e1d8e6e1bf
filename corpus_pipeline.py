"""From raw documents to packed training sequences.

Each stage reads the table its predecessor wrote. All but the last return the
columns of documents, without the documents they reject.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm import near_dedup, packing, quality, toxicity
from tessera.llm.queries import QUALITY_LIMIT, TOXICITY_LIMIT
from tessera.llm.workspace import Workspace
from tessera.sources.tables import table_path


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality classifier accepts.

    Every row is judged by its text alone, NULL as empty; repeated rows fare alike.
    """
    model = quality.train(docs, spark.read.parquet(table_path(sf_dir, "labels")))
    return docs.where(quality.quality_score(docs, model) >= QUALITY_LIMIT)


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the toxicity network accepts.

    Every row is judged by its text alone; NULL and texts without words are accepted.
    """
    network = toxicity.train(docs, spark.read.parquet(table_path(sf_dir, "labels")))
    return docs.where(toxicity.toxicity_score(docs, network) < TOXICITY_LIMIT)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One row, the first in the order of the table, of each group of near-duplicates.

    Rows are told apart by their place, not by doc_id, so of repeated rows one stays,
    and of a doc_id with several texts all that are new. Rows without words stay.
    """
    work = Workspace(spark, "distinct-documents")
    rows = work.save("rows", docs.select(F.struct(*docs.columns).alias("doc"), F.monotonically_increasing_id().alias("row")))
    found = near_dedup.near_duplicates(rows.select(F.col("row").alias("doc_id"), F.col("doc.text").alias("text")))
    return rows.join(found.where(~F.col("kept")).select(F.col("doc_id").alias("row")), "row", "left_anti").select("doc.*")


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of all documents, packed into sequences of 4096; NULL texts and repeated rows are documents too."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return packing.best_fit(packing.token_pieces(docs, path, 1, 4096), 4096)


STAGES = [
    ("quality", keep_good),
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table and return the packed sequences."""
    work = Workspace(spark, "corpus-pipeline")
    docs = spark.read.parquet(table_path(sf_dir, "documents"))
    for name, stage in STAGES:
        docs = work.save(name, stage(spark, docs, sf_dir))
    return docs
