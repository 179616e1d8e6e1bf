"""A bounded sample of labelled documents for training classifiers."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.llm.shingles import text_batches

_STEPS = 1_000_000


def held_out(doc_id: str = "doc_id") -> Column:
    """Whether a document belongs to the quarter whose labels are kept for evaluation."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % 4 == 2, F.lit(False))


def score_column(text: Column, score: Callable[[pa.Array], np.ndarray]) -> Column:
    """What ``score`` gives for every text; only the texts leave the JVM, a few bytes at a time."""

    @F.arrow_udf("double")
    def run(texts: pa.Array) -> pa.Array:
        parts = [score(b.column("text")) for b in text_batches([pa.record_batch([texts], names=["text"])])]
        return pa.array(np.concatenate([np.zeros(0), *parts]), pa.float64())

    return run(text)


def training_documents(docs: DataFrame, labels: DataFrame, label: str, max_rows: int) -> DataFrame:
    """(text, label) of about ``max_rows`` labelled documents outside the held-out quarter.

    Documents are picked by a hash of their id, the same ones on every run. NULL
    labels are ignored; of several labels for a document the highest counts.
    """
    known = (labels.where(F.col(label).isNotNull() & F.col("doc_id").isNotNull() & ~held_out())
             .groupBy(F.col("doc_id").alias("_id")).agg(F.max(label).cast("int").alias("label")))
    share = _STEPS * max_rows // max(1, known.count())
    picked = known.where(F.pmod(F.xxhash64("_id"), F.lit(_STEPS)) < share)
    # at most about max_rows ids
    return docs.select(F.col("doc_id").alias("_id"), "text").join(F.broadcast(picked), "_id").select("text", "label")
