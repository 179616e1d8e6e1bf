"""Jobs over the corpus tables: each runs one operator on its whole table and reports digests of the result."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm import chunked_bpe, near_dedup, ordered_packing, packing, quality, sharding, token_files, topk
from tessera.llm import toxicity, whitening
from tessera.llm.labelled import held_out
from tessera.llm.workspace import Workspace
from tessera.sources.tables import table_path

QUALITY_LIMIT = 0.7
"""Documents that score less are rejected."""
TOXICITY_LIMIT = 0.3
"""Documents that score this much or more are rejected."""


def _read(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, name))


def _tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def _fixed_point(table: DataFrame, scale: int) -> DataFrame:
    """vec_id and vector: every component times ``scale``, rounded down; vectors with gaps or infinities are left out."""
    sound = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    too_large = F.raise_error(F.lit(f"an embedding's component times {scale} does not fit a long")).cast("long")

    def scaled(x):
        value = x.cast("double") * scale
        return F.when((F.abs(value) >= 2.0 ** 63) & (F.abs(value) < float("inf")), too_large).otherwise(F.floor(value))

    return table.where(sound).select(F.col("vec_id").cast("long"), F.transform("embedding", scaled).alias("vector"))


def nearest_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 5 greatest integer inner products for every 50th embedding, against all others."""
    vectors = _fixed_point(_read(spark, tables_dir, "embeddings"), 256)
    return topk.top_products(vectors.where(F.col("vec_id") % 50 == 0), vectors, 5)


def whitened_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 32 strongest whitened components of every embedding, in steps of 1/64 around a million."""
    vectors = _fixed_point(_read(spark, tables_dir, "embeddings"), 64)
    return whitening.whiten(vectors.withColumn("vector", F.transform("vector", lambda x: x + 1_000_000)), 32)


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where each piece of every document lies in packed sequences of 4096 tokens."""
    pieces = packing.token_pieces(_read(spark, tables_dir, "documents"), _tokenizer("word_bpe_49k.json"), 1, 4096)
    return packing.best_fit(pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"), 4096)


def documents_in_order(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where each piece of every document lies in sequences of 1024 tokens that keep the documents' order.

    Sequences whose length is a power of two need no padding.
    """
    pieces = ordered_packing.pack_in_order(_read(spark, tables_dir, "documents"), _tokenizer("byte_bpe_50k.json"), 0, 1024,
                                           tuple(2 ** i for i in range(11)))
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality score of every document, learned from labels outside the held-out quarter."""
    docs = _read(spark, tables_dir, "documents")
    model = quality.train(docs, _read(spark, tables_dir, "labels"))
    scored = quality.with_quality(docs.select("doc_id", "text"), model)
    return scored.select("doc_id", held_out().alias("held_out"), F.col("quality_score").alias("score"),
                         (F.col("quality_score") >= QUALITY_LIMIT).cast("int").alias("predicted"))


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity score of every document, learned from labels outside the held-out quarter."""
    docs = _read(spark, tables_dir, "documents")
    network = toxicity.train(docs, _read(spark, tables_dir, "labels"))
    scored = toxicity.with_toxicity(docs.select("doc_id", "text"), network)
    return scored.select("doc_id", held_out().alias("held_out"), F.col("toxicity_score").alias("score"),
                         (F.col("toxicity_score") >= TOXICITY_LIMIT).cast("int").alias("predicted"))


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Component of near-duplicates of every document, over 4-word shingles at 80 % similarity."""
    return near_dedup.near_duplicates(_read(spark, tables_dir, "documents"), width=4, percent=80)


def encoded_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Digests of every document's token ids and of the text decoded from them."""
    coded = chunked_bpe.encode_and_decode(_read(spark, tables_dir, "documents"), _tokenizer("word_bpe_49k.json"))
    return coded.select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))


def sharded_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Shard and slot of every document after a uniform shuffle into 16 shards of equal row counts."""
    dealt = sharding.shuffle_into_shards(_read(spark, tables_dir, "documents"), 16)
    return dealt.select(
        "doc_id", (F.coalesce(F.octet_length("text"), F.lit(0)) + 1).cast("long").alias("size"),
        F.crc32(F.coalesce("text", F.lit(""))).alias("text_crc32"), F.lit("rows").alias("law"),
        F.col("shard").cast("int"), F.col("slot").cast("long"), F.lit(None).cast("int").alias("grown_shard"))


def token_file_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the corpus as token files and report every document as read back from them."""
    folder = f"{Workspace(spark, 'token-corpus').root}/files"
    token_files.write_token_files(_read(spark, tables_dir, "documents"), folder, _tokenizer("byte_bpe_50k.json"), 0)
    return token_files.read_token_files(spark, folder).select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))
