"""Keep a table of the latest valid export of every post from a stream of exports.

The state is the latest export seen per post (valid or not), hash-bucketed
by post_id. Each micro-batch reduces its rows to the latest export per post,
reads only the buckets it touches at their newest committed version, merges
(a stored export is replaced only by a strictly later one) and writes those
buckets as version ``batch_id``. A version counts once its ``_SUCCESS``
marker exists, so a crash leaves no half state, and replaying a batch id
recomputes the same buckets from the same earlier versions: replays change
nothing. The published table is the valid part of the state, the quarantine
the invalid part.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.operators.cleaning import first_failure, latest_per_key
from tessera.plans.posts import POST_COLUMNS, domain_checks
from tessera.session import checkpoint_root
from tessera.sources import versioned
from tessera.sources.tables import POSTS_SCHEMA, read_stream, stream_place

STATE_SCHEMA = T.StructType([*POSTS_SCHEMA.fields, T.StructField("fail_column", T.StringType()),
                             T.StructField("fail_value", T.DoubleType())])
STATE_BUCKETS = 64


def _bucket(buckets: int):
    return F.pmod(F.xxhash64("post_id"), F.lit(buckets)).cast("int")


def _bucket_versions(spark: SparkSession, state_dir: str, below: int | None = None) -> dict:
    """{bucket: newest committed version (below ``below`` when given)}."""
    fs_path = versioned._fs
    out = {}
    for v in versioned.versions(spark, state_dir):
        if below is not None and v >= below:
            continue
        fs, p = fs_path(spark, versioned.version_path(state_dir, v))
        for st in fs.listStatus(p):
            name = st.getPath().getName()
            if name.startswith("bucket="):
                out[int(name[7:])] = v
    return out


def _read_buckets(spark: SparkSession, state_dir: str, chosen: dict) -> DataFrame:
    paths = [f"{versioned.version_path(state_dir, v)}/bucket={b}" for b, v in chosen.items()]
    if not paths:
        return spark.createDataFrame([], STATE_SCHEMA)
    return spark.read.schema(STATE_SCHEMA).parquet(*paths)


def _merge(spark: SparkSession, state_dir: str, buckets: int):
    def run(batch: DataFrame, batch_id: int) -> None:
        incoming = latest_per_key(batch.select(*POST_COLUMNS), "post_id", "fetched_at")
        name, value = first_failure(domain_checks())
        incoming = (incoming.withColumn("fail_column", name).withColumn("fail_value", value)
                    .withColumn("bucket", _bucket(buckets)))
        touched = {r["bucket"] for r in incoming.select("bucket").distinct().collect()}
        if not touched:
            return
        prior_versions = {b: v for b, v in _bucket_versions(spark, state_dir, below=batch_id).items()
                          if b in touched}
        prior = _read_buckets(spark, state_dir, prior_versions).withColumn("bucket", _bucket(buckets))
        both = prior.withColumn("_rank", F.lit(1)).unionByName(incoming.withColumn("_rank", F.lit(0)))
        # latest fetched_at wins; on a tie the stored row (rank 1) stays
        rest = [c for c in STATE_SCHEMA.fieldNames() if c not in ("post_id", "fetched_at")]
        best = both.groupBy("bucket", "post_id").agg(
            F.max(F.struct("fetched_at", "_rank", *rest)).alias("b"))
        merged = best.select("bucket", "post_id", *[F.col(f"b.{c}").alias(c) for c in ["fetched_at", *rest]])
        (merged.select("bucket", *STATE_SCHEMA.fieldNames()).repartition("bucket")
         .write.mode("overwrite").partitionBy("bucket").parquet(versioned.version_path(state_dir, batch_id)))
    return run


def run_posts_upsert(spark: SparkSession, source_path: str, work_dir: str,
                     max_files_per_trigger: int | None = None, glob: str | None = None,
                     buckets: int = STATE_BUCKETS) -> None:
    """Process every export file under ``source_path`` now available, then stop.

    ``work_dir`` holds the stream checkpoint and the state versions; run
    again with the same ``work_dir`` to resume. ``buckets`` must stay fixed
    for a given ``work_dir``.
    """
    state_dir = f"{work_dir}/state"
    stream = read_stream(spark, source_path, "posts", max_files_per_trigger, glob)
    q = (stream.writeStream.foreachBatch(_merge(spark, state_dir, buckets))
         .option("checkpointLocation", f"{work_dir}/checkpoint").trigger(availableNow=True).start())
    q.awaitTermination()


def current_state(spark: SparkSession, work_dir: str) -> DataFrame:
    state_dir = f"{work_dir}/state"
    return _read_buckets(spark, state_dir, _bucket_versions(spark, state_dir))


def upserted_posts(spark: SparkSession, work_dir: str) -> DataFrame:
    """The target table: latest valid export per post."""
    return current_state(spark, work_dir).filter(F.col("fail_column").isNull()).select(*POST_COLUMNS)


def quarantined_exports(spark: SparkSession, work_dir: str) -> DataFrame:
    """Posts whose latest export so far is invalid, with the failing column."""
    return current_state(spark, work_dir).filter(F.col("fail_column").isNotNull()).select(
        "post_id", "fetched_at", F.col("fail_column").alias("column"), F.col("fail_value").alias("value"))


def posts_stream_upsert(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream the post exports of ``tables_dir`` into a fresh target table and return it."""
    work = f"{checkpoint_root(spark).rstrip('/')}/streams/posts_upsert/{uuid.uuid4().hex}"
    folder, glob = stream_place(spark, tables_dir, "posts")
    run_posts_upsert(spark, folder, work, glob=glob)
    return upserted_posts(spark, work)
