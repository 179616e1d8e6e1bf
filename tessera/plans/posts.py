"""Post-engagement jobs: ingest and validate exports, profile, clean and split.

``tables_dir`` is the folder holding the input tables (``posts.parquet``...).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators import cleaning, profile
from tessera.operators.sampling import seeded_split
from tessera.session import materialize
from tessera.sources.tables import POSTS_SCHEMA, read_csv_rows, read_table
from tessera.sources.versioned import publish, read_published, results_dir

POST_COLUMNS = ["post_id", "page_id", "page_total_likes", "type", "category", "post_month",
                "post_weekday", "post_hour", "paid", "total_reach", "total_interactions",
                "fetched_at"]
FEATURES = ["page_total_likes", "type", "category", "post_month", "post_weekday",
            "post_hour", "paid"]
TARGET = "total_interactions"
NUMERIC = FEATURES + ["total_reach", TARGET]
ATTRIBUTES = ["type", "category", "post_month", "post_weekday", "post_hour", "paid"]
RARE_CHECKED = ["type", "category", "post_month", "post_weekday", "post_hour"]

# Posting hours and post types too rare to model: hours 1, 15-20, 22, 23 and type 3.
RARE_HOURS = [1, 15, 16, 17, 18, 19, 20, 22, 23]
RARE_TYPES = [3]
SPLIT_SEED = 42
HOLDOUT_SEEDS = [45, 21, 2025]
TEST_SHARE = 0.2


def domain_checks() -> list[tuple[str, object]]:
    """Valid-value conditions, in the order failures are reported."""
    c = F.col
    return [
        ("type", c("type").between(0, 3)),
        ("category", c("category").between(1, 3)),
        ("post_month", c("post_month").between(1, 12)),
        ("post_weekday", c("post_weekday").between(1, 7)),
        ("post_hour", c("post_hour").between(0, 23)),
        ("paid", c("paid").isin(0.0, 1.0)),
        ("page_total_likes", c("page_total_likes") >= 0),
        ("total_reach", c("total_reach") >= 0),
        ("total_interactions", c("total_interactions") >= 0),
    ]


def checked_latest_exports(posts: DataFrame) -> DataFrame:
    """Latest export per post with ``fail_column`` / ``fail_value`` (NULL when valid)."""
    latest = cleaning.latest_per_key(posts.select(*POST_COLUMNS), "post_id", "fetched_at")
    name, value = cleaning.first_failure(domain_checks())
    return latest.withColumn("fail_column", name).withColumn("fail_value", value)


def clean_posts(posts: DataFrame) -> DataFrame:
    """The valid latest export of every post (twelve columns)."""
    return checked_latest_exports(posts).filter(F.col("fail_column").isNull()).select(*POST_COLUMNS)


def quarantined_posts(posts: DataFrame) -> DataFrame:
    """Posts whose latest export is invalid, with the first failing column and value."""
    return (checked_latest_exports(posts).filter(F.col("fail_column").isNotNull())
            .select("post_id", "fetched_at", F.col("fail_column").alias("column"),
                    F.col("fail_value").alias("value")))


def ingest_posts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One current, validated row per post."""
    return clean_posts(read_table(spark, tables_dir, "posts"))


def post_validation_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Posts whose latest export fails validation: the quarantine table."""
    return quarantined_posts(read_table(spark, tables_dir, "posts"))


def publish_posts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the clean posts and the quarantine as one new version and return the posts."""
    checked = materialize(checked_latest_exports(read_table(spark, tables_dir, "posts")))
    valid = F.col("fail_column").isNull()
    root = results_dir(spark, tables_dir, "posts")
    version = publish(spark, root, {
        "posts": checked.filter(valid).select(*POST_COLUMNS),
        "quarantine": checked.filter(~valid).select("post_id", "fetched_at", F.col("fail_column").alias("column"),
                                                    F.col("fail_value").alias("value"))})
    return read_published(spark, root, "posts", version)


def publish_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the same version as :func:`publish_posts` and return the quarantine."""
    publish_posts(spark, tables_dir)
    return read_published(spark, results_dir(spark, tables_dir, "posts"), "quarantine")


def load_posts_csv(spark: SparkSession, path: str, root: str) -> DataFrame:
    """Read post exports from headed CSV files; unreadable lines go to a quarantine table beside the posts in ``root``."""
    rows, rejected = read_csv_rows(spark, path, POSTS_SCHEMA)
    return read_published(spark, root, "posts", publish(spark, root, {"posts": rows, "quarantine": rejected}))


def clean_posts_materialized(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean posts written to the checkpoint folder, for jobs that scan them repeatedly."""
    return materialize(ingest_posts(spark, tables_dir))


def sigma_clip_interactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Posts kept by the iterated 3-sigma clip of total interactions."""
    clean = ingest_posts(spark, tables_dir).select("post_id", TARGET)
    kept, info = cleaning.sigma_clip(clean, TARGET, 3.0)
    return kept.select("post_id", TARGET, F.lit(info["rounds"]).cast("int").alias("rounds"))


def exclude_rare_post_codes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean posts without the rare hours and type 3 (missing codes stay)."""
    return cleaning.exclude_values(ingest_posts(spark, tables_dir),
                                   {"post_hour": RARE_HOURS, "type": RARE_TYPES})


def drop_rare_categories(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean posts without any coded value held by under 1% of posts."""
    clean = clean_posts_materialized(spark, tables_dir)
    return cleaning.drop_rare_values(clean, RARE_CHECKED, 0.01)


def engagement_by_attribute(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean and sample deviation of interactions per attribute value, after clipping."""
    clean = clean_posts_materialized(spark, tables_dir)
    kept, _ = cleaning.sigma_clip(clean, TARGET, 3.0)
    return profile.group_stats(kept, ATTRIBUTES, TARGET)


def post_train_test_split(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Seed-42 exact 80/20 split of the clean posts."""
    keys = materialize(ingest_posts(spark, tables_dir).select("post_id"))
    return seeded_split(keys, "post_id", [SPLIT_SEED], TEST_SHARE).select("post_id", "split")


def post_feature_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """[1, seven features] as DOUBLE next to the target, for complete posts."""
    clean = ingest_posts(spark, tables_dir)
    for c in FEATURES + [TARGET]:
        clean = clean.filter(F.col(c).isNotNull())
    return clean.select("post_id",
                        F.array(F.lit(1.0), *[F.col(c).cast("double") for c in FEATURES]).alias("features"),
                        F.col(TARGET).cast("double").alias("target"))


def interaction_quintiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Equal-frequency quintile bin of every post's total interactions."""
    clean = clean_posts_materialized(spark, tables_dir).select("post_id", TARGET)
    return profile.quantile_bins(clean, TARGET, 5, "bin").select("post_id", TARGET, "bin")


def quintile_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Size and range of each interactions quintile bin."""
    return (interaction_quintiles(spark, tables_dir).groupBy("bin")
            .agg(F.count(F.lit(1)).alias("rows"), F.min(TARGET).alias("min"),
                 F.max(TARGET).alias("max")))


# Quantile levels reported by the approximate quantile job.
APPROX_LEVELS = [0.01, 0.1, 0.25, 0.5, 0.75, 0.9, 0.99]


def approx_interaction_quantiles(spark: SparkSession, tables_dir: str,
                                 accuracy: int = 10_000) -> DataFrame:
    """Approximate quantiles (rank error 1/accuracy of n) of interactions and reach.

    percentile_approx keeps a fixed-size sketch per partition and merges the
    sketches, so memory does not grow with the rows.
    """
    clean = ingest_posts(spark, tables_dir)
    levels = F.array(*[F.lit(q) for q in APPROX_LEVELS])
    row = clean.agg(*[F.percentile_approx(c, levels, accuracy).alias(c)
                      for c in (TARGET, "total_reach")])
    return row.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("column"), F.lit(q).alias("q"), F.col(c)[i].cast("long").alias("value"))
        for c in (TARGET, "total_reach") for i, q in enumerate(APPROX_LEVELS)])).alias("r")
    ).select("r.*").filter(F.col("value").isNotNull())


def profile_posts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows, non-null count, min, max, mean and sample deviation per numeric column."""
    return profile.profile_columns(ingest_posts(spark, tables_dir), NUMERIC)


def post_value_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Frequency of each value of each coded attribute."""
    return profile.value_counts(ingest_posts(spark, tables_dir), ATTRIBUTES)


def post_correlations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pairwise-complete Pearson correlation of the numeric columns."""
    return profile.correlation_pairs(ingest_posts(spark, tables_dir), NUMERIC)


def interaction_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Thirty equal-width bins of interactions and reach."""
    return profile.equal_width_histogram(ingest_posts(spark, tables_dir), [TARGET, "total_reach"], 30)


def interaction_density(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Gaussian kernel density of interactions on 200 grid points."""
    return profile.kernel_density(clean_posts_materialized(spark, tables_dir), TARGET, 200)


def feature_target_bins(spark: SparkSession, tables_dir: str) -> DataFrame:
    """20 x 20 bin counts of each feature against interactions."""
    return profile.binned_2d(ingest_posts(spark, tables_dir), FEATURES, TARGET, 20)


def page_engagement_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per page: clean posts, paid posts, and mean, sample deviation and maximum of interactions.

    One grouped aggregation; partial aggregates are combined map-side, so a
    page holding a large share of all posts costs one partial row per task,
    not one task holding all its rows.
    """
    clean = ingest_posts(spark, tables_dir)
    y = F.col(TARGET).cast("double")
    return clean.groupBy("page_id").agg(
        F.count(F.lit(1)).alias("posts"), F.count_if(F.col("paid") == 1.0).alias("paid_posts"),
        F.avg(y).alias("mean_interactions"), F.stddev_samp(y).alias("stddev_interactions"),
        F.max(TARGET).alias("max_interactions"))
