"""Chest X-ray jobs: expand archives, decode and label images, reject what
cannot be read, profile, de-duplicate, split, clean, scale, rebalance,
batch and augment.

Images are 64 x 64 grey, row-major ``pixels`` ARRAY<INT>; ``source`` (the
file path, or ``archive!/member``) identifies an image.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions.hashing import hash_unit
from tessera.operators import images as im
from tessera.operators.joins import broadcast_if_small, gather_ids, remove_ids
from tessera.operators.sampling import epoch_batches as cut_epoch_batches
from tessera.operators.sampling import rebalance_classes, seeded_split
from tessera.session import materialize
from tessera.sources.archives import expand_archives
from tessera.sources.image_folders import read_image_folders
from tessera.sources.tables import read_table, table_path
from tessera.sources.versioned import input_state, publish, read_published, results_dir

SIZE = 64
SPLIT_SEED = 0
TEST_SHARE = 0.2
OUTLIER_SIGMAS = 3.0
# Training class sizes after rebalancing: 3,500 COVID (1) and 3,500 Pneumonia (2).
REBALANCE_TARGETS = {1: 3500, 2: 3500}
EPOCHS = 15
BATCH_SIZE = 64
AUGMENT_SEED = 0
UPSCALE_FACTOR = 4
IMAGE_COLUMNS = ["source", "file_id", "archive_id", "label", "orig_height", "orig_width",
                 "channels", "height", "width", "pixels"]


def archive_members(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Members of every archive plus a ``bad`` row per unreadable archive, materialized."""
    return materialize(expand_archives(read_table(spark, tables_dir, "xray_archives")))


def expand_xray_archives(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every file member of every readable archive, with its bytes."""
    members = expand_archives(read_table(spark, tables_dir, "xray_archives"))
    return members.filter(~F.col("bad")).drop("bad")


def image_entries(spark: SparkSession, tables_dir: str, members: DataFrame) -> DataFrame:
    """Loose files and archive members as (source, file_id, archive_id, path, content)."""
    files = read_table(spark, tables_dir, "xray_files").select(
        F.col("path").alias("source"), "file_id", F.lit(None).cast("long").alias("archive_id"),
        "path", "content")
    inner = members.filter(~F.col("bad")).select(
        F.concat(F.col("archive_name"), F.lit("!/"), F.col("member")).alias("source"),
        F.lit(None).cast("long").alias("file_id"), "archive_id", F.col("member").alias("path"),
        "content")
    return files.unionByName(inner)


def label_decoded(spark: SparkSession, tables_dir: str, decoded: DataFrame) -> DataFrame:
    """Attach the class label of the entry's folder; an unknown folder is a reject."""
    classes = broadcast_if_small(read_table(spark, tables_dir, "image_classes")
                                 .select("folder", "label"), 10_000)
    labelled = decoded.join(classes, "folder", "left")
    reason = F.when(F.col("reason").isNotNull(), F.col("reason")).when(
        F.col("label").isNull(), F.lit("unknown_class"))
    return labelled.withColumn("reason", reason)


_KEPT: dict = {}


def while_unchanged(spark: SparkSession, tables_dir: str, step: tuple, make):
    """The result of ``make()`` for ``step``, made again once any file of the image tables has changed.

    Decoding and the PCA fit are the costliest steps of the image jobs, and jobs of
    one application share them. Only the newest result of a step is kept.
    """
    inputs = [table_path(tables_dir, name) for name in ("xray_files", "xray_archives", "image_classes")]
    state = (spark.sparkContext.applicationId, input_state(spark, inputs))
    held = _KEPT.get((tables_dir, step))
    if held is None or held[0] != state:
        held = _KEPT[tables_dir, step] = (state, make())
    return held[1]


def decoded_entries(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame]:
    """(every decoded entry with reason and label, archive members), written once while the input files stay the same."""
    def decode() -> tuple[DataFrame, DataFrame]:
        members = archive_members(spark, tables_dir)
        decoded = im.decode_entries(image_entries(spark, tables_dir, members), SIZE)
        return materialize(label_decoded(spark, tables_dir, decoded)), members

    return while_unchanged(spark, tables_dir, ("decoded",), decode)


def decoded_images(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Readable, labelled images with ``digest``, ``pixel_sum`` and ``pixel_squares``, a written table."""
    decoded, _ = decoded_entries(spark, tables_dir)
    return decoded.filter(F.col("reason").isNull()).select(*IMAGE_COLUMNS, "digest", "pixel_sum", "pixel_squares")


def ingest_xray_images(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every readable loose or archived PNG as a labelled 64 x 64 grey image."""
    return decoded_images(spark, tables_dir).select(*IMAGE_COLUMNS)


def xray_reject_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every entry and archive that yields no image, with the first reason."""
    decoded, members = decoded_entries(spark, tables_dir)
    bad = members.filter(F.col("bad")).select(F.col("archive_name").alias("source"),
                                              F.lit("bad_archive").alias("reason"))
    return decoded.filter(F.col("reason").isNotNull()).select("source", "reason").unionByName(bad)


def publish_images(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the image table and the rejects as one new version and return the images."""
    root = results_dir(spark, tables_dir, "images")
    version = publish(spark, root, {"images": ingest_xray_images(spark, tables_dir),
                                    "rejects": xray_reject_report(spark, tables_dir)})
    return read_published(spark, root, "images", version)


def load_image_folders(spark: SparkSession, folders: dict[str, int], sides: tuple[int, ...], root: str) -> DataFrame:
    """Read class folders (path -> label) into grey images of each side length.

    Publishes the images, and the files that are none with the reason, under ``root``.
    """
    found = materialize(read_image_folders(spark, folders, sides))
    version = publish(spark, root, {
        "images": found.filter(F.col("reason").isNull()).drop("reason"),
        "rejects": found.filter(F.col("reason").isNotNull()).select("source", "label", "reason")})
    return read_published(spark, root, "images", version)


def image_size_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Images per class, channel count and original size."""
    return (decoded_images(spark, tables_dir)
            .groupBy("label", "channels", "orig_height", "orig_width")
            .agg(F.count(F.lit(1)).alias("images")))


def _with_class_names(spark, tables_dir, df):
    classes = broadcast_if_small(read_table(spark, tables_dir, "image_classes")
                                 .select("label", "class_name"), 10_000)
    return df.join(classes, "label", "left").withColumn(
        "binary_label", F.when(F.col("label") == 0, F.lit(0)).otherwise(F.lit(1)))


def image_label_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Images per origin (file or archive) and class, with names and binary grouping."""
    counts = (decoded_images(spark, tables_dir)
              .withColumn("origin", F.when(F.col("file_id").isNotNull(), F.lit("file"))
                          .otherwise(F.lit("archive")))
              .groupBy("origin", "label").agg(F.count(F.lit(1)).alias("images")))
    return _with_class_names(spark, tables_dir, counts).select(
        "origin", "label", "class_name", "binary_label", "images")


def binary_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Healthy (0) versus unhealthy (1) label and class name of every image."""
    imgs = decoded_images(spark, tables_dir).select("source", "label")
    return _with_class_names(spark, tables_dir, imgs).select("source", "label", "class_name",
                                                             "binary_label")


def image_dedup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of byte-identical images, flagging groups that span classes."""
    imgs = decoded_images(spark, tables_dir)
    repeated = imgs.groupBy("digest").agg(F.count(F.lit(1)).alias("n")).filter(F.col("n") >= 2)
    groups = imgs.join(repeated, "digest", "left_semi").groupBy("digest").agg(
        F.count(F.lit(1)).alias("copies"), F.array_sort(F.collect_set("label")).alias("labels"),
        F.array_sort(F.collect_list("source")).alias("sources"))
    return groups.select(
        "digest", "copies", "labels", (F.size("labels") > 1).alias("conflict"), "sources")


def split_images(spark: SparkSession, tables_dir: str, seed: int = SPLIT_SEED) -> DataFrame:
    """Decoded images with their exact seeded 80/20 split.

    The split is a comparison with the hash at the cut, so no second copy of the pixels is written.
    """
    return seeded_split(decoded_images(spark, tables_dir), "source", [seed], TEST_SHARE).drop("seed")


def image_train_test_split(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Seed-0 exact 80/20 split of the decoded images."""
    return split_images(spark, tables_dir).select("source", "label", "split")


def flag_pixel_outliers(df: DataFrame, sigmas: float = OUTLIER_SIGMAS) -> DataFrame:
    """z of ``pixel_sum`` against the train mean and population deviation, and outlier flag."""
    st = (df.filter(F.col("split") == "train")
          .agg(F.avg("pixel_sum").alias("m"), F.stddev_pop("pixel_sum").alias("s")).first())
    m, s = st["m"], st["s"]
    if m is None or not s:
        z = F.lit(None).cast("double")
    else:
        z = (F.col("pixel_sum") - F.lit(m)) / F.lit(s)
    return (df.withColumn("z", z)
            .withColumn("outlier", F.coalesce(F.abs(F.col("z")) > sigmas, F.lit(False))))


def pixel_sum_outliers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Brightness outliers (|z| > 3 on pixel sums, train statistics) in train and test."""
    return flag_pixel_outliers(split_images(spark, tables_dir)).select(
        "source", "split", "pixel_sum", "z", "outlier")


def pixel_moments(df: DataFrame) -> tuple[float | None, float | None]:
    """Mean and population deviation over every pixel of every row."""
    st = df.agg(F.sum(F.col("height") * F.col("width")).alias("n"), F.sum("pixel_sum").alias("s1"),
                F.sum("pixel_squares").alias("s2")).first()
    if not st["n"]:
        return None, None
    n = float(st["n"])
    mean = st["s1"] / n
    var = max(st["s2"] / n - mean * mean, 0.0)
    return mean, var ** 0.5


def clean_split_images(spark: SparkSession, tables_dir: str, seed: int = SPLIT_SEED) -> DataFrame:
    """Split images without brightness outliers."""
    flagged = flag_pixel_outliers(split_images(spark, tables_dir, seed))
    return flagged.filter(~F.col("outlier")).drop("z", "outlier")


def standardized_images(spark: SparkSession, tables_dir: str, seed: int = SPLIT_SEED):
    """(non-outlier images with ``pixels_z``, mean, sd) from train pixel moments."""
    clean = clean_split_images(spark, tables_dir, seed)
    mean, sd = pixel_moments(clean.filter(F.col("split") == "train"))
    if not sd:
        return clean.withColumn("pixels_z", F.lit(None).cast("array<double>")), mean, sd
    return clean.withColumn("pixels_z", im.standardize(F.col("pixels"), mean, sd)), mean, sd


def standardize_pixels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pixels of non-outlier images scaled by one train mean and population deviation."""
    df, mean, sd = standardized_images(spark, tables_dir)
    return df.select("source", "split", "pixels_z", F.lit(mean).cast("double").alias("mean"),
                     F.lit(sd).cast("double").alias("stddev"))


def rebalanced_training_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Non-outlier train images resampled to 3,500 COVID and 3,500 Pneumonia."""
    train = clean_split_images(spark, tables_dir).filter(F.col("split") == "train")
    return rebalance_classes(train.select("source", "label"), "label", "source",
                             REBALANCE_TARGETS, seed=AUGMENT_SEED)


def rebalance_image_classes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Training items after rebalancing: (source, label, copy_no)."""
    return rebalanced_training_items(spark, tables_dir).select("source", "label", "copy_no")


def balanced_training_set(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The rebalanced training items with their standardized pixels, without brightness outliers among the items.

    Brightness is judged on sums, one number per image; the pixels of what remains are
    fetched last. All copies of an image have the same sum, so they stay or go together.
    """
    clean = clean_split_images(spark, tables_dir).filter(F.col("split") == "train")
    mean, sd = pixel_moments(clean)
    items = materialize(rebalance_classes(clean.select("source", "label"), "label", "source", REBALANCE_TARGETS,
                                          seed=AUGMENT_SEED).select("source", "label", "copy_no"))
    scaled = im.standardize(F.col("pixels"), mean, sd) if sd else F.lit(None).cast("array<double>")
    sums = clean.select("source", F.aggregate(scaled, F.lit(0.0), lambda done, x: done + x).alias("total"))
    judged = materialize(gather_ids(items, sums, "source"))
    st = judged.agg(F.avg("total").alias("mean"), F.stddev_pop("total").alias("sd")).first()
    outliers = judged.filter(F.abs(F.col("total") - F.lit(st["mean"])) > OUTLIER_SIGMAS * F.lit(st["sd"]))
    kept = broadcast_if_small(remove_ids(items, outliers, "source", "copy_no"))
    filled = gather_ids(kept, clean.select("source", "pixels"), "source").select("source", "copy_no", "label", scaled.alias("pixels_z"))
    root = results_dir(spark, tables_dir, "balanced_training_set")
    return read_published(spark, root, "items", publish(spark, root, {"items": filled}))


def epoch_batches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A fresh seeded order of the rebalanced items per epoch, in batches of 64."""
    items = materialize(rebalanced_training_items(spark, tables_dir).select("source", "copy_no"))
    return cut_epoch_batches(items, ["source", "copy_no"], EPOCHS, BATCH_SIZE, seed=AUGMENT_SEED)


def augment_images_linear(spark: SparkSession, tables_dir: str, epoch: int = 0) -> DataFrame:
    """Each train image mirrored left to right with probability 1/2; test images unchanged."""
    imgs = split_images(spark, tables_dir)
    flipped = (F.col("split") == "train") & (hash_unit(AUGMENT_SEED, epoch, F.col("source")) < 0.5)
    return imgs.select("source", "split", flipped.alias("flipped"),
                       F.when(flipped, im.mirror_columns(F.col("pixels"), SIZE))
                       .otherwise(F.col("pixels")).alias("pixels"))


def nonlinear_parameters(epoch: int):
    """Seeded per-image draws: affine angle (+-10 deg), shift (+-10% of the side),
    scale (0.9-1.1), flip (p = 1/2) and a second rotation (+-10 deg)."""
    def u(tag):
        return hash_unit(AUGMENT_SEED, epoch, tag, F.col("source"))
    return {
        "angle": (u("angle") * 20 - 10),
        "tx": (u("tx") * 2 - 1) * (0.1 * SIZE),
        "ty": (u("ty") * 2 - 1) * (0.1 * SIZE),
        "scale": 0.9 + u("scale") * 0.2,
        "flip": u("flip") < 0.5,
        "rotation": (u("rotation") * 20 - 10),
    }


def augment_images_nonlinear(spark: SparkSession, tables_dir: str, epoch: int = 0) -> DataFrame:
    """Random affine move, flip and rotation of train images (resize is the identity at 64)."""
    imgs = split_images(spark, tables_dir)
    params = nonlinear_parameters(epoch)
    is_train = F.col("split") == "train"
    cols = {k: F.when(is_train, v) for k, v in params.items()}
    framed = imgs.select("source", "split", *[v.alias(k) for k, v in cols.items()], "pixels")
    return im.warp_images(framed, SIZE, SIZE, list(params))


def image_upscale(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Four-fold cubic-spline enlargement of one seeded pick per class among test images."""
    imgs = split_images(spark, tables_dir).filter(F.col("split") == "test")
    picked = (imgs.withColumn("_u", hash_unit(AUGMENT_SEED, "upscale", F.col("source")))
              .groupBy("label").agg(F.min(F.struct("_u", "source")).alias("_p"))
              .select("label", F.col("_p.source").alias("source")))
    chosen = imgs.join(picked, ["label", "source"], "left_semi").select("source", "label", "pixels")
    out = im.upscale_images(chosen, SIZE, SIZE, UPSCALE_FACTOR)
    return out.select("source", "label", F.lit(SIZE * UPSCALE_FACTOR).alias("height"),
                      F.lit(SIZE * UPSCALE_FACTOR).alias("width"), "pixels")


def split_leakage_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scored test files whose bytes equal a training file of the same seed.

    For each (seed, digest) the smallest train file is found by aggregation
    and joined to the test files of that digest, so no pairs are formed.
    """
    from tessera.plans.scores import unique_scores
    scores = unique_scores(spark, tables_dir).select("file_id", "seed", "split").distinct()
    files = read_table(spark, tables_dir, "xray_files").select(
        "file_id", F.split_part(F.col("path"), F.lit("/"), F.lit(1)).alias("folder"),
        F.sha2(F.col("content"), 256).alias("digest"))
    placed = scores.join(files, "file_id")
    train = (placed.filter(F.col("split") == "train").groupBy("seed", "digest")
             .agg(F.min(F.struct("file_id", "folder")).alias("t")))
    test = placed.filter(F.col("split") == "test")
    return test.join(train, ["seed", "digest"]).select(
        "seed", F.col("file_id").alias("test_file_id"), F.col("t.file_id").alias("train_file_id"),
        (F.col("folder") == F.col("t.folder")).alias("same_class"))
