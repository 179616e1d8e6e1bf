"""Month-by-month test of the engagement models: fit on the past, predict the next month."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators import cleaning
from tessera.operators import regression as rg
from tessera.plans.engagement import (IDX_CATEGORY, IDX_PAID, MODEL_COLUMNS, MOMENT_COLS, UNIVARIATE_FEATURE, Fit,
                                      column_stats, fit_models, z_frame)
from tessera.plans.posts import FEATURES, RARE_HOURS, RARE_TYPES, TARGET, ingest_posts
from tessera.session import materialize

TEST_MONTHS = list(range(2, 13))
BASIS = MOMENT_COLS[:-1]
"""Every model is linear in these columns, the z-scored features and category*paid."""


def basis_weights(fit: Fit) -> dict[str, list[float]]:
    """Per model its constant, then its weight of each column of ``BASIS``, in z units."""
    weights = {m: np.zeros(1 + len(BASIS)) for m in ("mean", "univariate", "multilinear", "bilinear")}
    line = fit.univariate[UNIVARIATE_FEATURE]
    if line is not None:  # a feature with a single value leaves only the mean
        weights["univariate"][[1 + FEATURES.index(UNIVARIATE_FEATURE), 0]] = line
    weights["multilinear"][:1 + len(FEATURES)] = fit.multilinear
    weights["bilinear"][[len(BASIS), IDX_CATEGORY, IDX_PAID, 0]] = rg.bilinear_theta(fit.bilinear)
    return {m: w.tolist() for m, w in weights.items()}


def backtest_monthly_forecasts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Errors of the three engagement models and of the plain mean on each month's posts.

    The models that predict a month are fitted on earlier months alone, whose outliers and
    rare codes are removed first; the predicted posts are all complete ones of the month.
    A month without such posts, or with fewer than two rows to fit, is left out.
    """
    posts = materialize(ingest_posts(spark, tables_dir).dropna(subset=MODEL_COLUMNS).select("post_id", *MODEL_COLUMNS))
    bounds = cleaning.clip_bounds_of_past(posts, "post_month", TARGET, TEST_MONTHS)
    # a row takes part in the fit of every later month whose bounds hold it
    later = F.array_compact(F.array(*(
        F.when((F.col("post_month") < month) & cleaning.within_bounds(F.col(TARGET), lo, hi), F.lit(month))
        for month, (lo, hi) in bounds.items())))
    train = cleaning.exclude_values(posts, {"post_hour": RARE_HOURS, "type": RARE_TYPES}).withColumn("fit", F.explode(later))
    stats = column_stats(train, "fit", MODEL_COLUMNS)
    moments = rg.moment_matrices(z_frame(train, "fit", stats), MOMENT_COLS, ["fit"]) if stats else {}
    fitted = [(month, model, n, *map(float, stats[month][TARGET]), weights)
              for (month,), (n, m) in moments.items() if n > 1
              for model, weights in basis_weights(fit_models(m, stats[month])).items()]
    models = spark.createDataFrame(fitted, "post_month INT, model STRING, n_train BIGINT, mean DOUBLE, deviation DOUBLE, "
                                           "weights ARRAY<DOUBLE>")
    test = z_frame(posts.where(F.col("post_month").isin([m for (m,) in moments])), "post_month", stats)
    score = sum((F.col("weights")[i + 1] * F.col(c) for i, c in enumerate(BASIS)), F.col("weights")[0])
    error = F.col("mean") + F.col("deviation") * score - F.col(TARGET)
    # at most four models for each of eleven months
    return (test.withColumn("post_month", F.col("post_month").cast("int")).join(F.broadcast(models), "post_month")
            .groupBy("post_month", "model", "n_train")
            .agg(F.count("*").alias("n_test"), F.avg(error * error).alias("test_mse"), F.avg(F.abs(error)).alias("test_mae"))
            .select("post_month", "model", "n_train", "n_test", "test_mse", "test_mae"))
