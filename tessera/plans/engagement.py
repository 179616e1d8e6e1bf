"""Engagement regression jobs: the cleaned modelling rows, their seeded
splits, and three gradient-descent models of total interactions fitted from
moments (univariate on page likes, multilinear on seven features, and a
product of two linear factors in category and paid)."""

from __future__ import annotations

from dataclasses import dataclass
from decimal import ROUND_HALF_UP, Decimal

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators import cleaning, profile
from tessera.operators import regression as rg
from tessera.operators.exact_fits import exact_fits
from tessera.operators.sampling import seeded_split
from tessera.plans.posts import (FEATURES, HOLDOUT_SEEDS, RARE_HOURS, RARE_TYPES, SPLIT_SEED,
                                 TARGET, TEST_SHARE, ingest_posts)
from tessera.session import materialize
from tessera.sources.versioned import publish, read_published, results_dir

MODEL_COLUMNS = FEATURES + [TARGET]
LEARNING_RATE = 0.1
STEPS = 300
# positions in the moment vector (1, seven features, category*paid, target)
IDX_ONE, IDX_AB, IDX_Y = 0, 8, 9
IDX_CATEGORY, IDX_PAID = 1 + FEATURES.index("category"), 1 + FEATURES.index("paid")
MODELS = ["univariate", "multilinear", "bilinear"]
UNIVARIATE_FEATURE = "page_total_likes"
# Rates compared by the learning-rate sweep.
SWEEP_RATES = [0.05, 0.1, 0.2, 0.5]
# Error thresholds, in sample deviations of the actual value.
THRESHOLDS = [0.25, 0.5, 1.0]


@dataclass
class Stages:
    complete: DataFrame
    clipped: DataFrame
    excluded: DataFrame
    clip_info: dict


def modelling_stages(spark: SparkSession, tables_dir: str) -> Stages:
    """complete -> clipped (iterated 3-sigma on the target) -> excluded (rare codes)."""
    clean = ingest_posts(spark, tables_dir)
    complete = clean
    for c in MODEL_COLUMNS:
        complete = complete.filter(F.col(c).isNotNull())
    complete = materialize(complete.select("post_id", "page_id", *MODEL_COLUMNS))
    clipped, info = cleaning.sigma_clip(complete, TARGET, 3.0)
    excluded = cleaning.exclude_values(clipped, {"post_hour": RARE_HOURS, "type": RARE_TYPES})
    return Stages(complete, clipped, excluded, info)


def split_rows(stages: Stages, seeds: list[int]) -> DataFrame:
    """The excluded rows with (seed, split), materialized once for all later passes."""
    return materialize(seeded_split(stages.excluded, "post_id", seeds, TEST_SHARE))


def repeated_holdout_splits(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Seeds 45, 21, 2025: independent exact 80/20 splits of the modelling rows."""
    stages = modelling_stages(spark, tables_dir)
    return split_rows(stages, HOLDOUT_SEEDS).select(
        "post_id", F.col("seed").cast("int"), "split")


def column_stats(df: DataFrame, group_col: str, cols: list[str]) -> dict:
    """{group: {col: (mean, sample sd)}} from one aggregation; the sd of a single value is exactly 0."""
    aggs = []
    for i, c in enumerate(cols):
        aggs += [F.avg(F.col(c).cast("double")).alias(f"m{i}"),
                 F.when(F.min(c) == F.max(c), 0.0).otherwise(F.stddev_samp(F.col(c).cast("double"))).alias(f"s{i}")]
    out = {}
    for r in df.groupBy(group_col).agg(*aggs).collect():
        out[r[group_col]] = {c: (r[f"m{i}"], r[f"s{i}"]) for i, c in enumerate(cols)}
    return out


def zscore(col: str, group_col: str, stats: dict, zero_for_flat: bool = False):
    """(x - mean) / sd with the statistics of the row's group; NULL (or 0) when sd is 0."""
    expr = F.lit(None).cast("double")
    for g, per_col in stats.items():
        mean, sd = per_col[col]
        if sd:
            val = (F.col(col).cast("double") - F.lit(mean)) / F.lit(sd)
        else:
            val = F.lit(0.0) if zero_for_flat else F.lit(None).cast("double")
        expr = F.when(F.col(group_col) == F.lit(g), val).otherwise(expr)
    return expr


def z_frame(rows: DataFrame, group_col: str, stats: dict) -> DataFrame:
    """Z-scored features, category*paid and target, for the moment aggregation."""
    zs = [zscore(c, group_col, stats, zero_for_flat=True).alias(f"z_{c}") for c in MODEL_COLUMNS]
    framed = rows.select("*", *zs)
    return framed.withColumn("z_ab", F.col("z_category") * F.col("z_paid"))


MOMENT_COLS = [f"z_{c}" for c in FEATURES] + ["z_ab", f"z_{TARGET}"]


@dataclass
class Fit:
    """Fitted z-unit parameters of the three models for one statistics group."""
    stats: dict
    univariate: dict      # feature -> (w, b) or None
    multilinear: np.ndarray
    bilinear: np.ndarray  # p1..p4


def fit_models(m: np.ndarray, stats: dict, lr: float = LEARNING_RATE, steps: int = STEPS) -> Fit:
    uni = {}
    for j, feat in enumerate(FEATURES):
        if not stats[feat][1]:
            uni[feat] = None
            continue
        g, h, _ = rg.sub_moments(m, [1 + j, IDX_ONE], IDX_Y)
        uni[feat] = rg.descend_linear(g, h, lr, steps)
    g, h, _ = rg.sub_moments(m, [IDX_ONE] + list(range(1, 8)), IDX_Y)
    multi = rg.descend_linear(g, h, lr, steps)
    g, h, _ = rg.sub_moments(m, [IDX_AB, IDX_CATEGORY, IDX_PAID, IDX_ONE], IDX_Y)
    bil = rg.descend_bilinear(g, h, lr, steps)
    return Fit(stats, uni, multi, bil)


def z_mse(fit: Fit, m: np.ndarray, model: str, feature: str = UNIVARIATE_FEATURE) -> float | None:
    """Mean squared error in z units of a fitted model on the rows behind ``m``."""
    if model == "univariate":
        w = fit.univariate[feature]
        if w is None:
            return None
        g, h, yy = rg.sub_moments(m, [1 + FEATURES.index(feature), IDX_ONE], IDX_Y)
        return rg.mse_from_moments(w, g, h, yy)
    if model == "multilinear":
        g, h, yy = rg.sub_moments(m, [IDX_ONE] + list(range(1, 8)), IDX_Y)
        return rg.mse_from_moments(fit.multilinear, g, h, yy)
    g, h, yy = rg.sub_moments(m, [IDX_AB, IDX_CATEGORY, IDX_PAID, IDX_ONE], IDX_Y)
    return rg.mse_from_moments(rg.bilinear_theta(fit.bilinear), g, h, yy)


def raw_terms(fit: Fit, model: str, feature: str = UNIVARIATE_FEATURE) -> dict | None:
    """Raw-unit coefficients keyed by term name ('intercept' for the constant)."""
    terms = _raw_terms(fit, model, feature)
    return None if terms is None else {k: float(v) for k, v in terms.items()}


def _raw_terms(fit: Fit, model: str, feature: str) -> dict | None:
    my, sy = fit.stats[TARGET]
    if model == "univariate":
        w = fit.univariate[feature]
        if w is None:
            return None
        mx, sx = fit.stats[feature]
        slope = w[0] * sy / sx
        return {feature: slope, "intercept": my + sy * w[1] - slope * mx}
    if model == "multilinear":
        terms, intercept = {}, my + sy * fit.multilinear[0]
        for j, feat in enumerate(FEATURES):
            mx, sx = fit.stats[feat]
            coef = fit.multilinear[1 + j] * sy / sx if sx else 0.0
            terms[feat] = coef
            intercept -= coef * mx
        terms["intercept"] = intercept
        return terms
    t = rg.bilinear_theta(fit.bilinear)
    ma, sa = fit.stats["category"]
    mb, sb = fit.stats["paid"]
    sab = sa * sb
    return {"category*paid": sy * t[0] / sab,
            "category": sy * (-t[0] * mb / sab + t[1] / sa),
            "paid": sy * (-t[0] * ma / sab + t[2] / sb),
            "intercept": my + sy * (t[0] * ma * mb / sab - t[1] * ma / sa - t[2] * mb / sb + t[3])}


def predict_expr(terms: dict):
    """Column expression of a raw-unit prediction from named terms."""
    expr = F.lit(terms["intercept"])
    for name, coef in terms.items():
        if name == "intercept":
            continue
        if name == "category*paid":
            x = F.col("category").cast("double") * F.col("paid").cast("double")
        else:
            x = F.col(name).cast("double")
        expr = expr + F.lit(coef) * x
    return expr


@dataclass
class SeedModels:
    rows: DataFrame           # excluded rows with seed and split
    stats: dict               # seed -> column statistics of its train rows
    moments: dict             # (seed, split) -> (n, M)
    fits: dict                # seed -> Fit


def fit_seeds(spark: SparkSession, tables_dir: str, seeds: list[int], stages: Stages | None = None) -> SeedModels:
    """Split, z-score with train statistics and fit the three models, per seed."""
    rows = split_rows(stages or modelling_stages(spark, tables_dir), seeds)
    stats = column_stats(rows.filter(F.col("split") == "train"), "seed", MODEL_COLUMNS)
    framed = z_frame(rows, "seed", stats)
    moments = rg.moment_matrices(framed, MOMENT_COLS, ["seed", "split"])
    fits = {s: fit_models(moments[(s, "train")][1], stats[s]) for s in stats}
    return SeedModels(rows, stats, moments, fits)


def _raw_mse(models: SeedModels, seed: int, split: str, model: str) -> float | None:
    if (seed, split) not in models.moments:
        return None
    fit = models.fits[seed]
    z = z_mse(fit, models.moments[(seed, split)][1], model)
    return None if z is None else z * fit.stats[TARGET][1] ** 2


def _count(models: SeedModels, seed: int, split: str) -> int:
    return models.moments.get((seed, split), (0, None))[0]


def post_engagement_regression(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Train and test sizes and raw-unit MSE of the three models, seed 42.

    Publishes them with the coefficients in raw units and the test predictions.
    """
    models = fit_seeds(spark, tables_dir, [SPLIT_SEED])
    rows = [(m, _count(models, SPLIT_SEED, "train"), _count(models, SPLIT_SEED, "test"),
             _raw_mse(models, SPLIT_SEED, "train", m), _raw_mse(models, SPLIT_SEED, "test", m))
            for m in MODELS]
    errors = spark.createDataFrame(rows, "model STRING, n_train BIGINT, n_test BIGINT, train_mse DOUBLE, test_mse DOUBLE")
    terms = {m: raw_terms(models.fits[SPLIT_SEED], m) or {} for m in MODELS if SPLIT_SEED in models.fits}
    root = results_dir(spark, tables_dir, "post_engagement_regression")
    version = publish(spark, root, {
        "errors": errors, "coefficients": _coefficients(spark, terms),
        "predictions": models.rows.filter(F.col("split") == "test").select(
            "post_id", F.explode(F.array(*(F.struct(F.lit(m).alias("model"), predict_expr(t).alias("predicted"))
                                           for m, t in terms.items() if t))).alias("p")).select("post_id", "p.*")
        if any(terms.values()) else spark.createDataFrame([], "post_id BIGINT, model STRING, predicted DOUBLE")})
    return read_published(spark, root, "errors", version)


def _coefficients(spark: SparkSession, terms: dict) -> DataFrame:
    return spark.createDataFrame([(m, name, value) for m, t in terms.items() for name, value in t.items()],
                                 "model STRING, term STRING, coefficient DOUBLE")


def page_interaction_models(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact least-squares coefficients of every page's interactions on the seven post features.

    Likes grow with the months, so within a page the two are nearly collinear; see
    :mod:`tessera.operators.exact_fits` for how that is solved. Publishes the coefficients.
    """
    rows = modelling_stages(spark, tables_dir).excluded
    fits = exact_fits(rows, "page_id", FEATURES, TARGET).withColumnRenamed("rows", "posts")
    root = results_dir(spark, tables_dir, "page_interaction_models")
    return read_published(spark, root, "coefficients", publish(spark, root, {"coefficients": fits}))


def forecast_post_interactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Expected interactions of every clean post with complete features, measured or not.

    The model with the lowest mean test error over the three holdout splits is refitted on
    all modelling rows. Publishes the predictions and the model's coefficients.
    """
    stages = modelling_stages(spark, tables_dir)
    trials = fit_seeds(spark, tables_dir, HOLDOUT_SEEDS, stages)
    errors = {m: [_raw_mse(trials, s, "test", m) for s in trials.fits] for m in MODELS}
    known = {m: sum(e) / len(e) for m, e in errors.items() if e and None not in e}
    if not known:
        raise ValueError("too few complete posts to fit a model")
    chosen = min(sorted(known), key=known.get)
    everything = stages.excluded.withColumn("fit", F.lit(0))
    stats = column_stats(everything, "fit", MODEL_COLUMNS)
    moments = rg.moment_matrices(z_frame(everything, "fit", stats), MOMENT_COLS)
    terms = raw_terms(fit_models(moments[()][1], stats[0]), chosen)
    posts = ingest_posts(spark, tables_dir).dropna(subset=FEATURES)
    actual = F.col(TARGET).cast("double")
    predictions = posts.select("post_id", F.lit(chosen).alias("model"), actual.alias("actual"), predict_expr(terms).alias("predicted"))
    root = results_dir(spark, tables_dir, "forecast_post_interactions")
    version = publish(spark, root, {
        "model": _coefficients(spark, {chosen: terms}),
        "predictions": predictions.withColumn("residual", F.col("actual") - F.col("predicted"))})
    return read_published(spark, root, "predictions", version)


def compare_regressions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Test MSE of the three models refitted on each of three seeded splits."""
    models = fit_seeds(spark, tables_dir, HOLDOUT_SEEDS)
    rows = [(s, m, _count(models, s, "train"), _count(models, s, "test"), _raw_mse(models, s, "test", m))
            for s in HOLDOUT_SEEDS if s in models.fits for m in MODELS]
    return spark.createDataFrame(rows, "seed INT, model STRING, n_train BIGINT, n_test BIGINT, "
                                       "test_mse DOUBLE")


def univariate_fits(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One raw-unit line per feature, fitted on the seed-42 train rows."""
    models = fit_seeds(spark, tables_dir, [SPLIT_SEED])
    fit, m = models.fits[SPLIT_SEED], models.moments[(SPLIT_SEED, "train")][1]
    rows = []
    for feat in FEATURES:
        terms = raw_terms(fit, "univariate", feat)
        if terms is None:
            rows.append((feat, None, None, None))
            continue
        mse = z_mse(fit, m, "univariate", feat) * fit.stats[TARGET][1] ** 2
        rows.append((feat, float(terms[feat]), float(terms["intercept"]), mse))
    return spark.createDataFrame(rows, "feature STRING, slope DOUBLE, intercept DOUBLE, train_mse DOUBLE")


def learning_rate_sweep(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw-unit train MSE of each single-feature line after 300 steps at four rates."""
    models = fit_seeds(spark, tables_dir, [SPLIT_SEED])
    stats, m = models.stats[SPLIT_SEED], models.moments[(SPLIT_SEED, "train")][1]
    sy2 = stats[TARGET][1] ** 2
    rows = []
    for feat in FEATURES:
        for rate in SWEEP_RATES:
            if not stats[feat][1]:
                rows.append((feat, rate, None))
                continue
            g, h, yy = rg.sub_moments(m, [1 + FEATURES.index(feat), IDX_ONE], IDX_Y)
            w = rg.descend_linear(g, h, rate, STEPS)
            rows.append((feat, rate, rg.mse_from_moments(w, g, h, yy) * sy2))
    return spark.createDataFrame(rows, "feature STRING, rate DOUBLE, train_mse DOUBLE")


def multilinear_fit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """z-unit weights and raw coefficients of the seven-feature model."""
    fit = fit_seeds(spark, tables_dir, [SPLIT_SEED]).fits[SPLIT_SEED]
    terms = raw_terms(fit, "multilinear")
    rows = [("intercept", float(fit.multilinear[0]), float(terms["intercept"]))]
    rows += [(f, float(fit.multilinear[1 + j]), float(terms[f])) for j, f in enumerate(FEATURES)]
    return spark.createDataFrame(rows, "term STRING, weight_z DOUBLE, coefficient DOUBLE")


def bilinear_fit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Expanded raw-unit terms of (p1 a + p2)(p3 b + p4), a = category, b = paid."""
    fit = fit_seeds(spark, tables_dir, [SPLIT_SEED]).fits[SPLIT_SEED]
    terms = raw_terms(fit, "bilinear")
    rows = [(t, float(terms[t])) for t in ("category*paid", "category", "paid", "intercept")]
    return spark.createDataFrame(rows, "term STRING, coefficient DOUBLE")


def _predictions(models: SeedModels, seed: int) -> DataFrame:
    fit = models.fits[seed]
    test = models.rows.filter((F.col("seed") == seed) & (F.col("split") == "test"))
    per_model = [F.struct(F.lit(m).alias("model"), predict_expr(raw_terms(fit, m)).alias("predicted"))
                 for m in MODELS]
    return (test.select("post_id", F.col(TARGET).cast("double").alias("actual"),
                        F.explode(F.array(*per_model)).alias("p"))
            .select("post_id", "p.model", "actual", "p.predicted",
                    (F.col("actual") - F.col("p.predicted")).alias("residual")))


def regression_predictions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw-unit prediction and residual of every model for every seed-42 test post."""
    return _predictions(fit_seeds(spark, tables_dir, [SPLIT_SEED]), SPLIT_SEED)


def coefficient_stability(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Multilinear coefficients fitted on train rows versus on test rows."""
    stages = modelling_stages(spark, tables_dir)
    rows = split_rows(stages, [SPLIT_SEED])
    stats = column_stats(rows, "split", MODEL_COLUMNS)
    moments = rg.moment_matrices(z_frame(rows, "split", stats), MOMENT_COLS, ["split"])
    terms = {}
    for split in ("train", "test"):
        if (split,) in moments:
            terms[split] = raw_terms(fit_models(moments[(split,)][1], stats[split]), "multilinear")
    out = []
    for t in ["intercept"] + FEATURES:
        a = terms.get("train", {}).get(t)
        b = terms.get("test", {}).get(t)
        out.append((t, a, b, None if a is None or b is None else b - a))
    return spark.createDataFrame(out, "term STRING, train_coefficient DOUBLE, "
                                      "test_coefficient DOUBLE, difference DOUBLE")


def format_coefficient(x: float) -> str:
    """Round half away from zero to four decimals, printed with four decimals."""
    d = Decimal(repr(float(x))).quantize(Decimal("0.0001"), rounding=ROUND_HALF_UP)
    if d == 0:
        d = abs(d)
    return f"{d:.4f}"


def equation(terms: dict, order: list[str]) -> str:
    parts = [f"{format_coefficient(terms[name])}*{name}" for name in order]
    return "y_pred = " + " + ".join(parts + [format_coefficient(terms["intercept"])])


def regression_equations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each fitted model written as an equation with four-decimal coefficients."""
    fit = fit_seeds(spark, tables_dir, [SPLIT_SEED]).fits[SPLIT_SEED]
    rows = [("univariate", equation(raw_terms(fit, "univariate"), [UNIVARIATE_FEATURE])),
            ("multilinear", equation(raw_terms(fit, "multilinear"), FEATURES)),
            ("bilinear", equation(raw_terms(fit, "bilinear"), ["category*paid", "category", "paid"]))]
    return spark.createDataFrame(rows, "model STRING, equation STRING")


def threshold_accuracy(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of test predictions within T sample deviations of the actual value."""
    preds = _predictions(fit_seeds(spark, tables_dir, [SPLIT_SEED]), SPLIT_SEED)
    s = preds.filter(F.col("model") == MODELS[0]).agg(F.stddev_samp("actual")).first()[0]
    thr = F.explode(F.array(*[F.lit(t) for t in THRESHOLDS])).alias("threshold")
    ok = (F.col("predicted").isNotNull() & ~F.isnan("predicted")
          & (F.abs(F.col("predicted") - F.col("actual")) <= F.col("threshold") * F.lit(s)))
    return (preds.select("model", "actual", "predicted", thr)
            .groupBy("model", "threshold")
            .agg(F.avg(F.when(ok, 1.0).otherwise(0.0)).alias("accuracy")))


def regression_quantile_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Box statistics of actual and predicted values per test quintile and model."""
    preds = _predictions(fit_seeds(spark, tables_dir, [SPLIT_SEED]), SPLIT_SEED)
    actuals = preds.filter(F.col("model") == MODELS[0]).select("actual")
    found = profile.quantile_edges(actuals, "actual", 5).first()
    edges = found["edges"] if found else []
    binned = preds.withColumn("bin", profile.quantile_bin(
        F.col("actual"), F.array(*[F.lit(float(e)) for e in edges])))
    long = binned.select("model", "bin", F.explode(F.array(
        F.struct(F.lit("actual").alias("variable"), F.col("actual").alias("value")),
        F.struct(F.lit("predicted").alias("variable"), F.col("predicted").alias("value")))).alias("v")
    ).select("model", "bin", "v.variable", "v.value")
    return profile.box_stats(long, ["model", "bin", "variable"], "value")


def standardize_post_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Long-form z-scores of the features and target with seed-42 train statistics."""
    stages = modelling_stages(spark, tables_dir)
    rows = split_rows(stages, [SPLIT_SEED])
    stats = column_stats(rows.filter(F.col("split") == "train"), "seed", MODEL_COLUMNS)
    return rows.select("post_id", "split", F.explode(F.array(*[
        F.struct(F.lit(c).alias("column"), zscore(c, "seed", stats).alias("z")) for c in MODEL_COLUMNS
    ])).alias("r")).select("post_id", "split", "r.column", "r.z")


def cleaning_stage_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows, mean and sample deviation of the model columns at each cleaning stage.

    One pass: every row lists the stages it belongs to, and one grouped
    aggregation over (stage, column) covers them all.
    """
    stages = modelling_stages(spark, tables_dir)
    info = stages.clip_info
    rows = split_rows(stages, [SPLIT_SEED])
    clipped = cleaning.within_bounds(F.col(TARGET), info["lo"], info["hi"])
    early = stages.complete.select(
        F.explode(F.array_compact(F.array(F.lit("complete"), F.when(clipped, F.lit("clipped")))))
        .alias("stage"), *MODEL_COLUMNS)
    late = rows.select(F.explode(F.array(F.lit("excluded"), F.col("split"))).alias("stage"),
                       *MODEL_COLUMNS)
    long = early.unionByName(late).select("stage", F.explode(F.array(*[
        F.struct(F.lit(c).alias("column"), F.col(c).cast("double").alias("v")) for c in MODEL_COLUMNS
    ])).alias("p")).select("stage", "p.column", "p.v")
    return long.groupBy("stage", "column").agg(F.count(F.lit(1)).alias("rows"),
                                              F.avg("v").alias("mean"), F.stddev_samp("v").alias("stddev"))
