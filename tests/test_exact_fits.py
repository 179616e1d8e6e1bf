"""Exact least squares per group, running sums, and the jobs that use them."""

import numpy as np
from pyspark.sql import functions as F

from tessera.operators.exact_fits import exact_fits
from tessera.operators.running import running_sums
from tessera.plans import engagement
from tessera.plans.posts import FEATURES, TARGET


def test_fits_with_collinear_and_constant_features(spark):
    rng = np.random.default_rng(0)
    rows = []
    for group in range(3):
        for i in range(60):
            a = int(rng.integers(0, 10 ** 9))
            # b follows a within one in a billion; in group 1 exactly
            b = a + (int(rng.integers(0, 2)) if group != 1 else 5)
            rows.append((group, a, b, 4, 3 * a - 2 * b + 7 + int(rng.integers(0, 3)) * (group == 2)))
    rows += [(3, 1, 2, 3, 9), (4, 1, 2, 3, 9), (4, 2, 5, 3, 10), (0, None, 1, 1, 1)]
    got = exact_fits(spark.createDataFrame(rows, "g long, a long, b long, c long, y long"), "g", ["a", "b", "c"], "y").collect()
    terms = {(r.g, r.term): r.coefficient for r in got}
    assert len(got) == 20 and {r.g: r.rows for r in got} == {0: 60, 1: 60, 2: 60, 3: 1, 4: 2}
    assert [terms[0, t] for t in ("intercept", "a", "b", "c")] == [7, 3, -2, None]
    assert all(terms[g, t] is None for g in (1, 4) for t in ("intercept", "a", "b", "c"))
    assert terms[3, "intercept"] == 9 and terms[3, "a"] is None
    own = np.array([r[1:] for r in rows if r[0] == 2], float)
    centred = np.column_stack([own[:, 0] - own[:, 0].mean(), own[:, 1] - own[:, 0]])
    want = np.linalg.lstsq(np.column_stack([centred, np.ones(60)]), own[:, 3] - own[:, 0], rcond=None)[0]
    assert abs(terms[2, "b"] - want[1]) < 1e-6 and abs(terms[2, "a"] + terms[2, "b"] - 1 - want[0]) < 1e-6


def test_page_models_leave_uncorrelated_residuals(spark, sf001):
    terms = engagement.page_interaction_models(spark, sf001).toPandas()
    assert (terms.groupby("page_id").size() == 8).all()
    rows = engagement.modelling_stages(spark, sf001).excluded.toPandas()
    assert sorted(rows.page_id.unique()) == sorted(terms.page_id.unique())
    fitted = 0
    for page, own in terms.groupby("page_id"):
        coefficient = own.set_index("term").coefficient
        if np.isnan(coefficient["intercept"]):
            continue
        x = rows[rows.page_id == page]
        rest = x[TARGET] - coefficient["intercept"] - sum(x[f].astype(float) * np.nan_to_num(coefficient[f]) for f in FEATURES)
        assert abs(rest.sum()) < 1e-6 * x[TARGET].sum() + 1e-6
        for f in FEATURES:
            assert abs((rest * (x[f] - x[f].mean())).sum()) <= 1e-7 * (1 + np.abs(rest).sum() * np.abs(x[f]).max())
        fitted += 1
    assert fitted


def test_forecasts_cover_every_complete_post(spark, sf001):
    rows = engagement.forecast_post_interactions(spark, sf001).toPandas()
    errors = engagement.compare_regressions(spark, sf001).toPandas().groupby("model").test_mse.mean()
    assert set(rows.model) == {errors.idxmin()} and rows.predicted.notna().all() and rows.actual.isna().any()
    clean = engagement.ingest_posts(spark, sf001).dropna(subset=FEATURES).toPandas()
    assert sorted(clean.post_id) == sorted(rows.post_id)
    assert (clean.merge(rows, on="post_id").groupby(FEATURES).predicted.nunique() == 1).all()
    known = rows.dropna()
    assert np.allclose(known.actual - known.predicted, known.residual)
    # the refit equals descending on the rows themselves
    fit = engagement.modelling_stages(spark, sf001).excluded.toPandas().astype(float)
    x, y = (fit[FEATURES] - fit[FEATURES].mean()) / fit[FEATURES].std(), (fit[TARGET] - fit[TARGET].mean()) / fit[TARGET].std()
    x = np.column_stack([np.ones(len(x)), x])
    w = np.ones(8)
    for _ in range(300):
        w -= 0.2 * x.T @ (x @ w - y) / len(y)
    z = np.column_stack([np.ones(len(clean)), (clean[FEATURES].astype(float) - fit[FEATURES].mean()) / fit[FEATURES].std()])
    want = fit[TARGET].mean() + fit[TARGET].std() * (z @ w)
    if set(rows.model) == {"multilinear"}:
        assert np.allclose(clean.assign(want=want).merge(rows, on="post_id").eval("want - predicted"), 0, atol=1e-5)


def test_running_sums_over_a_large_group(spark):
    rows = spark.range(2000).select((F.col("id") % 50 == 0).alias("g"), F.col("id").alias("t"), (F.col("id") % 3).alias("n"))
    got = running_sums(rows.repartition(7), ["g"], F.desc("t"), ["n"]).toPandas().sort_values("t", ascending=False)
    want = rows.toPandas().sort_values("t", ascending=False)
    assert got.groupby("g").n.apply(list).to_dict() == want.groupby("g").n.apply(lambda n: n.cumsum().tolist()).to_dict()
