"""Exact quantiles against NumPy: ties, one value, NULLs and groups of very different size."""

import numpy as np

from tessera.operators import profile

LEVELS = [0.0, 0.2, 0.25, 0.5, 0.9, 1.0]


def test_quantiles_equal_numpy_per_group(spark):
    rng = np.random.default_rng(5)
    groups = {"wide": rng.normal(size=3000), "tied": rng.integers(0, 4, 700).astype(float), "one": np.array([7.5]),
              None: np.array([1.0, 2.0])}
    rows = [(g, float(v)) for g, values in groups.items() for v in values] + [("wide", None), ("empty", None)]
    df = spark.createDataFrame(rows, "g string, v double").repartition(5)
    found = {r.g: r for r in profile.quantiles(df, "v", LEVELS, ["g"]).collect()}
    assert found.keys() == groups.keys()
    for g, values in groups.items():
        assert found[g].rows == len(values)
        np.testing.assert_allclose(found[g].quantiles, np.quantile(values, LEVELS), rtol=1e-12)


def test_quantiles_without_groups(spark):
    df = spark.range(1001).selectExpr("cast(id % 500 as double) as v")
    (row,) = profile.quantiles(df, "v", LEVELS).collect()
    np.testing.assert_allclose(row.quantiles, np.quantile(np.arange(1001) % 500, LEVELS))
    assert profile.quantiles(df.limit(0), "v", LEVELS).count() == 0
