"""The monthly backtest against a plain NumPy version of the same rules."""

import os

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tessera.plans import posts
from tessera.plans.backtest import backtest_monthly_forecasts
from tessera.plans.posts import FEATURES, RARE_HOURS, RARE_TYPES, TARGET
from tests.oracle import assert_same_rows


def _scaled(values, train):
    spread = train.std(ddof=1) if len(np.unique(train)) > 1 else 0.0
    return (values - train.mean()) / spread if spread else np.zeros(len(values))


def _expected(rows: pd.DataFrame) -> pd.DataFrame:
    out = []
    for month in range(2, 13):
        train, test = rows[rows.post_month < month], rows[rows.post_month == month]
        while len(train) > 1:
            y = train[TARGET]
            inside = train[(y - y.mean()).abs() <= 3 * y.std()]
            if len(inside) == len(train):
                break
            train = inside
        train = train[~train.post_hour.isin(RARE_HOURS) & ~train.type.isin(RARE_TYPES)]
        if len(train) < 2 or not len(test):
            continue
        y, actual = train[TARGET].to_numpy(), test[TARGET].to_numpy()
        x, z = (np.column_stack([np.ones(len(part)), *(_scaled(part[f].to_numpy(), train[f].to_numpy()) for f in FEATURES)])
                for part in (train, test))
        target, spread = _scaled(y, y), y.std(ddof=1)
        found = {"mean": np.zeros(len(test))}
        for model, columns in (("univariate", [0, 1]), ("multilinear", list(range(8)))):
            w = np.ones(len(columns))
            for _ in range(300):
                w -= 0.2 * x[:, columns].T @ (x[:, columns] @ w - target) / len(y)
            found[model] = z[:, columns] @ w
        a, b = 1 + FEATURES.index("category"), 1 + FEATURES.index("paid")
        p = np.ones(4)
        for _ in range(300):
            left, right = p[0] * x[:, a] + p[1], p[2] * x[:, b] + p[3]
            rest = 2 * (left * right - target)
            p = p - 0.1 * np.array([(rest * right * x[:, a]).mean(), (rest * right).mean(),
                                    (rest * left * x[:, b]).mean(), (rest * left).mean()])
        found["bilinear"] = (p[0] * z[:, a] + p[1]) * (p[2] * z[:, b] + p[3])
        for model, score in found.items():
            error = y.mean() + spread * score - actual
            out.append((month, model, len(train), len(test), (error ** 2).mean(), np.abs(error).mean()))
    return pd.DataFrame(out, columns=["post_month", "model", "n_train", "n_test", "test_mse", "test_mae"])


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_backtest_equals_fits_on_rows(spark, data_root, scale):
    tables = os.path.join(data_root, scale)
    rows = posts.ingest_posts(spark, tables).dropna(subset=[*FEATURES, TARGET]).toPandas().astype(
        {c: float for c in [*FEATURES, TARGET]})
    got = backtest_monthly_forecasts(spark, tables).toPandas()
    assert len(got)
    assert_same_rows(got, _expected(rows), ["post_month", "model"], rtol=1e-6)


def test_later_posts_change_no_earlier_month(spark, sf001, tmp_path):
    table = spark.read.parquet(os.path.join(sf001, "posts.parquet"))
    raised = F.when(F.col("post_month") >= 7, F.col(TARGET) * 5 + 1).otherwise(F.col(TARGET)).cast("bigint")
    table.withColumn(TARGET, raised).write.parquet(str(tmp_path / "posts.parquet"))
    before, after = (backtest_monthly_forecasts(spark, d).where("post_month < 7").toPandas() for d in (sf001, str(tmp_path)))
    assert len(before)
    assert_same_rows(after, before, ["post_month", "model"])


def test_few_posts_give_few_months(spark, tmp_path):
    # made-up posts: one in January, two in March, one in May, none complete in June
    rows = [(1, 1, 10), (2, 3, 20), (3, 3, 30), (4, 5, 40), (5, 6, None)]
    columns = {c: F.lit(1) for c in posts.POST_COLUMNS} | {
        "post_hour": F.lit(3), "paid": F.lit(1.0), "fetched_at": F.lit("2024-01-01").cast("timestamp")}
    made = spark.createDataFrame(rows, "post_id long, post_month int, total_interactions long")
    made.select(*(F.col(c) if c in made.columns else v.alias(c) for c, v in columns.items())).write.parquet(
        str(tmp_path / "posts.parquet"))
    got = backtest_monthly_forecasts(spark, str(tmp_path)).toPandas()
    assert sorted(got.model) == ["bilinear", "mean", "multilinear", "univariate"]
    assert set(got.post_month) == {5} and set(got.n_train) == {3} and set(got.n_test) == {1}
    assert np.allclose(got[got.model == "mean"].test_mae, 20)
