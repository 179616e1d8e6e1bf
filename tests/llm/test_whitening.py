"""Whitening against NumPy on small rows, odd ones included."""

import numpy as np

from tessera.llm import whitening


def test_whitened_rows_equal_numpy(spark):
    rng = np.random.default_rng(0)
    values = np.floor(rng.standard_normal((2500, 5)) @ rng.standard_normal((5, 5)) * 20).astype(int) + 1_000_000
    values = np.column_stack([values, np.full(len(values), 3)])  # a component that never varies
    rows = [(i, v.tolist(), "x") for i, v in enumerate(values)]
    rows += [(0, rows[0][1], "x"), (None, rows[1][1], "y"), (7, None, "x"), (8, [], "x"), (9, [1, None, 2, 3, 4, 5], "x"), (10, [1, 2], "x")]
    got = whitening.whiten(spark.createDataFrame(rows, "vec_id long, vector array<long>, component string"), 4).toPandas()
    x = np.array([r[1] for r in rows[:2502]], float)
    centred = x - x.mean(axis=0)
    variances, axes = np.linalg.eigh(centred.T @ centred / len(x))
    order = np.argsort(-variances)[:4]
    want = centred @ axes[:, order] / np.sqrt(variances[order])
    assert len(got) == 2502 * 4 and (got.n == 2502).all() and (got.identity_error < 1e-9).all()
    for component, rows_of in got[got.vec_id.between(1, 2499)].groupby("component"):
        own = rows_of.sort_values("vec_id").whitened.to_numpy()
        column = want[1:2500, component - 1]
        assert min(np.abs(own - column).max(), np.abs(own + column).max()) < 1e-8
        assert np.allclose(rows_of.explained, variances[order[component - 1]] / variances.sum())
    exact = [sum((2502 * int(v) - int(s)) ** 2 for v, s in zip(x[i], x.sum(axis=0))) for i in (1, 2)]
    assert [got[got.vec_id == i].deviation.iloc[0] for i in (1, 2)] == exact


def test_tables_without_variance_give_no_rows(spark):
    table = spark.createDataFrame([(1, [1, 2]), (2, [1, 2])], "vec_id long, vector array<long>")
    assert whitening.whiten(table).count() == 0 and whitening.whiten(table.limit(0)).count() == 0
