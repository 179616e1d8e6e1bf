"""Least-squares fits from second moments.

Full-batch gradient descent on a mean squared error depends on the rows only
through the moments E[v v^T] of the basis vector v = (1, x..., y). One Spark
aggregation computes those moments (per group, e.g. per seed and split), and
the 300 descent steps then run on a small matrix on the driver. The steps are
the same arithmetic as descending on the rows, so the result equals row-wise
descent up to rounding, at the cost of one scan instead of 300.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def moment_matrices(df: DataFrame, cols: list[str], group_cols: list[str] | None = None) -> dict:
    """{group tuple: (n, M)} with M[i, j] = mean of v_i v_j, v = (1, cols...).

    Rows with a NULL in any of ``cols`` are skipped. One aggregation with
    d(d+1)/2 sums; only the d x d matrices reach the driver.
    """
    group_cols = group_cols or []
    complete = df
    for c in cols:
        complete = complete.filter(F.col(c).isNotNull())
    vec = [F.lit(1.0)] + [F.col(c).cast("double") for c in cols]
    d = len(vec)
    aggs = [F.count(F.lit(1)).alias("_n")]
    for i in range(d):
        for j in range(i, d):
            aggs.append(F.sum(vec[i] * vec[j]).alias(f"m_{i}_{j}"))
    rows = (complete.groupBy(*group_cols).agg(*aggs) if group_cols else complete.agg(*aggs)).collect()
    out = {}
    for r in rows:
        n = r["_n"]
        if not n:
            continue
        m = np.zeros((d, d))
        for i in range(d):
            for j in range(i, d):
                m[i, j] = m[j, i] = r[f"m_{i}_{j}"] / n
        out[tuple(r[g] for g in group_cols)] = (n, m)
    return out


def descend_linear(gram: np.ndarray, target: np.ndarray, lr: float = 0.1, steps: int = 300,
                   init: float = 1.0) -> np.ndarray:
    """Weights after ``steps`` of w <- w - lr * 2 (G w - h), from all ``init``."""
    w = np.full(len(target), float(init))
    for _ in range(steps):
        w = w - lr * 2.0 * (gram @ w - target)
    return w


def bilinear_theta(p: np.ndarray) -> np.ndarray:
    """Coefficients of (ab, a, b, 1) in (p1 a + p2)(p3 b + p4)."""
    return np.array([p[0] * p[2], p[0] * p[3], p[1] * p[2], p[1] * p[3]])


def descend_bilinear(gram: np.ndarray, target: np.ndarray, lr: float = 0.1, steps: int = 300,
                     init: float = 1.0) -> np.ndarray:
    """p1..p4 of y = (p1 a + p2)(p3 b + p4) after ``steps`` of gradient descent.

    ``gram`` and ``target`` are the moments of the basis (ab, a, b, 1) and
    of its products with y; the gradient follows by the chain rule.
    """
    p = np.full(4, float(init))
    for _ in range(steps):
        g = 2.0 * (gram @ bilinear_theta(p) - target)
        grad = np.array([g[0] * p[2] + g[1] * p[3], g[2] * p[2] + g[3] * p[3],
                         g[0] * p[0] + g[2] * p[1], g[1] * p[0] + g[3] * p[1]])
        p = p - lr * grad
    return p


def mse_from_moments(theta: np.ndarray, gram: np.ndarray, target: np.ndarray, yy: float) -> float:
    """Mean of (theta . phi - y)^2 from E[phi phi^T], E[phi y] and E[y^2]."""
    return float(theta @ gram @ theta - 2.0 * theta @ target + yy)


def sub_moments(m: np.ndarray, basis: list[int], y: int) -> tuple[np.ndarray, np.ndarray, float]:
    """(E[phi phi^T], E[phi y], E[y^2]) for the basis picked by index from M."""
    idx = np.array(basis)
    return m[np.ix_(idx, idx)], m[idx, y], float(m[y, y])
