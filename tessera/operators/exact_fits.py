"""Exact least squares for many groups at once, from whole-number moments.

One aggregation sums the products of all pairs of columns per group. A group's
normal equations are then solved in whole numbers and fractions where its sums
are, so strong correlation costs no accuracy and full collinearity is recognised
for certain.
"""

from __future__ import annotations

from fractions import Fraction
from itertools import combinations_with_replacement

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.workers import ship_package


def solve(matrix: list[list[int]], right: list[int]) -> list[Fraction] | None:
    """The only solution of a symmetric system of whole numbers, or None if there are more."""
    rows = [[*row, value] for row, value in zip(matrix, right)]
    size, last = len(rows), 1
    for k in range(size):
        pivot = next((i for i in range(k, size) if rows[i][k]), None)
        if pivot is None:
            return None
        rows[k], rows[pivot] = rows[pivot], rows[k]
        for i in range(k + 1, size):
            # every division is exact, so entries stay whole and small
            rows[i] = [(a * rows[k][k] - b * rows[i][k]) // last for a, b in zip(rows[i], rows[k])]
        last = rows[k][k]
    found: list[Fraction] = [Fraction(0)] * size
    for k in reversed(range(size)):
        known = sum(rows[k][j] * found[j] for j in range(k + 1, size))
        found[k] = (rows[k][size] - known) / Fraction(rows[k][k])
    return found


def fit_group(count: int, sums: list[int], products: dict[tuple[int, int], int]) -> list[float | None]:
    """Intercept and coefficients from the sums of all columns and of their products; the last column is the target."""
    target = len(sums) - 1
    spread = lambda i, j: count * products[min(i, j), max(i, j)] - sums[i] * sums[j]
    used = [i for i in range(target) if spread(i, i)]
    found = solve([[spread(i, j) for j in used] for i in used], [spread(i, target) for i in used])
    if found is None:
        return [None] * (target + 1)
    intercept = (sums[target] - sum(c * sums[i] for c, i in zip(found, used))) / Fraction(count)
    slopes = dict(zip(used, found))
    return [float(intercept), *(float(slopes[i]) if i in slopes else None for i in range(target))]


def exact_fits(rows: DataFrame, group: str, features: list[str], target: str) -> DataFrame:
    """(group, term, rows, coefficient): the least-squares fit of ``target`` in every group.

    All columns hold whole numbers; rows with a NULL in any of them are left out. A feature
    with a single value in the group has a NULL coefficient and no part in the fit. If the others
    allow several solutions, all terms are NULL. Terms are 'intercept' and the features.
    """
    ship_package(rows.sparkSession)
    columns = [*features, target]
    pairs = list(combinations_with_replacement(range(len(columns)), 2))
    whole = rows.select(group, *(F.col(c).cast("decimal(18,0)").alias(f"c{i}") for i, c in enumerate(columns))).dropna(
        subset=[f"c{i}" for i in range(len(columns))])
    moments = whole.groupBy(group).agg(
        F.count("*").alias("rows"), F.array(*(F.sum(f"c{i}").cast("decimal(38,0)") for i in range(len(columns)))).alias("sums"),
        F.array(*(F.sum(F.col(f"c{i}") * F.col(f"c{j}")).cast("decimal(38,0)") for i, j in pairs)).alias("products"))

    def run(batches):
        for batch in batches:
            fits = [fit_group(n, [int(x) for x in sums], dict(zip(pairs, map(int, products)))) for n, sums, products in
                    zip(*(batch.column(c).to_pylist() for c in ("rows", "sums", "products")))]
            yield pa.record_batch([batch.column(group), batch.column("rows"), pa.array(fits, pa.list_(pa.float64()))],
                                  names=[group, "rows", "terms"])

    solved = moments.mapInArrow(run, moments.select(group, "rows", F.array(F.lit(None).cast("double")).alias("terms")).schema)
    names = F.array(F.lit("intercept"), *map(F.lit, features))
    return (solved.select(group, "rows", F.posexplode("terms").alias("at", "coefficient"))
            .select(group, names[F.col("at")].alias("term"), "rows", "coefficient"))
