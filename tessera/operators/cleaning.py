"""Cleaning operators: latest export per key, domain checks, iterated
sigma clipping, value exclusion and rare-category removal."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.session import materialize


def latest_per_key(df: DataFrame, key: str, order_col: str) -> DataFrame:
    """One row per ``key``: the row with the greatest ``order_col``.

    Rows that share (key, order) must be copies of each other (exports of the
    same post at the same time are). Each column is taken with
    ``max_by(column, order)``: a hash aggregation with map-side partial
    results and one shuffle on the key, so a key with many exports is never
    sorted in one task and exact repeats collapse for free.
    """
    others = [c for c in df.columns if c not in (key, order_col)]
    latest = df.groupBy(key).agg(F.max(order_col).alias(order_col),
                                 *[F.max_by(c, order_col).alias(c) for c in others])
    return latest.select(*df.columns)


def first_failure(checks: list[tuple[str, Column]]) -> tuple[Column, Column]:
    """Name and value (as DOUBLE) of the first column whose check fails.

    ``checks`` lists (column, valid-condition) in priority order. A NULL value
    never fails.
    """
    name, value = F.lit(None).cast("string"), F.lit(None).cast("double")
    for col_name, valid in reversed(checks):
        failed = F.col(col_name).isNotNull() & ~F.coalesce(valid, F.lit(False))
        name = F.when(failed, F.lit(col_name)).otherwise(name)
        value = F.when(failed, F.col(col_name).cast("double")).otherwise(value)
    return name, value


def sigma_clip_bounds(df: DataFrame, value_col: str, k: float = 3.0) -> dict:
    """Bounds of an iterated k-sigma clip with the sample deviation.

    Each round takes the mean m and sample deviation s of the values still
    inside the bounds and narrows the bounds to [m - k s, m + k s] (bounds are
    intersected, so removed rows never return). Stops at the first round that
    removes nothing; a lone row, or rows with s = 0, stay.

    The values are first reduced to (value, count) pairs by one aggregation
    and materialized, so each round scans distinct values, not rows. Returns
    ``lo``, ``hi``, ``rounds`` (rounds that removed rows), ``rows``, ``mean``
    and ``stddev`` of the kept values.
    """
    counts = materialize(df.filter(F.col(value_col).isNotNull())
                         .groupBy(F.col(value_col).cast("double").alias("v"))
                         .agg(F.count(F.lit(1)).cast("double").alias("c")))
    lo, hi = None, None
    rounds, shift = 0, None
    prev_n = None
    stats = None
    while True:  # every round but the last removes a value
        scope = counts
        if lo is not None:
            scope = counts.filter((F.col("v") >= F.lit(lo)) & (F.col("v") <= F.lit(hi)))
        if shift is None:
            shift_row = scope.agg((F.sum(F.col("v") * F.col("c")) / F.sum("c")).alias("m")).first()
            shift = shift_row["m"] if shift_row["m"] is not None else 0.0
        d = F.col("v") - F.lit(shift)
        row = scope.agg(F.sum("c").alias("n"), F.sum(d * F.col("c")).alias("s1"),
                        F.sum(d * d * F.col("c")).alias("s2")).first()
        n = row["n"] or 0.0
        if n == 0:
            stats = {"rows": 0, "mean": None, "stddev": None}
            break
        mean = shift + row["s1"] / n
        var = (row["s2"] - row["s1"] * row["s1"] / n) / (n - 1) if n > 1 else None
        sd = max(var, 0.0) ** 0.5 if var is not None else None
        stats = {"rows": int(n), "mean": mean, "stddev": sd}
        if prev_n is not None and n == prev_n:
            break
        if prev_n is not None:
            rounds += 1
        prev_n = n
        if sd is None:
            break
        new_lo, new_hi = mean - k * sd, mean + k * sd
        lo = new_lo if lo is None else max(lo, new_lo)
        hi = new_hi if hi is None else min(hi, new_hi)
        shift = mean
    return {"lo": lo, "hi": hi, "rounds": rounds, **stats}


def clip_bounds_of_past(df: DataFrame, period: str, value_col: str, periods: list[int], k: float = 3.0) -> dict:
    """For each of ``periods``, the bounds of an iterated k-sigma clip of the rows of all earlier periods.

    The rule is that of :func:`sigma_clip_bounds`, for a column of whole numbers, whose sums are
    exact. Each round serves all periods with one aggregation of distinct values. Returns
    {period: (lo, hi)} for the periods that have earlier rows.
    """
    counts = materialize(df.where(F.col(value_col).isNotNull())
                         .groupBy(F.col(period).alias("p"), F.col(value_col).cast("decimal(18,0)").alias("v"))
                         .agg(F.count("*").alias("c")))
    bounds: dict = {}
    kept: dict = {}
    open_periods = list(periods)
    while open_periods:  # a period stays open until a round removes nothing
        inside = F.array_compact(F.array(*(
            F.when((F.col("p") < t) & within_bounds(F.col("v"), *bounds.get(t, (None, None))), F.lit(t)) for t in open_periods)))
        sums = counts.select("v", "c", F.explode(inside).alias("t")).groupBy("t").agg(
            F.sum("c").alias("n"), F.sum(F.col("v") * F.col("c")).alias("s1"),
            F.sum(F.col("v") * F.col("v") * F.col("c")).alias("s2")).collect()
        open_periods = []
        for row in sums:
            n, s1, s2 = row["n"], int(row["s1"]), int(row["s2"])
            if kept.get(row["t"]) == n:
                continue
            kept[row["t"]] = n
            reach = k * ((n * s2 - s1 * s1) / (n * (n - 1))) ** 0.5 if n > 1 else 0.0
            lo, hi = bounds.get(row["t"], (float("-inf"), float("inf")))
            bounds[row["t"]] = (max(lo, s1 / n - reach), min(hi, s1 / n + reach))
            open_periods.append(row["t"])
    return bounds


def within_bounds(value: Column, lo: float | None, hi: float | None) -> Column:
    """value inside [lo, hi] (inclusive); no bounds keeps every non-NULL value."""
    cond = value.isNotNull()
    if lo is not None:
        cond = cond & (value.cast("double") >= F.lit(lo)) & (value.cast("double") <= F.lit(hi))
    return cond


def sigma_clip(df: DataFrame, value_col: str, k: float = 3.0) -> tuple[DataFrame, dict]:
    """Rows of ``df`` kept by the iterated k-sigma clip of ``value_col``.

    Rows with a NULL value are dropped. The kept rows are a filter of the
    input, so every other column comes along without a join.
    """
    info = sigma_clip_bounds(df, value_col, k)
    return df.filter(within_bounds(F.col(value_col), info["lo"], info["hi"])), info


def exclude_values(df: DataFrame, excluded: dict[str, list]) -> DataFrame:
    """Drop rows whose column holds one of the listed values; NULL never drops."""
    keep = F.lit(True)
    for col_name, values in excluded.items():
        keep = keep & F.coalesce(~F.col(col_name).isin(list(values)), F.lit(True))
    return df.filter(keep)


def drop_rare_values(df: DataFrame, cols: list[str], min_share: float) -> DataFrame:
    """Drop rows holding any value held by fewer than ``min_share * n`` rows.

    Counts are taken once on the whole input: one aggregation counts all (column,
    value) pairs, and one anti join per column removes the rare ones.
    """
    long = df.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("feature"), F.col(c).cast("double").alias("value"))
        for c in cols])).alias("p")).select("p.*")
    counts = long.filter(F.col("value").isNotNull()).groupBy("feature", "value").count()
    rare = materialize(counts.filter(F.col("count") < F.lit(min_share * df.count())))
    out = df
    for c in cols:
        rare_c = rare.filter(F.col("feature") == c).select(F.col("value").alias(f"_rare_{c}"))
        out = out.join(rare_c, F.col(c).cast("double") == F.col(f"_rare_{c}"), "left_anti")
    return out
