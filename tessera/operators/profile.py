"""Profiling operators: column summaries, value counts, grouped target
statistics, pairwise correlations, histograms, kernel density, 2-D bins,
quantile bins and box statistics.

Most are a single aggregation pass (plus, where bin edges are needed, one
tiny statistics row that is broadcast), so only partial aggregates cross the
network. Exact quantiles sort the distinct values with their counts.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.operators.joins import broadcast_if_small
from tessera.session import materialize


def _long_form(df: DataFrame, cols: list[str], name: str = "feature",
               value: str = "value", keep: list[str] | None = None) -> DataFrame:
    """One row per input row and column: (keep..., name, value as DOUBLE)."""
    keep = keep or []
    return df.select(*keep, F.explode(F.array(*[
        F.struct(F.lit(c).alias(name), F.col(c).cast("double").alias(value)) for c in cols
    ])).alias("_p")).select(*keep, f"_p.{name}", f"_p.{value}")


def profile_columns(df: DataFrame, cols: list[str]) -> DataFrame:
    """rows, non_null, min, max, mean and sample stddev of each column, one row each."""
    aggs = [F.count(F.lit(1)).alias("_rows")]
    for i, c in enumerate(cols):
        x = F.col(c).cast("double")
        aggs += [F.count(x).alias(f"n{i}"), F.min(x).alias(f"mn{i}"), F.max(x).alias(f"mx{i}"),
                 F.avg(x).alias(f"av{i}"), F.stddev_samp(x).alias(f"sd{i}")]
    wide = df.agg(*aggs)
    return wide.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("column"), F.col("_rows").alias("rows"),
                 F.col(f"n{i}").alias("non_null"), F.col(f"mn{i}").alias("min"),
                 F.col(f"mx{i}").alias("max"), F.col(f"av{i}").alias("mean"),
                 F.col(f"sd{i}").alias("stddev"))
        for i, c in enumerate(cols)])).alias("r")).select("r.*")


def value_counts(df: DataFrame, cols: list[str]) -> DataFrame:
    """(feature, value, count) for every value of every column, NULL included."""
    return (_long_form(df, cols).groupBy("feature", "value")
            .agg(F.count(F.lit(1)).alias("count")))


def group_stats(df: DataFrame, cols: list[str], target: str) -> DataFrame:
    """Rows, mean and sample stddev of ``target`` per value of each column."""
    long = _long_form(df.withColumn("_y", F.col(target).cast("double")), cols, keep=["_y"])
    return (long.groupBy("feature", "value")
            .agg(F.count(F.lit(1)).alias("rows"), F.avg("_y").alias("mean"),
                 F.stddev_samp("_y").alias("stddev")))


def correlation_pairs(df: DataFrame, cols: list[str]) -> DataFrame:
    """Pearson correlation of every ordered pair, each on its own complete rows.

    regr_sxy / sqrt(regr_sxx * regr_syy) over pairwise-complete rows; NULL when
    fewer than two rows or a column is constant on them. One aggregation pass.
    """
    aggs, pairs = [], []
    for i, a in enumerate(cols):
        for j in range(i, len(cols)):
            b = cols[j]
            ya, xb = F.col(a).cast("double"), F.col(b).cast("double")
            aggs += [F.expr(f"regr_count(`{a}`, `{b}`)").alias(f"n_{i}_{j}"),
                     F.regr_sxy(ya, xb).alias(f"sxy_{i}_{j}"),
                     F.regr_syy(ya, xb).alias(f"saa_{i}_{j}"),
                     F.regr_sxx(ya, xb).alias(f"sbb_{i}_{j}")]
            pairs.append((i, j))
    wide = df.agg(*aggs)
    structs = []
    for i, j in pairs:
        n = F.col(f"n_{i}_{j}")
        saa, sbb, sxy = F.col(f"saa_{i}_{j}"), F.col(f"sbb_{i}_{j}"), F.col(f"sxy_{i}_{j}")
        defined = (n >= 2) & (saa > 0) & (sbb > 0)
        if i == j:
            corr = F.when(defined, F.lit(1.0))
        else:
            raw = F.try_divide(sxy, F.sqrt(saa * sbb))
            corr = F.when(defined, F.greatest(F.lit(-1.0), F.least(F.lit(1.0), raw)))
        for x, y in ((i, j), (j, i)) if i != j else ((i, j),):
            structs.append(F.struct(F.lit(cols[x]).alias("col_a"), F.lit(cols[y]).alias("col_b"),
                                    n.cast("long").alias("n"), corr.cast("double").alias("corr")))
    return wide.select(F.explode(F.array(*structs)).alias("r")).select("r.*")


def equal_width_bin(value: Column, lo: Column, hi: Column, bins: int) -> Column:
    """Bin 1..bins of ``value`` on [lo, hi]; the last bin also holds hi, and a
    constant column (lo = hi) lands wholly in bin 1."""
    width = (hi - lo) / F.lit(float(bins))
    raw = F.floor((value - lo) / width).cast("int") + 1
    return F.when(width <= 0, F.lit(1)).otherwise(F.least(F.greatest(raw, F.lit(1)), F.lit(bins)))


def equal_width_histogram(df: DataFrame, cols: list[str], bins: int = 30) -> DataFrame:
    """(column, bin, lower, upper, count) with empty bins present.

    Minimum and maximum come from one 1-row aggregation that is broadcast;
    counts from one grouped pass; the bin grid (bins x columns rows) is
    generated from the statistics row and outer-joined so empty bins show 0.
    """
    long = _long_form(df, cols, "column").filter(F.col("value").isNotNull())
    stats = long.groupBy("column").agg(F.min("value").alias("lo"), F.max("value").alias("hi"))
    # one row per column: a proven bound
    stats = F.broadcast(stats)
    binned = (long.join(stats, "column")
              .withColumn("bin", equal_width_bin(F.col("value"), F.col("lo"), F.col("hi"), bins))
              .groupBy("column", "bin").agg(F.count(F.lit(1)).alias("count")))
    grid = stats.select("column", "lo", "hi", F.explode(F.sequence(F.lit(1), F.lit(bins))).alias("bin"))
    width = (F.col("hi") - F.col("lo")) / F.lit(float(bins))
    grid = grid.select("column", "bin",
                       (F.col("lo") + (F.col("bin") - 1) * width).alias("lower"),
                       (F.col("lo") + F.col("bin") * width).alias("upper"))
    return (grid.join(binned, ["column", "bin"], "left")
            .select("column", F.col("bin").cast("int"), "lower", "upper",
                    F.coalesce(F.col("count"), F.lit(0)).cast("long").alias("count")))


def kernel_density(df: DataFrame, col: str, points: int = 200) -> DataFrame:
    """Gaussian KDE on an equally spaced grid from min - 3h to max + 3h.

    Bandwidth h = s * n^(-1/5) (Scott's rule with the sample deviation).
    Four statistics come back from one aggregation; values are reduced to
    (value, count) pairs, each pair adds its weighted kernel to every grid
    point through a generated index array, and a grouped sum combines the
    partial sums map-side. No rows when n < 2 or s = 0.
    """
    spark = df.sparkSession
    x = F.col(col).cast("double")
    st = df.agg(F.count(x).alias("n"), F.stddev_samp(x).alias("s"),
                F.min(x).alias("lo"), F.max(x).alias("hi")).first()
    schema = "index INT, x DOUBLE, density DOUBLE"
    if st["n"] < 2 or not st["s"]:
        return spark.createDataFrame([], schema)
    n, h = st["n"], st["s"] * st["n"] ** -0.2
    start, step = st["lo"] - 3 * h, (st["hi"] - st["lo"] + 6 * h) / (points - 1)
    counts = df.filter(x.isNotNull()).groupBy(x.alias("v")).agg(F.count(F.lit(1)).alias("c"))
    grid = counts.select("v", "c", F.explode(F.sequence(F.lit(0), F.lit(points - 1))).alias("index"))
    gx = F.lit(start) + F.col("index") * F.lit(step)
    kern = F.col("c") * F.exp(F.lit(-0.5) * F.pow((gx - F.col("v")) / F.lit(h), 2))
    norm = n * h * math.sqrt(2 * math.pi)
    return (grid.groupBy("index").agg(F.sum(kern).alias("_k"))
            .select(F.col("index").cast("int").alias("index"), gx.alias("x"),
                    (F.col("_k") / F.lit(norm)).alias("density")))


def binned_2d(df: DataFrame, features: list[str], target: str, bins: int = 20) -> DataFrame:
    """(feature, x_bin, y_bin, count) of each feature against ``target``.

    Each feature uses the rows where it and the target are both present;
    bins are equal-width between the minimum and maximum on those rows.
    """
    long = (_long_form(df.withColumn("_y", F.col(target).cast("double")), features,
                       keep=["_y"]).filter(F.col("value").isNotNull() & F.col("_y").isNotNull()))
    stats = long.groupBy("feature").agg(F.min("value").alias("xlo"), F.max("value").alias("xhi"),
                                        F.min("_y").alias("ylo"), F.max("_y").alias("yhi"))
    # one row per feature: a proven bound
    return (long.join(F.broadcast(stats), "feature")
            .select("feature",
                    equal_width_bin(F.col("value"), F.col("xlo"), F.col("xhi"), bins).alias("x_bin"),
                    equal_width_bin(F.col("_y"), F.col("ylo"), F.col("yhi"), bins).alias("y_bin"))
            .groupBy("feature", "x_bin", "y_bin").agg(F.count(F.lit(1)).alias("count")))


def quantiles(df: DataFrame, col: str, levels: list[float], group_cols: list[str] | None = None,
              ranges: int = 64) -> DataFrame:
    """Per group: ``rows`` with a value and ``quantiles``, exact at every level, interpolated at level * (rows - 1).

    Repeated values are counted first. An approximate sketch then cuts each
    group's values into ``ranges``; counts per range place every value's rank, so
    a group is sorted by many tasks, each holding one range. NULLs are left out,
    and so are groups without values. Without ``group_cols`` all rows are one group.
    """
    keys = group_cols or []
    x = F.col(col).cast("double")
    # a constant key makes the ungrouped case one group
    values = materialize(df.filter(x.isNotNull()).select(F.lit(0).alias("_all"), *keys, x.alias("_x")).groupBy("_all", *keys, "_x")
                         .agg(F.count(F.lit(1)).alias("_n")))
    group = ["_all", *keys]
    same = [F.col(f"v.{c}").eqNullSafe(F.col(f"c.{c}")) for c in group]
    cuts = values.groupBy(*group).agg(
        F.percentile_approx("_x", [i / ranges for i in range(1, ranges)], 1000).alias("_cuts"))
    placed = materialize(values.alias("v").join(broadcast_if_small(cuts, 10_000).alias("c"), same)
                         .select("v.*", F.size(F.filter("_cuts", lambda e: e < F.col("_x"))).alias("_range")))
    by_range = placed.groupBy(*group, "_range").agg(F.sum("_n").alias("_size"))
    whole = Window.partitionBy(*group)
    before = by_range.select(*group, "_range", F.sum("_size").over(whole).alias("rows"),
                             (F.sum("_size").over(whole.orderBy("_range")) - F.col("_size")).alias("_before"))
    same = [F.col(f"v.{c}").eqNullSafe(F.col(f"c.{c}")) for c in [*group, "_range"]]
    ranked = (placed.alias("v").join(broadcast_if_small(before, 10_000 * ranges).alias("c"), same)
              .select("v.*", "rows", "_before")
              .withColumn("_end", F.col("_before") + F.sum("_n").over(Window.partitionBy(*group, "_range").orderBy("_x"))))

    def value_at(rank: Column) -> Column:
        return F.max(F.when((rank < F.col("_end")) & (rank >= F.col("_end") - F.col("_n")), F.col("_x")))

    sides, found = [], []
    for i, level in enumerate(levels):
        place = (F.col("rows") - 1) * F.lit(float(level))
        sides += [value_at(F.floor(place)).alias(f"_low{i}"), value_at(F.ceil(place)).alias(f"_high{i}")]
        low, high = F.col(f"_low{i}"), F.col(f"_high{i}")
        found.append(F.when(low == high, low).otherwise(
            (F.ceil(place) - place) * low + (place - F.floor(place)) * high))
    return (ranked.groupBy(*group, "rows").agg(*sides).select(*keys, "rows", F.array(*found).alias("quantiles")))


def quantile_edges(df: DataFrame, col: str, n_bins: int, group_cols: list[str] | None = None) -> DataFrame:
    """Distinct interpolated quantile edges (0, 1/n, ..., 1) of ``col``; no row for a group without values."""
    levels = [i / n_bins for i in range(n_bins + 1)]
    return quantiles(df, col, levels, group_cols).select(
        *(group_cols or []), F.array_distinct("quantiles").alias("edges"))


def quantile_bin(value: Column, edges: Column) -> Column:
    """1 + number of interior edges strictly below ``value``."""
    interior = F.slice(edges, 2, F.greatest(F.size(edges) - 2, F.lit(0)))
    return (F.lit(1) + F.size(F.filter(interior, lambda e: e < value.cast("double")))).cast("int")


def quantile_bins(df: DataFrame, col: str, n_bins: int = 5, bin_col: str = "bin",
                  group_cols: list[str] | None = None) -> DataFrame:
    """Equal-frequency bins with duplicate edges merged (rows with NULL dropped)."""
    group_cols = group_cols or []
    edges = quantile_edges(df, col, n_bins, group_cols)
    base = df.filter(F.col(col).isNotNull())
    if not group_cols:
        row = edges.first()
        lits = F.array(*[F.lit(float(e)) for e in (row["edges"] if row else [])])
        return base.withColumn(bin_col, quantile_bin(F.col(col), lits))
    joined = base.join(broadcast_if_small(edges), group_cols)
    return joined.withColumn(bin_col, quantile_bin(F.col(col), F.col("edges"))).drop("edges")


def box_stats(df: DataFrame, group_cols: list[str], value_col: str) -> DataFrame:
    """rows, quartiles, whiskers (furthest values within 1.5 IQR) and outlier count."""
    x = F.col(value_col).cast("double")
    quart = materialize(quantiles(df, value_col, [0.25, 0.5, 0.75], group_cols).select(
        *group_cols, "rows", *[F.col("quantiles")[i].alias(c) for i, c in enumerate(("q1", "median", "q3"))]))
    fences = quart.select(*group_cols, (F.col("q1") - 1.5 * (F.col("q3") - F.col("q1"))).alias("_lo"),
                          (F.col("q3") + 1.5 * (F.col("q3") - F.col("q1"))).alias("_hi"))
    inside = (x >= F.col("_lo")) & (x <= F.col("_hi"))
    whisk = (df.filter(x.isNotNull()).join(fences, group_cols)
             .groupBy(*group_cols)
             .agg(F.min(F.when(inside, x)).alias("whisker_low"),
                  F.max(F.when(inside, x)).alias("whisker_high"),
                  F.count_if(~inside).alias("outliers")))
    return quart.join(whisk, group_cols)


def count_where(df: DataFrame, predicates: dict) -> DataFrame:
    """One row with the number of rows meeting each named predicate (one pass)."""
    return df.agg(*[F.count_if(F.coalesce(cond, F.lit(False))).alias(name) for name, cond in predicates.items()])


def melt(df: DataFrame, id_vars: list[str], value_vars: list[str], var_name: str = "variable",
         value_name: str = "value") -> DataFrame:
    """Wide to long: one row per input row and value column; NULL values are kept."""
    return df.unpivot(id_vars, value_vars, var_name, value_name)
