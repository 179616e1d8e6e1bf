"""Edge cases of the cleaning, profiling and scoring operators on rows built here."""

import math

from pyspark.sql import functions as F

from tessera.functions import logits as lg
from tessera.operators import cleaning, profile


def _values(spark, vals, name="v"):
    return spark.createDataFrame([(i, v) for i, v in enumerate(vals)], f"id BIGINT, {name} DOUBLE")


def _numpy_clip(vals, k=3.0):
    import numpy as np
    kept = np.array(vals, dtype=float)
    rounds = 0
    while True:
        m, s = kept.mean(), kept.std(ddof=1) if len(kept) > 1 else float("nan")
        if math.isnan(s):
            return kept, rounds
        nxt = kept[(kept >= m - k * s) & (kept <= m + k * s)]
        if len(nxt) == len(kept):
            return kept, rounds
        kept, rounds = nxt, rounds + 1


def test_outlier_hidden_by_larger_one_goes_in_a_later_round(spark):
    vals = [10.0] * 30 + [11.0] * 30 + [12.0] * 30 + [60.0, 2000.0]
    kept, info = cleaning.sigma_clip(_values(spark, vals), "v")
    want, rounds = _numpy_clip(vals)
    assert sorted(r["v"] for r in kept.collect()) == sorted(want.tolist())
    assert info["rounds"] == rounds and rounds >= 2
    again, info2 = cleaning.sigma_clip(kept, "v")
    assert again.count() == kept.count() and info2["rounds"] == 0


def test_value_on_the_bound_is_kept_and_single_row_stays(spark):
    # mean 0, sample sd 1 for [-1, 0, 1]; a point exactly at +-3 sd survives
    kept, info = cleaning.sigma_clip(_values(spark, [5.0]), "v")
    assert kept.count() == 1 and info["rounds"] == 0
    lo_hi = cleaning.within_bounds(F.col("v"), -3.0, 3.0)
    df = _values(spark, [-3.0, 3.0, 3.0000001])
    assert [r["v"] for r in df.filter(lo_hi).orderBy("v").collect()] == [-3.0, 3.0]


def test_one_row_group_and_constant_column_give_null(spark):
    df = spark.createDataFrame([(1, 5.0, 2.0), (1, 7.0, 2.0), (2, 9.0, 2.0)], "g INT, y DOUBLE, c DOUBLE")
    stats = {r["value"]: r for r in profile.group_stats(df, ["g"], "y").collect()}
    assert stats[2.0]["stddev"] is None and stats[2.0]["rows"] == 1
    corr = {(r["col_a"], r["col_b"]): r["corr"] for r in profile.correlation_pairs(df, ["y", "c"]).collect()}
    assert corr[("y", "c")] is None and corr[("c", "c")] is None and corr[("y", "y")] == 1.0


def test_null_code_is_never_excluded(spark):
    df = spark.createDataFrame([(1, None), (2, 15), (3, 21), (4, 1)], "id INT, post_hour INT")
    kept = cleaning.exclude_values(df, {"post_hour": [1, 15, 16, 17, 18, 19, 20, 22, 23]})
    assert sorted(r["id"] for r in kept.collect()) == [1, 3]


def test_quantile_bins_merge_duplicate_edges(spark):
    df = _values(spark, [float(v) for v in (1, 1, 1, 1, 1, 2, 3, 4, 5, 6, 7)])
    edges = profile.quantile_edges(df, "v", 5).first()["edges"]
    assert edges == [1.0, 3.0, 5.0, 7.0]
    sizes = {r["bin"]: r["count"] for r in profile.quantile_bins(df, "v", 5).groupBy("bin").count().collect()}
    assert sizes == {1: 7, 2: 2, 3: 2}


def test_histogram_puts_the_maximum_in_the_last_bin(spark):
    df = _values(spark, [0.0, 1.0, 2.0, 3.0])
    rows = {r["bin"]: r["count"] for r in profile.equal_width_histogram(df, ["v"], 3).collect()}
    assert rows == {1: 1, 2: 1, 3: 2}
    flat = {r["bin"]: r["count"] for r in profile.equal_width_histogram(_values(spark, [4.0, 4.0]), ["v"], 3).collect()}
    assert flat == {1: 2, 2: 0, 3: 0}


def test_logit_zero_and_extremes(spark):
    df = spark.createDataFrame([([0.0],), ([1000.0],), ([-1000.0],), ([float("nan")],), (None,)],
                               "logits ARRAY<DOUBLE>")
    z = F.col("logits")[0]
    rows = df.select(F.when(lg.usable(F.col("logits")), lg.sigmoid(z)).alias("p"),
                     F.when(lg.usable(F.col("logits")), lg.binary_prediction(z)).alias("c"),
                     F.when(lg.usable(F.col("logits")), lg.binary_log_loss(z, F.lit(1))).alias("l")).collect()
    assert rows[0]["c"] == 0 and rows[0]["p"] == 0.5
    assert rows[1]["p"] == 1.0 and rows[2]["p"] == 0.0
    assert math.isfinite(rows[2]["l"]) and abs(rows[2]["l"] - 1000.0) < 1e-9
    assert rows[3]["p"] is None and rows[4]["c"] is None


def test_softmax_is_finite_and_ties_go_to_the_first(spark):
    df = spark.createDataFrame([([1000.0, -1000.0, 1000.0, 0.0],)], "logits ARRAY<DOUBLE>")
    r = df.select(lg.softmax(F.col("logits")).alias("p"), lg.argmax(F.col("logits")).alias("a"),
                  lg.cross_entropy(F.col("logits"), F.lit(1)).alias("ce")).first()
    assert abs(sum(r["p"]) - 1) < 1e-12 and r["a"] == 0
    assert math.isfinite(r["ce"]) and abs(r["ce"] - (1000 + math.log(2) + 1000)) < 1e-6


def test_count_where_and_melt(spark):
    df = spark.createDataFrame([(1, 5, None), (2, 7, 1.0), (3, None, 0.0)], "id INT, a INT, b DOUBLE")
    counts = profile.count_where(df, {"a_big": F.col("a") > 6, "b_zero": F.col("b") == 0}).first()
    assert (counts["a_big"], counts["b_zero"]) == (1, 1)
    long = profile.melt(df, ["id"], ["a", "b"]).collect()
    assert len(long) == 6 and sum(r["value"] is None for r in long) == 2


def test_unit_rescale_round_trip(spark):
    from tessera.operators import images as im
    df = spark.createDataFrame([([0, 1, 128, 255],)], "pixels ARRAY<INT>")
    back = df.select(im.from_unit(im.to_unit(F.col("pixels"))).alias("p")).first()["p"]
    assert back == [0, 1, 128, 255]
    clamped = spark.createDataFrame([([-0.5, 1.5],)], "v ARRAY<DOUBLE>").select(im.from_unit(F.col("v")).alias("p"))
    assert clamped.first()["p"] == [0, 255]
