"""Reference SQL (DuckDB dialect) for the engagement regressions.

Unlike the jobs, which descend on moment matrices, this SQL takes the 300
gradient steps row by row in recursive CTEs, so it checks the moment
shortcut as well as the cleaning, splitting and scaling.
"""

from tessera.plans.posts_sql import CLEAN_POSTS_CTE, MODELLING_CTE

FEATURES = ["page_total_likes", "type", "category", "post_month", "post_weekday", "post_hour", "paid"]
COLS = FEATURES + ["total_interactions"]


def _seeded_rows(seeds: str) -> str:
    """CTEs ending in ``rows(seed, split, post_id, <model columns>)`` and ``st`` (train stats per seed)."""
    return f"""
h AS (SELECT e.*, s.seed,
        ('0x' || substr(md5(s.seed::VARCHAR || ':' || e.post_id::VARCHAR), 1, 13))::BIGINT AS u
      FROM excluded e, (SELECT unnest({seeds}) AS seed) s),
r AS (SELECT *, row_number() OVER (PARTITION BY seed ORDER BY u, post_id) AS rk,
             count(*) OVER (PARTITION BY seed) AS n FROM h),
rows AS (SELECT seed, CASE WHEN rk <= floor(4 * n / 5) THEN 'train' ELSE 'test' END AS split, post_id,
                {", ".join(f"{c}::DOUBLE AS {c}" for c in COLS)} FROM r),
st AS (SELECT seed, {", ".join(f"avg({c}) AS m_{c}, stddev_samp({c}) AS s_{c}" for c in COLS)}
       FROM rows WHERE split = 'train' GROUP BY seed),
z AS (SELECT rows.seed, split, post_id, total_interactions AS y_raw, category AS a_raw, paid AS b_raw,
             {", ".join(f"CASE WHEN s_{c} > 0 THEN ({c} - m_{c}) / s_{c} ELSE 0 END AS z_{c}" for c in COLS)}
      FROM rows JOIN st USING (seed))"""


def _gd_ctes(rate: str = "0.1") -> str:
    feats = ", ".join(f"z_{f}" for f in FEATURES)
    multi_terms = ", ".join(
        f"m.w[{j + 1}] - {rate} * avg(2 * (list_dot_product(m.w, [1.0, {feats}]) - z.z_total_interactions)"
        f" * ([1.0, {feats}])[{j + 1}])" for j in range(8))
    return f"""
ul AS (SELECT seed, split, feature, x, z_total_interactions AS y FROM z
       UNPIVOT (x FOR feature IN ({feats}))),
uni(seed, feature, i, w, b) AS (
  SELECT DISTINCT seed, feature, 0, 1.0::DOUBLE, 1.0::DOUBLE FROM ul
  UNION ALL
  SELECT g.seed, g.feature, g.i + 1,
         g.w - {rate} * avg(2 * (g.w * l.x + g.b - l.y) * l.x),
         g.b - {rate} * avg(2 * (g.w * l.x + g.b - l.y))
  FROM uni g JOIN ul l ON l.seed = g.seed AND l.feature = g.feature AND l.split = 'train'
  WHERE g.i < 300 GROUP BY g.seed, g.feature, g.i, g.w, g.b),
multi(seed, i, w) AS (
  SELECT DISTINCT seed, 0, [1.0, 1.0, 1.0, 1.0, 1.0, 1.0, 1.0, 1.0]::DOUBLE[] FROM z
  UNION ALL
  SELECT m.seed, m.i + 1, [{multi_terms}]
  FROM multi m JOIN z ON z.seed = m.seed AND z.split = 'train'
  WHERE m.i < 300 GROUP BY m.seed, m.i, m.w),
bil(seed, i, p1, p2, p3, p4) AS (
  SELECT DISTINCT seed, 0, 1.0::DOUBLE, 1.0::DOUBLE, 1.0::DOUBLE, 1.0::DOUBLE FROM z
  UNION ALL
  SELECT g.seed, g.i + 1,
    g.p1 - {rate} * avg(2 * ((g.p1 * z_category + g.p2) * (g.p3 * z_paid + g.p4) - z_total_interactions) * z_category * (g.p3 * z_paid + g.p4)),
    g.p2 - {rate} * avg(2 * ((g.p1 * z_category + g.p2) * (g.p3 * z_paid + g.p4) - z_total_interactions) * (g.p3 * z_paid + g.p4)),
    g.p3 - {rate} * avg(2 * ((g.p1 * z_category + g.p2) * (g.p3 * z_paid + g.p4) - z_total_interactions) * (g.p1 * z_category + g.p2) * z_paid),
    g.p4 - {rate} * avg(2 * ((g.p1 * z_category + g.p2) * (g.p3 * z_paid + g.p4) - z_total_interactions) * (g.p1 * z_category + g.p2))
  FROM bil g JOIN z ON z.seed = g.seed AND z.split = 'train'
  WHERE g.i < 300 GROUP BY g.seed, g.i, g.p1, g.p2, g.p3, g.p4),
uni_f AS (SELECT * FROM uni WHERE i = 300),
multi_f AS (SELECT * FROM multi WHERE i = 300),
bil_f AS (SELECT * FROM bil WHERE i = 300),
preds AS (
  SELECT z.seed, z.split, z.post_id, z.y_raw, 'univariate' AS model,
         m_total_interactions + s_total_interactions * (u.w * z.z_page_total_likes + u.b) AS pred
  FROM z JOIN uni_f u ON u.seed = z.seed AND u.feature = 'z_page_total_likes' JOIN st ON st.seed = z.seed
  UNION ALL
  SELECT z.seed, z.split, z.post_id, z.y_raw, 'multilinear',
         m_total_interactions + s_total_interactions * list_dot_product(m.w, [1.0, {feats}])
  FROM z JOIN multi_f m ON m.seed = z.seed JOIN st ON st.seed = z.seed
  UNION ALL
  SELECT z.seed, z.split, z.post_id, z.y_raw, 'bilinear',
         m_total_interactions + s_total_interactions * (b.p1 * z_category + b.p2) * (b.p3 * z_paid + b.p4)
  FROM z JOIN bil_f b ON b.seed = z.seed JOIN st ON st.seed = z.seed)"""


PREFIX = f"WITH RECURSIVE {CLEAN_POSTS_CTE}, {MODELLING_CTE}"

POST_ENGAGEMENT_REGRESSION_SQL = f"""{PREFIX}, {_seeded_rows("[42]")}, {_gd_ctes()}
SELECT model, count(*) FILTER (WHERE split = 'train') AS n_train, count(*) FILTER (WHERE split = 'test') AS n_test,
       avg(pow(pred - y_raw, 2)) FILTER (WHERE split = 'train') AS train_mse,
       avg(pow(pred - y_raw, 2)) FILTER (WHERE split = 'test') AS test_mse
FROM preds GROUP BY model"""

COMPARE_REGRESSIONS_SQL = f"""{PREFIX}, {_seeded_rows("[45, 21, 2025]")}, {_gd_ctes()}
SELECT seed::INT AS seed, model, count(*) FILTER (WHERE split = 'train') AS n_train,
       count(*) FILTER (WHERE split = 'test') AS n_test,
       avg(pow(pred - y_raw, 2)) FILTER (WHERE split = 'test') AS test_mse
FROM preds GROUP BY seed, model"""

REGRESSION_PREDICTIONS_SQL = f"""{PREFIX}, {_seeded_rows("[42]")}, {_gd_ctes()}
SELECT post_id, model, y_raw AS actual, pred AS predicted, y_raw - pred AS residual
FROM preds WHERE split = 'test'"""

UNIVARIATE_FITS_SQL = f"""{PREFIX}, {_seeded_rows("[42]")}, {_gd_ctes()},
lines AS (
  SELECT substr(u.feature, 3) AS feature, u.w, u.b FROM uni_f u),
longst AS (
  SELECT * FROM (SELECT {", ".join(f"m_{c} AS {c}" for c in FEATURES)} FROM st)
  UNPIVOT (m FOR feature IN ({", ".join(FEATURES)}))),
longsd AS (
  SELECT * FROM (SELECT {", ".join(f"s_{c} AS {c}" for c in FEATURES)} FROM st)
  UNPIVOT (s FOR feature IN ({", ".join(FEATURES)}))),
raw AS (
  SELECT l.feature, l.w * st.s_total_interactions / sd.s AS slope,
         st.m_total_interactions + st.s_total_interactions * l.b - l.w * st.s_total_interactions / sd.s * mn.m AS intercept
  FROM lines l JOIN longst mn USING (feature) JOIN longsd sd USING (feature), st),
tr AS (SELECT post_id, {", ".join(COLS)} FROM rows WHERE split = 'train')
SELECT raw.feature, slope, intercept,
  (SELECT avg(pow(intercept + slope * (CASE raw.feature {" ".join(f"WHEN '{f}' THEN tr.{f}" for f in FEATURES)} END)
                  - tr.total_interactions, 2)) FROM tr) AS train_mse
FROM raw"""

MULTILINEAR_FIT_SQL = f"""{PREFIX}, {_seeded_rows("[42]")}, {_gd_ctes()},
terms AS (
  SELECT 'intercept' AS term, 0 AS j UNION ALL
  {" UNION ALL ".join(f"SELECT '{f}', {j + 1}" for j, f in enumerate(FEATURES))}),
coef AS (
  SELECT t.term, m.w[t.j + 1] AS weight_z,
    CASE t.term {" ".join(f"WHEN '{f}' THEN m.w[{j + 2}] * s_total_interactions / s_{f}" for j, f in enumerate(FEATURES))} END AS c
  FROM terms t, multi_f m, st)
SELECT term, weight_z,
  CASE WHEN term = 'intercept' THEN
    (SELECT m_total_interactions + s_total_interactions * (SELECT w[1] FROM multi_f)
            - {" - ".join(f"(SELECT c FROM coef WHERE term = '{f}') * m_{f}" for f in FEATURES)} FROM st)
  ELSE c END AS coefficient
FROM coef"""

BILINEAR_FIT_SQL = f"""{PREFIX}, {_seeded_rows("[42]")}, {_gd_ctes()},
t AS (SELECT p1 * p3 AS t1, p1 * p4 AS t2, p2 * p3 AS t3, p2 * p4 AS t4,
             m_category AS ma, s_category AS sa, m_paid AS mb, s_paid AS sb,
             m_total_interactions AS my, s_total_interactions AS sy FROM bil_f, st)
SELECT 'category*paid' AS term, sy * t1 / (sa * sb) AS coefficient FROM t UNION ALL
SELECT 'category', sy * (-t1 * mb / (sa * sb) + t2 / sa) FROM t UNION ALL
SELECT 'paid', sy * (-t1 * ma / (sa * sb) + t3 / sb) FROM t UNION ALL
SELECT 'intercept', my + sy * (t1 * ma * mb / (sa * sb) - t2 * ma / sa - t3 * mb / sb + t4) FROM t"""

THRESHOLD_ACCURACY_SQL = f"""{PREFIX}, {_seeded_rows("[42]")}, {_gd_ctes()},
te AS (SELECT * FROM preds WHERE split = 'test'),
s AS (SELECT stddev_samp(y_raw) AS s FROM te WHERE model = 'univariate'),
t AS (SELECT unnest([0.25, 0.5, 1.0]) AS threshold)
SELECT model, threshold,
       avg(CASE WHEN pred IS NOT NULL AND NOT isnan(pred) AND abs(pred - y_raw) <= threshold * s THEN 1.0 ELSE 0.0 END) AS accuracy
FROM te, s, t GROUP BY model, threshold"""

REGRESSION_QUANTILE_REPORT_SQL = f"""{PREFIX}, {_seeded_rows("[42]")}, {_gd_ctes()},
te AS (SELECT * FROM preds WHERE split = 'test'),
q AS (SELECT list_sort(list_distinct(quantile_cont(y_raw, [0, 0.2, 0.4, 0.6, 0.8, 1.0]))) AS e
      FROM te WHERE model = 'univariate'),
b AS (SELECT te.*, (1 + len(list_filter(e[2:len(e) - 1], lambda x: x < y_raw)))::INT AS bin FROM te, q),
l AS (SELECT model, bin, 'actual' AS variable, y_raw AS v FROM b UNION ALL
      SELECT model, bin, 'predicted', pred FROM b),
qs AS (SELECT model, bin, variable, count(*) AS rows, quantile_cont(v, 0.25) AS q1,
              quantile_cont(v, 0.5) AS median, quantile_cont(v, 0.75) AS q3
       FROM l GROUP BY ALL)
SELECT qs.model, qs.bin, qs.variable, rows, q1, median, q3,
  min(v) FILTER (WHERE v >= q1 - 1.5 * (q3 - q1) AND v <= q3 + 1.5 * (q3 - q1)) AS whisker_low,
  max(v) FILTER (WHERE v >= q1 - 1.5 * (q3 - q1) AND v <= q3 + 1.5 * (q3 - q1)) AS whisker_high,
  count(*) FILTER (WHERE v < q1 - 1.5 * (q3 - q1) OR v > q3 + 1.5 * (q3 - q1)) AS outliers
FROM qs JOIN l USING (model, bin, variable)
GROUP BY qs.model, qs.bin, qs.variable, rows, q1, median, q3"""

_FEATS_Z = ", ".join(f"z_{f}" for f in FEATURES)

LEARNING_RATE_SWEEP_SQL = f"""{PREFIX}, {_seeded_rows("[42]")},
ul AS (SELECT seed, split, feature, x, z_total_interactions AS y FROM z
       UNPIVOT (x FOR feature IN ({_FEATS_Z}))),
rates AS (SELECT unnest([0.05, 0.1, 0.2, 0.5])::DOUBLE AS rate),
sweep(feature, rate, i, w, b) AS (
  SELECT DISTINCT feature, rate, 0, 1.0::DOUBLE, 1.0::DOUBLE FROM ul, rates
  UNION ALL
  SELECT g.feature, g.rate, g.i + 1,
         g.w - g.rate * avg(2 * (g.w * l.x + g.b - l.y) * l.x),
         g.b - g.rate * avg(2 * (g.w * l.x + g.b - l.y))
  FROM sweep g JOIN ul l ON l.feature = g.feature AND l.split = 'train'
  WHERE g.i < 300 GROUP BY g.feature, g.rate, g.i, g.w, g.b)
SELECT substr(feature, 3) AS feature, rate,
       (SELECT pow(s_total_interactions, 2) FROM st) * avg(pow(w * x + b - y, 2)) AS train_mse
FROM sweep JOIN ul USING (feature) WHERE i = 300 AND split = 'train' GROUP BY feature, rate"""

COEFFICIENT_STABILITY_SQL = f"""{PREFIX}, {_seeded_rows("[42]")},
st2 AS (SELECT split, {", ".join(f"avg({c}) AS m_{c}, stddev_samp({c}) AS s_{c}" for c in COLS)}
        FROM rows GROUP BY split),
z2 AS (SELECT rows.split, {", ".join(f"CASE WHEN s_{c} > 0 THEN ({c} - m_{c}) / s_{c} ELSE 0 END AS z_{c}" for c in COLS)}
       FROM rows JOIN st2 USING (split)),
multi2(split, i, w) AS (
  SELECT DISTINCT split, 0, [1.0, 1.0, 1.0, 1.0, 1.0, 1.0, 1.0, 1.0]::DOUBLE[] FROM z2
  UNION ALL
  SELECT m.split, m.i + 1, [{", ".join(
      f"m.w[{j + 1}] - 0.1 * avg(2 * (list_dot_product(m.w, [1.0, {_FEATS_Z}]) - z2.z_total_interactions)"
      f" * ([1.0, {_FEATS_Z}])[{j + 1}])" for j in range(8))}]
  FROM multi2 m JOIN z2 ON z2.split = m.split
  WHERE m.i < 300 GROUP BY m.split, m.i, m.w),
coef AS (
  SELECT m.split, {", ".join(f"m.w[{j + 2}] * s_total_interactions / s_{f} AS {f}" for j, f in enumerate(FEATURES))},
         m_total_interactions + s_total_interactions * m.w[1]
           - {" - ".join(f"m.w[{j + 2}] * s_total_interactions / s_{f} * m_{f}" for j, f in enumerate(FEATURES))} AS intercept
  FROM multi2 m JOIN st2 USING (split) WHERE m.i = 300),
l AS (SELECT * FROM coef UNPIVOT (c FOR term IN (intercept, {", ".join(FEATURES)})))
SELECT a.term, a.c AS train_coefficient, b.c AS test_coefficient, b.c - a.c AS difference
FROM l a JOIN l b ON a.term = b.term AND a.split = 'train' AND b.split = 'test'"""


def _fmt(x: str) -> str:
    return f"CASE WHEN round({x}, 4) = 0 THEN '0.0000' ELSE printf('%.4f', round({x}, 4)) END"


REGRESSION_EQUATIONS_SQL = f"""{PREFIX}, {_seeded_rows("[42]")}, {_gd_ctes()},
u AS (SELECT w * s_total_interactions / s_page_total_likes AS slope,
             m_total_interactions + s_total_interactions * b
               - w * s_total_interactions / s_page_total_likes * m_page_total_likes AS intercept
      FROM uni_f, st WHERE feature = 'z_page_total_likes'),
mc AS (SELECT {", ".join(f"w[{j + 2}] * s_total_interactions / s_{f} AS {f}" for j, f in enumerate(FEATURES))},
              m_total_interactions + s_total_interactions * w[1]
                - {" - ".join(f"w[{j + 2}] * s_total_interactions / s_{f} * m_{f}" for j, f in enumerate(FEATURES))} AS intercept
       FROM multi_f, st),
t AS (SELECT p1 * p3 AS t1, p1 * p4 AS t2, p2 * p3 AS t3, p2 * p4 AS t4,
             m_category AS ma, s_category AS sa, m_paid AS mb, s_paid AS sb,
             m_total_interactions AS my, s_total_interactions AS sy FROM bil_f, st),
bc AS (SELECT sy * t1 / (sa * sb) AS ab, sy * (-t1 * mb / (sa * sb) + t2 / sa) AS a,
              sy * (-t1 * ma / (sa * sb) + t3 / sb) AS b,
              my + sy * (t1 * ma * mb / (sa * sb) - t2 * ma / sa - t3 * mb / sb + t4) AS c FROM t)
SELECT 'univariate' AS model, 'y_pred = ' || {_fmt("slope")} || '*page_total_likes + ' || {_fmt("intercept")} AS equation FROM u
UNION ALL
SELECT 'multilinear', 'y_pred = ' || {" || ' + ' || ".join(f"{_fmt(f)} || '*{f}'" for f in FEATURES)} || ' + ' || {_fmt("intercept")} FROM mc
UNION ALL
SELECT 'bilinear', 'y_pred = ' || {_fmt("ab")} || '*category*paid + ' || {_fmt("a")} || '*category + '
       || {_fmt("b")} || '*paid + ' || {_fmt("c")} FROM bc"""
