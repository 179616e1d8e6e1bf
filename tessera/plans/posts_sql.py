"""Reference SQL (DuckDB dialect) stating what the post jobs return.

Each constant reads the raw ``posts`` table and recomputes one job's result
in plain SQL; the test suite runs it in DuckDB and compares.
"""

CLEAN_POSTS_CTE = """
latest AS (
  SELECT * FROM (SELECT DISTINCT * FROM posts)
  QUALIFY row_number() OVER (PARTITION BY post_id ORDER BY fetched_at DESC) = 1
),
checked AS (
  SELECT *,
    CASE
      WHEN type IS NOT NULL AND type NOT BETWEEN 0 AND 3 THEN 'type'
      WHEN category IS NOT NULL AND category NOT BETWEEN 1 AND 3 THEN 'category'
      WHEN post_month IS NOT NULL AND post_month NOT BETWEEN 1 AND 12 THEN 'post_month'
      WHEN post_weekday IS NOT NULL AND post_weekday NOT BETWEEN 1 AND 7 THEN 'post_weekday'
      WHEN post_hour IS NOT NULL AND post_hour NOT BETWEEN 0 AND 23 THEN 'post_hour'
      WHEN paid IS NOT NULL AND paid NOT IN (0.0, 1.0) THEN 'paid'
      WHEN page_total_likes IS NOT NULL AND page_total_likes < 0 THEN 'page_total_likes'
      WHEN total_reach IS NOT NULL AND total_reach < 0 THEN 'total_reach'
      WHEN total_interactions IS NOT NULL AND total_interactions < 0 THEN 'total_interactions'
    END AS fail_column
  FROM latest
),
clean AS (
  SELECT post_id, page_id, page_total_likes, type, category, post_month, post_weekday,
         post_hour, paid, total_reach, total_interactions, fetched_at
  FROM checked WHERE fail_column IS NULL
)"""

INGESTED_POSTS_SQL = f"WITH {CLEAN_POSTS_CTE} SELECT * FROM clean"

QUARANTINED_POSTS_SQL = f"""WITH {CLEAN_POSTS_CTE}
SELECT post_id, fetched_at, fail_column AS "column",
  CASE fail_column
    WHEN 'type' THEN type::DOUBLE WHEN 'category' THEN category::DOUBLE
    WHEN 'post_month' THEN post_month::DOUBLE WHEN 'post_weekday' THEN post_weekday::DOUBLE
    WHEN 'post_hour' THEN post_hour::DOUBLE WHEN 'paid' THEN paid
    WHEN 'page_total_likes' THEN page_total_likes::DOUBLE
    WHEN 'total_reach' THEN total_reach::DOUBLE
    ELSE total_interactions::DOUBLE END AS value
FROM checked WHERE fail_column IS NOT NULL"""

CLIP_STEPS_CTE = """
vals AS (SELECT *, total_interactions::DOUBLE AS v FROM clean WHERE total_interactions IS NOT NULL),
steps(i, lo, hi, c_prev, done) AS (
  SELECT 0, '-infinity'::DOUBLE, 'infinity'::DOUBLE, NULL::BIGINT, false
  UNION ALL
  SELECT s.i + 1,
         greatest(s.lo, avg(v.v) - 3 * stddev_samp(v.v)),
         least(s.hi, avg(v.v) + 3 * stddev_samp(v.v)),
         count(*),
         coalesce(count(*) = s.c_prev, false) OR stddev_samp(v.v) IS NULL
  FROM steps s JOIN vals v ON v.v BETWEEN s.lo AND s.hi
  WHERE NOT s.done AND s.i < 1000
  GROUP BY s.i, s.lo, s.hi, s.c_prev
),
final_bounds AS (SELECT lo, hi FROM steps ORDER BY i DESC LIMIT 1),
clip_rounds AS (SELECT (count(DISTINCT c_prev) - 1)::INT AS rounds FROM steps WHERE i >= 1),
kept AS (SELECT vals.* FROM vals, final_bounds WHERE v BETWEEN lo AND hi)"""

SIGMA_CLIPPED_INTERACTIONS_SQL = f"""WITH RECURSIVE {CLEAN_POSTS_CTE}, {CLIP_STEPS_CTE}
SELECT post_id, total_interactions, rounds FROM kept, clip_rounds"""

RARE_CODES_EXCLUDED_SQL = f"""WITH {CLEAN_POSTS_CTE}
SELECT * FROM clean
WHERE coalesce(post_hour NOT IN (1, 15, 16, 17, 18, 19, 20, 22, 23), true)
  AND coalesce(type <> 3, true)"""

RARE_CATEGORIES_DROPPED_SQL = f"""WITH {CLEAN_POSTS_CTE},
n AS (SELECT count(*) AS n FROM clean),
rare AS (
  SELECT feature, value FROM (
    SELECT 'type' AS feature, type AS value FROM clean UNION ALL
    SELECT 'category', category FROM clean UNION ALL
    SELECT 'post_month', post_month FROM clean UNION ALL
    SELECT 'post_weekday', post_weekday FROM clean UNION ALL
    SELECT 'post_hour', post_hour FROM clean)
  WHERE value IS NOT NULL GROUP BY feature, value
  HAVING count(*) < 0.01 * (SELECT n FROM n))
SELECT * FROM clean c WHERE NOT EXISTS (
  SELECT 1 FROM rare r WHERE (r.feature = 'type' AND r.value = c.type)
    OR (r.feature = 'category' AND r.value = c.category)
    OR (r.feature = 'post_month' AND r.value = c.post_month)
    OR (r.feature = 'post_weekday' AND r.value = c.post_weekday)
    OR (r.feature = 'post_hour' AND r.value = c.post_hour))"""

ATTRIBUTE_LONG = """
SELECT 'type' AS feature, type::DOUBLE AS value, total_interactions AS y FROM {src} UNION ALL
SELECT 'category', category::DOUBLE, total_interactions FROM {src} UNION ALL
SELECT 'post_month', post_month::DOUBLE, total_interactions FROM {src} UNION ALL
SELECT 'post_weekday', post_weekday::DOUBLE, total_interactions FROM {src} UNION ALL
SELECT 'post_hour', post_hour::DOUBLE, total_interactions FROM {src} UNION ALL
SELECT 'paid', paid, total_interactions FROM {src}"""

ENGAGEMENT_BY_ATTRIBUTE_SQL = f"""WITH RECURSIVE {CLEAN_POSTS_CTE}, {CLIP_STEPS_CTE}
SELECT feature, value, count(*) AS rows, avg(y) AS mean, stddev_samp(y) AS stddev
FROM ({ATTRIBUTE_LONG.format(src="kept")}) GROUP BY feature, value"""

POST_VALUE_COUNTS_SQL = f"""WITH {CLEAN_POSTS_CTE}
SELECT feature, value, count(*) AS count
FROM ({ATTRIBUTE_LONG.format(src="clean")}) GROUP BY feature, value"""

SEED42_SPLIT_SQL = f"""WITH {CLEAN_POSTS_CTE},
h AS (SELECT post_id, ('0x' || substr(md5('42:' || post_id::VARCHAR), 1, 13))::BIGINT AS u FROM clean),
r AS (SELECT post_id, row_number() OVER (ORDER BY u, post_id) AS rk, count(*) OVER () AS n FROM h)
SELECT post_id, CASE WHEN rk <= floor(4 * n / 5) THEN 'train' ELSE 'test' END AS split FROM r"""

POST_FEATURE_VECTORS_SQL = f"""WITH {CLEAN_POSTS_CTE}
SELECT post_id,
  [1.0, page_total_likes::DOUBLE, type::DOUBLE, category::DOUBLE, post_month::DOUBLE,
   post_weekday::DOUBLE, post_hour::DOUBLE, paid::DOUBLE] AS features,
  total_interactions::DOUBLE AS target
FROM clean
WHERE page_total_likes IS NOT NULL AND type IS NOT NULL AND category IS NOT NULL
  AND post_month IS NOT NULL AND post_weekday IS NOT NULL AND post_hour IS NOT NULL
  AND paid IS NOT NULL AND total_interactions IS NOT NULL"""

QUINTILES_CTE = """
q AS (SELECT list_sort(list_distinct(quantile_cont(total_interactions::DOUBLE, [0, 0.2, 0.4, 0.6, 0.8, 1.0]))) AS e
      FROM clean WHERE total_interactions IS NOT NULL),
binned AS (
  SELECT post_id, total_interactions,
    (1 + len(list_filter(e[2:len(e) - 1], lambda x: x < total_interactions)))::INT AS bin
  FROM clean, q WHERE total_interactions IS NOT NULL)"""

INTERACTION_QUINTILES_SQL = f"""WITH {CLEAN_POSTS_CTE}, {QUINTILES_CTE}
SELECT post_id, total_interactions, bin FROM binned"""

QUINTILE_SUMMARY_SQL = f"""WITH {CLEAN_POSTS_CTE}, {QUINTILES_CTE}
SELECT bin, count(*) AS rows, min(total_interactions) AS min, max(total_interactions) AS max
FROM binned GROUP BY bin"""

NUMERIC_LONG = """
SELECT 'page_total_likes' AS col, page_total_likes::DOUBLE AS v FROM clean UNION ALL
SELECT 'type', type::DOUBLE FROM clean UNION ALL
SELECT 'category', category::DOUBLE FROM clean UNION ALL
SELECT 'post_month', post_month::DOUBLE FROM clean UNION ALL
SELECT 'post_weekday', post_weekday::DOUBLE FROM clean UNION ALL
SELECT 'post_hour', post_hour::DOUBLE FROM clean UNION ALL
SELECT 'paid', paid FROM clean UNION ALL
SELECT 'total_reach', total_reach::DOUBLE FROM clean UNION ALL
SELECT 'total_interactions', total_interactions::DOUBLE FROM clean"""

POST_PROFILE_SQL = f"""WITH {CLEAN_POSTS_CTE}
SELECT col AS "column", count(*) AS rows, count(v) AS non_null, min(v) AS min, max(v) AS max,
       avg(v) AS mean, stddev_samp(v) AS stddev
FROM ({NUMERIC_LONG}) GROUP BY col"""

POST_CORRELATIONS_SQL = f"""WITH {CLEAN_POSTS_CTE},
w AS (SELECT row_number() OVER () AS rid, * FROM clean),
l AS (SELECT rid, col, v FROM ({NUMERIC_LONG.replace("FROM clean", "FROM w").replace("SELECT '", "SELECT rid, '")})),
pairs AS (
  SELECT a.col AS col_a, b.col AS col_b, count(*) AS n,
         regr_sxy(a.v, b.v) AS sxy, regr_sxx(a.v, b.v) AS sbb, regr_syy(a.v, b.v) AS saa
  FROM l a JOIN l b ON a.rid = b.rid
  WHERE a.v IS NOT NULL AND b.v IS NOT NULL
  GROUP BY a.col, b.col),
cols AS (SELECT DISTINCT col FROM l)
SELECT c1.col AS col_a, c2.col AS col_b, coalesce(p.n, 0) AS n,
  CASE WHEN p.n >= 2 AND p.saa > 0 AND p.sbb > 0 THEN
    CASE WHEN c1.col = c2.col THEN 1.0 ELSE greatest(-1.0, least(1.0, p.sxy / sqrt(p.saa * p.sbb))) END
  END AS corr
FROM cols c1 CROSS JOIN cols c2 LEFT JOIN pairs p ON p.col_a = c1.col AND p.col_b = c2.col"""

INTERACTION_HISTOGRAM_SQL = f"""WITH {CLEAN_POSTS_CTE},
l AS (SELECT 'total_interactions' AS col, total_interactions::DOUBLE AS v FROM clean UNION ALL
      SELECT 'total_reach', total_reach::DOUBLE FROM clean),
s AS (SELECT col, min(v) AS lo, max(v) AS hi, (max(v) - min(v)) / 30.0 AS w FROM l
      WHERE v IS NOT NULL GROUP BY col),
b AS (SELECT l.col, CASE WHEN s.w = 0 THEN 1
                         ELSE least(greatest(floor((v - lo) / w)::INT + 1, 1), 30) END AS bin
      FROM l JOIN s USING (col) WHERE v IS NOT NULL),
c AS (SELECT col, bin, count(*) AS count FROM b GROUP BY col, bin),
g AS (SELECT col, lo, w, range::INT AS bin FROM s, range(1, 31))
SELECT g.col AS "column", g.bin, lo + (g.bin - 1) * w AS lower, lo + g.bin * w AS upper,
       coalesce(c.count, 0) AS count
FROM g LEFT JOIN c USING (col, bin)"""

INTERACTION_DENSITY_SQL = f"""WITH {CLEAN_POSTS_CTE},
x AS (SELECT total_interactions::DOUBLE AS v FROM clean WHERE total_interactions IS NOT NULL),
s AS (SELECT count(*) AS n, stddev_samp(v) * pow(count(*), -0.2) AS h, min(v) AS lo, max(v) AS hi
      FROM x HAVING count(*) >= 2 AND stddev_samp(v) > 0),
g AS (SELECT range::INT AS index, lo - 3 * h + range * (hi - lo + 6 * h) / 199 AS gx, n, h
      FROM s, range(0, 200))
SELECT index, gx AS x, sum(exp(-0.5 * pow((gx - v) / h, 2))) / (n * h * sqrt(2 * pi())) AS density
FROM g, x GROUP BY index, gx, n, h"""

FEATURE_TARGET_BINS_SQL = f"""WITH {CLEAN_POSTS_CTE},
l AS (
  SELECT 'page_total_likes' AS feature, page_total_likes::DOUBLE AS x, total_interactions::DOUBLE AS y FROM clean UNION ALL
  SELECT 'type', type, total_interactions FROM clean UNION ALL
  SELECT 'category', category, total_interactions FROM clean UNION ALL
  SELECT 'post_month', post_month, total_interactions FROM clean UNION ALL
  SELECT 'post_weekday', post_weekday, total_interactions FROM clean UNION ALL
  SELECT 'post_hour', post_hour, total_interactions FROM clean UNION ALL
  SELECT 'paid', paid, total_interactions FROM clean),
c AS (SELECT * FROM l WHERE x IS NOT NULL AND y IS NOT NULL),
s AS (SELECT feature, min(x) AS xlo, (max(x) - min(x)) / 20.0 AS xw,
             min(y) AS ylo, (max(y) - min(y)) / 20.0 AS yw FROM c GROUP BY feature)
SELECT feature,
  CASE WHEN xw = 0 THEN 1 ELSE least(greatest(floor((x - xlo) / xw)::INT + 1, 1), 20) END AS x_bin,
  CASE WHEN yw = 0 THEN 1 ELSE least(greatest(floor((y - ylo) / yw)::INT + 1, 1), 20) END AS y_bin,
  count(*) AS count
FROM c JOIN s USING (feature) GROUP BY ALL"""

MODELLING_CTE = """
complete AS (
  SELECT * FROM clean WHERE page_total_likes IS NOT NULL AND type IS NOT NULL
    AND category IS NOT NULL AND post_month IS NOT NULL AND post_weekday IS NOT NULL
    AND post_hour IS NOT NULL AND paid IS NOT NULL AND total_interactions IS NOT NULL),
vals AS (SELECT *, total_interactions::DOUBLE AS v FROM complete),
steps(i, lo, hi, c_prev, done) AS (
  SELECT 0, '-infinity'::DOUBLE, 'infinity'::DOUBLE, NULL::BIGINT, false
  UNION ALL
  SELECT s.i + 1,
         greatest(s.lo, avg(v.v) - 3 * stddev_samp(v.v)),
         least(s.hi, avg(v.v) + 3 * stddev_samp(v.v)),
         count(*),
         coalesce(count(*) = s.c_prev, false) OR stddev_samp(v.v) IS NULL
  FROM steps s JOIN vals v ON v.v BETWEEN s.lo AND s.hi
  WHERE NOT s.done AND s.i < 1000
  GROUP BY s.i, s.lo, s.hi, s.c_prev
),
final_bounds AS (SELECT lo, hi FROM steps ORDER BY i DESC LIMIT 1),
clipped AS (SELECT vals.* FROM vals, final_bounds WHERE v BETWEEN lo AND hi),
excluded AS (SELECT * FROM clipped
             WHERE post_hour NOT IN (1, 15, 16, 17, 18, 19, 20, 22, 23) AND type <> 3)"""

REPEATED_HOLDOUT_SQL = f"""WITH RECURSIVE {CLEAN_POSTS_CTE}, {MODELLING_CTE},
h AS (SELECT post_id, seed,
        ('0x' || substr(md5(seed::VARCHAR || ':' || post_id::VARCHAR), 1, 13))::BIGINT AS u
      FROM excluded, (SELECT unnest([45, 21, 2025]) AS seed)),
r AS (SELECT *, row_number() OVER (PARTITION BY seed ORDER BY u, post_id) AS rk,
             count(*) OVER (PARTITION BY seed) AS n FROM h)
SELECT post_id, seed::INT AS seed, CASE WHEN rk <= floor(4 * n / 5) THEN 'train' ELSE 'test' END AS split
FROM r"""

SPLIT42_CTE = """
h AS (SELECT *, ('0x' || substr(md5('42:' || post_id::VARCHAR), 1, 13))::BIGINT AS u FROM excluded),
r AS (SELECT *, row_number() OVER (ORDER BY u, post_id) AS rk, count(*) OVER () AS n FROM h),
split AS (SELECT *, CASE WHEN rk <= floor(4 * n / 5) THEN 'train' ELSE 'test' END AS split FROM r)"""

MODEL_LONG = """
SELECT {k} 'page_total_likes' AS col, page_total_likes::DOUBLE AS v FROM {src} UNION ALL
SELECT {k} 'type', type::DOUBLE FROM {src} UNION ALL
SELECT {k} 'category', category::DOUBLE FROM {src} UNION ALL
SELECT {k} 'post_month', post_month::DOUBLE FROM {src} UNION ALL
SELECT {k} 'post_weekday', post_weekday::DOUBLE FROM {src} UNION ALL
SELECT {k} 'post_hour', post_hour::DOUBLE FROM {src} UNION ALL
SELECT {k} 'paid', paid FROM {src} UNION ALL
SELECT {k} 'total_interactions', total_interactions::DOUBLE FROM {src}"""

STANDARDIZED_POST_FEATURES_SQL = f"""WITH RECURSIVE {CLEAN_POSTS_CTE}, {MODELLING_CTE}, {SPLIT42_CTE},
l AS ({MODEL_LONG.format(k="post_id, split,", src="split")}),
st AS (SELECT col, avg(v) AS m, stddev_samp(v) AS s FROM l WHERE split = 'train' GROUP BY col)
SELECT post_id, split, col AS "column", CASE WHEN s > 0 THEN (v - m) / s END AS z
FROM l JOIN st USING (col)"""

CLEANING_STAGE_SUMMARY_SQL = f"""WITH RECURSIVE {CLEAN_POSTS_CTE}, {MODELLING_CTE}, {SPLIT42_CTE},
staged AS (
  SELECT 'complete' AS stage, * FROM vals UNION ALL
  SELECT 'clipped', * FROM clipped UNION ALL
  SELECT 'excluded', * FROM excluded UNION ALL
  SELECT split, * EXCLUDE (u, rk, n, split) FROM split),
l AS ({MODEL_LONG.format(k="stage,", src="staged")})
SELECT stage, col AS "column", count(*) AS rows, avg(v) AS mean, stddev_samp(v) AS stddev
FROM l GROUP BY stage, col"""

PAGE_ENGAGEMENT_SUMMARY_SQL = f"""WITH {CLEAN_POSTS_CTE}
SELECT page_id, count(*) AS posts, count(*) FILTER (WHERE paid = 1.0) AS paid_posts,
       avg(total_interactions::DOUBLE) AS mean_interactions,
       stddev_samp(total_interactions::DOUBLE) AS stddev_interactions,
       max(total_interactions) AS max_interactions
FROM clean GROUP BY page_id"""
