"""Reference SQL (DuckDB dialect) stating what the evaluation jobs return."""

JUDGED_CTE = """
u AS (SELECT DISTINCT * FROM image_logits),
truth AS (SELECT f.file_id, c.label FROM xray_files f
          JOIN image_classes c ON c.folder = split_part(f.path, '/', 1)),
j0 AS (SELECT u.*, t.label,
         logits IS NOT NULL AND len(logits) > 0
           AND NOT list_bool_or(list_transform(logits, lambda x: isnan(x))) AS usable
       FROM u JOIN truth t USING (file_id)),
judged AS (
  SELECT *,
    CASE WHEN model = 'cnn_multiclass' THEN label WHEN label = 0 THEN 0 ELSE 1 END AS truth,
    CASE WHEN NOT usable THEN NULL
         WHEN model = 'cnn_multiclass' THEN (list_position(logits, list_max(logits)) - 1)::INT
         WHEN logits[1] > 0 THEN 1 ELSE 0 END AS prediction
  FROM j0)"""

BINARY = "('linear', 'cnn', 'cnn_deep', 'svc_poly', 'svc_rbf')"

BINARY_DECISIONS_SQL = f"""WITH u AS (SELECT DISTINCT * FROM image_logits),
v AS (SELECT *, logits IS NOT NULL AND len(logits) > 0
                  AND NOT list_bool_or(list_transform(logits, lambda x: isnan(x))) AS ok
      FROM u WHERE model IN {BINARY})
SELECT score_id, file_id, model, seed, split,
  CASE WHEN ok THEN CASE WHEN logits[1] >= 0 THEN 1 / (1 + exp(-logits[1]))
                         ELSE exp(logits[1]) / (1 + exp(logits[1])) END END AS probability,
  CASE WHEN ok THEN CASE WHEN logits[1] > 0 THEN 1 ELSE 0 END END AS prediction
FROM v"""

MULTICLASS_DECISIONS_SQL = """WITH u AS (SELECT DISTINCT * FROM image_logits),
v AS (SELECT *, logits IS NOT NULL AND len(logits) > 0
                  AND NOT list_bool_or(list_transform(logits, lambda x: isnan(x))) AS ok
      FROM u WHERE model = 'cnn_multiclass'),
e AS (SELECT *, list_transform(logits, lambda x: exp(x - list_max(logits))) AS ex FROM v)
SELECT score_id, file_id, seed, split,
  CASE WHEN ok THEN list_transform(ex, lambda x: x / list_sum(ex)) END AS probabilities,
  CASE WHEN ok THEN (list_position(logits, list_max(logits)) - 1)::INT END AS prediction
FROM e"""

CLASSIFICATION_ACCURACY_SQL = f"""WITH {JUDGED_CTE}
SELECT model, seed, split, count(*) FILTER (WHERE prediction = truth) AS correct,
       count(*) AS total, (count(*) FILTER (WHERE prediction = truth)) / count(*) AS accuracy
FROM judged GROUP BY model, seed, split"""

PRECISION_RECALL_F1_SQL = f"""WITH {JUDGED_CTE},
c AS (SELECT model, seed, split,
        count(*) FILTER (WHERE truth = 1 AND coalesce(prediction, 1 - truth) = 1) AS tp,
        count(*) FILTER (WHERE truth = 0 AND coalesce(prediction, 1 - truth) = 1) AS fp,
        count(*) FILTER (WHERE truth = 1 AND coalesce(prediction, 1 - truth) = 0) AS fn,
        count(*) FILTER (WHERE truth = 0 AND coalesce(prediction, 1 - truth) = 0) AS tn
      FROM judged WHERE model IN {BINARY} GROUP BY model, seed, split)
SELECT *, (tp + tn) / (tp + fp + fn + tn) AS accuracy,
  CASE WHEN tp + fp = 0 THEN 0.0 ELSE tp / (tp + fp) END AS precision,
  CASE WHEN tp + fn = 0 THEN 0.0 ELSE tp / (tp + fn) END AS recall,
  CASE WHEN 2 * tp + fp + fn = 0 THEN 0.0 ELSE 2 * tp / (2 * tp + fp + fn) END AS f1
FROM c"""

CONFUSION_CTE = f"""{JUDGED_CTE},
m AS (SELECT * FROM judged WHERE model = 'cnn_multiclass'),
cells AS (SELECT s.seed, s.split, l.label, p.predicted
          FROM (SELECT DISTINCT seed, split FROM m) s,
               (SELECT range::INT AS label FROM range(4)) l,
               (SELECT range::INT AS predicted FROM range(4)) p),
conf AS (SELECT cells.*, (SELECT count(*) FROM m WHERE m.seed = cells.seed AND m.split = cells.split
                            AND m.label = cells.label AND m.prediction = cells.predicted) AS count
         FROM cells)"""

CONFUSION_MATRIX_SQL = f"WITH {CONFUSION_CTE} SELECT * FROM conf"

DETECTION_RATE_SQL = f"""WITH {JUDGED_CTE}
SELECT model, seed, split, label, count(*) AS rows,
       avg(CASE WHEN prediction = truth THEN 1.0 ELSE 0.0 END) AS rate
FROM judged WHERE model IN {BINARY} GROUP BY ALL"""

BINARY_LOSS_CTE = f"""{JUDGED_CTE},
bl AS (SELECT *, greatest(logits[1], 0) - logits[1] * truth + ln(1 + exp(-abs(logits[1]))) AS log_loss,
         pow(CASE WHEN logits[1] >= 0 THEN 1 / (1 + exp(-logits[1]))
                  ELSE exp(logits[1]) / (1 + exp(logits[1])) END - truth, 2) AS brier
       FROM judged WHERE model IN {BINARY} AND usable)"""

BINARY_LOG_LOSS_SQL = f"""WITH {BINARY_LOSS_CTE}
SELECT model, seed, split, count(*) AS rows, avg(log_loss) AS log_loss FROM bl GROUP BY ALL"""

BRIER_LOSS_SQL = f"""WITH {BINARY_LOSS_CTE}
SELECT model, seed, split, count(*) AS rows, avg(brier) AS brier FROM bl GROUP BY ALL"""

MULTI_LOSS_CTE = """
ml AS (SELECT *, list_max(logits) + ln(list_sum(list_transform(logits, lambda x: exp(x - list_max(logits)))))
                 - logits[label + 1] AS loss
       FROM judged WHERE model = 'cnn_multiclass' AND usable AND len(logits) = 4)"""

MULTICLASS_CROSS_ENTROPY_SQL = f"""WITH {JUDGED_CTE}, {MULTI_LOSS_CTE}
SELECT seed, split, count(*) AS rows, avg(loss) AS cross_entropy FROM ml GROUP BY ALL"""

INFORMATION_CRITERIA_SQL = f"""WITH {BINARY_LOSS_CTE}, {MULTI_LOSS_CTE},
k AS (SELECT * FROM (VALUES ('linear', 4097), ('cnn', 35201), ('cnn_deep', 2190785),
                            ('cnn_multiclass', 84356)) t(model, k)),
l AS (SELECT model, seed, split, log_loss AS loss FROM bl UNION ALL
      SELECT model, seed, split, loss FROM ml),
s AS (SELECT model, seed, count(*) AS rows, sum(loss) AS nll FROM l WHERE split = 'train'
      GROUP BY model, seed)
SELECT s.model, seed, k::BIGINT AS k, rows, nll, 2 * k + 2 * nll AS aic, k * ln(rows) + 2 * nll AS bic
FROM s JOIN k USING (model)"""

AVERAGE_CTE = f"""prf AS ({PRECISION_RECALL_F1_SQL}),
lm AS (SELECT model, seed, split, 'accuracy' AS metric, accuracy AS value FROM prf UNION ALL
       SELECT model, seed, split, 'precision', precision FROM prf UNION ALL
       SELECT model, seed, split, 'recall', recall FROM prf UNION ALL
       SELECT model, seed, split, 'f1', f1 FROM prf),
avgm AS (SELECT model, split, metric, avg(value) AS value, count(DISTINCT seed)::INT AS seeds
         FROM lm GROUP BY ALL)"""

AVERAGE_METRICS_SQL = f"WITH {AVERAGE_CTE} SELECT * FROM avgm"

COMPARE_CLASSIFIERS_SQL = f"""WITH {AVERAGE_CTE},
w AS (SELECT model,
        max(value) FILTER (WHERE metric = 'accuracy') AS accuracy,
        max(value) FILTER (WHERE metric = 'precision') AS precision,
        max(value) FILTER (WHERE metric = 'recall') AS recall,
        max(value) FILTER (WHERE metric = 'f1') AS f1
      FROM avgm WHERE split = 'test' GROUP BY model),
r AS (SELECT *, row_number() OVER (ORDER BY recall DESC, accuracy DESC, model)::INT AS rank FROM w)
SELECT *, rank = 1 AS chosen FROM r"""

MULTI_TEST_CTE = f"""{JUDGED_CTE},
mt AS (SELECT *, list_transform(logits, lambda x: exp(x - list_max(logits))) AS ex FROM judged
       WHERE model = 'cnn_multiclass' AND split = 'test' AND usable),
mp AS (SELECT *, list_transform(ex, lambda x: x / list_sum(ex)) AS probabilities FROM mt)"""

MOST_CONFIDENT_SQL = f"""WITH {MULTI_TEST_CTE},
e AS (SELECT seed, file_id, label, prediction, c.class, probabilities[c.class + 1] AS probability
      FROM mp, (SELECT range::INT AS class FROM range(4)) c)
SELECT seed, class, file_id, probability, label, prediction FROM e
QUALIFY row_number() OVER (PARTITION BY seed, class ORDER BY probability DESC, file_id) = 1"""

TOP_CONFUSIONS_SQL = f"""WITH {CONFUSION_CTE}
SELECT seed, rank, label, predicted, count FROM (
  SELECT *, row_number() OVER (PARTITION BY seed ORDER BY count DESC, label, predicted)::INT AS rank
  FROM conf WHERE split = 'test' AND label <> predicted AND count > 0)
WHERE rank <= 3"""

ERROR_EXAMPLES_SQL = f"""WITH {JUDGED_CTE}
SELECT seed, label, prediction AS predicted, min(file_id) AS file_id
FROM judged
WHERE model = 'cnn_multiclass' AND split = 'test'
  AND ((label = 3 AND prediction = 0) OR (label = 1 AND prediction = 0) OR (label = 0 AND prediction = 3))
GROUP BY ALL"""

PREVIEW_PREDICTIONS_SQL = f"""WITH {JUDGED_CTE}
SELECT model, seed, file_id, truth, prediction, coalesce(prediction <> truth, true) AS wrong
FROM judged WHERE split = 'test'
QUALIFY row_number() OVER (PARTITION BY model, seed ORDER BY file_id, score_id) <= 20"""

MULTICLASS_PER_CLASS_SQL = f"""WITH {JUDGED_CTE}
SELECT seed, split, label, count(*) AS rows, count(*) FILTER (WHERE prediction = label) AS correct,
       (count(*) FILTER (WHERE prediction = label)) / count(*) AS accuracy
FROM judged WHERE model = 'cnn_multiclass' GROUP BY ALL"""

SPLIT_LEAKAGE_SQL = """WITH u AS (SELECT DISTINCT file_id, seed, split FROM (SELECT DISTINCT * FROM image_logits)),
f AS (SELECT file_id, split_part(path, '/', 1) AS folder, sha256(content) AS digest FROM xray_files),
p AS (SELECT u.*, f.folder, f.digest FROM u JOIN f USING (file_id)),
tr AS (SELECT seed, digest, min(file_id) AS train_file_id FROM p WHERE split = 'train' GROUP BY seed, digest)
SELECT te.seed, te.file_id AS test_file_id, tr.train_file_id, te.folder = trf.folder AS same_class
FROM p te JOIN tr ON tr.seed = te.seed AND tr.digest = te.digest
JOIN f trf ON trf.file_id = tr.train_file_id
WHERE te.split = 'test'"""

RECALL_THRESHOLD_CURVE_SQL = f"""WITH {JUDGED_CTE},
b AS (SELECT model, seed, truth, CASE WHEN usable THEN logits[1] + 0.0 END AS logit
      FROM judged WHERE model IN {BINARY} AND split = 'test'),
t AS (SELECT DISTINCT model, seed, logit AS threshold FROM b WHERE logit IS NOT NULL),
c AS (SELECT model, seed, threshold, count(*) FILTER (WHERE truth = 1 AND logit >= threshold) AS tp,
             count(*) FILTER (WHERE truth = 0 AND coalesce(logit >= threshold, true)) AS fp,
             count(*) FILTER (WHERE truth = 1 AND coalesce(logit < threshold, true)) AS fn
      FROM t JOIN b USING (model, seed) GROUP BY ALL)
SELECT *, tp / (tp + fp) AS precision, CASE WHEN tp + fn = 0 THEN 0 ELSE tp / (tp + fn) END AS recall FROM c"""
