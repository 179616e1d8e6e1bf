"""Post jobs against their reference SQL, at sf0.01 and on the odd-rows copy."""

import os

import pytest

from tessera.plans import posts, engagement
from tessera.plans import engagement_sql as eq
from tessera.plans import posts_sql as q
from tests.oracle import assert_same_rows, duck_query

CASES = [
    (posts.ingest_posts, q.INGESTED_POSTS_SQL, ["post_id"]),
    (posts.post_validation_report, q.QUARANTINED_POSTS_SQL, ["post_id"]),
    (posts.sigma_clip_interactions, q.SIGMA_CLIPPED_INTERACTIONS_SQL, ["post_id"]),
    (posts.exclude_rare_post_codes, q.RARE_CODES_EXCLUDED_SQL, ["post_id"]),
    (posts.drop_rare_categories, q.RARE_CATEGORIES_DROPPED_SQL, ["post_id"]),
    (posts.engagement_by_attribute, q.ENGAGEMENT_BY_ATTRIBUTE_SQL, ["feature", "value"]),
    (posts.post_value_counts, q.POST_VALUE_COUNTS_SQL, ["feature", "value"]),
    (posts.post_train_test_split, q.SEED42_SPLIT_SQL, ["post_id"]),
    (posts.post_feature_vectors, q.POST_FEATURE_VECTORS_SQL, ["post_id"]),
    (posts.interaction_quintiles, q.INTERACTION_QUINTILES_SQL, ["post_id"]),
    (posts.quintile_summary, q.QUINTILE_SUMMARY_SQL, ["bin"]),
    (posts.profile_posts, q.POST_PROFILE_SQL, ["column"]),
    (posts.post_correlations, q.POST_CORRELATIONS_SQL, ["col_a", "col_b"]),
    (posts.interaction_histogram, q.INTERACTION_HISTOGRAM_SQL, ["column", "bin"]),
    (posts.interaction_density, q.INTERACTION_DENSITY_SQL, ["index"]),
    (posts.feature_target_bins, q.FEATURE_TARGET_BINS_SQL, ["feature", "x_bin", "y_bin"]),
    (posts.page_engagement_summary, q.PAGE_ENGAGEMENT_SUMMARY_SQL, ["page_id"]),
    (engagement.repeated_holdout_splits, q.REPEATED_HOLDOUT_SQL, ["post_id", "seed"]),
    (engagement.standardize_post_features, q.STANDARDIZED_POST_FEATURES_SQL, ["post_id", "column"]),
    (engagement.cleaning_stage_summary, q.CLEANING_STAGE_SUMMARY_SQL, ["stage", "column"]),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql,keys", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, data_root, scale, job, sql, keys):
    tables = os.path.join(data_root, scale)
    got = job(spark, tables).toPandas()
    want = duck_query(tables, sql)
    assert_same_rows(got, want, keys, rtol=1e-6)


REGRESSION_CASES = [
    (engagement.post_engagement_regression, eq.POST_ENGAGEMENT_REGRESSION_SQL, ["model"]),
    (engagement.compare_regressions, eq.COMPARE_REGRESSIONS_SQL, ["seed", "model"]),
    (engagement.regression_predictions, eq.REGRESSION_PREDICTIONS_SQL, ["post_id", "model"]),
    (engagement.univariate_fits, eq.UNIVARIATE_FITS_SQL, ["feature"]),
    (engagement.multilinear_fit, eq.MULTILINEAR_FIT_SQL, ["term"]),
    (engagement.bilinear_fit, eq.BILINEAR_FIT_SQL, ["term"]),
    (engagement.threshold_accuracy, eq.THRESHOLD_ACCURACY_SQL, ["model", "threshold"]),
    (engagement.regression_quantile_report, eq.REGRESSION_QUANTILE_REPORT_SQL, ["model", "bin", "variable"]),
    (engagement.learning_rate_sweep, eq.LEARNING_RATE_SWEEP_SQL, ["feature", "rate"]),
    (engagement.coefficient_stability, eq.COEFFICIENT_STABILITY_SQL, ["term"]),
    (engagement.regression_equations, eq.REGRESSION_EQUATIONS_SQL, ["model"]),
]


@pytest.mark.parametrize("job,sql,keys", REGRESSION_CASES, ids=[c[0].__name__ for c in REGRESSION_CASES])
def test_regressions_match_row_wise_descent(spark, data_root, job, sql, keys):
    tables = os.path.join(data_root, "sf0.01")
    got = job(spark, tables).toPandas()
    want = duck_query(tables, sql)
    assert_same_rows(got, want, keys, rtol=1e-6, atol=1e-6)
