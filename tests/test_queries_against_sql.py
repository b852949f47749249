"""Compare every query that has a SQL equivalent against DuckDB, on both clean and dirty data."""

import pytest

from foldsmith.queries import (
    predictions,
    predictions_sql,
    preparation,
    preparation_sql,
    profiling,
    profiling_sql,
    runs,
    runs_sql,
    selection,
    selection_sql,
    streams,
    streams_sql,
)
from tests.helpers import assert_same_rows, run_sql

SQL_BY_QUERY = {
    preparation.load_clean_homes: preparation_sql.CLEANED_HOMES,
    preparation.prepare_homes: preparation_sql.PREPARED_HOMES,
    preparation.validate_nulls: preparation_sql.LISTING_NULLS,
    preparation.validate_finite: preparation_sql.INVALID_FILINGS,
    preparation.missing_value_rules: preparation_sql.FILL_RULES,
    preparation.impute_listings: preparation_sql.IMPUTED_LISTINGS,
    preparation.category_codes: preparation_sql.CATEGORY_CODES,
    preparation.encode_listings: preparation_sql.ENCODED_LISTINGS,
    preparation.scale_filings: preparation_sql.SCALED_FILINGS,
    preparation.outlier_flags: preparation_sql.OUTLIER_FLAGS,
    preparation.outlier_filter: preparation_sql.FIRMS_WITHOUT_OUTLIERS,
    preparation.balanced_class_weights: preparation_sql.CLASS_WEIGHTS,
    profiling.quick_profile_firms: profiling_sql.FIRM_OVERVIEW,
    profiling.quick_profile_homes: profiling_sql.HOME_OVERVIEW,
    profiling.column_profile: profiling_sql.HOME_COLUMNS,
    profiling.class_balance: profiling_sql.CLASS_BALANCE,
    profiling.duplicate_rows: profiling_sql.DUPLICATE_HOMES,
    profiling.describe_features: profiling_sql.FEATURE_STATISTICS,
    profiling.feature_variability: profiling_sql.VARIABILITY,
    profiling.feature_histograms: profiling_sql.FEATURE_HISTOGRAMS,
    profiling.target_density: profiling_sql.PRICE_DENSITY,
    profiling.box_stats: profiling_sql.FEATURE_BOXES,
    profiling.zscore_outlier_counts: profiling_sql.Z_OUTLIER_COUNTS,
    profiling.outlier_agreement: profiling_sql.OUTLIER_AGREEMENT,
    profiling.target_correlation_topk: profiling_sql.TOP_TARGET_CORRELATIONS,
    profiling.correlation_matrix: profiling_sql.CORRELATION_MATRIX,
    profiling.high_correlation_pairs: profiling_sql.REDUNDANT_PAIRS,
    profiling.correlation_distribution: profiling_sql.CORRELATION_HISTOGRAM,
    selection.correlation_select: selection_sql.PRICE_CORRELATIONS,
    predictions.prediction_vs_actual: predictions_sql.PRICE_PAIRS,
    predictions.regression_metrics: predictions_sql.DOLLAR_ERRORS,
    predictions.log_space_metrics: predictions_sql.LOG_ERRORS,
    predictions.confusion_matrix: predictions_sql.CONFUSION_CELLS,
    predictions.classification_metrics: predictions_sql.POOLED_RATES,
    predictions.cv_fold_metrics: predictions_sql.FOLD_RATES,
    predictions.overfit_gap: predictions_sql.OVERFITTING,
    predictions.roc_curve: predictions_sql.ROC_POINTS,
    predictions.pr_curve: predictions_sql.PRECISION_RECALL_POINTS,
    predictions.ranking_areas: predictions_sql.CURVE_AREAS,
    predictions.mean_roc_curve: predictions_sql.MEAN_ROC,
    predictions.mean_pr_curve: predictions_sql.MEAN_PRECISION_RECALL,
    predictions.calibration_curve: predictions_sql.CALIBRATION,
    predictions.probability_losses: predictions_sql.SCORE_LOSSES,
    predictions.error_analysis: predictions_sql.ERROR_BREAKDOWN,
    predictions.error_histograms: predictions_sql.SCORE_HISTOGRAMS,
    predictions.minmax_scores: predictions_sql.RESCALED_MARGINS,
    predictions.wilcoxon_pairs: predictions_sql.EXACT_SIGNED_RANK,
    predictions.friedman_test: predictions_sql.FRIEDMAN,
    runs.cv_summary: runs_sql.METRIC_SUMMARY,
    runs.feature_reduction: runs_sql.FEATURE_REDUCTION,
    runs.leaderboard: runs_sql.FINISHED_EXPERIMENTS,
    runs.unfinished_folds: runs_sql.FOLDS_TO_TRAIN,
    runs.compare_models_across_runs: runs_sql.LARGE_SIGNED_RANK,
    streams.stream_price_listings: streams_sql.LISTING_PRICES,
    streams.stream_filing_quality: streams_sql.DAILY_FILING_QUALITY,
    streams.stream_error_rates: streams_sql.DAILY_ERROR_RATES,
    streams.store_fold_metrics: streams_sql.CURRENT_FOLD_METRICS,
}

# Densities and p-values are inherently small, so compare them using relative tolerance only.
RELATIVE_TOLERANCE_QUERIES = (profiling.target_density, runs.compare_models_across_runs)


@pytest.mark.parametrize("query", SQL_BY_QUERY, ids=lambda query: query.__name__)
def test_query_matches_reference_sql(spark, data_dir, query):
    expected = run_sql(SQL_BY_QUERY[query], data_dir)
    assert_same_rows(
        query(spark, data_dir),
        expected,
        floor=0.0 if query in RELATIVE_TOLERANCE_QUERIES else 1e-9,
    )
