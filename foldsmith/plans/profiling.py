"""Data profiling before modelling. Each profile writes its report tables and a one-row ``findings`` summary."""

import math
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from foldsmith.functions.columns import numeric_columns
from foldsmith.operators import correlation, outliers, profile
from foldsmith.operators.distributions import binned_densities, histograms
from foldsmith.operators.duplicates import duplicate_summary
from foldsmith.operators.feature_scores import (
    anova_scores,
    compare_rankings,
    overlap_sizes,
)
from foldsmith.operators.imputation import fill_numeric_columns
from foldsmith.operators.statistics import Statistics
from foldsmith.runtime import run_concurrently, materialise_small_table, small_table
from foldsmith.sources.reports import Report
from foldsmith.sources.tables import Source, load
from foldsmith.stage import Roles
from foldsmith.tasks import CLASSIFICATION, REGRESSION, require_task

# Thresholds for low sample variance. They differ by task because ratios have a smaller scale than areas and years.
LOW_VARIANCE = {CLASSIFICATION: 0.01, REGRESSION: 1.0}
TARGET_BINS = 60
LONG_LIST, SHORT_LIST = 10, 5

# Maps a DDL column definition ("name type") to its value.
Findings = dict[str, object]


def _findings_table(spark: SparkSession, findings: Findings) -> DataFrame:
    return small_table(spark, [tuple(findings.values())], ", ".join(findings))


def _ratio(numerator: float, denominator: float) -> float | None:
    return numerator / denominator if denominator else None


def _class_counts(class_balance_df: DataFrame) -> tuple[int, int]:
    counts = {row[0]: row.n_rows for row in class_balance_df.collect()}
    return counts.get(0, 0), counts.get(1, 0)


def _compute_class_balance(
    frame: DataFrame, target: str, most_values: float = math.inf
) -> DataFrame:
    profile.require_class_cardinality(frame, target, most_values)
    return materialise_small_table(profile.class_balance(frame, target))


def _cardinality_upper_bound(statistics: Statistics, name: str) -> float:
    """Bound an integer column's cardinality, including null, from its range. Return infinity for other types."""
    if not isinstance(statistics.frame.schema[name].dataType, IntegralType):
        return math.inf
    summary = statistics.summaries.get(name)
    return (
        abs(summary.min_value) + abs(summary.max_value) + 2
        if summary and summary.n
        else math.inf
    )


def _top_correlations(
    frame: DataFrame, roles: Roles, feature_stats_df: DataFrame | None = None
) -> DataFrame:
    return correlation.top_target_correlations(
        frame, roles.numeric(frame), roles.target, LONG_LIST, figures=feature_stats_df
    )


def quick_profile(
    spark: SparkSession, source: Source, roles: Roles, task: str, output: str
) -> Report:
    """Profile all non-id columns: table size, target, missing values, duplicates and low-variance columns."""
    require_task(task)
    frame = load(spark, source, roles)
    column_names = [name for name in frame.columns if name != roles.id]
    statistics = Statistics(frame, numeric_columns(frame, column_names))
    column_profile_df, duplicate_stats, *_ = run_concurrently(
        spark,
        [
            lambda: materialise_small_table(
                profile.column_profile(frame, column_names, statistics.summaries)
            ),
            lambda: duplicate_summary(frame, roles.id).collect()[0],
            *([lambda: statistics.quartiles] if task == CLASSIFICATION else []),
        ],
    )
    statistics.rows = duplicate_stats.n_rows
    compute_findings = (
        _classification_findings if task == CLASSIFICATION else _regression_findings
    )
    findings, tables = compute_findings(statistics, roles, column_profile_df)
    variances = [
        summary.variance
        for summary in statistics.summaries.values()
        if summary.variance is not None
    ]
    findings |= {
        "n_rows bigint": duplicate_stats.n_rows,
        "n_numeric int": len(statistics.names),
        "n_string int": len(column_names) - len(statistics.names),
        "n_duplicates bigint": duplicate_stats.n_duplicates,
        "n_zero_variance int": sum(variance == 0 for variance in variances),
        "n_low_variance int": sum(
            variance < LOW_VARIANCE[task] for variance in variances
        ),
    }
    report = Report(spark, output, "quick-profile")
    report.write({"findings": _findings_table(spark, findings), **tables})
    return report


def _classification_findings(
    statistics: Statistics, roles: Roles, columns: DataFrame
) -> tuple[Findings, dict]:
    target_aggs = [
        F.expr(sql).alias(name) for name, sql in correlation.TARGET_AGGREGATES.items()
    ]
    class_balance_df, feature_stats_df = run_concurrently(
        columns.sparkSession,
        [
            partial(
                _compute_class_balance,
                statistics.frame,
                roles.target,
                _cardinality_upper_bound(statistics, roles.target),
            ),
            lambda: materialise_small_table(
                profile.feature_boxes(
                    statistics, target_aggs, [correlation.target_column(roles.target)]
                )
            ),
        ],
    )
    boxplot_df = feature_stats_df.drop(*correlation.TARGET_AGGREGATES)
    n_negative, n_positive = _class_counts(class_balance_df)
    findings = {
        "n_class_0 bigint": n_negative,
        "n_class_1 bigint": n_positive,
        "positive_ratio double": _ratio(n_positive, n_negative),
        "n_missing bigint": sum(row.n_missing for row in columns.collect()),
        "n_with_outliers int": sum(row.n_outliers > 0 for row in boxplot_df.collect()),
    }
    tables = {
        "classes": class_balance_df,
        "missing_values": columns.where("n_missing > 0"),
        "most_outliers": boxplot_df.where(f"n_outliers > 0 AND place <= {SHORT_LIST}"),
        "target_correlations": _top_correlations(
            statistics.frame, roles, feature_stats_df
        ),
    }
    return findings, tables


def _regression_findings(
    statistics: Statistics, roles: Roles, columns: DataFrame
) -> tuple[Findings, dict]:
    target_stats = statistics.of(roles.target)
    column_profiles = columns.collect()
    summary = target_stats.summaries[roles.target]
    findings = {
        "target_mean double": summary.mean,
        "target_median double": target_stats.quartiles[roles.target][1],
        "target_std double": (
            None if summary.variance is None else summary.variance**0.5
        ),
        "target_min double": summary.min_value,
        "target_max double": summary.max_value,
        "target_skewness double": summary.skewness,
        "target_kurtosis double": summary.kurtosis,
        "n_with_missing int": sum(row.n_missing > 0 for row in column_profiles),
        "n_high_cardinality int": sum(
            bool(row.high_cardinality) for row in column_profiles
        ),
    }
    high_cardinality_df = columns.where("high_cardinality").orderBy(
        F.desc("n_distinct"), "column_name"
    )
    tables = {
        "missing_values": columns.where(f"missing_place <= {LONG_LIST}"),
        "high_cardinality": high_cardinality_df.limit(SHORT_LIST),
        "target_histogram": partial(histograms, target_stats, TARGET_BINS),
        "target_correlations": _top_correlations(statistics.frame, roles),
    }
    return findings, tables


def deep_profile(
    spark: SparkSession, source: Source, roles: Roles, output: str
) -> Report:
    """Profile a classification table: quality, class balance, distributions, collinearity, outliers, feature scores."""
    frame = load(spark, source, roles)
    statistics = Statistics(frame, roles.numeric(frame))
    report = Report(spark, output, "deep-profile")
    rankings_df, agreement_df, corr_df, class_balance_df, _ = run_concurrently(
        spark,
        [
            lambda: materialise_small_table(compare_rankings(frame, roles)),
            partial(_write_distributions, report, statistics, roles.target),
            lambda: materialise_small_table(
                correlation.pair_correlations(frame, statistics.names)
            ),
            partial(_compute_class_balance, frame, roles.target),
            lambda: report.write(
                {
                    "columns": partial(
                        profile.column_profile,
                        frame,
                        [n for n in frame.columns if n != roles.id],
                    ),
                    "duplicates": duplicate_summary(frame, roles.id),
                    "anova": anova_scores(frame, statistics.names, roles.target),
                }
            ),
        ],
    )
    report.write(
        {
            "findings": _findings_table(
                spark,
                _audit_findings(
                    statistics, class_balance_df, corr_df, agreement_df, rankings_df
                ),
            ),
            "classes": class_balance_df,
            "correlations": correlation.to_symmetric_matrix(corr_df),
            "redundant_pairs": correlation.redundant_pairs(corr_df),
            "correlation_histogram": correlation.correlation_histogram(corr_df),
            "feature_rankings": rankings_df,
            "ranking_overlap": overlap_sizes(rankings_df),
        }
    )
    return report


def _write_distributions(
    report: Report, statistics: Statistics, target: str
) -> DataFrame:
    """Write the tables derived from per-feature statistics and return the outlier agreement table."""
    statistics.complete()
    medians = {
        name: q[1]
        for name, q in statistics.quartiles.items()
        if statistics.summaries[name].varies
    }
    imputed_df = fill_numeric_columns(statistics.frame, medians)
    report.write(
        {
            "feature_statistics": partial(profile.describe, statistics),
            "variability": partial(profile.variability, statistics),
            "histograms": partial(histograms, statistics),
            "densities": partial(binned_densities, statistics),
            "variance_inflation": partial(
                correlation.variance_inflation, imputed_df, list(medians)
            ),
            "z_outliers": partial(
                outliers.outlier_counts, statistics, outliers.z_fences(statistics)
            ),
            "iqr_outliers": partial(profile.feature_boxes, statistics),
            "outlier_agreement": partial(outliers.rule_agreement, statistics, target),
        }
    )
    return report["outlier_agreement"]


def _audit_findings(
    statistics: Statistics,
    class_balance_df: DataFrame,
    corr_df: DataFrame,
    agreement_df: DataFrame,
    rankings_df: DataFrame,
) -> Findings:
    n_negative, n_positive = _class_counts(class_balance_df)
    summaries = statistics.summaries.values()
    abs_correlations = [
        abs(row.r)
        for row in corr_df.where("feature1 != feature2 AND r IS NOT NULL").collect()
    ]
    n_high_pairs = sum(
        abs_r > correlation.HIGH_CORRELATION for abs_r in abs_correlations
    )
    agreement_rows = agreement_df.collect()

    def compute_positive_rate(z_outlier: bool) -> float | None:
        matching_rows = [row for row in agreement_rows if row.z_outlier == z_outlier]
        return _ratio(
            sum(row.n_positive for row in matching_rows),
            sum(row.n_rows for row in matching_rows),
        )

    return {
        "n_missing bigint": sum(statistics.rows - summary.n for summary in summaries),
        "imbalance_ratio double": _ratio(n_negative, n_positive),
        "baseline_accuracy double": _ratio(n_negative, statistics.rows),
        "n_skewed int": sum(
            abs(summary.skewness or 0.0) > profile.SEVERE_SKEW for summary in summaries
        ),
        "n_high_pairs int": n_high_pairs,
        "pct_high_pairs double": _ratio(100 * n_high_pairs, len(abs_correlations)),
        "n_z_outliers bigint": sum(
            row.n_rows for row in agreement_rows if row.z_outlier
        ),
        "outlier_rate double": compute_positive_rate(True),
        "normal_rate double": compute_positive_rate(False),
        "n_iqr_outliers bigint": sum(
            row.n_rows for row in agreement_rows if row.iqr_outlier
        ),
        "consensus array<string>": sorted(
            row.feature for row in rankings_df.where("consensus").collect()
        ),
    }
