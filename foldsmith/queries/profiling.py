"""Data profiling queries for exploring the tables before model training."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from foldsmith.operators import correlation, distributions, outliers, profile
from foldsmith.operators.duplicates import Duplicates
from foldsmith.operators.grouping import union_all
from foldsmith.operators.statistics import Statistics
from foldsmith.plans.profiling import deep_profile, quick_profile
from foldsmith.queries.datasets import FIRMS, HOMES, Dataset
from foldsmith.runtime import get_shared_folder, repartition_small_scan
from foldsmith.sources.reports import Report
from foldsmith.tasks import CLASSIFICATION, REGRESSION


def quick_profile_firms(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Summarise firms in one row: size, class balance, nulls, duplicates, low-variance columns and outliers."""
    firms_df = FIRMS.read(spark, data_dir)
    report = quick_profile(
        spark, firms_df, FIRMS.roles, CLASSIFICATION, output or get_shared_folder(spark)
    )
    return report["findings"].select(
        *(
            "n_rows",
            "n_numeric",
            "n_string",
            "n_class_0",
            "n_class_1",
            "positive_ratio",
            "n_missing",
        ),
        *("n_duplicates", "n_zero_variance", "n_low_variance", "n_with_outliers"),
    )


def quick_profile_homes(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Summarise homes in one row: price distribution, nulls, duplicates, low-variance and high-cardinality columns."""
    report = quick_profile(
        spark,
        HOMES.read(spark, data_dir),
        HOMES.roles,
        REGRESSION,
        output or get_shared_folder(spark),
    )
    stat_names = ("mean", "median", "std", "min", "max", "skewness", "kurtosis")
    return report["findings"].selectExpr(
        "n_rows",
        *(f"target_{stat} AS price_{stat}" for stat in stat_names),
        *("n_duplicates", "n_numeric", "n_string", "n_with_missing"),
        *("n_zero_variance", "n_low_variance", "n_high_cardinality"),
    )


def deep_profile_firms(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Run a full profile of the firms table and return the key findings."""
    return deep_profile(
        spark,
        FIRMS.read(spark, data_dir),
        FIRMS.roles,
        output or get_shared_folder(spark),
    )["findings"]


def class_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distribution of the bankruptcy label and the balanced class weights."""
    return profile.class_balance(FIRMS.read(spark, data_dir), "bankrupt")


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the type, missing-value count and category count of each house sales column."""
    homes_df = HOMES.read(spark, data_dir).drop("row_id")
    return profile.column_profile(homes_df, homes_df.columns)


def duplicate_rows(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Find duplicates of earlier sales, which would leak across folds, and write the duplicate rate to ``summary``."""
    duplicates = Duplicates.find(
        repartition_small_scan(HOMES.read(spark, data_dir), "row_id"), "row_id"
    )
    Report(spark, output or get_shared_folder(spark), "duplicates").write(
        {"summary": duplicates.summary()}
    )
    return duplicates.repeated_rows().withColumnRenamed("first_id", "first_row_id")


def describe_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return summary statistics for each firm feature, ranked by skewness."""
    return profile.describe(FIRMS.statistics(spark, data_dir, shape=True))


def approx_feature_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate quartiles and distinct counts for each firm feature in a single scan, using sketches."""
    return profile.sketch_profile(FIRMS.read(spark, data_dir), FIRMS.features)


def feature_variability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag near-constant firm features by distinct-value ratio and variance."""
    return profile.variability(FIRMS.statistics(spark, data_dir))


def feature_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a 50-bin histogram of each firm feature over its own range."""
    return distributions.histograms(FIRMS.statistics(spark, data_dir))


def target_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact kernel densities of price and log price, to assess whether to log-transform the target."""
    prices_df = HOMES.read(spark, data_dir).selectExpr("price", "ln(price) AS log")
    return distributions.exact_densities(
        Statistics(prices_df, prices_df.columns)
    ).withColumnRenamed("feature", "scale")


def approx_feature_densities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate a 1,000-point density curve for each non-constant firm feature."""
    return distributions.binned_densities(FIRMS.statistics(spark, data_dir))


def box_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return box plot statistics for each firm feature, ranked by IQR outlier count."""
    return profile.feature_boxes(FIRMS.statistics(spark, data_dir))


def zscore_outlier_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank firm features by z-score outlier count and flag whether too many rows contain an outlier."""
    statistics = FIRMS.statistics(spark, data_dir)
    return outliers.outlier_counts(statistics, outliers.z_fences(statistics))


def outlier_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-tabulate the z-score and IQR outlier flags, with the bankruptcy rate for each combination."""
    agreement_df = outliers.rule_agreement(
        FIRMS.statistics(spark, data_dir), "bankrupt"
    )
    return agreement_df.withColumnsRenamed(
        {"n_positive": "n_bankrupt", "positive_rate": "bankrupt_rate"}
    )


def target_correlation_topk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten numeric features most positively correlated with the target in each table."""

    def get_top_correlations(dataset: Dataset) -> DataFrame:
        df = dataset.read(spark, data_dir)
        roles = dataset.roles
        ranked_df = correlation.top_target_correlations(
            df, roles.numeric(df), roles.target
        )
        return ranked_df.select(F.lit(dataset.table).alias("source"), "*")

    return union_all([get_top_correlations(FIRMS), get_top_correlations(HOMES)])


def _firm_pair_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    return correlation.pair_correlations(FIRMS.read(spark, data_dir), FIRMS.features)


def correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the correlation of every ordered pair of firm features, using pairwise-complete rows."""
    return correlation.to_symmetric_matrix(_firm_pair_correlations(spark, data_dir))


def high_correlation_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return highly correlated firm feature pairs, ranked by descending absolute correlation."""
    return correlation.redundant_pairs(_firm_pair_correlations(spark, data_dir))


def correlation_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a histogram of the absolute pairwise correlations between firm features."""
    return correlation.correlation_histogram(_firm_pair_correlations(spark, data_dir))


def variance_inflation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the variance inflation factor (VIF) of each firm feature, with and without an intercept."""
    firms_df = FIRMS.cleaned(spark, data_dir)
    return correlation.variance_inflation(firms_df, FIRMS.roles.features(firms_df))
