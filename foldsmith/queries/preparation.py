"""Data preparation queries: validation, cleaning, fold assignment and class balancing."""

from pyspark.sql import DataFrame, SparkSession

from foldsmith.operators.encoding import Categories, Encoder
from foldsmith.operators.folds import assign_shuffled_folds
from foldsmith.operators.imputation import Imputer, fill_rules
from foldsmith.operators.outliers import flag_outliers, remove_outliers
from foldsmith.operators.oversampling import PROVENANCE_COLUMNS, Smote
from foldsmith.operators.profile import with_class_weights
from foldsmith.operators.scaling import Standardiser
from foldsmith.operators.validation import has_infinity, null_report, find_invalid_rows
from foldsmith.plans.prepare import prepare_table
from foldsmith.queries.datasets import FIRMS, HOMES, conform_to_schema
from foldsmith.runtime import run_concurrently, get_shared_folder
from foldsmith.sources.reports import Report


def load_clean_homes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load imputed, encoded house sales with a log-transformed price, as input to regression experiments."""
    types = {
        name: "int" if HOMES.types[name] == "string" else "double"
        for name in HOMES.modelled
    }
    return conform_to_schema(
        HOMES.cleaned(spark, data_dir, log_target=True),
        ["row_id", "price AS log_price"],
        types,
    )


def prepare_homes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply imputation, encoding, outlier removal and standardisation to house sales."""
    prepared = prepare_table(
        spark, HOMES.read(spark, data_dir), HOMES.roles, HOMES.drop
    )
    return conform_to_schema(
        prepared.table, ["row_id", "price"], dict.fromkeys(HOMES.modelled, "double")
    )


def prepare_firms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply imputation, outlier removal, standardisation and SMOTE with exact nearest neighbours to firms."""
    prepared = prepare_table(
        spark,
        FIRMS.read(spark, data_dir),
        FIRMS.roles,
        FIRMS.drop,
        balance=Smote(exact=True),
    )
    leading_cols = ["synthetic", *PROVENANCE_COLUMNS, "bankrupt"]
    return conform_to_schema(
        prepared.table, leading_cols, dict.fromkeys(FIRMS.modelled, "double")
    )


def smote_oversample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the synthetic minority rows that balance the firm classes, using SMOTE with approximate neighbours."""
    synthetic_df = Smote().synthetic_rows(
        FIRMS.standardised(spark, data_dir), FIRMS.roles
    )
    return conform_to_schema(
        synthetic_df,
        [*PROVENANCE_COLUMNS, "bankrupt"],
        dict.fromkeys(FIRMS.modelled, "double"),
    )


def validate_nulls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count missing values per feature in new listings and flag the first five failing features for error reporting."""
    return null_report(HOMES.read_arrivals(spark, data_dir), HOMES.features)


def validate_finite(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the filings that a model must reject because of a missing or infinite feature value."""
    return find_invalid_rows(
        FIRMS.read_arrivals(spark, data_dir), FIRMS.features, "filing_id"
    ).distinct()


def missing_value_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Determine which home features to drop and the median, mean or mode used to impute the rest."""
    return fill_rules(HOMES.read(spark, data_dir), HOMES.roles)


def impute_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill missing values in new listings with an imputer fitted on historical sales."""
    imputer = Imputer(HOMES.roles).fit(HOMES.read(spark, data_dir))
    imputed_df = imputer.transform(
        HOMES.read_arrivals(spark, data_dir).drop(*imputer.dropped).distinct()
    )
    types = {
        name: dtype if dtype == "string" else "double"
        for name, dtype in HOMES.types.items()
    }
    return conform_to_schema(imputed_df, ["listing_id"], types)


def category_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the category codes of the home features, assigned in order of first appearance."""
    homes_df = HOMES.read(spark, data_dir)
    codes_df = Categories(
        homes_df, HOMES.roles.strings(homes_df), "row_id"
    ).code_table()
    return codes_df.selectExpr(
        "feature", "code", "category", "first_id AS first_row_id"
    )


def encode_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode new listings with category codes fitted on historical sales, using -1 for unseen categories."""
    encoder = Encoder(HOMES.roles).fit(HOMES.read(spark, data_dir))
    return encoder.transform(
        HOMES.read_arrivals(spark, data_dir).select("listing_id", *encoder.books)
    ).distinct()


def scale_filings(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Standardise new filings with a scaler fitted on the training table.

    Filings with an infinite value are excluded and their IDs are written to ``refused``.
    """
    filings_df = FIRMS.read_arrivals(spark, data_dir)
    has_infinite_value = has_infinity(FIRMS.features)
    report = Report(spark, output or get_shared_folder(spark), "scale-filings")
    scaler, _ = run_concurrently(
        spark,
        [
            lambda: Standardiser(FIRMS.roles).fit(FIRMS.read(spark, data_dir)),
            lambda: report.write(
                {
                    "refused": filings_df.where(has_infinite_value)
                    .select("filing_id")
                    .distinct()
                }
            ),
        ],
    )
    return scaler.transform(
        filings_df.where(~has_infinite_value).dropDuplicates(["filing_id"])
    )


def outlier_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return z-score and interquartile range (IQR) outlier flags for each firm."""
    return flag_outliers(FIRMS.statistics(spark, data_dir)).select(
        "row_id", "z_outlier", "iqr_outlier"
    )


def outlier_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter out firms with a z-score outlier, leaving the other rows unchanged."""
    return remove_outliers(FIRMS.statistics(spark, data_dir))


def balanced_class_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each firm a training weight so that both classes have the same total weight."""
    return with_class_weights(
        FIRMS.read(spark, data_dir).select("row_id", "bankrupt"), "bankrupt"
    )


def kfold_assign(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign house sales to five shuffled folds of equal size."""
    return assign_shuffled_folds(HOMES.read(spark, data_dir).select("row_id"), "row_id")


def stratified_kfold_assign(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign firms to five shuffled folds, stratified by the bankruptcy label."""
    return assign_shuffled_folds(
        FIRMS.read(spark, data_dir).select("row_id", "bankrupt"),
        "row_id",
        stratify_by="bankrupt",
    )
