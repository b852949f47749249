"""Preprocessing pipelines that prepare a raw table for modelling."""

import logging
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from foldsmith.operators import cleaning, outliers
from foldsmith.operators.cleaning import Cleaner, CleanerModel
from foldsmith.operators.oversampling import Smote
from foldsmith.operators.scaling import Standardiser
from foldsmith.operators.statistics import Statistics
from foldsmith.runtime import materialise
from foldsmith.sources.tables import Source, load
from foldsmith.stage import Roles

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class PreparedTable:
    """The preprocessed ``table`` (excluding dropped columns), its ``raw`` input and preprocessing metadata."""

    table: DataFrame
    raw: DataFrame
    cleaner: CleanerModel
    rows_removed: int = 0

    @property
    def features(self) -> list[str]:
        return self.cleaner.features

    def report(self) -> DataFrame:
        """Return a one-row summary of input shape, missing values, dropped and encoded columns, and rows removed."""
        cleaning_report = self.cleaner.report(self.table.sparkSession)
        return cleaning_report.withColumn(
            "rows_removed", F.lit(self.rows_removed).cast("bigint")
        )


def clean_table(
    spark: SparkSession,
    source: Source,
    roles: Roles,
    drop: Sequence[str] = (),
    log_target: bool = False,
) -> PreparedTable:
    """Load a table, drop columns, impute missing values, encode categories and optionally log-transform the target."""
    df = load(spark, source, roles, drop)
    if log_target:
        df = cleaning.log_target(df, roles.target)
    cleaner = Cleaner(roles, gaps_only=True).fit(df)
    logger.info(
        "Cleaned %d rows of %d features with %d gaps; dropped %s, encoded %s",
        cleaner.gaps.rows,
        len(cleaner.gaps.missing),
        sum(cleaner.gaps.missing.values()),
        cleaner.imputer.dropped,
        list(cleaner.encoder.books),
    )
    return PreparedTable(cleaner.transform_for_reuse(df), df, cleaner)


def prepare_table(
    spark: SparkSession,
    source: Source,
    roles: Roles,
    drop: Sequence[str] = (),
    *,
    log_target: bool = False,
    remove_outliers: bool = True,
    z_threshold: float = outliers.Z_THRESHOLD,
    scale: bool = True,
    balance: Smote | None = None,
) -> PreparedTable:
    """Clean a table, then optionally remove z-score outliers (single pass), standardise features and balance classes.

    Class balancing scans the data several times, and each scan would recompute imputation and the outlier filter.
    When outlier removal and balancing are both enabled, the filtered rows are materialised to shared storage.
    """
    cleaned = clean_table(spark, source, roles, drop, log_target)
    df = cleaned.table
    n_rows = cleaned.cleaner.gaps.rows
    n_remaining = None if remove_outliers else n_rows
    if remove_outliers:
        df = outliers.remove_outliers(
            Statistics(df, cleaned.features, shape=False), z_threshold
        )
        if balance:
            df = materialise(df)
    if scale and cleaned.features:
        scaler = Standardiser(roles).fit(df)
        df = scaler.transform(df)
        n_remaining = scaler.summaries[cleaned.features[0]].n
    n_removed = n_rows - (df.count() if n_remaining is None else n_remaining)
    logger.info("Removed %d of %d rows as outliers", n_removed, n_rows)
    return PreparedTable(
        balance.balanced(df, roles) if balance else df,
        cleaned.raw,
        cleaned.cleaner,
        n_removed,
    )
