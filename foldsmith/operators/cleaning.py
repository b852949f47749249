"""Convert a raw table to a numeric table with no missing values."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from foldsmith.errors import InvalidDataError
from foldsmith.functions.columns import column, numeric_columns, quoted, replace_columns
from foldsmith.operators.encoding import EncoderModel
from foldsmith.operators.imputation import MissingValueStats, Imputer, ImputerModel
from foldsmith.operators.statistics import count_missing
from foldsmith.operators.validation import require_complete_target
from foldsmith.runtime import small_table, materialise_as_parquet
from foldsmith.stage import FittedStage


@dataclass(eq=False)
class CleanerModel(FittedStage):
    """Applies the fitted column drops, imputation and categorical encoding to training data or new rows."""

    casts: dict[str, str]
    gaps: MissingValueStats
    imputer: ImputerModel
    encoder: EncoderModel

    @property
    def features(self) -> list[str]:
        return [name for name in self.gaps.missing if name not in self.imputer.dropped]

    def _transform(self, df: DataFrame) -> DataFrame:
        typed_df = replace_columns(df, self.casts) if self.casts else df
        return self.encoder.transform(self.imputer.transform(typed_df))

    def transform_for_reuse(self, df: DataFrame) -> DataFrame:
        """Transform ``df`` and, if encoding shuffles, materialise the result so later scans do not reshuffle."""
        cleaned_df = self.transform(df)
        return (
            materialise_as_parquet(cleaned_df) if self.encoder.shuffles else cleaned_df
        )

    def report(self, spark: SparkSession) -> DataFrame:
        """Return one row with the training data's shape, missing value count, and dropped and encoded columns."""
        counts = (
            self.gaps.rows,
            len(self.gaps.missing),
            len(self.features),
            sum(self.gaps.missing.values()),
        )
        return small_table(
            spark,
            [(*counts, self.imputer.dropped, list(self.encoder.books))],
            "n_rows bigint, n_features int, n_kept int, n_missing bigint, dropped array<string>, encoded array<string>",
        )


@dataclass(eq=False)
class Cleaner(Imputer):
    """An :class:`Imputer` followed by categorical encoding, both fitted from the same category counts.

    Booleans are cast to integers, and other non-numeric types such as dates are treated as categorical. Fitting
    fails if the target has missing values or if any would remain after imputation. Both checks reuse counts that
    cleaning already needs, so they add no extra scan.
    """

    def _fit(self, df: DataFrame) -> CleanerModel:
        target = self.roles.target
        features = self.roles.features(df)
        if target not in df.columns:
            raise InvalidDataError(f"The table has no target column {target!r}")
        supported_columns = {*numeric_columns(df, features), *self.roles.strings(df)}
        casts = {
            name: f"CAST({quoted(name)} AS {'INT' if dtype == 'boolean' else 'STRING'})"
            for name, dtype in df.dtypes
            if name in features and name not in supported_columns
        }
        typed_df = replace_columns(df, casts) if casts else df
        num_rows, missing_counts = count_missing(typed_df, [*features, target])
        require_complete_target(target, missing_counts.pop(target))
        missing_stats = MissingValueStats(num_rows, missing_counts)
        imputer, category_counts = self._learn(typed_df, missing_stats)
        if unimputed_features := [
            name
            for name, fill_value in imputer.numbers.items()
            if fill_value is None and missing_counts[name]
        ]:
            raise InvalidDataError(
                f"Features {unimputed_features} would still have gaps after cleaning"
            )
        return CleanerModel(
            casts, missing_stats, imputer, category_counts.encoder(imputer.strings)
        )


def log_target(df: DataFrame, target: str) -> DataFrame:
    """Replace the target with its natural log, after validating that every value is positive."""
    target_col = column(target)
    if invalid_row := df.select(target_col).where(target_col <= 0).first():
        raise InvalidDataError(
            f"Target {target!r} cannot be logged: it holds {invalid_row[0]}"
        )
    return df.withColumn(target, F.log(target_col))
