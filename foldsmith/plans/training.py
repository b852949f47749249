"""Train models together with the preprocessing stages needed to score new rows."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from foldsmith.errors import InvalidDataError
from foldsmith.functions.columns import column
from foldsmith.learning.base import Learner, LearnerModel, Selector, fit_learners
from foldsmith.operators import cleaning
from foldsmith.operators.cleaning import Cleaner, CleanerModel
from foldsmith.operators.folds import held_out
from foldsmith.operators.oversampling import PROVENANCE_COLUMNS, Smote
from foldsmith.operators.scaling import Standardiser
from foldsmith.operators.validation import has_infinity, find_invalid_rows
from foldsmith.runtime import materialise
from foldsmith.sources.model_files import load_model, save_model
from foldsmith.sources.tables import Source, load
from foldsmith.stage import FittedStage, Roles


@dataclass(frozen=True)
class Trained:
    """A model and its fitted preprocessing: column drops, imputation, encoding, scaling and feature selection."""

    cleaner: CleanerModel
    preparation: Sequence[FittedStage]
    model: LearnerModel
    log_target: bool

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the model and its preprocessing stages to a new directory."""
        save_model(spark, self, path)

    @staticmethod
    def load(spark: SparkSession, path: str) -> "Trained":
        """Load a saved model. Neither the training data nor the original Spark session is required."""
        return load_model(spark, path)

    def _require_features(self, df: DataFrame) -> None:
        if missing_features := [
            name for name in self.cleaner.features if name not in df.columns
        ]:
            raise InvalidDataError(
                f"The rows to score lack the features {missing_features}"
            )

    def predict(self, df: DataFrame) -> DataFrame:
        """Preprocess and score raw rows. For a log-transformed target, ``prediction`` is on the original scale."""
        self._require_features(df)
        prepared_df = self.cleaner.transform(df)
        for stage in self.preparation:
            prepared_df = stage.transform(prepared_df)
        return (
            self.model.transform_from_logs(prepared_df)
            if self.log_target
            else self.model.transform(prepared_df)
        )

    def predict_or_reject(self, df: DataFrame, id_column: str) -> DataFrame:
        """Return each row's id, model outputs and ``status``: "scored", or "rejected" if a feature is infinite."""
        self._require_features(df)
        has_infinite_feature = has_infinity(list(self.cleaner.imputer.numbers))
        scored_df = self.predict(df.where(~has_infinite_feature))
        output_cols = [
            name
            for name in ("log_prediction", *self.model.predictor.outputs)
            if name in scored_df.columns
        ]
        rejected_df = df.where(has_infinite_feature).select(
            column(id_column), F.lit("rejected").alias("status")
        )
        accepted_df = scored_df.select(
            column(id_column), F.lit("scored").alias("status"), *output_cols
        )
        return accepted_df.unionByName(rejected_df, allowMissingColumns=True)


def train(
    spark: SparkSession,
    source: Source,
    roles: Roles,
    learner: Learner,
    selector: Selector | None = None,
    drop: Sequence[str] = (),
    log_target: bool = False,
    balance: Smote | None = None,
) -> Trained:
    """Fit a model on the full table after cleaning, standardising, and optional oversampling and feature selection."""
    return train_models(
        spark, source, roles, {"model": learner}, selector, drop, log_target, balance
    )["model"]


def train_models(
    spark: SparkSession,
    source: Source,
    roles: Roles,
    learners: Mapping[str, Learner],
    selector: Selector | None = None,
    drop: Sequence[str] = (),
    log_target: bool = False,
    balance: Smote | None = None,
) -> dict[str, Trained]:
    """Like :func:`train`, but fit several models that share the same preprocessing."""
    df = load(spark, source, roles, drop)
    if log_target:
        df = cleaning.log_target(df, roles.target)
    cleaner = Cleaner(roles).fit(df)
    train_df = cleaner.transform_for_reuse(df)
    stages = [Standardiser(roles).fit(train_df)]
    train_df = stages[0].transform(train_df)
    if balance:
        find_invalid_rows(train_df, cleaner.features, roles.id, strict=True)
        balanced_df = balance.balanced(train_df, roles).withColumn(
            roles.id, F.xxhash64("synthetic", "sample_id")
        )
        train_df = materialise(balanced_df.drop("synthetic", *PROVENANCE_COLUMNS))
    if selector:
        stages.append(replace(selector, roles=roles).fit(train_df))
        train_df = stages[-1].transform(train_df)
    models = fit_learners(
        train_df, [replace(learner, roles=roles) for learner in learners.values()]
    )
    return {
        name: Trained(cleaner, stages, model, log_target)
        for name, model in zip(learners, models)
    }


def holdout_predictions(
    df: DataFrame, learner: Learner, test_fraction: float = 0.2
) -> DataFrame:
    """Flag a random ``test_fraction`` of preprocessed rows as ``held_out``, train on the rest and score every row."""
    return holdout_predictions_per_learner(df, [learner], test_fraction)[0]


def holdout_predictions_per_learner(
    df: DataFrame, learners: Sequence[Learner], test_fraction: float = 0.2
) -> list[DataFrame]:
    """Like :func:`holdout_predictions`, but fit several learners on one split, using the first learner's seed."""
    is_held_out = held_out(learners[0].roles.id, test_fraction, learners[0].seed)
    models = fit_learners(df.where(~is_held_out), learners)
    return [model.transform(df).withColumn("held_out", is_held_out) for model in models]
