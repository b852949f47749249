"""Base classes and shared helpers for models and feature selectors."""

from abc import ABC, abstractmethod
from collections.abc import Hashable, Sequence
from contextlib import ExitStack
from dataclasses import dataclass
from functools import partial
from typing import ClassVar

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from foldsmith.errors import InvalidDataError
from foldsmith.functions.columns import place, vector_column
from foldsmith.functions.draws import TRAINING_SEED
from foldsmith.learning.blocks import DEFAULT_VIEWS, Blocks, Views
from foldsmith.operators.batches import to_arrow, to_matrix
from foldsmith.operators.shapley import Ensemble
from foldsmith.runtime import run_concurrently, small_table
from foldsmith.stage import FittedStage, Stage

INVALID_INPUT_MESSAGE = "Model input has missing or infinite values"


class Predictor(ABC):
    """A trained model. Calling it on a feature matrix returns one array per column in ``outputs``."""

    outputs: ClassVar[dict[str, str]] = {"prediction": "double"}

    @abstractmethod
    def __call__(self, x: np.ndarray) -> dict[str, np.ndarray]: ...

    def score(self, df: DataFrame, features: Sequence[str]) -> DataFrame:
        """Append the ``outputs`` columns. The job fails if a feature value is missing or infinite."""

        def predict(vectors: pa.Array) -> pa.Array:
            x = to_matrix(vectors)
            if not np.isfinite(x).all():
                raise ValueError(INVALID_INPUT_MESSAGE)
            results = self(x)
            return pa.StructArray.from_arrays(
                [to_arrow(results[name]) for name in self.outputs], list(self.outputs)
            )

        schema = ", ".join(f"{name} {dtype}" for name, dtype in self.outputs.items())
        scored_df = df.withColumn(
            "_scored", F.arrow_udf(predict, schema)(vector_column(features))
        )
        return scored_df.withColumns(
            {name: F.col("_scored")[name] for name in self.outputs}
        ).drop("_scored")

    def importances(self) -> np.ndarray | None:
        """Return one importance per feature, or None if the model has no built-in measure."""
        return None

    def ensemble(self, features: Sequence[str]) -> Ensemble | None:
        """Return the model as an additive ensemble of leaves, or None if it is not tree-based."""
        return None


def assert_finite(value: Column) -> Column:
    """Return ``value`` if it is finite. A missing or infinite feature in the expression fails the job."""
    return F.when(F.abs(value) < float("inf"), value).otherwise(
        F.raise_error(INVALID_INPUT_MESSAGE)
    )


def class_outputs(classes: np.ndarray, log_scores: np.ndarray) -> dict[str, np.ndarray]:
    """Convert per-class log scores to predictions and posteriors. Ties go to the smallest class label."""
    exp_scores = np.exp(log_scores - log_scores.max(axis=1, keepdims=True))
    posteriors = exp_scores / exp_scores.sum(axis=1, keepdims=True)
    return {
        "prediction": classes[log_scores.argmax(axis=1)].astype(np.int32),
        "probability": posteriors[:, classes == 1].sum(axis=1),
        "posteriors": posteriors,
    }


CLASS_OUTPUTS = {
    "prediction": "int",
    "probability": "double",
    "posteriors": "array<double>",
}


@dataclass(eq=False)
class LearnerModel(FittedStage):
    """A fitted learner that appends ``prediction`` and, for classifiers, the ``probability`` of class 1."""

    features: list[str]
    predictor: Predictor

    def _transform(self, df: DataFrame) -> DataFrame:
        return self.predictor.score(df, self.features)

    def transform_from_logs(self, df: DataFrame) -> DataFrame:
        """For a log-transformed target, append ``log_prediction`` and its uncorrected exponential as ``prediction``."""
        scored_df = self.transform(df).withColumnRenamed("prediction", "log_prediction")
        return scored_df.withColumn("prediction", F.exp("log_prediction"))

    def importances(self, spark: SparkSession) -> DataFrame:
        """Rank features by absolute coefficient or, for trees, by their share of the total split gain."""
        importances = self.predictor.importances()
        if importances is None:
            raise ValueError(
                f"{type(self.predictor).__name__} has no feature importances"
            )
        df = small_table(
            spark,
            zip(self.features, importances.tolist()),
            "feature string, importance double",
        )
        return df.withColumn("place", place(F.round("importance", 9).desc(), "feature"))


@dataclass(eq=False)
class Learner(Stage):
    """An estimator and its hyperparameters. Fitting rejects empty input and missing or infinite values."""

    task: ClassVar[str]
    seed: int = TRAINING_SEED

    @abstractmethod
    def fit_views(self, blocks: Blocks, views: Views) -> dict[Hashable, Predictor]:
        """Train one model per view, sharing scans across views."""

    def for_predictions(self) -> "Learner":
        """Return a learner that makes the same predictions but may skip computing its other outputs."""
        return self

    def _blocks(self, df: DataFrame) -> Blocks:
        if self.roles.target not in df.columns:
            raise InvalidDataError(
                f"The table has no target column {self.roles.target!r}"
            )
        return Blocks.of(df, self.roles, self.seed)

    def _fit_blocks(self, df: DataFrame, blocks: Blocks) -> LearnerModel:
        (predictor,) = self.fit_views(blocks, DEFAULT_VIEWS).values()
        return LearnerModel(self.roles.features(df), predictor)

    def _fit(self, df: DataFrame) -> LearnerModel:
        return self._fit_blocks(df, self._blocks(df))


def fit_learners(df: DataFrame, learners: Sequence[Learner]) -> list[LearnerModel]:
    """Fit learners concurrently. Learners with the same roles and seed share one packed copy of the data."""
    cache_keys = [(learner.roles, learner.seed) for learner in learners]
    packed_blocks = {}
    jobs = []
    with ExitStack() as stack:
        for learner, cache_key in zip(learners, cache_keys):
            if cache_keys.count(cache_key) == 1:
                jobs.append(partial(learner.fit, df))
                continue
            if (first_index := cache_keys.index(cache_key)) not in packed_blocks:
                packed_blocks[first_index] = stack.enter_context(
                    learner._blocks(df).packed()
                )
            jobs.append(partial(learner._fit_blocks, df, packed_blocks[first_index]))
        return run_concurrently(df.sparkSession, jobs)


class FeatureMap(ABC):
    """A dimensionality reduction learned by a selector, applicable to both matrices and DataFrames."""

    @abstractmethod
    def __call__(self, x: np.ndarray) -> np.ndarray: ...

    @abstractmethod
    def names(self, features: Sequence[str]) -> list[str]:
        """Return the output feature names."""

    @abstractmethod
    def apply(self, df: DataFrame, features: Sequence[str]) -> DataFrame:
        """Replace the ``features`` columns with the output features."""


@dataclass(eq=False)
class SelectorModel(FittedStage):
    """Replaces the features of any DataFrame with the selected or extracted ones, without refitting.

    ``scores`` holds the statistics that explain the selection.
    """

    features: list[str]
    mapping: FeatureMap
    scores: DataFrame

    @property
    def selected(self) -> list[str]:
        return self.mapping.names(self.features)

    def _transform(self, df: DataFrame) -> DataFrame:
        return self.mapping.apply(df, self.features)

    def reduction(self) -> DataFrame:
        """Return one row with the feature counts before and after selection and the percentage reduction."""
        n_features = len(self.features)
        n_selected = len(self.selected)
        row = (n_features, n_selected, 100 * (n_features - n_selected) / n_features)
        return small_table(
            self.scores.sparkSession,
            [row],
            "n_features int, n_selected int, reduction_pct double",
        )


@dataclass(eq=False)
class Selector(Stage):
    """A feature selection or extraction method and its hyperparameters."""

    seed: int = TRAINING_SEED

    @abstractmethod
    def fit_views(self, blocks: Blocks, views: Views) -> dict[Hashable, FeatureMap]:
        """Fit one feature map per view, sharing scans across views."""


@dataclass(eq=False)
class FeatureSubset(FeatureMap):
    """Keeps the features selected by ``mask``, preserving their names."""

    mask: np.ndarray

    def __call__(self, x: np.ndarray) -> np.ndarray:
        return x if self.mask.all() else x.compress(self.mask, axis=1)

    def names(self, features: Sequence[str]) -> list[str]:
        return [name for name, is_selected in zip(features, self.mask) if is_selected]

    def apply(self, df: DataFrame, features: Sequence[str]) -> DataFrame:
        return df.drop(
            *(name for name, is_selected in zip(features, self.mask) if not is_selected)
        )
