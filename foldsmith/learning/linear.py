"""Least squares regression and linear discriminant analysis, both solved in closed form from a single scan."""

from collections.abc import Hashable, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from foldsmith.errors import InvalidDataError
from foldsmith.functions.columns import (
    double_sql,
    add_projection_barrier,
    place,
    quoted,
)
from foldsmith.learning.base import (
    CLASS_OUTPUTS,
    Learner,
    Predictor,
    assert_finite,
    class_outputs,
)
from foldsmith.learning.blocks import Blocks, Views
from foldsmith.learning.moments import Moments, class_moments, joint_moments
from foldsmith.runtime import small_table
from foldsmith.tasks import CLASSIFICATION, REGRESSION

# Eigenvalues below this fraction of the largest are treated as exact collinearity.
COLLINEARITY_TOLERANCE = 1e-12


def _sum_sql(terms: Sequence[str]) -> str:
    """Build a SQL sum as a balanced tree, which keeps parser recursion shallow even with many features."""
    mid = len(terms) // 2
    return f"({_sum_sql(terms[:mid])} + {_sum_sql(terms[mid:])})" if mid else terms[0]


@dataclass(eq=False)
class LinearFunction(Predictor):
    coefficients: np.ndarray
    intercept: float

    def __call__(self, x: np.ndarray) -> dict[str, np.ndarray]:
        return {"prediction": x @ self.coefficients + self.intercept}

    def score(self, df: DataFrame, features: Sequence[str]) -> DataFrame:
        terms = [
            f"{double_sql(weight)} * {quoted(name)}"
            for name, weight in zip(features, self.coefficients)
        ]
        scored_df = add_projection_barrier(df).withColumn(
            "prediction", F.expr(_sum_sql([double_sql(self.intercept), *terms]))
        )
        return scored_df.withColumn("prediction", assert_finite(F.col("prediction")))

    def importances(self) -> np.ndarray:
        return np.abs(self.coefficients)

    def terms(self, spark: SparkSession, features: Sequence[str]) -> DataFrame:
        """Return the coefficients ranked by absolute value, plus the intercept with a null rank."""
        rows = [
            (name, value, abs(value))
            for name, value in zip(features, self.coefficients.tolist())
        ]
        schema = "term string, coefficient double, importance double"
        terms_df = small_table(
            spark, [*rows, ("(intercept)", self.intercept, None)], schema
        )
        rank = place(F.round("importance", 9).desc_nulls_last(), "term")
        return terms_df.withColumn(
            "place", F.when(F.col("importance").isNotNull(), rank)
        )


@dataclass(eq=False)
class LeastSquares(Learner):
    """Ordinary least squares with an intercept. Uses the minimum-norm solution when features are collinear."""

    task = REGRESSION

    def fit_views(self, blocks: Blocks, views: Views) -> dict[Hashable, LinearFunction]:
        return {
            name: self._solve(moments)
            for name, moments in joint_moments(blocks, views).items()
        }

    @staticmethod
    def _solve(moments: Moments) -> LinearFunction:
        """Solve the normal equations, detecting collinearity on correlations so feature scale does not affect it."""
        scatter = moments.scatter[:-1, :-1]
        scale = np.sqrt(np.where(scatter.diagonal() > 0, scatter.diagonal(), 1.0))
        eigvals, eigvecs = np.linalg.eigh(scatter / np.outer(scale, scale))
        retained = eigvals > COLLINEARITY_TOLERANCE * eigvals[-1]
        eigvecs = eigvecs / scale[:, None]
        coefficients = eigvecs[:, retained] @ (
            moments.scatter[-1, :-1] @ eigvecs[:, retained] / eigvals[retained]
        )
        null_space = np.linalg.qr(eigvecs[:, ~retained])[0]
        coefficients -= null_space @ (coefficients @ null_space)
        return LinearFunction(
            coefficients, float(moments.mean[-1] - moments.mean[:-1] @ coefficients)
        )


@dataclass(eq=False)
class Discriminant(Predictor):
    """A classifier with one linear log score per class."""

    outputs = CLASS_OUTPUTS
    classes: np.ndarray
    weights: np.ndarray
    offsets: np.ndarray

    def __call__(self, x: np.ndarray) -> dict[str, np.ndarray]:
        return class_outputs(
            self.classes, np.einsum("ij,kj->ik", x, self.weights) + self.offsets
        )

    def score(self, df: DataFrame, features: Sequence[str]) -> DataFrame:
        """Append the class outputs. For classes 0 and 1, compute the log odds in SQL to avoid a Python UDF."""
        if self.classes.tolist() != [0, 1]:
            return super().score(df, features)
        log_odds = LinearFunction(
            self.weights[1] - self.weights[0], self.offsets[1] - self.offsets[0]
        )
        negative_prob, positive_prob = (
            1 / (1 + F.exp(sign * F.col("prediction"))) for sign in (1, -1)
        )
        outputs = {
            "prediction": (positive_prob > 0.5).cast("int"),
            "probability": positive_prob,
            "posteriors": F.array(negative_prob, positive_prob),
        }
        return log_odds.score(df, features).withColumns(outputs)

    def importances(self) -> np.ndarray:
        return np.ptp(self.weights, axis=0)


@dataclass(eq=False)
class LinearDiscriminant(Learner):
    """Multiclass linear discriminant analysis: Gaussian classes with empirical priors and a pooled covariance.

    Covariance eigenvectors with eigenvalues below ``min_variance`` are ignored, so standardise the features first.
    """

    task = CLASSIFICATION
    min_variance: float = 1e-8

    def fit_views(self, blocks: Blocks, views: Views) -> dict[Hashable, Discriminant]:
        return {
            name: self._solve(moments_by_class)
            for name, moments_by_class in class_moments(blocks, views).items()
        }

    def _solve(self, moments_by_class: dict[int, Moments]) -> Discriminant:
        counts, means, scatters = map(np.array, zip(*moments_by_class.values()))
        if counts.sum() <= len(counts):
            raise InvalidDataError("A linear discriminant needs more rows than classes")
        eigvals, eigvecs = np.linalg.eigh(
            scatters.sum(axis=0) / (counts.sum() - len(counts))
        )
        retained = eigvals >= self.min_variance
        priors = counts / counts.sum()
        overall_mean = priors @ means
        weights = (
            (means - overall_mean)
            @ eigvecs[:, retained]
            / eigvals[retained]
            @ eigvecs[:, retained].T
        )
        offsets = np.log(priors) - np.sum(weights * (means + overall_mean), axis=1) / 2
        return Discriminant(np.array(list(moments_by_class)), weights, offsets)
