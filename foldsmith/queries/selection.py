"""Feature scoring, selection and extraction queries."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from foldsmith.functions.columns import number_at
from foldsmith.learning.clusters import ClusterDistances
from foldsmith.learning.linear import LeastSquares
from foldsmith.learning.selectors import (
    AnovaSelector,
    CorrelationSelector,
    LassoSelector,
    PrincipalComponents,
)
from foldsmith.learning.stepwise import StepwiseSelector
from foldsmith.operators.feature_scores import (
    compare_rankings,
    forest_importances,
    overlap_sizes,
)
from foldsmith.operators.mutual_information import mutual_information_scores
from foldsmith.queries.datasets import FIRMS, HOMES
from foldsmith.runtime import get_shared_folder
from foldsmith.sources.reports import Report


def anova_select(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each firm feature's class separation with ANOVA and flag the significant features."""
    return AnovaSelector(FIRMS.roles).fit(FIRMS.read(spark, data_dir)).scores


def mutual_information(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank firm features by mutual information with bankruptcy, which also captures nonlinear dependence."""
    return mutual_information_scores(
        FIRMS.read(spark, data_dir), FIRMS.features, "bankrupt", "row_id"
    )


def forest_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank firm features by random forest feature importance."""
    return forest_importances(FIRMS.read(spark, data_dir), FIRMS.roles)


def importance_consensus(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Compare three rankings of the firm features for agreement, and write the overlap sizes to ``overlap``."""
    rankings = compare_rankings(FIRMS.read(spark, data_dir), FIRMS.roles)
    Report(spark, output or get_shared_folder(spark), "consensus").write(
        {"overlap": overlap_sizes(rankings)}
    )
    return rankings


def pca_select(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Project each firm onto the principal components that together explain over 80% of the variance.

    The loadings are written to ``components``, and the input and output dimensions to ``reduction``.
    """
    firms = FIRMS.standardised(spark, data_dir)
    model = PrincipalComponents(FIRMS.roles).fit(firms)
    report = Report(spark, output or get_shared_folder(spark), "pca")
    report.write({"components": model.scores, "reduction": model.reduction()})
    coordinates = F.posexplode(model.mapping.coordinates(model.features)).alias(
        "position", "coordinate"
    )
    return firms.select("row_id", coordinates).select(
        "row_id",
        F.expr("position + 1 AS component"),
        "coordinate",
        number_at(model.mapping.shares).alias("explained_share"),
    )


def kmeans_distance_features(
    spark: SparkSession, data_dir: str, k: int = 2
) -> DataFrame:
    """Return each firm's distances to the ``k`` centroids, and its nearest cluster."""
    firms = FIRMS.standardised(spark, data_dir)
    model = ClusterDistances(FIRMS.roles, counts=[k]).fit(firms)
    distances_df = model.mapping.measure(firms, model.features)
    nearest_cluster_sql = "int(array_position(distances, array_min(distances))) - 1"
    return distances_df.selectExpr(
        "row_id", f"{nearest_cluster_sql} AS cluster", "distances"
    )


def kmeans_k_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each cluster count, return the MSE of a least squares regression of log price on centroid distances."""
    search = ClusterDistances(HOMES.roles, judge=LeastSquares())
    return search.fit(
        HOMES.standardised(spark, data_dir, log_target=True)
    ).scores.withColumnRenamed("score", "mse")


def stepwise_select(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the elimination order of the firm features and the cross-validated precision at each feature count."""
    return StepwiseSelector(FIRMS.roles).fit(FIRMS.standardised(spark, data_dir)).scores


def correlation_select(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each home feature's correlation with price, and whether it meets the selection threshold."""
    return CorrelationSelector(HOMES.roles).fit(HOMES.cleaned(spark, data_dir)).scores


def lasso_select(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each home feature's lasso coefficient in dollars per standard deviation, selecting the nonzero ones."""
    return LassoSelector(HOMES.roles).fit(HOMES.standardised(spark, data_dir)).scores
