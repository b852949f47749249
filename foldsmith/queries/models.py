"""Queries that train individual models and score rows with them."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from foldsmith.evaluation.classification import summary_metrics
from foldsmith.functions.columns import unpack_array_sql
from foldsmith.learning.base import Learner
from foldsmith.learning.boosting import BoostedRegressor
from foldsmith.learning.forest import ForestRegressor
from foldsmith.learning.linear import LeastSquares, LinearDiscriminant
from foldsmith.learning.network import NeuralClassifier
from foldsmith.learning.selectors import PrincipalComponents
from foldsmith.learning.svm import KERNELS, SupportVectorClassifier
from foldsmith.operators.grouping import union_all
from foldsmith.operators.oversampling import Smote
from foldsmith.operators.profile import class_sizes
from foldsmith.operators.scaling import Standardiser
from foldsmith.plans.training import (
    Trained,
    holdout_predictions,
    holdout_predictions_per_learner,
    train,
    train_models,
)
from foldsmith.queries.datasets import FIRMS, HOMES, read_table
from foldsmith.runtime import (
    unique_folder_path,
    materialise,
    get_shared_folder,
    small_table,
)
from foldsmith.sources.reports import Report
from foldsmith.stage import Roles

EMBEDDING_WIDTH = 64


def linear_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the least-squares coefficients of log price on standardised features, ranked by magnitude."""
    model = LeastSquares(HOMES.roles).fit(
        HOMES.standardised(spark, data_dir, log_target=True)
    )
    return model.predictor.terms(spark, model.features)


def price_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict a price for each new listing, fitting the model and preprocessing on historical sales only."""
    pipeline = train(
        spark,
        HOMES.read(spark, data_dir),
        HOMES.roles,
        LeastSquares(),
        drop=HOMES.drop,
        log_target=True,
    )
    scored_df = pipeline.predict(HOMES.read_arrivals(spark, data_dir))
    prices_df = scored_df.selectExpr(
        "listing_id", "log_prediction", "prediction AS predicted_price"
    )
    return prices_df.dropDuplicates(["listing_id"])


def _log_price_holdout(
    spark: SparkSession, data_dir: str, learner: Learner
) -> DataFrame:
    scored_df = holdout_predictions(
        HOMES.cleaned(spark, data_dir, log_target=True), learner
    )
    return scored_df.selectExpr(
        "row_id", "held_out", "price AS log_price", "prediction"
    )


def forest_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict log prices with a random forest for the training rows and a 20% holdout set."""
    return _log_price_holdout(spark, data_dir, ForestRegressor(HOMES.roles))


def boosted_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict log prices with boosted trees for the training rows and a 20% holdout set."""
    return _log_price_holdout(spark, data_dir, BoostedRegressor(HOMES.roles))


def lda_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each new filing's class and bankruptcy probability with LDA, rejecting rows with infinite values."""
    pipeline = train(
        spark,
        FIRMS.read(spark, data_dir),
        FIRMS.roles,
        LinearDiscriminant(),
        drop=FIRMS.drop,
    )
    scored_df = pipeline.predict_or_reject(
        FIRMS.read_arrivals(spark, data_dir), "filing_id"
    )
    return scored_df.select(
        "filing_id", "status", "probability", "prediction"
    ).dropDuplicates(["filing_id", "status"])


def svm_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return SVM margins and calibrated bankruptcy probabilities, with 20% of rows held out from training."""
    scored_df = holdout_predictions(
        FIRMS.standardised(spark, data_dir), SupportVectorClassifier(FIRMS.roles)
    )
    return scored_df.select(
        "row_id", "held_out", "bankrupt", "margin", "probability", "prediction"
    )


def svm_kernel_sweep(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return each company's margin for every SVM kernel on the same split, and write holdout metrics to ``metrics``."""
    firms_df = materialise(FIRMS.standardised(spark, data_dir))
    learners = [
        SupportVectorClassifier(FIRMS.roles, kernel=kernel, probabilities=False)
        for kernel in KERNELS
    ]

    def select_margins(kernel: str, scored_df: DataFrame) -> DataFrame:
        return scored_df.select(
            F.lit(kernel).alias("kernel"),
            "row_id",
            "held_out",
            "bankrupt",
            "margin",
            "prediction",
        )

    report = Report(spark, output or get_shared_folder(spark), "kernels")
    report.write(
        {
            "predictions": union_all(
                list(
                    map(
                        select_margins,
                        KERNELS,
                        holdout_predictions_per_learner(firms_df, learners),
                    )
                )
            )
        }
    )
    holdout_df = (
        report["predictions"].where("held_out").withColumnRenamed("bankrupt", "label")
    )
    report.write({"metrics": summary_metrics(holdout_df, ["kernel"])})
    return report["predictions"]


def score_with_saved_models(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Train and save three classifiers with their preprocessing, then reload them to score the new filings."""
    learners = {
        "lda": LinearDiscriminant(),
        "svm": SupportVectorClassifier(),
        "nn": NeuralClassifier(),
    }
    firms_df = FIRMS.read(spark, data_dir)
    model_dir = unique_folder_path(output or get_shared_folder(spark), "models")
    pipelines = train_models(
        spark,
        firms_df,
        FIRMS.roles,
        learners,
        PrincipalComponents(),
        FIRMS.drop,
        balance=Smote(),
    )
    for name, pipeline in pipelines.items():
        pipeline.save(spark, f"{model_dir}/{name}")

    def load_and_score(name: str) -> DataFrame:
        loaded_pipeline = Trained.load(spark, f"{model_dir}/{name}")
        scored_df = loaded_pipeline.predict_or_reject(
            FIRMS.read_arrivals(spark, data_dir), "filing_id"
        )
        return scored_df.select(
            F.lit(name).alias("model"),
            "filing_id",
            "status",
            "probability",
            "prediction",
        )

    return union_all([load_and_score(name) for name in learners]).dropDuplicates(
        ["model", "filing_id", "status"]
    )


def neural_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict bankruptcy probabilities with a small neural network, with 20% of rows held out from training."""
    scored_df = holdout_predictions(
        FIRMS.standardised(spark, data_dir), NeuralClassifier(FIRMS.roles)
    )
    return scored_df.select(
        "row_id", "held_out", "bankrupt", "probability", "prediction"
    )


def multiclass_lda(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Predict the most probable class for each valid embedding with LDA, and write the accuracy to ``metrics``."""
    roles = Roles(target="label", id="vec_id")
    embeddings_df = (
        read_table(spark, data_dir, "embeddings")
        .where(f"label IS NOT NULL AND size(embedding) = {EMBEDDING_WIDTH}")
        .where("forall(embedding, x -> abs(x) < float('inf'))")
        .selectExpr(
            "vec_id",
            "label",
            *unpack_array_sql(
                "embedding", [f"x{index}" for index in range(EMBEDDING_WIDTH)]
            ),
        )
    )
    class_counts = class_sizes(embeddings_df, "label")
    if sum(class_counts.values()) <= len(class_counts):
        return small_table(
            spark, [], "vec_id bigint, label int, prediction int, probability double"
        )
    scaled_df = Standardiser(roles).fit(embeddings_df).transform(embeddings_df)
    scored_df = LinearDiscriminant(roles).fit(scaled_df).transform(scaled_df)
    report = Report(spark, output or get_shared_folder(spark), "multiclass")
    predictions_df = scored_df.selectExpr(
        "vec_id", "label", "prediction", "array_max(posteriors) AS probability"
    )
    report.write({"predictions": predictions_df})
    report.write(
        {
            "metrics": summary_metrics(report["predictions"], []).drop(
                "tn", "fp", "fn", "tp"
            )
        }
    )
    return report["predictions"]
