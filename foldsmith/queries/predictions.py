"""Queries that evaluate stored predictions across all studies and models."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from foldsmith.evaluation import classification, curves, regression, significance
from foldsmith.queries.datasets import read_table

MODEL = ("study_id", "model")
FOLD = (*MODEL, "fold")


def _read_held_out_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "class_scores").where("phase = 'test'")


def _threshold_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return curves.threshold_counts(_read_held_out_scores(spark, data_dir), FOLD)


def prediction_vs_actual(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return predicted and actual prices in dollars, with their combined range per model."""
    pairs_df = regression.paired_values(
        read_table(spark, data_dir, "price_scores"), MODEL, "score_id", F.col("is_log")
    )
    return pairs_df.withColumnsRenamed(
        {"actual": "actual_price", "predicted": "predicted_price"}
    )


def regression_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute RMSE, MAE and R-squared for each fold whose target is in dollars."""
    return regression.error_metrics(
        read_table(spark, data_dir, "price_scores").where("NOT is_log"), FOLD
    )


def log_space_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute error metrics, in log space and in dollars, for each fold with a log-transformed target."""
    log_scores_df = read_table(spark, data_dir, "price_scores").where("is_log")
    return regression.log_error_metrics(log_scores_df, FOLD).drop("mean_target")


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's holdout confusion matrix, as counts and normalised by true class."""
    return classification.binary_confusion_matrices(
        _read_held_out_scores(spark, data_dir), MODEL
    )


def classification_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's holdout accuracy, precision, recall, F1 and error rates."""
    return classification.binary_metrics(_read_held_out_scores(spark, data_dir), MODEL)


def cv_fold_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute seven metrics per fold, on both training and holdout rows, to assess model stability."""
    return curves.metrics_with_auc(
        read_table(spark, data_dir, "class_scores"), [*FOLD, "phase"]
    )


def fold_score_boxes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute box plot statistics across folds for each model's seven holdout metrics."""
    return curves.metric_boxplot_stats(
        curves.metrics_with_auc(_read_held_out_scores(spark, data_dir), FOLD), MODEL
    )


def overfit_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the gap between each model's training and holdout accuracy."""
    fold_accuracy_df = classification.compute_accuracy(
        read_table(spark, data_dir, "class_scores"), [*FOLD, "phase"]
    )
    return classification.overfitting(fold_accuracy_df, MODEL)


def roc_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the full ROC curve for each fold."""
    return curves.roc_points(_threshold_counts(spark, data_dir), FOLD)


def pr_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the full precision-recall curve for each fold."""
    return curves.precision_recall_points(_threshold_counts(spark, data_dir), FOLD)


def ranking_areas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean and standard deviation of each model's ROC AUC and average precision across folds."""
    return curves.mean_auc(_threshold_counts(spark, data_dir), MODEL)


def mean_roc_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average each model's ROC curve across folds at 100 points."""
    return curves.mean_roc(_threshold_counts(spark, data_dir), MODEL)


def mean_pr_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average each model's precision-recall curve across folds at 100 points, and include the chance level."""
    return curves.mean_precision_recall(_threshold_counts(spark, data_dir), MODEL)


def approx_roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate each model's ROC AUC over all holdout rows to within 0.002, without ranking the rows."""
    return curves.sketched_roc_area(_read_held_out_scores(spark, data_dir), MODEL)


def calibration_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each model's predicted probabilities with observed frequencies in ten bins."""
    return classification.calibration(_read_held_out_scores(spark, data_dir), MODEL)


def probability_losses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the Brier score and log loss of each model's predicted probabilities."""
    return classification.score_losses(_read_held_out_scores(spark, data_dir), MODEL)


def error_analysis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down each model's misclassifications by error type and flag whether it is overconfident on them."""
    return classification.error_breakdown(_read_held_out_scores(spark, data_dir), MODEL)


def error_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's score histograms for correct and incorrect predictions and for each error type."""
    return classification.score_histograms(
        _read_held_out_scores(spark, data_dir), MODEL, "score_id"
    )


def minmax_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Min-max scale margins to [0, 1] within each fold, for models that output only margins."""
    return classification.rescaled_margins(
        _read_held_out_scores(spark, data_dir), FOLD, "score_id"
    )


def wilcoxon_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a Wilcoxon signed-rank test on fold accuracy for each pair of models in a study."""
    fold_accuracy_df = classification.compute_accuracy(
        _read_held_out_scores(spark, data_dir), FOLD
    )
    differences_df = significance.paired_differences(
        fold_accuracy_df, ["study_id"], ["fold"], "accuracy"
    )
    return significance.exact_signed_rank_test(
        differences_df, ["study_id"]
    ).withColumnRenamed("n_blocks", "n_folds")


def friedman_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a Friedman test for differences in fold accuracy among the models in each study."""
    fold_accuracy_df = classification.compute_accuracy(
        _read_held_out_scores(spark, data_dir), FOLD
    )
    result_df = significance.friedman(
        fold_accuracy_df, ["study_id"], ["fold"], "accuracy"
    )
    return result_df.selectExpr(
        "study_id",
        "n_models",
        "int(n_blocks) AS n_folds",
        "statistic",
        "p_value",
        "significant",
    )
