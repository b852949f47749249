"""Queries on the results and completion status of logged experiment runs."""

from pyspark.sql import DataFrame, SparkSession

from foldsmith.evaluation import run_log, significance
from foldsmith.queries.datasets import read_table


def _read_current_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    return run_log.current_entries(read_table(spark, data_dir, "fold_results"))


def cv_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean and standard deviation of each metric across folds for every logged experiment."""
    return run_log.metric_summary(
        _read_current_entries(spark, data_dir).where("succeeded"), run_log.EXPERIMENT
    )


def feature_reduction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise the selected feature count and the percentage reduction for each logged experiment."""
    latest_df = run_log.current_entries(
        read_table(spark, data_dir, "fold_results"), ["n_selected"]
    )
    feature_counts_df = run_log.selected_widths(
        latest_df.where("succeeded"), run_log.EXPERIMENT
    )
    runs_df = read_table(spark, data_dir, "runs").select("run_id", "n_features")
    return run_log.reduction_rates(
        feature_counts_df.join(runs_df, "run_id"), run_log.EXPERIMENT
    )


def leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one summary row for each experiment whose five folds all succeeded."""
    return run_log.finished_experiments(
        _read_current_entries(spark, data_dir), read_table(spark, data_dir, "runs")
    )


def unfinished_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the failed or unlogged folds that must be trained on restart."""
    latest_df = run_log.current_entries(read_table(spark, data_dir, "fold_results"), [])
    return run_log.folds_to_train(latest_df, read_table(spark, data_dir, "runs"))


def compare_models_across_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare classifier accuracy across all logged runs and folds with an approximate Wilcoxon signed-rank test."""
    latest_df = run_log.current_entries(
        read_table(spark, data_dir, "fold_results"), ["accuracy"]
    )
    accuracy_df = latest_df.where("succeeded AND accuracy IS NOT NULL")
    differences_df = significance.paired_differences(
        accuracy_df, [], ["run_id", "selector", "fold"], "accuracy"
    )
    return significance.approx_signed_rank_test(differences_df).withColumnRenamed(
        "n_blocks", "n_pairs"
    )
