"""Streaming queries. Rerunning a query with the same ``folder`` resumes it from its checkpoint."""

from pyspark.sql import DataFrame, SparkSession

from foldsmith.operators.quantiles import exact_medians
from foldsmith.operators.shapley import Ensemble
from foldsmith.queries.datasets import (
    CLASS_SCORES_SCHEMA,
    FIRMS,
    FOLD_RESULTS_SCHEMA,
    HOMES,
    read_table,
    table_path,
)
from foldsmith.runtime import scratch_folder_path
from foldsmith.streaming import jobs
from foldsmith.streaming.runner import read_parquet_stream


def stream_price_listings(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Predict the price of each incoming listing once, using the stored random forest."""
    forest = Ensemble.from_table(read_table(spark, data_dir, "forest_leaves"))
    fill_values = exact_medians(HOMES.read(spark, data_dir), forest.features)
    listings = read_parquet_stream(
        spark, table_path(data_dir, "home_listings"), HOMES.arrivals_schema
    )
    folder = folder or scratch_folder_path(spark, "listing-prices")
    predictions = jobs.score_stream(
        listings, forest, fill_values, "listing_id", "listed_at", folder
    )
    return predictions.selectExpr(
        "listing_id",
        "listed_at",
        "prediction AS log_prediction",
        "exp(prediction) AS predicted_price",
    )


def stream_filing_quality(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Count missing and infinite values in the incoming filings, per day and feature."""
    filings = read_parquet_stream(
        spark, table_path(data_dir, "firm_filings"), FIRMS.arrivals_schema
    )
    folder = folder or scratch_folder_path(spark, "filing-quality")
    daily_stats = jobs.track_quality(
        filings, FIRMS.features, "filing_id", "filed_at", folder
    )
    return daily_stats.withColumnRenamed("n_rows", "n_filings")


def stream_error_rates(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Compute each classifier's daily accuracy and error rates from its incoming test set predictions."""
    scores = read_parquet_stream(
        spark, table_path(data_dir, "class_scores"), CLASS_SCORES_SCHEMA
    ).where("phase = 'test'")
    folder = folder or scratch_folder_path(spark, "error-rates")
    return jobs.track_error_rates(scores, ["study_id", "model"], "scored_at", folder)


def store_fold_metrics(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Upsert incoming log entries into the metric store and return the latest metrics for each fold."""
    entries = read_parquet_stream(
        spark, table_path(data_dir, "fold_results"), FOLD_RESULTS_SCHEMA
    )
    return jobs.track_fold_metrics(
        entries, folder or scratch_folder_path(spark, "fold-metrics")
    ).read()
