"""Streaming jobs. Each processes all available input and returns its full output table.

Results are independent of batch boundaries, input order and restarts. Event times must be non-null, and a
redelivered row must have the same event time as the original.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from foldsmith.evaluation.classification import (
    SUMMARY_METRICS,
    confusion_counts,
    metric_exprs,
)
from foldsmith.functions.columns import name_at, vector_column
from foldsmith.operators.imputation import fill_numeric_columns
from foldsmith.operators.shapley import Ensemble
from foldsmith.sources.metric_store import MetricStore
from foldsmith.streaming.runner import (
    append_deduplicated,
    run_available_now,
    aggregate_deduplicated,
    upsert_aggregates,
    utc_day,
)


def score_stream(
    stream: DataFrame,
    model: Ensemble,
    fill_values: Mapping[str, float | None],
    id_column: str,
    time_column: str,
    output_dir: str,
) -> DataFrame:
    """Write one ``prediction`` per ID. Rows are scored before deduplication, so only three columns are shuffled."""
    scored = fill_numeric_columns(stream, fill_values).select(
        id_column, time_column, model.prediction().alias("prediction")
    )
    return append_deduplicated(scored, id_column, time_column, output_dir)


def track_quality(
    stream: DataFrame,
    features: Sequence[str],
    id_column: str,
    time_column: str,
    output_dir: str,
) -> DataFrame:
    """Track row, missing and infinite counts and the min/max of finite values per UTC day and feature."""
    finite_expr = "IF(abs(value) < double('inf'), value, NULL)"

    def aggregate_batch(df: DataFrame) -> DataFrame:
        return (
            df.select("day", F.posexplode("values").alias("position", "value"))
            .groupBy("day", name_at(features).alias("feature"))
            .agg(
                F.expr("count(*) AS n_rows"),
                F.expr("count_if(value IS NULL OR isnan(value)) AS n_missing"),
                F.expr("count_if(abs(value) = double('inf')) AS n_infinite"),
                F.expr(f"min({finite_expr}) AS min_value"),
                F.expr(f"max({finite_expr}) AS max_value"),
            )
        )

    reducers = {
        "n_rows": F.sum,
        "n_missing": F.sum,
        "n_infinite": F.sum,
        "min_value": F.min,
        "max_value": F.max,
    }
    merge_exprs = [reducer(name).alias(name) for name, reducer in reducers.items()]
    events = stream.select(
        id_column,
        utc_day(time_column).alias("day"),
        vector_column(features).alias("values"),
    )
    return aggregate_deduplicated(
        events, id_column, aggregate_batch, ["day", "feature"], merge_exprs, output_dir
    )


def track_error_rates(
    predictions: DataFrame, keys: Sequence[str], time_column: str, output_dir: str
) -> DataFrame:
    """Track confusion counts, accuracy and both error rates per group and UTC day."""
    daily_counts = confusion_counts(
        predictions.withColumn("day", utc_day(time_column)), [*keys, "day"]
    )
    return upsert_aggregates(
        daily_counts.select("*", *metric_exprs(SUMMARY_METRICS)),
        [*keys, "day"],
        output_dir,
    )


def track_fold_metrics(entries: DataFrame, output_dir: str) -> MetricStore:
    """Merge a stream of run log entries into the metric store in ``output_dir``."""
    table_path = f"{output_dir}/table"

    def merge_batch(batch_df: DataFrame, _: int) -> None:
        MetricStore(batch_df.sparkSession, table_path).merge(batch_df)

    run_available_now(
        entries.sparkSession, entries.writeStream.foreachBatch(merge_batch), output_dir
    )
    return MetricStore(entries.sparkSession, table_path)
