"""Confusion counts, metrics and error analysis for classifiers."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from foldsmith.functions.columns import as_double_sql, ratio_or_zero, stable_stddev_pop
from foldsmith.operators.distributions import bin_counts
from foldsmith.operators.grouping import with_group_aggregates

# Confusion matrix cells as (label, prediction).
CONFUSION_CELLS = {"tn": (0, 0), "fp": (0, 1), "fn": (1, 0), "tp": (1, 1)}

# Metrics as (numerator, denominator); a zero denominator gives 0.
METRIC_RATIOS = {
    "accuracy": ("tp + tn", "tn + fp + fn + tp"),
    "precision": ("tp", "tp + fp"),
    "recall": ("tp", "tp + fn"),
    "f1": ("2 * tp", "2 * tp + fp + fn"),
    "type1_error": ("fp", "fp + tn"),
    "type2_error": ("fn", "fn + tp"),
}
SUMMARY_METRICS = ("accuracy", "type1_error", "type2_error")

SCORE_CLIP = 2.0**-52
CONFIDENT_ABOVE, CONFIDENT_BELOW = 0.7, 0.3
OVERCONFIDENT_PERCENT = 30
OUTCOME_BINS, ERROR_TYPE_BINS = 30, 20


def confusion_count_exprs() -> list[Column]:
    """Return aggregate expressions for ``tn``, ``fp``, ``fn`` and ``tp``."""
    return [
        F.expr(f"count_if(label = {y} AND prediction = {p}) AS {cell}")
        for cell, (y, p) in CONFUSION_CELLS.items()
    ]


def metric_exprs(names: Sequence[str] = tuple(METRIC_RATIOS)) -> list[Column]:
    """Return expressions that compute the named metrics from the four confusion count columns."""
    return [
        ratio_or_zero(*map(F.expr, METRIC_RATIOS[name])).alias(name) for name in names
    ]


def confusion_counts(predictions: DataFrame, keys: Sequence[str]) -> DataFrame:
    return predictions.groupBy(*keys).agg(*confusion_count_exprs())


def binary_confusion_matrices(predictions: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return all four confusion matrix cells per group, as counts and as fractions of the true class."""
    cells_sql = ", ".join(
        f"struct({y} AS label, {p} AS prediction, {cell} AS n, "
        f"try_divide({cell}, {'fn + tp' if y else 'tn + fp'}) AS share)"
        for cell, (y, p) in CONFUSION_CELLS.items()
    )
    return confusion_counts(predictions, keys).selectExpr(
        *keys, f"inline(array({cells_sql}))"
    )


def confusion_matrices(
    counts: DataFrame, keys: Sequence[str], num_classes: int
) -> DataFrame:
    """Zero-fill the missing cells of ``counts(*keys, label, prediction, n)``. Classes are indexed from 0."""
    all_classes_sql = f"explode(sequence(0, {num_classes - 1}))"
    labels = (
        counts.select(*keys).distinct().selectExpr("*", f"{all_classes_sql} AS label")
    )
    padded_counts = counts.unionByName(
        labels.selectExpr("*", f"{all_classes_sql} AS prediction", "0 AS n")
    )
    return padded_counts.groupBy(*keys, "label", "prediction").agg(
        F.sum("n").alias("n")
    )


def agreement_metric_exprs() -> dict[str, Column]:
    """Return aggregates for the Matthews correlation ``mcc`` and Cohen's ``kappa``; a zero denominator gives 0."""
    tn, fp, fn, tp = (
        F.expr(f"double(count_if(label = {y} AND prediction = {p}))")
        for y, p in CONFUSION_CELLS.values()
    )
    determinant = tp * tn - fp * fn
    return {
        "mcc": ratio_or_zero(
            determinant, F.sqrt((tp + fp) * (tp + fn) * (tn + fp) * (tn + fn))
        ),
        "kappa": ratio_or_zero(
            2 * determinant, (tp + fp) * (fp + tn) + (tp + fn) * (fn + tn)
        ),
    }


def binary_metrics(predictions: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute the row count, accuracy, precision, recall, F1 and type I and II error rates per group."""
    return confusion_counts(predictions, keys).select(
        *keys, F.expr("tn + fp + fn + tp AS n"), *metric_exprs()
    )


def summary_metrics(
    predictions: DataFrame,
    keys: Sequence[str],
    extra_aggs: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Compute accuracy for any number of classes, and type I and II error rates (0 unless the classes are 0 and 1).

    ``extra_aggs`` maps output column names to additional aggregates to compute in the same job.
    """
    extra_aggs = extra_aggs or {}
    aggregated = predictions.groupBy(*keys).agg(
        F.count("*").alias("n"),
        *confusion_count_exprs(),
        F.expr("count_if(label = prediction) / count(*) AS accuracy"),
        *(aggregate.alias(name) for name, aggregate in extra_aggs.items()),
    )
    is_binary = F.expr("n = tn + fp + fn + tp")
    error_names = SUMMARY_METRICS[1:]
    error_rates = [
        F.when(is_binary, rate).otherwise(0.0).alias(name)
        for name, rate in zip(error_names, metric_exprs(error_names))
    ]
    return aggregated.select(
        *keys, "n", *CONFUSION_CELLS, "accuracy", *error_rates, *extra_aggs
    )


def compute_accuracy(predictions: DataFrame, keys: Sequence[str]) -> DataFrame:
    return predictions.groupBy(*keys).agg(
        F.expr("count_if(label = prediction) / count(*) AS accuracy")
    )


def overfitting(
    fold_accuracy: DataFrame, keys: Sequence[str], tolerance: float = 0.05
) -> DataFrame:
    """Flag overfitting from mean train minus mean test accuracy, given one ``accuracy`` per fold and ``phase``."""
    means = [
        F.expr(f"avg(IF(phase = '{phase}', accuracy, NULL)) AS {phase}_accuracy")
        for phase in ("train", "test")
    ]
    return (
        fold_accuracy.groupBy(*keys)
        .agg(*means)
        .withColumn("gap", F.expr("round(train_accuracy - test_accuracy, 12)"))
        .where("gap IS NOT NULL")
        .withColumn("overfit", F.col("gap") > tolerance)
    )


def filter_scored_rows(predictions: DataFrame) -> DataFrame:
    """Keep rows whose ``score`` is neither null nor NaN."""
    return predictions.where("score IS NOT NULL AND NOT isnan(score)")


def calibration(
    predictions: DataFrame, keys: Sequence[str], num_bins: int = 10
) -> DataFrame:
    """Compute the mean score and positive rate per equal-width bin; a score on an edge falls in the lower bin."""
    bin_index_sql = " + ".join(
        ["0", *(f"int(score > {edge / num_bins}D)" for edge in range(1, num_bins))]
    )
    return (
        filter_scored_rows(predictions)
        .groupBy(*keys, F.expr(bin_index_sql).alias("bin"))
        .agg(
            F.count("*").alias("n"),
            F.avg("score").alias("mean_score"),
            F.avg("label").alias("positive_rate"),
        )
    )


def score_losses(predictions: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute the Brier score and log loss. For log loss, scores are clipped away from 0 and 1."""
    clipped = F.greatest(F.lit(SCORE_CLIP), F.least("score", F.lit(1 - SCORE_CLIP)))
    row_log_loss = -F.log(F.when(F.col("label") == 1, clipped).otherwise(1 - clipped))
    return (
        filter_scored_rows(predictions)
        .groupBy(*keys)
        .agg(
            F.count("*").alias("n"),
            F.expr("avg((score - label) * (score - label)) AS brier"),
            F.avg(row_log_loss).alias("log_loss"),
        )
    )


def error_breakdown(predictions: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Count errors by type, summarise the scores of correct and incorrect predictions, and flag overconfidence."""
    score = F.col("score")
    is_error = F.col("label") != F.col("prediction")
    is_confident_error = is_error & (
        (score > CONFIDENT_ABOVE) | (score < CONFIDENT_BELOW)
    )
    return (
        filter_scored_rows(predictions)
        .groupBy(*keys)
        .agg(
            F.count("*").alias("n"),
            F.count_if(is_error & (F.col("label") == 0)).alias("false_positives"),
            F.count_if(is_error & (F.col("label") == 1)).alias("false_negatives"),
            (F.count_if(is_error) / F.count("*")).alias("error_rate"),
            F.avg(F.when(~is_error, score)).alias("mean_correct"),
            stable_stddev_pop(F.when(~is_error, score)).alias("std_correct"),
            F.avg(F.when(is_error, score)).alias("mean_wrong"),
            stable_stddev_pop(F.when(is_error, score)).alias("std_wrong"),
            F.count_if(is_confident_error).alias("confident_errors"),
            (
                100 * F.count_if(is_confident_error)
                > OVERCONFIDENT_PERCENT * F.count_if(is_error)
            ).alias("overconfident"),
        )
    )


def score_histograms(
    predictions: DataFrame, keys: Sequence[str], id_column: str
) -> DataFrame:
    """Build score histograms for correct and incorrect predictions and each error type, each over its own range."""
    error_type_sql = "IF(label = 0, 'false_positive', 'false_negative')"
    series_sql = f"explode(IF(label = prediction, array('correct'), array('incorrect', {error_type_sql}))) AS series"
    values = filter_scored_rows(predictions).selectExpr(
        *keys, id_column, "score AS value", series_sql
    )
    series_keys = [*keys, "series"]
    with_bounds = with_group_aggregates(
        values,
        series_keys,
        id_column,
        {"low": (F.min, "value"), "high": (F.max, "value")},
    )
    num_bins = F.when(
        F.col("series").isin("correct", "incorrect"), OUTCOME_BINS
    ).otherwise(ERROR_TYPE_BINS)
    return bin_counts(with_bounds.withColumn("bins", num_bins), series_keys)


def with_rescaled_margins(
    predictions: DataFrame, keys: Sequence[str], id_column: str
) -> DataFrame:
    """Keep the rows of groups with no probabilities and add ``scaled_score``: ``margin`` min-max scaled to [0, 1]."""
    margins = predictions.withColumn("margin", F.expr(as_double_sql("margin")))
    aggregates = {
        "low": (F.min, "margin"),
        "high": (F.max, "margin"),
        "any_score": (F.max, "score"),
    }
    return (
        with_group_aggregates(
            margins, keys, id_column, aggregates, having="any_score IS NULL"
        )
        .where("score IS NULL AND margin IS NOT NULL")
        .withColumn("scaled_score", F.expr("try_divide(margin - low, high - low)"))
        .drop(*aggregates)
    )


def rescaled_margins(
    predictions: DataFrame, keys: Sequence[str], id_column: str
) -> DataFrame:
    """Select only the id, the keys and ``scaled_score`` from :func:`with_rescaled_margins`."""
    return with_rescaled_margins(predictions, keys, id_column).select(
        id_column, *keys, "scaled_score"
    )
