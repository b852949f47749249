"""ROC and precision-recall curves, ROC AUC and average precision.

All exact results derive from :func:`threshold_counts`. It pre-aggregates equal scores before the shuffle and
computes cumulative sums per score range, so neither a large group nor a frequent score skews a single task.
"""

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from foldsmith.evaluation.classification import (
    CONFUSION_CELLS,
    METRIC_RATIOS,
    confusion_count_exprs,
    metric_exprs,
    filter_scored_rows,
)
from foldsmith.functions.columns import as_double_sql, stable_stddev_pop
from foldsmith.operators.ordering import running_totals, with_value_ranges
from foldsmith.operators.profile import fold_box_plot_stats

GRID_POINTS = 100
FOLD_METRICS = (*METRIC_RATIOS, "roc_auc")

# Sorts below every probability and margin, so unscored rows never affect the counts above a real threshold.
_NULL_SCORE_SENTINEL = -1e308

_ROC_AUC_SQL = "try_divide(sum(neg * (pos_running - pos / 2)), double(max(pos_total)) * max(neg_total))"
_AVERAGE_PRECISION_SQL = (
    "sum(pos * (pos_running / (pos_running + neg_running))) / max(pos_total)"
)


def _add_cumulative_counts(
    counts: DataFrame, keys: Sequence[str], predictions: DataFrame
) -> DataFrame:
    bucketed = with_value_ranges(
        counts.withColumn("point", F.lit(1)),
        "score",
        like=filter_scored_rows(predictions),
    )
    return running_totals(
        bucketed, keys, ["score"], ["pos", "neg", "point"], descending=True
    )


def threshold_counts(predictions: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return class counts per group and distinct score, for groups that contain both classes.

    ``pos`` and ``neg`` count the rows with that score, ``*_running`` those at or above it, and ``*_total``
    the whole group. ``point_running`` ranks the scores in descending order.
    """
    counts = (
        filter_scored_rows(predictions)
        .groupBy(*keys, "score")
        .agg(
            F.expr("count_if(label = 1) AS pos"), F.expr("count_if(label != 1) AS neg")
        )
    )
    return _add_cumulative_counts(counts, keys, predictions).where(
        "pos_total > 0 AND neg_total > 0"
    )


def _build_curve(
    thresholds: DataFrame, keys: Sequence[str], start_sql: str, point_sql: str
) -> DataFrame:
    start_struct = f"struct(0L AS point_no, double(NULL) AS threshold, {start_sql})"
    point_struct = f"struct(point_running AS point_no, score AS threshold, {point_sql})"
    return thresholds.selectExpr(
        *keys,
        f"inline(IF(point_running = 1, array({start_struct}, {point_struct}), array({point_struct})))",
    )


def roc_points(thresholds: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the full ROC curve: the origin, then one point per distinct score."""
    point_sql = "neg_running / neg_total AS fpr, pos_running / pos_total AS tpr"
    return _build_curve(thresholds, keys, "0D AS fpr, 0D AS tpr", point_sql)


def precision_recall_points(thresholds: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the full precision-recall curve: recall 0 at precision 1, then one point per distinct score."""
    point_sql = "pos_running / pos_total AS recall, pos_running / (pos_running + neg_running) AS precision"
    return _build_curve(thresholds, keys, "0D AS recall, 1D AS precision", point_sql)


def fold_areas(thresholds: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute ROC AUC and average precision per fold, from threshold counts grouped by ``keys`` and fold."""
    auc_exprs = (
        F.expr(f"{_ROC_AUC_SQL} AS roc_auc"),
        F.expr(f"{_AVERAGE_PRECISION_SQL} AS average_precision"),
    )
    return thresholds.groupBy(*keys, "fold").agg(*auc_exprs)


def mean_auc(thresholds: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute the mean and standard deviation of :func:`fold_areas` across folds."""
    per_fold = fold_areas(thresholds, keys)
    return per_fold.groupBy(*keys).agg(
        F.count("*").cast("int").alias("n_folds"),
        F.avg("roc_auc").alias("mean_auc"),
        stable_stddev_pop("roc_auc").alias("std_auc"),
        F.avg("average_precision").alias("mean_ap"),
        stable_stddev_pop("average_precision").alias("std_ap"),
    )


def _interpolate_on_grid(
    thresholds: DataFrame, axis: str, y_start_sql: str, y_end_sql: str, num_points: int
) -> DataFrame:
    """Add ``grid_no`` and ``height`` by interpolating each curve at evenly spaced fractions of the ``axis`` class.

    Each threshold represents the segment that ends at it, running from ``y_start_sql`` to ``y_end_sql``, and emits
    only the grid points on that segment. These are found with integer arithmetic, so no join with the
    grid is needed and a point on a vertical step takes the step's last height.
    """
    last_index = num_points - 1
    start = f"{last_index} * ({axis}_running - {axis})"
    end = f"{last_index} * {axis}_running"
    total = f"{axis}_total"
    return (
        thresholds.selectExpr(
            "*",
            f"int(({start} + {total} - 1) DIV {total}) AS first_no",
            f"IF(point_running = point_total, {last_index}, int(({end} + {total} - 1) DIV {total}) - 1) AS last_no",
            f"{y_start_sql} AS before",
            f"{y_end_sql} AS after",
        )
        .selectExpr(
            "*",
            "explode(IF(first_no <= last_no, sequence(first_no, last_no), NULL)) AS grid_no",
        )
        .withColumn(
            "progress",
            F.expr(f"try_divide(grid_no * {total} - {start}, {last_index} * {axis})"),
        )
        .withColumn(
            "height",
            F.expr(
                f"IF(grid_no = {last_index}, after, before + (after - before) * progress)"
            ),
        )
    )


def _fold_mean_std_exprs(name: str) -> list[Column]:
    return [
        F.round(F.avg("height"), 12).alias(f"mean_{name}"),
        F.round(stable_stddev_pop("height"), 12).alias(f"std_{name}"),
    ]


def mean_roc(
    thresholds: DataFrame, keys: Sequence[str], num_points: int = GRID_POINTS
) -> DataFrame:
    """Average the folds' ROC curves at evenly spaced false positive rates, from counts by ``keys`` and fold."""
    return (
        _interpolate_on_grid(
            thresholds,
            "neg",
            "(pos_running - pos) / pos_total",
            "pos_running / pos_total",
            num_points,
        )
        .withColumn("height", F.expr("IF(grid_no = 0, 0D, height)"))
        .groupBy(*keys, "grid_no", (F.col("grid_no") / (num_points - 1)).alias("fpr"))
        .agg(*_fold_mean_std_exprs("tpr"))
    )


def mean_precision_recall(
    thresholds: DataFrame, keys: Sequence[str], num_points: int = GRID_POINTS
) -> DataFrame:
    """Average precision across folds at evenly spaced recall values, with the positive rate as the baseline."""
    prev_precision_sql = "coalesce(try_divide(pos_running - pos, pos_running - pos + neg_running - neg), 1D)"
    return (
        _interpolate_on_grid(
            thresholds,
            "pos",
            prev_precision_sql,
            "pos_running / (pos_running + neg_running)",
            num_points,
        )
        .groupBy(
            *keys, "grid_no", (F.col("grid_no") / (num_points - 1)).alias("recall")
        )
        .agg(
            *_fold_mean_std_exprs("precision"),
            F.expr("sum(pos_total) / sum(pos_total + neg_total) AS baseline"),
        )
    )


def metrics_with_auc(predictions: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute the six confusion matrix metrics over all rows, and the exact ROC AUC over rows with a score."""
    has_score_sql = f"score != {_NULL_SCORE_SENTINEL}D"
    counts = (
        predictions.groupBy(
            *keys,
            F.expr(
                f"coalesce({as_double_sql('score')}, {_NULL_SCORE_SENTINEL}D) AS score"
            ),
        )
        .agg(*confusion_count_exprs())
        .selectExpr(
            "*",
            f"IF({has_score_sql}, tn + fp, 0) AS neg",
            f"IF({has_score_sql}, fn + tp, 0) AS pos",
        )
    )
    return (
        _add_cumulative_counts(counts, keys, predictions)
        .groupBy(*keys)
        .agg(
            *(F.sum(cell).alias(cell) for cell in CONFUSION_CELLS),
            F.expr(f"{_ROC_AUC_SQL} AS roc_auc"),
        )
        .select(*keys, F.expr("tn + fp + fn + tp AS n"), *metric_exprs(), "roc_auc")
    )


def metric_boxplot_stats(
    fold_metrics: DataFrame, keys: Sequence[str], extra_metrics: Sequence[str] = ()
) -> DataFrame:
    """Compute box plot statistics across folds for each metric in :func:`metrics_with_auc` and ``extra_metrics``."""
    values = fold_metrics.unpivot(
        list(keys), [*FOLD_METRICS, *extra_metrics], "metric", "value"
    ).where("value IS NOT NULL")
    return fold_box_plot_stats(values, [*keys, "metric"])


def sketched_roc_area(
    predictions: DataFrame, keys: Sequence[str], max_error: float = 0.002
) -> DataFrame:
    """Approximate ROC AUC within ``max_error`` from one quantile sketch per class, without shuffling raw scores.

    Each class is summarised by evenly spaced quantiles. Their spacing and the sketch's rank error each shift
    that class's CDF by at most a quarter of ``max_error``, regardless of the score distribution.
    """
    num_quantiles = round(2 / max_error)
    quantile_levels = F.from_json(
        F.lit(str([(i + 0.5) / num_quantiles for i in range(num_quantiles)])),
        "array<double>",
    )

    def approx_quantiles(label: int) -> Column:
        return F.percentile_approx(
            F.when(F.col("label") == label, F.col("score")),
            quantile_levels,
            4 * num_quantiles,
        )

    def compute_auc(
        positives: np.ndarray | None, negatives: np.ndarray | None
    ) -> float | None:
        if positives is None or negatives is None:
            return None
        doubled_ranks = np.searchsorted(negatives, positives, "left") + np.searchsorted(
            negatives, positives, "right"
        )
        return doubled_ranks.mean() / (2 * num_quantiles)

    @F.pandas_udf("double")
    def auc_udf(positives: pd.Series, negatives: pd.Series) -> pd.Series:
        return pd.Series(map(compute_auc, positives, negatives), dtype=float)

    return (
        filter_scored_rows(predictions)
        .groupBy(*keys)
        .agg(
            F.expr("count_if(label = 1) AS n_positive"),
            F.expr("count_if(label = 0) AS n_negative"),
            approx_quantiles(1).alias("positives"),
            approx_quantiles(0).alias("negatives"),
        )
        .select(
            *keys,
            "n_positive",
            "n_negative",
            auc_udf("positives", "negatives").alias("roc_auc"),
        )
    )
