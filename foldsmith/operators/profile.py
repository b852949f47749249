"""Data profiling: column statistics and class distributions."""

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from foldsmith.errors import InvalidDataError
from foldsmith.functions.columns import (
    column,
    melt,
    name_at,
    number_at,
    numeric_columns,
    place,
    quoted,
)
from foldsmith.operators.outliers import IQR_FACTOR
from foldsmith.operators.quantiles import QUARTILES
from foldsmith.operators.statistics import Statistics, Summary, count_missing
from foldsmith.runtime import run_concurrently, small_table

HIGH_CARDINALITY = 20
SEVERE_SKEW = 2.0
CONSTANT_RATIO = 0.01
LOW_VARIANCE = 0.01
SEVERE_IMBALANCE = 10
MAX_CLASSES = 1000


def column_profile(
    frame: DataFrame,
    names: Sequence[str],
    summaries: Mapping[str, Summary] | None = None,
) -> DataFrame:
    """Return each column's kind and missing count, plus the exact distinct count for categorical columns.

    Columns with precomputed ``summaries`` are not scanned again.
    """
    numeric_names, summaries = set(numeric_columns(frame, names)), summaries or {}
    categorical_names = [name for name in names if name not in numeric_names]
    names_to_scan = [name for name in names if name not in summaries]
    (n_rows, missing_counts), distinct_counts = run_concurrently(
        frame.sparkSession,
        [
            lambda: count_missing(frame, names_to_scan),
            lambda: _count_distinct_strings(frame, categorical_names),
        ],
    )
    missing_counts |= {name: n_rows - summary.n for name, summary in summaries.items()}
    table = small_table(
        frame.sparkSession,
        [
            (
                name,
                "numeric" if name in numeric_names else "string",
                missing_counts[name],
                distinct_counts.get(name),
            )
            for name in names
        ],
        "column_name string, kind string, n_missing bigint, n_distinct bigint",
    )
    return table.select(
        "column_name",
        "kind",
        "n_missing",
        F.try_divide(100.0 * F.col("n_missing"), F.lit(n_rows)).alias("pct_missing"),
        F.when(F.col("n_missing") > 0, place(F.desc("n_missing"), "column_name")).alias(
            "missing_place"
        ),
        "n_distinct",
        (F.col("n_distinct") > HIGH_CARDINALITY).alias("high_cardinality"),
    )


def _count_distinct_strings(frame: DataFrame, names: Sequence[str]) -> dict[str, int]:
    if not names:
        return {}
    casts_sql = ", ".join(f"CAST({quoted(name)} AS STRING)" for name in names)
    return _distinct_counts(
        frame.selectExpr(f"posexplode(array({casts_sql})) AS (position, value)"), names
    )


def _distinct_counts(values: DataFrame, names: Sequence[str]) -> dict[str, int]:
    counts = dict(values.distinct().groupBy("position").agg(F.count("value")).collect())
    return {name: counts.get(position, 0) for position, name in enumerate(names)}


def _with_quartiles(frame: DataFrame, statistics: Statistics) -> DataFrame:
    quartiles = [statistics.quartiles[name] for name in statistics.names]
    quartile_names = ("q1", "median", "q3")
    return frame.withColumns(
        {
            name: number_at(q[i] for q in quartiles)
            for i, name in enumerate(quartile_names)
        }
    )


def describe(statistics: Statistics) -> DataFrame:
    """Return each feature's count, mean, sample standard deviation, min, max, exact quartiles and skewness rank."""
    return _with_quartiles(statistics.complete().table(), statistics).select(
        "feature",
        "n",
        "mean",
        F.sqrt("variance").alias("std"),
        "min_value",
        "q1",
        "median",
        "q3",
        "max_value",
        "skewness",
        F.coalesce(F.abs("skewness") > SEVERE_SKEW, F.lit(False)).alias("severe_skew"),
        place(F.round("skewness", 9).desc_nulls_last(), "feature").alias("skew_place"),
    )


def sketch_profile(
    frame: DataFrame, names: Sequence[str], rank_error: float = 0.0005
) -> DataFrame:
    """Estimate quartiles and distinct counts (about 0.6% error) in a single scan that shuffles only sketches."""
    placeholder_rows = small_table(
        frame.sparkSession,
        [(position, None) for position in range(len(names))],
        "p int, v double",
    )
    sketches = (
        melt(frame, names)
        .union(placeholder_rows)
        .groupBy("position")
        .agg(
            F.count("value").alias("n"),
            F.expr(
                "hll_sketch_agg(IF(value IS NULL, NULL, xxhash64(value + 0D)), 15) AS seen"
            ),
            F.min("value").alias("min_value"),
            F.percentile_approx("value", QUARTILES, int(1 / rank_error)).alias("q"),
            F.max("value").alias("max_value"),
        )
    )
    return sketches.withColumn("feature", name_at(names)).selectExpr(
        "feature",
        "n",
        "least(hll_sketch_estimate(seen), n) AS n_distinct",
        "min_value",
        "q[0] AS q1",
        "q[1] AS median",
        "q[2] AS q3",
        "max_value",
    )


def variability(statistics: Statistics) -> DataFrame:
    """Classify each feature as ``constant`` (low ratio of distinct values to rows), ``low_variance`` or ``ok``."""
    spark = statistics.frame.sparkSession
    distinct_counts, summaries, n_rows = run_concurrently(
        spark,
        [
            lambda: _distinct_counts(statistics.values(), statistics.names),
            lambda: statistics.summaries,
            lambda: statistics.rows,
        ],
    )
    table = small_table(
        spark,
        [
            (name, n, n / n_rows if n_rows else None, summaries[name].variance)
            for name, n in distinct_counts.items()
        ],
        "feature string, n_distinct bigint, distinct_ratio double, variance double",
    )
    verdict = (
        F.when(F.col("distinct_ratio") < CONSTANT_RATIO, "constant")
        .when(F.col("variance") < LOW_VARIANCE, "low_variance")
        .otherwise("ok")
    )
    return table.withColumn("verdict", verdict)


def _box_plot_stats(
    values: DataFrame, keys: Sequence[str], also: Sequence[Column] = ()
) -> DataFrame:
    """Compute box plot statistics from rows with a ``value`` and their group's ``q1``, ``median`` and ``q3``."""
    flagged = values.selectExpr(
        "*",
        f"value < q1 - {IQR_FACTOR}D * (q3 - q1) AS below",
        f"value > q3 + {IQR_FACTOR}D * (q3 - q1) AS above",
    )
    agg_exprs = (
        "avg(value) AS mean",
        "min(q1) AS q1",
        "min(median) AS median",
        "min(q3) AS q3",
        "min(IF(below, q1, least(value, q1))) AS whisker_low",
        "max(IF(above, q3, greatest(value, q3))) AS whisker_high",
        "count_if(below OR above) AS n_outliers",
    )
    return flagged.groupBy(*keys).agg(*map(F.expr, agg_exprs), *also)


def feature_boxes(
    statistics: Statistics, also: Sequence[Column] = (), keep: Sequence[Column] = ()
) -> DataFrame:
    """Compute box plot statistics for each feature with non-missing values, ranked by outlier count.

    Extra aggregates in ``also`` run in the same scan. They can reference ``value`` and the ``keep`` columns.
    """
    return _box_plot_stats(
        _with_quartiles(statistics.values(*keep), statistics), ["position"], also
    ).select(
        name_at(statistics.names).alias("feature"),
        F.expr("* EXCEPT (position)"),
        (100.0 * F.col("n_outliers") / statistics.rows).alias("pct_outliers"),
        place(F.desc("n_outliers"), "position").alias("place"),
    )


def fold_box_plot_stats(scores: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute box plot statistics of ``value`` for groups with one row per fold."""
    quartiles = F.percentile("value", QUARTILES).over(Window.partitionBy(*keys))
    return _box_plot_stats(
        scores.withColumn("q", quartiles).selectExpr(
            "*", "q[0] AS q1", "q[1] AS median", "q[2] AS q3"
        ),
        keys,
    )


def class_balance(frame: DataFrame, label: str) -> DataFrame:
    """Return each class's row count, proportion, one-vs-rest ratio and balanced class weight."""
    global_window = Window.partitionBy()
    n = F.col("n_rows")
    total = F.sum("n_rows").over(global_window)
    negatives, positives = (
        F.sum(F.when(column(label) == value, n).otherwise(0)).over(global_window)
        for value in (0, 1)
    )
    return (
        frame.groupBy(column(label))
        .agg(F.count("*").alias("n_rows"))
        .withColumns(
            {
                "share": n / total,
                "ratio_to_other": F.try_divide(n, total - n),
                "severe": negatives > SEVERE_IMBALANCE * positives,
                "weight": total / (F.count("*").over(global_window) * n),
            }
        )
    )


def class_sizes(frame: DataFrame, label: str) -> dict:
    """Return the row count per class, sorted by label. Raise if there are more than ``MAX_CLASSES`` classes."""
    counts = (
        frame.groupBy(column(label))
        .count()
        .orderBy(column(label))
        .take(MAX_CLASSES + 1)
    )
    if len(counts) > MAX_CLASSES:
        raise InvalidDataError(
            f"Target {label!r} has over {MAX_CLASSES} values and cannot be a class label"
        )
    return dict(counts)


def require_class_cardinality(
    frame: DataFrame, label: str, cardinality_bound: float = math.inf
) -> None:
    """Raise if the target has more than ``MAX_CLASSES`` distinct values, so that per-class results stay small.

    The count is skipped if ``cardinality_bound``, a known upper bound, is already within the limit.
    """
    if cardinality_bound > MAX_CLASSES:
        class_sizes(frame, label)


def with_class_weights(frame: DataFrame, label: str) -> DataFrame:
    """Add a ``weight`` column of balanced class weights: ``n_rows / (n_classes * class_size)``."""
    class_counts = class_sizes(frame, label)
    n_rows = sum(class_counts.values())
    weights = [
        F.when(column(label).eqNullSafe(value), n_rows / (len(class_counts) * n))
        for value, n in class_counts.items()
    ]
    return frame.withColumn("weight", F.coalesce(*weights, F.lit(None).cast("double")))
