"""Outlier detection using the z-score and interquartile range (IQR) rules.

Both rules reduce to a lower and upper bound (fence) per feature, so flagging is a projection and needs no shuffle.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from foldsmith.functions.columns import (
    double_sql,
    filter_without_pushdown,
    array_literal_sql,
    place,
    quoted,
    vector_sql,
)
from foldsmith.operators.statistics import Statistics
from foldsmith.runtime import run_concurrently, small_table

Z_THRESHOLD = 3.0
IQR_FACTOR = 1.5
MAX_OUTLIER_FRACTION = 0.05
INFORMATIVE_RATIO = 1.5

# Prevents floating-point error in the standard deviation from flagging a value exactly on the z-score threshold.
_THRESHOLD_TOLERANCE_FACTOR = 1 + 1e-12


@dataclass(frozen=True)
class Fences:
    """Lower and upper bounds per feature. Values strictly outside them are outliers; missing values are not."""

    limits: dict[str, tuple[float, float]]

    def crossed(self) -> Column:
        """Return an array with one outlier flag per feature in ``limits``, null where the value is null."""
        lower_sql, upper_sql = (
            array_literal_sql(limits[side] for limits in self.limits.values())
            for side in (0, 1)
        )
        is_outlier_sql = f"x < {lower_sql}[i] OR x > {upper_sql}[i] AND NOT isnan(x)"
        return F.expr(
            f"transform({vector_sql(list(self.limits))}, (x, i) -> {is_outlier_sql})"
        )

    def any_crossed(self) -> Column:
        """Return a non-null boolean column that is true for rows with an outlier in any feature."""
        return F.coalesce(F.array_contains(self.crossed(), True), F.lit(False))


def z_fences(statistics: Statistics, threshold: float = Z_THRESHOLD) -> Fences:
    """Return fences at the mean +/- ``threshold`` population standard deviations, skipping constant features."""
    z_limit = threshold * _THRESHOLD_TOLERANCE_FACTOR
    return Fences(
        {
            name: (
                summary.mean - z_limit * summary.population_std,
                summary.mean + z_limit * summary.population_std,
            )
            for name, summary in statistics.summaries.items()
            if summary.varies
        }
    )


def iqr_fences(statistics: Statistics, factor: float = IQR_FACTOR) -> Fences:
    """Return fences at ``Q1 - factor * IQR`` and ``Q3 + factor * IQR``."""
    return Fences(
        {
            name: (q1 - factor * (q3 - q1), q3 + factor * (q3 - q1))
            for name, (q1, _, q3) in statistics.quartiles.items()
            if q1 is not None
        }
    )


def flag_outliers(statistics: Statistics) -> DataFrame:
    """Add the ``z_outlier`` and ``iqr_outlier`` flag columns."""
    statistics.complete()
    flags = {
        "z_outlier": z_fences(statistics).any_crossed(),
        "iqr_outlier": iqr_fences(statistics).any_crossed(),
    }
    return statistics.frame.withColumns(flags)


def remove_outliers(
    statistics: Statistics, threshold: float = Z_THRESHOLD
) -> DataFrame:
    """Drop rows with z-score outliers. The fences are not refitted on the remaining rows."""
    return filter_without_pushdown(
        statistics.frame, ~z_fences(statistics, threshold).any_crossed()
    )


def outlier_counts(statistics: Statistics, fences: Fences) -> DataFrame:
    """Rank features by outlier count, setting ``too_many`` if removing outliers would drop over 5% of the rows."""
    flags = statistics.frame.select(fences.crossed().alias("flags"))
    exploded_flags = flags.selectExpr(
        "array_position(flags, true) - 1 AS first_position",
        "posexplode_outer(flags) AS (position, flag)",
    )
    feature_counts = (
        exploded_flags.where("flag")
        .groupBy("position")
        .agg(F.count("*"), F.expr("count_if(position = first_position)"))
    )
    collected_counts, n_rows = run_concurrently(
        flags.sparkSession, [feature_counts.collect, lambda: statistics.rows]
    )
    checked_features = list(fences.limits)
    n_outlier_rows = sum(n_first for _, _, n_first in collected_counts)
    counts = dict.fromkeys(statistics.names, 0) | {
        checked_features[position]: n for position, n, _ in collected_counts
    }
    table = small_table(
        statistics.frame.sparkSession,
        counts.items(),
        "feature string, n_outliers bigint",
    )
    return table.withColumns(
        {
            "pct_outliers": F.try_divide(100.0 * F.col("n_outliers"), F.lit(n_rows)),
            "place": place(F.desc("n_outliers"), "feature"),
            "too_many": F.lit(
                n_rows > 0 and n_outlier_rows / n_rows > MAX_OUTLIER_FRACTION
            ),
        }
    )


def rule_agreement(statistics: Statistics, label: str) -> DataFrame:
    """Count rows and positive labels for each combination of the z-score and IQR flags.

    ``informative`` warns that z-score outliers have a much higher positive rate than other rows, so
    dropping them would discard the cases a classifier needs to learn.
    """
    flag_combinations = [
        (z, iqr) for z in ("false", "true") for iqr in ("false", "true")
    ]
    counts_sql = ", ".join(
        f"struct({z} AS z_outlier, {iqr} AS iqr_outlier, count_if(z = {z} AND iqr = {iqr}) AS n_rows, "
        f"count_if(z = {z} AND iqr = {iqr} AND positive) AS n_positive)"
        for z, iqr in flag_combinations
    )
    informative_sql = (
        f"double(count_if(z AND positive)) * count_if(NOT z) "
        f"> {double_sql(INFORMATIVE_RATIO)} * count_if(NOT z AND positive) * count_if(z)"
    )
    return (
        flag_outliers(statistics)
        .selectExpr(
            "z_outlier AS z", "iqr_outlier AS iqr", f"{quoted(label)} = 1 AS positive"
        )
        .selectExpr(
            f"array({counts_sql}) AS cells", f"{informative_sql} AS informative"
        )
        .selectExpr("inline(cells)", "informative")
        .selectExpr(
            "* EXCEPT (informative)",
            "try_divide(n_positive, n_rows) AS positive_rate",
            "informative",
        )
    )
