"""Lazily computed, cached column statistics shared across operators."""

from collections.abc import Sequence
from functools import cached_property
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from foldsmith.functions.columns import melt, nan_to_null_sql
from foldsmith.operators.quantiles import QUARTILES, Quantiles, exact_quantiles
from foldsmith.runtime import run_concurrently, small_table


class Summary(NamedTuple):
    """Summary statistics for a column, excluding nulls and NaNs. A statistic is ``None`` if too few values exist."""

    n: int = 0
    min_value: float | None = None
    max_value: float | None = None
    mean: float | None = None
    population_std: float | None = None
    variance: float | None = None
    skewness: float | None = None
    kurtosis: float | None = None

    @property
    def varies(self) -> bool:
        return self.min_value != self.max_value


# Detect constant columns by min = max, because floating-point error leaves a tiny non-zero variance. Spark returns
# population skewness and kurtosis; the factors below convert them to the bias-corrected G1 and G2.
_SUMMARY = (
    "n",
    "low",
    "high",
    "IF(low = high, low, mean)",
    "IF(low = high, 0D, sqrt(m2))",
    "CASE WHEN n < 2 THEN NULL WHEN low = high THEN 0D ELSE m2 * n / (n - 1) END",
)
_SHAPE = (
    "CASE WHEN n < 3 THEN NULL WHEN low = high THEN 0D ELSE g1 * sqrt(n * (n - 1D)) / (n - 2) END",
    "CASE WHEN n < 4 THEN NULL WHEN low = high THEN 0D ELSE ((n + 1) * g2 + 6) * (n - 1) / (n - 2) / (n - 3) END",
)
_AGGREGATES = {
    "n": F.count,
    "low": F.min,
    "high": F.max,
    "mean": F.avg,
    "m2": F.var_pop,
    "g1": F.skewness,
    "g2": F.kurtosis,
}


def summarise_columns(
    frame: DataFrame, columns: Sequence[str], shape: bool = True
) -> dict[str, Summary]:
    """Compute each column's moments and range in a single scan, including skewness and kurtosis if ``shape`` is set."""
    moments_df = (
        melt(frame, columns)
        .groupBy("position")
        .agg(*(f("value").alias(a) for a, f in _AGGREGATES.items()))
    )
    summary_df = moments_df.selectExpr(
        "position", *_SUMMARY, *(_SHAPE if shape else ())
    )
    summaries = {row[0]: Summary(*row[1:]) for row in summary_df.collect()}
    return {
        name: summaries.get(position, Summary())
        for position, name in enumerate(columns)
    }


def count_missing(
    frame: DataFrame, columns: Sequence[str]
) -> tuple[int, dict[str, int]]:
    """Return the row count and the number of null or NaN values per column, using a single scan."""
    count_exprs = [f"count({nan_to_null_sql(frame, name)})" for name in columns]
    n_rows, *non_missing_counts = frame.selectExpr("count(*)", *count_exprs).collect()[
        0
    ]
    return n_rows, {name: n_rows - n for name, n in zip(columns, non_missing_counts)}


class Statistics:
    """Computes and caches statistics for a DataFrame's numeric columns."""

    def __init__(self, frame: DataFrame, columns: Sequence[str], shape: bool = True):
        self.frame = frame
        self.shape = shape
        self.names = list(columns)

    @cached_property
    def rows(self) -> int:
        return self.frame.count()

    @cached_property
    def summaries(self) -> dict[str, Summary]:
        return summarise_columns(self.frame, self.names, self.shape)

    @cached_property
    def quartiles(self) -> Quantiles:
        return exact_quantiles(self.frame, self.names, QUARTILES)

    def complete(self) -> "Statistics":
        """Eagerly compute all statistics as concurrent jobs."""
        run_concurrently(
            self.frame.sparkSession,
            [lambda: self.quartiles, lambda: self.summaries, lambda: self.rows],
        )
        return self

    def of(self, name: str) -> "Statistics":
        """Return the statistics for a single column, reusing its cached summary."""
        column_stats = Statistics(self.frame, [name])
        column_stats.summaries = {name: self.summaries[name]}
        return column_stats

    def values(self, *passthrough_cols: Column) -> DataFrame:
        """Unpivot non-missing values into ``(position, value)`` rows, retaining ``passthrough_cols``."""
        return melt(self.frame, self.names, *passthrough_cols)

    def table(self) -> DataFrame:
        """Return the summaries as a DataFrame with one row per column."""
        rows = [
            (position, name, *self.summaries[name])
            for position, name in enumerate(self.names)
        ]
        stats_schema = ", ".join(f"{field} double" for field in Summary._fields[1:])
        return small_table(
            self.frame.sparkSession,
            rows,
            f"position int, feature string, n bigint, {stats_schema}",
        )
