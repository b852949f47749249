"""Histograms and Gaussian kernel density estimates (KDE)."""

import math
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from foldsmith.functions.columns import name_at, number_at
from foldsmith.operators.statistics import Statistics, Summary
from foldsmith.runtime import small_table

NEGLIGIBLE_DENSITY = 1e-30

# The binned KDE replaces the values in each bin with their mean. Its error grows with the square of
# the bin width and is about 0.2% at eight bins per bandwidth.
CELLS_PER_BANDWIDTH = 8
APPROXIMATE_REACH = 6


def bin_counts(values: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute an equal-width histogram per group from rows with ``value``, ``low``, ``high`` and ``bins``.

    Empty bins are kept, and the last bin includes ``high``. A zero-width range is padded by 0.5 on each side.
    """
    group_keys = [*keys, "low", "high", "bins"]
    padding = F.expr("IF(low = high, 0.5D, 0D)")
    bin_index_sql = "int(least(floor(try_divide(bins * (value - low), high - low)), bins - 1)) AS bin"
    return (
        values.withColumns(
            {"low": F.col("low") - padding, "high": F.col("high") + padding}
        )
        .groupBy(*group_keys, F.expr(bin_index_sql))
        .count()
        .groupBy(*group_keys)
        .agg(F.expr("map_from_entries(collect_list(struct(bin, count))) AS counts"))
        .withColumn("bin", F.expr("explode(sequence(0, bins - 1))"))
        .selectExpr(
            *keys,
            "bin",
            "low + bin * (high - low) / bins AS bin_low",
            "low + (bin + 1) * (high - low) / bins AS bin_high",
            "coalesce(try_element_at(counts, bin), 0L) AS n",
        )
    )


def histograms(statistics: Statistics, bins: int | None = 50) -> DataFrame:
    """Compute a histogram of each feature over its own range; ``bins=None`` selects a bin count per feature."""
    summaries = statistics.summaries.values()
    bins_per_feature = [
        bins or _auto_bin_count(statistics, name) for name in statistics.names
    ]
    bin_params = {
        "low": number_at(summary.min_value for summary in summaries),
        "high": number_at(summary.max_value for summary in summaries),
        "bins": number_at(bins_per_feature).cast("int"),
    }
    counts = bin_counts(statistics.values().withColumns(bin_params), ["position"])
    return counts.select(
        name_at(statistics.names).alias("feature"), "bin", "bin_low", "bin_high", "n"
    )


def _auto_bin_count(statistics: Statistics, name: str) -> int:
    """Return the larger of the Sturges and Freedman-Diaconis bin counts, capping the latter at ``2 * sqrt(n)``."""
    summary = statistics.summaries[name]
    if not summary.varies:
        return 1
    q1, _, q3 = statistics.quartiles[name]
    fd_width = 2 * (q3 - q1) / summary.n ** (1 / 3)
    fd_bins = (
        (summary.max_value - summary.min_value) / fd_width if fd_width else math.inf
    )
    return math.ceil(
        max(math.log2(summary.n) + 1, min(fd_bins, 2 * math.sqrt(summary.n)))
    )


class _Grid(NamedTuple):
    """KDE evaluation grid for one feature. All fields are ``None`` if the feature does not vary."""

    start: float | None = None
    span: float | None = None
    bandwidth: float | None = None
    n: int | None = None

    @classmethod
    def around(cls, summary: Summary, margin: float) -> "_Grid":
        if not summary.varies:
            return cls()
        value_range = summary.max_value - summary.min_value
        scott_bandwidth = math.sqrt(summary.variance) * summary.n**-0.2
        return cls(
            summary.min_value - margin * value_range,
            (1 + 2 * margin) * value_range,
            scott_bandwidth,
            summary.n,
        )


def exact_densities(
    statistics: Statistics, points: int = 200, margin: float = 0.0
) -> DataFrame:
    """Evaluate each feature's KDE on a uniform grid, padded on each side by ``margin`` times the value range.

    Equal values are aggregated first. Each kernel is truncated where it can no longer affect the last digit
    of a density above ``NEGLIGIBLE_DENSITY``. Smaller densities are returned as 0.
    """
    value_counts = (
        statistics.values().groupBy("position", "value").agg(F.count("*").alias("mass"))
    )
    radius = f"bandwidth * sqrt(greatest(-2 * ln({NEGLIGIBLE_DENSITY * 1e-16}D * bandwidth), 0D))"
    densities = _smooth_on_grid(value_counts, statistics, points, margin, radius)
    return densities.withColumn(
        "density", F.expr(f"IF(density < {NEGLIGIBLE_DENSITY}D, 0D, density)")
    )


def binned_densities(
    statistics: Statistics, points: int = 1000, margin: float = 0.5
) -> DataFrame:
    """Approximate each feature's KDE from a fine histogram, with an error within 1% of the peak density.

    When the grid spacing exceeds the bandwidth, even the nearest grid point may lie in a kernel's steep
    tail, so the bins are narrowed proportionally.
    """
    bin_widths = [
        (
            grid.bandwidth
            / (
                CELLS_PER_BANDWIDTH
                * max(1.0, grid.span / (points - 1) / grid.bandwidth)
            )
            if grid.n
            else None
        )
        for grid in (
            _Grid.around(summary, margin) for summary in statistics.summaries.values()
        )
    ]
    origin = number_at(summary.min_value for summary in statistics.summaries.values())
    binned = (
        statistics.values()
        .groupBy(
            "position",
            F.floor((F.col("value") - origin) / number_at(bin_widths)).alias("cell"),
        )
        .agg(F.avg("value").alias("value"), F.count("*").alias("mass"))
    )
    radius = f"{APPROXIMATE_REACH} * bandwidth + span / {points - 1}"
    return _smooth_on_grid(binned.drop("cell"), statistics, points, margin, radius)


def _smooth_on_grid(
    samples: DataFrame, statistics: Statistics, points: int, margin: float, radius: str
) -> DataFrame:
    """Evaluate a weighted KDE of ``(position, value, mass)`` rows, truncated at the SQL expression ``radius``."""
    spark = samples.sparkSession
    grids = [_Grid.around(summary, margin) for summary in statistics.summaries.values()]
    grid_params = {
        field: number_at(getattr(grid, field) for grid in grids)
        for field in _Grid._fields
    }
    last_index = points - 1
    x_sql = f"start + grid_no * span / {last_index}"
    kernels = (
        samples.repartition(spark.sparkContext.defaultParallelism, "position", "value")
        .withColumns(grid_params)
        .where("n IS NOT NULL")
        .selectExpr(
            "*",
            f"int(greatest(floor((value - ({radius}) - start) / span * {last_index}), 0)) AS first_no",
            f"int(least(ceil((value + ({radius}) - start) / span * {last_index}), {last_index})) AS last_no",
        )
        .selectExpr("*", "explode(sequence(first_no, last_no)) AS grid_no")
        .selectExpr(
            "position", "grid_no", "mass", f"({x_sql} - value) / bandwidth AS z"
        )
        .selectExpr("position", "grid_no", "mass * exp(-0.5D * z * z) AS height")
    )
    non_constant = small_table(
        spark,
        [(position,) for position, grid in enumerate(grids) if grid.n],
        "position int",
    )
    zero_grid = non_constant.selectExpr(
        "position", f"explode(sequence(0, {last_index})) AS grid_no", "0D AS height"
    )
    return (
        kernels.union(zero_grid)
        .groupBy("position", "grid_no")
        .agg(F.sum("height").alias("height"))
        .withColumns(grid_params | {"feature": name_at(statistics.names)})
        .withColumn("density", F.expr("height / (n * bandwidth * sqrt(2 * pi()))"))
        .selectExpr("feature", "grid_no", f"{x_sql} AS x", "bandwidth", "density")
    )
