"""Distributed ranks and running totals that avoid sorting a large group in a single task.

A window partitioned by class or by model would sort a large part of the table in a single task. Instead, the
sort column is bucketed into ranges; each range is summed independently and then offset by the total of the
preceding ranges.
"""

import math
from collections.abc import Sequence

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from foldsmith.functions.columns import column
from foldsmith.functions.draws import uniform

RANGE_COLUMN = "_range"

# A group known to have at most this many rows is cheap to sort in one task.
SMALL_GROUP = 100_000
MAX_RANGES = 16_384


def range_count(spark: SparkSession) -> int:
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return min(
        2 * max(shuffle_partitions, spark.sparkContext.defaultParallelism), MAX_RANGES
    )


def with_value_ranges(
    frame: DataFrame, name: str, like: DataFrame | None = None
) -> DataFrame:
    """Add ``RANGE_COLUMN`` by bucketing a non-null numeric column at its approximate quantiles.

    Pass ``like`` to compute the boundaries from a cheaper source of the same values. The boundaries only affect
    load balancing, not the running totals.
    """
    n_ranges = range_count(frame.sparkSession)
    value = column(name).cast("double")
    probabilities = F.expr(
        f"array({', '.join(f'{step / n_ranges}D' for step in range(1, n_ranges))})"
    )
    source = frame if like is None else like
    boundaries = (
        source.agg(F.percentile_approx(value, probabilities, 10 * n_ranges)).collect()[
            0
        ][0]
        or []
    )
    splits = sorted({-math.inf, 0.0, *boundaries, math.inf})
    bucketizer = Bucketizer(splits=splits, inputCol="_value", outputCol=RANGE_COLUMN)
    bucketed = bucketizer.transform(frame.withColumn("_value", value + 0.0))
    return bucketed.withColumn(RANGE_COLUMN, F.col(RANGE_COLUMN).cast("int")).drop(
        "_value"
    )


def running_totals(
    bucketed: DataFrame,
    keys: Sequence[str],
    order_columns: Sequence[str],
    sum_columns: Sequence[str],
    descending: bool = False,
) -> DataFrame:
    """Add the per-group ``<name>_running`` (inclusive) and ``<name>_total`` for each of ``sum_columns``.

    ``bucketed`` must have a ``RANGE_COLUMN`` that is non-decreasing in ``order_columns``. The total of all
    preceding ranges is prepended to each range as an offset row, so no join is needed and keys may be null.
    """
    direction = F.desc if descending else F.asc
    group_columns = [column(key) for key in keys]
    range_window = Window.partitionBy(*group_columns).orderBy(direction(RANGE_COLUMN))
    preceding_window = range_window.rowsBetween(Window.unboundedPreceding, -1)
    group_window = range_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    offsets = (
        bucketed.groupBy(*group_columns, RANGE_COLUMN)
        .agg(*(F.sum(name).alias(name) for name in sum_columns))
        .select(
            *group_columns,
            RANGE_COLUMN,
            *(F.sum(name).over(preceding_window).alias(name) for name in sum_columns),
            *(
                F.sum(name).over(group_window).alias(f"{name}_total")
                for name in sum_columns
            ),
            F.lit(True).alias("_carried"),
        )
    )
    running_window = (
        Window.partitionBy(*group_columns, RANGE_COLUMN)
        .orderBy(
            F.desc("_carried"), *(direction(column(name)) for name in order_columns)
        )
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    running_sums = {
        f"{name}_running": F.sum(name).over(running_window) for name in sum_columns
    }
    totals = {
        f"{name}_total": F.first(f"{name}_total").over(running_window)
        for name in sum_columns
    }
    with_offsets = bucketed.unionByName(offsets, allowMissingColumns=True)
    return (
        with_offsets.withColumns(running_sums | totals)
        .where("_carried IS NULL")
        .drop("_carried", RANGE_COLUMN)
    )


def running_total_by_value(
    frame: DataFrame,
    keys: Sequence[str],
    order_column: str,
    sum_column: str,
    max_group_size: float = math.inf,
) -> DataFrame:
    """Compute :func:`running_totals` ordered by a numeric column; skip bucketing if groups are known to be small."""
    if max_group_size > SMALL_GROUP:
        return running_totals(
            with_value_ranges(frame, order_column), keys, [order_column], [sum_column]
        )
    window = Window.partitionBy(*map(column, keys)).orderBy(column(order_column))
    start = Window.unboundedPreceding
    return frame.withColumns(
        {
            f"{sum_column}_running": F.sum(sum_column).over(
                window.rowsBetween(start, Window.currentRow)
            ),
            f"{sum_column}_total": F.sum(sum_column).over(
                window.rowsBetween(start, Window.unboundedFollowing)
            ),
        }
    )


def shuffled_rank(
    frame: DataFrame,
    id_column: str,
    seed: int,
    keys: Sequence[str] = (),
    stratum: Column | None = None,
) -> DataFrame:
    """Add ``_rank``, a zero-based row number per group, ordered by stratum and then in reproducible random order."""
    random_key = uniform(seed, "shuffle", column(id_column))
    bucket = F.floor(random_key * range_count(frame.sparkSession))
    if stratum is not None:
        bucket = F.struct(stratum.alias("stratum"), bucket.alias("part"))
    bucketed = frame.withColumns(
        {"_draw": random_key, RANGE_COLUMN: bucket, "_row": F.lit(1)}
    )
    ranked = running_totals(bucketed, keys, ["_draw", id_column], ["_row"])
    return ranked.withColumn("_rank", F.col("_row_running") - 1).drop(
        "_draw", "_row", "_row_running", "_row_total"
    )
