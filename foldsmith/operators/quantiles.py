"""Exact quantiles of many columns in two scans.

Spark's exact ``percentile`` collects every distinct value of a column in one task. Instead, the first scan uses a
sketch to find lower and upper bounds for each quantile. The second scan only counts the values outside the bounds
and ranks the few within them, so under 1% of the values are shuffled.
"""

import math
from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from foldsmith.functions.columns import melt, number_at
from foldsmith.operators.ordering import SMALL_GROUP, running_total_by_value
from foldsmith.runtime import run_concurrently, materialise

QUARTILES = (0.25, 0.5, 0.75)
SKETCH_ACCURACY = 1000

# Spark falls back to sort-based aggregation once a task holds more than 128 sketches.
COLUMNS_PER_SCAN = 120

Quantiles = dict[str, list[float | None]]


def exact_quantiles(
    frame: DataFrame, names: Sequence[str], shares: Sequence[float]
) -> Quantiles:
    """Return each column's quantiles, interpolated at position ``share * (n - 1)``; ``None`` if it has no values."""
    column_batches = [
        names[start : start + COLUMNS_PER_SCAN]
        for start in range(0, len(names), COLUMNS_PER_SCAN)
    ]
    results = run_concurrently(
        frame.sparkSession,
        [partial(_quantiles, frame, batch, shares) for batch in column_batches],
    )
    return {name: values for result in results for name, values in result.items()}


def exact_medians(frame: DataFrame, names: Sequence[str]) -> dict[str, float | None]:
    return {
        name: values[0] for name, values in exact_quantiles(frame, names, [0.5]).items()
    }


def _quantiles(
    frame: DataFrame, names: Sequence[str], shares: Sequence[float]
) -> Quantiles:
    values = melt(frame, names)
    lower_bounds, upper_bounds, max_value_count = _quantile_bounds(
        values, len(names), shares
    )
    counts = _counts_around(values, lower_bounds, upper_bounds, len(shares))
    max_candidates = 6 * max_value_count / SKETCH_ACCURACY + 4
    if max_candidates > SMALL_GROUP:
        counts = materialise(counts)
    ranked = running_total_by_value(counts, ["search"], "value", "n", max_candidates)
    with_target_rank = ranked.withColumn(
        "at", number_at(list(shares) * len(names), "search") * (F.col("n_total") - 1)
    )
    interpolation_points = with_target_rank.groupBy("search").agg(
        F.expr("min(IF(n_running > floor(at), value, NULL)) AS below"),
        F.expr("min(IF(n_running > ceil(at), value, NULL)) AS above"),
        F.expr("min(at - floor(at)) AS fraction"),
    )
    quantiles: Quantiles = {name: [None] * len(shares) for name in names}
    for search_id, lower, upper, fraction in interpolation_points.collect():
        position, quantile_index = divmod(search_id, len(shares))
        skip_interpolation = lower == upper or math.isinf(lower)
        quantiles[names[position]][quantile_index] = (
            lower if skip_interpolation else lower + (upper - lower) * fraction
        )
    return quantiles


def _quantile_bounds(
    values: DataFrame, n_columns: int, shares: Sequence[float]
) -> tuple[list, list, int]:
    """Return lower and upper bounds for each (column, quantile), and the largest value count of any column.

    The bounds lie at twice the sketch's rank error on either side of the quantile.
    """
    margin = 2 / SKETCH_ACCURACY
    probabilities = [
        min(max(share + sign * margin, 0.0), 1.0)
        for share in shares
        for sign in (-1, 1)
    ]
    sketches = values.groupBy("position").agg(
        F.count("*"), F.percentile_approx("value", probabilities, SKETCH_ACCURACY)
    )
    rows = sketches.collect()
    bounds_by_position = {position: bounds for position, _, bounds in rows}
    flat_bounds = [
        bound
        for position in range(n_columns)
        for bound in bounds_by_position.get(position, [None] * len(probabilities))
    ]
    return flat_bounds[0::2], flat_bounds[1::2], max((n for _, n, _ in rows), default=0)


def _counts_around(
    values: DataFrame, lower_bounds: list, upper_bounds: list, n_quantiles: int
) -> DataFrame:
    """Count each distinct value within the bounds; collapse those on each side into the value nearest the bound."""
    search_ids_sql = ", ".join(
        f"position * {n_quantiles} + {quantile_index}"
        for quantile_index in range(n_quantiles)
    )
    value = F.col("value")
    side = (
        F.when(value < number_at(lower_bounds, "search"), -1)
        .when(value > number_at(upper_bounds, "search"), 1)
        .otherwise(0)
    )
    return (
        values.selectExpr("value", f"explode(array({search_ids_sql})) AS search")
        .withColumn("side", side)
        .groupBy("search", "side", F.expr("IF(side = 0, value, 0D) AS inside"))
        .agg(
            F.expr("IF(side < 0, max(value), min(value)) AS value"),
            F.expr("count(*) AS n"),
        )
        .select("search", "value", "n")
    )
