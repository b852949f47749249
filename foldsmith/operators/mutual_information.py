"""k-nearest-neighbour estimation of mutual information between numeric features and a class label (Ross 2014).

For each point, the estimator counts the m points of any class that are closer than its k-th nearest neighbour
of the same class. In one dimension this depends only on nearby points, so a large column is range-partitioned
and each partition is sorted independently. The few points whose neighbourhood may cross a partition boundary
are resolved in a second pass, using the boundary points and counts of all partitions, so the result does not
depend on the partitioning.

Ties are broken by infinitesimal noise: a value and its noise are the real and imaginary parts of a complex
number, which NumPy sorts by the real part first.
"""

from collections.abc import Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from foldsmith.functions.columns import column, melt, place
from foldsmith.functions.draws import ANALYSIS_SEED, random_key
from foldsmith.operators.batches import to_arrow, to_matrix
from foldsmith.operators.profile import require_class_cardinality
from foldsmith.runtime import materialise, small_table

NEIGHBOURS = 3
VALUES_PER_TASK = 1_000_000
VALUE_BATCH_SIZE = 16_384

_RANGE_RESULT_SCHEMA = "position int, class bigint, total double, value array<double>, noise array<double>, open array<boolean>"
_NEIGHBOURHOOD_SCHEMA = (
    "position int, class bigint, point bigint, low array<double>, high array<double>"
)


def digamma(x: np.ndarray | float) -> np.ndarray:
    """Compute the digamma function for positive ``x`` using six recurrence steps and the asymptotic series."""
    x = np.asarray(x, dtype=float)
    z = x + 6
    series = (
        np.log(z)
        - 1 / (2 * z)
        - (1 / 12 - (1 / 120 - 1 / (252 * z * z)) / (z * z)) / (z * z)
    )
    return series - sum(1 / (x + step) for step in range(6))


def mutual_information_scores(
    frame: DataFrame,
    names: Sequence[str],
    label: str,
    id_column: str,
    neighbours: int = NEIGHBOURS,
    seed: int = ANALYSIS_SEED,
) -> DataFrame:
    """Return ``(feature, n, mi, place)``, with mutual information in nats.

    For each feature, classes with fewer than two values are excluded.
    """
    row_cols = (F.xxhash64(column(label)).alias("class"), column(id_column).alias("id"))
    values = melt(frame.where(column(label).isNotNull()), names, *row_cols)
    class_stats = values.groupBy("position", "class").agg(
        F.count("*"), F.min("value"), F.max("value")
    )
    require_class_cardinality(frame, label)
    sizes: list[dict[int, int]] = [{} for _ in names]
    extrema: list[set[float]] = [set() for _ in names]
    for position, class_id, n, low, high in class_stats.collect():
        if n > 1:
            sizes[position][class_id] = n
            extrema[position] |= {low, high}
    eligible = {
        index: counts
        for index, counts in enumerate(sizes)
        if len(counts) > 1 and len(extrema[index]) > 1
    }
    totals = [sum(counts.values()) for counts in sizes]

    noise = F.shiftright(
        random_key(seed, "ties", F.col("id"), F.col("position")), 2
    ).alias("noise")
    jittered = values.where(F.col("position").isin(list(eligible))).select(
        "position", "class", "value", noise
    )
    ranges = _partition_by_range(jittered, max(totals, default=0), len(names))
    results = materialise(
        ranges.drop("range").mapInArrow(
            partial(_range_sums, eligible, neighbours), _RANGE_RESULT_SCHEMA
        )
    )
    partial_sums = results.select("position", "total")
    if "range" in ranges.columns:
        partial_sums = partial_sums.unionByName(
            _boundary_sums(results, ranges, eligible, neighbours)
        )
    digamma_sums = dict(partial_sums.groupBy("position").sum("total").collect())

    def estimate_mi(position: int) -> float:
        if position not in eligible:
            return 0.0
        class_sizes = np.array(list(sizes[position].values()))
        n = totals[position]
        class_terms = digamma(np.minimum(neighbours, class_sizes - 1)) - digamma(
            class_sizes
        )
        return max(
            0.0,
            float(
                digamma(n) + (class_sizes @ class_terms - digamma_sums[position]) / n
            ),
        )

    rows = [
        (name, totals[position], estimate_mi(position))
        for position, name in enumerate(names)
    ]
    scores = small_table(
        frame.sparkSession, rows, "feature string, n bigint, mi double"
    )
    return scores.withColumn("place", place(F.desc("mi"), "feature"))


def _partition_by_range(
    values: DataFrame, max_count: int, n_features: int
) -> DataFrame:
    n_tasks = max(
        values.sparkSession.sparkContext.defaultParallelism,
        max_count * n_features // VALUES_PER_TASK,
    )
    if max_count <= VALUES_PER_TASK:
        return values.repartitionById(max(1, min(n_tasks, n_features)), "position")
    partitioned = values.repartitionByRange(
        max_count * n_features // VALUES_PER_TASK, "position", "value", "noise"
    )
    return materialise(partitioned.withColumn("range", F.spark_partition_id()))


def _group_by_feature_and_class(
    sizes: dict[int, dict[int, int]], batches: Iterator
) -> dict[int, dict[int, list]]:
    """Collect chunks of jittered values for each feature and class in ``sizes``, without retaining the batches."""
    grouped: dict[int, dict[int, list]] = {}
    for batch in filter(len, batches):
        positions, class_ids, values, noise = (
            array.to_numpy() for array in batch.columns
        )
        order = np.lexsort((class_ids, positions))
        for indices in np.split(
            order,
            1 + np.flatnonzero(np.diff(positions[order]) | np.diff(class_ids[order])),
        ):
            feature = int(positions[indices[0]])
            class_id = int(class_ids[indices[0]])
            if class_id in sizes[feature]:
                grouped.setdefault(feature, {}).setdefault(class_id, []).append(
                    values[indices] + 1j * noise[indices]
                )
    return grouped


def _range_sums(
    sizes: dict[int, dict[int, int]], neighbours: int, batches: Iterator
) -> Iterator[pa.RecordBatch]:
    """Yield the partial sum of digamma(m) and the boundary points for each feature and class in one partition.

    A point is ``open``, and excluded from the sum, if its neighbourhood is not strictly inside the partition's
    range. Boundary points are the open points plus any points that could be among the k nearest neighbours of
    an open point or of a point in another partition.
    """
    for feature, points_by_class in sorted(
        _group_by_feature_and_class(sizes, batches).items()
    ):
        for class_id, chunks in points_by_class.items():
            points_by_class[class_id] = np.sort(np.concatenate(chunks))
        points = np.concatenate(list(points_by_class.values()))
        points.sort(kind="stable")
        is_split = len(points) < sum(sizes[feature].values())
        for class_id, class_points in sorted(points_by_class.items()):
            k = min(neighbours, sizes[feature][class_id] - 1)
            low, high = _neighbourhood_bounds(class_points, k)
            is_open = is_split & ~((low > points[0]) & (high < points[-1]))
            counts = np.searchsorted(points, high[~is_open], "left") - np.searchsorted(
                points, low[~is_open], "right"
            )
            mask = is_split & sliding_window_view(
                np.pad(is_open, k, constant_values=True), 2 * k + 1
            ).any(axis=1)
            boundary = {
                "value": [class_points.real[mask]],
                "noise": [class_points.imag[mask]],
                "open": [is_open[mask]],
            }
            key = {"position": pa.array([feature], pa.int32()), "class": [class_id]}
            yield pa.record_batch(key | {"total": [_digamma_sum(counts)]} | boundary)


def _neighbourhood_bounds(points: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the open interval around each point whose radius is the distance to its k-th nearest neighbour.

    ``points`` must be sorted and belong to one class. Intervals are unbounded if there are fewer than k neighbours.
    """
    padded = np.concatenate([np.full(k, -np.inf), points, np.full(k, np.inf)])
    windows = sliding_window_view(padded, len(points))
    low = np.empty_like(points)
    high = np.empty_like(points)
    for start in range(0, len(points), VALUE_BATCH_SIZE):
        batch_slice = slice(start, start + VALUE_BATCH_SIZE)
        low[batch_slice], high[batch_slice] = _kth_neighbour_bounds(
            points[batch_slice], windows[:, batch_slice], k
        )
    return low, high


def _kth_neighbour_bounds(
    points: np.ndarray, windows: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    # The k nearest neighbours are j on the left and k - j on the right, for the j that minimises the maximum distance.
    left, right = windows[: k + 1], windows[k:]
    best_index = (
        np.maximum(points - left, right - points).argmin(axis=0),
        np.arange(len(points)),
    )
    left, right = left[best_index], right[best_index]
    d_left, d_right = points - left, right - points
    return np.where(d_left >= d_right, left, points - d_right), np.where(
        d_right >= d_left, right, points + d_left
    )


def _digamma_sum(neighbour_counts: np.ndarray) -> float:
    unique_counts, frequencies = np.unique(
        np.maximum(neighbour_counts, 1), return_counts=True
    )
    return float(frequencies @ digamma(unique_counts))


def _boundary_sums(
    results: DataFrame, ranges: DataFrame, sizes: dict, neighbours: int
) -> DataFrame:
    """Sum digamma(m) over each feature's ``open`` points.

    Their neighbourhoods are computed from the boundary points, then each overlapping partition contributes a
    partial count of the points inside them.
    """

    def compute_neighbourhoods(group: pa.Table) -> pa.Table:
        group = group.sort_by([("value", "ascending"), ("noise", "ascending")])
        position = group["position"][0].as_py()
        class_id = group["class"][0].as_py()
        is_open = group["open"].to_numpy()
        class_points = group["value"].to_numpy() + 1j * group["noise"].to_numpy()
        bounds = _neighbourhood_bounds(
            class_points, min(neighbours, sizes[position][class_id] - 1)
        )
        low, high = (
            to_arrow(np.column_stack([bound.real, bound.imag])[is_open])
            for bound in bounds
        )
        key = {name: group[name].filter(is_open) for name in ("position", "class")}
        return pa.table(
            key | {"point": np.flatnonzero(is_open), "low": low, "high": high}
        )

    def count_neighbours(values: pa.Table, queries: pa.Table) -> pa.Table:
        counts = np.zeros(0, np.int64)
        if len(queries):
            points = np.sort(
                values["value"].to_numpy() + 1j * values["noise"].to_numpy()
            )
            low, high = (
                to_matrix(queries[bound]) @ [1, 1j] for bound in ("low", "high")
            )
            counts = np.searchsorted(points, high, "left") - np.searchsorted(
                points, low, "right"
            )
        return queries.select(["position", "class", "point"]).append_column(
            "closer", pa.array(counts)
        )

    def sum_digamma_terms(counts: pa.Table) -> pa.Table:
        return pa.table(
            {
                "position": counts["position"][:1],
                "total": [_digamma_sum(counts["closer"].to_numpy())],
            }
        )

    boundary_points = results.selectExpr(
        "position", "class", "inline(arrays_zip(value, noise, open))"
    )
    queries = boundary_points.groupBy("position", "class").applyInArrow(
        compute_neighbourhoods, _NEIGHBOURHOOD_SCHEMA
    )
    point = F.array("value", "noise")
    extents = ranges.groupBy("position", "range").agg(
        F.min(point).alias("least"), F.max(point).alias("most")
    )
    queries = materialise(
        queries.join(extents, "position")
        .where("low < most AND high > least")
        .drop("least", "most")
    )
    cogrouped = (
        ranges.drop("class")
        .groupBy("position", "range")
        .cogroup(queries.groupBy("position", "range"))
    )
    partial_counts = cogrouped.applyInArrow(
        count_neighbours, "position int, class bigint, point bigint, closer bigint"
    )
    counts = partial_counts.groupBy("position", "class", "point").agg(
        F.sum("closer").alias("closer")
    )
    return counts.groupBy("position").applyInArrow(
        sum_digamma_terms, "position int, total double"
    )
