"""k-nearest-neighbour search within groups of points, without a row-level self-join.

Spatial indexes prune poorly in high dimensions, so the exact search is brute force, with one pair of blocks per task.
Blocks are as large as task memory allows, and each task emits only the top-k ids and distances for each point.

The approximate search partitions the space into cells around k-means centroids, and splits each cell into tiles of
bounded size to avoid skew, even with many duplicate points. Each point first searches its own tile, which gives an
upper bound on the distance to its k-th neighbour, and then probes the nearest cells that could contain a closer point.
The number of probes needed to meet the tolerance is estimated up front by an exact search on a fixed-size sample.
"""

import math
from collections.abc import Callable, Iterator, Mapping
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData, Window
from pyspark.sql import functions as F

from foldsmith.operators.batches import (
    aggregate_batches,
    buffer_input_batches,
    runs,
    to_arrow,
    to_matrix,
)
from foldsmith.runtime import materialise

BLOCK_BYTES = 64 * 1024 * 1024
MIN_BLOCK_ROWS, MIN_BLOCKS = 512, 4
PROBE_SAMPLE_SIZE = 512
TARGET_SUCCESS_RATE = 0.97
TILE_ROWS, MAX_TILE_ROWS = 4096, 262_144
CELL_ROWS = 1024
MAX_CELLS = 65_536
VISITORS_PER_TASK = 32_768
GROUPS_PER_TASK = 32
KMEANS_ITERATIONS = 2
DISTANCE_BATCH_SIZE = 1 << 20

# A route is a salted cogroup key: the tile id in the high bits and the lane in the low bits.
# Lanes are salt buckets that spread a tile's queries across tasks.
_LANE_BITS = 32

_POINT_SCHEMA = "group int, number bigint, position array<double>"
_NEIGHBOURS_SCHEMA = "neighbours array<bigint>, distances array<double>"
_ROUTES_SCHEMA = (
    "radius double, visits array<bigint>, first_route bigint, last_route bigint"
)


def nearest_neighbours(
    points: DataFrame,
    group_sizes: Mapping[int, int],
    k: int,
    tolerance: float | None = None,
) -> DataFrame:
    """Return each point's k nearest neighbours as ``(group, number, slot, neighbour)``; ``slot`` 0 is the nearest.

    ``points`` has the columns ``group``, ``position`` and ``number``, a zero-based index assigned in random order
    within each group. It is scanned several times. All ``group_sizes`` must be greater than k.

    With a ``tolerance``, a fraction of about ``TARGET_SUCCESS_RATE`` or more of the neighbours lie within that
    multiple of the distance to the true k-th neighbour. Without one the search is exact.
    """
    points = points.select("group", "number", "position")
    exact = tolerance is None or max(group_sizes.values()) <= TILE_ROWS
    candidates = (
        _search_block_pairs(points, group_sizes, k)
        if exact
        else _search_cells(points, group_sizes, k, tolerance)
    )
    distance_window = Window.partitionBy("group", "number").orderBy(
        "distance", "neighbour"
    )
    return (
        candidates.selectExpr(
            "group",
            "number",
            "inline(arrays_zip(neighbours, distances)) AS (neighbour, distance)",
        )
        .withColumn("place", F.row_number().over(distance_window))
        .where(F.col("place") <= k)
        .selectExpr("group", "number", "place - 1 AS slot", "neighbour")
    )


def _search_block_pairs(
    points: DataFrame, group_sizes: Mapping[int, int], k: int
) -> DataFrame:
    max_group_size = max(group_sizes.values())
    n_features = len(points.first().position)
    n_blocks = max(
        math.ceil(max_group_size * n_features * 8 / BLOCK_BYTES),
        min(MIN_BLOCKS, max_group_size // MIN_BLOCK_ROWS),
    )
    replicated = points.selectExpr(
        "*",
        f"number % {n_blocks} AS block",
        f"explode(sequence(0L, {n_blocks - 1})) AS other",
    )
    replicated = replicated.selectExpr(
        "*", f"least(block, other) * {n_blocks} + greatest(block, other) AS pair"
    )
    n_tasks = max(
        points.sparkSession.sparkContext.defaultParallelism,
        len(group_sizes) * math.comb(n_blocks, 2),
    )
    return _search_partitions(
        replicated,
        "pair",
        n_tasks,
        partial(_search_pair, k),
        f"group int, number bigint, {_NEIGHBOURS_SCHEMA}",
    )


def _search_cells(
    points: DataFrame, group_sizes: Mapping[int, int], k: int, tolerance: float
) -> DataFrame:
    cells = _build_cell_index(points, group_sizes, k, tolerance)
    tiled = points.mapInArrow(
        partial(_assign_tiles, cells), f"{_POINT_SCHEMA}, cell bigint, tile bigint"
    )
    n_tasks = _task_count(
        tiled, sum(int(group_cells.tiles.sum()) for group_cells in cells.values())
    )
    local_results = materialise(
        _search_partitions(
            tiled,
            "tile",
            n_tasks,
            partial(_search_own_tile, cells, k),
            f"{_POINT_SCHEMA}, {_NEIGHBOURS_SCHEMA}, {_ROUTES_SCHEMA}",
        )
    )
    probe_results = _probe_other_tiles(
        local_results,
        sum(
            int(group_cells.tiles @ group_cells.lanes) for group_cells in cells.values()
        ),
        k,
    )
    return probe_results.unionByName(local_results.select(probe_results.columns))


def _task_count(frame: DataFrame, groups: int) -> int:
    """Derive the task count from the number of groups; Spark sizes partitions by bytes and would use too few."""
    return max(
        frame.sparkSession.sparkContext.defaultParallelism, groups // GROUPS_PER_TASK
    )


def _search_partitions(
    points: DataFrame, part: str, n_tasks: int, search_fn: Callable, schema: str
) -> DataFrame:
    """Apply ``search_fn`` per group and ``part`` value. Unlike ``applyInArrow``, buffer each task's input first."""

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in runs(buffer_input_batches(batches), "group", part):
            yield from search_fn(pa.Table.from_batches([rows])).to_batches()

    return (
        points.repartition(n_tasks, "group", part)
        .sortWithinPartitions("group", part)
        .mapInArrow(search_partition, schema)
    )


def _probe_other_tiles(local_results: DataFrame, n_routes: int, k: int) -> DataFrame:
    """Cogroup queries with the tiles they probe and search them. Each tile is replicated once per lane."""

    def group_by_route(routes_sql: str) -> GroupedData:
        replicated = local_results.selectExpr(
            "group", "number", "position", "radius", f"explode({routes_sql}) AS route"
        )
        return replicated.repartition(
            _task_count(replicated, n_routes), "group", "route"
        ).groupBy("group", "route")

    cogrouped = group_by_route("visits").cogroup(
        group_by_route("sequence(first_route, last_route)")
    )
    schema = f"group int, number bigint, {_NEIGHBOURS_SCHEMA}"
    return cogrouped.applyInArrow(
        lambda query_table, target_table: _search_other_tile(
            k, query_table, target_table
        ),
        schema,
    )


@dataclass(frozen=True)
class _Cells:
    """Cell index for one group: centroids, tiles per cell, lanes (salt buckets) per tile and probes per point."""

    centres: np.ndarray
    tiles: np.ndarray
    lanes: np.ndarray
    probes: int

    @classmethod
    def sized(
        cls,
        centres: np.ndarray,
        point_counts: np.ndarray,
        query_counts: np.ndarray,
        n_probes: int,
    ) -> "_Cells":
        """Size tiles at twice the mean cell size, so that a query is rarely replicated more than once per cell."""
        tile_rows = int(np.clip(2 * point_counts.mean(), TILE_ROWS, MAX_TILE_ROWS))
        return cls(
            centres,
            point_counts // tile_rows + 1,
            query_counts // max(VISITORS_PER_TASK, tile_rows) + 1,
            n_probes,
        )

    @property
    def first_tile(self) -> np.ndarray:
        return np.cumsum(self.tiles) - self.tiles


def _cell_count(size: int) -> int:
    return min(math.ceil(size / CELL_ROWS), math.isqrt(size), MAX_CELLS)


def _squared_distances(
    queries: np.ndarray, targets: np.ndarray
) -> Iterator[tuple[slice, np.ndarray]]:
    """Yield squared distances to all targets for each batch of queries, omitting the per-query constant term."""
    origin = targets.mean(axis=0)
    centred = targets - origin
    squared_norms = np.square(centred).sum(axis=1)
    batch_size = max(32, DISTANCE_BATCH_SIZE // len(targets))
    for start in range(0, len(queries), batch_size):
        rows = slice(start, start + batch_size)
        yield rows, squared_norms + (-2 * (queries[rows] - origin)) @ centred.T


def _nearest_indices(queries: np.ndarray, targets: np.ndarray, k: int) -> np.ndarray:
    """Return the unsorted indices of each query's k nearest targets; skip self-matches if ``queries is targets``."""
    exclude_self = queries is targets
    k = min(k, len(targets) - exclude_self)
    indices = np.empty((len(queries), k), dtype=np.int64)
    for rows, squared in _squared_distances(queries, targets):
        if exclude_self:
            np.fill_diagonal(squared[:, rows], np.inf)
        indices[rows] = (
            squared.argmin(axis=1)[:, None]
            if k == 1
            else np.argpartition(squared, k - 1, axis=1)[:, :k]
        )
    return indices


def _search(
    queries: np.ndarray, targets: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices and exact distances of each query's k nearest targets, sorted by distance."""
    indices = _nearest_indices(queries, targets, k)
    distances = np.linalg.norm(targets[indices] - queries[:, None], axis=2)
    order = np.argsort(distances, axis=1, kind="stable")
    return np.take_along_axis(indices, order, 1), np.take_along_axis(
        distances, order, 1
    )


def _split_by_group(
    batch: pa.RecordBatch,
) -> Iterator[tuple[int, pa.RecordBatch, np.ndarray]]:
    groups = batch["group"].to_numpy()
    for group in np.unique(groups).tolist():
        group_batch = batch.filter(groups == group)
        yield group, group_batch, to_matrix(group_batch["position"])


def _build_cell_index(
    points: DataFrame, group_sizes: Mapping[int, int], k: int, tolerance: float
) -> dict[int, _Cells]:
    """Fit each group's centroids with a few k-means iterations, then count points and expected queries per cell."""
    cell_count_exprs = [
        F.when(F.col("group") == group, _cell_count(n))
        for group, n in group_sizes.items()
    ]
    seed_points = (
        points.where(F.col("number") < F.coalesce(*cell_count_exprs))
        .toArrow()
        .combine_chunks()
        .to_batches()[0]
    )
    centres = {
        group: np.unique(x, axis=0) for group, _, x in _split_by_group(seed_points)
    }

    def compute_cell_sums(batch: pa.RecordBatch) -> Iterator:
        for group, _, x in _split_by_group(batch):
            sums = np.zeros((len(centres[group]), x.shape[1] + 1))
            np.add.at(
                sums,
                _nearest_indices(x, centres[group], 1)[:, 0],
                np.column_stack([x, np.ones(len(x))]),
            )
            yield group, sums

    def count_points_and_queries(batch: pa.RecordBatch) -> Iterator:
        for group, _, x in _split_by_group(batch):
            group_centres, k_values = centres[group], (1, probe_counts[group])
            yield group, tuple(
                np.bincount(
                    _nearest_indices(x, group_centres, n).ravel(),
                    minlength=len(group_centres),
                )
                for n in k_values
            )

    for _ in range(KMEANS_ITERATIONS):
        non_empty_sums = {
            group: sums[sums[:, -1] > 0]
            for group, sums in aggregate_batches(points, compute_cell_sums).items()
        }
        centres = {
            group: sums[:, :-1] / sums[:, -1:] for group, sums in non_empty_sums.items()
        }
    probe_counts = _estimate_probe_counts(points, centres, k, tolerance)
    return {
        group: _Cells.sized(
            centres[group], point_counts, query_counts, probe_counts[group]
        )
        for group, (point_counts, query_counts) in aggregate_batches(
            points, count_points_and_queries
        ).items()
    }


def _estimate_probe_counts(
    points: DataFrame, centres: dict[int, np.ndarray], k: int, tolerance: float
) -> dict[int, int]:
    """Estimate from a sample of each group the minimum probes needed to find enough neighbours within tolerance."""
    sample_batch = (
        points.where(F.col("number") < PROBE_SAMPLE_SIZE)
        .toArrow()
        .sort_by("number")
        .combine_chunks()
        .to_batches()[0]
    )
    samples = {group: x for group, _, x in _split_by_group(sample_batch)}
    probe_grid = np.unique(np.geomspace(2, MAX_CELLS, 61).round().astype(int))

    def compute_nearest_distances(batch: pa.RecordBatch) -> Iterator:
        return (
            (group, _search(samples[group], x, k + 1)[1])
            for group, _, x in _split_by_group(batch)
        )

    nearest_distances = aggregate_batches(
        points,
        compute_nearest_distances,
        lambda left, right: np.sort(np.hstack([left, right]))[:, : k + 1],
    )
    squared_radii = {
        group: np.square(tolerance * distances[:, -1:])
        for group, distances in nearest_distances.items()
    }

    def count_within_radius(batch: pa.RecordBatch) -> Iterator:
        for group, _, x in _split_by_group(batch):
            queries = samples[group]
            cell_ids = _nearest_indices(x, centres[group], 1)[:, 0]
            offsets = np.square(queries - x.mean(axis=0)).sum(axis=1, keepdims=True) * (
                1 - 1e-12
            )
            counts = np.zeros((len(queries), len(probe_grid)), np.int64)
            for rows, squared in _squared_distances(queries, x):
                within_radius = squared + offsets[rows] <= squared_radii[group][rows]
                for query_index in np.flatnonzero(within_radius.any(axis=1)):
                    centre_distances = np.linalg.norm(
                        centres[group] - queries[rows][query_index], axis=1
                    )
                    ranks = np.searchsorted(
                        np.sort(centre_distances),
                        centre_distances[cell_ids[within_radius[query_index]]],
                        "right",
                    )
                    counts[rows][query_index] += np.bincount(
                        np.searchsorted(probe_grid, ranks), minlength=len(probe_grid)
                    )
            yield group, counts

    def select_probe_count(counts: np.ndarray) -> int:
        neighbour_counts = np.clip(np.cumsum(counts, axis=1) - 1, 0, k)
        return int(
            probe_grid[
                min(
                    np.searchsorted(
                        neighbour_counts.mean(axis=0), TARGET_SUCCESS_RATE * k
                    ),
                    len(probe_grid) - 1,
                )
            ]
        )

    return {
        group: select_probe_count(counts)
        for group, counts in aggregate_batches(points, count_within_radius).items()
    }


def _assign_tiles(
    cells: dict[int, _Cells], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in buffer_input_batches(batches):
        for group, rows, x in _split_by_group(batch):
            group_cells = cells[group]
            cell_ids = _nearest_indices(x, group_cells.centres, 1)[:, 0]
            tile_ids = (
                group_cells.first_tile[cell_ids]
                + rows["number"].to_numpy() % group_cells.tiles[cell_ids]
            )
            yield rows.append_column("cell", pa.array(cell_ids)).append_column(
                "tile", pa.array(tile_ids)
            )


def _search_pair(k: int, pair: pa.Table) -> pa.Table:
    """Find each point's k nearest neighbours in the other block of the pair, or in its own block for a self-pair."""
    pair = pair.sort_by("number")
    x = to_matrix(pair["position"])
    point_ids = pair["number"].to_numpy()
    block_ids = pair["block"].to_numpy()
    neighbours = np.zeros((len(x), k), np.int64)
    distances = np.full((len(x), k), np.inf)
    for query_block, target_block in set(
        zip(block_ids.tolist(), pair["other"].to_pylist())
    ):
        queries = x[block_ids == query_block]
        target_mask = block_ids == target_block
        if target_mask.sum() > (query_block == target_block):
            indices, block_distances = _search(
                queries, queries if query_block == target_block else x[target_mask], k
            )
            neighbours[block_ids == query_block, : indices.shape[1]] = point_ids[
                target_mask
            ][indices]
            distances[block_ids == query_block, : indices.shape[1]] = block_distances
    return _build_neighbour_table(pair, neighbours, distances, np.isfinite(distances))


def _search_own_tile(cells: dict[int, _Cells], k: int, tile: pa.Table) -> pa.Table:
    tile = tile.sort_by("number")
    group_cells = cells[tile["group"][0].as_py()]
    current_cell = tile["cell"][0].as_py()
    current_tile = tile["tile"][0].as_py()
    x = to_matrix(tile["position"])
    point_ids = tile["number"].to_numpy()
    indices, distances = _search(x, x, k)
    radius = distances[:, -1] if len(x) > k else np.full(len(x), np.inf)

    query_indices, cell_ids = _cells_to_probe(
        x, radius, group_cells.centres, current_cell, group_cells.probes
    )
    tile_counts = group_cells.tiles[cell_ids]
    tile_offsets = np.arange(tile_counts.sum()) - np.repeat(
        np.cumsum(tile_counts) - tile_counts, tile_counts
    )
    query_indices = np.repeat(query_indices, tile_counts)
    cell_ids = np.repeat(cell_ids, tile_counts)
    target_tiles = group_cells.first_tile[cell_ids] + tile_offsets
    is_other_tile = target_tiles != current_tile
    routes = (target_tiles << _LANE_BITS) + point_ids[
        query_indices
    ] % group_cells.lanes[cell_ids]
    first_route = np.full(len(x), current_tile << _LANE_BITS)
    return pa.table(
        {
            **{name: tile[name] for name in ("group", "number")},
            "position": to_arrow(x),
            "neighbours": to_arrow(point_ids[indices]),
            "distances": to_arrow(distances),
            "radius": radius,
            "visits": _to_list_array(
                routes[is_other_tile],
                np.bincount(query_indices[is_other_tile], minlength=len(x)),
            ),
            "first_route": first_route,
            "last_route": first_route + group_cells.lanes[current_cell] - 1,
        }
    )


def _cells_to_probe(
    x: np.ndarray,
    radius: np.ndarray,
    centres: np.ndarray,
    current_cell: int,
    n_probes: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Return (point, cell) indices where the cell's boundary with ``current_cell`` is within the point's radius."""
    centre_distances = np.linalg.norm(centres - centres[current_cell], axis=1)
    pairs = []
    for rows, squared in _squared_distances(x, centres):
        batch_radius = radius[rows, None]
        is_unbounded = np.isinf(batch_radius)
        should_probe = (
            squared - squared[:, [current_cell]]
            <= 2 * np.where(is_unbounded, 0.0, batch_radius) * centre_distances
        ) & (batch_radius > 0)
        if n_probes < len(centres):
            should_probe &= (
                squared
                <= np.partition(squared, n_probes - 1, axis=1)[:, [n_probes - 1]]
            )
        pairs.append(np.argwhere(should_probe | is_unbounded) + (rows.start, 0))
    return tuple(np.concatenate(pairs).T)


def _search_other_tile(
    k: int, query_table: pa.Table, target_table: pa.Table
) -> pa.Table:
    """For each query, find up to k points in the tile that are closer than its current k-th neighbour."""
    neighbours = np.empty((0, k), dtype=np.int64)
    distances = np.empty((0, k))
    has_closer_point = np.zeros(len(query_table), dtype=bool)
    if len(query_table) and len(target_table):
        target_table = target_table.sort_by("number")
        queries = to_matrix(query_table["position"])
        targets = to_matrix(target_table["position"])
        # Pre-filter with a 1-NN search: most probes find nothing, and it is far cheaper than a k-NN search.
        has_closer_point = (
            _search(queries, targets, 1)[1][:, 0] < query_table["radius"].to_numpy()
        )
        indices, distances = _search(queries[has_closer_point], targets, k)
        neighbours = target_table["number"].to_numpy()[indices]
    query_table = query_table.filter(has_closer_point)
    return _build_neighbour_table(
        query_table,
        neighbours,
        distances,
        distances < query_table["radius"].to_numpy()[:, None],
    )


def _build_neighbour_table(
    points: pa.Table, neighbours: np.ndarray, distances: np.ndarray, mask: np.ndarray
) -> pa.Table:
    return (
        points.select(["group", "number"])
        .append_column("neighbours", _to_list_array(neighbours[mask], mask.sum(axis=1)))
        .append_column("distances", _to_list_array(distances[mask], mask.sum(axis=1)))
    )


def _to_list_array(values: np.ndarray, lengths: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(
        np.concatenate([[0], np.cumsum(lengths)]).astype(np.int32), pa.array(values)
    )
