"""Matrix aggregates over Arrow batches.

Cross-products, gradients and split histograms have thousands of cells, far too many for one SQL aggregate.
Each task computes them for its own batches with NumPy, and Spark merges the partial results by key.
"""

import math
import operator
import pickle
from collections.abc import Callable, Hashable, Iterable, Iterator
from functools import partial
from itertools import groupby, pairwise
from tempfile import SpooledTemporaryFile
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from foldsmith.runtime import TRANSFER_BYTES, materialise

# Maximum number of partial results per key that one task merges.
FAN_IN = 64

# Partial results up to this total size are collected and merged on the driver, which saves small jobs a stage.
DIRECT_COLLECT_BYTES = 48 * 1024 * 1024

Entries = Iterable[tuple[Hashable, Any]]
Merge = Callable[[Any, Any], Any]

_PARTIALS_SCHEMA = "key binary, source int, value binary"


def to_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert a non-empty ``array<double>`` column to a matrix with one row per array; nulls become NaN."""
    if isinstance(vectors, pa.ChunkedArray):
        vectors = vectors.combine_chunks()
    return vectors.flatten().to_numpy(zero_copy_only=False).reshape(len(vectors), -1)


def to_arrow(values: np.ndarray) -> pa.Array:
    """Convert a vector to a numeric Arrow array, or a matrix to a list array."""
    if values.ndim == 1:
        return pa.array(values)
    offsets = np.arange(len(values) + 1, dtype=np.int32) * values.shape[1]
    return pa.ListArray.from_arrays(offsets, pa.array(values.ravel()))


def buffer_input_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Buffer all input batches before yielding any, for tasks that stream large outputs.

    Input and output share one socket. If a worker writes megabytes while unread input fills that socket,
    the two ends can deadlock. Input beyond ``TRANSFER_BYTES`` spills to a temporary file.
    """
    with SpooledTemporaryFile(TRANSFER_BYTES) as spool:
        num_batches = 0
        for batch in batches:
            pickle.dump(batch, spool, pickle.HIGHEST_PROTOCOL)
            num_batches += 1
        spool.seek(0)
        for _ in range(num_batches):
            yield pickle.load(spool)


def runs(batches: Iterable[pa.RecordBatch], *keys: str) -> Iterator[pa.RecordBatch]:
    """Group consecutive rows by the non-null integer columns ``keys``, across Arrow batch boundaries."""

    def split_by_key() -> Iterator[tuple[list, pa.RecordBatch]]:
        for batch in filter(len, batches):
            key_values = np.column_stack([batch[key].to_numpy() for key in keys])
            boundaries = (
                np.flatnonzero((key_values[1:] != key_values[:-1]).any(axis=1)) + 1
            )
            for start, end in pairwise([0, *boundaries.tolist(), len(batch)]):
                yield key_values[start].tolist(), batch[start:end]

    for _, group in groupby(split_by_key(), operator.itemgetter(0)):
        yield pa.concat_batches([rows for _, rows in group])


def add(left: Any, right: Any) -> Any:
    """Sum numbers, arrays, or tuples of them."""
    return (
        tuple(map(operator.add, left, right))
        if isinstance(left, tuple)
        else left + right
    )


def aggregate_batches(
    frame: DataFrame,
    summarise: Callable[[pa.RecordBatch], Entries],
    merge: Merge = add,
    finish: Callable[[Hashable, Any], Any] | None = None,
    partitions: int | None = None,
    partial_bytes: int = 0,
    colocated: bool = False,
) -> dict:
    """Apply ``summarise`` to each batch and merge the partial results by key.

    Values are plain tuples, dicts and arrays whose size does not grow with the row count.

    Partial results are tree-aggregated ``FAN_IN`` at a time. The number of shuffles depends on ``partitions``, the
    number of partitions contributing to a key, which is measured if omitted. The final shuffle is skipped if the
    output per partition (about ``partial_bytes``) is known to be small. ``finish`` shrinks each merged value on the
    executors. If the input rows of every value it changes are ``colocated`` in one partition, it runs map-side.
    """
    map_side_finish, finish = (finish, None) if colocated else (None, finish)
    parallelism = frame.sparkSession.sparkContext.defaultParallelism

    def merge_partials(
        partials: DataFrame, num_groups: int, finish: Callable | None
    ) -> DataFrame:
        shuffled_df = partials.repartition(
            max(parallelism, num_groups), "key", F.expr(f"source DIV {FAN_IN}")
        )
        sorted_df = shuffled_df.sortWithinPartitions("key", "source")
        return sorted_df.mapInArrow(
            partial(_merge_sorted, merge, finish, FAN_IN), _PARTIALS_SCHEMA
        )

    partials = frame.mapInArrow(
        partial(_summarise_partition, summarise, merge, map_side_finish),
        _PARTIALS_SCHEMA,
    )
    if partitions is None:
        partials = materialise(partials)
    num_sources = partitions or partials.rdd.getNumPartitions()
    while num_sources > FAN_IN:
        num_sources = math.ceil(num_sources / FAN_IN)
        partials = merge_partials(partials, num_sources, None)
    if finish or (
        num_sources > 1 and not 0 < num_sources * partial_bytes <= DIRECT_COLLECT_BYTES
    ):
        partials = merge_partials(partials, 1, finish)
    return _merge_by_key(
        (pickle.loads(value.as_buffer()) for value in partials.toArrow()["value"]),
        merge,
    )


def _merge_by_key(entries: Entries, merge: Merge) -> dict:
    aggregates = {}
    for key, value in entries:
        aggregates[key] = merge(aggregates[key], value) if key in aggregates else value
    return aggregates


def _serialize_partials(
    aggregates: dict, finish: Callable | None, source: int
) -> pa.RecordBatch:
    if finish:
        aggregates = {key: finish(key, value) for key, value in aggregates.items()}
    return pa.record_batch(
        {
            "key": pa.array([repr(key).encode() for key in aggregates], pa.binary()),
            "source": pa.array([source] * len(aggregates), pa.int32()),
            "value": pa.array(
                [pickle.dumps(entry) for entry in aggregates.items()], pa.binary()
            ),
        }
    )


def _summarise_partition(
    summarise: Callable, merge: Merge, finish: Callable | None, batches: Iterator
) -> Iterator[pa.RecordBatch]:
    entries = (
        entry for batch in batches if batch.num_rows for entry in summarise(batch)
    )
    yield _serialize_partials(
        _merge_by_key(entries, merge), finish, TaskContext.get().partitionId()
    )


def _merge_sorted(
    merge: Merge, finish: Callable | None, fan_in: int, batches: Iterator
) -> Iterator[pa.RecordBatch]:
    """Merge partial results by key and fan-in group, in source task order so that sums are deterministic."""
    rows = (
        row for batch in buffer_input_batches(batches) for row in zip(*batch.columns)
    )
    for (_, group_id), group in groupby(
        rows, lambda row: (row[0].as_py(), row[1].as_py() // fan_in)
    ):
        yield _serialize_partials(
            _merge_by_key(
                (pickle.loads(value.as_buffer()) for _, _, value in group), merge
            ),
            finish,
            group_id,
        )
