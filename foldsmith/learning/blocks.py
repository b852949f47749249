"""Training data as matrix blocks on the executors, with views that select the rows and features for each fit."""

import math
import pickle
from collections.abc import Callable, Hashable, Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass, replace
from functools import lru_cache
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from foldsmith.errors import InvalidDataError
from foldsmith.functions.columns import column, numeric_columns, vector_column
from foldsmith.functions.draws import (
    KEY_BITS,
    TRAINING_SEED,
    random_key,
    uniform_from_keys,
)
from foldsmith.operators.batches import (
    Merge,
    add,
    aggregate_batches,
    buffer_input_batches,
    runs,
    to_arrow,
    to_matrix,
)
from foldsmith.operators.folds import assign_consecutive_folds
from foldsmith.operators.validation import require_features
from foldsmith.runtime import cached, limit_arrow_batch_size
from foldsmith.stage import Roles

PARTITION_BYTES = 96 * 1024 * 1024

# Target at most ``BLOCK_ROWS`` rows per block, and use at least ``MIN_BLOCKS`` blocks unless they would be too small.
BLOCK_ROWS = 16_384
MIN_BLOCK_ROWS = 500
MIN_BLOCKS = 8

# With at least ``WARM_START_ROWS`` rows, iterative fits warm-start on the first 1/``WARM_START_PARTS`` of the blocks.
WARM_START_ROWS, WARM_START_PARTS = 1_000_000, 8

# Number of inner cross-validation folds used to tune selectors within a training set.
INNER_FOLDS = 5

_INVALID_ROWS_KEY = "unusable rows"


@dataclass(frozen=True)
class Rows:
    """One block of training data within a task. ``key`` is a stable random number for each row."""

    x: np.ndarray
    y: np.ndarray
    id: np.ndarray
    key: np.ndarray
    fold: np.ndarray
    inner: np.ndarray

    def __len__(self) -> int:
        return len(self.y)

    def where(self, mask: np.ndarray) -> "Rows":
        indices = np.flatnonzero(mask)
        return Rows(*(values.take(indices, axis=0) for values in vars(self).values()))

    def slices(self, size: int) -> Iterator["Rows"]:
        for start in range(0, len(self), size):
            yield Rows(
                *(values[start : start + size] for values in vars(self).values())
            )


@dataclass(frozen=True)
class View:
    """The rows and features used by a single fit.

    The training set is every row outside ``fold``, plus the synthetic rows generated for that fold, which are stored
    under ``-fold``. ``inner`` additionally holds out one inner fold. A value of 0 holds out nothing. ``steps``
    transform the stored features into the model's inputs, so no fold or selector needs its own copy of the data.
    """

    fold: int = 0
    inner: int = 0
    steps: tuple[Callable[[np.ndarray], np.ndarray], ...] = ()

    def then(self, step: Callable[[np.ndarray], np.ndarray]) -> "View":
        return replace(self, steps=(*self.steps, step))

    def without_inner(self, inner: int) -> "View":
        return replace(self, inner=inner)


Views = Mapping[Hashable, View]
DEFAULT_VIEWS: Views = {"whole": View()}


def _iter_view_rows(
    block: Rows, views: Views, test: bool
) -> Iterator[tuple[Hashable, Rows]]:
    """Yield each view's training or test rows. Adjacent views reuse the cached results of shared steps."""

    @lru_cache(maxsize=4)
    def prepare_rows(fold: int, held_out: bool, steps: tuple) -> Rows:
        if steps:
            rows = prepare_rows(fold, held_out, steps[:-1])
            return replace(rows, x=steps[-1](rows.x))
        if held_out:
            return block.where(block.fold == fold)
        return (
            block.where((block.fold > 0) & (block.fold != fold) | (block.fold == -fold))
            if fold
            else block
        )

    for name, view in views.items():
        rows = prepare_rows(view.fold, test and not view.inner, view.steps)
        if view.inner:
            rows = rows.where((rows.inner == view.inner) == test)
        if len(rows):
            yield name, rows
    prepare_rows.cache_clear()


def _batch_to_numpy(batch: pa.RecordBatch) -> tuple[np.ndarray, ...]:
    return to_matrix(batch.column(0)), *(
        values.to_numpy(zero_copy_only=False) for values in batch.columns[1:]
    )


def _pack_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pickle each run of rows with the same ``block`` value as one block, regardless of Arrow batch boundaries."""
    for rows in runs(buffer_input_batches(batches), "block"):
        block = pickle.dumps(_batch_to_numpy(rows.drop_columns("block")))
        yield pa.record_batch({"number": [rows["block"][0].as_py()], "block": [block]})


def _blocks(batch: pa.RecordBatch) -> Iterator[Rows]:
    if "block" in batch.schema.names:
        return (Rows(*pickle.loads(block.as_buffer())) for block in batch["block"])
    return iter([Rows(*_batch_to_numpy(batch))])


@dataclass(frozen=True)
class Blocks:
    """A DataFrame with the fields of :class:`Rows`, stored either as plain rows or packed for repeated scans."""

    frame: DataFrame
    width: int
    rows: int | None = None
    partitions: int | None = None
    count: int | None = None
    leading: "Blocks | None" = None

    @classmethod
    def of(cls, frame: DataFrame, roles: Roles, seed: int = TRAINING_SEED) -> "Blocks":
        """Create blocks from a DataFrame of numeric features. Unsupervised stages may omit the target column."""
        features = roles.features(frame)
        require_features(features)
        required_cols = [
            name for name in frame.columns if name in features or name == roles.target
        ]
        if non_numeric_cols := sorted(
            set(required_cols) - set(numeric_columns(frame, required_cols))
        ):
            raise InvalidDataError(
                f"Columns {non_numeric_cols} are not numeric; encode them first"
            )
        target = column(roles.target) if roles.target in frame.columns else F.lit(0)
        rows_df = frame.select(
            vector_column(features).alias("x"),
            target.cast("double").alias("y"),
            column(roles.id).cast("bigint").alias("id"),
            random_key(seed, "row", column(roles.id)).alias("key"),
            F.lit(0).alias("fold"),
            F.lit(0).alias("inner"),
        )
        return cls(rows_df, len(features))

    def with_inner_folds(self, stratified: bool) -> "Blocks":
        """Assign rows to equal-sized inner folds in id order, optionally stratified by class."""
        folds_df = assign_consecutive_folds(
            self.frame, "id", INNER_FOLDS, "y" if stratified else None, name="inner"
        )
        return replace(self, frame=folds_df)

    @contextmanager
    def packed(self) -> Iterator["Blocks"]:
        """Shuffle the rows once and cache them as prebuilt matrices, for fits that scan them repeatedly.

        Each block holds one sorted range of the random key, and the ranges depend only on the row count.
        Every block is therefore a random sample of the data that is deterministic across clusters and task retries.
        """
        if self.partitions:
            yield self
            return
        limit_arrow_batch_size(self.frame.sparkSession)
        n_rows = self.frame.count() if self.rows is None else self.rows
        n_blocks = max(
            1, min(MIN_BLOCKS, n_rows // MIN_BLOCK_ROWS), math.ceil(n_rows / BLOCK_ROWS)
        )
        n_partitions = self._partitions_for(n_rows, n_blocks)
        bucketed_df = self.frame.withColumn(
            "block", F.floor(F.col("key") / float(2**KEY_BITS) * n_blocks)
        )
        partition_id = F.expr(f"int(block * {n_partitions} DIV {n_blocks})")
        shuffled_df = bucketed_df.repartitionById(
            n_partitions, partition_id
        ).sortWithinPartitions("key", "id")
        with cached(
            shuffled_df.mapInArrow(_pack_blocks, "number bigint, block binary")
        ) as packed_df:
            with Blocks(
                packed_df, self.width, n_rows, n_partitions, n_blocks
            )._with_leading() as packed:
                yield packed

    @contextmanager
    def _with_leading(self) -> Iterator["Blocks"]:
        """Attach ``leading`` warm-start blocks to a large packed dataset, cached lazily and shared by all its fits."""
        if self.count == 1 or self.rows < WARM_START_ROWS:
            yield self
            return
        n_blocks = math.ceil(self.count / WARM_START_PARTS)
        n_rows = self.rows * n_blocks // self.count
        n_partitions = self._partitions_for(n_rows, n_blocks)
        df = self.frame.where(F.col("number") < n_blocks).repartitionById(
            n_partitions, F.col("number").cast("int")
        )
        with cached(df), Blocks(
            df, self.width, n_rows, n_partitions, n_blocks
        )._with_leading() as leading:
            yield replace(self, leading=leading)

    def _partitions_for(self, n_rows: int, blocks: int) -> int:
        """Choose a partition count that fills whole task waves, so scans do not end with most cores idle."""
        n_cores = self.frame.sparkSession.sparkContext.defaultParallelism
        return min(
            blocks,
            n_cores
            * max(1, math.ceil(n_rows * self.width * 8 / PARTITION_BYTES / n_cores)),
        )

    def warm_up(self, views: Views, optimise: Callable[["Blocks"], Any]) -> None:
        """Warm-start an iterative fit by running ``optimise`` on the leading blocks of a large packed dataset.

        This only reduces the number of full scans: the fit must still run to convergence on all rows.
        """
        if self.leading and len(
            self.leading._totals(views, lambda _, rows: len(rows), numbers=1)
        ) == len(views):
            optimise(self.leading)

    def aggregate(
        self,
        views: Views,
        summarise: Callable[[Hashable, Rows], Any],
        merge: Merge = add,
        test: bool = False,
        numbers: int | None = None,
    ) -> dict:
        """Aggregate every view in a single scan, applying ``summarise`` to each block and merging the results.

        Set ``numbers`` to the element count of a partial aggregate if it far exceeds the squared feature count.
        Raises if a view has missing or infinite values, or no training rows.
        """
        totals = self._totals(views, summarise, merge, test, numbers)
        if not test and len(totals) < len(views):
            raise InvalidDataError("Model input has no rows to train on")
        return totals

    def _totals(
        self,
        views: Views,
        summarise: Callable,
        merge: Merge = add,
        test: bool = False,
        numbers: int | None = None,
    ) -> dict:
        def summarise_batch(batch: pa.RecordBatch) -> Iterator:
            for block in _blocks(batch):
                for name, rows in _iter_view_rows(block, views, test):
                    is_valid = np.isfinite(rows.x.sum() + rows.y.sum())
                    yield (
                        (name, summarise(name, rows))
                        if is_valid
                        else (_INVALID_ROWS_KEY, None)
                    )

        def merge_valid(left: Any, right: Any) -> Any:
            return None if left is None else merge(left, right)

        size = 8 * len(views) * (numbers or self.width**2)
        totals = aggregate_batches(
            self.frame,
            summarise_batch,
            merge_valid,
            partitions=self.partitions,
            partial_bytes=size,
        )
        if _INVALID_ROWS_KEY in totals:
            raise InvalidDataError("Model input has missing or infinite values")
        return {name: totals[name] for name in views if name in totals}

    def flat_map(
        self,
        views: Views,
        map_fn: Callable[[Hashable, Rows], pa.RecordBatch],
        schema: str,
        test: bool = False,
    ) -> DataFrame:
        """Apply ``map_fn`` to each view's blocks and return all output rows as a DataFrame."""

        def map_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in buffer_input_batches(batches):
                for block in _blocks(batch):
                    yield from (
                        map_fn(name, rows)
                        for name, rows in _iter_view_rows(block, views, test)
                    )

        return self.frame.mapInArrow(map_partition, schema)

    def table(self, view: View, test: bool = False) -> DataFrame:
        """Return a view's training or test rows as a DataFrame with columns ``(id, label, x)``."""

        def to_record_batch(_: Hashable, rows: Rows) -> pa.RecordBatch:
            return pa.record_batch(
                {"id": rows.id, "label": rows.y, "x": to_arrow(rows.x)}
            )

        return self.flat_map(
            {"view": view},
            to_record_batch,
            "id bigint, label double, x array<double>",
            test,
        )

    def sample(
        self,
        views: Views,
        size: int,
        weight_fn: Callable[[Hashable, Rows], np.ndarray],
        draw_id: int = 0,
    ) -> dict[Hashable, np.ndarray]:
        """Sample up to ``size`` feature vectors per view, for use as centroids or kernel landmarks.

        Uses priority sampling with weights from ``weight_fn``. Each ``draw_id`` gives an independent sample.
        """

        def take_top_k(priority: np.ndarray, x: np.ndarray) -> tuple:
            order = np.argsort(priority, kind="stable")[:size]
            return priority[order], x[order]

        def sample_block(name: Hashable, rows: Rows) -> tuple:
            return take_top_k(
                uniform_from_keys(rows.key, -size - draw_id)
                / np.maximum(weight_fn(name, rows), 1e-300),
                rows.x,
            )

        def merge(left: tuple, right: tuple) -> tuple:
            return take_top_k(*map(np.concatenate, zip(left, right)))

        return {
            name: x
            for name, (_, x) in self.aggregate(
                views, sample_block, merge, numbers=size * self.width
            ).items()
        }
