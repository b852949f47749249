"""Merge-on-read upserts on plain Parquet: writes append row versions, and reads return the latest per key.

Nothing is overwritten or deleted, so the table stays consistent if a job fails partway or replays a batch.
Whenever the row count has doubled, the latest versions are compacted into a new generation. The old generation
is no longer read and can be deleted. Assumes a single writer.
"""

import uuid
from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from foldsmith.operators.grouping import latest
from foldsmith.runtime import glob_paths, read_parquet_or_empty

COMPACTION_HEADROOM_ROWS = 1_000_000


class Generation(NamedTuple):
    """A folder of row versions that is compacted once it exceeds ``capacity`` rows."""

    number: int
    capacity: int
    folder: str


@dataclass(frozen=True)
class KeyedTable:
    """A Parquet table keyed by ``keys``, versioned by ``version`` and partitioned by the ``partition_by`` keys."""

    spark: SparkSession
    folder: str
    schema: StructType
    keys: Sequence[str]
    version: Sequence[str]
    partition_by: Sequence[str] = ()

    def generation(self) -> Generation:
        """Return the latest committed generation."""
        generations = [Generation(0, COMPACTION_HEADROOM_ROWS, f"{self.folder}/first")]
        for marker in glob_paths(self.spark, f"{self.folder}/generation-*/_SUCCESS"):
            folder = marker.removesuffix("/_SUCCESS")
            generations.append(Generation(*map(int, folder.split("-")[-3:-1]), folder))
        return max(generations)

    def _versions(self, predicate: Column | None = None) -> DataFrame:
        stored_df = read_parquet_or_empty(
            self.spark, self.generation().folder, self.schema
        )
        return stored_df if predicate is None else stored_df.where(predicate)

    def read(self, predicate: Column | None = None) -> DataFrame:
        """Return the latest row for each key. An optional ``predicate`` on the keys is pushed down to the scan."""
        return latest(self._versions(predicate), self.keys, self.version)

    def append(self, df: DataFrame) -> None:
        generation = self.generation()
        self._write(df, generation.folder)
        if self._versions().count() > generation.capacity:
            self.compact()

    def news(self, df: DataFrame, predicate: Column | None = None) -> DataFrame:
        """Return the rows of ``df`` that have a new key or a newer version than the stored one.

        ``df`` must have one row per key, and ``predicate`` must match all of its keys.
        """
        version = F.struct(*self.version)
        matched_df = self._versions(predicate).join(
            df.select(*self.keys), list(self.keys), "semi"
        )
        stored_versions = matched_df.groupBy(*self.keys).agg(
            F.max(version).alias("_stored")
        )
        is_newer = F.col("_stored").isNull() | (version > F.col("_stored"))
        return (
            df.join(stored_versions, list(self.keys), "left")
            .where(is_newer)
            .drop("_stored")
        )

    def compact(self) -> None:
        """Write a new generation containing only the latest version of each key."""
        latest_df = self.read()
        next_generation = self.generation().number + 1
        capacity = 2 * latest_df.count() + COMPACTION_HEADROOM_ROWS
        self._write(
            latest_df,
            f"{self.folder}/generation-{next_generation}-{capacity}-{uuid.uuid4().hex[:8]}",
        )

    def _write(self, df: DataFrame, folder: str) -> None:
        sorted_df = df.hint("rebalance", *self.partition_by).sortWithinPartitions(
            *self.keys
        )
        sorted_df.write.mode("append").partitionBy(*self.partition_by).parquet(folder)
