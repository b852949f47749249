"""Write job output as named Parquet tables in a dedicated, timestamped folder."""

import logging
from collections.abc import Callable, Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from foldsmith.functions.columns import column
from foldsmith.runtime import run_concurrently, unique_folder_path

logger = logging.getLogger(__name__)


class Report:
    """Writes tables to a unique folder under ``output``, so runs never overwrite each other's results."""

    def __init__(self, spark: SparkSession, output: str, label: str):
        self.spark = spark
        self.folder = unique_folder_path(output, label)
        self._readers: dict[str, Callable[[], DataFrame]] = {}

    @property
    def names(self) -> list[str]:
        return sorted(self._readers)

    def __getitem__(self, name: str) -> DataFrame:
        """Read a previously written table."""
        return self._readers[name]()

    def write(self, tables: Mapping[str, DataFrame | Callable[[], DataFrame]]) -> None:
        """Write tables concurrently. Pass a callable for a table that triggers Spark jobs while it is being built."""

        def write_table(name: str, table: DataFrame | Callable[[], DataFrame]) -> None:
            self._readers[name] = self._save(
                name, table if isinstance(table, DataFrame) else table()
            )

        run_concurrently(
            self.spark,
            [partial(write_table, name, table) for name, table in tables.items()],
        )

    def write_parts(
        self,
        name: str,
        frame: DataFrame,
        partition_col: str,
        projections: Mapping[str, Sequence[str]],
    ) -> None:
        """Write ``frame`` partitioned by ``partition_col`` in a single pass.

        ``projections`` maps each partition value to the columns to select when reading that partition.
        """
        read_all = self._save(name, frame, partition_col)

        def read_partition(value: str) -> DataFrame:
            return (
                read_all()
                .where(column(partition_col) == value)
                .select(*map(column, projections[value]))
            )

        self._readers |= {
            value: partial(read_partition, value) for value in projections
        }

    def _save(
        self, name: str, frame: DataFrame, *partition_by: str
    ) -> Callable[[], DataFrame]:
        path = f"{self.folder}/{name}"
        schema = frame.schema
        frame.write.partitionBy(*partition_by).parquet(path)
        logger.info("Wrote %s", path)
        return lambda: self.spark.read.schema(schema).parquet(path)
