"""Session-level helpers: shared storage, caching, small tables and concurrent jobs."""

import atexit
import shutil
import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from datetime import UTC, datetime

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from foldsmith.functions.columns import column

CONCURRENT_JOBS = 8
TRANSFER_BYTES = 1 << 22
TRANSFER_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"

# Optional settings tuned for jobs that run many short scans over wide tables. Used by the CLI.
SESSION_SETTINGS = {
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.python.unix.domain.socket.enabled": "true",
    "spark.sql.codegen.cache.maxEntries": "2000",
}


def get_shared_folder(spark: SparkSession) -> str:
    """Return the checkpoint directory shared by all executors, as configured in ``spark.checkpoint.dir``.

    The setting is optional only in local mode, which falls back to a temporary directory deleted at process exit.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if not checkpoint_dir:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that every executor can reach"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="foldsmith-")
        atexit.register(shutil.rmtree, checkpoint_dir, ignore_errors=True)
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir


def unique_folder_path(parent: str, label: str) -> str:
    """Return a unique, timestamped path under ``parent``."""
    return f"{parent.rstrip('/')}/{label}-{datetime.now(UTC):%Y%m%dT%H%M%S}-{uuid.uuid4().hex[:8]}"


def scratch_folder_path(spark: SparkSession, label: str) -> str:
    """Return a unique path in the shared folder."""
    return unique_folder_path(get_shared_folder(spark), label)


def materialise(frame: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``frame`` to the shared folder so that it survives executor loss."""
    get_shared_folder(frame.sparkSession)
    return frame.checkpoint()


def materialise_as_parquet(frame: DataFrame) -> DataFrame:
    """Like :func:`materialise`, but write Parquet so that later reads of a wide table benefit from column pruning."""
    folder = scratch_folder_path(frame.sparkSession, "table")
    frame.write.parquet(folder)
    return frame.sparkSession.read.schema(frame.schema).parquet(folder)


def glob_paths(spark: SparkSession, pattern: str) -> list[str]:
    """List the paths that match a glob pattern on any Hadoop-compatible file system."""
    path = spark._jvm.org.apache.hadoop.fs.Path(pattern)
    statuses = path.getFileSystem(spark._jsc.hadoopConfiguration()).globStatus(path)
    return [status.getPath().toString() for status in statuses or ()]


def read_parquet_or_empty(
    spark: SparkSession, folder: str, schema: StructType
) -> DataFrame:
    """Read the Parquet table in ``folder``, or return an empty DataFrame if the folder does not exist."""
    if glob_paths(spark, folder):
        return (
            spark.read.schema(schema).parquet(folder).select(*map(column, schema.names))
        )
    return spark.createDataFrame([], schema).limit(0)


@contextmanager
def cached(frame: DataFrame) -> Iterator[DataFrame]:
    """Persist ``frame`` in executor memory or on disk for the duration of a ``with`` block."""
    frame.persist()
    try:
        yield frame
    finally:
        frame.unpersist()


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Cap Arrow batches from the JVM at ``TRANSFER_BYTES``, unless the session already sets a limit.

    Transferring a batch to Python holds three off-heap copies of it, and Spark's default allows batches of up
    to 64 MB. The setting is not restored afterwards, because Spark only reads it when an action runs.
    """
    if spark.conf.get(TRANSFER_SETTING, None) is None:
        spark.conf.set(TRANSFER_SETTING, TRANSFER_BYTES)


def repartition_small_scan(df: DataFrame, key: str) -> DataFrame:
    """Repartition a scan of a few small files across all cores. Larger scans are not shuffled.

    Spark divides such files into one split per core, but the number of non-empty splits is limited by the row groups.
    """
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    is_small_scan = (
        len(df.inputFiles()) < parallelism and df.rdd.getNumPartitions() <= parallelism
    )
    return df.repartition(parallelism, column(key)) if is_small_scan else df


def small_table(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a DataFrame from a small driver-side result, such as one row per feature."""
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )


def materialise_small_table(frame: DataFrame) -> DataFrame:
    """Collect a small DataFrame to the driver and recreate it, so that later actions do not recompute its lineage."""
    return frame.sparkSession.createDataFrame(frame.toArrow(), frame.schema)


def run_concurrently(spark: SparkSession, jobs: Iterable[Callable]) -> list:
    """Run independent Spark jobs concurrently and return their results in submission order."""
    with ThreadPoolExecutor(CONCURRENT_JOBS) as pool:
        futures = [pool.submit(inheritable_thread_target(spark)(job)) for job in jobs]
        return [future.result() for future in futures]
