"""Intermediate tables in the shared scratch directory, and joins that handle key skew."""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from foldsmith.runtime import scratch_folder_path, small_table

BROADCAST_ROWS = 1_000_000
ROWS_PER_SALT = 1_000
MAX_HOT_KEYS = 10_000

_SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


class Workspace:
    """Checkpoints a job's intermediate results as Parquet, so losing an executor only reruns its active tasks."""

    def __init__(self, folder: str) -> None:
        self._folder, self._tables = folder, 0

    def store(self, frame: DataFrame) -> DataFrame:
        self._tables += 1
        path = f"{self._folder}/{self._tables}"
        frame.write.option("parquet.block.size", 16 << 20).parquet(path)
        return frame.sparkSession.read.schema(frame.schema).parquet(path)


@contextmanager
def workspace(spark: SparkSession) -> Iterator[Workspace]:
    """Yield a temporary workspace that is deleted on exit; results must be persisted elsewhere before then.

    Within the context, Spark deletes the shuffle files of each step as soon as its table is written.
    """
    folder = scratch_folder_path(spark, "workspace")
    previous_cleanup = spark.conf.get(_SHUFFLE_CLEANUP)
    spark.conf.set(_SHUFFLE_CLEANUP, "true")
    try:
        yield Workspace(folder)
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP, previous_cleanup)
        path = spark._jvm.org.apache.hadoop.fs.Path(folder)
        path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)


def shuffle_partitions(spark: SparkSession) -> int:
    return max(
        int(spark.conf.get("spark.sql.shuffle.partitions")),
        spark.sparkContext.defaultParallelism,
    )


def deduplicate_by_id(frame: DataFrame, id_column: str, content: str) -> DataFrame:
    """Return one row per non-null id, with the id cast to long and the maximum ``content`` value.

    The content column is shuffled only if a scan of the ids finds duplicates.
    """
    valid_df = frame.select(F.col(id_column).cast("long"), content).where(
        F.col(id_column).isNotNull()
    )
    if valid_df.groupBy(id_column).count().where("count > 1").isEmpty():
        return valid_df
    return valid_df.groupBy(id_column).agg(F.max(content).alias(content))


def texts_by_id(docs: DataFrame) -> DataFrame:
    """Return one non-null ``text`` per ``doc_id``."""
    texts = docs.select(
        "doc_id", F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text")
    )
    return deduplicate_by_id(texts, "doc_id", "text")


def is_broadcastable(df: DataFrame) -> bool:
    """Return whether a materialised table with a few numeric columns is small enough to broadcast."""
    return df.count() <= BROADCAST_ROWS


def broadcast_if_small(df: DataFrame) -> DataFrame:
    return F.broadcast(df) if is_broadcastable(df) else df.hint("merge")


def join_lookup(
    df: DataFrame, lookup_df: DataFrame, key: str, how: str = "inner"
) -> DataFrame:
    """Join a narrow, materialised lookup table, using a broadcast join if it is small and a salted join otherwise."""
    if is_broadcastable(lookup_df):
        return df.join(F.broadcast(lookup_df), key, how)
    return salted_join(df, lookup_df, key, how)


def salted_join(
    df: DataFrame,
    lookup_df: DataFrame,
    key: str,
    how: str = "inner",
    loads: DataFrame | None = None,
) -> DataFrame:
    """Run a shuffle join that salts the hot keys of ``df`` and replicates their lookup rows for each salt.

    Pass precomputed ``loads(key, count)`` to skip counting the rows. Only the top ``MAX_HOT_KEYS`` keys are salted.
    """
    spark = df.sparkSession
    loads = df.groupBy(key).count() if loads is None else loads
    num_salts = F.least(
        F.ceil(F.col("count") / ROWS_PER_SALT), F.lit(shuffle_partitions(spark))
    )
    top_keys = (
        loads.where(F.col("count") > ROWS_PER_SALT)
        .orderBy(F.desc("count"))
        .limit(MAX_HOT_KEYS)
    )
    if not (hot_keys := top_keys.select(key, num_salts).collect()):
        return df.join(lookup_df.hint("merge"), key, how)

    hot_keys = F.broadcast(
        small_table(
            spark,
            hot_keys,
            f"{key} {df.schema[key].dataType.simpleString()}, salts long",
        )
    )
    num_salts = F.coalesce("salts", F.lit(1))
    df = df.join(hot_keys, key, "left").withColumn(
        "salt", F.pmod(F.xxhash64(*df.columns), num_salts)
    )
    lookup_df = lookup_df.join(hot_keys, key, "left").withColumn(
        "salt", F.explode(F.sequence(F.lit(0), num_salts - 1))
    )
    return (
        df.drop("salts")
        .join(lookup_df.drop("salts").hint("merge"), [key, "salt"], how)
        .drop("salt")
    )


def with_canonical_id(df: DataFrame, scratch: Workspace) -> DataFrame:
    """Add each fingerprint's minimum id (``first``) and count (``copies``) to materialised ``df(id, fingerprint)``."""
    groups = df.groupBy("fingerprint").agg(
        F.min("id").alias("first"), F.count("*").alias("copies")
    )
    duplicate_groups = scratch.store(
        groups.where("copies > 1 AND fingerprint IS NOT NULL")
    )
    defaults = {
        "first": F.coalesce("first", "id"),
        "copies": F.coalesce("copies", F.lit(1)),
    }
    return join_lookup(df, duplicate_groups, "fingerprint", "left").withColumns(
        defaults
    )
