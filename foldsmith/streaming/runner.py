"""Helpers for reading file streams and running queries with the ``availableNow`` trigger.

Each job stores its checkpoint next to its output, so a rerun with the same directory processes only new files.
"""

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from foldsmith.runtime import cached, read_parquet_or_empty
from foldsmith.sources.keyed_table import KeyedTable

_STATE_STORE = "spark.sql.streaming.stateStore"
_ROCKSDB_SETTINGS = {
    f"{_STATE_STORE}.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    f"{_STATE_STORE}.rocksdb.changelogCheckpointing.enabled": "true",
}


def read_parquet_stream(
    spark: SparkSession, path: str, schema: str, bytes_per_batch: int = 1 << 40
) -> DataFrame:
    """Read a Parquet directory or single file as a stream with an explicit schema."""
    reader = spark.readStream.schema(schema).option(
        "maxBytesPerTrigger", bytes_per_batch
    )
    # The file source treats a plain path as a directory, so use a glob pattern to read a single file.
    return reader.parquet(
        path.removesuffix(".parquet") + "{.parquet}"
        if path.endswith(".parquet")
        else path
    )


def utc_day(time_column: str) -> Column:
    """Return the UTC date of a timestamp, regardless of the session time zone."""
    return F.date_from_unix_date(
        F.floor(F.unix_seconds(time_column) / 86_400).cast("int")
    )


@contextmanager
def _use_rocksdb_state_store(spark: SparkSession) -> Iterator[None]:
    """Use RocksDB to keep state off-heap for queries started in this context. Session settings take precedence."""
    defaults = {
        key: value
        for key, value in _ROCKSDB_SETTINGS.items()
        if spark.conf.get(key, None) is None
    }
    for key, value in defaults.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key in defaults:
            spark.conf.unset(key)


def run_available_now(
    spark: SparkSession, writer: DataStreamWriter, output_dir: str
) -> None:
    """Process all data that has arrived since the last checkpoint in ``output_dir``, then stop."""
    with _use_rocksdb_state_store(spark):
        query = (
            writer.option("checkpointLocation", f"{output_dir}/progress")
            .trigger(availableNow=True)
            .start()
        )
    try:
        query.awaitTermination()
    finally:
        query.stop()


def batch_days_filter(batch_df: DataFrame) -> Column:
    """Build a predicate that matches only the ``day`` values present in the batch."""
    return F.col("day").isin(
        [row.day for row in batch_df.select("day").distinct().collect()]
    )


def deduplicate_batch(
    batch_df: DataFrame, seen_df: DataFrame, id_column: str
) -> DataFrame:
    """Deduplicate a batch by ID and drop IDs already in ``seen_df``.

    A redelivered row has the same ``day`` no matter how late it arrives, so only IDs from the batch's days are
    read. No streaming state is required.
    """
    seen_ids = seen_df.where(batch_days_filter(batch_df)).select(id_column)
    return batch_df.dropDuplicates([id_column]).join(seen_ids, id_column, "anti")


def _append_by_day(df: DataFrame, path: str) -> None:
    df.hint("rebalance", "day").write.mode("append").partitionBy("day").parquet(path)


def append_deduplicated(
    stream: DataFrame, id_column: str, time_column: str, output_dir: str
) -> DataFrame:
    """Append one row per ID to a table partitioned by day, and return that table.

    Writes are idempotent: batches are deduplicated against the table itself, so a replay adds only unwritten rows.
    """
    events = stream.withColumn("day", utc_day(time_column))
    table_path = f"{output_dir}/table"

    def write_batch(batch_df: DataFrame, _: int) -> None:
        with cached(batch_df):
            seen_df = read_parquet_or_empty(
                batch_df.sparkSession, table_path, events.schema
            )
            _append_by_day(deduplicate_batch(batch_df, seen_df, id_column), table_path)

    run_available_now(
        stream.sparkSession, events.writeStream.foreachBatch(write_batch), output_dir
    )
    return read_parquet_or_empty(stream.sparkSession, table_path, events.schema).drop(
        "day"
    )


def aggregate_deduplicated(
    events: DataFrame,
    id_column: str,
    aggregate_batch: Callable[[DataFrame], DataFrame],
    keys: Sequence[str],
    merge_exprs: Sequence[Column],
    output_dir: str,
) -> DataFrame:
    """Update and return running aggregates by ``keys``, counting each ID once. The first key must be ``day``.

    Each batch's new rows are aggregated, then merged with the stored aggregates using ``merge_exprs``. Aggregates
    and IDs are tagged with their batch number, so a replayed batch skips the keys it has already updated.
    """
    batch_columns = {"batch_no": F.lit(0).cast("bigint")}
    aggregates_schema = aggregate_batch(events).withColumns(batch_columns).schema
    ids_schema = events.select(id_column, "day").withColumns(batch_columns).schema

    def get_aggregates_table(spark: SparkSession) -> KeyedTable:
        return KeyedTable(
            spark, f"{output_dir}/table", aggregates_schema, keys, ["batch_no"]
        )

    def write_batch(batch_df: DataFrame, batch_no: int) -> None:
        table = get_aggregates_table(batch_df.sparkSession)
        batch_lit = F.lit(batch_no).cast("bigint")
        seen_df = read_parquet_or_empty(
            batch_df.sparkSession, f"{output_dir}/ids", ids_schema
        ).where(F.col("batch_no") < batch_lit)
        with cached(deduplicate_batch(batch_df, seen_df, id_column)) as new_df:
            combined = table.read(batch_days_filter(new_df)).unionByName(
                aggregate_batch(new_df), allowMissingColumns=True
            )
            merged = combined.groupBy(*keys).agg(
                *merge_exprs, F.max("batch_no").alias("batch_no")
            )
            table.append(
                merged.where(~F.col("batch_no").eqNullSafe(batch_lit)).withColumn(
                    "batch_no", batch_lit
                )
            )
            _append_by_day(
                new_df.select(id_column, "day", batch_lit.alias("batch_no")),
                f"{output_dir}/ids",
            )

    run_available_now(
        events.sparkSession, events.writeStream.foreachBatch(write_batch), output_dir
    )
    return get_aggregates_table(events.sparkSession).read().drop("batch_no")


def upsert_aggregates(
    aggregates: DataFrame, keys: Sequence[str], output_dir: str
) -> DataFrame:
    """Upsert a streaming aggregate into a table, including updates from late rows, and return that table.

    Each batch appends the latest aggregates for its updated keys. A replayed batch appends the same values again.
    """
    spark = aggregates.sparkSession
    schema = aggregates.withColumn("batch_no", F.lit(0).cast("bigint")).schema
    table = KeyedTable(spark, f"{output_dir}/table", schema, keys, ["batch_no"])

    def write_batch(updates_df: DataFrame, batch_no: int) -> None:
        table.append(updates_df.withColumn("batch_no", F.lit(batch_no).cast("bigint")))

    run_available_now(
        spark,
        aggregates.writeStream.outputMode("update").foreachBatch(write_batch),
        output_dir,
    )
    return table.read().drop("batch_no")
