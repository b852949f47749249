"""Persistent storage for the per-fold metrics of each run."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from foldsmith.evaluation.run_log import FOLD, METRICS, VERSION, current_entries
from foldsmith.runtime import cached
from foldsmith.sources.keyed_table import KeyedTable

# Batches with up to this many runs push an IN filter down to the table scan. Larger ones rely on the join alone.
MAX_LISTED_RUNS = 1_000

# All metrics of an entry are stored in one row, so an entry replaces the previous version atomically.
_SCHEMA = (
    "run_id bigint, model string, selector string, fold int, logged_at timestamp, entry_id bigint, "
    "metrics map<string, double>, run_bucket int"
)


class MetricStore:
    """Stores the latest metrics for each fold, regardless of how log entries are batched, ordered or duplicated.

    Runs are hashed into ``buckets`` partitions and sorted within files, so reading one run skips most other data.
    """

    def __init__(self, spark: SparkSession, folder: str, buckets: int = 16):
        self.buckets = buckets
        keys = ("run_bucket", *FOLD)
        self.table = KeyedTable(
            spark,
            folder,
            StructType.fromDDL(_SCHEMA),
            keys,
            VERSION,
            partition_by=["run_bucket"],
        )

    def _bucket(self, run_id: Column) -> Column:
        return F.pmod(F.xxhash64(run_id.cast("bigint")), F.lit(self.buckets)).cast(
            "int"
        )

    def merge(self, entries: DataFrame) -> None:
        """Upsert entries that are newer than the stored version. A failed entry clears its fold's metrics."""
        map_args = ", ".join(f"'{name}', {name}" for name in METRICS)
        updates = current_entries(entries).select(
            *FOLD,
            *VERSION,
            F.expr(
                f"map_filter(map({map_args}), (name, value) -> succeeded AND value IS NOT NULL) AS metrics"
            ),
            self._bucket(F.col("run_id")).alias("run_bucket"),
        )
        with cached(updates):
            if (
                runs := updates.select("run_id", "run_bucket")
                .distinct()
                .take(MAX_LISTED_RUNS + 1)
            ):
                run_ids, buckets = map(set, zip(*runs))
                run_filter = F.col("run_bucket").isin(buckets) & F.col("run_id").isin(
                    run_ids
                )
                self.table.append(
                    self.table.news(
                        updates, run_filter if len(runs) <= MAX_LISTED_RUNS else None
                    )
                )

    def read(self, run_id: int | None = None) -> DataFrame:
        """Return one row per fold and metric, optionally filtered to a single run."""
        run_filter = None
        if run_id is not None:
            run_filter = (F.col("run_bucket") == self._bucket(F.lit(run_id))) & (
                F.col("run_id") == run_id
            )
        metrics_sql = "explode(metrics) AS (metric, metric_value)"
        return self.table.read(run_filter).selectExpr(
            *FOLD, metrics_sql, "entry_id", "logged_at"
        )
