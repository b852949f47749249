"""CSV ingestion into a typed table, with invalid records quarantined."""

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from foldsmith.functions.columns import column, quoted
from foldsmith.runtime import small_table
from foldsmith.sources.csv_lines import CsvInput
from foldsmith.sources.csv_tables import Layout, validate_records
from foldsmith.sources.reports import Report
from foldsmith.sources.tables import Source


def ingest_csv(
    spark: SparkSession, source: Source | CsvInput, layout: Layout, output_path: str
) -> Report:
    """Parse a directory of CSV files with headers, or a table of their lines, and write two tables in a single pass.

    ``accepted`` contains the typed records, with the original line order in ``line_id``. ``quarantine`` contains
    rejected records with their file name, line number, reason and raw text. ``counts`` reports both row counts.
    """
    keys = [layout.key] if layout.key else []
    validated_df = validate_records(
        CsvInput.of(spark, source, layout.multiline), layout
    )
    value_cols = [
        F.col("key" if name in keys else f"record.{quoted(name)}").alias(name)
        for name in layout.kept
    ]
    validated_df = validated_df.select(
        "line_id",
        "file_name",
        "line_no",
        F.col("status").alias("reason"),
        F.expr("IF(status = 'ok', NULL, line_text) AS line_text"),
        *value_cols,
        F.expr("IF(status = 'ok', 'accepted', 'quarantine') AS part"),
    )
    columns_by_partition = {
        "accepted": ["line_id", *layout.kept],
        "quarantine": ["line_id", *keys, "file_name", "line_no", "reason", "line_text"],
    }
    report = Report(spark, output_path, "ingest")
    observation = Observation()
    count_exprs = [
        F.count_if(F.col("part") == partition).alias(partition)
        for partition in columns_by_partition
    ]
    report.write_parts(
        "lines",
        validated_df.observe(observation, *count_exprs),
        "part",
        columns_by_partition,
    )
    n_accepted, n_rejected = (
        observation.get[partition] for partition in columns_by_partition
    )
    schema = "n_read bigint, n_accepted bigint, n_quarantined bigint"
    report.write(
        {
            "counts": small_table(
                spark, [(n_accepted + n_rejected, n_accepted, n_rejected)], schema
            )
        }
    )
    return report


def line_outcomes(report: Report, key: str = "line_id") -> DataFrame:
    """Return each ingested record's ``status`` and, if accepted, its values, keyed by ``line_id`` or the layout key."""
    accepted_df = report["accepted"]
    value_cols = [
        column(name) for name in accepted_df.columns if name not in ("line_id", key)
    ]
    rejected_df = report["quarantine"].select(
        column(key), F.col("reason").alias("status")
    )
    accepted_df = accepted_df.select(
        column(key), F.lit("ok").alias("status"), *value_cols
    )
    return accepted_df.unionByName(rejected_df, allowMissingColumns=True)
