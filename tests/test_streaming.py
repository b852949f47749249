"""Verify that streaming results are unaffected by micro-batch boundaries or a crash before a checkpoint commit."""

import shutil
from datetime import UTC, datetime
from pathlib import Path

import pytest
from foldsmith.queries import streams, streams_sql
from foldsmith.streaming.runner import append_deduplicated, read_parquet_stream
from tests.helpers import assert_same_rows, run_sql, session_settings

STREAMS = {
    "home_listings": (streams.stream_price_listings, streams_sql.LISTING_PRICES),
    "firm_filings": (streams.stream_filing_quality, streams_sql.DAILY_FILING_QUALITY),
    "class_scores": (streams.stream_error_rates, streams_sql.DAILY_ERROR_RATES),
    "fold_results": (streams.store_fold_metrics, streams_sql.CURRENT_FOLD_METRICS),
}


def delete_last_commit(job_dir: Path, batch_id: int) -> None:
    """Delete a batch's commit files to simulate a crash between the output write and the checkpoint commit."""
    for filename in (str(batch_id), f".{batch_id}.crc"):
        (job_dir / "progress" / "commits" / filename).unlink()


@pytest.mark.parametrize("table", STREAMS)
def test_stream_resumes_without_data_loss_or_duplicates(
    spark, rough_dir, tmp_path, table
):
    (query, sql), input_dir, job_dir = (
        STREAMS[table],
        tmp_path / "data",
        tmp_path / "job",
    )
    shutil.copytree(
        rough_dir, input_dir, ignore=shutil.ignore_patterns(f"{table}.parquet")
    )
    (input_dir / f"{table}.parquet").mkdir()
    with session_settings(spark, {"spark.sql.session.timeZone": "Asia/Tokyo"}):
        for batch_id, part_file in enumerate(
            sorted(Path(rough_dir, f"{table}.parquet").iterdir())
        ):
            shutil.copy(part_file, input_dir / f"{table}.parquet")
            result = query(spark, str(input_dir), str(job_dir))
            if batch_id == 1:
                delete_last_commit(job_dir, batch_id)
        assert_same_rows(result, run_sql(sql, rough_dir))


def test_deduplication_prunes_partitions_and_accepts_late_data(spark, tmp_path):
    """Temporarily corrupt an unrelated day partition to verify that later batches never read it."""
    schema = "id bigint, at timestamp"
    input_dir = str(tmp_path / "arrivals")

    def ingest_batch(*batch):
        rows = [
            (row_id, datetime(2024, month, 15, 12, tzinfo=UTC))
            for row_id, month in batch
        ]
        spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(
            input_dir
        )
        return append_deduplicated(
            read_parquet_stream(spark, input_dir, schema),
            "id",
            "at",
            str(tmp_path / "job"),
        )

    ingest_batch((1, 11), (2, 12))
    (december_file,) = (tmp_path / "job" / "table" / "day=2024-12-15").glob("*.parquet")
    original_bytes = december_file.read_bytes()
    december_file.write_bytes(bytes(len(original_bytes)))
    ingest_batch((1, 11), (3, 11), (3, 11))
    result = ingest_batch((4, 1), (3, 11))
    december_file.write_bytes(original_bytes)
    assert sorted(row.id for row in result.collect()) == [1, 2, 3, 4]
