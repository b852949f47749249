"""Tests that texts reach Python in size-limited Arrow batches without truncation."""

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import functions as F

from foldsmith.llm import batches


def test_coalesces_small_batches_in_order():
    small_batches = [pa.record_batch({"number": [i, -i]}) for i in range(7)]
    coalesced = list(
        batches.coalesce_batches(iter(small_batches), 3 * small_batches[0].nbytes)
    )
    assert [len(batch) for batch in coalesced] == [6, 6, 2]
    assert pa.concat_batches(coalesced) == pa.concat_batches(small_batches)
    assert not list(batches.coalesce_batches(iter([]), 1))


def test_preserves_configured_arrow_batch_limit(spark):
    session = spark.newSession()
    batches.limit_arrow_batch_size(session)
    assert session.conf.get(batches.TRANSFER_SETTING) == str(batches.TRANSFER_BYTES)
    session.conf.set(batches.TRANSFER_SETTING, "1000")
    batches.limit_arrow_batch_size(session)
    assert session.conf.get(batches.TRANSFER_SETTING) == "1000"


def test_texts_exceeding_batch_limit_are_not_truncated(spark):
    step = batches.TRANSFER_BYTES // 2
    texts = spark.range(0, 5, 1, 1).selectExpr(
        "id AS doc_id", f"repeat('x', CAST(id AS int) * {step}) AS text"
    )
    expected = [(i, i * step) for i in range(5)]
    appended = batches.with_batch_columns(
        texts, lambda batch: [pc.binary_length(batch)], "size int", F.col("text")
    )
    assert appended.drop("text").collect() == expected
    mapped = batches.map_texts(
        texts,
        lambda ids, batch: [(ids, pc.binary_length(batch))],
        "doc_id long, size int",
    )
    assert mapped.collect() == expected
