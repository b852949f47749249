"""Test that a task holds only a few blocks in memory at a time, regardless of partition size."""

from foldsmith import Roles
from foldsmith.learning.blocks import Blocks
from tests.helpers import mock_core_count


def test_packed_blocks_are_transferred_in_bounded_arrow_batches(spark, monkeypatch):
    mock_core_count(monkeypatch, 1)
    feature_exprs = (f"id + {i} AS x{i}" for i in range(20))
    df = spark.newSession().range(160_000).selectExpr("id AS row_id", *feature_exprs)

    def measure_batch_sizes(batches):
        for batch in batches:
            yield batch.from_pydict({"size": [batch.nbytes]})

    with Blocks.of(df, Roles()).packed() as packed:
        batch_sizes = [
            row.size
            for row in packed.frame.mapInArrow(
                measure_batch_sizes, "size long"
            ).collect()
        ]
    assert sum(batch_sizes) > 30_000_000 and max(batch_sizes) < 8_000_000
