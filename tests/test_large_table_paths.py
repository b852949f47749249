"""Queries return the same results when minimal size thresholds force the large-table code paths."""

import pytest

from foldsmith.learning import blocks
from foldsmith.operators import (
    batches,
    encoding,
    grouping,
    neighbours,
    ordering,
    oversampling,
    quantiles,
)
from foldsmith.queries import models, predictions, preparation, profiling
from tests.helpers import assert_same_rows, mock_core_count

MINIMAL_THRESHOLDS = [
    (batches, "FAN_IN", 2),
    (blocks, "BLOCK_ROWS", 300),
    (blocks, "PARTITION_BYTES", 200_000),
    (encoding, "BROADCAST_BYTES", 0),
    (encoding, "LITERAL_ENTRIES", 30),
    (grouping, "BROADCAST_GROUPS", 0),
    (neighbours, "BLOCK_BYTES", 10_000),
    (ordering, "SMALL_GROUP", 0),
    (oversampling, "BROADCAST_BYTES", 0),
    (quantiles, "SMALL_GROUP", 0),
]
QUERIES = [
    preparation.prepare_firms,
    models.price_listings,
    profiling.duplicate_rows,
    predictions.error_histograms,
]


@pytest.mark.parametrize("query", QUERIES, ids=lambda query: query.__name__)
def test_result_does_not_depend_on_size_thresholds(
    spark, small_dir, monkeypatch, without_automatic_broadcast, query
):
    expected = query(spark, small_dir).toArrow()
    for module, name, value in MINIMAL_THRESHOLDS:
        monkeypatch.setattr(module, name, value)
    assert_same_rows(query(spark, small_dir), expected)


def test_many_partitions_on_few_cores_use_tree_aggregation(spark, monkeypatch):
    """Each partial aggregate is a (row count, merge depth) pair."""
    monkeypatch.setattr(batches, "FAN_IN", 3)
    mock_core_count(monkeypatch, 2)
    merged = batches.aggregate_batches(
        spark.range(270, numPartitions=27),
        lambda batch: [("key", (len(batch), 0))],
        lambda left, right: (left[0] + right[0], max(left[1], right[1]) + 1),
    )
    assert merged == {"key": (270, 6)}
