"""Verify that tasks with large outputs consume all input before yielding, to avoid an I/O deadlock."""

import tracemalloc

import numpy as np
import pyarrow as pa
import pytest

from foldsmith import Roles
from foldsmith.learning.blocks import Blocks, View
from foldsmith.operators import batches, neighbours
from foldsmith.operators.oversampling import Smote
from tests.helpers import matrix_table, mock_core_count, session_settings


@pytest.fixture
def one_way_traffic(spark, monkeypatch):
    """Split task input into many Arrow batches and fail any task that yields output before consuming them all."""
    df = spark.range(0)
    original_map_in_arrow = type(df).mapInArrow

    def guarded_map_in_arrow(self, func, schema):
        def checked_func(input_batches):
            input_batches = iter(input_batches)
            for output_batch in func(input_batches):
                if next(input_batches, None) is not None:
                    raise RuntimeError("A task answered with input unread")
                yield output_batch

        return original_map_in_arrow(self, checked_func, schema)

    monkeypatch.setattr(type(df), "mapInArrow", guarded_map_in_arrow)
    monkeypatch.setattr(
        type(df.groupBy()),
        "applyInArrow",
        lambda *_: pytest.fail("Answers between groups"),
    )
    mock_core_count(monkeypatch, 1)
    with session_settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": 3}):
        yield


def test_block_packing_and_unpacking_consume_input_before_yielding(
    spark, one_way_traffic
):
    x = np.random.default_rng(0).normal(size=(2500, 2))
    with Blocks.of(matrix_table(spark, x, x[:, 0]), Roles()).packed() as packed:
        table = packed.table(View()).toArrow().sort_by("id")
        assert packed.frame.count() == packed.count == 5
    np.testing.assert_array_equal(batches.to_matrix(table["x"]), x)


@pytest.mark.parametrize("exact", [False, True])
def test_neighbour_search_consumes_input_before_yielding(
    spark, monkeypatch, one_way_traffic, exact
):
    for name, value in (("TILE_ROWS", 32), ("CELL_ROWS", 16), ("BLOCK_BYTES", 500)):
        monkeypatch.setattr(neighbours, name, value)
    y = np.repeat([0, 1, 2, 3, 4], [200, 80, 70, 60, 50])
    df = matrix_table(spark, np.random.default_rng(0).normal(size=(len(y), 2)), y)
    assert Smote(exact=exact).synthetic_rows(df, Roles()).count() == 540


def test_buffered_input_is_not_held_in_memory():
    input_batches = (pa.record_batch({"value": np.full(1 << 17, i)}) for i in range(64))
    tracemalloc.start()
    try:
        values = [
            batch["value"][-1].as_py()
            for batch in batches.buffer_input_batches(input_batches)
        ]
        peak_bytes = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert values == list(range(64)) and peak_bytes < 16 << 20


def test_runs_span_batches_and_split_on_any_key_change():
    batch = pa.record_batch(
        {"group": [0, 0, 0, 0, 1], "tile": [7, 7, 7, 8, 8], "value": [1, 2, 3, 4, 5]}
    )
    runs = batches.runs([batch[:2], batch[:0], batch[2:]], "group", "tile")
    assert [run["value"].to_pylist() for run in runs] == [[1, 2, 3], [4], [5]]
