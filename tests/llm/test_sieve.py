"""Test that prefiltering has no false negatives and that rebatching never splits a tile."""

import numpy as np
import pyarrow as pa
import pytest

from foldsmith.llm import set_links, sieve


def test_finds_duplicate_keys_across_partitions(spark):
    keys = np.random.default_rng(0).integers(-(2**63), 2**63, 600).tolist()
    key_arrays = [keys[:300], keys[300:], [], keys[295:305], [7] * 1000]
    keys_df = spark.createDataFrame(pa.table({"keys": key_arrays})).repartition(4)
    assert sorted(
        row.key for row in sieve.find_duplicate_keys(keys_df, 1610).collect()
    ) == sorted([7, *keys[295:305]])


@pytest.mark.parametrize(("words", "most"), [(1 << 20, 300), (1, 10_000)])
def test_bloom_prefilter_has_no_false_negatives_even_when_saturated(
    spark, monkeypatch, words, most
):
    monkeypatch.setattr(sieve, "FILTER_WORDS", words)
    keys_df = spark.range(-5000, 5000, 100).selectExpr("int(id) AS id")
    candidate_ids = [
        row.id
        for row in sieve.bloom_prefilter(
            spark.range(-5000, 5000), keys_df, "id"
        ).collect()
    ]
    assert (
        set(range(-5000, 5000, 100)) <= set(candidate_ids)
        and len(candidate_ids) <= most
    )


def test_rebatching_keeps_each_tile_in_one_batch():
    table = pa.table({"tile": np.repeat(np.arange(101), [2] * 50 + [90] + [3] * 50)})
    batches = list(set_links._rebatch_by_tile(iter(table.to_batches(7))))
    assert pa.Table.from_batches(batches) == table and len(batches) < 12
    assert sum(len(batch["tile"].unique()) for batch in batches) == 101
