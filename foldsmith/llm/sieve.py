"""Prefilters that drop rows with no possible match before a shuffle."""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from foldsmith.llm.arrays import lengths_to_offsets, changes, runs
from foldsmith.llm.batches import from_byte_buffer, coalesce_batches, to_byte_buffer
from foldsmith.llm.workspace import shuffle_partitions

FILTER_WORDS = 1 << 20
KEY_BATCH_SIZE = 1 << 20


def bloom_prefilter(df: DataFrame, lookup: DataFrame, key: str) -> DataFrame:
    """Return rows of ``df`` whose integer ``key`` is in the materialized table ``lookup``, plus some false positives.

    The keys are broadcast as a Bloom filter of at most ``FILTER_WORDS`` 64-bit words. The false positive rate rises
    as the filter saturates.
    """
    hash_expr = f"xxhash64(bigint({key}))"
    word_index = F.expr(
        f"pmod({hash_expr}, {min(lookup.count() // 4 + 1, FILTER_WORDS)})"
    ).alias("_word")
    bitmask = F.expr(
        " | ".join(
            f"shiftleft(1L, int(shiftright({hash_expr}, {shift}) & 63))"
            for shift in (46, 52, 58)
        )
    )
    bloom_filter = lookup.groupBy(word_index).agg(F.bit_or(bitmask).alias("_bits"))
    joined = df.select("*", word_index).join(F.broadcast(bloom_filter), "_word")
    return joined.where(F.col("_bits").bitwiseAND(bitmask) == bitmask).drop(
        "_word", "_bits"
    )


def find_duplicate_keys(df: DataFrame, total: int) -> DataFrame:
    """Return each ``key`` that occurs more than once in the ``df(keys)`` arrays, which hold ``total`` 64-bit hashes.

    Hashes are partitioned by their low bytes and shuffled as packed buffers, each with at most two copies of a hash.
    """
    num_partitions = shuffle_partitions(df.sparkSession)
    num_buckets = num_partitions * max(
        1, math.ceil(total / KEY_BATCH_SIZE / num_partitions)
    )

    def partition_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in coalesce_batches(batches, 8 * KEY_BATCH_SIZE):
            keys = batch["keys"].flatten().to_numpy().view(np.uint64).byteswap()
            keys, counts = np.unique(keys, return_counts=True)
            keys = np.repeat(keys, np.minimum(counts, 2))
            bucket_ids = ((keys >> 32) * num_buckets >> 32).astype(np.int32)
            starts, lengths = runs(changes(bucket_ids))
            packed = from_byte_buffer(
                keys.byteswap().view(np.uint8), 8 * lengths_to_offsets(lengths)
            )
            yield pa.record_batch({"part": bucket_ids[starts], "keys": packed})

    def find_bucket_duplicates(bucket: pa.Table) -> pa.Table:
        keys, counts = np.unique(
            to_byte_buffer(bucket["keys"].combine_chunks())[0].view(np.int64),
            return_counts=True,
        )
        return pa.table({"key": keys[counts > 1]})

    partitioned = (
        df.select("keys")
        .mapInArrow(partition_keys, "part int, keys binary")
        .repartitionById(num_partitions, "part")
    )
    return partitioned.groupBy("part").applyInArrow(find_bucket_duplicates, "key long")
