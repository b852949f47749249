"""Helpers for running NumPy code on Arrow batches of bounded size."""

import gc
from collections.abc import Callable, Iterator, Sequence
from itertools import pairwise
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from foldsmith.llm.arrays import lengths_to_offsets, changes
from foldsmith.runtime import TRANSFER_BYTES as TRANSFER_BYTES
from foldsmith.runtime import TRANSFER_SETTING as TRANSFER_SETTING
from foldsmith.runtime import limit_arrow_batch_size

BATCH_BYTES = 1 << 19


def sanitized_text() -> Column:
    """Return the ``text`` column with nulls converted to empty strings and invalid UTF-8 bytes replaced."""
    return F.coalesce(F.make_valid_utf8(F.col("text").cast("string")), F.lit(""))


def to_byte_buffer(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the contiguous byte buffer and offsets of an array of non-null strings."""
    texts = texts.cast(pa.large_binary())
    _, offsets_buffer, data = texts.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64, len(texts) + 1, texts.offset * 8)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def from_byte_buffer(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a binary array from a byte buffer and offsets; the inverse of :func:`to_byte_buffer`."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow list array from flat values and offsets."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def balanced_slices(values: pa.Array, size: int = BATCH_BYTES) -> list[slice]:
    """Split strings or lists into slices of about ``size`` bytes or elements; only a slice's last row may overrun."""
    lengths = (
        pc.list_value_length(values)
        if pa.types.is_list(values.type)
        else pc.binary_length(values)
    )
    slice_ids = lengths_to_offsets(lengths.fill_null(0).to_numpy() + 1)[:-1] // size
    return [
        slice(*bounds)
        for bounds in pairwise(
            [*np.flatnonzero(changes(slice_ids)).tolist(), len(values)]
        )
    ]


def coalesce_batches(
    batches: Iterator[pa.RecordBatch], size: int
) -> Iterator[pa.RecordBatch]:
    """Concatenate consecutive batches until they reach ``size`` bytes; only the last output batch may be smaller."""
    buffered, buffered_bytes = [], 0
    for batch in batches:
        buffered.append(batch)
        if (buffered_bytes := buffered_bytes + batch.nbytes) >= size:
            batch = pa.concat_batches(buffered)
            buffered = []
            buffered_bytes = 0
            yield batch
    if buffered:
        yield pa.concat_batches(buffered)


def _release_unused_memory() -> None:
    """Free cyclic garbage and pooled Arrow buffers that a reused worker may still hold from an earlier job."""
    gc.collect()
    pa.default_memory_pool().release_unused()


def with_batch_columns(
    df: DataFrame,
    batch_fn: Callable[..., Sequence],
    schema: str,
    *input_cols: Column,
    size: int = BATCH_BYTES,
) -> DataFrame:
    """Apply ``batch_fn`` to batches of ``input_cols`` and append the resulting columns, described by ``schema``.

    Batches are sized by the value lengths of the first input column. Columns not in ``input_cols`` stay in the JVM.
    """
    limit_arrow_batch_size(df.sparkSession)
    spark_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(spark_schema)

    @F.arrow_udf(spark_schema)
    def compute_columns(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        _release_unused_memory()
        for batch in batches:
            for rows in balanced_slices(batch.field(0), size):
                yield pa.record_batch(
                    list(batch_fn(*batch[rows].flatten())), schema=arrow_schema
                ).to_struct_array()

    return df.drop(*spark_schema.names).select(
        "*", F.inline(F.array(compute_columns(F.struct(*input_cols))))
    )


def map_texts(
    texts_df: DataFrame,
    batch_fn: Callable[[np.ndarray, pa.Array], Iterator],
    schema: str,
    size: int = BATCH_BYTES,
) -> DataFrame:
    """Flat-map ``batch_fn`` over batches of ids and texts. Each item it yields is the columns of one output batch."""
    limit_arrow_batch_size(texts_df.sparkSession)
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def map_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in coalesce_batches(batches, size):
            for rows in balanced_slices(batch["text"], size):
                for columns in batch_fn(
                    batch["doc_id"][rows].to_numpy(), batch["text"][rows]
                ):
                    yield pa.record_batch(list(columns), schema=arrow_schema)

    return texts_df.select("doc_id", "text").mapInArrow(map_partition, schema)


def broadcast_with_worker_cache(
    spark: SparkSession, data: Any, build: Callable[[Any], Any]
) -> Callable[[], Any]:
    """Broadcast fixed-size ``data`` and return a getter that computes ``build(data)`` once per worker."""
    broadcast = spark.sparkContext.broadcast({"data": data})

    def get_or_build() -> Any:
        cache = broadcast.value
        if "built" not in cache:
            cache["built"] = build(cache["data"])
        return cache["built"]

    return get_or_build
