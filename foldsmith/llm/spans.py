"""Removal of byte spans from documents."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from foldsmith.llm.arrays import (
    lengths_to_offsets,
    merge_spans,
    segment_ids,
    segment_sums,
)
from foldsmith.llm.batches import (
    from_byte_buffer,
    to_list_array,
    to_byte_buffer,
    with_batch_columns,
)


def remove_spans(texts: DataFrame, spans: DataFrame) -> DataFrame:
    """Remove the possibly overlapping ``spans(doc_id, start, end)`` from ``texts(doc_id, text)``.

    Returns one row per document with ``doc_id``, ``n_bytes``, the merged removed ``spans`` and the ``kept`` bytes.
    """
    spans_by_doc = (
        spans.repartition("doc_id")
        .groupBy("doc_id")
        .agg(F.collect_list(F.struct("start", "end")).alias("cuts"))
    )
    joined = texts.join(spans_by_doc.hint("merge"), "doc_id", "left")
    schema = "n_bytes long, spans array<struct<start: long, end: long>>, kept binary"
    return with_batch_columns(
        joined,
        _remove_batch_spans,
        schema,
        F.col("text"),
        F.coalesce("cuts", F.array()),
    ).drop("text", "cuts")


def _remove_batch_spans(texts: pa.Array, cuts: pa.Array) -> tuple:
    """Merge and remove all spans in a batch at once, offsetting texts by a one-byte gap to prevent cross-text merges."""
    data, offsets = to_byte_buffer(texts)
    padded_offsets = offsets + np.arange(len(offsets))
    shifts = padded_offsets[segment_ids(cuts.value_lengths().to_numpy())]
    starts, ends = merge_spans(
        *(endpoints.to_numpy() + shifts for endpoints in cuts.flatten().flatten())
    )
    span_offsets = np.searchsorted(starts, padded_offsets)
    text_ids = segment_ids(np.diff(span_offsets))

    boundaries = np.concatenate(
        [
            [0],
            np.column_stack([starts - text_ids, ends - text_ids]).ravel(),
            [len(data)],
        ]
    )
    keep_mask = np.repeat(np.arange(len(boundaries) - 1) % 2 == 0, np.diff(boundaries))
    kept_bytes = from_byte_buffer(
        data[keep_mask],
        offsets - lengths_to_offsets(segment_sums(ends - starts, span_offsets)),
    )
    spans = pa.StructArray.from_arrays(
        [starts - padded_offsets[text_ids], ends - padded_offsets[text_ids]],
        ["start", "end"],
    )
    return np.diff(offsets), to_list_array(spans, span_offsets), kept_bytes
