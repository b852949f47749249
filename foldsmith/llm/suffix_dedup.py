"""Exact substring deduplication with a partitioned suffix array.

Suffixes are compared only on their first ``length`` bytes, called a *window*. Equal windows have the same minimizer
(the minimum hash of their short substrings), so partitioning by minimizer keeps all duplicates together. Adjacent
windows usually share a minimizer and are shuffled as one *segment*, which keeps the shuffle at about twice the
size of the text. Each task runs a deep-shallow suffix sort and scans the sorted suffixes for duplicates.

Two steps mitigate skew from very frequent passages. Segments are deduplicated within each batch before the
shuffle, and the windows of a hot minimizer are partitioned by a hash of their full content.
"""

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from foldsmith.llm.arrays import (
    GOLDEN_GAMMA,
    lengths_to_offsets,
    changes,
    sliding_uint64,
    mix64,
    segment_ids,
    concat_ranges,
    runs,
    sliding_minimum,
)
from foldsmith.llm.batches import from_byte_buffer, map_texts, to_byte_buffer
from foldsmith.llm.deep_shallow import sort_suffixes
from foldsmith.llm.spans import remove_spans
from foldsmith.llm.workspace import shuffle_partitions, texts_by_id, workspace
from foldsmith.runtime import materialise_as_parquet

MINIMIZER_BYTES = 16
SCAN_BYTES = 1 << 16
SHUFFLE_BATCH_BYTES = 1 << 22
MAX_HOT_MINIMIZERS = 100_000
HOT_SHARE = 8
ROOM_PER_TEXT_BYTE = 8

_SPAN_SCHEMA = "doc_id long, start int, end int"
_SHUFFLE_SCHEMA = "part int, repeats boolean, rows binary"


def remove_duplicate_substrings(
    docs: DataFrame, length: int = 50, partition_bytes: int = 12 << 20
) -> DataFrame:
    """Remove every byte covered by a substring of ``length`` bytes that also occurs in a document with a smaller id.

    Returns ``doc_id``, ``n_bytes``, the maximal removed ``spans`` and the ``kept`` bytes. ``kept`` is binary because
    a span may split a multibyte character. Duplicates are detected on the original input, and repeats within one
    document are retained. Nothing is removed from texts that are null, empty or shorter than ``length``. Each task
    sorts the suffixes of about ``partition_bytes`` of text.
    """
    if length < MINIMIZER_BYTES:
        raise ValueError(f"Repeats must be at least {MINIMIZER_BYTES} bytes long")
    spark = docs.sparkSession
    texts = texts_by_id(docs)
    with workspace(spark):
        total_bytes = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
        num_partitions = max(
            math.ceil(total_bytes / partition_bytes), shuffle_partitions(spark)
        )
        hot_minimizers = spark.sparkContext.broadcast(
            _find_hot_minimizers(
                texts, length, total_bytes / num_partitions / HOT_SHARE
            )
        )
        # Per-batch deduplication depends on the batch's rows, so a retried task must produce the same batches.
        sorted_texts = texts.sortWithinPartitions("doc_id")
        segments_df = map_texts(
            sorted_texts,
            lambda ids, batch: _partition_segments(
                ids, batch, length, num_partitions, hot_minimizers.value
            ),
            _SHUFFLE_SCHEMA,
            SHUFFLE_BATCH_BYTES,
        )
        find_duplicates = partial(
            _find_partition_duplicates,
            length=length,
            room=ROOM_PER_TEXT_BYTE * partition_bytes,
        )
        spans_df = materialise_as_parquet(
            segments_df.repartitionById(num_partitions, "part").mapInArrow(
                find_duplicates, _SPAN_SCHEMA
            )
        )
    return remove_spans(texts, spans_df)


def _minimizer_runs(
    data: np.ndarray, offsets: np.ndarray, length: int
) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield the start, window count and minimizer of each run of windows sharing a minimizer and a document."""
    words = sliding_uint64(data)
    for begin in range(0, len(data) - length + 1, SCAN_BYTES):
        end = min(begin + SCAN_BYTES, len(data) - length + 1)
        word_hashes = (words[begin : end + length - 8] ^ GOLDEN_GAMMA) * GOLDEN_GAMMA
        hashes = (
            (word_hashes[:-8] >> np.uint64(29)) + word_hashes[:-8] + word_hashes[8:]
        ) * GOLDEN_GAMMA
        minimizers = sliding_minimum(hashes, length - MINIMIZER_BYTES + 1)
        is_run_start = changes(minimizers)
        boundaries = np.concatenate([offsets, offsets - length + 1])
        is_run_start[boundaries[(boundaries >= begin) & (boundaries < end)] - begin] = (
            True
        )
        run_starts, window_counts = runs(is_run_start)
        within_doc = (
            run_starts + begin + length
            <= offsets[np.searchsorted(offsets, run_starts + begin, "right")]
        )
        yield run_starts[within_doc] + begin, window_counts[within_doc], minimizers[
            run_starts[within_doc]
        ]


def _find_hot_minimizers(
    texts: DataFrame, length: int, window_threshold: float
) -> np.ndarray:
    """Return the most frequent minimizers that recur within batches and exceed ``window_threshold`` windows."""

    def count_frequent_minimizers(ids: np.ndarray, batch: pa.Array) -> Iterator[tuple]:
        if run_chunks := list(_minimizer_runs(*to_byte_buffer(batch), length)):
            _, window_counts, minimizers = map(np.concatenate, zip(*run_chunks))
            order = np.argsort(minimizers)
            group_starts, _ = runs(changes(minimizers[order]))
            totals = np.add.reduceat(window_counts[order], group_starts)
            is_frequent = totals > 4 * length
            yield minimizers[order[group_starts[is_frequent]]].view(np.int64), totals[
                is_frequent
            ]

    counts = map_texts(
        texts,
        count_frequent_minimizers,
        "minimizer long, windows long",
        SHUFFLE_BATCH_BYTES,
    )
    counts = (
        counts.groupBy("minimizer")
        .agg(F.sum("windows").alias("windows"))
        .where(F.col("windows") > window_threshold)
    )
    top_minimizers = counts.orderBy(F.desc("windows"), "minimizer").limit(
        MAX_HOT_MINIMIZERS
    )
    return top_minimizers.toArrow()["minimizer"].to_numpy().view(np.uint64)


def _partition_segments(
    ids: np.ndarray, texts: pa.Array, length: int, num_partitions: int, hot: np.ndarray
) -> Iterator[tuple]:
    """Yield one compressed segment batch per partition, plus one batch of already confirmed duplicate spans."""
    data, offsets = to_byte_buffer(texts)
    segment_batches = []
    for starts, window_counts, minimizers in _minimizer_runs(data, offsets, length):
        doc_indices = np.searchsorted(offsets, starts, "right") - 1
        segment_batches.append(
            _build_segment_batch(
                data,
                starts,
                window_counts + length - 1,
                ids[doc_indices],
                starts - offsets[doc_indices],
                minimizers,
            )
        )
    if not sum(map(len, segment_batches)):
        return
    segments, duplicate_spans = _deduplicate_segments(
        pa.concat_batches(segment_batches)
    )
    is_hot = pc.is_in(segments["key"], pa.array(hot))
    if is_hot.true_count:
        segments = pa.concat_batches(
            [
                segments.filter(pc.invert(is_hot)),
                _windows(segments.filter(is_hot), length),
            ]
        )

    keys = mix64(segments["key"].to_numpy())
    segments = segments.drop_columns("key").append_column(
        "cell", pa.array(keys.astype(np.uint16))
    )
    partition_ids = ((keys >> np.uint64(16)) % np.uint64(num_partitions)).astype(
        np.int32
    )
    order = np.argsort(partition_ids, kind="stable")
    starts, counts = runs(changes(partition_ids[order]))
    payloads = [
        _serialize_batch(segments.take(order[start : start + count]))
        for start, count in zip(starts, counts)
    ]
    yield partition_ids[order[starts]], [False] * len(payloads), payloads
    yield [int(ids[0]) % num_partitions], [True], [_serialize_batch(duplicate_spans)]


def _build_segment_batch(
    data: np.ndarray,
    at: np.ndarray,
    sizes: np.ndarray,
    ids: np.ndarray,
    starts: np.ndarray,
    keys: np.ndarray,
) -> pa.RecordBatch:
    content = from_byte_buffer(
        data[concat_ranges(at, sizes)], lengths_to_offsets(sizes)
    )
    return pa.record_batch(
        {
            "doc_id": ids,
            "start": starts.astype(np.int32),
            "content": content,
            "key": keys,
        }
    )


def _windows(segments: pa.RecordBatch, length: int) -> pa.RecordBatch:
    """Explode segments into one segment per window, keyed by a hash of the full window."""
    data, segment_indices, positions, starts = _extract_suffixes(segments, length)
    words = sliding_uint64(data)
    keys = np.zeros(len(positions), np.uint64)
    for offset in [*range(0, length - 8, 8), length - 8]:
        keys = mix64(keys + words[positions + offset])
    return _build_segment_batch(
        data,
        positions,
        np.full(len(positions), length),
        segments["doc_id"].to_numpy()[segment_indices],
        starts,
        keys,
    )


def _extract_suffixes(segments: pa.RecordBatch, length: int) -> tuple[np.ndarray, ...]:
    """Return the segments' byte buffer and each window's segment index, buffer offset and document offset."""
    data, offsets = to_byte_buffer(segments["content"])
    window_counts = np.diff(offsets) - length + 1
    return (
        data,
        segment_ids(window_counts),
        concat_ranges(offsets[:-1], window_counts),
        concat_ranges(segments["start"].to_numpy(), window_counts),
    )


def _deduplicate_segments(
    segments: pa.RecordBatch,
) -> tuple[pa.RecordBatch, pa.RecordBatch]:
    """Return the segments not found in an earlier document of the batch, and the spans of the duplicates."""
    ids = segments["doc_id"].to_numpy()
    content_codes = segments["content"].dictionary_encode().indices.to_numpy()
    min_doc_ids = np.full(len(ids), np.iinfo(np.int64).max)
    np.minimum.at(min_doc_ids, content_codes, ids)
    is_duplicate = ids > min_doc_ids[content_codes]
    starts = segments["start"].to_numpy()[is_duplicate]
    sizes = pc.binary_length(segments["content"]).to_numpy()[is_duplicate]
    return segments.filter(~is_duplicate), _build_span_batch(
        ids[is_duplicate], starts, starts + sizes
    )


def _find_partition_duplicates(
    batches: Iterator[pa.RecordBatch], length: int, room: int
) -> Iterator[pa.RecordBatch]:
    """Yield the duplicate spans of one partition, sorting suffixes 256 hash buckets (``cell`` values) at a time.

    A frequent segment arrives once per batch. If the buffer exceeds ``room`` bytes, it is deduplicated early.
    """
    buffered, buffered_bytes = [], 0
    for batch in batches:
        for is_duplicate, payload in zip(batch["repeats"].to_pylist(), batch["rows"]):
            rows = _deserialize_batch(payload.as_buffer())
            if is_duplicate:
                yield rows
                continue
            buffered.append(rows)
            if (buffered_bytes := buffered_bytes + rows.nbytes) > room:
                deduplicated, duplicate_spans = _deduplicate_segments(
                    pa.concat_batches(buffered)
                )
                buffered = [deduplicated]
                buffered_bytes = deduplicated.nbytes
                room = max(room, 2 * deduplicated.nbytes)
                yield duplicate_spans
    if not buffered:
        return
    segments = pa.concat_batches(buffered)
    buffered.clear()
    bucket_groups = (segments["cell"].to_numpy() >> 8).astype(np.uint8)
    order = np.argsort(bucket_groups, kind="stable")
    for start, count in zip(*runs(changes(bucket_groups[order]))):
        deduplicated, duplicate_spans = _deduplicate_segments(
            segments.take(order[start : start + count])
        )
        yield pa.concat_batches(
            [duplicate_spans, _find_duplicate_spans(deduplicated, length)]
        )


def _find_duplicate_spans(segments: pa.RecordBatch, length: int) -> pa.RecordBatch:
    """Return the spans of windows also found in an earlier document. Equal windows are adjacent in the suffix array."""
    data, segment_indices, positions, starts = _extract_suffixes(segments, length)
    order, is_group_start = sort_suffixes(
        data,
        positions,
        segments["cell"].to_numpy().astype(np.uint8)[segment_indices],
        length,
    )
    tied_ranks = np.flatnonzero(~(is_group_start & np.roll(is_group_start, -1)))
    ids = segments["doc_id"].to_numpy()[segment_indices[order[tied_ranks]]]
    run_starts, group_sizes = runs(is_group_start[tied_ranks])
    duplicate_indices = np.sort(
        order[tied_ranks][
            ids > np.repeat(np.minimum.reduceat(ids, run_starts), group_sizes)
        ]
    )
    run_starts, window_counts = runs(
        changes(positions[duplicate_indices] - np.arange(len(duplicate_indices)))
    )
    segment_indices = segment_indices[duplicate_indices[run_starts]]
    starts = starts[duplicate_indices[run_starts]]
    return _build_span_batch(
        segments["doc_id"].to_numpy()[segment_indices],
        starts,
        starts + window_counts + length - 1,
    )


def _build_span_batch(
    ids: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> pa.RecordBatch:
    return pa.record_batch(
        {"doc_id": ids, "start": starts.astype(np.int32), "end": ends.astype(np.int32)}
    )


def _serialize_batch(batch: pa.RecordBatch) -> bytes:
    """Serialize to Arrow IPC. Columnar Zstandard halves the size; shuffle LZ4 gains little on such short segments."""
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(
        sink, batch.schema, options=pa.ipc.IpcWriteOptions(compression="zstd")
    ) as writer:
        writer.write_batch(batch)
    return sink.getvalue().to_pybytes()


def _deserialize_batch(payload: pa.Buffer) -> pa.RecordBatch:
    return pa.ipc.open_stream(payload).read_next_batch()
