"""Cross-document deduplication of paragraphs and passages with MinHash LSH.

Each line is treated as a paragraph. Its MinHash signature is split into bands, tuned so that a pair at the threshold
collides with the target recall. Candidate pairs are verified by the exact Jaccard similarity of their shingles, the
links are clustered into connected components, and each component is kept only in its earliest document.

Paragraphs can share a copied passage without being similar overall. To detect this, a sliding-window MinHash
(winnowing) selects *excerpts*, which start at the same words wherever the passage appears. Identical excerpts also
form a component, and their removed spans are extended to the passage boundaries by comparing word by word with the
earliest copy.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from foldsmith.llm.arrays import (
    lengths_to_offsets,
    mix64,
    segment_ids,
    concat_ranges,
    sliding_minimum,
    segment_sums,
)
from foldsmith.llm.batches import to_list_array, map_texts, with_batch_columns
from foldsmith.llm.components import connected_components
from foldsmith.llm.set_links import link_similar_sets
from foldsmith.llm.shingles import (
    Words,
    window_hashes,
    shingle_lists,
    shingle_sets,
    split_words,
)
from foldsmith.llm.sieve import find_duplicate_keys, bloom_prefilter
from foldsmith.llm.spans import remove_spans
from foldsmith.llm.thresholds import exact_threshold
from foldsmith.llm.workspace import (
    Workspace,
    join_lookup,
    broadcast_if_small,
    is_broadcastable,
    salted_join,
    texts_by_id,
    workspace,
)
from foldsmith.runtime import materialise_as_parquet

CONTEXT_BYTES = 400

_UNIT_SCHEMA = "doc_id long, start int, end int, id long, size int, keys array<long>"


@dataclass(frozen=True)
class Banding:
    bands: int
    rows: int

    @classmethod
    def tuned(cls, threshold: float, recall: float, max_hashes: int) -> "Banding":
        """Return the most selective banding within ``max_hashes`` that reaches ``recall`` at the threshold."""
        for rows in range(max_hashes, 0, -1):
            bands = (
                math.ceil(math.log(1 - recall, 1 - threshold**rows))
                if 1e-9 < threshold**rows < 1
                else 1
            )
            if (
                bands * rows <= max_hashes
                and cls(bands, rows).recall(threshold) >= recall
            ):
                return cls(bands, rows)
        raise ValueError(
            f"{max_hashes} hash values cannot reach a recall of {recall} at a similarity of {threshold}"
        )

    def recall(self, similarity: float) -> float:
        return 1 - (1 - similarity**self.rows) ** self.bands

    def keys(self, hashes: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return one key per band for each non-empty set of well-mixed hashes. Each odd multiplier is a permutation."""
        multipliers = mix64(np.arange(self.bands * self.rows, dtype=np.uint64)).astype(
            np.uint32
        ) | np.uint32(1)
        hashes, keys = (
            hashes.astype(np.uint32),
            np.arange(self.bands, dtype=np.uint64)[:, None],
        )
        minhashes = np.array(
            [
                np.minimum.reduceat(hashes * multiplier, offsets[:-1])
                for multiplier in multipliers
            ]
        )
        for row in np.split(minhashes, self.rows):
            keys = mix64(keys) + row
        return keys.T.view(np.int64)


def remove_repeated_paragraphs(
    docs: DataFrame,
    threshold: float = 0.8,
    width: int = 5,
    min_words: int = 20,
    passage_words: int = 50,
    recall: float = 0.995,
    max_hashes: int = 48,
) -> DataFrame:
    """Return ``(doc_id, n_bytes, spans, text)`` with each document's removed byte spans and remaining text.

    A paragraph of at least ``min_words`` words is removed if links of at least ``threshold`` similarity, on shingles
    of ``width`` words, connect it to a paragraph in a document with a smaller id. A passage of ``passage_words`` or
    more words shared with such a document is always detected regardless of context, and one half as long may be; it
    is removed as far as it matches its earliest copy. Matching ignores case (A-Z) and the type of whitespace.
    Duplicates within one document are kept, as is the whitespace around a removed span. Null texts become empty.
    """
    if min_words < 1 or passage_words < 2:
        raise ValueError("A paragraph has at least one word and a passage at least two")
    threshold_ratio = exact_threshold(threshold)
    banding = Banding.tuned(threshold, recall, max_hashes)
    texts = texts_by_id(docs)

    def extract_units(doc_ids: np.ndarray, batch: pa.Array) -> Iterator[tuple]:
        words = split_words(batch)
        yield _extract_paragraphs(doc_ids, words, banding, width, min_words)
        yield _extract_excerpts(doc_ids, words, passage_words)

    with workspace(docs.sparkSession) as work:
        paragraphs, excerpts = _filter_colliding_units(
            work.store(map_texts(texts, extract_units, _UNIT_SCHEMA)), banding, work
        )
        distinct = _first_copies(paragraphs, work)

        def with_tokens(candidates: DataFrame) -> DataFrame:
            candidate_spans = work.store(
                distinct.drop("keys", "copies").join(
                    broadcast_if_small(candidates), "id"
                )
            )
            candidate_texts = _join_document_text(candidate_spans, texts)
            paragraph_bytes = _byte_slice(F.col("start"), F.col("end"))
            return with_batch_columns(
                candidate_texts,
                lambda batch: [shingle_lists(batch, width)],
                "tokens array<long>",
                paragraph_bytes.cast("string"),
            )

        components = connected_components(
            link_similar_sets(distinct, with_tokens, threshold_ratio, work), work
        )
        clustered = join_lookup(
            paragraphs.select("doc_id", "start", "end", "id"), components, "id", "left"
        )
        clustered = clustered.withColumn("id", F.coalesce("component", "id")).drop(
            "component"
        )
        duplicates = (
            _with_earliest_doc(clustered, work)
            .where("doc_id > earliest")
            .select("doc_id", "start", "end")
        )
        excerpts = work.store(_with_earliest_doc(excerpts, work))
        spans = materialise_as_parquet(
            duplicates.unionByName(_find_passage_spans(excerpts, texts, work))
        )
    return (
        remove_spans(texts, spans)
        .withColumn("text", F.col("kept").cast("string"))
        .drop("kept")
    )


def _locate_word_runs(
    ids: np.ndarray, words: Words, run_starts: np.ndarray, counts: np.ndarray | int
) -> tuple[np.ndarray, ...]:
    """Return the document id and byte span of each run of ``counts`` words."""
    doc_indices = np.searchsorted(words.bounds, run_starts, "right") - 1
    starts = words.starts[run_starts]
    ends = words.ends[run_starts + counts - 1]
    return ids[doc_indices], *(
        (offsets - words.text_bounds[doc_indices]).astype(np.int32)
        for offsets in (starts, ends)
    )


def _extract_paragraphs(
    ids: np.ndarray, words: Words, banding: Banding, width: int, min_words: int
) -> tuple:
    """Extract the lines with at least ``min_words`` words. A paragraph's ``id`` is a hash of its shingle set."""
    line_offsets = np.union1d(
        words.bounds,
        np.searchsorted(words.starts, np.flatnonzero(words.data == ord("\n"))),
    )
    is_long_enough = np.diff(line_offsets) >= min_words
    run_starts = line_offsets[:-1][is_long_enough]
    counts = np.diff(line_offsets)[is_long_enough]
    tokens, offsets = shingle_sets(
        words.hashes[concat_ranges(run_starts, counts)],
        lengths_to_offsets(counts),
        width,
    )
    hashes = mix64(tokens.view(np.uint64))
    keys = to_list_array(
        banding.keys(hashes, offsets).ravel(), np.arange(len(offsets)) * banding.bands
    )
    sizes = np.diff(offsets).astype(np.int32)
    return (
        *_locate_word_runs(ids, words, run_starts, counts),
        segment_sums(hashes, offsets).view(np.int64),
        sizes,
        keys,
    )


def _extract_excerpts(ids: np.ndarray, words: Words, passage_words: int) -> tuple:
    """Select the half-passage n-grams with the minimum hash in each passage-length window. Their ``size`` is 0."""
    excerpt_words = passage_words // 2
    window_size = passage_words - excerpt_words + 1
    hashes = mix64(window_hashes(words.hashes, excerpt_words))
    doc_indices = segment_ids(np.diff(words.bounds))
    minima = sliding_minimum(hashes, window_size)
    minima[doc_indices[: len(minima)] != doc_indices[passage_words - 1 :]] = 0
    max_of_minima = ~sliding_minimum(~np.pad(minima, window_size - 1), window_size)
    run_starts = (
        np.flatnonzero(hashes == max_of_minima)
        if len(minima)
        else np.zeros(0, np.int64)
    )
    zeros = np.zeros(len(run_starts) + 1, np.int32)
    return (
        *_locate_word_runs(ids, words, run_starts, excerpt_words),
        hashes[run_starts].view(np.int64),
        zeros[1:],
        to_list_array(run_starts[:0], zeros),
    )


def _filter_colliding_units(
    units: DataFrame, banding: Banding, work: Workspace
) -> tuple[DataFrame, DataFrame]:
    """Return the paragraphs and excerpts that still have a key after a Bloom filter drops most singleton keys."""
    keyed = units.withColumn("keys", F.expr("IF(size > 0, keys, array(id))"))
    n_keys = units.count() + (banding.bands - 1) * units.where("size > 0").count()
    postings = keyed.withColumn("key", F.explode("keys")).drop("keys")
    postings = work.store(
        bloom_prefilter(postings, work.store(find_duplicate_keys(keyed, n_keys)), "key")
    )
    paragraphs = postings.where("size > 0").groupBy(
        "doc_id", "start", "end", "id", "size"
    )
    paragraphs = work.store(paragraphs.agg(F.collect_list("key").alias("keys")))
    return paragraphs, postings.where("size = 0").drop("size", "key")


def _first_copies(paragraphs: DataFrame, work: Workspace) -> DataFrame:
    """Return the first paragraph for each distinct shingle set, in the input schema of :func:`link_similar_sets`."""
    position = F.struct("doc_id", "start")
    duplicate_ids = work.store(
        paragraphs.groupBy("id").count().where("count > 1").select("id")
    )
    first_positions = work.store(
        join_lookup(paragraphs, duplicate_ids, "id")
        .groupBy("id")
        .agg(F.min(position).alias("first"))
    )
    distinct = join_lookup(paragraphs, first_positions, "id", "left").where(
        F.col("first").isNull() | (F.col("first") == position)
    )
    return work.store(distinct.drop("first")).withColumns(
        {"copies": F.lit(1), "needed": F.lit(1)}
    )


def _with_earliest_doc(units: DataFrame, work: Workspace) -> DataFrame:
    """Keep the units whose ``id`` occurs in multiple documents, and add the minimum ``doc_id`` as ``earliest``."""
    aggregates = [
        F.min("doc_id").alias("earliest"),
        F.max("doc_id").alias("latest"),
        F.count("*").alias("count"),
    ]
    shared_ids = work.store(
        units.groupBy("id").agg(*aggregates).where("earliest < latest").drop("latest")
    )
    return salted_join(units, shared_ids.drop("count"), "id", loads=shared_ids)


def _join_document_text(spans: DataFrame, texts: DataFrame) -> DataFrame:
    """Join materialised spans to their document text. The texts are shuffled if ``spans`` is too large to broadcast."""
    if is_broadcastable(spans):
        return texts.join(F.broadcast(spans), "doc_id")
    return bloom_prefilter(texts, spans, "doc_id").join(spans.hint("merge"), "doc_id")


def _byte_slice(start: Column, end: Column) -> Column:
    return F.substring(F.col("text").cast("binary"), start + 1, end - start)


def _find_passage_spans(
    excerpts: DataFrame, texts: DataFrame, work: Workspace
) -> DataFrame:
    """Return the spans of duplicate excerpts, plus the outermost ones extended as far as the earliest copy matches."""
    duplicates = excerpts.where("doc_id > earliest")
    doc_window = Window.partitionBy("doc_id").orderBy("start")
    is_inner = (F.lag("end").over(doc_window) >= F.col("start")) & (
        F.lead("start").over(doc_window) <= F.col("end")
    )
    outermost = work.store(
        duplicates.withColumn("inner", is_inner)
        .where("inner IS NOT TRUE")
        .drop("inner", "earliest")
    )
    sources = excerpts.where("doc_id = earliest").join(
        outermost.select("id").distinct(), "id"
    )
    sources = work.store(
        sources.groupBy("id", "doc_id").agg(
            F.min("start").alias("start"), F.min("end").alias("end")
        )
    )

    before = _byte_slice(
        F.greatest(F.col("start") - CONTEXT_BYTES, F.lit(0)), F.col("start")
    )
    after = _byte_slice(F.col("end"), F.col("end") + CONTEXT_BYTES)
    duplicate_contexts = (
        _join_document_text(outermost, texts)
        .withColumns({"before": before, "after": after})
        .drop("text")
    )
    source_contexts = _join_document_text(sources, texts).select(
        "id", before.alias("source_before"), after.alias("source_after")
    )
    context_columns = map(F.col, ("before", "after", "source_before", "source_after"))
    joined = salted_join(
        duplicate_contexts, source_contexts, "id", loads=outermost.groupBy("id").count()
    )
    extended = with_batch_columns(
        joined, _context_match_lengths, "back int, forth int", *context_columns
    )
    extended = extended.selectExpr(
        "doc_id", "start - back AS start", "end + forth AS end"
    )
    return duplicates.select("doc_id", "start", "end").unionByName(extended)


def _context_match_lengths(
    before: pa.Array, after: pa.Array, source_before: pa.Array, source_after: pa.Array
) -> tuple:
    backward_lengths = [
        _common_word_prefix_bytes(context[::-1], source[::-1])
        for context, source in zip(before.tolist(), source_before.tolist())
    ]
    return backward_lengths, [
        _common_word_prefix_bytes(context, source)
        for context, source in zip(after.tolist(), source_after.tolist())
    ]


def _common_word_prefix_bytes(context: bytes, source: bytes) -> int:
    """Return the byte length in ``context`` of the common word prefix, excluding any word that may be truncated."""
    context, end = context.lower(), 0
    word_lists = (
        text.split()[: -1 if len(text) == CONTEXT_BYTES else None]
        for text in (context, source.lower())
    )
    for word, source_word in zip(*word_lists):
        if word != source_word:
            break
        end = context.index(word, end) + len(word)
    return end
