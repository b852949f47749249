"""Benchmark contamination detection using size-partitioned MinHash containment search, in pure Spark SQL.

Containment is the fraction of a benchmark item's word shingles that occur in a document. Unlike Jaccard similarity,
it does not decrease as the document grows. It is estimated as the fraction of the item's smallest hash values (its
bottom-k MinHash sketch) found in the document.

Items are bucketed by size in powers of two, and each bucket's sketch length is derived from its upper bound: the
number of shingles a matching item may be missing, plus ``EXTRA_SKETCH_MATCHES``. This guarantees no false
negatives while filtering out documents that only share a phrase. The sketches are probed while scanning the
documents, and exact containment is computed from the shingles only for candidate pairs.
"""

from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from foldsmith.llm.thresholds import exact_threshold
from foldsmith.llm.workspace import (
    join_lookup,
    broadcast_if_small,
    salted_join,
    texts_by_id,
    workspace,
)
from foldsmith.operators.grouping import union_all
from foldsmith.runtime import materialise_as_parquet

EXTRA_SKETCH_MATCHES = 3
BROADCAST_BYTES = 64 << 20


def find_contamination(
    docs_df: DataFrame, benchmark_df: DataFrame, threshold: float = 0.8, width: int = 5
) -> DataFrame:
    """Return ``(doc_id, item_id, containment)`` for each document-item pair with containment of at least ``threshold``.

    ``benchmark_df`` has columns ``item_id`` and ``text``; duplicate rows are ignored. Text is lowercased and tokenized
    into runs of letters and digits, so formatting and punctuation do not prevent a match. An item with fewer than
    ``width`` words must appear in full, and items or documents with no words never match.
    """
    min_containment = exact_threshold(threshold)
    texts_df = texts_by_id(docs_df)
    with workspace(docs_df.sparkSession) as ws:
        items_df = ws.store(
            _prepare_benchmark_items(benchmark_df, min_containment, width)
        )
        estimated_bytes = F.octet_length(F.array_join("shingles", " ")) + 16 * F.size(
            "shingles"
        )
        widths, total_bytes = items_df.agg(
            F.collect_set("width"), F.sum(estimated_bytes)
        ).first()
        sketches_df = ws.store(
            items_df.select(
                "item", "width", "hits_needed", F.explode("sketch").alias("hash")
            )
        )

        hashes_df = union_all(
            [
                _shingle_hashes(texts_df, shingle_width)
                for shingle_width in sorted(widths) or [width]
            ]
        )
        hits_df = (
            join_lookup(hashes_df, sketches_df, "hash")
            .distinct()
            .groupBy("doc_id", "item", "width", "hits_needed")
            .count()
        )
        candidates_df = ws.store(
            hits_df.where("count >= hits_needed").select("doc_id", "item")
        )

        candidate_texts_df = texts_df.join(broadcast_if_small(candidates_df), "doc_id")
        lookup_df = items_df.select(
            "item", "item_id", "width", "shingles", "shingles_needed"
        )
        can_broadcast = (total_bytes or 0) <= BROADCAST_BYTES
        pairs_df = (
            candidate_texts_df.join(F.broadcast(lookup_df), "item")
            if can_broadcast
            else salted_join(candidate_texts_df, lookup_df, "item")
        )
        overlap_count = F.size(
            F.array_intersect(_shingles(F.col("words"), F.col("width")), "shingles")
        )
        overlap_df = _tokenize(pairs_df).select(
            "*", F.explode(F.array(overlap_count)).alias("shared")
        )
        matches_df = overlap_df.where("shared >= shingles_needed")
        return materialise_as_parquet(
            matches_df.selectExpr(
                "doc_id", "item_id", "shared / size(shingles) AS containment"
            )
        )


def drop_contaminated(
    docs_df: DataFrame, benchmark_df: DataFrame, threshold: float = 0.8, width: int = 5
) -> DataFrame:
    """Drop the documents flagged by :func:`find_contamination` from ``docs_df``."""
    contaminated_df = find_contamination(
        docs_df, benchmark_df, threshold, width
    ).select("doc_id")
    return docs_df.join(
        broadcast_if_small(contaminated_df),
        docs_df["doc_id"] == contaminated_df["doc_id"],
        "anti",
    )


def _tokenize(frame: DataFrame) -> DataFrame:
    """Replace ``text`` with ``words``. A one-element explode stops the optimiser repeating the split at each use."""
    words = F.array_remove(F.split(F.lower("text"), r"[^\p{L}\p{M}\p{N}]+"), "")
    return frame.select("*", F.explode(F.array(words)).alias("words")).drop("text")


def _shingle_starts(words: Column, width: Column | int) -> Column:
    return F.when(
        F.size(words) >= width, F.sequence(F.lit(1), F.size(words) - width + 1)
    )


def _shingles(words: Column, width: Column) -> Column:
    return F.transform(
        _shingle_starts(words, width),
        lambda start: F.array_join(F.slice(words, start, width), " "),
    )


def _shingle_hashes(texts_df: DataFrame, width: int) -> DataFrame:
    """Return one hash row per shingle, computed in generated code without building the shingle.

    The hash equals that of an array of the shingle's words.
    """
    starts_df = _tokenize(texts_df).select(
        "*", F.explode(_shingle_starts(F.col("words"), width)).alias("start")
    )
    words = [F.element_at("words", F.col("start") + offset) for offset in range(width)]
    return starts_df.select("doc_id", F.xxhash64(*words).alias("hash"))


def _prepare_benchmark_items(
    benchmark_df: DataFrame, threshold: Fraction, width: int
) -> DataFrame:
    """Return the distinct items with their shingles, sketch, and the minimum number of matches required for each."""

    def max_missing(size: Column) -> Column:
        return F.floor(
            size.cast("long")
            * (threshold.denominator - threshold.numerator)
            / threshold.denominator
        )

    items_df = (
        _tokenize(benchmark_df.select("item_id", "text"))
        .where("size(words) > 0")
        .distinct()
    )
    items_df = items_df.withColumn("width", F.least(F.size("words"), F.lit(width)))
    items_df = items_df.withColumn(
        "shingles", F.array_distinct(_shingles(F.col("words"), F.col("width")))
    )
    n_shingles = F.size("shingles")
    bucket_upper_bound = F.pow(2, F.ceil(F.log2(n_shingles)))
    sketch_length = F.least(
        max_missing(bucket_upper_bound) + EXTRA_SKETCH_MATCHES, n_shingles
    ).cast("int")
    hashes = F.sort_array(
        F.transform("shingles", lambda shingle: F.xxhash64(F.split(shingle, " ")))
    )
    return items_df.drop("words").withColumns(
        {
            "item": F.monotonically_increasing_id(),
            "sketch": F.slice(hashes, 1, sketch_length),
            "hits_needed": sketch_length - max_missing(n_shingles),
            "shingles_needed": n_shingles - max_missing(n_shingles),
        }
    )
