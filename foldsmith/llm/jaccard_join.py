"""An exact self-join of documents on the Jaccard similarity of their word shingles.

The texts are scanned three times: to find frequent shingles, to compute each document's token-combination prefix
signatures, and to fetch the candidates' shingles. Documents with identical shingle sets are deduplicated before
the join.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from foldsmith.llm.arrays import GOLDEN_GAMMA, mix64, segment_sums
from foldsmith.llm.batches import (
    balanced_slices,
    to_list_array,
    map_texts,
    with_batch_columns,
)
from foldsmith.llm.components import connected_components
from foldsmith.llm.prefix_signatures import PrefixScheme
from foldsmith.llm.set_links import link_similar_sets
from foldsmith.llm.shingles import shingle_lists, shingle_sets, split_words
from foldsmith.llm.thresholds import exact_threshold
from foldsmith.llm.workspace import (
    join_lookup,
    broadcast_if_small,
    texts_by_id,
    with_canonical_id,
    workspace,
)
from foldsmith.runtime import materialise_as_parquet

COUNTING_BATCH_BYTES = 1 << 24
MIN_FREQUENT_COUNT = 16
MAX_FREQUENT_TOKENS = 1_000_000

_SIGNATURE_SCHEMA = "id long, size long, fingerprint struct<low: long, high: long>, needed long, keys array<long>"


def jaccard_join(
    docs: DataFrame,
    threshold: float = 0.8,
    width: int = 5,
    combination_size: int = 2,
    count_links: bool = False,
) -> DataFrame:
    """Link documents with Jaccard similarity of at least ``threshold``; return ``(doc_id, n_shingles, component_id)``.

    A document's shingle set contains its distinct n-grams of ``width`` words, with A-Z lowercased. A shorter
    document has one shingle of all its words, and one without words has an empty set and no links. Each component
    is identified by its minimum id. ``combination_size`` is the number of frequent shingles per signature; it does
    not affect the result.

    ``count_links`` adds ``n_links``, the number of directly linked documents. This requires an all-pairs comparison
    within each group of near duplicates, which finding the components alone does not.
    """
    if combination_size < 2:
        raise ValueError("A combination has at least two tokens")
    threshold_ratio = exact_threshold(threshold)
    texts = texts_by_id(docs)

    def with_tokens(candidates: DataFrame) -> DataFrame:
        candidate_texts = texts.withColumnRenamed("doc_id", "id").join(
            broadcast_if_small(candidates), "id"
        )
        return with_batch_columns(
            candidate_texts,
            lambda batch: [shingle_lists(batch, width)],
            "tokens array<long>",
            F.col("text"),
        )

    with workspace(docs.sparkSession) as work:
        scheme = PrefixScheme(
            threshold_ratio, combination_size, *_frequent_shingles(texts, width)
        )
        signatures = with_canonical_id(
            work.store(_compute_signatures(texts, scheme, width)), work
        )
        links = link_similar_sets(
            signatures.where("id = first"),
            with_tokens,
            threshold_ratio,
            work,
            every_link=count_links,
        )
        joined = join_lookup(
            signatures,
            connected_components(links, work).withColumnRenamed("id", "first"),
            "first",
            "left",
        )
        columns = [
            "id AS doc_id",
            "size AS n_shingles",
            "coalesce(component, first) AS component_id",
        ]
        if count_links:
            link_counts = links.groupBy(F.col("id").alias("first")).agg(
                F.sum("links").alias("links")
            )
            joined = join_lookup(joined, work.store(link_counts), "first", "left")
            columns.append("copies - 1 + coalesce(links, 0) AS n_links")
        return materialise_as_parquet(joined.selectExpr(*columns))


def drop_near_duplicates(
    docs: DataFrame, threshold: float = 0.8, width: int = 5
) -> DataFrame:
    """Drop the rows of ``docs`` that :func:`jaccard_join` connects to a document with a smaller id."""
    duplicates = (
        jaccard_join(docs, threshold, width)
        .where("component_id < doc_id")
        .select("doc_id")
    )
    return docs.join(
        broadcast_if_small(duplicates), docs["doc_id"] == duplicates["doc_id"], "anti"
    )


def _frequent_shingles(texts: DataFrame, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the corpus's most frequent shingles in ascending hash order, and the frequency rank of each.

    Each batch emits only the shingles that occur in several of its documents, which keeps most shingles out of the
    shuffle. A frequent shingle that is missed is indexed as rare, which produces the same links.
    """

    def count_repeated_shingles(ids: np.ndarray, batch: pa.Array) -> Iterator[tuple]:
        chunks = [
            shingle_lists(batch[rows], width).values.to_numpy()
            for rows in balanced_slices(batch)
        ]
        tokens = np.concatenate(chunks)
        tokens.sort()
        repeated_tokens, repeat_counts = np.unique(
            tokens[1:][tokens[1:] == tokens[:-1]], return_counts=True
        )
        yield repeated_tokens, repeat_counts + 1

    counts = map_texts(
        texts, count_repeated_shingles, "token long, count long", COUNTING_BATCH_BYTES
    )
    counts = (
        counts.groupBy("token")
        .agg(F.sum("count").alias("count"))
        .where(F.col("count") >= MIN_FREQUENT_COUNT)
    )
    tokens_by_count = (
        counts.orderBy(F.desc("count"), "token")
        .limit(MAX_FREQUENT_TOKENS)
        .toArrow()["token"]
        .to_numpy()[::-1]
    )
    ranks = np.argsort(tokens_by_count)
    return tokens_by_count[ranks], ranks


def _compute_signatures(
    texts: DataFrame, scheme: PrefixScheme, width: int
) -> DataFrame:
    threshold = scheme.threshold
    combination_size = scheme.combination
    token_order = texts.sparkSession.sparkContext.broadcast(
        (scheme.frequent, scheme.ranks)
    )

    def compute_batch_signatures(ids: np.ndarray, batch: pa.Array) -> Iterator[tuple]:
        local_scheme = PrefixScheme(threshold, combination_size, *token_order.value)
        words = split_words(batch)
        tokens, offsets = shingle_sets(words.hashes, words.bounds, width)
        sizes = np.diff(offsets)
        hashes = mix64(tokens.view(np.uint64))
        hash_sums = [
            segment_sums(values, offsets).view(np.int64)
            for values in (hashes, hashes * (hashes ^ GOLDEN_GAMMA))
        ]
        fingerprints = pa.StructArray.from_arrays(
            hash_sums, ["low", "high"], mask=pa.array(sizes == 0)
        )
        yield ids, sizes, fingerprints, local_scheme.needed(sizes), to_list_array(
            *local_scheme.sign(tokens, offsets)
        )

    return map_texts(texts, compute_batch_signatures, _SIGNATURE_SCHEMA)
