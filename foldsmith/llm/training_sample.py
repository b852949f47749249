"""Size-bounded sampling of labelled texts for classifier training."""

from itertools import accumulate

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from foldsmith.llm.batches import sanitized_text
from foldsmith.runtime import small_table

_RANDOM_KEY_RANGE = 1 << 53


def labelled_sample(
    docs: DataFrame,
    labels: DataFrame,
    max_rows: int,
    max_bytes: int,
    seed: int,
    balanced: bool = False,
) -> tuple[pa.Array, list]:
    """Sample up to ``max_rows`` untruncated texts, totalling at most ``max_bytes``, with their labels.

    Labels come from ``labels(doc_id, label)``. Null labels are ignored and texts are deduplicated per label. The
    sampling key is a hash of the text, so it is independent of ids and partitioning. If ``balanced``, every label
    gets about the same number of rows until its examples run out.
    """
    texts = docs.select("doc_id", sanitized_text().alias("text")).withColumn(
        "digest", F.xxhash64("text")
    )
    text_sizes = texts.select("doc_id", "digest", F.octet_length("text").alias("size"))
    valid_labels = labels.select("doc_id", "label").dropna().distinct()
    examples = (
        text_sizes.join(valid_labels, "doc_id")
        .select("digest", "size", "label")
        .distinct()
    )
    sampling_key = (
        F.pmod(F.xxhash64("digest", F.lit(seed)), F.lit(_RANDOM_KEY_RANGE))
        / _RANDOM_KEY_RANGE
    )
    if balanced:
        label_counts = (
            valid_labels.groupBy("label")
            .count()
            .orderBy(F.desc("count"), "label")
            .limit(max_rows)
        )
        examples = examples.join(F.broadcast(label_counts), "label")
        sampling_key = sampling_key * F.col("count")
    candidates = (
        examples.orderBy(sampling_key, "digest", "label").limit(max_rows).collect()
    )
    candidates = [row for row in candidates if row.size <= max_bytes]
    sampled_rows = [
        row
        for row, total_bytes in zip(
            candidates, accumulate(row.size for row in candidates)
        )
        if total_bytes <= max_bytes
    ]

    sampled_digests = small_table(
        docs.sparkSession, [(row.digest,) for row in sampled_rows], "digest long"
    )
    sampled_texts = (
        texts.join(F.broadcast(sampled_digests), "digest", "semi")
        .select("digest", "text")
        .distinct()
        .toArrow()
    )
    index_by_digest = {
        digest: index
        for index, digest in enumerate(sampled_texts["digest"].to_pylist())
    }
    order = pa.array([index_by_digest[row.digest] for row in sampled_rows], pa.int64())
    return sampled_texts["text"].take(order).combine_chunks(), [
        row.label for row in sampled_rows
    ]
