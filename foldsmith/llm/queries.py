"""Predefined ``(spark, data_dir)`` queries that apply each corpus operator to a full table.

``data_dir`` contains ``documents(doc_id, text, lang, source, n_chars)``, ``labels(doc_id, quality)``,
``benchmark(item_id, text)`` and ``embeddings(vec_id, embedding)`` as Parquet.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from foldsmith.llm.decontamination import find_contamination
from foldsmith.llm.embedding_dedup import near_duplicate_vectors
from foldsmith.llm.jaccard_join import jaccard_join
from foldsmith.llm.language import LanguageIdentifier
from foldsmith.llm.paragraph_dedup import remove_repeated_paragraphs
from foldsmith.llm.piece_codec import encode_verified
from foldsmith.llm.pii import find_pii
from foldsmith.llm.pii_parsers import BASE_KINDS
from foldsmith.llm.quality import QualityClassifier, QualityModel
from foldsmith.llm.suffix_dedup import remove_duplicate_substrings
from foldsmith.llm.token_counts import count_tokens
from foldsmith.llm.vocabulary import tokenizer_file
from foldsmith.runtime import repartition_small_scan

PIECE_MODEL = "piece_bpe_32k.model"
BYTE_TOKENIZER = "byte_bpe_50k.json"
CONTEXT_TOKENS = 1024


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return repartition_small_scan(read_table(spark, data_dir, "documents"), "doc_id")


def held_out() -> Column:
    """Return a predicate for the holdout set: the third of the documents that must be excluded from training."""
    return F.crc32(F.col("doc_id").cast("string")) % 3 == 1


def fit_quality_model(spark: SparkSession, data_dir: str) -> QualityModel:
    """Fit the quality classifier on the labelled documents outside the holdout set."""
    labels = (
        read_table(spark, data_dir, "labels")
        .where(~held_out())
        .select("doc_id", F.col("quality").alias("label"))
    )
    return QualityClassifier().fit(read_table(spark, data_dir, "documents"), labels)


def piece_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SentencePiece ids and whether they decode back to the original text."""
    encoded = encode_verified(
        read_documents(spark, data_dir), tokenizer_file(PIECE_MODEL)
    )
    return encoded.select("doc_id", "ids", "n_tokens", "round_trip")


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's byte and token counts and whether it exceeds the context window."""
    counts = count_tokens(
        read_documents(spark, data_dir), tokenizer_file(BYTE_TOKENIZER)
    )
    return counts.select(
        "doc_id",
        "n_bytes",
        "n_tokens",
        (F.col("n_tokens") > CONTEXT_TOKENS).alias("over_limit"),
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the probability that each document is high quality."""
    scored = fit_quality_model(spark, data_dir).transform(
        read_documents(spark, data_dir)
    )
    return scored.select("doc_id", held_out().alias("held_out"), "score", "predicted")


def languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with a model trained on the documents outside the holdout set."""
    model = LanguageIdentifier().fit(
        read_table(spark, data_dir, "documents").where(~held_out())
    )
    predictions = model.transform(read_documents(spark, data_dir))
    return predictions.select(
        "doc_id",
        held_out().alias("held_out"),
        "lang_pred",
        "score",
        "runner_up",
        "ambiguous",
    )


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII spans and its match count for each base kind."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        return F.array_join(
            F.transform(
                spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
            ),
            ",",
        )

    return find_pii(read_documents(spark, data_dir)).select(
        "doc_id",
        *(
            F.size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in BASE_KINDS
        ),
        F.sha2(format_spans(filter_spans(*BASE_KINDS)), 256).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
    )


def repeated_strings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-document removal statistics when each 50-byte substring is kept only in its first document."""
    return remove_duplicate_substrings(read_documents(spark, data_dir)).select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.octet_length("kept")).alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the documents that contain a benchmark item, with one row per document-item pair."""
    return find_contamination(
        read_documents(spark, data_dir), read_table(spark, data_dir, "benchmark")
    )


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to its near-duplicate cluster."""
    return jaccard_join(read_documents(spark, data_dir))


def repeated_paragraphs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove paragraphs and passages found in earlier documents; return the text and removal statistics."""
    return remove_repeated_paragraphs(read_documents(spark, data_dir)).select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.octet_length("text")).alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"),
        "spans",
        "text",
    )


def near_duplicate_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each embedding's link count, its near-duplicate cluster and whether it is kept as the representative."""
    return near_duplicate_vectors(read_table(spark, data_dir, "embeddings"))
