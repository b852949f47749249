"""Corpus pipeline: quality filtering, deduplication, benchmark decontamination, PII redaction and tokenization.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the directory of the input tables. All but the last
preserve the document schema, so a stage can be rerun on the persisted output of the previous one.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from foldsmith.llm.decontamination import drop_contaminated
from foldsmith.llm.jaccard_join import drop_near_duplicates
from foldsmith.llm.piece_codec import encode_verified
from foldsmith.llm.pii import redact_pii
from foldsmith.llm.queries import (
    PIECE_MODEL,
    fit_quality_model,
    read_documents,
    read_table,
)
from foldsmith.llm.vocabulary import tokenizer_file
from foldsmith.runtime import materialise_as_parquet


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter with the quality classifier. Null text is scored as empty; without labels, all documents are kept."""
    return fit_quality_model(spark, sf_dir).filter(docs)


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop near-duplicates, keeping the smallest id per cluster. Documents with no words or a null id are kept."""
    return drop_near_duplicates(docs)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a benchmark item. Documents with no words or a null id are kept."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def redact_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace PII with placeholders and recompute ``n_chars``. Rows with null text are unchanged."""
    return redact_pii(docs).withColumn(
        "n_chars", F.coalesce(F.char_length("text"), "n_chars")
    )


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add SentencePiece token ids and a flag for whether they round-trip. Null or empty text has no ids."""
    return encode_verified(docs, tokenizer_file(PIECE_MODEL))


STAGES = [
    ("quality_classifier", keep_good_quality),
    ("ngram_jaccard_join", keep_one_of_each_group),
    ("benchmark_decontamination", drop_benchmark_leaks),
    ("pii", redact_personal_data),
    ("sentencepiece", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the stages in order, writing each stage's output as Parquet to the shared directory."""
    docs = read_documents(spark, sf_dir)
    for _, stage in STAGES:
        docs = materialise_as_parquet(stage(spark, docs, sf_dir))
    return docs
