"""Tests for quality classification and language identification, including held-out accuracy."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from foldsmith.llm import queries
from foldsmith.llm.language import LanguageIdentifier, build_codewords
from foldsmith.llm.quality import QualityClassifier
from foldsmith.llm.training_sample import labelled_sample
from tests.helpers import read_pandas, to_pandas
from tests.llm.corpora import EDGE_CASE_TEXTS, TextGenerator, documents


def test_quality_accuracy_on_held_out_documents(spark, small_dir):
    scores = to_pandas(queries.quality_scores(spark, small_dir))
    held_out = scores[scores.held_out].merge(read_pandas(small_dir, "labels"))
    assert (
        len(scores) == len(read_pandas(small_dir, "documents"))
        and scores.score.between(0, 1).all()
    )
    assert (scores.predicted == (scores.score >= 0.5)).all()
    assert (held_out.predicted == held_out.quality).groupby(
        held_out.quality
    ).mean().min() > 0.95


def test_quality_model_depends_only_on_texts_and_labels(spark):
    generator = TextGenerator(0)
    classifier = QualityClassifier(steps=600)
    texts = [
        *(generator.text(30).replace(" ", " " if i % 2 else " | ") for i in range(40)),
        *EDGE_CASE_TEXTS[:8],
    ]

    def fit_model(first_id, partitions):
        docs = documents(spark, list(enumerate(texts, first_id)), partitions)
        return classifier.fit(
            docs,
            docs.selectExpr("doc_id", "IF(text = 'one', NULL, doc_id % 2) AS label"),
        )

    model = fit_model(0, 1)
    np.testing.assert_array_equal(model.embeddings, fit_model(1000, 4).embeddings)
    good_text = generator.text(20)
    test_df = documents(
        spark,
        [
            (1, good_text),
            (1, good_text),
            (None, good_text),
            (2, good_text.replace(" ", " | ")),
        ],
    )
    filtered = model.filter(test_df)
    assert (
        filtered.columns == test_df.columns
        and [(row.text, row.score) for row in filtered.collect()]
        == [(good_text, "extra")] * 3
    )
    edge_rows = sorted(
        model.transform(documents(spark, dict(enumerate(EDGE_CASE_TEXTS))))
        .select("doc_id", "score")
        .collect()
    )
    assert (
        all(0 <= row.score <= 1 for row in edge_rows)
        and edge_rows[0].score == edge_rows[1].score
    )


def test_models_without_training_rows_return_default_predictions(spark):
    empty_df = documents(spark, [])
    docs = documents(spark, {1: "some text"})
    quality_model = QualityClassifier().fit(
        empty_df, empty_df.selectExpr("doc_id", "1 AS label")
    )
    language_model = LanguageIdentifier().fit(docs.withColumn("lang", F.lit(None)))
    assert quality_model.transform(docs).select("score", "predicted").collect() == [
        (0.5, 1)
    ]
    assert language_model.transform(docs).select("lang_pred", "score").collect() == [
        ("und", 0.0)
    ]
    assert (
        quality_model.transform(empty_df).count()
        == language_model.transform(empty_df).count()
        == 0
    )


def test_sample_respects_size_limits_and_keeps_rare_labels(spark):
    docs = documents(spark, {i: f"text {i:05}" for i in range(2000)} | {-1: "x" * 2000})
    labels = docs.selectExpr("doc_id", "IF(doc_id < 10, 'rare', 'common') AS label")
    texts, sampled_labels = labelled_sample(
        docs, labels, max_rows=100, max_bytes=600, seed=0, balanced=True
    )
    assert len(texts) == 60 and sampled_labels.count("rare") == 10
    assert [int(text[5:]) < 10 for text in texts.to_pylist()] == [
        label == "rare" for label in sampled_labels
    ]


def test_language_accuracy_on_held_out_documents(spark, small_dir):
    result = to_pandas(queries.languages(spark, small_dir)).merge(
        read_pandas(small_dir, "documents")
    )
    assert (
        result.score.between(0, 1).all()
        and (result.lang_pred == result.lang)[result.held_out].mean() > 0.98
    )


@pytest.mark.parametrize(("languages", "distance"), [(2, 1), (4, 4), (7, 32), (40, 20)])
def test_codewords_meet_minimum_hamming_distance(languages, distance):
    codewords = build_codewords(languages, 63, np.random.default_rng(0))
    assert (codewords[:, None] != codewords).sum(axis=2)[
        np.triu_indices(languages, 1)
    ].min() >= distance


def test_handles_many_languages_ambiguity_and_non_alphabetic_text(spark):
    """Use ten synthetic languages with three-letter alphabets, plus two indistinguishable languages."""
    rng = np.random.default_rng(0)
    alphabets = {
        f"l{i}": [chr(0x430 + 3 * i + offset) for offset in range(3)] for i in range(10)
    }

    def make_sentence(letters):
        return " ".join("".join(rng.choice(letters, 4)) for _ in range(12))

    rows = [
        (make_sentence(letters), lang)
        for lang, letters in alphabets.items()
        for _ in range(10)
    ]
    rows += [(f"twin words {i}", lang) for lang in ("t1", "t2") for i in range(10)]
    rows += [(None, "l0"), ("123", "digits"), ("no label", None)]
    train_df = spark.createDataFrame(
        [(i, *row) for i, row in enumerate(rows)],
        "doc_id long, text string, lang string",
    )
    texts = [*map(make_sentence, alphabets.values()), "twin words", *EDGE_CASE_TEXTS]
    model = LanguageIdentifier(steps=3000).fit(train_df)
    result = sorted(model.transform(documents(spark, dict(enumerate(texts)))).collect())
    assert [(row.lang_pred, row.ambiguous) for row in result[:10]] == [
        (lang, False) for lang in alphabets
    ]
    assert {result[10].lang_pred, result[10].runner_up} == {"t1", "t2"} and result[
        10
    ].ambiguous
    assert [row.lang_pred != "und" for row in result[11:]] == [
        any(map(str.isalpha, text or "")) for text in EDGE_CASE_TEXTS
    ]
