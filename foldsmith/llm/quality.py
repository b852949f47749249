"""Document quality classifier using supervised subword embeddings (Joulin et al., 2017).

Each word and character n-gram is hashed to a learned embedding. A document is represented by the mean of its
embeddings, which a softmax layer maps to the probability that the document is high quality.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from foldsmith.llm.arrays import changes
from foldsmith.llm.batches import balanced_slices, sanitized_text, with_batch_columns
from foldsmith.llm.ngram_features import (
    count_features,
    character_ngrams,
    code_points,
    sgd_schedule,
    softmax,
    sum_feature_rows,
)
from foldsmith.llm.shingles import split_words
from foldsmith.llm.training_sample import labelled_sample

# A nonzero initial AdaGrad accumulator keeps features seen only once from overfitting to their document.
INITIAL_SQUARED_GRADIENT = 0.01
NEGLIGIBLE_ERROR = 1e-3


@dataclass(frozen=True)
class QualityClassifier:
    """Quality estimator and its hyperparameters. Training is capped at ``sample_rows`` texts and ``sample_bytes``."""

    bucket_bits: int = 18
    dimensions: int = 8
    character_sizes: tuple[int, ...] = (2, 4)
    steps: int = 16_000
    embedding_rate: float = 30.0
    output_rate: float = 0.01
    sample_rows: int = 4_000
    sample_bytes: int = 32 << 20
    seed: int = 0

    def fit(self, docs: DataFrame, labels: DataFrame) -> "QualityModel":
        """Train on the documents labelled 0 (low quality) or 1 (high quality) in ``labels(doc_id, label)``.

        Other labels are ignored. If no documents are labelled, the model scores every text 0.5.
        """
        labels = labels.where(F.col("label").isin(0, 1)).select(
            "doc_id", F.col("label").cast("int")
        )
        texts, targets = labelled_sample(
            docs, labels, self.sample_rows, self.sample_bytes, self.seed
        )
        feature_bags = [
            count_features(features)
            for rows in balanced_slices(texts)
            for features in self.features(texts[rows])
        ]
        return self._descend(feature_bags, targets)

    def features(self, texts: pa.Array) -> Iterator[np.ndarray]:
        """Yield the embedding row indices for each text.

        All repeated-word bigrams share the last row, so that repetition is detected for unseen words too.
        """
        words = split_words(texts, lower=False)
        buckets = (words.hashes >> np.uint64(64 - self.bucket_bits)).astype(np.uint32)
        is_repeat = ~changes(words.hashes)
        for text, (start, end) in zip(
            texts.to_pylist(), pairwise(words.bounds.tolist())
        ):
            repeat_features = np.full(
                np.count_nonzero(is_repeat[start + 1 : end]),
                1 << self.bucket_bits,
                np.uint32,
            )
            char_features = character_ngrams(
                code_points(text), self.character_sizes, self.bucket_bits
            )
            yield np.concatenate([buckets[start:end], repeat_features, char_features])

    def _descend(
        self, feature_bags: list[tuple[np.ndarray, np.ndarray]], targets: list[int]
    ) -> "QualityModel":
        """Run stochastic gradient descent on the cross-entropy loss, one document per step.

        Feature frequencies differ by orders of magnitude, so embedding updates use AdaGrad scaling.
        """
        rng = np.random.default_rng(self.seed)
        embeddings = np.zeros(
            ((1 << self.bucket_bits) + 1, self.dimensions), np.float32
        )
        squared_grads = np.full(len(embeddings), INITIAL_SQUARED_GRADIENT, np.float32)
        output = rng.normal(0, self.dimensions**-0.5, (self.dimensions, 2)).astype(
            np.float32
        )
        bias = np.zeros(2, np.float32)
        for example, decay in sgd_schedule(len(feature_bags), self.steps, 1.0, rng):
            rows, counts = feature_bags[example]
            weights = counts / counts.sum()
            vectors = embeddings.take(rows, axis=0)
            mean_embedding = weights @ vectors
            error = softmax(mean_embedding @ output + bias)
            error[targets[example]] -= 1
            if abs(error[0]) > NEGLIGIBLE_ERROR:
                gradient = output @ error
                squared_grads[rows] = accumulator = squared_grads.take(
                    rows
                ) + np.square(weights) * (gradient @ gradient)
                embeddings[rows] = vectors - np.outer(
                    weights / np.sqrt(accumulator),
                    decay * self.embedding_rate * gradient,
                )
                output -= decay * self.output_rate * np.outer(mean_embedding, error)
                bias -= decay * self.output_rate * error
        return QualityModel(self, embeddings, output, bias)


@dataclass(frozen=True, eq=False)
class QualityModel:
    """Model fitted by :class:`QualityClassifier`. Its size depends only on the settings."""

    settings: QualityClassifier
    embeddings: np.ndarray
    output: np.ndarray
    bias: np.ndarray

    def transform(self, docs: DataFrame) -> DataFrame:
        """Append ``score``, the probability of high quality, and ``predicted``, which is 1 if ``score >= 0.5``.

        Only the ``text`` column is used. Null texts are scored as empty strings.
        """
        settings, bias = self.settings, self.bias
        logits = docs.sparkSession.sparkContext.broadcast(self.embeddings @ self.output)

        def score_batch(texts: pa.Array) -> tuple:
            mean_logits = [
                sum_feature_rows(logits.value, rows) / max(len(rows), 1)
                for rows in settings.features(texts)
            ]
            scores = softmax(np.array(mean_logits) + bias)[:, 1]
            return scores, (scores >= 0.5).astype(np.int32)

        return with_batch_columns(
            docs, score_batch, "score double, predicted int", sanitized_text()
        )

    def filter(self, docs: DataFrame) -> DataFrame:
        """Return the rows predicted to be high quality, with their columns unchanged."""
        scored = self.transform(docs.select("text", F.struct("*").alias("row")))
        return scored.where("predicted = 1").select("row.*")
