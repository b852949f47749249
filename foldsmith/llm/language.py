"""Language identification with error-correcting output codes (Dietterich and Bakiri, 1995).

Each language has a codeword of +1 and -1. One logistic regression on hashed letter n-grams predicts each bit, and
loss-weighted decoding (Escalera et al., 2010) picks the nearest codeword, which tolerates a few bit errors.
"""

import sys
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from foldsmith.llm.batches import sanitized_text, with_batch_columns
from foldsmith.llm.ngram_features import (
    count_features,
    character_ngrams,
    code_points,
    sgd_schedule,
    softmax,
    sum_feature_rows,
)
from foldsmith.llm.training_sample import labelled_sample

UNDETERMINED = "und"
RANDOM_CODE_TRIALS = 200

# Approximate fraction of bits in which two codewords differ. Their classifiers all use the same features, so the
# odds between two languages are computed from the mean of those margins rather than the sum.
DIFFERING_BITS = 0.5

_PREDICTION_SCHEMA = (
    "lang_pred string, score double, runner_up string, ambiguous boolean"
)


def build_codewords(
    n_languages: int, max_bits: int, rng: np.random.Generator
) -> np.ndarray:
    """Return one codeword per language: the exhaustive code if it fits in ``max_bits``, else the best random code."""
    n_splits = 2 ** max(n_languages - 1, 0) - 1
    if n_splits <= max_bits:
        return (
            np.arange(1, n_splits + 1) >> np.arange(n_languages)[:, None] & 1
        ) * np.float32(2) - 1
    balanced_code = np.repeat(
        np.resize([1.0, -1.0], n_languages)[:, None], max_bits, axis=1
    )
    candidates = (
        rng.permuted(balanced_code, axis=0) for _ in range(RANDOM_CODE_TRIALS)
    )
    return min(
        candidates,
        key=lambda code: (code @ code.T)[np.triu_indices(n_languages, 1)].max(),
    )


@dataclass(frozen=True)
class LanguageIdentifier:
    """Hyperparameters of the model, which is fitted on at most ``sample_rows`` texts and ``sample_bytes`` in total.

    A prediction is ambiguous if the top score exceeds the runner-up's by less than ``margin``.
    """

    bucket_bits: int = 17
    ngram_sizes: tuple[int, ...] = (1, 2, 4)
    max_code_bits: int = 63
    steps: int = 16_000
    learning_rate: float = 0.5
    margin: float = 0.5
    sample_rows: int = 6_000
    sample_bytes: int = 32 << 20
    seed: int = 0

    def fit(self, docs: DataFrame) -> "LanguageModel":
        """Train on a class-balanced sample of the rows that have a ``lang`` and at least one letter."""
        labels = docs.select("doc_id", F.col("lang").cast("string").alias("label"))
        texts, langs = labelled_sample(
            docs, labels, self.sample_rows, self.sample_bytes, self.seed, balanced=True
        )
        is_letter = _build_letter_table()
        examples = [
            (_normalize_letters(text, is_letter), lang)
            for text, lang in zip(texts.to_pylist(), langs)
        ]
        examples = [(chars, lang) for chars, lang in examples if len(chars) > 1]
        languages, class_ids = np.unique(
            [lang for _, lang in examples], return_inverse=True
        )

        rng = np.random.default_rng(self.seed)
        codewords = build_codewords(len(languages), self.max_code_bits, rng)
        weights = self._descend(
            [chars for chars, _ in examples], codewords[class_ids], rng
        )
        n_correct = np.ones(codewords.shape)
        for (chars, _), class_id in zip(examples, class_ids):
            n_correct[class_id] += (
                self.margins(weights, chars) * codewords[class_id] > 0
            )
        return LanguageModel(
            self,
            tuple(languages.tolist()),
            codewords,
            weights,
            n_correct / n_correct.sum(axis=1, keepdims=True),
        )

    def margins(self, weights: np.ndarray, chars: np.ndarray) -> np.ndarray:
        """Return the log odds of each bit, which scale with the square root of the n-gram count."""
        features = character_ngrams(chars, self.ngram_sizes, self.bucket_bits)
        return sum_feature_rows(weights, features) / max(len(features), 1) ** 0.5

    def _descend(
        self, texts: list[np.ndarray], target_bits: np.ndarray, rng: np.random.Generator
    ) -> np.ndarray:
        """Fit all bit classifiers at once by SGD. Each step uses a random-length substring to cover short texts too."""
        weights = np.zeros((1 << self.bucket_bits, target_bits.shape[1]), np.float32)
        for example_index, learning_rate in sgd_schedule(
            len(texts), self.steps, self.learning_rate, rng
        ):
            chars = texts[example_index]
            length = round(len(chars) ** rng.uniform(0.3, 1))
            start = rng.integers(len(chars) - length + 1)
            rows, counts = count_features(
                character_ngrams(
                    chars[start : start + length], self.ngram_sizes, self.bucket_bits
                )
            )
            values = counts / np.sqrt(counts.sum())
            active_weights = weights.take(rows, axis=0)
            error = (
                np.tanh(values @ active_weights / 2) - target_bits[example_index]
            ) / 2
            weights[rows] = active_weights - np.outer(
                values, (learning_rate * error).astype(np.float32)
            )
        return weights


@dataclass(frozen=True, eq=False)
class LanguageModel:
    """A fitted language classifier. ``reliability`` weights each bit by its training accuracy on each language."""

    settings: LanguageIdentifier
    languages: tuple[str, ...]
    code: np.ndarray
    weights: np.ndarray
    reliability: np.ndarray

    def transform(self, docs: DataFrame) -> DataFrame:
        """Append ``lang_pred``, its ``score`` from 0 to 1, the ``runner_up`` and an ``ambiguous`` flag.

        Texts that are null or have no letters are labelled ``und`` and ambiguous with score 0, as is every text if
        the model has no languages. Ties go to the language that sorts first.
        """
        settings = self.settings
        languages = self.languages
        codewords = self.code
        reliability = self.reliability
        broadcast_tables = docs.sparkSession.sparkContext.broadcast(
            (self.weights, _build_letter_table())
        )

        def predict(text: str) -> tuple:
            weights, is_letter = broadcast_tables.value
            chars = _normalize_letters(text, is_letter)
            if len(chars) == 1 or not languages:
                return UNDETERMINED, 0.0, None, True
            losses = np.logaddexp(0, -codewords * settings.margins(weights, chars))
            scores = softmax(-(reliability * losses).sum(axis=1) / DIFFERING_BITS)
            best, *others = np.argsort(-scores, kind="stable")[:2]
            runner_up, runner_up_score = (
                (languages[others[0]], scores[others[0]]) if others else (None, 0.0)
            )
            return (
                languages[best],
                float(scores[best]),
                runner_up,
                bool(scores[best] - runner_up_score < settings.margin),
            )

        return with_batch_columns(
            docs,
            lambda texts: zip(*map(predict, texts.to_pylist())),
            _PREDICTION_SCHEMA,
            sanitized_text(),
        )


def _build_letter_table() -> np.ndarray:
    return np.strings.isalpha(np.arange(sys.maxunicode + 1, dtype=np.uint32).view("U1"))


def _normalize_letters(text: str, is_letter: np.ndarray) -> np.ndarray:
    """Return lowercased code points with a space at each end and each run of non-letters collapsed to one space."""
    chars = code_points(text.lower())
    letter_mask = is_letter.take(chars)
    keep_mask = np.ones(len(chars), bool)
    keep_mask[1:] = letter_mask[1:] | letter_mask[:-1]
    return np.where(letter_mask, chars, np.uint32(ord(" ")))[keep_mask]
