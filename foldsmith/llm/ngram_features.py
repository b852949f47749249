"""N-gram feature hashing: map each n-gram of a text to a row index in a weight table."""

from collections.abc import Iterator, Sequence

import numpy as np

_BASE = np.uint32(0x01000193)
_SPREAD = np.uint32(0x9E3779B1)
_GATHER_BATCH_ROWS = 1 << 16


def code_points(text: str) -> np.ndarray:
    """Return the code points of ``text``, padded with a space at each end to mark the word boundaries."""
    return np.frombuffer(f" {text} ".encode("utf-32-le"), np.uint32)


def character_ngrams(
    chars: np.ndarray, sizes: Sequence[int], bucket_bits: int
) -> np.ndarray:
    """Hash every n-gram of the given sizes into one of ``2**bucket_bits`` buckets."""
    ngram_hashes = []
    hashes = np.ones(len(chars) + 1, np.uint32)
    for size in range(1, max(sizes) + 1):
        hashes = hashes[:-1] * _BASE + chars[size - 1 :]
        if size in sizes:
            ngram_hashes.append(hashes)
    return np.concatenate(ngram_hashes) * _SPREAD >> np.uint32(32 - bucket_bits)


def count_features(features: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct features of a text and their counts."""
    unique_features, counts = np.unique(features, return_counts=True)
    return unique_features, counts.astype(np.float32)


def sum_feature_rows(table: np.ndarray, features: np.ndarray) -> np.ndarray:
    """Sum the rows of ``table`` indexed by ``features``, gathering them in batches to bound memory use."""
    total = np.zeros(table.shape[1])
    for start in range(0, len(features), _GATHER_BATCH_ROWS):
        rows = table.take(features[start : start + _GATHER_BATCH_ROWS], axis=0)
        total += np.ones(len(rows), table.dtype) @ rows
    return total


def softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=-1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=-1, keepdims=True)


def sgd_schedule(
    n_examples: int, steps: int, learning_rate: float, rng: np.random.Generator
) -> Iterator[tuple[int, float]]:
    """Yield the example index and learning rate for each step, using shuffled epochs and linear decay to zero."""
    epochs = (
        [rng.permutation(n_examples) for _ in range(0, steps, n_examples)]
        if n_examples
        else [[]]
    )
    for step, example_index in enumerate(np.concatenate(epochs)[:steps].tolist()):
        yield example_index, learning_rate * (1 - step / steps)
