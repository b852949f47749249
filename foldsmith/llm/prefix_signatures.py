"""Prefix filtering with token combinations (Wang et al., 2016).

Tokens follow a global order: rare tokens first, then frequent tokens by ascending count. Each rare token is its own
signature. Frequent tokens would cause too many collisions, so they are hash-partitioned into cells, and their
signatures are the ``k``-token combinations within a cell. A prefix's *coverage* counts its rare tokens plus each
cell's tokens beyond the first ``k - 1``, so removing one token reduces it by at most one. The prefix is extended
until its coverage exceeds the number of tokens a similar set may lack, plus a surplus. Two similar sets then share
more signatures than the smaller of their surpluses. Token counts affect only selectivity, not correctness.
"""

from dataclasses import dataclass
from fractions import Fraction
from itertools import pairwise

import numpy as np

from foldsmith.llm.arrays import lengths_to_offsets, changes, mix64, concat_ranges, runs

TOKENS_PER_SURPLUS = 16
TOKENS_PER_CELL = 4


@dataclass(frozen=True, eq=False)
class PrefixScheme:
    """Prefix signature scheme. ``frequent`` holds the sorted frequent tokens and ``ranks`` their frequency ranks."""

    threshold: Fraction
    combination: int
    frequent: np.ndarray
    ranks: np.ndarray

    def sign(
        self, tokens: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the signatures of concatenated sorted token sets, and the offsets of each set's signatures."""
        ranks = np.full(len(tokens), -1)
        if len(self.frequent):
            indices = np.searchsorted(self.frequent[:-1], tokens)
            ranks = np.where(
                self.frequent[indices] == tokens, self.ranks[indices], ranks
            )
        keys = [
            self._signatures(tokens[start:end], ranks[start:end])
            for start, end in pairwise(offsets.tolist())
        ]
        return np.concatenate(keys), lengths_to_offsets(
            [len(signatures) for signatures in keys]
        )

    def needed(self, sizes: np.ndarray) -> np.ndarray:
        """Return the minimum number of signatures each set shares with any similar set, even the smallest."""
        return self._overlap(self._overlap(sizes)) // TOKENS_PER_SURPLUS + 1

    def _overlap(self, size: int | np.ndarray) -> int | np.ndarray:
        """Return the minimum token overlap with a similar set, which is also that set's minimum size."""
        return -(-size * self.threshold.numerator // self.threshold.denominator)

    def _signatures(self, tokens: np.ndarray, ranks: np.ndarray) -> np.ndarray:
        overlap = self._overlap(len(tokens))
        coverage = len(tokens) - overlap + 1 + overlap // TOKENS_PER_SURPLUS
        is_rare = ranks < 0
        rare = tokens[is_rare][:coverage]
        if len(rare) in (coverage, len(tokens)):
            return rare
        frequent = tokens[~is_rare][np.argsort(ranks[~is_rare])]
        cell_counts = {
            self._cells(bits)
            for bits in range(overlap.bit_length(), len(tokens).bit_length() + 1)
        }
        return np.concatenate(
            [
                rare,
                *(
                    self._combined(frequent, coverage - len(rare), n)
                    for n in sorted(cell_counts)
                ),
            ]
        )

    def _cells(self, size_bits: int) -> int:
        """Return the cell count for a pair whose smaller set size has bit length ``size_bits``.

        The count is low enough for every such set to reach its required coverage.
        """
        return self._overlap(1 << size_bits - 1) // (
            TOKENS_PER_CELL * (self.combination - 1)
        )

    def _combined(
        self, frequent: np.ndarray, coverage: int, num_cells: int
    ) -> np.ndarray:
        """Return combination signatures for the shortest prefix of ``frequent`` that reaches ``coverage``.

        Very small sets fall back to single-token signatures.
        """
        if not num_cells:
            return frequent[:coverage]
        hashes = mix64(frequent.view(np.uint64) + np.uint64(num_cells))
        cell_ids = hashes % np.uint64(num_cells)
        cell_order = np.argsort(cell_ids, kind="stable")
        coverage_indices = cell_order[
            concat_ranges(0, runs(changes(cell_ids[cell_order]))[1])
            >= self.combination - 1
        ]
        prefix = cell_order[cell_order <= np.sort(coverage_indices)[coverage - 1]]

        starts, lengths = runs(changes(cell_ids[prefix]))
        hashes = hashes[prefix]
        cell_ends = np.repeat(starts + lengths, lengths)
        keys = hashes
        last_indices = np.arange(len(prefix))
        for _ in range(self.combination - 1):
            extension_counts = cell_ends[last_indices] - last_indices - 1
            last_indices = concat_ranges(last_indices + 1, extension_counts)
            keys = np.repeat(keys, extension_counts) + hashes[last_indices]
        return keys.view(np.int64)
