"""Predictions and exact Shapley values for tree ensembles.

An ensemble's prediction is a sum over leaves, and each leaf depends on a row only through its pattern: the bitmask
of leaf conditions that the row satisfies. One scan therefore aggregates the background dataset into counts per leaf
and pattern, and a second looks up each row's contributions. Neither shuffles rows, and the cost per row is independent
of the background size. The results are interventional Shapley values (Lundberg et al. 2020).
"""

import math
from collections.abc import Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from foldsmith.errors import InvalidDataError
from foldsmith.functions.columns import column, name_at, place, vector_column
from foldsmith.functions.draws import ANALYSIS_SEED, random_key
from foldsmith.operators.batches import aggregate_batches, to_arrow, to_matrix

# Limit the ensemble's size because it is serialised to every task. A leaf has 2^conditions patterns.
MAX_LEAVES = 500_000
MAX_PATTERNS = 1 << 25
MAX_CONDITIONS = 10

LEAF_BATCH_SIZE = 32
BACKGROUND_ROWS = 100

# A leaf's value and the interval ``low < value <= high`` for each feature on its decision path.
Leaf = tuple[float, Mapping[str, tuple[float, float]]]


@dataclass(frozen=True)
class _LeafSet:
    """A batch of leaves with the same number of conditions.

    A value's bin index is the number of its feature's split thresholds below it. A condition is satisfied by
    ``span`` consecutive bins starting at ``first``.
    """

    values: np.ndarray
    feature: np.ndarray
    first: np.ndarray
    span: np.ndarray

    @classmethod
    def of(
        cls, leaves: Sequence[Leaf], ranks: Mapping[str, Mapping[float, int]]
    ) -> "_LeafSet":
        """Build a leaf set. ``ranks`` maps each feature's thresholds to their ranks and must be in feature order."""
        feature_index = {name: position for position, name in enumerate(ranks)}

        def encode(name: str, low: float, high: float) -> tuple[int, int, int]:
            return (
                feature_index[name],
                ranks[name][low] + 1,
                max(ranks[name][high] - ranks[name][low], 0),
            )

        conditions = [
            [encode(name, *interval) for name, interval in intervals.items()]
            for _, intervals in leaves
        ]
        dtype = np.min_scalar_type(max(len(ranks), *map(len, ranks.values())))
        return cls(
            np.array([value for value, _ in leaves]),
            *np.array(conditions, dtype=dtype).transpose(2, 0, 1),
        )

    @property
    def conditions(self) -> int:
        return self.feature.shape[1]

    def patterns(self, bins: np.ndarray) -> np.ndarray:
        """Return the bitmask of satisfied conditions for each leaf and row."""
        bitmasks = np.zeros(
            (len(self.values), bins.shape[1]),
            np.min_scalar_type((1 << self.conditions) - 1),
        )
        for bit in reversed(range(self.conditions)):
            # Bin indices are unsigned, so any index below ``first`` wraps around and also fails the comparison.
            offsets = bins[self.feature[:, bit]] - self.first[:, bit, None]
            bitmasks += bitmasks
            bitmasks += (offsets < self.span[:, bit, None]).view(np.uint8)
        return bitmasks


@dataclass(frozen=True)
class Ensemble:
    """A tree ensemble that predicts ``offset`` plus the values of the leaves a row reaches."""

    features: list[str]
    offset: float
    cuts: list[np.ndarray]
    leaf_sets: list[_LeafSet]

    @classmethod
    def of(
        cls, features: Sequence[str], leaves: Iterable[Leaf], offset: float = 0.0
    ) -> "Ensemble":
        by_size: dict[int, list[Leaf]] = {}
        bounds = {name: {-math.inf, math.inf} for name in features}
        for value, intervals in leaves:
            by_size.setdefault(len(intervals), []).append((value, intervals))
            for name, interval in intervals.items():
                bounds[name].update(interval)
        offset += sum(value for value, _ in by_size.pop(0, []))
        ranks = {
            name: {cut: rank for rank, cut in enumerate(sorted(cuts))}
            for name, cuts in bounds.items()
        }
        sets = [
            _LeafSet.of(batch, ranks)
            for group in by_size.values()
            for batch in batched(group, LEAF_BATCH_SIZE)
        ]
        return cls(
            list(features),
            offset,
            [np.array(list(cut_ranks)) for cut_ranks in ranks.values()],
            sets,
        )

    @classmethod
    def from_table(cls, leaves_df: DataFrame) -> "Ensemble":
        """Load a forest from ``(tree_no, leaf_value, conditions)`` rows. Predictions are averaged over its trees.

        ``conditions`` is an array of ``(feature, low, high)``, where a null bound means unbounded.
        """
        rows = (
            leaves_df.select("tree_no", "leaf_value", "conditions")
            .limit(MAX_LEAVES + 1)
            .toArrow()
            .to_pylist()
        )
        if len(rows) > MAX_LEAVES:
            raise InvalidDataError(
                f"The forest has over {MAX_LEAVES} leaves; load its trees in parts and add them up"
            )
        rows.sort(key=lambda row: (row["tree_no"], row["leaf_value"]))
        n_trees = len({row["tree_no"] for row in rows})
        leaves = [
            (row["leaf_value"] / n_trees, dict(map(_interval, row["conditions"])))
            for row in rows
        ]
        return cls.of(
            sorted({name for _, intervals in leaves for name in intervals}), leaves
        )

    def patterns(self, vectors: pa.Array) -> Iterator[tuple[_LeafSet, np.ndarray]]:
        """Yield each leaf set with its condition bitmasks for a batch of feature vectors."""
        if not self.leaf_sets:
            return
        x = to_matrix(vectors)
        if not np.isfinite(x).all():
            raise ValueError("Model input has missing or infinite values")
        positions = [
            np.searchsorted(cuts, values) for cuts, values in zip(self.cuts, x.T)
        ]
        bins = np.array(positions, dtype=self.leaf_sets[0].first.dtype)
        for leaf_set in self.leaf_sets:
            yield leaf_set, leaf_set.patterns(bins)

    def prediction(self) -> Column:
        """Return the prediction column. Features must have no missing values. Supports streaming DataFrames."""

        def predict(vectors: pa.Array) -> pa.Array:
            total = np.full(len(vectors), self.offset)
            for leaf_set, patterns in self.patterns(vectors):
                total += _sum_reached_leaves(leaf_set, patterns)
            return pa.array(total)

        return F.arrow_udf(predict, "double")(vector_column(self.features))

    def against(self, background_df: DataFrame) -> "Explainer":
        """Build an explainer by counting the patterns in ``background_df`` in a single scan."""
        depth = max((leaves.conditions for leaves in self.leaf_sets), default=0)
        n_patterns = sum(
            len(leaves.values) << leaves.conditions for leaves in self.leaf_sets
        )
        if depth > MAX_CONDITIONS or n_patterns > MAX_PATTERNS:
            raise InvalidDataError(
                f"Too large to explain: {n_patterns} patterns, up to {depth} features per leaf"
            )

        def count_patterns(batch: pa.RecordBatch) -> Iterator:
            for i, (leaf_set, patterns) in enumerate(self.patterns(batch.column(0))):
                yield i, np.array(
                    [
                        np.bincount(bitmasks, minlength=1 << leaf_set.conditions)
                        for bitmasks in patterns
                    ]
                )

        counts = aggregate_batches(
            background_df.select(vector_column(self.features).alias("x")),
            count_patterns,
        )
        if len(counts) < len(self.leaf_sets):
            raise InvalidDataError("Shapley values need at least one background row")
        return Explainer(
            self, [counts[i] / counts[i][0].sum() for i in range(len(counts))]
        )


def _interval(condition: dict) -> tuple[str, tuple[float, float]]:
    low, high = condition["low"], condition["high"]
    return condition["feature"], (
        -math.inf if low is None else low,
        math.inf if high is None else high,
    )


def _sum_reached_leaves(leaf_set: _LeafSet, patterns: np.ndarray) -> np.ndarray:
    leaf_idx, row_idx = np.divmod(
        np.flatnonzero(patterns == (1 << leaf_set.conditions) - 1), patterns.shape[1]
    )
    return np.bincount(row_idx, leaf_set.values[leaf_idx], patterns.shape[1])


def _build_shapley_table(n_conditions: int) -> np.ndarray:
    """Build a lookup table of Shapley values indexed by [background pattern, condition, row pattern].

    The leaf is reached when the coalition includes every condition satisfied only by the row and none
    satisfied only by the background. It is unreachable if a condition fails for both.
    """
    satisfied = (
        np.arange(1 << n_conditions)[:, None] >> np.arange(n_conditions) & 1
    ).astype(bool)
    background = satisfied[:, :, None]
    row = satisfied.T[None]
    gains = row & ~background
    losses = background & ~row
    n_gains = gains.sum(axis=1, keepdims=True)
    n_losses = losses.sum(axis=1, keepdims=True)
    factorial = np.array(
        [math.factorial(n) for n in range(n_conditions + 1)], dtype=float
    )
    weights = factorial[n_gains] * factorial[n_losses] / factorial[n_gains + n_losses]
    reachable = (row | background).all(axis=1, keepdims=True)
    return (
        reachable
        * weights
        * (gains / np.maximum(n_gains, 1) - losses / np.maximum(n_losses, 1))
    )


@dataclass(frozen=True)
class Explainer:
    """Computes Shapley values from an ensemble and the relative background frequency of each leaf's patterns."""

    ensemble: Ensemble
    shares: list[np.ndarray]

    @property
    def base_value(self) -> float:
        """The mean prediction over the background dataset."""
        expected_values = (
            leaves.values @ freqs[:, -1]
            for leaves, freqs in zip(self.ensemble.leaf_sets, self.shares)
        )
        return float(self.ensemble.offset + sum(expected_values))

    def _explain(self, vectors: pa.Array) -> pa.Array:
        ensemble = self.ensemble
        shapley_tables = {
            n: _build_shapley_table(n)
            for n in {leaves.conditions for leaves in ensemble.leaf_sets}
        }
        totals = np.zeros((len(ensemble.features), len(vectors)))
        prediction = np.full(len(vectors), ensemble.offset)
        for (leaves, patterns), freqs in zip(ensemble.patterns(vectors), self.shares):
            prediction += _sum_reached_leaves(leaves, patterns)
            leaf_tables = np.tensordot(
                freqs * leaves.values[:, None], shapley_tables[leaves.conditions], 1
            )
            for features, leaf_table, bitmasks in zip(
                leaves.feature.tolist(), leaf_tables, patterns
            ):
                pattern_idx = bitmasks.astype(np.intp)
                for feature, contribution_by_pattern in zip(features, leaf_table):
                    totals[feature] += contribution_by_pattern.take(
                        pattern_idx, mode="wrap"
                    )
        return pa.StructArray.from_arrays(
            [to_arrow(totals.T), pa.array(prediction)], ["contributions", "prediction"]
        )

    def contributions(self, df: DataFrame, id_column: str) -> DataFrame:
        """Return one row per input row and feature. An input row's contributions sum to ``prediction - base_value``."""
        features = self.ensemble.features

        def explain(vectors: pa.Array) -> pa.Array:
            return self._explain(vectors)

        explanation = F.arrow_udf(
            explain, "contributions array<double>, prediction double"
        )("x")
        return (
            df.select(column(id_column).alias("id"), vector_column(features).alias("x"))
            .withColumn("explained", explanation)
            .selectExpr("id", "x", "explained.*")
            # A non-outer explode would make Catalyst add a filter on the array and evaluate the UDF twice.
            .selectExpr(
                "*", "posexplode_outer(contributions) AS (position, contribution)"
            )
            .select(
                F.col("id").alias(id_column),
                name_at(features).alias("feature"),
                F.expr("x[position] AS feature_value"),
                "contribution",
                F.lit(self.base_value).alias("base_value"),
                "prediction",
            )
        )


def top_features_by_contribution(
    contributions_df: DataFrame, top_n: int = 10
) -> DataFrame:
    """Return the ``top_n`` features ranked by mean absolute contribution."""
    means_df = contributions_df.groupBy("feature").agg(
        F.avg(F.abs("contribution")).alias("mean_abs")
    )
    ranked_df = means_df.select(
        place(F.round("mean_abs", 9).desc(), "feature").alias("place"), "*"
    )
    return ranked_df.where(F.col("place") <= top_n)


def sample_rows(
    df: DataFrame, id_column: str, n_rows: int, seed: int = ANALYSIS_SEED
) -> DataFrame:
    """Return a deterministic uniform sample of exactly ``n_rows`` rows. Each task emits only its local top N."""
    return df.orderBy(
        random_key(seed, "sample", column(id_column)), column(id_column)
    ).limit(n_rows)


def explain_sample(
    explainer: Explainer,
    df: DataFrame,
    id_column: str,
    n_rows: int = 2,
    seed: int = ANALYSIS_SEED,
) -> DataFrame:
    """Return contributions for a random sample of rows, numbered in ID order and rounded to three decimals."""
    contributions_df = explainer.contributions(
        sample_rows(df, id_column, n_rows, seed), id_column
    )
    rounded_cols = [
        F.bround(name, 3).alias(name)
        for name in ("feature_value", "contribution", "base_value")
    ]
    sample_no = F.dense_rank().over(Window.orderBy(column(id_column)))
    return contributions_df.select(
        sample_no.alias("sample_no"), "feature", column(id_column), *rounded_cols
    )
