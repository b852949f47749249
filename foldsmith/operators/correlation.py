"""Pearson correlations with pairwise deletion of missing values, and variance inflation factors (VIF)."""

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from foldsmith.errors import InvalidDataError
from foldsmith.functions.columns import (
    melt,
    name_at,
    as_double_sql,
    place,
    vector_column,
)
from foldsmith.operators.batches import aggregate_batches, to_matrix
from foldsmith.operators.distributions import bin_counts
from foldsmith.operators.validation import require_rows
from foldsmith.runtime import small_table

HIGH_CORRELATION = 0.8
MODERATE_CORRELATION = 0.5
SEVERE_VIF = 10
MODERATE_VIF = 5
COLLINEAR_VIF = 1e10

# Per-feature aggregates over the ``value`` and ``target`` columns. Rows with a null target are ignored.
_PAIRED_VALUE_SQL = "IF(target IS NULL, NULL, value)"
TARGET_AGGREGATES = {
    "r": f"try_divide(covar_pop(value, target), stddev_pop({_PAIRED_VALUE_SQL}) * stddev_pop(target))",
    "defined": f"min({_PAIRED_VALUE_SQL}) < max({_PAIRED_VALUE_SQL}) AND min(target) < max(target)",
}


def target_column(target: str) -> Column:
    """Return the target as a double column named ``target``, as ``TARGET_AGGREGATES`` expects."""
    return F.expr(f"{as_double_sql(target)} AS target")


def target_correlations(
    frame: DataFrame,
    names: Sequence[str],
    target: str,
    figures: DataFrame | None = None,
) -> DataFrame:
    """Return ``(feature, r)`` for each feature whose correlation with the target is defined.

    Only rows with both values present are used. If ``TARGET_AGGREGATES`` have already been computed per
    ``feature``, pass them as ``figures`` to avoid scanning ``frame`` again.
    """
    if figures is None:
        pairs = melt(frame, names, target_column(target)).where("target IS NOT NULL")
        figures = pairs.groupBy("position").agg(
            *(F.expr(sql).alias(name) for name, sql in TARGET_AGGREGATES.items())
        )
        figures = figures.withColumn("feature", name_at(names))
    defined = figures.where(F.col("defined") & F.col("feature").isin(*names))
    return defined.selectExpr("feature", "greatest(-1D, least(r, 1D)) AS r")


def top_target_correlations(
    frame: DataFrame,
    names: Sequence[str],
    target: str,
    top_n: int = 10,
    by_magnitude: bool = False,
    figures: DataFrame | None = None,
) -> DataFrame:
    """Return the ``top_n`` features ranked by signed r, or by absolute r if ``by_magnitude`` is set."""
    order = F.round(F.abs("r") if by_magnitude else F.col("r"), 9).desc()
    ranked = target_correlations(frame, names, target, figures).select(
        place(order, "feature").alias("place"), "*"
    )
    return ranked.where(F.col("place") <= top_n)


class _PairMoments(NamedTuple):
    """Pairwise moment matrices. Entry [i, j] describes column i over the rows where both i and j are present."""

    n: np.ndarray
    mean: np.ndarray
    squares: np.ndarray
    products: np.ndarray

    @classmethod
    def of(cls, x: np.ndarray) -> "_PairMoments":
        present = ~np.isnan(x)
        medians = np.sort(x, axis=0)[present.sum(axis=0) // 2, np.arange(x.shape[1])]
        shifted = np.where(present, x - medians, 0.0)
        mask = present.astype(float)
        n = mask.T @ mask
        sums = shifted.T @ mask
        raw_squares = np.square(shifted).T @ mask
        offset = sums / np.maximum(n, 1)
        mean = np.nan_to_num(medians)[:, None] + offset
        moments = cls(
            n, mean, raw_squares - sums * offset, shifted.T @ shifted - sums * offset.T
        )
        # Pairs whose values lie far from the column median suffer catastrophic cancellation; recompute them directly.
        for i, j in np.argwhere(moments.squares < 1e-4 * raw_squares):
            pair = x[present[:, i] & present[:, j]][:, [i, j]]
            pair_mean = pair[0] + (pair - pair[0]).mean(axis=0)
            centred_i, centred_j = (pair - pair_mean).T
            moments.mean[i, j], moments.squares[i, j] = (
                pair_mean[0],
                centred_i @ centred_i,
            )
            moments.products[i, j] = moments.products[j, i] = centred_i @ centred_j
        return moments

    def merge(self, other: "_PairMoments") -> "_PairMoments":
        n = self.n + other.n
        delta = other.mean - self.mean
        weight = other.n / np.maximum(n, 1)
        return _PairMoments(
            n,
            np.where(self.n == 0, other.mean, self.mean + delta * weight),
            self.squares + other.squares + delta * delta * self.n * weight,
            self.products + other.products + delta * delta.T * self.n * weight,
        )


def _partition_pair_moments(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    total = None
    for batch in batches:
        moments = _PairMoments.of(to_matrix(batch.column(0)))
        total = moments if total is None else total.merge(moments)
    if total is not None:
        i, j = np.nonzero(np.triu(total.n))
        n, mean, squares, products = total
        columns = (
            i,
            j,
            n[i, j],
            mean[i, j],
            mean[j, i],
            squares[i, j],
            squares[j, i],
            products[i, j],
        )
        yield pa.record_batch(
            dict(zip(("i", "j", "n", "x", "y", "xx", "yy", "xy"), columns))
        )


def pair_correlations(frame: DataFrame, names: Sequence[str]) -> DataFrame:
    """Return ``(feature1, feature2, n, r)`` for the upper triangle of the correlation matrix, diagonal included.

    Each pair uses the rows where both values are present. A single scan produces one row of centred moments per
    pair and partition. r is null if the pair has fewer than two rows or either feature is constant over them.
    """
    schema = "i bigint, j bigint, n double, x double, y double, xx double, yy double, xy double"
    partials = frame.select(vector_column(names).alias("x")).mapInArrow(
        _partition_pair_moments, schema
    )
    all_pairs = frame.sparkSession.range(0, len(names), numPartitions=1).selectExpr(
        "id AS i", f"explode(sequence(id, {len(names) - 1})) AS j", "0D AS n"
    )
    pair_window = Window.partitionBy("i", "j")
    merged = (
        partials.unionByName(all_pairs, allowMissingColumns=True)
        .withColumns(
            {
                mean: F.col(mean) - F.max_by(mean, "n").over(pair_window)
                for mean in ("x", "y")
            }
        )
        .groupBy("i", "j")
        .agg(
            F.sum("n").cast("bigint").alias("n"),
            *(
                F.expr(
                    f"sum({a}{b} + n * {a} * {b}) - try_divide(sum(n * {a}) * sum(n * {b}), sum(n)) AS {a}{b}"
                )
                for a, b in ("xx", "yy", "xy")
            ),
        )
    )
    r = "CASE WHEN xx > 0 AND yy > 0 THEN IF(i = j, 1D, greatest(-1D, least(xy / sqrt(xx) / sqrt(yy), 1D))) END AS r"
    return merged.select(
        name_at(names, "i").alias("feature1"),
        name_at(names, "j").alias("feature2"),
        "n",
        F.expr(r),
    )


def to_symmetric_matrix(pairs: DataFrame) -> DataFrame:
    """Expand the result of :func:`pair_correlations` to include each pair in both orders."""
    permutations = "array(struct(feature1, feature2), struct(feature2 AS feature1, feature1 AS feature2))"
    return pairs.selectExpr(f"inline(array_distinct({permutations}))", "n", "r")


def redundant_pairs(pairs: DataFrame, threshold: float = HIGH_CORRELATION) -> DataFrame:
    """Return pairs of distinct features whose absolute r is strictly above ``threshold``, strongest first."""
    correlated = pairs.where(
        (F.col("feature1") != F.col("feature2")) & (F.abs("r") > threshold)
    )
    order = F.round(F.abs("r"), 9).desc()
    return correlated.select(
        "feature1", "feature2", "r", place(order, "feature1", "feature2").alias("place")
    )


def correlation_histogram(pairs: DataFrame, bins: int = 50) -> DataFrame:
    """Return a histogram of absolute r, with the percentages of pairs above the high and moderate thresholds."""
    magnitudes = pairs.where("feature1 != feature2 AND r IS NOT NULL").selectExpr(
        "abs(r) AS value"
    )
    with_stats = magnitudes.selectExpr(
        "value",
        "min(value) OVER () AS low",
        "max(value) OVER () AS high",
        f"{bins} AS bins",
        f"avg(IF(value > {HIGH_CORRELATION}D, 100D, 0D)) OVER () AS pct_high",
        f"avg(IF(value > {MODERATE_CORRELATION}D, 100D, 0D)) OVER () AS pct_moderate",
    )
    pct_cols = ["pct_high", "pct_moderate"]
    return bin_counts(with_stats, pct_cols).selectExpr(
        "bin", "bin_low", "bin_high", "int(n) AS n_pairs", *pct_cols
    )


def variance_inflation(frame: DataFrame, names: Sequence[str]) -> DataFrame:
    """Compute each feature's VIF, both without (``vif``) and with (``vif_centred``) an intercept.

    A single scan reduces the table to the triangular factor of its QR decomposition, which gives the same
    residuals as the full table without squaring its condition number. The VIF is null for a feature that
    is constant or exactly collinear with others.
    """
    rows = (
        zip(names, *map(_compute_vif, _triangular_factors(frame, names)))
        if names
        else ()
    )
    level = (
        F.when(F.col("vif") <= MODERATE_VIF, "low")
        .when(F.col("vif") <= SEVERE_VIF, "moderate")
        .otherwise("severe")
    )
    vif_table = small_table(
        frame.sparkSession, rows, "feature string, vif double, vif_centred double"
    )
    return vif_table.withColumn("level", level)


def _triangular_factors(
    frame: DataFrame, names: Sequence[str]
) -> tuple[np.ndarray, np.ndarray]:
    """Return compact factors with the same Gram matrices as the raw and the centred features, respectively."""
    require_rows(frame)
    vectors = frame.select(vector_column(names).alias("x"))
    origin = np.array(vectors.first().x, dtype=float)

    def factorise_batch(batch: pa.RecordBatch) -> list:
        x = to_matrix(batch.column(0))
        return [
            (
                "r",
                np.linalg.qr(np.column_stack([np.ones(len(x)), x - origin]), mode="r"),
            )
        ]

    def merge_factors(left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return np.linalg.qr(np.vstack([left, right]), mode="r")

    r_factor = aggregate_batches(vectors, factorise_batch, merge_factors)["r"]
    if not np.isfinite(r_factor).all():
        raise InvalidDataError(
            "Variance inflation needs features without missing or infinite values"
        )
    return r_factor[:, 1:] + r_factor[:, :1] * origin, r_factor[1:, 1:]


def _compute_vif(factor: np.ndarray) -> Iterator[float | None]:
    norms = np.linalg.norm(factor, axis=0)
    normalised = factor / np.where(norms > 0, norms, 1.0)
    for index, response in enumerate(normalised.T):
        predictors = np.delete(normalised, index, axis=1)
        residual = (
            response
            - predictors @ np.linalg.lstsq(predictors, response, rcond=1e-11)[0]
        )
        rss = residual @ residual
        yield 1 / rss if rss * COLLINEAR_VIF >= 1 else None
