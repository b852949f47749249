"""Rank-based significance tests for comparing models.

The input has one ``value`` per ``model`` and block, where a block is the unit on which models are paired, such
as a fold. ``keys`` are the grouping columns that identify each comparison.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from foldsmith.functions.tails import chi_square_upper, normal_two_sided, p_value
from foldsmith.operators.ordering import running_total_by_value
from foldsmith.runtime import materialise

SIGNIFICANCE_LEVEL = 0.05

# Differences are rounded to this many decimals so that floating-point noise does not break ties.
DECIMALS = 12


def paired_differences(
    scores: DataFrame, keys: Sequence[str], block_keys: Sequence[str], value_column: str
) -> DataFrame:
    """Compute ``model_a``'s value minus ``model_b``'s in each shared block. Expects one row per model and block."""
    return (
        scores.groupBy(*keys, *block_keys)
        .agg(
            F.sort_array(
                F.collect_list(F.struct("model", F.col(value_column).alias("value")))
            ).alias("models")
        )
        .selectExpr(*keys, "models", "posexplode(models) AS (position, a)")
        .selectExpr(
            *keys, "a", "explode(slice(models, position + 2, size(models))) AS b"
        )
        .selectExpr(
            *keys,
            "a.model AS model_a",
            "b.model AS model_b",
            "a.value - b.value AS difference",
        )
    )


def _winner_expr() -> Column:
    return F.when(
        F.col("p_value") < SIGNIFICANCE_LEVEL,
        F.expr("IF(mean_diff > 0, model_a, model_b)"),
    )


def exact_signed_rank_test(differences: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Run the Wilcoxon signed-rank test with an exact p-value, for comparisons over a few blocks such as folds.

    Zero differences are dropped and ties get their average rank. Doubled ranks are integers, so the
    distribution of the rank sum is built up one rank at a time as an array indexed by that sum.
    """
    pair_keys = [*keys, "model_a", "model_b"]
    doubled_rank_sql = "size(filter(d, y -> abs(y) < abs(x))) + size(filter(d, y -> abs(y) <= abs(x))) + 1"
    rank_sum_template = (
        "aggregate(zip_with(d, ranks, (x, r) -> IF(x {} 0, r, 0)), 0, (s, r) -> s + r)"
    )
    add_rank_sql = "zip_with(p, concat(array_repeat(0D, r), p), (stay, move) -> (coalesce(stay, 0D) + move) / 2)"
    lower_tail_sql = (
        f"slice(aggregate(ranks, array(1D), (p, r) -> {add_rank_sql}), 1, smaller + 1)"
    )
    return (
        differences.groupBy(*pair_keys)
        .agg(
            F.count("*").cast("int").alias("n_blocks"),
            F.round(F.avg("difference"), DECIMALS).alias("mean_diff"),
            F.expr(f"collect_list(nullif(round(difference, {DECIMALS}), 0D)) AS d"),
        )
        .selectExpr("*", f"transform(d, x -> {doubled_rank_sql}) AS ranks")
        .selectExpr(
            "*",
            f"least({rank_sum_template.format('>')}, {rank_sum_template.format('<')}) AS smaller",
        )
        .selectExpr(
            *pair_keys,
            "n_blocks",
            "mean_diff",
            "smaller / 2 AS statistic",
            f"least(1D, 2 * aggregate({lower_tail_sql}, 0D, (s, p) -> s + p)) AS p_value",
        )
        .withColumn("winner", _winner_expr())
    )


def approx_signed_rank_test(
    differences: DataFrame, keys: Sequence[str] = ()
) -> DataFrame:
    """Run the Wilcoxon signed-rank test with the tie-corrected normal approximation, for any number of blocks.

    Equal absolute differences are aggregated before ranking, and the ranking is partitioned by value range.
    """
    pair_keys = [*keys, "model_a", "model_b"]
    tie_counts = (
        differences.withColumn("difference", F.round("difference", DECIMALS))
        .groupBy(*pair_keys, F.abs("difference").alias("size"))
        .agg(
            F.count("*").alias("n"),
            F.expr("count_if(difference > 0) AS up"),
            F.expr("count_if(difference < 0) AS down"),
        )
        .selectExpr("*", "up + down AS t")
    )
    totals = (
        running_total_by_value(materialise(tie_counts), pair_keys, "size", "t")
        .selectExpr("*", "t_running - (t - 1) / 2 AS mean_rank")
        .groupBy(*pair_keys)
        .agg(
            F.sum("n").alias("n_blocks"),
            F.expr(f"round(sum(size * (up - down)) / sum(n), {DECIMALS}) AS mean_diff"),
            F.expr(
                "IF(sum(t) > 0, least(sum(up * mean_rank), sum(down * mean_rank)), NULL) AS statistic"
            ),
            F.expr("double(sum(t)) AS m"),
            F.expr("sum(pow(t, 3) - t) AS tied"),
        )
    )
    z_score_sql = "try_divide(statistic - m * (m + 1) / 4, sqrt(m * (m + 1) * (2 * m + 1) / 24 - tied / 48)) AS z"
    return (
        totals.selectExpr(*pair_keys, "n_blocks", "mean_diff", "statistic", z_score_sql)
        .withColumn("p_value", p_value(normal_two_sided, F.col("z")))
        .withColumn("winner", _winner_expr())
    )


def friedman(
    scores: DataFrame, keys: Sequence[str], block_keys: Sequence[str], value_column: str
) -> DataFrame:
    """Run the tie-corrected Friedman test across three or more models, using only blocks that contain every model.

    Rank sums are grouped by block size, so incomplete blocks can be filtered out after the aggregation and no
    single task has to process all the blocks.
    """
    block_window = Window.partitionBy(*keys, *block_keys).orderBy(value_column)
    ranked = scores.withColumns(
        {
            "k": F.count("*").over(
                block_window.rowsBetween(
                    Window.unboundedPreceding, Window.unboundedFollowing
                )
            ),
            "t": F.count("*").over(
                block_window.rangeBetween(Window.currentRow, Window.currentRow)
            ),
            "lowest_rank": F.rank().over(block_window),
        }
    )
    per_model = ranked.groupBy(*keys, "k", "model").agg(
        F.count("*").alias("n"),
        F.expr("sum(lowest_rank + (t - 1) / 2 - (k + 1) / 2) AS excess"),
        F.expr("sum(t * t - 1) AS tied"),
    )
    statistic_sql = "try_divide(12 * (k - 1) * sum(excess * excess), max(n) * k * (k * k - 1) - sum(tied))"
    return (
        per_model.withColumn(
            "n_models", F.size(F.collect_set("model").over(Window.partitionBy(*keys)))
        )
        .where("k = n_models AND k >= 3")
        .groupBy(*keys, "k")
        .agg(
            F.max("n").alias("n_blocks"),
            F.expr(f"round({statistic_sql}, 9) AS statistic"),
        )
        .select(*keys, F.expr("int(k) AS n_models"), "n_blocks", "statistic")
        .withColumn(
            "p_value",
            p_value(chi_square_upper, F.col("statistic"), F.col("n_models") - 1),
        )
        .withColumn(
            "significant",
            F.coalesce(F.col("p_value") < SIGNIFICANCE_LEVEL, F.lit(False)),
        )
    )
