"""Cross-validation and holdout splits. Folds are numbered from 1."""

from collections.abc import Iterator

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from foldsmith.functions.columns import column
from foldsmith.functions.draws import TRAINING_SEED, uniform
from foldsmith.operators.ordering import running_total_by_value, shuffled_rank

FOLDS = 5


def assign_shuffled_folds(
    frame: DataFrame,
    id_column: str,
    folds: int = FOLDS,
    seed: int = TRAINING_SEED,
    stratify_by: str | None = None,
    inner_folds: int | None = None,
) -> DataFrame:
    """Add a ``fold`` column by assigning randomly ordered rows round-robin, class by class if stratified.

    Fold sizes differ by at most 1, overall and within each class. The assignment depends only on the seed, the
    ids and the classes. If ``inner_folds`` is set, an ``inner`` column splits each fold again in the same way.
    """
    _validate_fold_count(folds)
    ranked = shuffled_rank(
        frame, id_column, seed, stratum=column(stratify_by) if stratify_by else None
    )
    if inner_folds:
        ranked = ranked.withColumn(
            "inner",
            F.expr(f"int((_rank DIV {folds} + _rank % {folds}) % {inner_folds}) + 1"),
        )
    return ranked.withColumn("fold", (F.col("_rank") % folds + 1).cast("int")).drop(
        "_rank"
    )


def assign_consecutive_folds(
    frame: DataFrame,
    id_column: str,
    folds: int = FOLDS,
    stratify_by: str | None = None,
    name: str = "fold",
) -> DataFrame:
    """Add a column that assigns rows to contiguous, equal-sized folds in id order, per class if stratified."""
    _validate_fold_count(folds)
    keys = [stratify_by] if stratify_by else []
    ranked = running_total_by_value(
        frame.withColumn("_row", F.lit(1)), keys, id_column, "_row"
    )
    fold = F.expr(f"int({folds} * (_row_running - 1) DIV _row_total) + 1")
    return ranked.withColumn(name, fold).drop("_row", "_row_running", "_row_total")


def held_out(
    id_column: str, fraction: float = 0.2, seed: int = TRAINING_SEED
) -> Column:
    """Return a predicate that selects a reproducible random sample of about ``fraction`` of the rows."""
    return uniform(seed, "holdout", column(id_column)) < fraction


def fold_splits(
    frame: DataFrame, folds: int = FOLDS
) -> Iterator[tuple[DataFrame, DataFrame]]:
    """Yield the ``(training, test)`` split for each fold of a DataFrame with a ``fold`` column."""
    for fold in range(1, folds + 1):
        yield frame.where(F.col("fold") != fold), frame.where(F.col("fold") == fold)


def _validate_fold_count(folds: int) -> None:
    if folds < 2:
        raise ValueError(f"Cross-validation needs at least 2 folds, not {folds}")
