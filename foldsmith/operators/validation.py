"""Data quality checks for model input tables and rows."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from foldsmith.errors import EmptySelectionError, InvalidDataError
from foldsmith.functions.columns import column, name_at, vector_column
from foldsmith.operators.statistics import count_missing
from foldsmith.runtime import small_table

MAX_REPORTED_FEATURES = 5


def null_report(
    df: DataFrame,
    features: Sequence[str],
    target: str | None = None,
    *,
    strict: bool = False,
    allow_nulls: bool = False,
) -> DataFrame:
    """Count null and NaN values per feature and flag the first ``MAX_REPORTED_FEATURES`` failures as ``named``.

    With ``strict``, any failure raises an error listing the flagged features. With ``allow_nulls``, all features
    pass. Missing values in ``target`` always raise an error.
    """
    _, missing_counts = count_missing(df, [*features, target] if target else features)
    if target:
        require_complete_target(target, missing_counts[target])
    failing = [] if allow_nulls else [name for name in features if missing_counts[name]]
    reported = failing[:MAX_REPORTED_FEATURES]
    if strict and failing:
        suffix = (
            f" and {len(failing) - len(reported)} more"
            if len(failing) > len(reported)
            else ""
        )
        raise InvalidDataError(f"Missing values in features {reported}{suffix}")
    rows = [
        (name, missing_counts[name], name not in failing, name in reported)
        for name in features
    ]
    return small_table(
        df.sparkSession,
        rows,
        "feature string, n_missing bigint, passed boolean, named boolean",
    )


def require_complete_target(target: str, n_missing: int) -> None:
    if n_missing:
        raise InvalidDataError(f"Target {target!r} is missing in {n_missing} rows")


def require_features(features: Sequence[str]) -> None:
    if not features:
        raise EmptySelectionError(
            "There are no features to work on; if a selector ran, it kept none"
        )


def require_rows(df: DataFrame) -> None:
    if df.isEmpty():
        raise InvalidDataError("The table has no rows")


def has_infinity(features: Sequence[str]) -> Column:
    """Return a non-null boolean column that is true where any feature is positive or negative infinity."""
    infinities = F.expr("array(double('inf'), double('-inf'))")
    return F.coalesce(
        F.arrays_overlap(vector_column(features), infinities), F.lit(False)
    )


def find_invalid_rows(
    df: DataFrame, features: Sequence[str], id_column: str, *, strict: bool = False
) -> DataFrame:
    """Return rows with missing or infinite features, with the failure reason and the first feature it applies to.

    Raises an error if there are no rows or no features. With ``strict``, also raises if any row is invalid.
    """
    require_features(features)
    require_rows(df)
    error_code_sql = "CASE WHEN x IS NULL OR isnan(x) THEN 1 WHEN abs(x) = double('inf') THEN 2 ELSE 0 END"
    invalid_df = (
        df.select(
            column(id_column).alias("id"), vector_column(features).alias("values")
        )
        .where("exists(values, x -> x IS NULL OR abs(x) >= double('inf'))")
        .selectExpr("id", f"transform(values, x -> {error_code_sql}) AS faults")
        .selectExpr(
            "id",
            "size(faults) - size(array_remove(faults, 1)) AS n_missing",
            "size(faults) - size(array_remove(faults, 2)) AS n_infinite",
            "array_position(faults, IF(array_contains(faults, 1), 1, 2)) - 1 AS position",
        )
        .select(
            F.col("id").alias(id_column),
            "n_missing",
            "n_infinite",
            F.expr("IF(n_missing > 0, 'missing', 'infinite') AS reason"),
            name_at(features).alias("first_feature"),
        )
    )
    if strict and (example := invalid_df.first()):
        raise InvalidDataError(
            f"Feature {example.first_feature!r} is {example.reason} in row {example[0]}"
        )
    return invalid_df
