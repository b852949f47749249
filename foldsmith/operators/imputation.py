"""Missing value handling: drop mostly missing features and impute the rest."""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from foldsmith.functions.columns import (
    double_sql,
    numeric_columns,
    quoted,
    replace_columns,
    string_columns,
    text_sql,
)
from foldsmith.operators.encoding import Categories
from foldsmith.operators.quantiles import exact_medians
from foldsmith.operators.statistics import count_missing, summarise_columns
from foldsmith.runtime import run_concurrently, small_table
from foldsmith.stage import FittedStage, Roles, Stage

PLACEHOLDER = "Missing"
NUMBER_STRATEGIES = ("median", "mean", "zero")
STRING_STRATEGIES = ("mode", "constant")

# Pass as ``drop_above`` to drop only features whose values are all missing.
DROP_ONLY_EMPTY_THRESHOLD = math.nextafter(1.0, 0.0)


def compute_numeric_fills(
    frame: DataFrame, names: Sequence[str], strategy: str
) -> dict[str, float | None]:
    if strategy == "zero" or not names:
        return dict.fromkeys(names, 0.0)
    if strategy == "mean":
        return {
            name: summary.mean
            for name, summary in summarise_columns(frame, names, shape=False).items()
        }
    return exact_medians(frame, names)


def fill_numeric_columns(
    frame: DataFrame, fill_values: Mapping[str, float | None]
) -> DataFrame:
    """Cast the given columns to double and replace null and NaN with each column's fill value."""
    literals = {name: double_sql(value) for name, value in fill_values.items()}
    fill_exprs = {
        name: f"nanvl(coalesce(double({quoted(name)}), {sql}), {sql})"
        for name, sql in literals.items()
    }
    return replace_columns(frame, fill_exprs)


@dataclass(frozen=True)
class MissingValueStats:
    """A table's row count and the number of null or NaN values in each feature."""

    rows: int
    missing: dict[str, int]

    def share(self, name: str) -> float | None:
        return self.missing[name] / self.rows if self.rows else None

    def kept(self, drop_above: float) -> list[str]:
        return [
            name for name in self.missing if (self.share(name) or 0.0) <= drop_above
        ]


@dataclass(eq=False)
class ImputerModel(FittedStage):
    """Removes the ``dropped`` columns and imputes the remaining features. Numeric features are cast to double."""

    dropped: list[str]
    numbers: dict[str, float | None]
    strings: dict[str, str]

    def _transform(self, frame: DataFrame) -> DataFrame:
        string_exprs = {
            name: f"coalesce({quoted(name)}, {text_sql(value)})"
            for name, value in self.strings.items()
        }
        return replace_columns(
            fill_numeric_columns(frame.drop(*self.dropped), self.numbers), string_exprs
        )


@dataclass(eq=False)
class Imputer(Stage):
    """Determines which features to drop and computes fill values for the rest.

    A feature is dropped if its missing fraction is strictly above ``drop_above``. Numeric features are imputed
    with the exact ``median``, the ``mean`` or ``zero``; string features with the ``mode`` (smallest value on
    ties) or the ``constant`` "Missing". Every retained feature gets a fill value, since new data may have
    missing values where the training data had none. If only the training data will be transformed, set
    ``gaps_only`` to skip computing fill values for numeric columns with no missing values.
    """

    numbers: str = "median"
    strings: str = "mode"
    drop_above: float = 0.5
    gaps_only: bool = False

    def __post_init__(self) -> None:
        super().__post_init__()
        if (
            self.numbers not in NUMBER_STRATEGIES
            or self.strings not in STRING_STRATEGIES
        ):
            raise ValueError(
                f"Fill numbers by one of {NUMBER_STRATEGIES} and strings by one of {STRING_STRATEGIES}"
            )

    def _fit(self, frame: DataFrame) -> ImputerModel:
        model, _ = self._learn(
            frame, MissingValueStats(*count_missing(frame, self.roles.features(frame)))
        )
        return model

    def _learn(
        self, frame: DataFrame, stats: MissingValueStats
    ) -> tuple[ImputerModel, Categories]:
        retained = stats.kept(self.drop_above)
        numeric_cols = numeric_columns(frame, retained)
        cols_to_impute = [
            name for name in numeric_cols if stats.missing[name] or not self.gaps_only
        ]
        numeric_fills, categories = run_concurrently(
            frame.sparkSession,
            [
                lambda: compute_numeric_fills(frame, cols_to_impute, self.numbers),
                lambda: Categories(
                    frame, string_columns(frame, retained), self.roles.id
                ),
            ],
        )
        string_fills = {
            name: (
                PLACEHOLDER
                if self.strings == "constant" or vocabulary.mode is None
                else vocabulary.mode
            )
            for name, vocabulary in categories.vocabularies.items()
        }
        dropped = [name for name in stats.missing if name not in retained]
        return (
            ImputerModel(
                dropped,
                {name: numeric_fills.get(name) for name in numeric_cols},
                string_fills,
            ),
            categories,
        )


def fill_rules(frame: DataFrame, roles: Roles, drop_above: float = 0.5) -> DataFrame:
    """Report each feature's missing fraction, whether it would be dropped, and its median, mean or mode fill values."""
    stats = MissingValueStats(*count_missing(frame, roles.features(frame)))
    retained = stats.kept(drop_above)
    medians, means, categories = run_concurrently(
        frame.sparkSession,
        [
            lambda: compute_numeric_fills(
                frame, numeric_columns(frame, retained), "median"
            ),
            lambda: compute_numeric_fills(
                frame, numeric_columns(frame, retained), "mean"
            ),
            lambda: Categories(frame, string_columns(frame, retained), roles.id),
        ],
    )
    modes = {
        name: vocabulary.mode for name, vocabulary in categories.vocabularies.items()
    }
    rows = [
        (
            name,
            stats.share(name),
            name not in retained,
            medians.get(name),
            means.get(name),
            modes.get(name),
        )
        for name in stats.missing
    ]
    fill_ddl = "median_fill double, mean_fill double, mode_fill string"
    return small_table(
        frame.sparkSession,
        rows,
        f"feature string, missing_share double, dropped boolean, {fill_ddl}",
    )
