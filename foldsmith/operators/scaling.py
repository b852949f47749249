"""Feature standardisation using the mean and population standard deviation."""

from dataclasses import dataclass

from pyspark.sql import DataFrame

from foldsmith.functions.columns import (
    double_sql,
    add_projection_barrier,
    as_double_sql,
    quoted,
    replace_columns,
)
from foldsmith.operators.statistics import Summary, summarise_columns
from foldsmith.stage import FittedStage, Stage


@dataclass(eq=False)
class StandardiserModel(FittedStage):
    """Scales each feature to ``(value - mean) / std``. Missing values are preserved; constant features use std = 1."""

    summaries: dict[str, Summary]

    def _transform(self, df: DataFrame) -> DataFrame:
        def build_scaling_sql(name: str, summary: Summary) -> str:
            value = as_double_sql(name) if df.schema[name].nullable else quoted(name)
            return f"({value} - {double_sql(summary.mean)}) * {double_sql(1 / (summary.population_std or 1))}"

        expressions = {
            name: build_scaling_sql(name, summary)
            for name, summary in self.summaries.items()
        }
        return replace_columns(add_projection_barrier(df), expressions)


@dataclass(eq=False)
class Standardiser(Stage):
    """Fits each numeric feature's mean and population standard deviation (MLlib's scaler uses the sample form)."""

    def _fit(self, df: DataFrame) -> StandardiserModel:
        return StandardiserModel(
            summarise_columns(df, self.roles.numeric(df), shape=False)
        )
