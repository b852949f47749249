"""Expression helpers for wide tables whose column names may contain spaces, dots or backticks.

Per-feature expressions are written as SQL strings: one ``selectExpr`` over hundreds of columns is much
faster to build than the equivalent tree of ``Column`` objects.
"""

import json
import math
from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType, StringType


def quoted(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def column(name: str) -> Column:
    return F.col(quoted(name))


def numeric_columns(df: DataFrame, names: Iterable[str]) -> list[str]:
    return [name for name in names if isinstance(df.schema[name].dataType, NumericType)]


def string_columns(df: DataFrame, names: Iterable[str]) -> list[str]:
    return [name for name in names if isinstance(df.schema[name].dataType, StringType)]


def double_sql(value: float | None) -> str:
    """Return a SQL double literal that round-trips ``value`` exactly. None and NaN become null."""
    if value is None or math.isnan(value):
        return "CAST(NULL AS DOUBLE)"
    return (
        f"({float(value)!r}D)" if math.isfinite(value) else f"CAST('{value}' AS DOUBLE)"
    )


def text_sql(value: str) -> str:
    """Return a SQL string literal, hex-encoded so that no characters need escaping."""
    return f"CAST(X'{value.encode().hex()}' AS STRING)"


def as_double_sql(name: str) -> str:
    """Return SQL that casts the column to double and replaces NaN with null."""
    return f"nanvl(CAST({quoted(name)} AS DOUBLE), NULL)"


def nan_to_null_sql(df: DataFrame, name: str) -> str:
    """Return SQL that reads a floating-point column as double with NaN as null; other types are unchanged."""
    is_floating = df.schema[name].dataType.typeName() in ("double", "float")
    return as_double_sql(name) if is_floating else quoted(name)


def vector_sql(names: Sequence[str]) -> str:
    """Return SQL that assembles the named columns into one ``array<double>``."""
    return (
        f"array({', '.join(f'CAST({quoted(name)} AS DOUBLE)' for name in names)})"
        if names
        else array_literal_sql(())
    )


def vector_column(names: Sequence[str]) -> Column:
    return F.expr(vector_sql(names))


def replace_columns(df: DataFrame, expressions: Mapping[str, str]) -> DataFrame:
    """Replace columns with SQL expressions, preserving column names and order."""
    replacements = {
        name: f"{sql} AS {quoted(name)}" for name, sql in expressions.items()
    }
    return df.selectExpr(*(replacements.get(name, quoted(name)) for name in df.columns))


def filter_without_pushdown(df: DataFrame, condition: Column) -> DataFrame:
    """Filter with a generator to prevent predicate pushdown, for conditions over many derived columns.

    If pushed down, such a predicate would recompute every derived column it references, and the constraints
    that Catalyst infers from it would double with each column.
    """
    return df.withColumn(
        "_kept", F.explode(F.when(condition, F.array(F.lit(True))))
    ).drop("_kept")


def add_projection_barrier(df: DataFrame) -> DataFrame:
    """Add a no-op step that prevents Catalyst from collapsing adjacent projections.

    Two wide projections in one generated method exceed the JVM's size limit for JIT compilation, and run several
    times slower than they do separately.
    """
    return filter_without_pushdown(df, F.lit(True))


def unpack_array_sql(array_column: str, names: Sequence[str]) -> list[str]:
    """Return SQL expressions that unpack an array column into one named column per element."""
    return [
        f"{quoted(array_column)}[{index}] AS {quoted(name)}"
        for index, name in enumerate(names)
    ]


def melt(df: DataFrame, names: Sequence[str], *id_columns: Column) -> DataFrame:
    """Unpivot the named columns into ``(position, value)`` rows, dropping null and NaN values.

    Grouping the result by ``position`` profiles any number of columns in one scan with one small aggregate.
    """
    long_df = df.select(
        *id_columns, F.posexplode(vector_column(names)).alias("position", "value")
    )
    return long_df.where("value IS NOT NULL AND NOT isnan(value)")


def array_literal_sql(values: Iterable[float | None]) -> str:
    """Return SQL for an ``array<double>`` literal."""
    return f"CAST(array({', '.join(map(double_sql, values))}) AS ARRAY<DOUBLE>)"


def number_at(values: Iterable[float | None], index: str = "position") -> Column:
    """Look up a per-feature number by position."""
    return F.expr(f"{array_literal_sql(values)}[{index}]")


def name_at(names: Iterable[str], index: str = "position") -> Column:
    """Look up a feature's name by position."""
    return F.expr(
        f"CAST(array({', '.join(map(text_sql, names))}) AS ARRAY<STRING>)[{index}]"
    )


def matrix_literal(rows: Iterable[Iterable[float]]) -> Column:
    """Return a constant ``array<array<double>>`` column."""
    return F.from_json(
        F.lit(json.dumps([list(map(float, row)) for row in rows])),
        "array<array<double>>",
    )


def ratio_or_zero(numerator: Column, denominator: Column) -> Column:
    return F.coalesce(F.try_divide(numerator, denominator), F.lit(0.0))


def stable_stddev_pop(value: Column | str) -> Column:
    """Compute the population standard deviation, returning exactly 0 when all values are equal."""
    return F.when(F.min(value) == F.max(value), 0.0).otherwise(F.stddev_pop(value))


def significant(value: Column | str, digits: int) -> Column:
    """Round ``value`` to ``digits`` significant digits so that floating-point noise cannot reorder a ranking."""
    return F.format_string(f"%.{digits - 1}e", value).try_cast("double")


def place(*order_by: Column | str) -> Column:
    """Rank features or feature pairs from 1. Uses one partition, so avoid it on tables that grow with the row count."""
    return F.row_number().over(Window.orderBy(*order_by))
