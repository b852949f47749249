"""Parse CSV records into typed tables, using a declared or inferred schema."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from foldsmith.functions.columns import filter_without_pushdown, quoted
from foldsmith.runtime import small_table
from foldsmith.sources.csv_lines import CsvInput


class Field(NamedTuple):
    """A column's SQL type and the regex its raw text must match, ignoring surrounding spaces."""

    type: str
    pattern: str | None = None

    def matches_sql(self, expr: str) -> str:
        return f"{expr} RLIKE '^ *(?:{self.pattern}) *$'"

    def value_sql(self, expr: str) -> str:
        """Build SQL that casts ``expr`` to this type, yielding null if it does not match or is out of range."""
        return (
            f"IF({self.matches_sql(expr)}, try_cast({expr} AS {self.type}), NULL)"
            if self.pattern
            else expr
        )


TEXT = Field("string")
DECIMAL = Field("double", "[+-]?(?:[0-9]++[.]?[0-9]*+|[.][0-9]++)(?:[eE][+-]?[0-9]++)?")
INFINITY = Field("double", "-?[iI][nN][fF]")
NUMBER = Field("double", f"{DECIMAL.pattern}|{INFINITY.pattern}")
INTEGER = Field("bigint", "[+-]?[0-9]++")
POSITIVE_INTEGER = Field("bigint", "[+]?0*+[1-9][0-9]*+")
FLAG = Field("int", "[0-9]++")
BINARY_LABEL = Field("int", "[01]")


@dataclass(frozen=True)
class Layout:
    """The schema and parsing options of a CSV export.

    Attributes:
        fields: Field types, keyed by output column name.
        target: Column that must have a valid value for a record to be accepted.
        drop: Columns to drop after validation, if present.
        name_infinities: Report infinite values under a separate ``infinite`` status.
        strict_quotes: When ``multiline`` is off, mark a record with an unclosed quote as malformed instead of
            treating the quote as literal text.
        multiline: Allow records to span multiple lines.
        by_name: Match fields to columns by name. Otherwise they are matched by position in the first file,
            regardless of the names in its header.
        key: Column whose value is retained even for rejected records.
    """

    fields: Mapping[str, Field]
    target: str | None = None
    drop: Sequence[str] = ()
    name_infinities: bool = False
    strict_quotes: bool = True
    multiline: bool = True
    by_name: bool = False
    key: str | None = None

    @property
    def kept(self) -> list[str]:
        return [name for name in self.fields if name not in self.drop]


def validate_records(csv: CsvInput, layout: Layout) -> DataFrame:
    """Return each record with a validation ``status`` and, if it is ``ok``, the parsed values in a ``record`` struct.

    Invalid records get the first matching status of ``malformed``, ``bad_target``, ``infinite`` and ``bad_number``.
    """
    field_types = list(layout.fields.values())
    array_cols = {
        field_type: f"values_{i}"
        for i, field_type in enumerate(dict.fromkeys([DECIMAL, *field_types]))
    }
    value_exprs = {
        name: f"get({array_cols[field_type]}, {field_types[:position].count(field_type)})"
        for position, (name, field_type) in enumerate(layout.fields.items())
    }
    n_parsed = " + ".join(
        f"size(array_compact({array_col}))" for array_col in array_cols.values()
    )
    has_overflow = (
        f"exists({array_cols[DECIMAL]}, value -> abs(value) <=> double('inf'))"
    )
    has_infinity = (
        f"{has_overflow} OR exists(fields, field -> {INFINITY.matches_sql('field')})"
    )
    status_sql = f"""
        CASE WHEN n_fields > {len(field_types)} OR ({layout.strict_quotes} AND open_quote) THEN 'malformed'
             WHEN {value_exprs[layout.target] if layout.target else 0} IS NULL THEN 'bad_target'
             WHEN {n_parsed} = size(array_compact(fields)) AND NOT {has_overflow} THEN 'ok'
             WHEN {layout.name_infinities} AND ({has_infinity}) THEN 'infinite'
             ELSE 'bad_number'
        END AS status
    """
    record_sql = ", ".join(
        f"{value_exprs[name]} AS {quoted(name)}" for name in layout.kept
    )
    key_exprs = [f"{value_exprs[layout.key]} AS key"] if layout.key else []
    return (
        csv.records(list(layout.fields) if layout.by_name else None)
        .selectExpr(
            "*",
            *(
                f"{_parse_fields_sql(field_type, field_types)} AS {array_col}"
                for field_type, array_col in array_cols.items()
            ),
        )
        .selectExpr("*", status_sql)
        .selectExpr(
            *csv.lines.columns,
            "status",
            *key_exprs,
            f"IF(status = 'ok', struct({record_sql}), NULL) AS record",
        )
    )


def _parse_fields_sql(field_type: Field, field_types: Sequence[Field]) -> str:
    """Build SQL that parses the fields of one type into an array, in column order, skipping all other fields.

    Using one expression per type rather than per column keeps the generated code small for any number of columns.
    """
    positions = ", ".join(
        str(position)
        for position, col_type in enumerate(field_types)
        if col_type == field_type
    )
    return f"transform(CAST(array({positions}) AS ARRAY<INT>), position -> {field_type.value_sql('get(fields, position)')})"


class ColumnType(NamedTuple):
    """The inferred type of one CSV column, with its missing and non-numeric value counts from a full scan."""

    position: int
    column_name: str
    inferred_type: str
    n_missing: int
    n_text: int


def infer_types(csv: CsvInput) -> list[ColumnType]:
    """Infer column types: ``string`` if any value is non-numeric, ``bigint`` if all are integers, else ``double``.

    Malformed records are ignored, because their fields cannot be reliably mapped to columns.
    """
    names = csv.names
    padded_fields = f"slice(concat(fields, array_repeat(string(NULL), {len(names)})), 1, {len(names)})"
    is_numeric = f"{DECIMAL.matches_sql('field')} OR {INFINITY.matches_sql('field')}"
    stats_df = (
        filter_without_pushdown(
            csv.records(), F.expr(f"NOT open_quote AND n_fields <= {len(names)}")
        )
        .selectExpr(f"posexplode({padded_fields}) AS (position, field)")
        .groupBy("position")
        .agg(
            F.expr("count_if(field IS NULL)"),
            F.expr(f"count_if(NOT ({is_numeric}))"),
            F.expr(f"bool_and(coalesce({INTEGER.matches_sql('field')}, false))"),
        )
    )
    stats_by_position = {row[0]: row[1:] for row in stats_df.collect()}
    column_types = []
    for position, name in enumerate(names):
        n_missing, n_text, all_integers = stats_by_position.get(position, (0, 0, True))
        inferred_type = "string" if n_text else "bigint" if all_integers else "double"
        column_types.append(
            ColumnType(position + 1, name, inferred_type, n_missing, n_text)
        )
    return column_types


def type_report(csv: CsvInput) -> DataFrame:
    """Return the result of :func:`infer_types` as a DataFrame."""
    schema = "position int, column_name string, inferred_type string, n_missing bigint, n_text bigint"
    return small_table(csv.lines.sparkSession, infer_types(csv), schema)


def infer_layout(csv: CsvInput) -> Layout:
    """Build a layout from the header and inferred types. Integers that overflow 64 bits get status ``bad_number``."""
    if len(set(csv.names)) < len(csv.names):
        raise InvalidDataError(f"The CSV header names a column twice: {csv.names}")
    field_types = {
        field_type.type: field_type for field_type in (TEXT, INTEGER, NUMBER)
    }
    return Layout(
        {
            column.column_name: field_types[column.inferred_type]
            for column in infer_types(csv)
        }
    )
