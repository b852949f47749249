"""Duplicate row detection."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from foldsmith.functions.columns import column, as_double_sql, quoted
from foldsmith.operators.grouping import with_group_aggregates
from foldsmith.runtime import materialise


def row_digests(frame: DataFrame, id_column: str) -> DataFrame:
    """Return ``(id, digest)``, where the digest is a SHA-256 hash of the full values of all other columns.

    Hashing means only 32 bytes per row are shuffled. Null equals NaN and 0 equals -0; all other values
    compare exactly.
    """
    fields = []
    for name, dtype in frame.dtypes:
        if dtype in ("double", "float"):
            fields.append(f"{as_double_sql(name)} + 0D")
        elif dtype.startswith("timestamp"):
            fields.append(f"{quoted(name)} - CAST('1970-01-01' AS {dtype})")
        elif name != id_column:
            fields.append(quoted(name))
    fields_sql = ", ".join(
        f"{field} AS `{index}`" for index, field in enumerate(fields)
    )
    return frame.select(
        column(id_column),
        F.expr(f"unhex(sha2(to_json(struct({fields_sql})), 256)) AS digest"),
    )


def _summarise_digests(digests: DataFrame) -> DataFrame:
    counts = digests.selectExpr(
        "count(*) AS n_rows", "count(*) - count(DISTINCT digest) AS n_duplicates"
    )
    return counts.selectExpr(
        "*", "try_divide(100D * n_duplicates, n_rows) AS pct_duplicates"
    )


def duplicate_summary(frame: DataFrame, id_column: str) -> DataFrame:
    """Return a single row with the count and percentage of duplicate rows, excluding first occurrences."""
    return _summarise_digests(row_digests(frame, id_column))


@dataclass(frozen=True)
class Duplicates:
    """A table's row digests, computed once and reused to list and count its duplicates."""

    digests: DataFrame
    id_column: str

    @classmethod
    def find(cls, frame: DataFrame, id_column: str) -> "Duplicates":
        return cls(materialise(row_digests(frame, id_column)), id_column)

    def repeated_rows(self) -> DataFrame:
        """Return the id, ``first_id`` and ``group_size`` of each row that duplicates a row with a lower id."""
        row_id = column(self.id_column)
        aggregates = {"first_id": (F.min, row_id), "group_size": (F.sum, F.lit(1))}
        grouped = with_group_aggregates(
            self.digests,
            ["digest"],
            self.id_column,
            aggregates,
            having="group_size > 1",
        )
        return grouped.where(row_id != F.col("first_id")).drop("digest")

    def summary(self) -> DataFrame:
        return _summarise_digests(self.digests)
