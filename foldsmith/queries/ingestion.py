"""Ingest raw CSV exports into typed tables."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from foldsmith.operators.grouping import union_all
from foldsmith.plans.ingest import ingest_csv, line_outcomes
from foldsmith.queries.datasets import FIRMS, HOMES, read_table
from foldsmith.runtime import (
    run_concurrently,
    get_shared_folder,
    repartition_small_scan,
)
from foldsmith.sources import csv_tables
from foldsmith.sources.csv_lines import CsvInput
from foldsmith.sources.csv_tables import Layout

_FIELDS = {
    field.type: field
    for field in (
        csv_tables.DECIMAL,
        csv_tables.INTEGER,
        csv_tables.FLAG,
        csv_tables.TEXT,
    )
}

FIRM_EXPORT = Layout(
    fields={"bankrupt": csv_tables.BINARY_LABEL}
    | {name: _FIELDS[dtype] for name, dtype in FIRMS.types.items()},
    target="bankrupt",
    drop=FIRMS.drop,
    name_infinities=True,
    strict_quotes=False,
    multiline=False,
)
HOME_EXPORT = Layout(
    fields={"price": csv_tables.POSITIVE_INTEGER}
    | {name: _FIELDS[dtype] for name, dtype in HOMES.types.items()},
    target="price",
    drop=HOMES.drop,
    multiline=False,
)


def _read_csv_lines(spark: SparkSession, data_dir: str, table: str) -> CsvInput:
    lines_df = read_table(spark, data_dir, table)
    return CsvInput(
        repartition_small_scan(lines_df, "line_id"), lines_df.where("line_no = 1")
    )


def ingest_firm_csv(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Ingest the company exports and return each line's status, with typed values if it is valid for modelling."""
    csv_input = _read_csv_lines(spark, data_dir, "firm_csv")
    return line_outcomes(
        ingest_csv(spark, csv_input, FIRM_EXPORT, output or get_shared_folder(spark))
    )


def ingest_home_csv(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Ingest the house-sale exports and return each line's status, with typed values if it is valid."""
    csv_input = _read_csv_lines(spark, data_dir, "home_csv")
    return line_outcomes(
        ingest_csv(spark, csv_input, HOME_EXPORT, output or get_shared_folder(spark))
    )


def infer_csv_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each column's type in both exports, which determines whether it is numeric or categorical."""

    def infer_types(source: str) -> DataFrame:
        return csv_tables.type_report(_read_csv_lines(spark, data_dir, source)).select(
            F.lit(source).alias("source"), "*"
        )

    return union_all(
        run_concurrently(
            spark, [partial(infer_types, source) for source in ("firm_csv", "home_csv")]
        )
    )


def csv_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse house-sale records with an inferred schema and return each record's status and, if parsable, its values."""
    csv_input = _read_csv_lines(spark, data_dir, "home_csv")
    return csv_tables.validate_records(
        csv_input, csv_tables.infer_layout(csv_input)
    ).select("line_id", "status", "record.*")
