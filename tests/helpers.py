"""Helpers for building test tables and comparing results."""

import math
import uuid
from collections.abc import Callable
from contextlib import contextmanager
from datetime import datetime
from pathlib import Path

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark import SparkContext
from pyspark.sql import DataFrame, SparkSession


def to_pandas(df: DataFrame, *sort_columns: str) -> pd.DataFrame:
    table = df.toArrow().to_pandas()
    return (
        table.sort_values(list(sort_columns), ignore_index=True)
        if sort_columns
        else table
    )


def read_pandas(data_dir: str, name: str) -> pd.DataFrame:
    """Read a Parquet table into pandas, sorted by its first column."""
    table = pq.read_table(f"{data_dir}/{name}.parquet").to_pandas()
    return table.sort_values(table.columns[0], ignore_index=True)


def read_report_table(output_dir: Path, name: str) -> pd.DataFrame:
    """Read a table from the single report under ``output_dir``."""
    (table_path,) = output_dir.glob(f"*/{name}")
    return pd.read_parquet(table_path)


def make_table(spark: SparkSession, **columns) -> DataFrame:
    """Create a DataFrame with a zero-based ``row_id`` followed by the given columns."""
    n_rows = len(next(iter(columns.values())))
    return spark.createDataFrame(pa.table({"row_id": np.arange(n_rows), **columns}))


def collect_column(df: DataFrame, name: str) -> list:
    """Collect a column as a list, ordered by ``row_id``."""
    return df.toArrow().sort_by("row_id")[name].to_pylist()


@contextmanager
def session_settings(spark: SparkSession, settings: dict):
    original_settings = {key: spark.conf.get(key) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_settings.items():
            spark.conf.set(key, value)


def mock_core_count(monkeypatch, cores: int) -> None:
    """Patch ``defaultParallelism`` to simulate a cluster with the given number of cores."""
    monkeypatch.setattr(SparkContext, "defaultParallelism", cores)


def matrix_table(
    spark: SparkSession, x: np.ndarray, y: np.ndarray, partitions: int = 3
) -> DataFrame:
    """Create a DataFrame with ``row_id``, ``label`` and feature columns ``x0``, ``x1``, etc."""
    features = {f"x{index}": values for index, values in enumerate(x.T)}
    return make_table(spark, label=y, **features).repartition(partitions)


def run_sql(sql: str, data_dir: str) -> pa.Table:
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(
                f"CREATE VIEW {path.stem} AS SELECT * FROM read_parquet('{files}')"
            )
        return pa.table(connection.sql(sql))


def _to_sorted_rows(table: pa.Table) -> list[tuple]:
    """Return rows sorted by their non-float columns, so floating-point noise cannot affect the order."""
    key_indices = [
        index
        for index, field in enumerate(table.schema)
        if not pa.types.is_floating(field.type)
    ]
    rows = [
        tuple(
            value.timestamp() if isinstance(value, datetime) else value for value in row
        )
        for row in zip(*(values.to_pylist() for values in table.columns))
    ]
    return sorted(
        rows,
        key=lambda row: [(row[index] is None, row[index]) for index in key_indices],
    )


def _is_close(actual, expected, floor: float) -> bool:
    if isinstance(actual, float) and expected is not None:
        both_nan = math.isnan(actual) and math.isnan(expected)
        return both_nan or math.isclose(actual, expected, rel_tol=1e-8, abs_tol=floor)
    return actual == expected


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table, floor: float = 1e-9
) -> None:
    """Assert that columns and rows match, ignoring row order. Floats use ``rel_tol=1e-8`` and ``abs_tol=floor``."""
    actual, expected = (
        table.toArrow() if isinstance(table, DataFrame) else table
        for table in (actual, expected)
    )
    assert actual.column_names == expected.column_names
    assert len(actual) == len(expected)
    for row, expected_row in zip(_to_sorted_rows(actual), _to_sorted_rows(expected)):
        diffs = [
            (name, a, b)
            for name, a, b in zip(actual.column_names, row, expected_row)
            if not _is_close(a, b, floor)
        ]
        assert not diffs, f"{diffs} in {row[:4]}"


def count_input_rows(spark: SparkSession, job: Callable[[], object]) -> int:
    """Run ``job`` and return the total number of input records read across its stages."""
    sc = spark.sparkContext
    job_group = uuid.uuid4().hex
    sc.setJobGroup(job_group, "")
    try:
        job()
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    jvm_sc, tracker = sc._jsc.sc(), sc.statusTracker()
    jvm_sc.listenerBus().waitUntilEmpty()
    stages = {
        stage
        for job_id in tracker.getJobIdsForGroup(job_group)
        for stage in tracker.getJobInfo(job_id).stageIds
    }
    return sum(
        jvm_sc.statusStore().lastStageAttempt(stage).inputRecords() for stage in stages
    )


def physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()
