"""Load any job's input from a DataFrame, CSV files with headers, Parquet files or a catalog table."""

import logging
import re
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from foldsmith.errors import InvalidDataError
from foldsmith.runtime import materialise_as_parquet
from foldsmith.sources.csv_lines import read_files
from foldsmith.sources.csv_tables import validate_records, infer_layout
from foldsmith.sources.reports import Report
from foldsmith.stage import Roles

logger = logging.getLogger(__name__)

Source = DataFrame | str

_CSV_FILE = re.compile(r"\.csv(\.\w+)?$", re.IGNORECASE)


def load(
    spark: SparkSession,
    source: Source,
    roles: Roles,
    drop: Sequence[str] = (),
    quarantine: str | None = None,
) -> DataFrame:
    """Load ``source`` as a DataFrame, removing the ``drop`` columns if present.

    CSV files are parsed once and materialised in the shared folder. Invalid records raise an error unless
    ``quarantine`` specifies a folder to write them to. If the id column is missing, ids are generated and the table
    is also materialised in the shared folder, so that they are stable across retries.
    """
    df = (
        source
        if isinstance(source, DataFrame)
        else _read(spark, source, roles.id, quarantine)
    )
    if roles.target not in df.columns:
        raise InvalidDataError(f"The table has no target column {roles.target!r}")
    df = df.drop(*drop)
    if roles.id in df.columns:
        return df
    return materialise_as_parquet(
        df.select(F.monotonically_increasing_id().alias(roles.id), "*")
    )


def _read(
    spark: SparkSession, source: str, id_column: str, quarantine: str | None
) -> DataFrame:
    if (
        "/" not in source
        and not _CSV_FILE.search(source)
        and not source.endswith(".parquet")
    ):
        return spark.table(source)
    if any(_CSV_FILE.search(name) for name in spark.read.text(source).inputFiles()):
        return _read_csv(spark, source, id_column, quarantine)
    return spark.read.parquet(source)


def _read_csv(
    spark: SparkSession, path: str, id_column: str, quarantine: str | None
) -> DataFrame:
    """Read and validate CSV files. If ``id_column`` is missing, add it with ids that follow the record order."""
    csv = read_files(spark, path)
    validated_df = validate_records(csv, infer_layout(csv))
    validated_df = materialise_as_parquet(
        validated_df.withColumn(
            "line_text", F.expr("IF(status = 'ok', NULL, line_text)")
        )
    )
    rejected_df = validated_df.where("status != 'ok'").selectExpr(
        "file_name", "line_no", "status AS reason", "line_text"
    )
    if n_rejected := rejected_df.count():
        file_name, line_no, reason, _ = rejected_df.orderBy(
            "file_name", "line_no"
        ).first()
        message = f"{n_rejected} CSV records cannot be read, first line {line_no} of {file_name} ({reason})"
        if quarantine is None:
            raise InvalidDataError(
                f"{message}; name a quarantine folder to go on without them"
            )
        report = Report(spark, quarantine, "rejected")
        report.write({"quarantine": rejected_df})
        logger.warning("%s; they are in %s", message, report.folder)
    id_cols = [] if id_column in csv.names else [F.col("line_id").alias(id_column)]
    return validated_df.where("status = 'ok'").select(*id_cols, "record.*")
