"""Cross-validation of a separate least-squares model per group, in a single job.

Groups are split into chunks of bounded size. Each chunk emits only its per-fold moments, a group's models are fitted
from the merged moments, and the coefficients are replicated to each chunk. This keeps skewed groups and
high-cardinality group keys from overloading a single task or the driver.
"""

import pickle
from collections.abc import Iterator, Sequence
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from foldsmith.evaluation.regression import error_metrics
from foldsmith.functions.columns import column, stable_stddev_pop, vector_column
from foldsmith.functions.draws import TRAINING_SEED
from foldsmith.learning.moments import Moments, merge_moments, compute_moments
from foldsmith.operators.batches import to_arrow, to_matrix
from foldsmith.operators.folds import FOLDS
from foldsmith.operators.grouping import null_safe_join
from foldsmith.operators.ordering import shuffled_rank
from foldsmith.plans.prepare import clean_table
from foldsmith.runtime import materialise
from foldsmith.sources.reports import Report
from foldsmith.sources.tables import Source, load
from foldsmith.stage import Roles

CHUNK_ROWS = 100_000
MIN_VARIANCE = 1e-8
METRICS = ("rmse", "mae", "r2")

_MODEL_SCHEMA = (
    "_group string, n_rows bigint, error string, weights array<array<double>>"
)


def run_group_experiments(
    spark: SparkSession,
    source: Source,
    roles: Roles,
    group_column: str,
    output_path: str,
    drop: Sequence[str] = (),
    log_target: bool = False,
    n_folds: int = FOLDS,
    seed: int = TRAINING_SEED,
) -> Report:
    """Clean the full table, then cross-validate per raw value of ``group_column``. Nulls form their own group.

    ``groups`` contains each group's status. Groups with fewer rows than folds or with infinite values are marked as
    failed without affecting the others. ``predictions`` contains each row's fold, held-out prediction and group mean
    ``rmse``. ``fold_metrics`` and ``metric_summary`` contain the metrics, on the scale of the modelled target.
    """
    raw_df = load(spark, source, roles, drop).withColumn(
        "_group", column(group_column).cast("string")
    )
    cleaned = clean_table(
        spark,
        raw_df,
        Roles(roles.target, roles.id, (*roles.ignored, "_group")),
        (),
        log_target,
    )
    values = vector_column([*cleaned.features, roles.target]).alias("values")
    ranked = shuffled_rank(
        cleaned.table.select("_group", column(roles.id).alias("id"), values),
        "id",
        seed,
        ["_group"],
    )
    df = materialise(
        ranked.selectExpr(
            "*",
            f"int(_rank % {n_folds}) + 1 AS fold",
            f"_rank DIV {CHUNK_ROWS} AS slab",
        )
    )

    def fit_group(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield _fit_group_models(batches, n_folds)

    moments_df = df.groupBy("_group", "slab").applyInArrow(
        _fold_moments, "_group string, moments binary"
    )
    models = materialise(
        moments_df.groupBy("_group").applyInArrow(fit_group, _MODEL_SCHEMA)
    )
    models = models.withColumn("status", F.expr("IF(error IS NULL, 'ok', 'failed')"))
    terms_sql = "zip_with(array_append(slice(values, 1, size(values) - 1), 1D), weights[fold - 1], (x, w) -> x * w)"
    scored_df = materialise(
        _join_groups_by_chunk(df, models).selectExpr(
            *(
                "id",
                "_group",
                "slab",
                "status",
                "IF(error IS NULL, fold, NULL) AS fold",
            ),
            "element_at(values, -1) AS actual",
            f"aggregate({terms_sql}, 0D, (total, term) -> total + term) AS predicted",
        )
    )
    metrics = materialise(
        error_metrics(scored_df.where("status = 'ok'"), ["_group", "fold"])
    )
    long_df = metrics.unpivot(["_group"], list(METRICS), "metric", "value")
    summary = long_df.groupBy("_group", "metric").agg(
        F.avg("value").alias("mean"), stable_stddev_pop("value").alias("std")
    )
    stats_df = metrics.select("_group", "rmse").unionByName(
        models.select("_group", "n_rows"), allowMissingColumns=True
    )
    stats_df = stats_df.groupBy("_group").agg(
        F.avg("rmse").alias("rmse"), F.max("n_rows").alias("n_rows")
    )

    report = Report(spark, output_path, "group-experiments")
    tables = {
        "groups": models.drop("weights"),
        "predictions": _join_groups_by_chunk(scored_df, stats_df).drop(
            "slab", "n_rows"
        ),
        "fold_metrics": metrics,
        "metric_summary": summary,
    }
    report.write(
        {
            name: table.withColumnRenamed("_group", "group")
            for name, table in tables.items()
        }
    )
    return report


def _join_groups_by_chunk(df: DataFrame, groups_df: DataFrame) -> DataFrame:
    replicated_df = groups_df.selectExpr(
        "*", f"explode(sequence(0, (n_rows - 1) DIV {CHUNK_ROWS})) AS slab"
    )
    return null_safe_join(df, replicated_df, ["_group", "slab"])


def _fold_moments(slab: pa.Table) -> pa.Table:
    slab = slab.sort_by("id")
    values = to_matrix(slab["values"])
    fold_ids = slab["fold"].to_numpy()
    with np.errstate(invalid="ignore"):
        moments = {
            fold: compute_moments(values[fold_ids == fold])
            for fold in np.unique(fold_ids).tolist()
        }
    return pa.table({"_group": slab["_group"][:1], "moments": [pickle.dumps(moments)]})


def _fit_group_models(
    batches: Iterator[pa.RecordBatch], n_folds: int
) -> pa.RecordBatch:
    totals = {}
    for batch in batches:
        group = batch["_group"][:1]
        for serialised in batch["moments"]:
            for fold, moments in pickle.loads(serialised.as_buffer()).items():
                totals[fold] = (
                    merge_moments(totals[fold], moments) if fold in totals else moments
                )
    group_moments = Moments(*reduce(merge_moments, totals.values()))
    error = None
    weights = pa.nulls(1, pa.list_(pa.list_(pa.float64())))
    if group_moments.n < n_folds:
        error = f"{group_moments.n} rows cannot be split into {n_folds} folds"
    elif not np.isfinite(group_moments.scatter).all():
        error = "The group has infinite values"
    else:
        train_moments = (
            reduce(merge_moments, (totals[k] for k in totals if k != fold))
            for fold in sorted(totals)
        )
        fold_weights = np.array(
            [_least_squares(Moments(*moments)) for moments in train_moments]
        )
        weights = pa.ListArray.from_arrays([0, n_folds], to_arrow(fold_weights))
    data = {
        "_group": group,
        "n_rows": [group_moments.n],
        "error": pa.array([error], pa.string()),
        "weights": weights,
    }
    return pa.record_batch(data)


def _least_squares(moments: Moments) -> np.ndarray:
    """Return coefficients and intercept, fitted on standardised features with near-zero-variance components dropped."""
    std_devs = np.sqrt(moments.covariance.diagonal()[:-1])
    scale_factors = np.divide(
        1, std_devs, out=np.zeros_like(std_devs), where=std_devs > 0
    )
    variances, components = np.linalg.eigh(
        moments.covariance[:-1, :-1] * np.outer(scale_factors, scale_factors)
    )
    has_variance = variances >= MIN_VARIANCE
    components = components[:, has_variance] * scale_factors[:, None]
    coefficients = components @ (
        moments.covariance[-1, :-1] @ components / variances[has_variance]
    )
    return np.append(coefficients, moments.mean[-1] - moments.mean[:-1] @ coefficients)
