"""Command-line interface: ``python -m foldsmith JOB INPUT OUTPUT --target COLUMN``."""

import argparse
import logging
from collections.abc import Sequence

from pyspark.sql import SparkSession

from foldsmith.errors import InvalidDataError
from foldsmith.functions.draws import TRAINING_SEED
from foldsmith.learning.svm import KERNELS
from foldsmith.operators.folds import FOLDS
from foldsmith.operators.outliers import Z_THRESHOLD
from foldsmith.operators.oversampling import Smote
from foldsmith.plans.diagnostics import diagnose
from foldsmith.plans.experiment import Experiment
from foldsmith.plans.experiment_run import run_experiment
from foldsmith.plans.prepare import prepare_table
from foldsmith.plans.profiling import deep_profile, quick_profile
from foldsmith.runtime import SESSION_SETTINGS
from foldsmith.sources.reports import Report
from foldsmith.sources.tables import load
from foldsmith.stage import Roles
from foldsmith.tasks import ALL, MODELS


def _build_parser() -> argparse.ArgumentParser:
    table_args = argparse.ArgumentParser(add_help=False)
    table_args.add_argument(
        "input", help="headed CSV files, Parquet files or a catalog table"
    )
    table_args.add_argument(
        "output",
        help="the folder in which the run makes a time-stamped folder of its own",
    )
    table_args.add_argument("--target", required=True, help="the column to predict")
    table_args.add_argument(
        "--id",
        default="row_id",
        help="a unique integer column; added if the input lacks it",
    )
    table_args.add_argument(
        "--drop",
        nargs="*",
        default=[],
        metavar="COLUMN",
        help="columns to leave out, if present",
    )
    table_args.add_argument(
        "--quarantine",
        action="store_true",
        help="set unreadable CSV records aside and go on",
    )
    task_args = argparse.ArgumentParser(add_help=False)
    task_args.add_argument("--task", required=True, choices=list(MODELS))

    parser = argparse.ArgumentParser(prog="foldsmith")
    subparsers = parser.add_subparsers(dest="job", required=True)
    subparsers.add_parser(
        "profile", parents=[table_args, task_args], help="a first look at a table"
    )
    subparsers.add_parser(
        "audit", parents=[table_args], help="a full audit of a classification table"
    )
    subparsers.add_parser(
        "diagnose",
        parents=[table_args],
        help="train three classifiers and diagnose their predictions",
    )

    prepare = subparsers.add_parser(
        "prepare", parents=[table_args], help="write a numeric, gap-free table"
    )
    prepare.add_argument("--log-target", action="store_true")
    prepare.add_argument(
        "--remove-outliers", action=argparse.BooleanOptionalAction, default=True
    )
    prepare.add_argument("--z-threshold", type=float, default=Z_THRESHOLD)
    prepare.add_argument("--scale", action=argparse.BooleanOptionalAction, default=True)
    prepare.add_argument(
        "--balance",
        action="store_true",
        help="add synthetic rows until the classes are equal",
    )

    experiment = subparsers.add_parser(
        "experiment",
        parents=[table_args, task_args],
        help="cross-validate models and selectors",
    )
    experiment.add_argument("--model", default=ALL)
    experiment.add_argument("--selector", default=ALL)
    experiment.add_argument(
        "--kernel",
        default=KERNELS[0],
        choices=KERNELS,
        help="of the support vector classifier",
    )
    experiment.add_argument("--log-target", action="store_true")
    experiment.add_argument("--folds", type=int, default=FOLDS)
    experiment.add_argument("--seed", type=int, default=TRAINING_SEED)
    return parser


def _run_job(
    spark: SparkSession, args: argparse.Namespace, experiment: Experiment | None
) -> tuple[Report, str]:
    """Run the selected job and return its report and the name of the report's summary table."""
    roles = Roles(args.target, args.id)
    df = load(
        spark, args.input, roles, args.drop, args.output if args.quarantine else None
    )
    if args.job == "profile":
        return quick_profile(spark, df, roles, args.task, args.output), "findings"
    if args.job == "audit":
        return deep_profile(spark, df, roles, args.output), "findings"
    if args.job == "diagnose":
        return diagnose(spark, df, roles, args.output), "summary"
    if args.job == "experiment":
        return run_experiment(spark, df, roles, experiment, args.output), "cells"
    prepared = prepare_table(
        spark,
        df,
        roles,
        log_target=args.log_target,
        remove_outliers=args.remove_outliers,
        z_threshold=args.z_threshold,
        scale=args.scale,
        balance=Smote() if args.balance else None,
    )
    report = Report(spark, args.output, "prepared")
    report.write({"table": prepared.table, "preparation": prepared.report()})
    return report, "preparation"


def main(argv: Sequence[str] | None = None) -> None:
    parser = _build_parser()
    args, experiment = parser.parse_args(argv), None
    if args.job == "experiment":
        setting_names = (
            "task",
            "model",
            "selector",
            "kernel",
            "log_target",
            "folds",
            "seed",
        )
        settings = {name: getattr(args, name) for name in setting_names}
        try:
            experiment = Experiment(**settings)
        except ValueError as error:
            parser.error(str(error))
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("foldsmith").setLevel(logging.INFO)
    spark = (
        SparkSession.builder.appName(f"foldsmith {args.job}")
        .config(map=SESSION_SETTINGS)
        .getOrCreate()
    )
    try:
        report, summary_name = _run_job(spark, args, experiment)
    except InvalidDataError as error:
        parser.exit(1, f"{parser.prog}: {error}\n")
    report[summary_name].show(100, truncate=60)
    print(f"Wrote {', '.join(report.names)} to {report.folder}")
