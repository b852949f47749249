"""Cross-validated classifier predictions and the diagnostic reports derived from them."""

from collections.abc import Mapping
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from foldsmith.errors import InvalidDataError
from foldsmith.evaluation import classification, curves, significance
from foldsmith.functions.columns import name_at, number_at, stable_stddev_pop
from foldsmith.functions.draws import TRAINING_SEED
from foldsmith.learning.base import Learner
from foldsmith.learning.folding import Folding
from foldsmith.learning.linear import LinearDiscriminant
from foldsmith.learning.network import NeuralClassifier
from foldsmith.learning.predictions import predict_views
from foldsmith.learning.svm import SupportVectorClassifier
from foldsmith.operators.cleaning import Cleaner
from foldsmith.operators.folds import FOLDS
from foldsmith.operators.grouping import union_all
from foldsmith.operators.imputation import DROP_ONLY_EMPTY_THRESHOLD
from foldsmith.operators.labels import Classes
from foldsmith.operators.outliers import remove_outliers
from foldsmith.operators.scaling import StandardiserModel
from foldsmith.operators.statistics import Statistics, count_missing
from foldsmith.runtime import run_concurrently, materialise, materialise_small_table
from foldsmith.sources.reports import Report
from foldsmith.sources.tables import Source, load
from foldsmith.stage import Roles
from foldsmith.tasks import CLASSIFICATION

DIAGNOSTIC_SVM_C = 75.0


def fold_predictions(
    df: DataFrame,
    roles: Roles,
    learners: Mapping[str, Learner],
    folding: Folding,
    training_rows: bool = False,
) -> DataFrame:
    """Fit each learner on each fold and return ``(model, fold, phase, id, label, prediction, score, margin)`` rows.

    The "test" phase contains out-of-fold predictions. Set ``training_rows`` to also include the "train" phase.
    """
    spark = df.sparkSession
    with folding.over(df, roles) as (blocks, folds):
        trained = run_concurrently(
            spark,
            [
                partial(learner.fit_views, blocks, folds)
                for learner in learners.values()
            ],
        )
        predictors = {
            (model, fold): by_fold[fold]
            for fold in folds
            for model, by_fold in zip(learners, trained)
        }
        views = {(model, fold): folds[fold] for model, fold in predictors}
        model_names, fold_ids = zip(*views)
        phase_dfs = [
            predict_views(blocks, views, predictors, test=phase == "test").select(
                name_at(model_names, "fit").alias("model"),
                number_at(fold_ids, "fit").cast("int").alias("fold"),
                F.lit(phase).alias("phase"),
                F.expr("* EXCEPT (fit)"),
            )
            for phase in (("test", "train") if training_rows else ("test",))
        ]
        return materialise(union_all(phase_dfs))


def out_of_fold_predictions(
    df: DataFrame,
    roles: Roles,
    learner: Learner,
    n_folds: int = FOLDS,
    seed: int = TRAINING_SEED,
) -> DataFrame:
    """Score each row of a numeric DataFrame, fitting imputation, scaling and the model on the other folds."""
    _, missing = count_missing(df, roles.features(df))
    folding = Folding(
        learner.task == CLASSIFICATION,
        n_folds,
        seed,
        refill=[name for name, n in missing.items() if n],
    )
    return fold_predictions(df, roles, {"model": learner}, folding).drop(
        "model", "phase"
    )


def diagnose(
    spark: SparkSession,
    source: Source,
    roles: Roles,
    output_path: str,
    learners: Mapping[str, Learner] | None = None,
    n_folds: int = FOLDS,
    seed: int = TRAINING_SEED,
    extra_metrics: Mapping[str, Column] | None = None,
) -> Report:
    """Compare classifiers on standardised data with outliers removed and no oversampling.

    Each model is trained once per fold, and all diagnostics use the same predictions. The target may have any two
    classes; the one that sorts last is positive. For models without probabilities, ranking metrics use margins,
    error analysis uses margins rescaled within each fold, and calibration is skipped. ``extra_metrics`` are custom
    aggregates over ``label`` and ``prediction`` (0 or 1), ``score`` and ``margin``, evaluated like built-in metrics.
    """
    learners = learners or {
        "lda": LinearDiscriminant(),
        "svm": SupportVectorClassifier(c=DIAGNOSTIC_SVM_C, seed=seed),
        "nn": NeuralClassifier(seed=seed),
    }
    raw_df = load(spark, source, roles)
    cleaner = Cleaner(roles, drop_above=DROP_ONLY_EMPTY_THRESHOLD, gaps_only=True).fit(
        raw_df
    )
    classes = Classes.of(raw_df, roles.target)
    if len(classes.labels) > 2:
        raise InvalidDataError(
            f"Diagnostics need two classes, but {roles.target!r} has {len(classes.labels)}"
        )
    statistics = Statistics(
        cleaner.transform_for_reuse(classes.encode(raw_df)),
        cleaner.features,
        shape=False,
    )
    df = StandardiserModel(statistics.summaries).transform(remove_outliers(statistics))
    predictions = fold_predictions(
        df,
        roles,
        learners,
        Folding(True, n_folds, seed, scale=False),
        training_rows=True,
    )
    report = Report(spark, output_path, "diagnostics")
    held_out = predictions.where("phase = 'test'")
    run_concurrently(
        spark,
        [
            partial(_write_comparison, report, predictions, extra_metrics or {}),
            partial(_write_curves, report, _with_ranking_score(held_out)),
            partial(_write_errors, report, held_out, classes),
        ],
    )
    return report


def _with_ranking_score(predictions: DataFrame) -> DataFrame:
    return predictions.withColumn("score", F.coalesce("score", "margin"))


def _write_comparison(
    report: Report, predictions: DataFrame, extra: Mapping[str, Column]
) -> None:
    keys = ["model", "fold", "phase"]
    scores = curves.metrics_with_auc(_with_ranking_score(predictions), keys)
    if extra:
        scores = scores.join(
            predictions.groupBy(*keys).agg(
                *(expr.alias(name) for name, expr in extra.items())
            ),
            keys,
        )
    scores = materialise_small_table(scores)
    test_scores = scores.where("phase = 'test'")
    unpivoted_df = scores.unpivot(
        [*keys, "n"], [*curves.FOLD_METRICS, *extra], "metric", "value"
    )
    test_value = F.expr("IF(phase = 'test', value, NULL)")
    report.write(
        {
            "fold_scores": scores,
            "summary": unpivoted_df.groupBy("model", "metric").agg(
                F.expr("sum(IF(phase = 'test', n, 0)) AS n_rows"),
                F.expr("avg(IF(phase = 'train', value, NULL)) AS train_mean"),
                F.avg(test_value).alias("test_mean"),
                stable_stddev_pop(test_value).alias("test_std"),
            ),
            "score_boxes": curves.metric_boxplot_stats(
                test_scores, ["model"], list(extra)
            ),
            "overfitting": classification.overfitting(scores, ["model"]),
            "signed_rank_tests": significance.exact_signed_rank_test(
                significance.paired_differences(test_scores, [], ["fold"], "accuracy"),
                [],
            ),
            "rank_test": significance.friedman(test_scores, [], ["fold"], "accuracy"),
        }
    )


def _write_curves(report: Report, held_out: DataFrame) -> None:
    thresholds_df = materialise(curves.threshold_counts(held_out, ["model", "fold"]))
    report.write(
        {
            "roc_curves": curves.mean_roc(thresholds_df, ["model"]),
            "precision_recall_curves": curves.mean_precision_recall(
                thresholds_df, ["model"]
            ),
            "fold_areas": curves.fold_areas(thresholds_df, ["model"]),
            "curve_areas": curves.mean_auc(thresholds_df, ["model"]),
        }
    )


def _write_errors(report: Report, held_out: DataFrame, classes: Classes) -> None:
    rescaled_df = classification.with_rescaled_margins(
        held_out, ["model", "fold"], "id"
    )
    rescaled_df = rescaled_df.withColumn(
        "score", F.coalesce("scaled_score", F.lit(0.5))
    ).drop("scaled_score")
    scored_df = classification.filter_scored_rows(held_out).unionByName(rescaled_df)
    report.write(
        {
            "predictions": classes.decode(
                held_out.drop("phase"), "label", "prediction"
            ),
            "confusion": classes.decode(
                classification.binary_confusion_matrices(held_out, ["model"]),
                "label",
                "prediction",
            ),
            "fold_confusion": classification.confusion_counts(
                held_out, ["model", "fold"]
            ),
            "pooled_metrics": classification.binary_metrics(held_out, ["model"]),
            "errors": classification.error_breakdown(scored_df, ["model"]),
            "fold_errors": classification.error_breakdown(scored_df, ["model", "fold"]),
            "score_histograms": classification.score_histograms(
                scored_df, ["model"], "id"
            ),
            "calibration": classification.calibration(held_out, ["model"]),
            "losses": classification.score_losses(held_out, ["model"]),
        }
    )
