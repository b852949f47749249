"""Test evaluation metrics and significance tests on predictions with known results."""

import math

import numpy as np
import pytest

from foldsmith.evaluation import classification, curves, significance
from foldsmith.queries import predictions
from tests import brute_force
from tests.helpers import read_pandas, make_table, to_pandas


def test_binary_metrics_for_known_confusion_matrix(spark):
    df = make_table(spark, label=[0] * 8 + [1] * 2, prediction=[0] * 6 + [1, 1, 0, 1])
    assert classification.binary_metrics(df, []).collect()[0] == pytest.approx(
        (10, 0.7, 1 / 3, 0.5, 0.4, 0.25, 0.5)
    )
    all_negative_metrics = classification.binary_metrics(df.limit(6), []).collect()[0]
    assert all_negative_metrics == (6, 1, 0, 0, 0, 0, 0)


def test_auc_for_known_ranking(spark):
    df = make_table(
        spark, fold=[1] * 4, label=[0, 0, 1, 1], score=[0.1, 0.4, 0.35, 0.8]
    )
    auc_metrics = curves.mean_auc(curves.threshold_counts(df, ["fold"]), []).collect()[
        0
    ]
    assert auc_metrics == pytest.approx((1, 0.75, 0, 5 / 6, 0))
    assert curves.threshold_counts(df.limit(0), ["fold"]).count() == 0


def test_calibration_assigns_boundary_scores_to_lower_bin(spark):
    df = make_table(
        spark, label=[0] * 5, score=[0.0, 0.1, 0.3, math.nextafter(0.3, 1), 1.0]
    )
    assert sorted(classification.calibration(df, []).select("bin", "n").collect()) == [
        (0, 2),
        (2, 1),
        (3, 1),
        (9, 1),
    ]


@pytest.mark.parametrize(
    "squeeze",
    [lambda s: 1 - 1e-12 * (1 - s), lambda s: s**40, lambda s: np.round(s, 1)],
)
def test_approx_roc_auc_is_accurate_for_concentrated_scores(spark, squeeze):
    rng = np.random.default_rng(0)
    label = (rng.random(30_000) < 0.05).astype(int)
    score = squeeze(rng.beta(1 + label, 2))
    actual = curves.sketched_roc_area(
        make_table(spark, label=label, score=score).repartition(5), []
    ).collect()[0]
    assert actual.roc_auc == pytest.approx(brute_force.roc_auc(label, score), abs=0.002)


def test_approx_roc_auc_matches_brute_force_for_each_model(spark, data_dir):
    scores = (
        read_pandas(data_dir, "class_scores")
        .query("phase == 'test'")
        .dropna(subset="score")
    )
    actual = {
        row[:2]: row[2:]
        for row in predictions.approx_roc_auc(spark, data_dir).collect()
    }
    for key, group in scores.groupby(["study_id", "model"]):
        expected_auc = (
            brute_force.roc_auc(group.label, group.score)
            if group.label.nunique() == 2
            else None
        )
        assert actual.pop(key) == pytest.approx(
            (group.label.sum(), (1 - group.label).sum(), expected_auc), abs=0.002
        )
    assert not actual


def make_scores_df(spark, scores_by_model: dict):
    rows = [
        (model, fold, float(value))
        for model, values in scores_by_model.items()
        for fold, value in enumerate(values)
    ]
    return spark.createDataFrame(rows, "model string, fold int, value double")


@pytest.mark.parametrize(
    ("folds", "p_value", "winner"), [(5, 1 / 16, None), (12, 1 / 2048, "a")]
)
def test_exact_signed_rank(spark, folds, p_value, winner):
    scores_df = make_scores_df(spark, {"a": range(1, folds + 1), "b": [0] * folds})
    differences_df = significance.paired_differences(scores_df, [], ["fold"], "value")
    row = significance.exact_signed_rank_test(differences_df, []).collect()[0]
    assert (row.statistic, row.p_value, row.winner) == (0, p_value, winner)


def test_identical_models_have_no_significant_difference(spark):
    scores_df = make_scores_df(spark, dict.fromkeys("abc", [1, 2]))
    differences_df = significance.paired_differences(scores_df, [], ["fold"], "value")
    assert {
        row[2:]
        for row in significance.exact_signed_rank_test(differences_df, []).collect()
    } == {(2, 0, 0, 1, None)}
    undefined_result = (2, 0, None, None, None, None)
    assert {
        row[2:]
        for row in significance.approx_signed_rank_test(differences_df).collect()
    } == {undefined_result}
    assert significance.friedman(scores_df, [], ["fold"], "value").collect() == [
        (3, 2, None, None, False)
    ]


@pytest.mark.parametrize(
    ("models", "statistic", "p_value"), [(3, 10, 0.006737947), (4, 15, 0.001816649)]
)
def test_friedman_with_same_ranking_in_every_fold(spark, models, statistic, p_value):
    scores_df = make_scores_df(
        spark, {f"m{rank}": [rank] * 5 for rank in range(models)}
    )
    row = significance.friedman(scores_df, [], ["fold"], "value").collect()[0]
    assert (row.statistic, row.p_value) == pytest.approx((statistic, p_value))


def test_box_plot_stats_match_held_out_fold_metrics(spark, rough_dir):
    fold_metrics = to_pandas(predictions.cv_fold_metrics(spark, rough_dir)).query(
        "phase == 'test'"
    )
    metric_values = fold_metrics.melt(
        ["study_id", "model"], curves.FOLD_METRICS, "metric"
    ).dropna()
    groups = metric_values.groupby(["study_id", "model", "metric"]).value
    result = to_pandas(
        predictions.fold_score_boxes(spark, rough_dir), "study_id", "model", "metric"
    )
    np.testing.assert_allclose(
        result[["q1", "median", "q3"]], groups.quantile([0.25, 0.5, 0.75]).unstack()
    )
    no_outliers = (result.n_outliers == 0).to_numpy()
    np.testing.assert_allclose(
        result[["whisker_low", "whisker_high"]][no_outliers],
        groups.agg(["min", "max"])[no_outliers],
    )
