"""Tests for model queries: closed-form models are checked against NumPy, the others by holdout performance."""

import numpy as np
import pandas as pd
import pytest
from foldsmith.queries import models
from foldsmith.queries.datasets import FIRMS, HOMES
from tests import brute_force
from tests.helpers import read_pandas, to_pandas, read_report_table


def assert_duplicate_rows_have_same_output(
    features: pd.DataFrame, outputs: pd.Series
) -> None:
    assert features.duplicated().any()
    assert outputs.groupby([features[name] for name in features]).nunique().max() == 1


def test_least_squares_returns_minimum_norm_solution(spark, data_dir):
    homes, x = brute_force.model_input(data_dir, HOMES)
    coefficients, intercept = brute_force.least_squares(
        x.to_numpy(), np.log(homes.price)
    )
    result = to_pandas(models.linear_regression(spark, data_dir), "place").set_index(
        "term"
    )
    np.testing.assert_allclose(
        result.coefficient[[*x, "(intercept)"]], [*coefficients, intercept], atol=1e-10
    )
    assert result.loc["(intercept)", ["importance", "place"]].isna().all()
    assert (
        list(result.place[:-1]) == list(range(1, x.shape[1] + 1))
        and result.importance[:-1].is_monotonic_decreasing
    )


def test_price_listings_uses_preprocessing_fitted_on_training_data(spark, data_dir):
    homes = read_pandas(data_dir, "homes")
    listings = read_pandas(data_dir, "home_listings").drop_duplicates("listing_id")
    train_pdf, scoring_pdf = (
        brute_force.clean(homes, HOMES.modelled, pdf) for pdf in (homes, listings)
    )
    x_train, x_scoring = (
        brute_force.standardise(train_pdf, pdf).to_numpy()
        for pdf in (train_pdf, scoring_pdf)
    )
    result = to_pandas(models.price_listings(spark, data_dir), "listing_id")
    expected = brute_force.least_squares_prediction(
        x_train, np.log(homes.price), x_scoring
    )
    np.testing.assert_allclose(result.log_prediction, expected, rtol=1e-10)
    np.testing.assert_allclose(result.predicted_price, np.exp(result.log_prediction))


@pytest.mark.parametrize("query", [models.forest_regression, models.boosted_regression])
def test_tree_ensemble_r2_is_comparable_to_least_squares(spark, small_dir, query):
    _, features = brute_force.model_input(small_dir, HOMES)
    result = to_pandas(query(spark, small_dir), "row_id")
    x = features.to_numpy()
    y = result.log_price.to_numpy()
    test = result.held_out.to_numpy()
    baseline_r2 = brute_force.r_squared(
        y[test], brute_force.least_squares_prediction(x[~test], y[~test], x[test])
    )
    assert (
        0.17 < test.mean() < 0.23
        and result.prediction.between(y[~test].min(), y[~test].max()).all()
    )
    assert brute_force.r_squared(y[test], result.prediction[test]) > baseline_r2 - 0.1
    assert_duplicate_rows_have_same_output(features, result.prediction)


def test_filings_are_scored_or_rejected(spark, data_dir):
    firms = read_pandas(data_dir, "firms")
    filings = read_pandas(data_dir, "firm_filings").drop_duplicates("filing_id")
    train_pdf, scoring_pdf = (
        brute_force.clean(firms, FIRMS.modelled, pdf) for pdf in (firms, filings)
    )
    finite = np.isfinite(scoring_pdf).all(axis=1)
    x_train, x_scoring = (
        brute_force.standardise(train_pdf, pdf).to_numpy()
        for pdf in (train_pdf, scoring_pdf[finite])
    )
    result = to_pandas(models.lda_classifier(spark, data_dir), "filing_id")
    expected = brute_force.discriminant_posteriors(
        x_train, firms.bankrupt.to_numpy(), x_scoring
    )[:, 1]
    assert list(result.status) == list(np.where(finite, "scored", "rejected"))
    np.testing.assert_allclose(result.probability[finite], expected, atol=1e-8)
    assert (result.prediction[finite] == (expected > 0.5)).all() and result.prediction[
        ~finite
    ].isna().all()


def reference_discriminant_auc(features: pd.DataFrame, result: pd.DataFrame) -> float:
    x = features.to_numpy()
    y = result.bankrupt.to_numpy()
    test = result.held_out.to_numpy()
    return brute_force.roc_auc(
        y[test], brute_force.discriminant_posteriors(x[~test], y[~test], x[test])[:, 1]
    )


def test_svm_is_calibrated_with_auc_comparable_to_lda(spark, small_dir):
    _, features = brute_force.model_input(small_dir, FIRMS)
    result = to_pandas(models.svm_classifier(spark, small_dir), "row_id")
    test = result[result.held_out]
    assert (
        brute_force.roc_auc(test.bankrupt, test.margin)
        > reference_discriminant_auc(features, result) - 0.05
    )
    assert test.prediction[test.bankrupt == 1].mean() > 0.5
    assert test.probability.mean() == pytest.approx(test.bankrupt.mean(), abs=0.03)
    assert (result.prediction == (result.margin > 0)).all()
    assert result.sort_values("margin").probability.is_monotonic_increasing
    assert_duplicate_rows_have_same_output(features, result.margin)


def test_svm_kernels_have_distinct_margins_and_auc_comparable_to_lda(spark, small_dir):
    _, features = brute_force.model_input(small_dir, FIRMS)
    result = to_pandas(models.svm_kernel_sweep(spark, small_dir), "row_id")
    assert result.groupby("kernel").margin.sum().nunique() == 4
    assert result.groupby("row_id").held_out.nunique().max() == 1
    for kernel, scores in result.groupby("kernel"):
        scores = scores.reset_index(drop=True)
        x = features.to_numpy()
        auc = brute_force.roc_auc(
            scores.bankrupt[scores.held_out], scores.margin[scores.held_out]
        )
        assert auc >= reference_discriminant_auc(features, scores) - (
            0.2 if kernel == "sigmoid" else 0.1
        ), kernel
        assert np.allclose(
            brute_force.least_squares_prediction(x, scores.margin, x), scores.margin
        ) == (kernel == "linear")
        assert_duplicate_rows_have_same_output(features, scores.margin)


def test_saved_classifiers_agree_with_lda_baseline(spark, small_dir):
    baseline = to_pandas(models.lda_classifier(spark, small_dir), "filing_id")
    result = to_pandas(models.score_with_saved_models(spark, small_dir), "filing_id")
    assert set(result.model) == {"lda", "svm", "nn"}
    for model, scores in result.groupby("model"):
        scores = scores.reset_index(drop=True)
        assert scores[["filing_id", "status"]].equals(baseline[["filing_id", "status"]])
        assert scores.probability.rank().corr(baseline.probability.rank()) > (
            0.75 if model == "lda" else 0.4
        )
        assert (
            scores.dropna()
            .sort_values(["probability", "prediction"])
            .prediction.is_monotonic_increasing
        )


def test_neural_network_auc_is_comparable_to_lda(spark, small_dir):
    _, features = brute_force.model_input(small_dir, FIRMS)
    result = to_pandas(models.neural_classifier(spark, small_dir), "row_id")
    test = result[result.held_out]
    assert (
        brute_force.roc_auc(test.bankrupt, test.probability)
        > reference_discriminant_auc(features, result) - 0.05
    )
    assert (
        result.probability.between(0, 1).all()
        and (result.prediction == (result.probability > 0.5)).all()
    )
    assert_duplicate_rows_have_same_output(features, result.probability)


def test_multiclass_lda_matches_reference(spark, data_dir, tmp_path):
    pdf = read_pandas(data_dir, "embeddings").dropna()
    x = brute_force.standardise(
        pd.DataFrame(np.vstack(pdf.embedding), dtype=float)
    ).to_numpy()
    posteriors = brute_force.discriminant_posteriors(x, pdf.label.to_numpy(), x)
    result = to_pandas(models.multiclass_lda(spark, data_dir, str(tmp_path)), "vec_id")
    assert list(result.prediction) == list(
        np.unique(pdf.label)[posteriors.argmax(axis=1)]
    )
    np.testing.assert_allclose(result.probability, posteriors.max(axis=1))
    metrics = read_report_table(tmp_path, "metrics").iloc[0]
    assert metrics.accuracy == (result.label == result.prediction).mean()
    assert metrics.type1_error == metrics.type2_error == 0
