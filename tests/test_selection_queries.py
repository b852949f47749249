"""Test the feature selection queries against NumPy reference implementations."""

import math

import numpy as np
import pytest

from foldsmith.queries import selection
from foldsmith.queries.datasets import FIRMS, HOMES
from tests import brute_force
from tests.helpers import read_pandas, to_pandas, read_report_table


def two_sided_t_p_value(t: float, dof: int) -> float:
    """Compute the two-sided p-value by numerically integrating the Student's t density.

    Substituting t = sqrt(dof) * tan(angle) reduces the integrand to a power of cos(angle).
    """
    angles = np.linspace(math.atan(t / math.sqrt(dof)), math.pi / 2, 400_001)
    scale = math.exp(math.lgamma((dof + 1) / 2) - math.lgamma(dof / 2)) / math.sqrt(
        math.pi
    )
    fine, coarse = (
        np.trapezoid(np.cos(grid) ** (dof - 1), grid) for grid in (angles, angles[::2])
    )
    return 2 * scale * (4 * fine - coarse) / 3


def test_anova_matches_pooled_t_test(spark, data_dir):
    firms = read_pandas(data_dir, "firms")
    result = to_pandas(selection.anova_select(spark, data_dir), "place")
    assert sorted(result.feature) == sorted(FIRMS.features)
    for row in result.itertuples():
        a, b = (
            firms[row.feature][firms.bankrupt == label].dropna() for label in (0, 1)
        )
        if firms[row.feature].nunique() < 2 or a.empty or b.empty:
            assert np.isnan(row.f_score) and np.isnan(row.p_value) and not row.selected
            continue
        dof = len(a) + len(b) - 2
        pooled_variance = (len(a) * a.var(ddof=0) + len(b) * b.var(ddof=0)) / dof
        t = abs(a.mean() - b.mean()) / math.sqrt(
            pooled_variance * (1 / len(a) + 1 / len(b))
        )
        assert row.f_score == pytest.approx(t * t, rel=1e-7)
        assert row.p_value == pytest.approx(
            two_sided_t_p_value(t, dof), rel=1e-7, abs=0
        )
        assert row.selected == (row.p_value < 0.05)
    assert (np.diff(result.f_score.fillna(-1)) <= 1e-6).all()


def test_mutual_information_matches_brute_force(spark, data_dir):
    firms = read_pandas(data_dir, "firms")
    rng = np.random.default_rng(1)
    result = to_pandas(selection.mutual_information(spark, data_dir), "place")
    for row in result.itertuples():
        samples = (
            firms[[row.feature, "bankrupt"]]
            .dropna()
            .groupby("bankrupt")
            .filter(lambda group: len(group) > 1)
        )
        values, labels = samples.to_numpy(float).T
        assert row.n == len(samples)
        if samples.nunique().min() < 2:
            assert row.mi == 0
            continue
        jittered = values + 1e-10 * np.maximum(np.abs(values), 1e-3) * rng.random(
            len(values)
        )
        assert row.mi == pytest.approx(
            brute_force.mutual_information(jittered, labels), abs=0.002 + row.n**-0.5
        )
    assert result.mi.is_monotonic_decreasing


def test_forest_importance_favours_correlated_features(spark, small_dir):
    firms = read_pandas(small_dir, "firms")
    importance = (
        to_pandas(selection.forest_importance(spark, small_dir))
        .set_index("feature")
        .importance
    )
    correlated = firms[FIRMS.modelled].corrwith(firms.bankrupt).abs().nlargest(20).index
    assert importance.sum() == pytest.approx(1) and importance["net_income_flag"] == 0
    assert importance[correlated].sum() > 0.6 and importance.between(0, 0.4).all()


def test_consensus_is_intersection_of_top_ranked_features(spark, data_dir, tmp_path):
    result = to_pandas(selection.importance_consensus(spark, data_dir, str(tmp_path)))
    flags = result[["in_anova", "in_mi", "in_forest"]]
    assert len(result) == 48 and (flags.sum() == 20).all()
    assert result.consensus.equals(flags.all(axis=1)) and result.consensus.equals(
        result.region == "anova+mi+forest"
    )
    assert result.mi[result.in_mi].min() >= result.mi[~result.in_mi].max()
    overlap = read_report_table(tmp_path, "overlap")
    assert (
        len(overlap) == 7
        and overlap.n_features.sum() == (result.region != "none").sum()
    )


def test_principal_components_match_the_singular_vectors(spark, data_dir):
    _, x = brute_force.model_input(data_dir, FIRMS)
    _, singular_values, vt = np.linalg.svd(x, full_matrices=False)
    variance_ratios = singular_values**2 / np.sum(singular_values**2)
    components = vt[: np.argmax(np.cumsum(variance_ratios) > 0.8) + 1]
    components = np.array(
        [
            pc * np.sign(pc[np.abs(pc) >= np.abs(pc).max() - 1e-9][0])
            for pc in components
        ]
    )
    result = to_pandas(selection.pca_select(spark, data_dir), "row_id", "component")
    np.testing.assert_allclose(
        result.coordinate, (x.to_numpy() @ components.T).ravel(), atol=1e-9
    )
    np.testing.assert_allclose(
        result.explained_share[: len(components)], variance_ratios[: len(components)]
    )


def test_kmeans_distances_use_converged_centroids(spark, data_dir):
    x = brute_force.model_input(data_dir, FIRMS)[1].to_numpy()
    result = to_pandas(selection.kmeans_distance_features(spark, data_dir), "row_id")
    distances = np.vstack(result.distances)
    centroids = np.array(
        [x[result.cluster == cluster].mean(axis=0) for cluster in (0, 1)]
    )
    assert (result.cluster == distances.argmin(axis=1)).all()
    np.testing.assert_allclose(
        distances, brute_force.distances(x, centroids), atol=0.05
    )
    assert np.sum(distances.min(axis=1) ** 2) <= 1.05 * brute_force.kmeans_cost(x, 2)


def test_kmeans_k_search_mse_is_consistent_with_returned_centroids(spark, data_dir):
    homes, x = brute_force.model_input(data_dir, HOMES)
    x = x.to_numpy()
    y = np.log(homes.price.to_numpy())
    folds = 5 * np.arange(len(x)) // len(x)
    result = to_pandas(selection.kmeans_k_search(spark, data_dir), "k")
    assert list(result.k) == list(range(2, 11)) and list(
        result.index[result.chosen]
    ) == [result.mse.idxmin()]
    for row in result.itertuples():
        z = brute_force.distances(x, np.vstack(row.centres))
        fold_mses = [
            np.mean(
                (
                    y[test]
                    - brute_force.least_squares_prediction(z[~test], y[~test], z[test])
                )
                ** 2
            )
            for test in (folds == fold for fold in range(5))
        ]
        assert row.mse == pytest.approx(np.mean(fold_mses), rel=1e-7)
        assert np.sum(z.min(axis=1) ** 2) <= 1.05 * brute_force.kmeans_cost(x, row.k)


def test_stepwise_matches_brute_force_rfe(spark, data_dir):
    firms, features = brute_force.model_input(data_dir, FIRMS)
    x = features.to_numpy()
    y = firms.bankrupt.to_numpy()
    by_class = firms.groupby("bankrupt").row_id
    folds = (5 * by_class.cumcount() // by_class.transform("size")).to_numpy()
    precisions = []
    for test in (folds == fold for fold in range(5)):
        predictions = [
            x[test][:, selected] @ w[:-1] + w[-1] > 0
            for selected, w in brute_force.recursive_feature_elimination(
                x[~test], y[~test], 10
            )
        ]
        precisions.append(
            [y[test][y_pred].mean() if y_pred.any() else 0.0 for y_pred in predictions]
        )
    subsets = [
        set(features.columns[selected])
        for selected, _ in brute_force.recursive_feature_elimination(x, y, 10)
    ]
    result = to_pandas(selection.stepwise_select(spark, data_dir), "n_features")
    assert list(result.dropped[::-1]) == [
        None,
        *((before - after).pop() for before, after in zip(subsets, subsets[1:])),
    ]
    np.testing.assert_allclose(result.cv_precision[::-1], np.mean(precisions, axis=0))
    assert list(result.index[result.chosen]) == [result.cv_precision.idxmax()]


def test_lasso_meets_the_optimality_conditions(spark, data_dir):
    homes, x = brute_force.model_input(data_dir, HOMES)
    result = (
        to_pandas(selection.lasso_select(spark, data_dir))
        .set_index("feature")
        .loc[x.columns]
    )
    neg_gradient = (
        x.T @ (homes.price - homes.price.mean() - x @ result.coefficient) / len(x)
    )
    assert result.selected.equals(
        result.coefficient != 0
    ) and 0 < result.selected.sum() < len(result)
    np.testing.assert_allclose(
        neg_gradient[result.selected],
        1000 * np.sign(result.coefficient[result.selected]),
        rtol=1e-8,
    )
    assert (neg_gradient[~result.selected].abs() <= 1000 + 1e-6).all()
