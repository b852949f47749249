"""Tests for models and feature selectors on synthetic data with known structure."""

import numpy as np
import pytest
from foldsmith.learning.linear import LeastSquares, LinearDiscriminant
from tests.helpers import matrix_table, make_table, to_pandas, collect_column


def make_ring_data(seed: int, n: int = 1500) -> tuple[np.ndarray, np.ndarray]:
    x = np.random.default_rng(seed).normal(size=(n, 2))
    return x, (np.linalg.norm(x, axis=1) > 1.4).astype(int)


def make_interaction_data(seed: int, n: int = 3000) -> tuple[np.ndarray, np.ndarray]:
    rng = np.random.default_rng(seed)
    x = rng.integers(0, 12, (n, 4)).astype(float)
    return x, np.abs(x[:, 0] - 5) + 4 * (x[:, 1] > 6) * (x[:, 2] > 3) + rng.normal(
        0, 0.3, n
    )


def predictions(spark, learner, train_data, test_data) -> np.ndarray:
    model = learner.fit(matrix_table(spark, *train_data))
    return np.array(
        collect_column(model.transform(matrix_table(spark, *test_data)), "prediction")
    )


@pytest.mark.parametrize("learner", [LeastSquares, LinearDiscriminant])
def test_scoring_raises_on_missing_feature_values(spark, learner):
    model = learner().fit(make_table(spark, label=[0, 1, 0, 1], a=[1.0, 2.0, 1.5, 3.0]))
    with pytest.raises(Exception, match="missing or infinite"):
        model.transform(make_table(spark, a=[1.0, float("nan")])).collect()


def test_least_squares_on_features_of_very_different_scale(spark):
    x = np.random.default_rng(0).normal(size=(200, 3)) * [1e-4, 1e8, 0] + [100, 0, 7]
    model = LeastSquares().fit(matrix_table(spark, x, x @ [3e4, 2e-8, 0] + 1))
    assert list(model.predictor.coefficients) == pytest.approx([3e4, 2e-8, 0])


def fit_reference_tree(x: np.ndarray, residual: np.ndarray, depth: int) -> np.ndarray:
    """Fit one tree by exhaustive split search with an L2 leaf penalty of 1 and return its fitted values."""

    def leaf_score(mask):
        return residual[mask].sum() ** 2 / (mask.sum() + 1)

    split_masks = (
        [values <= threshold for values in x.T for threshold in np.unique(values)[:-1]]
        if depth
        else []
    )
    best_mask = max(
        split_masks, key=lambda mask: leaf_score(mask) + leaf_score(~mask), default=None
    )
    fitted = np.full(len(x), residual.sum() / (len(x) + 1))
    if best_mask is not None and leaf_score(best_mask) + leaf_score(
        ~best_mask
    ) > leaf_score(best_mask | ~best_mask):
        for child_mask in (best_mask, ~best_mask):
            fitted[child_mask] = fit_reference_tree(
                x[child_mask], residual[child_mask], depth - 1
            )
    return fitted


def fit_reference_boosting(
    x: np.ndarray, y: np.ndarray, n_trees: int, depth: int, learning_rate: float
) -> np.ndarray:
    fitted = np.full(len(y), y.mean())
    for _ in range(n_trees):
        fitted += learning_rate * fit_reference_tree(x, y - fitted, depth)
    return fitted


def informative_features_table(spark):
    rng = np.random.default_rng(5)
    x = rng.normal(size=(2000, 6)) * [1, 1, 1, 1, 1, 0]
    return matrix_table(
        spark, x, (x[:, 1] - x[:, 3] + rng.normal(0, 0.05, 2000) > 0.5).astype(int)
    )
