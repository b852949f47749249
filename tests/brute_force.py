"""Single-machine reference implementations, written for clarity and independent of the library."""

import math
from itertools import combinations

import numpy as np
import pandas as pd

from foldsmith.queries.datasets import Dataset
from tests.helpers import read_pandas


def clean(
    train: pd.DataFrame, columns: list[str], test: pd.DataFrame | None = None
) -> pd.DataFrame:
    """Drop mostly-null columns, impute and encode ``test`` (default: ``train``) using statistics from ``train``."""
    test, cleaned = train if test is None else test, {}
    for name in columns:
        if train[name].isna().mean() > 0.5:
            continue
        if train[name].dtype == object:
            counts = train[name].value_counts()
            mode = min(counts.index[counts == counts.max()], key=str.encode)
            codes = {
                value: code
                for code, value in enumerate(dict.fromkeys(train[name].fillna(mode)))
            }
            cleaned[name] = [codes.get(value, -1) for value in test[name].fillna(mode)]
        else:
            cleaned[name] = test[name].fillna(train[name].median()).to_numpy()
    return pd.DataFrame(cleaned, dtype=float)


def standardise(train: pd.DataFrame, test: pd.DataFrame | None = None) -> pd.DataFrame:
    is_constant = train.nunique() == 1
    mean = train.mean().mask(is_constant, train.min())
    std = train.std(ddof=0).mask(is_constant, 1.0)
    return ((train if test is None else test) - mean) / std


def model_input(data_dir: str, dataset: Dataset) -> tuple[pd.DataFrame, pd.DataFrame]:
    """Return a labelled table and its cleaned, standardised features."""
    table = read_pandas(data_dir, dataset.table)
    return table, standardise(clean(table, dataset.modelled))


def least_squares(x: np.ndarray, y: np.ndarray) -> tuple[np.ndarray, float]:
    coefficients = np.linalg.lstsq(x - x.mean(axis=0), y - y.mean(), rcond=1e-9)[0]
    return coefficients, y.mean() - x.mean(axis=0) @ coefficients


def least_squares_prediction(
    x: np.ndarray, y: np.ndarray, x_test: np.ndarray
) -> np.ndarray:
    coefficients, intercept = least_squares(x, y)
    return x_test @ coefficients + intercept


def r_squared(actual: np.ndarray, predicted: np.ndarray) -> float:
    return 1 - np.mean((actual - predicted) ** 2) / np.var(actual)


def discriminant_posteriors(
    x: np.ndarray, y: np.ndarray, x_test: np.ndarray
) -> np.ndarray:
    classes = np.unique(y)
    means = np.array([x[y == label].mean(axis=0) for label in classes])
    residuals = x - means[np.searchsorted(classes, y)]
    _, singular_values, vt = np.linalg.svd(
        residuals / math.sqrt(len(x) - len(classes)), full_matrices=False
    )
    whitening_matrix = (
        vt[singular_values**2 >= 1e-8].T / singular_values[singular_values**2 >= 1e-8]
    )
    priors = np.array([np.mean(y == label) for label in classes])
    scores = (
        np.log(priors)
        - distances(x_test @ whitening_matrix, means @ whitening_matrix) ** 2 / 2
    )
    return np.exp(scores - np.logaddexp.reduce(scores, axis=1, keepdims=True))


def roc_auc(y: np.ndarray, score: np.ndarray) -> float:
    score_diffs = np.subtract.outer(
        np.asarray(score)[y == 1], np.asarray(score)[y == 0]
    )
    return (np.sign(score_diffs).mean() + 1) / 2


def distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return np.column_stack([np.linalg.norm(a - point, axis=1) for point in b])


def kmeans_cost(x: np.ndarray, k: int, n_init: int = 10) -> float:
    """Return the lowest cost across ``n_init`` converged k-means++ runs."""
    rng, costs = np.random.default_rng(0), []
    for _ in range(n_init):
        centres = x[[rng.integers(len(x))]]
        while len(centres) < k:
            weights = distances(x, centres).min(axis=1) ** 2
            centres = np.vstack(
                [centres, x[rng.choice(len(x), p=weights / weights.sum())]]
            )
        for _ in range(100):
            labels = ((centres**2).sum(axis=1) - 2 * x @ centres.T).argmin(axis=1)
            centres, previous = (
                np.array(
                    [x[labels == cluster].mean(axis=0) for cluster in np.unique(labels)]
                ),
                centres,
            )
            if np.array_equal(centres, previous):
                break
        costs.append((distances(x, centres).min(axis=1) ** 2).sum())
    return min(costs)


def logistic_fit(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Fit L2-regularised logistic regression. The intercept is the last weight and is not penalised."""
    design = np.column_stack([x, np.ones(len(x))])
    ridge = np.diag([1.0] * x.shape[1] + [0.0])
    weights = np.zeros(design.shape[1])
    for _ in range(100):
        p = (1 + np.tanh(design @ weights / 2)) / 2
        step = np.linalg.solve(
            design.T * (p * (1 - p)) @ design + ridge,
            design.T @ (p - y) + ridge @ weights,
        )
        weights -= step / max(1.0, np.abs(step).max())
        if np.abs(step).max() < 1e-10:
            break
    return weights


def recursive_feature_elimination(
    x: np.ndarray, y: np.ndarray, min_features: int
) -> list[tuple[list[int], np.ndarray]]:
    """Return the selected column indices and fitted weights at each elimination step."""
    selected, path = list(range(x.shape[1])), []
    while len(selected) >= min_features:
        weights = logistic_fit(x[:, selected], y)
        path.append((list(selected), weights))
        importances = np.abs(weights[:-1])
        del selected[np.flatnonzero(importances <= importances.min() + 1e-6)[0]]
    return path


def mutual_information(values: np.ndarray, labels: np.ndarray) -> float:
    """Compute the k-NN mutual information estimate from all pairwise distances. Assumes no tied values."""
    digamma = (
        np.append([np.nan, 0.0], np.cumsum(1 / np.arange(1, len(values) + 1)))
        - np.euler_gamma
    )
    total = digamma[len(values)] * len(values)
    for label in np.unique(labels):
        class_values = values[labels == label]
        k = min(3, len(class_values) - 1)
        radius = np.partition(np.abs(class_values[:, None] - class_values), k, axis=1)[
            :, [k]
        ]
        neighbour_counts = (np.abs(class_values[:, None] - values) < radius).sum(axis=1)
        total += np.sum(
            digamma[k] - digamma[len(class_values)] - digamma[neighbour_counts]
        )
    return max(0.0, total / len(values))


def shapley_values(predict, row: np.ndarray, background: np.ndarray) -> np.ndarray:
    """Compute exact Shapley values by evaluating every feature subset."""
    n_features = len(row)
    payoffs = {
        subset: predict(
            np.where(np.isin(range(n_features), subset), row, background)
        ).mean()
        for size in range(n_features + 1)
        for subset in combinations(range(n_features), size)
    }
    return np.array(
        [
            sum(
                (payoffs[tuple(sorted((*subset, feature)))] - value)
                / (n_features * math.comb(n_features - 1, len(subset)))
                for subset, value in payoffs.items()
                if feature not in subset
            )
            for feature in range(n_features)
        ]
    )
