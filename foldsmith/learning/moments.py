"""Means and scatter matrices: the sufficient statistics for the linear models and most selectors."""

from collections.abc import Hashable
from functools import reduce
from typing import NamedTuple

import numpy as np

from foldsmith.errors import InvalidDataError
from foldsmith.learning.blocks import Blocks, Rows, Views
from foldsmith.operators.profile import MAX_CLASSES


class Moments(NamedTuple):
    """``scatter`` is the sum of outer products centred on ``mean``; it is exactly 0 for a constant column."""

    n: int
    mean: np.ndarray
    scatter: np.ndarray

    @property
    def covariance(self) -> np.ndarray:
        return self.scatter / self.n


def compute_moments(x: np.ndarray) -> tuple:
    centred = x - x[0]
    shift = centred.mean(axis=0)
    centred -= shift
    return len(x), x[0] + shift, centred.T @ centred


def merge_moments(left: tuple, right: tuple) -> tuple:
    """Combine the moments of two sets of rows (Chan, Golub and LeVeque 1979)."""
    (n_left, mean, scatter), (n_right, mean_right, scatter_right) = left, right
    delta = mean_right - mean
    weight = n_right / (n_left + n_right)
    return (
        n_left + n_right,
        mean + delta * weight,
        scatter + scatter_right + np.outer(delta, delta) * n_left * weight,
    )


def pool_moments(moments_by_class: dict[int, Moments]) -> Moments:
    """Merge per-class moments into overall moments."""
    return Moments(*reduce(merge_moments, moments_by_class.values()))


def feature_moments(blocks: Blocks, views: Views) -> dict[Hashable, Moments]:
    by_view = blocks.aggregate(
        views, lambda _, rows: compute_moments(rows.x), merge_moments
    )
    return {name: Moments(*stats) for name, stats in by_view.items()}


def joint_moments(blocks: Blocks, views: Views) -> dict[Hashable, Moments]:
    """Compute the joint moments of the features and target, with the target as the last column."""
    by_view = blocks.aggregate(
        views,
        lambda _, rows: compute_moments(np.column_stack([rows.x, rows.y])),
        merge_moments,
    )
    return {name: Moments(*stats) for name, stats in by_view.items()}


def class_moments(blocks: Blocks, views: Views) -> dict[Hashable, dict[int, Moments]]:
    """Compute the feature moments for each class, ordered by label."""

    def summarise_by_class(_: Hashable, rows: Rows) -> dict:
        return {
            label: compute_moments(rows.x[rows.y == label])
            for label in np.unique(rows.y)[: MAX_CLASSES + 1].tolist()
        }

    def merge(left: dict, right: dict) -> dict:
        merged = (
            left
            | right
            | {
                label: merge_moments(left[label], right[label])
                for label in left.keys() & right
            }
        )
        return {label: merged[label] for label in sorted(merged)[: MAX_CLASSES + 1]}

    by_view = blocks.aggregate(views, summarise_by_class, merge)
    if any(
        len(by_class) > MAX_CLASSES or not all(map(float.is_integer, by_class))
        for by_class in by_view.values()
    ):
        raise InvalidDataError(
            f"A class label must be a whole number with at most {MAX_CLASSES} values"
        )
    return {
        name: {int(label): Moments(*stats) for label, stats in by_class.items()}
        for name, by_class in by_view.items()
    }
