"""Test the invariants of k-fold assignment and SMOTE oversampling."""

import numpy as np
import pandas as pd

from foldsmith.queries import preparation
from foldsmith.queries.datasets import FIRMS
from tests import brute_force
from tests.helpers import read_pandas, to_pandas


def assert_shuffled(folds: pd.Series) -> None:
    step_frequencies = (folds.diff().dropna() % 5).value_counts(normalize=True)
    assert len(step_frequencies) == 5 and step_frequencies.between(0.15, 0.25).all()


def test_folds_are_balanced_and_shuffled(spark, small_dir):
    assignments = to_pandas(preparation.kfold_assign(spark, small_dir), "row_id")
    assert list(assignments.row_id) == list(read_pandas(small_dir, "homes").row_id)
    assert (
        set(assignments.fold) == {1, 2, 3, 4, 5}
        and np.ptp(assignments.fold.value_counts()) <= 1
    )
    assert_shuffled(assignments.fold)


def test_stratified_folds_are_balanced_within_classes(spark, small_dir):
    assignments = to_pandas(
        preparation.stratified_kfold_assign(spark, small_dir), "row_id"
    )
    sizes = pd.crosstab(assignments.fold, assignments.bankrupt)
    assert (
        np.ptp(sizes.to_numpy(), axis=0).max() <= 1 and np.ptp(sizes.sum(axis=1)) <= 1
    )
    assert_shuffled(assignments.fold[assignments.bankrupt == 0])


def assert_interpolated_between_neighbours(
    synthetic: pd.DataFrame, minority: pd.DataFrame
) -> None:
    source, neighbour = (
        minority.loc[synthetic[name]].to_numpy()
        for name in ("source_id", "neighbour_id")
    )
    fifth_neighbour_distance = np.sort(
        brute_force.distances(source, minority.to_numpy()), axis=1
    )[:, 5]
    assert list(synthetic.sample_id) == list(range(1, len(synthetic) + 1))
    assert (synthetic.source_id != synthetic.neighbour_id).all() and (
        synthetic.bankrupt == 1
    ).all()
    assert (
        np.linalg.norm(source - neighbour, axis=1) <= fifth_neighbour_distance + 1e-9
    ).all()
    assert (
        synthetic.gap.between(0, 1, inclusive="left").all()
        and abs(synthetic.gap.mean() - 0.5) < 0.08
    )
    assert synthetic.source_id.nunique() > 0.95 * len(minority)
    expected = source + synthetic.gap.to_numpy()[:, None] * (neighbour - source)
    np.testing.assert_allclose(synthetic[minority.columns], expected, atol=1e-9)
    assert (
        synthetic[[name for name in FIRMS.modelled if name not in minority]]
        .isna()
        .all(axis=None)
    )


def test_oversampling_balances_classes(spark, data_dir):
    firms, x = brute_force.model_input(data_dir, FIRMS)
    synthetic = to_pandas(preparation.smote_oversample(spark, data_dir), "sample_id")
    assert len(synthetic) == len(firms) - 2 * firms.bankrupt.sum()
    assert_interpolated_between_neighbours(
        synthetic, x.set_index(firms.row_id)[firms.bankrupt.to_numpy() == 1]
    )


def test_prepared_firms_are_filtered_scaled_and_balanced(spark, small_dir):
    firms, x = brute_force.model_input(small_dir, FIRMS)
    is_inlier = (x.abs() <= 3).all(axis=1)
    expected = brute_force.standardise(
        brute_force.clean(firms, FIRMS.modelled)[is_inlier]
    ).set_index(firms.row_id[is_inlier])
    result = to_pandas(preparation.prepare_firms(spark, small_dir), "sample_id")
    original = result[~result.synthetic]
    assert list(original.sample_id) == list(expected.index) and original[
        ["source_id", "gap"]
    ].isna().all(axis=None)
    np.testing.assert_allclose(original[expected.columns], expected, atol=1e-9)
    assert result.bankrupt.mean() == 0.5
    assert_interpolated_between_neighbours(
        result[result.synthetic], expected[firms.bankrupt[is_inlier].to_numpy() == 1]
    )
