"""Tests for oversampling a class that is too large to broadcast."""

import numpy as np

from foldsmith import Roles
from foldsmith.operators import oversampling
from foldsmith.operators.oversampling import OversamplingTarget, Smote
from tests.helpers import assert_same_rows, matrix_table, physical_plan


def test_draws_are_grouped_by_neighbour_pair_in_bounded_batches(spark):
    targets = [OversamplingTarget(1000, 50_000), OversamplingTarget(6, 50_000)]
    pairs_df = Smote()._by_pair(Smote()._draws(spark.range(1), targets, 1), targets)
    n_rows, n_draws, max_draws = pairs_df.selectExpr(
        "count(*)", "sum(size(draws))", "max(size(draws))"
    ).first()
    assert (
        n_draws == 100_000
        and n_rows < 6000
        and max_draws < 2 * oversampling.DRAWS_PER_PAIR
    )


def test_grouped_draws_match_broadcast_result(
    spark, monkeypatch, without_automatic_broadcast
):
    df = matrix_table(
        spark,
        np.random.default_rng(0).normal(size=(5000, 3)),
        (np.arange(5000) < 6).astype(int),
    )
    expected_df = Smote().synthetic_rows(df, Roles())
    monkeypatch.setattr(oversampling, "BROADCAST_BYTES", 0)
    actual_df = Smote().synthetic_rows(df, Roles())
    assert "collect_list" in physical_plan(actual_df)
    assert_same_rows(actual_df, expected_df)
