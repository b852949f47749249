"""Tests for ranks, running totals, quantiles and fold assignment, including the large-table code paths."""

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from foldsmith.operators import batches, grouping, ordering, quantiles
from foldsmith.operators.folds import (
    assign_consecutive_folds,
    fold_splits,
    assign_shuffled_folds,
)
from foldsmith.operators.grouping import with_group_aggregates
from tests.helpers import to_pandas

QUANTILE_LEVELS = [0.0, 0.1, 0.25, 0.5, 0.75, 1.0]


@pytest.mark.parametrize("descending", [False, True])
def test_running_totals_with_skewed_and_null_keys(spark, descending):
    rng = np.random.default_rng(0)
    pdf = pd.DataFrame(
        {
            "key": rng.choice(["hot", "hot", "a", None], 3000),
            "at": rng.lognormal(0, 9, 3000),
        }
    )
    pdf["amount"] = rng.integers(0, 9, 3000)
    bucketed_df = ordering.with_value_ranges(spark.createDataFrame(pa.table(pdf)), "at")
    result = to_pandas(
        ordering.running_totals(bucketed_df, ["key"], ["at"], ["amount"], descending),
        "at",
    )
    groups = (
        pdf.sort_values("at", ascending=not descending)
        .groupby("key", dropna=False)
        .amount
    )
    sorted_index = pdf.sort_values("at").index
    assert list(result.amount_running) == list(groups.cumsum()[sorted_index])
    assert list(result.amount_total) == list(groups.transform("sum")[sorted_index])
    assert to_pandas(bucketed_df)[ordering.RANGE_COLUMN].value_counts().max() < 300


@settings(max_examples=12, deadline=None, database=None, derandomize=True)
@given(
    st.lists(
        st.one_of(
            st.none(), st.just(float("nan")), st.integers(-2, 2), st.floats(-1e9, 1e9)
        ),
        max_size=30,
    )
)
def test_exact_quantiles_on_small_inputs(spark, values):
    df = spark.createDataFrame(pa.table({"a.b c": pa.array(values, pa.float64())}))
    non_null = pd.Series(values, dtype=float).dropna()
    expected = (
        pytest.approx(np.quantile(non_null, QUANTILE_LEVELS), rel=1e-9)
        if len(non_null)
        else [None] * len(QUANTILE_LEVELS)
    )
    assert (
        quantiles.exact_quantiles(df, ["a.b c"], QUANTILE_LEVELS)["a.b c"] == expected
    )


@pytest.mark.parametrize("small_group", [ordering.SMALL_GROUP, 0])
def test_exact_quantiles_on_large_inputs(spark, monkeypatch, small_group):
    monkeypatch.setattr(ordering, "SMALL_GROUP", small_group)
    monkeypatch.setattr(quantiles, "SMALL_GROUP", small_group)
    monkeypatch.setattr(quantiles, "COLUMNS_PER_SCAN", 3)
    rng, n = np.random.default_rng(1), 40_002
    columns = {
        "smooth": rng.normal(size=n),
        "hot": np.where(rng.random(n) < 1 / 3, 0.0, rng.normal(size=n)),
        "two_masses": np.arange(n) % 2 * 1e10 + rng.random(n),
        "ascending": np.arange(n, dtype=float),
    }
    actual = quantiles.exact_quantiles(
        spark.createDataFrame(pa.table(columns)).repartition(5),
        list(columns),
        QUANTILE_LEVELS,
    )
    for name, values in columns.items():
        assert actual[name] == pytest.approx(
            np.quantile(values, QUANTILE_LEVELS), rel=1e-13
        )


def test_stratified_folds_depend_on_seed_but_not_partitioning(spark):
    df = spark.range(1003).selectExpr(
        "id * 9000000007 - 5 AS id", "int(id % 11 = 0) + int(id % 2 = 0) AS label"
    )

    def assign_folds(input_df, seed):
        return to_pandas(
            assign_shuffled_folds(input_df, "id", 4, seed, stratify_by="label"), "id"
        )

    assignments = assign_folds(df, 1)
    assert assignments.equals(
        assign_folds(df.repartition(7).sortWithinPartitions(F.desc("id")), 1)
    )
    assert (assignments.fold != assign_folds(df, 2).fold).mean() > 0.6
    counts = pd.crosstab(assignments.fold, assignments.label).to_numpy()
    assert np.ptp(counts, axis=0).max() <= 1 and np.ptp(counts.sum(axis=1)) <= 1


def test_fold_splits_are_disjoint_and_cover_all_rows(spark):
    splits = fold_splits(assign_shuffled_folds(spark.range(10), "id", 3), 3)
    split_ids = [[{row.id for row in df.collect()} for df in split] for split in splits]
    assert all(train == set(range(10)) - test for train, test in split_ids)
    assert sorted(row_id for _, test in split_ids for row_id in test) == list(range(10))
    with pytest.raises(ValueError, match="at least 2"):
        assign_shuffled_folds(spark.range(10), "id", 1)


def test_consecutive_folds_order_ids_beyond_double_precision(spark):
    df = spark.range(13).selectExpr(f"id + {2**62} AS id").repartition(3)
    assert list(to_pandas(assign_consecutive_folds(df, "id"), "id").fold) == [
        5 * i // 13 + 1 for i in range(13)
    ]


@pytest.mark.parametrize("broadcast_groups", [grouping.BROADCAST_GROUPS, 0])
def test_group_aggregates_match_pandas_with_broadcast_or_salted_join(
    spark, monkeypatch, broadcast_groups
):
    monkeypatch.setattr(grouping, "BROADCAST_GROUPS", broadcast_groups)
    df = spark.range(60_000).selectExpr("id", "IF(id % 3 = 0, NULL, id % 5) AS key")
    result = to_pandas(
        with_group_aggregates(
            df, ["key"], "id", {"top": (F.max, "id"), "n": (F.sum, F.lit(1))}
        )
    )
    groups = result.groupby("key", dropna=False).id
    assert len(result) == 60_000
    assert (result.top == groups.transform("max")).all() and (
        result.n == groups.transform("size")
    ).all()


@pytest.mark.parametrize(("fan_in", "partitions"), [(64, 9), (64, None), (4, 9)])
def test_batch_aggregates_are_the_same_at_any_merge_depth(
    spark, monkeypatch, fan_in, partitions
):
    monkeypatch.setattr(batches, "FAN_IN", fan_in)

    def aggregate_by_parity(batch):
        ids = batch["id"].to_numpy()
        return [
            (
                parity,
                (int(ids[ids % 2 == parity].sum()), int((ids % 2 == parity).sum())),
            )
            for parity in (0, 1)
        ]

    totals = batches.aggregate_batches(
        spark.range(0, 100, numPartitions=9), aggregate_by_parity, partitions=partitions
    )
    assert totals == {0: (2450, 50), 1: (2500, 50)}
