"""Tests for class balancing after outlier removal."""

import numpy as np
import pyarrow as pa
import pytest

from foldsmith import Roles
from foldsmith.errors import InvalidDataError
from foldsmith.operators.oversampling import Smote
from foldsmith.plans.prepare import prepare_table
from foldsmith.runtime import materialise_as_parquet
from tests.helpers import assert_same_rows, physical_plan, count_input_rows

EXACT_SMOTE = Smote(exact=True)


@pytest.fixture(scope="module")
def odd_rows(spark):
    """Return a DataFrame with two outliers, a numeric null, a NaN, null strings and two duplicate rows."""
    x = [None, np.nan, 1e6, 1e6, *np.random.default_rng(0).uniform(size=56)]
    table = pa.table(
        {
            "row_id": range(60),
            "label": [1, 0, 0] * 20,
            "x": x,
            "text": [None, "a", "b", "a"] * 15,
        }
    )
    return materialise_as_parquet(
        spark.createDataFrame(pa.concat_tables([table, table[:2]]))
    )


def test_balancing_does_not_rescan_source(spark, odd_rows):
    baseline = count_input_rows(spark, lambda: prepare_table(spark, odd_rows, Roles()))
    assert (
        count_input_rows(
            spark, lambda: prepare_table(spark, odd_rows, Roles(), balance=EXACT_SMOTE)
        )
        == baseline
    )
    assert "FileScan" not in physical_plan(
        prepare_table(spark, odd_rows, Roles(), balance=EXACT_SMOTE).table
    )


@pytest.mark.parametrize("scale", [True, False])
def test_balancing_matches_standalone_smote_with_nulls_and_duplicates(
    spark, odd_rows, scale
):
    prepared = prepare_table(spark, odd_rows, Roles(), scale=scale, balance=EXACT_SMOTE)
    assert prepared.rows_removed == 2 and dict(
        prepared.table.groupBy("label").count().collect()
    ) == {0: 40, 1: 40}
    unbalanced = prepare_table(spark, odd_rows, Roles(), scale=scale)
    assert_same_rows(prepared.table, EXACT_SMOTE.balanced(unbalanced.table, Roles()))


def test_balancing_rejects_empty_table(spark, odd_rows):
    with pytest.raises(InvalidDataError, match="two classes"):
        prepare_table(spark, odd_rows.limit(0), Roles(), balance=EXACT_SMOTE)
