"""The quick profile shares scans across operators and matches the results of running them separately."""

import math

import numpy as np
import pyarrow as pa
import pytest

from foldsmith import Roles
from foldsmith.errors import InvalidDataError
from foldsmith.operators import correlation, profile
from foldsmith.operators.statistics import Statistics
from foldsmith.plans.profiling import quick_profile
from foldsmith.runtime import materialise_as_parquet
from tests.helpers import assert_same_rows, count_input_rows, make_table

ROLES = Roles(ignored=("ignored",))
EDGE_CASE_ROWS = pa.table(
    {
        "row_id": [1, 1, 2, 3, 4, 5, 6, 7, 8],
        "label": [0, 0, 1, None, 0, 1, None, 0, 1],
        "gaps": [1.0, 1.0, math.nan, 90.0, None, 2.0, 1.5, 0.5, 3.0],
        "flat_where_labelled": [2, 2, 2, 50, 2, 2, -7, 2, 2],
        "empty": pa.array([None] * 9, pa.float64()),
        "ignored": [0, 0, 1, 1, 0, 1, 0, 0, 1],
        "text": ["a", "a", None, "", "b", None, "a", "b", "b"],
    }
)


def test_classification_profile_scans_source_eight_times(spark, tmp_path):
    df = materialise_as_parquet(
        make_table(
            spark, label=np.arange(500) % 2, x=np.arange(500.0), text=["a"] * 500
        )
    )
    assert (
        count_input_rows(
            spark,
            lambda: quick_profile(spark, df, ROLES, "classification", str(tmp_path)),
        )
        == 8 * 500
    )


def test_summarised_columns_are_not_rescanned_for_missing_values(spark):
    df = materialise_as_parquet(spark.createDataFrame(EDGE_CASE_ROWS))
    summaries = Statistics(df, ["gaps"]).summaries
    fail_on_read_df = df.selectExpr("double(raise_error('read again')) AS gaps", "text")
    actual_df = profile.column_profile(
        fail_on_read_df, fail_on_read_df.columns, summaries
    )
    assert_same_rows(actual_df, profile.column_profile(df, fail_on_read_df.columns))


@pytest.mark.parametrize(
    ("rows", "counts", "correlated"),
    [(9, (9, 4, 3, 15, 1), ["gaps"]), (0, (0, 0, 0, 0, 0), [])],
    ids=["odd", "empty"],
)
def test_profile_matches_standalone_operators_with_nulls_and_duplicates(
    spark, tmp_path, rows, counts, correlated
):
    df = materialise_as_parquet(spark.createDataFrame(EDGE_CASE_ROWS).limit(rows))
    report = quick_profile(spark, df, ROLES, "classification", str(tmp_path))
    columns = df.columns[1:]
    assert (
        report["findings"]
        .select("n_rows", "n_class_0", "n_class_1", "n_missing", "n_duplicates")
        .first()
        == counts
    )
    assert [
        row.feature for row in report["target_correlations"].collect()
    ] == correlated
    expected = {
        "classes": profile.class_balance(df, "label"),
        "missing_values": profile.column_profile(df, columns).where("n_missing > 0"),
        "most_outliers": profile.feature_boxes(Statistics(df, columns[:-1])).where(
            "n_outliers > 0"
        ),
        "target_correlations": correlation.top_target_correlations(
            df, ROLES.numeric(df), "label"
        ),
    }
    for name, expected_df in expected.items():
        assert_same_rows(report[name], expected_df)


@pytest.mark.parametrize(
    "labels",
    [[*range(-499, 501), None], np.linspace(0, 1, 1001)],
    ids=["whole numbers and null", "fractions"],
)
def test_classification_profile_rejects_high_cardinality_target(
    spark, tmp_path, labels
):
    with pytest.raises(InvalidDataError, match="cannot be a class label"):
        quick_profile(
            spark,
            make_table(spark, label=labels),
            ROLES,
            "classification",
            str(tmp_path),
        )
