"""Tests for validation, imputation, encoding, scaling and outlier handling against known results."""

from datetime import date

import pytest
from pyspark.sql import functions as F

from foldsmith import Roles
from foldsmith.errors import EmptySelectionError, InvalidDataError, NotFittedError
from foldsmith.operators import encoding, ordering
from foldsmith.operators.cleaning import Cleaner
from foldsmith.operators.encoding import Encoder
from foldsmith.operators.imputation import Imputer
from foldsmith.operators.outliers import flag_outliers, iqr_fences, remove_outliers
from foldsmith.operators.scaling import Standardiser
from foldsmith.operators.statistics import Statistics
from foldsmith.operators.validation import null_report, find_invalid_rows
from foldsmith.plans.prepare import clean_table, prepare_table
from tests.helpers import physical_plan, make_table, to_pandas, collect_column

NAN, INF = float("nan"), float("inf")


def test_strict_validation_error_lists_first_five_features(spark):
    features = [f"f{index}" for index in range(7)]
    df = make_table(spark, label=[0, 1], **dict.fromkeys(features, [1.0, NAN]))
    with pytest.raises(InvalidDataError, match=r"'f4'\] and 2 more"):
        null_report(df, features, "label", strict=True)
    assert all(
        row.passed
        for row in null_report(
            df, features, "label", strict=True, allow_nulls=True
        ).collect()
    )
    with pytest.raises(InvalidDataError, match="Target 'f0'"):
        null_report(df, [], "f0", allow_nulls=True)


def test_finite_validation(spark):
    df = make_table(spark, a=[1.0, -INF, INF], b=[2.0, 1.0, None])
    report = sorted(find_invalid_rows(df, ["a", "b"], "row_id").collect())
    assert report == [(1, 0, 1, "infinite", "a"), (2, 1, 1, "missing", "b")]
    with pytest.raises(InvalidDataError, match="in row"):
        find_invalid_rows(df, ["a", "b"], "row_id", strict=True)
    with pytest.raises(InvalidDataError, match="no rows"):
        find_invalid_rows(df.limit(0), ["a"], "row_id")
    with pytest.raises(EmptySelectionError):
        find_invalid_rows(df, [], "row_id")


def test_imputer_drops_only_features_above_missing_rate_threshold(spark):
    df = make_table(spark, half=[1.0, 2.0, NAN, None], most=[1.0, None, NAN, None])
    assert Imputer().fit(df).dropped == ["most"]
    assert Imputer(drop_above=0.25).fit(df).dropped == ["half", "most"]


@pytest.mark.parametrize(
    ("numbers", "strings", "expected"),
    [
        ("median", "mode", (2.5, "a")),
        ("mean", "constant", (4.0, "Missing")),
        ("zero", "mode", (0.0, "a")),
    ],
)
def test_imputation_strategies(spark, numbers, strings, expected):
    df = make_table(spark, n=[1, 2, 3, 10, None], s=["b", "b", "a", "a", None])
    imputed_df = Imputer(numbers=numbers, strings=strings).fit(df).transform(df)
    assert (
        collect_column(imputed_df, "n")[-1],
        collect_column(imputed_df, "s")[-1],
    ) == expected


def test_imputer_raises_on_unknown_strategy_or_transform_before_fit(spark):
    with pytest.raises(ValueError, match="Fill numbers"):
        Imputer(numbers="mode")
    with pytest.raises(NotFittedError):
        Imputer().transform(spark.range(1))


def test_encoder_indexes_by_first_occurrence_and_flags_unseen_categories(spark):
    encoder = Encoder().fit(
        make_table(spark, s=["b", "", None, "b", "B"]).repartition(3)
    )
    assert collect_column(
        encoder.transform(make_table(spark, s=["", "b", "z", None, "B"])), "s"
    ) == [1, 0, -1, 2, 3]


@pytest.mark.parametrize("broadcast_bytes", [encoding.BROADCAST_BYTES, 0])
def test_encoder_uses_join_for_high_cardinality(
    spark, monkeypatch, without_automatic_broadcast, broadcast_bytes
):
    monkeypatch.setattr(encoding, "BROADCAST_BYTES", broadcast_bytes)
    monkeypatch.setattr(ordering, "SMALL_GROUP", 0)
    streets = [
        "hot" if row % 3 == 0 else None if row % 7 == 0 else f"s{row * 31 % 1500}"
        for row in range(6000)
    ]
    encoder = Encoder().fit(make_table(spark, **{"a.street": streets}))
    encoded_df = encoder.transform(make_table(spark, **{"a.street": [*streets, "new"]}))
    expected_codes = {
        street: code for code, street in enumerate(dict.fromkeys(streets))
    }
    assert collect_column(encoded_df, "a.street") == [
        *map(expected_codes.get, streets),
        -1,
    ]
    assert ("BroadcastHashJoin" in physical_plan(encoded_df)) == bool(broadcast_bytes)
    if not broadcast_bytes:
        partition_ids = to_pandas(
            encoded_df.withColumn("task", F.spark_partition_id())
        ).task
        assert partition_ids.value_counts(normalize=True).max() < 0.2


def test_scaling_uses_population_standard_deviation(spark):
    df = make_table(spark, a=[1.0, 2.0, 3.0, 4.0, NAN], constant=[0.1] * 5)
    scaled_df = Standardiser().fit(df).transform(df)
    assert collect_column(scaled_df, "a") == [
        *(pytest.approx(diff / 1.118034) for diff in (-1.5, -0.5, 0.5, 1.5)),
        None,
    ]
    assert collect_column(scaled_df, "constant") == [0.0] * 5


@pytest.mark.parametrize(("zeros", "remaining"), [(9, 11), (10, 11)])
def test_z_score_of_exactly_three_is_not_an_outlier(spark, zeros, remaining):
    df = make_table(spark, a=[0.0] * zeros + [100.0, NAN])
    assert remove_outliers(Statistics(df, ["a"])).count() == remaining


def test_interquartile_fences(spark):
    statistics = Statistics(make_table(spark, a=[1, 2, 3, 4, 10, None]), ["a"])
    assert iqr_fences(statistics).limits == {"a": (-1, 7)}
    assert collect_column(flag_outliers(statistics), "iqr_outlier") == [False] * 4 + [
        True,
        False,
    ]


def test_cleaning_handles_mixed_types_and_special_characters_in_column_names(spark):
    columns = {
        "Sold? (%)": [10, 20, 30],
        " Lot.Area`": [1.0, None, 3.0],
        "day": [date(2024, 1, 2), date(2024, 1, 1), None],
        "flag": [True, False, True],
        "value": ["x", None, None],
    }
    result = clean_table(
        spark, make_table(spark, **columns), Roles("Sold? (%)"), drop=["absent"]
    )
    assert sorted(result.table.collect()) == [
        (0, 10, 1.0, 0, 1.0),
        (1, 20, 2.0, 1, 0.0),
        (2, 30, 3.0, 1, 1.0),
    ]
    assert result.report().collect() == [(3, 4, 3, 4, ["value"], ["day"], 0)]


def test_cleaning_rejects_invalid_targets_and_remaining_missing_values(spark):
    with pytest.raises(InvalidDataError, match="missing in 1 rows"):
        clean_table(spark, make_table(spark, label=[1.0, NAN], a=[1, 2]), Roles())
    with pytest.raises(InvalidDataError, match="cannot be logged"):
        clean_table(
            spark, make_table(spark, label=[1, 0], a=[1, 2]), Roles(), log_target=True
        )
    with pytest.raises(InvalidDataError, match="no target"):
        clean_table(spark, make_table(spark, a=[1, 2]), Roles())
    with pytest.raises(InvalidDataError, match="still have gaps"):
        Cleaner(drop_above=1.0).fit(make_table(spark, label=[1, 2], a=[NAN, NAN]))


def test_preparation_steps_can_be_disabled(spark):
    df = make_table(spark, label=[1] * 12, a=[0.0] * 10 + [1.0, 100.0])
    unscaled = prepare_table(spark, df, Roles(), scale=False)
    assert unscaled.rows_removed == 1 and max(collect_column(unscaled.table, "a")) == 1
    assert prepare_table(spark, df, Roles()).rows_removed == 1
    assert prepare_table(spark, df, Roles(), z_threshold=4).rows_removed == 0
    assert prepare_table(spark, df, Roles(), remove_outliers=False).table.count() == 12
