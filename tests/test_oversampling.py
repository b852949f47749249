"""Tests for nearest neighbour search against brute-force distances, and for SMOTE edge cases."""

import numpy as np
import pyarrow as pa
import pytest

from foldsmith import Roles
from foldsmith.errors import InvalidDataError
from foldsmith.operators import neighbours, oversampling
from foldsmith.operators.oversampling import Smote
from tests import brute_force
from tests.helpers import assert_same_rows, matrix_table, physical_plan, to_pandas


@pytest.fixture
def small_tiles(monkeypatch):
    for name, value in (
        ("TILE_ROWS", 128),
        ("CELL_ROWS", 48),
        ("VISITORS_PER_TASK", 700),
        ("BLOCK_BYTES", 9000),
    ):
        monkeypatch.setattr(neighbours, name, value)


def actual_neighbour_distances(
    spark, groups: list[np.ndarray], tolerance: float | None
) -> list[np.ndarray]:
    tables = [
        pa.table(
            {
                "group": np.full(len(x), group, np.int32),
                "number": np.arange(len(x)),
                "position": x.tolist(),
            }
        )
        for group, x in enumerate(groups)
    ]
    points_df = spark.createDataFrame(pa.concat_tables(tables))
    group_sizes = {group: len(x) for group, x in enumerate(groups)}
    edges = to_pandas(
        neighbours.nearest_neighbours(points_df, group_sizes, 5, tolerance),
        "number",
        "slot",
    )
    assert (edges.number != edges.neighbour).all() and not edges.duplicated(
        ["group", "number", "neighbour"]
    ).any()
    return [
        np.linalg.norm(
            groups[group][group_edges.number] - groups[group][group_edges.neighbour],
            axis=1,
        ).reshape(-1, 5)
        for group, group_edges in edges.groupby("group")
    ]


def exact_neighbour_distances(x: np.ndarray) -> np.ndarray:
    return np.sort(brute_force.distances(x, x), axis=1)[:, 1:6]


def test_exact_search_handles_duplicates_and_outliers(spark, small_tiles):
    rng = np.random.default_rng(0)
    points = (
        np.where(rng.random((1500, 1)) < 1 / 3, 0.5, rng.normal(size=(1500, 4))) + 1e4
    )
    points[:2] = [[0] * 4, [-1e5] * 4]
    groups = [points, rng.normal(size=(6, 4))]
    for actual, x in zip(
        actual_neighbour_distances(spark, groups, None), groups, strict=True
    ):
        np.testing.assert_allclose(actual, exact_neighbour_distances(x), atol=1e-9)


def test_approximate_search_is_within_tolerance_in_high_dimensions(spark, small_tiles):
    x = np.random.default_rng(1).normal(size=(4000, 40))
    (actual,) = actual_neighbour_distances(spark, [x], 1.1)
    assert (actual <= 1.1 * exact_neighbour_distances(x)[:, -1:]).mean() > 0.97


@pytest.mark.parametrize("tolerance", [1.1, 1.01])
def test_approximate_search_is_within_tolerance_at_default_tile_size(spark, tolerance):
    x = np.random.default_rng(1).normal(size=(20_000, 47))
    (actual,) = actual_neighbour_distances(spark, [x], tolerance)
    kth_distances = np.array(
        [np.sort(np.linalg.norm(x - row, axis=1))[5] for row in x[-300:]]
    )
    assert (actual[-300:] <= tolerance * kth_distances[:, None]).mean() > 0.93


def make_three_class_table(spark, class_sizes=(40, 12, 6)):
    y = np.repeat(range(len(class_sizes)), class_sizes)
    return matrix_table(
        spark, np.random.default_rng(2).normal(size=(len(y), 3)) + 10 * y[:, None], y
    )


def test_smote_interpolates_within_each_minority_class(spark):
    balanced = to_pandas(Smote().balanced(make_three_class_table(spark), Roles()))
    assert (
        list(balanced.label.value_counts()) == [40, 40, 40]
        and balanced.synthetic.sum() == 62
    )
    assert ((balanced.x0 - 10 * balanced.label).abs() < 5).all()


def test_smote_does_not_depend_on_partitioning_or_join_strategy(
    spark, monkeypatch, without_automatic_broadcast
):
    expected_df = Smote().synthetic_rows(make_three_class_table(spark), Roles())
    monkeypatch.setattr(oversampling, "BROADCAST_BYTES", 0)
    shuffle_join_df = Smote().synthetic_rows(
        make_three_class_table(spark).repartition(7), Roles()
    )
    assert "Broadcast" not in physical_plan(shuffle_join_df)
    assert_same_rows(shuffle_join_df, expected_df)


def test_smote_skips_balanced_data_and_rejects_too_few_rows_or_classes(spark):
    assert (
        Smote().synthetic_rows(make_three_class_table(spark, (8, 8)), Roles()).count()
        == 0
    )
    with pytest.raises(InvalidDataError, match="5 rows is too small"):
        Smote().synthetic_rows(make_three_class_table(spark, (20, 5)), Roles())
    with pytest.raises(InvalidDataError, match="two classes"):
        Smote().synthetic_rows(make_three_class_table(spark, (20,)), Roles())
