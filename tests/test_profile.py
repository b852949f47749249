"""Tests for profiling operators against known results."""

from datetime import datetime

import numpy as np
import pandas as pd
import pytest

from foldsmith.errors import InvalidDataError
from foldsmith.operators import correlation, mutual_information, profile
from foldsmith.operators.distributions import (
    binned_densities,
    exact_densities,
    histograms,
)
from foldsmith.operators.duplicates import Duplicates
from foldsmith.operators.statistics import Statistics, summarise_columns
from tests import brute_force
from tests.helpers import matrix_table, make_table, to_pandas, collect_column

NAN = float("nan")


def test_skewness_and_kurtosis_are_bias_corrected_and_zero_for_constants(spark):
    df = make_table(
        spark, a=[1, 2, 3, 4, 10], constant=[0.1] * 5, two=[1.0, 2.0, NAN, None, None]
    )
    a, constant, two_values = summarise_columns(
        df.repartition(3), ["a", "constant", "two"]
    ).values()
    assert (a.skewness, a.kurtosis) == pytest.approx((1.697056, 3.152))
    assert (constant.mean, constant.variance, constant.skewness, constant.kurtosis) == (
        0.1,
        0,
        0,
        0,
    )
    assert (
        two_values.n,
        two_values.variance,
        two_values.skewness,
        two_values.kurtosis,
    ) == (2, 0.5, None, None)


def test_histograms_include_max_in_last_bin_and_pad_constant_ranges(spark):
    statistics = Statistics(
        make_table(spark, a=[0, 2, 4, 10], constant=[3] * 4), ["a", "constant"]
    )
    result = to_pandas(histograms(statistics, bins=5), "feature", "bin")
    assert list(result.n) == [1, 1, 1, 0, 1, 0, 0, 4, 0, 0] and result.bin_low[5] == 2.5


def test_automatic_bins_match_numpy(spark):
    values = np.random.default_rng(0).lognormal(size=3000)
    result = to_pandas(
        histograms(Statistics(make_table(spark, a=values), ["a"]), bins=None), "bin"
    )
    assert list(result.n) == list(np.histogram(values, "auto")[0])


def test_binned_density_is_accurate_when_grid_is_coarser_than_bandwidth(spark):
    values = np.append(np.random.default_rng(0).normal(size=30_000), 3000.0)
    statistics = Statistics(make_table(spark, a=values), ["a"])
    exact, binned = (
        to_pandas(f(statistics, 200, 0.5), "grid_no").density
        for f in (exact_densities, binned_densities)
    )
    np.testing.assert_allclose(binned, exact, rtol=0, atol=0.01 * exact.max())


def test_duplicate_detection_compares_untruncated_values(spark):
    text = "x" * 20_000
    timestamp = datetime(2024, 1, 1)
    df = make_table(
        spark,
        number=[None, NAN, 0.0, -0.0, 0.0, 0.0, 1.0, 1.0],
        text=[None, None, text, text, text + "y", text, "", None],
        moment=[timestamp] * 5 + [timestamp.replace(microsecond=1)] * 3,
    )
    duplicates = Duplicates.find(df, "row_id")
    assert sorted(duplicates.repeated_rows().collect()) == [(1, 0, 2), (3, 2, 2)]
    assert duplicates.summary().collect() == [(8, 2, 25.0)]


def test_class_weights_sum_to_the_row_count(spark):
    assert collect_column(
        profile.with_class_weights(make_table(spark, y=[0, 0, 0, 1]), "y"), "weight"
    ) == [2 / 3] * 3 + [2]
    assert profile.class_balance(make_table(spark, y=[0, 0]), "y").collect() == [
        (0, 2, 1.0, None, True, 1.0)
    ]
    with pytest.raises(InvalidDataError, match="cannot be a class label"):
        profile.class_sizes(spark.range(5000), "id")


def test_pair_correlations_handle_offsets_extreme_values_and_partially_constant_columns(
    spark,
):
    rng = np.random.default_rng(3)
    base = rng.normal(size=400)
    pdf = pd.DataFrame(
        {
            "offset": 1e9 + base,
            "stray": np.where(np.arange(400) < 250, 1e12, base + rng.normal(size=400)),
            "late": np.where(np.arange(400) < 250, NAN, base + rng.normal(size=400)),
            "flat_late": np.where(np.arange(400) < 250, base, 0.1),
        }
    )
    pairs_df = correlation.pair_correlations(
        make_table(spark, **pdf).repartition(5), list(pdf)
    )
    actual = to_pandas(correlation.to_symmetric_matrix(pairs_df)).pivot(
        index="feature1", columns="feature2", values="r"
    )
    expected = pdf.assign(offset=pdf.offset - 1e9).corr()
    assert np.isnan(expected.late.flat_late)
    np.testing.assert_allclose(actual.loc[list(pdf), list(pdf)], expected, atol=1e-7)
    assert correlation.redundant_pairs(pairs_df, 0.999).count() == 0


@pytest.mark.parametrize("values_per_task", [1_000_000, 700])
def test_mutual_information_detects_nonlinear_dependence(
    spark, monkeypatch, values_per_task
):
    monkeypatch.setattr(mutual_information, "VALUES_PER_TASK", values_per_task)
    x = np.random.default_rng(2).normal(size=(4000, 2))
    y = np.digitize(np.abs(x[:, 0]) + 0.3 * np.sin(np.arange(4000)), [0.5, 1.5])
    df = matrix_table(spark, x, y)
    result = to_pandas(
        mutual_information.mutual_information_scores(
            df, ["x0", "x1"], "label", "row_id"
        )
    )
    expected = [brute_force.mutual_information(values, y) for values in x.T]
    assert list(result.feature) == ["x0", "x1"] and expected[0] > 0.4
    assert list(result.mi) == pytest.approx(expected, abs=1e-9)
