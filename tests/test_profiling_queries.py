"""Tests for profiling queries with no SQL equivalent, checked against NumPy reference computations."""

import numpy as np
import pytest

from foldsmith.queries import profiling
from foldsmith.queries.datasets import FIRMS
from tests import brute_force
from tests.helpers import read_pandas, to_pandas, read_report_table


def test_variance_inflation_matches_one_regression_per_feature(spark, data_dir):
    x = brute_force.clean(read_pandas(data_dir, "firms"), FIRMS.modelled)
    result = to_pandas(profiling.variance_inflation(spark, data_dir)).set_index(
        "feature"
    )
    assert list(result.index) == list(x)
    for column, pdf in (("vif", x), ("vif_centred", brute_force.standardise(x))):
        normalised = (pdf / np.linalg.norm(pdf, axis=0)).fillna(0.0)
        for name in normalised:
            others = normalised.drop(columns=name)
            rss = np.sum(
                (
                    normalised[name]
                    - others @ np.linalg.lstsq(others, normalised[name], rcond=1e-10)[0]
                )
                ** 2
            )
            expected = 1 / rss if rss > 1e-10 else np.nan
            assert result.loc[name, column] == pytest.approx(
                expected, rel=1e-8, nan_ok=True
            )
    assert list(result.level) == list(
        np.select([result.vif <= 5, result.vif <= 10], ["low", "moderate"], "severe")
    )


def test_approximate_profile_is_within_error_bounds(spark, data_dir):
    firms = read_pandas(data_dir, "firms")
    result = to_pandas(profiling.approx_feature_profile(spark, data_dir))
    assert sorted(result.feature) == sorted(FIRMS.features)
    for row in result.itertuples():
        values = firms[row.feature].dropna()
        assert (row.n, row.min_value, row.max_value) == pytest.approx(
            (len(values), values.min(), values.max()), rel=0, abs=0, nan_ok=True
        )
        assert abs(row.n_distinct - values.nunique()) <= 0.03 * values.nunique()
        for probability, quartile in (
            (0.25, row.q1),
            (0.5, row.median),
            (0.75, row.q3),
        ):
            assert (values < quartile).sum() <= (probability + 0.001) * row.n + 1
            assert (values <= quartile).sum() >= (probability - 0.001) * row.n - 1


def test_binned_density_error_is_within_one_percent_of_peak(spark, data_dir):
    firms = read_pandas(data_dir, "firms")
    result = to_pandas(profiling.approx_feature_densities(spark, data_dir), "grid_no")
    assert set(result.feature) == {
        name for name in FIRMS.features if firms[name].nunique() > 1
    }
    for name, curve in result.groupby("feature"):
        values = firms[name].dropna().to_numpy()
        bandwidth = values.std(ddof=1) * len(values) ** -0.2
        padding = np.ptp(values) / 2
        grid = np.linspace(values.min() - padding, values.max() + padding, 1000)
        exact = (
            np.exp(-(((grid[:, None] - values) / bandwidth) ** 2) / 2).mean(axis=1)
            / bandwidth
            / np.sqrt(2 * np.pi)
        )
        np.testing.assert_allclose(curve.x, grid, atol=1e-12 * padding)
        np.testing.assert_allclose(
            curve.density, exact, rtol=0, atol=0.01 * exact.max()
        )


def test_deep_profile_returns_findings_and_writes_reports(spark, data_dir, tmp_path):
    firms = read_pandas(data_dir, "firms")
    x, y = firms[FIRMS.features], firms.bankrupt
    non_constant = x.loc[:, x.nunique() > 1]
    is_z_outlier = (
        ((non_constant - non_constant.mean()) / non_constant.std(ddof=0)).abs() > 3
    ).any(axis=1)
    q1, q3 = x.quantile(0.25), x.quantile(0.75)
    abs_correlations = (
        non_constant.corr().abs().to_numpy()[np.triu_indices(non_constant.shape[1], 1)]
    )
    findings = (
        profiling.deep_profile_firms(spark, data_dir, str(tmp_path))
        .collect()[0]
        .asDict()
    )
    assert findings.pop("consensus") == sorted(
        read_report_table(tmp_path, "feature_rankings").query("consensus").feature
    )
    assert findings == pytest.approx(
        {
            "n_missing": x.isna().sum().sum(),
            "imbalance_ratio": (1 - y).sum() / y.sum(),
            "baseline_accuracy": 1 - y.mean(),
            "n_skewed": (non_constant.skew().abs() > 2).sum(),
            "n_high_pairs": (abs_correlations > 0.8).sum(),
            "pct_high_pairs": 100
            * (abs_correlations > 0.8).sum()
            / np.isfinite(abs_correlations).sum(),
            "n_z_outliers": is_z_outlier.sum(),
            "outlier_rate": y[is_z_outlier].mean(),
            "normal_rate": y[~is_z_outlier].mean(),
            "n_iqr_outliers": ((x < q1 - 1.5 * (q3 - q1)) | (x > q3 + 1.5 * (q3 - q1)))
            .any(axis=1)
            .sum(),
        }
    )
    for (
        name
    ) in "columns duplicates classes feature_statistics histograms variance_inflation z_outliers".split():
        assert len(read_report_table(tmp_path, name))
