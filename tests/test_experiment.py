"""Test the experiment job's options and error handling, and the CLI."""

from dataclasses import dataclass, replace

import numpy as np
import pandas as pd
import pytest

from foldsmith import cli
from foldsmith.learning.linear import LeastSquares
from foldsmith.plans.diagnostics import diagnose
from tests.helpers import matrix_table, read_report_table


@pytest.fixture
def table(spark):
    x = np.random.default_rng(0).normal(size=(300, 3))
    return matrix_table(spark, x, 10 + x[:, 0])


@dataclass(eq=False)
class FeatureCountBiasedModel(LeastSquares):
    def fit_views(self, blocks, views):
        models = super().fit_views(blocks, views)
        return {
            name: replace(model, intercept=model.intercept + len(model.coefficients))
            for name, model in models.items()
        }


def make_binary_table(spark, labels):
    x = np.random.default_rng(0).normal(size=(300, 3))
    return matrix_table(
        spark, x[:, :2], np.array(labels)[(x[:, 0] + x[:, 2] > 0.7).astype(int)]
    )


@pytest.fixture
def export(tmp_path):
    rng = np.random.default_rng(1)
    df = pd.DataFrame(
        rng.normal(size=(300, 3)), columns=[" Debt/Equity (%)", "Lot.Area", "value"]
    )
    df.insert(0, "Failed?", (df["Lot.Area"] > 0.8).astype(int))
    df["kind"] = rng.choice(["a, b", "c", None], 300)
    df.loc[::9, "value"] = None
    df.to_csv(tmp_path / "export.csv", index=False, na_rep="NA")
    return str(tmp_path / "export.csv")


@pytest.mark.parametrize(
    ("arguments", "name", "check"),
    [
        (
            "experiment --task classification --model lda --selector ttest",
            "summary",
            lambda df: df.accuracy[0] > 0.85,
        ),
        ("profile --task classification", "findings", lambda df: df.n_rows[0] == 300),
        ("profile --task regression", "target_histogram", lambda df: len(df) == 60),
        (
            "audit",
            "feature_rankings",
            lambda df: df.feature[df.mi.idxmax()] == "Lot.Area",
        ),
        ("diagnose", "curve_areas", lambda df: df.mean_auc.min() > 0.9),
        (
            "prepare --balance --no-scale",
            "table",
            lambda df: df["Failed?"].mean() == 0.5,
        ),
    ],
    ids=lambda value: value.split()[0] if isinstance(value, str) else "",
)
def test_cli_handles_special_characters_in_csv_column_names(
    spark, export, tmp_path, arguments, name, check
):
    job, *options = arguments.split()
    cli.main([job, export, str(tmp_path / "out"), "--target", "Failed?", *options])
    assert check(read_report_table(tmp_path / "out", name))


def test_cli_exits_with_error_message_on_invalid_data(spark, export, tmp_path, capsys):
    with pytest.raises(SystemExit, match="1"):
        cli.main(["prepare", export, str(tmp_path / "out"), "--target", "value"])
    assert "Target 'value' is missing in 34 rows" in capsys.readouterr().err
