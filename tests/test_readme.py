"""Verify that the Python examples in the README run unmodified."""

import re
from pathlib import Path

import pytest

EXAMPLES = re.findall(
    r"```python\n(.*?)```",
    (Path(__file__).parents[1] / "README.md").read_text(),
    re.DOTALL,
)


@pytest.mark.parametrize(
    "example", EXAMPLES, ids=["experiment", "pipeline", "evaluation"]
)
def test_example_prints_table(spark, tiny_dir, tmp_path, capsys, example):
    exec(example, {"spark": spark, "data_dir": tiny_dir, "output": str(tmp_path)})
    assert len(capsys.readouterr().out.splitlines()) > 5
