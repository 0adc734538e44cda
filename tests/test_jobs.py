"""Test the end-to-end jobs, their output tables and the CLI."""

import json
import re
import runpy
from pathlib import Path

import pytest
from pyspark.errors import AnalysisException
from pytest import approx
from evenhand.queries import QUERIES


def assert_model_quality(evaluation) -> None:
    assert evaluation.tp + evaluation.fp + evaluation.tn + evaluation.fn == evaluation.n
    assert evaluation.accuracy >= 0.77 and evaluation.f1 >= 0.5


@pytest.mark.parametrize("name", [name for name in QUERIES if name.endswith("_job")])
def test_jobs_fail_on_missing_input(spark, tmp_path, name):
    with pytest.raises(AnalysisException):
        QUERIES[name](spark, str(tmp_path))


def test_readme_example_runs_on_custom_dataset(spark, tmp_path, capsys):
    readme = (Path(__file__).parent.parent / "README.md").read_text(encoding="utf-8")
    example = re.findall(r"```python\n(.*?)```", readme, re.DOTALL)[-1]
    loans = spark.range(20_000).selectExpr(
        "id AS loan_id",
        "id % 97 AS amount",
        "if(id % 2 = 0, 'north', 'south') AS region",
        "int(amount < if(region = 'north', 60, 30)) AS repaid",
    )
    (tmp_path / "example.py").write_text(example)
    runpy.run_path(str(tmp_path / "example.py"), {"spark": spark, "loans": loans})
    stdout = capsys.readouterr().out
    assert "disparate_impact" in stdout and "importance_rank" in stdout
