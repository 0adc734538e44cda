"""Helpers for comparing query results with expected rows, reference SQL and probabilities."""

import math
from contextlib import contextmanager
from operator import itemgetter
from pathlib import Path

import duckdb
import pandas as pd
import pyarrow as pa

from evenhand.sources.tables import SCHEMAS


def run_sql(sql: str, tables_dir: str) -> pa.Table:
    with duckdb.connect() as db:
        db.execute("SET TimeZone = 'UTC'")
        for name in SCHEMAS:
            path = Path(tables_dir) / f"{name}.parquet"
            if path.exists():
                files = path / "*.parquet" if path.is_dir() else path
                db.read_parquet(str(files)).create_view(name)
        return db.sql(sql).to_arrow_table()


def assert_same_rows(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that columns and rows match within floating-point tolerance, ignoring row order."""
    assert actual.column_names == expected.column_names
    assert actual.num_rows == expected.num_rows
    sort_keys = [
        (field.name, "ascending")
        for field in actual.schema
        if not (pa.types.is_floating(field.type) or pa.types.is_nested(field.type))
    ]
    sorted_rows = (table.sort_by(sort_keys).to_pylist() for table in (actual, expected))
    for got, wanted in zip(*sorted_rows):
        assert _is_close(
            list(got.values()), list(wanted.values())
        ), f"{got} != {wanted}"


def _is_close(got, wanted) -> bool:
    if got == wanted:
        return True
    if isinstance(got, list) and isinstance(wanted, list):
        return len(got) == len(wanted) and all(map(_is_close, got, wanted))
    if isinstance(got, float) and wanted is not None:
        both_nan = math.isnan(got) and math.isnan(wanted)
        return both_nan or math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-10)
    return False


def collect_by_key(df, *key_cols: str) -> dict:
    """Collect rows into a dict keyed by ``key_cols``, asserting that the keys are unique."""
    rows = df.collect()
    by_key = {itemgetter(*key_cols)(row): row for row in rows}
    assert len(by_key) == len(rows)
    return by_key


def assert_binomial(successes: int, trials: int, probability: float) -> None:
    """Assert that ``successes`` is within five standard deviations of the binomial mean."""
    stddev = math.sqrt(trials * probability * (1 - probability))
    assert abs(successes - trials * probability) <= 5 * stddev


def rank_auc(scores: pd.Series, labels: pd.Series) -> float:
    n_positive = labels.sum()
    return (scores.rank()[labels == 1].mean() - (n_positive + 1) / 2) / (
        len(labels) - n_positive
    )


def get_executed_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@contextmanager
def setting(spark, name: str, value: str):
    """Temporarily override a Spark session config value."""
    previous_value = spark.conf.get(name, None)
    spark.conf.set(name, value)
    try:
        yield
    finally:
        if previous_value is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, previous_value)
