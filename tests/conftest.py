import os
from typing import NamedTuple

import pandas as pd
import pytest
from pyspark.sql import DataFrame

from evenhand.operators import lookup, ordering
from evenhand.operators.noise import SECRET_CONF_KEY
from evenhand.runtime import build_session
from evenhand.sources.outputs import Outputs

pytest.register_assert_rewrite("tests.comparing")


@pytest.fixture(scope="session")
def spark():
    session = build_session(
        "evenhand-tests",
        **{
            "spark.master": "local[4]",
            "spark.driver.memory": "4g",
            "spark.sql.shuffle.partitions": "4",
            "spark.ui.showConsoleProgress": "false",
            # Use a large UTC offset to expose any dependence on the session time zone.
            "spark.sql.session.timeZone": "Pacific/Kiritimati",
            # Dummy secret, used only in tests.
            SECRET_CONF_KEY: "test-secret",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


def _tables_path(name: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.exit(
            "Set TEST_DATA_DIR to the folder that holds sf0.001 and sf0.01",
            returncode=4,
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


@pytest.fixture(scope="session")
def small_tables() -> str:
    return _tables_path("sf0.001")


@pytest.fixture(scope="session")
def medium_tables() -> str:
    """Return the path to a dataset large enough for model training and stable sample proportions."""
    return _tables_path("sf0.01")


class QueryRun(NamedTuple):
    """A query's result and the output tables it wrote."""

    result: DataFrame
    outputs: Outputs

    def stored(self, name: str) -> pd.DataFrame:
        return self.outputs.read(name).toPandas()


@pytest.fixture(params=["small", "large"])
def either_size(request, spark, monkeypatch):
    """Run a test twice: with default settings and with small-table optimizations disabled."""
    coalesce_conf_key = "spark.sql.adaptive.coalescePartitions.enabled"
    if request.param == "large":
        monkeypatch.setattr(lookup, "INLINE_BYTES", -1)
        monkeypatch.setattr(lookup, "BROADCAST_BYTES", -1)
        monkeypatch.setattr(ordering, "SINGLE_TASK_BYTES", -1)
        spark.conf.set(coalesce_conf_key, "false")
    yield
    spark.conf.unset(coalesce_conf_key)
