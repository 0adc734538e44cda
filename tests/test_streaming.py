"""Tests for streaming queries. Final results must not depend on batching, order or restarts."""

import random

import pandas as pd
import pytest

from evenhand import census
from evenhand.operators.key_ranges import build_key_range_filter
from evenhand.queries import QUERIES
from evenhand.sources.outputs import Outputs
from evenhand.sources.tables import BATCH_BYTES_CONF_KEY
from tests.comparing import assert_binomial

STREAMED_TABLES = {
    "stream_ingest_deliveries": ["census_lines"],
    "stream_score_records": ["census_records"],
    "stream_privatize_records": ["census_records"],
    "stream_daily_fairness": ["score_log"],
    "stream_private_crosstab": ["private_reports"],
    "stream_confident_error_alerts": ["score_log"],
    "stream_late_label_accuracy": ["score_log", "label_updates"],
}


@pytest.fixture
def one_file_per_batch(spark):
    spark.conf.set(BATCH_BYTES_CONF_KEY, "1")
    yield
    spark.conf.unset(BATCH_BYTES_CONF_KEY)


def test_streaming_randomized_response_swaps_ten_percent_of_values(
    spark, medium_tables
):
    original_pdf = pd.read_parquet(f"{medium_tables}/census_records.parquet").set_index(
        "row_id"
    )
    original_pdf["age_band"] = pd.cut(
        original_pdf.age, [16, 35, 90], labels=["Young", "Aged"]
    ).astype(object)
    released_pdf = QUERIES["stream_privatize_records"](spark, medium_tables).toPandas()
    assert list(released_pdf.columns) == ["row_id", "recorded_at", "age_band", "sex"]
    assert len(released_pdf) == len(original_pdf)
    released_pdf = released_pdf.set_index("row_id").loc[original_pdf.index]
    for name, domain in census.RANDOMIZED_RESPONSE_DOMAINS.items():
        swapped = original_pdf[name].fillna("none") != released_pdf[name].fillna("none")
        assert set(original_pdf[name][swapped]) == set(domain)
        for value in domain:
            assert_binomial(
                swapped[original_pdf[name] == value].sum(),
                (original_pdf[name] == value).sum(),
                0.1,
            )


def test_key_range_filter_prunes_state_scan_for_small_batch(spark, tmp_path):
    n_rows = 3_000_000
    state_table = Outputs(spark, str(tmp_path)).batch_table(
        "state", "id bigint", sorted_by="id"
    )
    state_table.add(0, spark.range(n_rows).selectExpr(f"id * 7919 % {n_rows} AS id"))
    keys = [-(2**62), 5, 1_500_000, *range(n_rows - 15_000, n_rows + 15_000, 3), 2**62]
    batch_df = spark.createDataFrame(pd.DataFrame({"id": keys}))
    pruned_df = state_table.unmerged().where(build_key_range_filter(batch_df, "id"))
    assert {row.id for row in pruned_df.collect()} >= {
        key for key in keys if 0 <= key < n_rows
    }
    scan = pruned_df._jdf.queryExecution().executedPlan().collectLeaves().head()
    assert 0 < scan.longMetric("numOutputRows").value() < n_rows / 20
