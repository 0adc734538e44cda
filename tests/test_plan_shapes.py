"""Tests for physical plan properties that determine whether queries scale to large tables."""

import re

import pytest

from evenhand.queries import QUERIES
from tests.comparing import get_executed_plan, setting


@pytest.fixture(autouse=True)
def as_on_large_tables(spark):
    with setting(spark, "spark.sql.autoBroadcastJoinThreshold", "-1"):
        yield


@pytest.mark.parametrize(
    ("name", "most_shuffles"),
    [
        ("bin_complete_records", 0),
        ("randomized_response_labels", 0),
        ("stratified_split", 0),
        ("encode_features", 0),
        ("dedup_census", 1),
        ("missing_value_profile", 1),
        ("parse_completions", 1),
        ("fairness_by_sex", 4),
        ("calibration_by_sex", 5),
        ("crosstab_cell_errors", 3),
        ("true_attribute_audit", 5),
        ("fairness_threshold_sweep", 5),
    ],
)
def test_native_queries_run_in_jvm_within_shuffle_limit(
    spark, small_tables, name, most_shuffles
):
    plan = get_executed_plan(QUERIES[name](spark, small_tables))
    assert not re.search("Python|MapIn|Cartesian|NestedLoop", plan)
    assert len(re.findall(r"\bExchange ", plan)) <= most_shuffles


def test_audit_uses_column_pruning_filter_pushdown_and_partial_aggregation(
    spark, small_tables
):
    plan = get_executed_plan(QUERIES["fairness_by_sex"](spark, small_tables))
    assert "ReadSchema: struct<row_id:bigint,sex:string,income:string>" in plan
    assert "GreaterThanOrEqual(p1,0.0)" in plan
    assert re.search(r"Exchange hashpartitioning\(row_id.*\n.*partial_max", plan)


def test_filtering_on_score_evaluates_udf_once(spark, small_tables):
    assert (
        get_executed_plan(QUERIES["recourse_by_group"](spark, small_tables)).count(
            "ArrowEvalPython"
        )
        == 1
    )


def test_true_attribute_audit_scans_census_once(spark, small_tables):
    assert (
        get_executed_plan(QUERIES["true_attribute_audit"](spark, small_tables)).count(
            "FileScan"
        )
        == 3
    )
