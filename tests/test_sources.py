"""Tests for versioned outputs, batch tables and label update merges."""

import pytest
from pyspark.sql import functions as F

from evenhand.plans import score_log
from evenhand.sources.outputs import BatchTable, Outputs
from tests.odd_world import write_tables

# Synthetic census record for testing.
SAMPLE_LINE = "39,Owner,7,School,9,Unwed,Clerk,Wife,North,Female,0,0,40,Velmora,<=50K"


def inject_failure(df):
    return df.filter(F.expr("assert_true(id < 0, 'stopped on purpose') IS NULL"))


def test_failed_write_preserves_previous_version(spark, tmp_path):
    outputs = Outputs(spark, str(tmp_path))
    with pytest.raises(FileNotFoundError):
        outputs.read("table")
    outputs.write("table", spark.range(3))
    with pytest.raises(Exception, match="stopped on purpose"):
        outputs.write("table", inject_failure(spark.range(4)))
    assert outputs.read("table").count() == 3
    outputs.write("table", spark.range(5))
    assert outputs.read("table").count() == 5


def test_batch_writes_are_idempotent_across_failures_and_compaction(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr("evenhand.sources.outputs.MIN_PARTS_TO_MERGE", 2)

    def open_table() -> BatchTable:
        folder = Outputs(spark, str(tmp_path)).folder
        return BatchTable(folder, "id long", lambda df: df.selectExpr("sum(id) AS id"))

    for batch_id in range(6):
        batch_df = spark.range(10**batch_id, 10**batch_id + 1)
        if batch_id == 3:
            with pytest.raises(Exception, match="stopped on purpose"):
                open_table().add(batch_id, inject_failure(batch_df))
            assert (open_table().last_batch(), open_table().read().first().id) == (
                2,
                111,
            )
        open_table().add(batch_id, batch_df)
        open_table().add(batch_id, batch_df)
    assert open_table().read().first().id == 111_111
    assert open_table().unmerged().count() < 3
    assert sum(row.id for row in open_table().unmerged(before=4).collect()) == 1111


def test_merge_reads_old_labels_from_latest_census(spark, tmp_path):
    def run_merge(run_name: str, incomes: dict) -> dict:
        records = [
            {"row_id": row_id, "income": income} for row_id, income in incomes.items()
        ]
        tables_dir = write_tables(
            tmp_path / run_name, census_records=records, label_updates=[]
        )
        result_df = score_log.merge_label_updates(
            spark, tables_dir, str(tmp_path / "out")
        )
        return dict(result_df.select("row_id", "old_label").collect())

    assert run_merge("first", {1: ">50K", 2: ">50K", 3: ">50K"}) == {1: 1, 2: 1, 3: 1}
    assert run_merge("second", {1: "<=50K", 2: None}) == {1: 0, 2: None}
