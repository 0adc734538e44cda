"""Tests for running totals, quantiles and lookups on the small- and large-table code paths."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F
from pytest import approx

from evenhand.operators import lookup
from evenhand.operators.lookup import Lookup, salted_join
from evenhand.operators.ordering import (
    median,
    with_row_number,
    exact_quantiles,
    with_running_totals,
)
from tests.comparing import collect_by_key


def test_running_totals_restart_in_each_group(spark, either_size):
    rows = [
        (group, pos, pos % 7)
        for group, size in (("a", 300), (None, 9), ("b", 1))
        for pos in range(size)
    ]
    random.Random(1).shuffle(rows)
    df = spark.createDataFrame(rows, "name string, at int, n long")
    totals = collect_by_key(with_running_totals(df, ["name"], ["at"]), "name", "at")
    assert len(totals) == len(rows)
    for (name, pos), row in totals.items():
        assert row.n_before == sum(
            n for group, other_pos, n in rows if group == name and other_pos < pos
        )
        assert row.n_total == sum(n for group, _, n in rows if group == name)


def test_row_number_orders_strings_by_code_point(spark, either_size):
    words = ["b", "B", "é", "é", "￮", "\U0001f30d", "b ", ""]
    df = spark.createDataFrame([(word,) for word in words], "word string")
    row_numbers = dict(
        with_row_number(df, [], ["word"], "no").select("word", "no").collect()
    )
    assert row_numbers == {word: i for i, word in enumerate(sorted(words))}


def test_quantiles_interpolate_like_numpy(spark, either_size):
    rng = random.Random(2)
    groups = {
        "hot": [0.0] * 200 + [rng.gauss(0, 1) for _ in range(400)],
        "pair": [1.0, 2.0],
        "single": [3.0],
    }
    rows = [
        (name, value) for name, values in groups.items() for value in [*values, None]
    ]
    df = spark.createDataFrame([*rows, ("empty", None)], "name string, value double")
    levels = {"low": 0.0, "q25": 0.25, "q50": 0.5, "q90": 0.9, "high": 1.0}
    actual = {
        row.name: row[1:]
        for row in exact_quantiles(df, ["name"], "value", levels).collect()
    }
    assert actual == {
        name: approx(np.quantile(group_values, [*levels.values()]))
        for name, group_values in groups.items()
    }


def test_median_skips_missing_values(spark):
    values = [(1.0,), (2.0,), (3.0,), (4.0,), (None,), (float("nan"),)]
    df = spark.createDataFrame(values, "x double")
    assert median(df, "x") == 2.5
    assert median(df.filter("x IS NULL"), "x") is None


def test_lookup_join_preserves_all_rows_with_skewed_key(spark, either_size):
    df = spark.range(900).selectExpr(
        "id", "if(id % 3 = 0, 0, nullif(id % 10, 9)) AS key"
    )
    lookup_table = Lookup.of(
        spark.range(5).selectExpr("id AS key", "id * 10 AS figure")
    )
    joined = collect_by_key(lookup_table.join(df, ["key"], "left"), "id")
    assert len(joined) == 900
    for row in joined.values():
        assert row.figure == (row.key * 10 if row.key in range(5) else None)


def test_salted_join_distributes_skewed_key_across_partitions(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.enabled", "false")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.shuffle.partitions", "20")
    df = session.range(30_000).selectExpr("id", "if(id % 3 = 0, 0, id) AS key")
    joined_df = salted_join(df, session.range(30_000).toDF("key"), ["key"], "inner")
    partition_sizes = [
        row["count"]
        for row in joined_df.groupBy(F.spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == 30_000 and max(partition_sizes) < 3_000


def test_lookup_adds_broadcast_hint_only_below_threshold(spark, monkeypatch):
    monkeypatch.setattr(lookup, "BROADCAST_BYTES", 10_000)
    for length, expect_broadcast in ((10, True), (10_000, False)):
        lookup_table = Lookup.of(
            spark.range(5).selectExpr("id", f"repeat('x', {length}) AS text")
        )
        plan = (
            lookup_table.join(spark.range(9), ["id"])
            ._jdf.queryExecution()
            .analyzed()
            .toString()
        )
        assert ("strategy=broadcast" in plan) == expect_broadcast


def test_salted_join_supports_dotted_column_names_and_complex_types(spark):
    extra_columns = [
        "id AS `a.b`",
        "struct(map('k', id)) AS nested",
        "parse_json('[1]') AS parsed",
    ]
    df = spark.range(600).selectExpr("id % 2 AS key", *extra_columns)
    lookup_df = spark.range(1).selectExpr("id AS key", "7 AS figure")
    joined_df = salted_join(df, lookup_df, ["key"], "left")
    assert joined_df.columns == [*df.columns, "figure"]
    assert dict(joined_df.groupBy("figure").count().collect()) == {7: 300, None: 300}


@pytest.mark.parametrize(
    "shape", ["array({})", "map(1, {})", "array(struct(array(NULL, {})))"]
)
def test_lookup_size_includes_nested_strings(spark, shape):
    nested_expr = shape.format("repeat('x', 10000)")
    lookup_table = Lookup.of(
        spark.range(6).selectExpr("id", f"if(id > 0, {nested_expr}, NULL) AS nested")
    )
    assert 50_000 < lookup_table.size < 51_000
