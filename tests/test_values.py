"""Tests for scalar column expressions."""

from datetime import date

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from evenhand import census
from evenhand.functions.values import (
    Bands,
    contains_flag,
    literal,
    number_as_text,
    strip_whitespace,
    utc_date,
)


def evaluate(spark, values, data_type: str, expression) -> list:
    df = spark.createDataFrame([(value,) for value in values], f"x {data_type}")
    return [row[0] for row in df.select(expression).collect()]


@settings(max_examples=15, deadline=None, database=None, derandomize=True)
@given(st.lists(st.text()), st.lists(st.floats(allow_nan=False)))
def test_sql_literals_round_trip(spark, strings, numbers):
    strings = [*strings, "it's", "a\\b", "${env:HOME}", "--", "/* :name ?", None]
    assert spark.range(1).selectExpr(literal(strings), literal(numbers)).first() == (
        strings,
        numbers,
    )


def test_bands_are_closed_on_the_right(spark):
    ages = [16.0, 17.0, 35.0, 36.0, 90.0, 91.0, None, float("nan")]
    bands = evaluate(spark, ages, "double", census.AGE_BANDS.of("x"))
    assert bands == [None, "Young", "Young", "Aged", "Aged", None, None, None]
    with pytest.raises(ValueError):
        Bands(edges=(2, 1), labels=("backwards",))


def test_missing_income_yields_null_label(spark):
    incomes = [">50K", ">50K.", "<=50K", ">50k", "?", None]
    labels = evaluate(spark, incomes, "string", contains_flag("x", ">50K"))
    assert labels == [1, 1, 0, 0, None, None]


def test_whole_numbers_are_formatted_without_decimal_or_exponent(spark):
    strings = evaluate(
        spark, [40.0, -0.0, 1e10, 1e20, 2.5, None], "double", number_as_text("x")
    )
    assert strings == ["40", "0", "10000000000", "1" + "0" * 20, "2.5", None]


def test_strips_only_leading_and_trailing_unicode_whitespace(spark):
    inner = "a" + " " * 100_000 + "b"
    strings = [f" \r\n\t{inner}　\u0085\n", " \n", "​x"]
    assert evaluate(spark, strings, "string", strip_whitespace(F.col("x"))) == [
        inner,
        "",
        "​x",
    ]


def test_utc_date_uses_utc_day_boundaries(spark):
    timestamps_df = spark.range(-1, 1).selectExpr("timestamp_micros(id) AS x")
    assert [row[0] for row in timestamps_df.select(utc_date("x")).collect()] == [
        date(1969, 12, 31),
        date(1970, 1, 1),
    ]
