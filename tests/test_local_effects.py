"""Tests for accumulated local effects (ALE)."""

import math
from itertools import accumulate

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import functions as F
from pytest import approx
from evenhand.explain.local_effects import (
    compute_categorical_effects,
    compute_numeric_effects,
)
from evenhand.models.scoring import BlackBoxScorer


def weighted_mean(values: list[float], weights: list[int]) -> float:
    return sum(value * weight for value, weight in zip(values, weights)) / sum(weights)


def test_local_effects_match_linear_model_slopes(spark):
    rows = [(i, float(i), 1.0, None, ["low", "mid", "high"][i % 3]) for i in range(21)]
    records_df = spark.createDataFrame(
        rows, "id long, x double, flat double, empty double, band string"
    )
    p1 = F.expr("0.01D * x + 0.1D * array_position(array('low', 'mid', 'high'), band)")
    scorer = BlackBoxScorer(lambda df: df.withColumn("p1", p1))

    numeric_effects = compute_numeric_effects(
        records_df, scorer, ["flat", "x", "empty"]
    ).collect()
    assert [(row.source_column, row.local_effect) for row in numeric_effects] == [
        ("x", approx(0.02))
    ] * 10
    categorical_df = compute_categorical_effects(
        records_df, scorer, ["band"], {"band": ["low", "mid", "high"]}
    )
    effects = {row.category: row.ale for row in categorical_df.collect()}
    assert effects == approx({"low": -0.1, "mid": 0, "high": 0.1})


def test_numeric_effects_support_mllib_pipeline(spark):
    records_df = spark.range(200).selectExpr(
        "id", "double(id % 20) AS up", "double(id % 7) AS down"
    )
    assembler = VectorAssembler(inputCols=["up", "down"], outputCol="features")
    stages = [assembler, LogisticRegression(maxIter=5)]
    model = Pipeline(stages=stages).fit(
        records_df.withColumn("label", F.expr("int(up > 3 * down)"))
    )

    def score(df):
        p1 = vector_to_array(F.col("probability"))[1]
        return model.transform(df).select(*df.columns, p1.alias("p1"))

    effects = compute_numeric_effects(
        records_df, BlackBoxScorer(score), ["up", "down"]
    ).collect()
    assert {(row.source_column, row.local_effect > 0) for row in effects} == {
        ("up", True),
        ("down", False),
    }
