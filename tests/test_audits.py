"""Test quality, fairness and error metrics on cases small enough to verify by hand."""

import numpy as np
import pytest
from pyspark.sql import functions as F
from pytest import approx
from evenhand.operators import errors, metrics
from evenhand.plans.errors import approx_confident_threshold
from evenhand.plans.fairness import fairness_confidence_intervals
from evenhand.plans.score_log import audit_table
from evenhand.plans.scoring import auc_early_stopping
from tests import brute_force
from tests.comparing import collect_by_key


def make_outcomes_df(spark, rows):
    return spark.createDataFrame(rows, "privileged int, label int, prediction int")


def test_auc_counts_ties_as_half_across_ranges(spark, either_size):
    rng = np.random.default_rng(3)
    labels = rng.integers(2, size=600).tolist()
    scores = [
        0.5 if i % 3 == 0 else round(rng.normal(y), 1) for i, y in enumerate(labels)
    ]
    rows = [("mixed", *row) for row in zip(scores, labels)] + [("one class", 0.3, 1)]
    df = spark.createDataFrame(rows, "model string, p1 double, label int")
    actual = {row.model: row.auc for row in metrics.roc_auc(df, ["model"]).collect()}
    assert actual == {
        "mixed": approx(brute_force.auc(scores, labels)),
        "one class": None,
    }


def test_early_stopping_respects_patience(spark):
    curves = {
        "stops": [0.6, 0.7, 0.7, 0.65, 0.9],
        "just in time": [0.7, 0.6, 0.8, 0.7, 0.7],
        "undefined": [None] * 5,
    }
    rows = [
        (name, round_no, auc)
        for name, curve in curves.items()
        for round_no, auc in enumerate(curve, 1)
    ]
    df = spark.createDataFrame(rows, "name string, round_no int, auc double")
    grouped = metrics.early_stopping(df, ["name"], patience=2).groupBy("name")
    actual = grouped.agg(
        F.count_if("reached"), F.expr("sum(if(is_best, round_no, 0))")
    ).collect()
    assert sorted(actual) == [
        ("just in time", 5, 3),
        ("stops", 4, 2),
        ("undefined", 5, 0),
    ]


def test_confident_errors_by_quantile_and_fixed_threshold(spark, either_size):
    rows = [(1, p1, 0) for p1 in (0.6, 0.7, 0.8, 0.96, 0.01)] + [
        (2, 0.95, 0),
        (3, 0.5, 0),
    ]
    flagged_df = errors.with_mistakes(
        spark.createDataFrame(rows, "model int, p1 double, label int")
    )
    confident_errors_df = errors.with_cohorts(flagged_df, ["model"]).where(
        "cohort = 'confident_error'"
    )
    actual = sorted(confident_errors_df.select("p1", "threshold").collect())
    assert actual == [(0.95, 0.95), (0.96, approx(0.84))]
    assert flagged_df.where(errors.is_confident_error()).select("p1").collect() == [
        (0.96,)
    ]


def test_approx_threshold_is_near_upper_quartile(spark, medium_tables):
    misclassified = audit_table(spark, medium_tables).where("wrong").toPandas()
    rows = collect_by_key(approx_confident_threshold(spark, medium_tables), "model_id")
    assert set(rows) == set(misclassified.model_id)
    for model_id, row in rows.items():
        confidence = misclassified.confidence[misclassified.model_id == model_id]
        assert (row.n_errors, row.n_confident) == (
            len(confidence),
            (confidence >= row.threshold).sum(),
        )
        assert (confidence < row.threshold).sum() <= 0.751 * row.n_errors + 1
        assert (confidence > row.threshold).sum() <= 0.251 * row.n_errors + 1


def test_confidence_intervals_match_row_level_bootstrap(spark, medium_tables):
    audit_df = audit_table(spark, medium_tables).where(
        "model_id = 1 AND sex_male IS NOT NULL"
    )
    rows = (
        audit_df.selectExpr("sex_male", "prediction", "int(wrong)")
        .toPandas()
        .to_numpy()
    )

    def compute_metrics(sample: np.ndarray) -> tuple[float, float, float]:
        non_male_rate, male_rate = (
            sample[sample[:, 0] == group, 1].mean() for group in (0, 1)
        )
        return (
            1 - sample[:, 2].mean(),
            non_male_rate / male_rate,
            non_male_rate - male_rate,
        )

    rng = np.random.default_rng(4)
    bootstrap_metrics = [
        compute_metrics(rng.choice(rows, len(rows))) for _ in range(1500)
    ]
    actual = collect_by_key(
        fairness_confidence_intervals(spark, medium_tables), "model_id", "metric"
    )
    metric_names = ("accuracy", "disparate_impact", "parity_difference")
    for name, estimate, low, high in zip(
        metric_names,
        compute_metrics(rows),
        *np.quantile(bootstrap_metrics, [0.025, 0.975], 0)
    ):
        row = actual[1, name]
        assert (row.n, row.estimate) == (len(rows), approx(estimate))
        assert (row.lower_end, row.upper_end) == approx(
            (low, high), abs=(high - low) / 10
        )
