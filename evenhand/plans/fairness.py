"""Fairness audits of the labels and of the deployed models."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from evenhand import census
from evenhand.functions.aggregates import (
    DISPARITY_COLUMNS,
    QUALITY_COLUMNS,
    classification_metrics,
)
from evenhand.functions.shapes import stack_rows
from evenhand.operators import fairness
from evenhand.operators.comparison import join_baseline
from evenhand.operators.metrics import calibration
from evenhand.plans.cleaning import read_clean_flags
from evenhand.plans.score_log import read_audit_rows
from evenhand.runtime import materialize
from evenhand.sources.tables import read_table


def fairness_by_sex(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Measure each model's disparate impact and parity difference between men and everyone else."""
    return fairness.group_parity(
        _with_sex_as_privileged(read_audit_rows(spark, tables_dir)),
        ["model_id", "holdout"],
    )


def fairness_intersectional(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Measure each model's group parity between men above the median age and everyone else."""
    audit_df = read_audit_rows(spark, tables_dir, age_flag=True)
    df = audit_df.withColumn("privileged", census.older_male_flag())
    return fairness.group_parity(df, ["model_id", "holdout"])


def calibration_by_sex(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compare each model's predicted probabilities with the observed high-income rate, by sex."""
    df = read_audit_rows(spark, tables_dir).filter("sex_male IS NOT NULL")
    return calibration(df, ["model_id", "sex_male"])


def label_bias_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Measure disparity in the ground-truth labels by sex, age and their intersection."""
    groupings = {
        "sex": F.col("sex_male"),
        "age": F.col("age_binary"),
        "sex_age": census.older_male_flag(),
    }
    df = read_clean_flags(spark, tables_dir)
    return fairness.parity_by_grouping(
        df, [], "protected", groupings, outcome="income_class"
    )


def fairness_by_slice(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Audit each model by sex within every categorical slice, such as occupation or country."""
    df = _with_sex_as_privileged(
        read_audit_rows(spark, tables_dir, census.TEXT_ATTRIBUTES_EXCEPT_SEX)
    )
    return fairness.parity_by_slice(df, ["model_id"], census.TEXT_ATTRIBUTES_EXCEPT_SEX)


def group_error_rates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compare true and false positive rates of the four age-by-sex groups with older men's."""
    group_columns = ("model_id", "sex_male", "age_binary")
    rates = (
        read_audit_rows(spark, tables_dir, age_flag=True)
        .dropna(subset=group_columns)
        .groupBy(*group_columns)
        .agg(*classification_metrics())
        .selectExpr(
            *group_columns,
            "n",
            "n_positive",
            "accuracy",
            "try_divide(tp, tp + fn) AS true_positive_rate",
            "try_divide(fp, fp + tn) AS false_positive_rate",
        )
    )

    def compute_rate_gap(rate_column: str) -> Column:
        privileged_rate = F.max(
            F.when(census.older_male_flag() == 1, F.col(rate_column))
        )
        return F.col(rate_column) - privileged_rate.over(Window.partitionBy("model_id"))

    return rates.withColumns(
        {
            "tpr_gap": compute_rate_gap("true_positive_rate"),
            "fpr_gap": compute_rate_gap("false_positive_rate"),
        }
    )


def fairness_threshold_sweep(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Evaluate model quality and fairness by sex at decision thresholds from 1% to 99%."""
    return fairness.threshold_sweep(
        _with_sex_as_privileged(read_audit_rows(spark, tables_dir)), ["model_id"]
    ).select(
        "model_id",
        "threshold_pct",
        "n_predicted",
        "accuracy",
        "precision",
        "recall",
        *DISPARITY_COLUMNS,
    )


def fairness_confidence_intervals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute 95% bootstrap confidence intervals for each model's accuracy and fairness by sex."""
    return fairness.bootstrap_intervals(
        _with_sex_as_privileged(read_audit_rows(spark, tables_dir)), ["model_id"]
    )


def mitigation_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compare each debiased model with its baseline, for the group that it was debiased for."""
    registry = read_table(spark, tables_dir, "model_registry")
    model_pairs = registry.filter("debiased_for != 'none'").select(
        "model_id", "baseline_id", "debiased_for"
    )
    privileged = F.when(F.expr("debiased_for = 'sex'"), F.col("sex_male")).when(
        F.expr("debiased_for = 'sex_age'"), census.older_male_flag()
    )
    stages = stack_rows(
        {"stage": stage, "prediction": F.col(column)}
        for stage, column in (
            ("before", "baseline_prediction"),
            ("after", "prediction"),
        )
    )
    df = (
        _read_baseline_comparison(spark, tables_dir, model_pairs)
        .select(*model_pairs.columns, "label", privileged.alias("privileged"), stages)
        .filter("privileged IS NOT NULL")
    )
    group_columns = ("model_id", "stage", "baseline_id", "debiased_for")
    return fairness.quality_and_parity(df, group_columns).select(
        *group_columns, "n", *QUALITY_COLUMNS, *DISPARITY_COLUMNS
    )


def model_prediction_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count prediction changes between each model and its baseline, by sex and age group."""
    registry = read_table(spark, tables_dir, "model_registry")
    model_pairs = registry.filter("baseline_id != model_id").select(
        "model_id", "baseline_id"
    )
    return (
        _read_baseline_comparison(spark, tables_dir, model_pairs)
        .dropna(subset=["sex_male", "age_binary"])
        .groupBy("model_id", "sex_male", "age_binary", "baseline_id")
        .agg(
            F.expr("count(*) AS n"),
            F.expr("count_if(prediction > baseline_prediction) AS n_gained"),
            F.expr("count_if(prediction < baseline_prediction) AS n_lost"),
            F.expr(
                "count_if(prediction = label AND baseline_prediction != label) AS n_corrected"
            ),
            F.expr(
                "count_if(prediction != label AND baseline_prediction = label) AS n_spoiled"
            ),
        )
    )


def _with_sex_as_privileged(audit_df: DataFrame) -> DataFrame:
    return audit_df.withColumnRenamed("sex_male", "privileged").filter(
        "privileged IS NOT NULL"
    )


def _read_baseline_comparison(
    spark: SparkSession, tables_dir: str, model_pairs: DataFrame
) -> DataFrame:
    audit_df = read_audit_rows(spark, tables_dir, age_flag=True)
    predictions = audit_df.select(
        "model_id", "row_id", "label", "prediction", "sex_male", "age_binary"
    )
    return join_baseline(materialize(predictions), model_pairs, ["row_id"])
