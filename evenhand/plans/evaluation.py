"""Evaluation metrics for the deployed models, per model and holdout set."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from evenhand.functions.aggregates import QUALITY_COLUMNS, classification_metrics
from evenhand.functions.shapes import stack_rows
from evenhand.operators import metrics
from evenhand.operators.comparison import join_baseline
from evenhand.plans.score_log import read_audit_rows
from evenhand.runtime import materialize
from evenhand.sources.tables import read_table

_GROUP_KEYS = ("model_id", "holdout")


def confusion_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count each model's true and false positives and negatives."""
    return metrics.confusion_matrix(read_audit_rows(spark, tables_dir), _GROUP_KEYS)


def binary_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute accuracy, precision, recall and F1 per model; high income is the positive class."""
    metrics_df = (
        read_audit_rows(spark, tables_dir)
        .groupBy(*_GROUP_KEYS)
        .agg(*classification_metrics())
    )
    return metrics_df.select(*_GROUP_KEYS, "n", *QUALITY_COLUMNS)


def classification_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute precision, recall, F1 and support per class, with macro and weighted averages."""
    return metrics.classification_report(
        read_audit_rows(spark, tables_dir), _GROUP_KEYS
    )


def roc_auc(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute the exact ROC AUC per model; high income is the positive class."""
    return metrics.roc_auc(read_audit_rows(spark, tables_dir), _GROUP_KEYS)


def privacy_utility_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compare each private model with its non-private baseline to measure utility lost to noise."""
    registry = read_table(spark, tables_dir, "model_registry")
    join_keys = ["model_type", "debiased_for"]
    baselines = registry.filter("trained_on = 'plain'").selectExpr(
        "model_id AS baseline_id", *join_keys
    )
    model_pairs = (
        registry.filter("trained_on = 'private'")
        .select("model_id", *join_keys)
        .join(baselines, join_keys)
    )
    audit_rows = read_audit_rows(spark, tables_dir).select(
        "model_id", "row_id", "holdout", "label", "prediction"
    )
    metric_rows = stack_rows(
        {
            "metric": metric,
            "n": F.col("private.n"),
            "plain_value": F.col(f"plain.{metric}"),
            "private_value": F.col(f"private.{metric}"),
        }
        for metric in QUALITY_COLUMNS
    )
    return (
        join_baseline(
            materialize(audit_rows), model_pairs.drop(*join_keys), ["row_id", "holdout"]
        )
        .withColumnsRenamed(
            {"model_id": "private_model_id", "baseline_id": "plain_model_id"}
        )
        .groupBy("private_model_id", "plain_model_id", "holdout")
        .agg(
            F.struct(*classification_metrics(prediction="baseline_prediction")).alias(
                "plain"
            ),
            F.struct(*classification_metrics()).alias("private"),
        )
        .select("private_model_id", "plain_model_id", "holdout", metric_rows)
        .withColumn("difference", F.expr("private_value - plain_value"))
    )
