"""Error analysis of the deployed models, pooled across holdout sets."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from evenhand import census
from evenhand.operators import errors
from evenhand.operators.encoding import compute_z_scores
from evenhand.operators.lookup import Lookup
from evenhand.plans.private_reports import read_answer_pairs
from evenhand.plans.score_log import read_audit_rows
from evenhand.runtime import run_concurrently, materialize
from evenhand.sources.tables import read_table

_GROUP_KEYS = ["model_id"]
_ERROR_COLUMNS = (
    "model_id",
    "row_id",
    "label",
    "prediction",
    "p1",
    "confidence",
    "wrong",
)


def confident_errors_quantile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the top quartile of each model's errors by confidence."""
    misclassified = errors.with_cohorts(
        _read_misclassified_rows(spark, tables_dir), _GROUP_KEYS
    )
    confident_errors = misclassified.filter("cohort = 'confident_error'")
    return confident_errors.select(
        "model_id", "row_id", "label", "prediction", "confidence", "threshold"
    )


def confident_errors_fixed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return errors above 95% confidence, with each model's count and its first error flagged."""
    confident_errors = materialize(
        read_audit_rows(spark, tables_dir)
        .filter(errors.is_confident_error())
        .select(*_ERROR_COLUMNS)
    )
    totals = confident_errors.groupBy(*_GROUP_KEYS).agg(
        F.expr("count(*) AS n_confident_errors"), F.expr("min(row_id) AS first_id")
    )
    flagged = (
        Lookup.of(totals)
        .join(confident_errors, _GROUP_KEYS)
        .withColumn("is_first", F.expr("row_id = first_id"))
    )
    return flagged.drop("wrong", "first_id")


def approx_confident_threshold(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimate each model's confident-error threshold from a sketch."""
    return errors.approx_confidence_thresholds(
        _read_misclassified_rows(spark, tables_dir), _GROUP_KEYS
    )


def privacy_change_flags(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Flag whether randomized response flipped the age band or sex for each confident error."""
    return (
        confident_errors_quantile(spark, tables_dir)
        .join(_compute_flip_flags(spark, tables_dir), "row_id", "left")
        .select("model_id", "row_id", "confidence", "age_changed", "sex_changed")
    )


def confidence_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute each model's confidence histogram for correct and incorrect predictions."""
    rows = materialize(
        read_audit_rows(spark, tables_dir).select(*_GROUP_KEYS, "wrong", "confidence")
    )
    return errors.confidence_histogram(rows, _GROUP_KEYS)


def cohort_describe(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Summarize the features of confident errors and of correct predictions side by side."""
    rows, features = _build_cohorts(spark, tables_dir)
    return errors.describe_cohorts(rows, _GROUP_KEYS, features)


def feature_divergence(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Find the five features on which confident errors differ most from correct predictions."""
    rows, features = _build_cohorts(spark, tables_dir)
    return errors.find_divergent_features(rows, _GROUP_KEYS, features)


def error_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Summarize errors per model, comparing noise flip rates for confident errors and all rows."""
    rows, features = _build_cohorts(spark, tables_dir)
    confident_filter = "FILTER (WHERE cohort = 'confident_error')"
    summary = (
        rows.join(_compute_flip_flags(spark, tables_dir), "row_id", "left")
        .groupBy(*_GROUP_KEYS)
        .agg(
            F.expr("count(*) AS n"),
            F.expr("count_if(wrong) AS n_errors"),
            F.expr(f"count(*) {confident_filter} AS n_confident"),
            F.expr("max(threshold) AS threshold"),
            F.expr(
                f"avg(int(age_changed)) {confident_filter} AS age_changed_confident"
            ),
            F.expr(
                f"avg(int(sex_changed)) {confident_filter} AS sex_changed_confident"
            ),
            F.expr("avg(int(age_changed)) AS age_changed_all"),
            F.expr("avg(int(sex_changed)) AS sex_changed_all"),
        )
    )
    top_feature = errors.find_divergent_features(rows, _GROUP_KEYS, features, top=1)
    return summary.join(
        top_feature.selectExpr(*_GROUP_KEYS, "feature AS most_divergent_feature"),
        _GROUP_KEYS,
        "left",
    )


def error_slices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Find the two-category slices where each model's errors are most concentrated."""
    rows = read_audit_rows(spark, tables_dir, census.TEXT_ATTRIBUTES)
    return errors.find_error_slices(rows, _GROUP_KEYS, census.TEXT_ATTRIBUTES)


def build_comparison_features(records: DataFrame) -> dict[str, Column]:
    """Build the features used to compare cohorts, standardizing numeric ones over ``records``."""
    flags = {"sex_Male": F.col("sex_male"), "age_binary": F.col("age_binary")}
    return compute_z_scores(records, census.SCALED_ATTRIBUTES) | flags


def _read_misclassified_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return materialize(
        read_audit_rows(spark, tables_dir).filter("wrong").select(*_ERROR_COLUMNS)
    )


def _build_cohorts(spark: SparkSession, tables_dir: str) -> list:
    """Return the audit rows with cohorts assigned, and the features used to compare them."""

    def read_cohort_rows() -> DataFrame:
        audit_rows = read_audit_rows(
            spark, tables_dir, census.SCALED_ATTRIBUTES, age_flag=True
        )
        projected = audit_rows.drop("holdout", "p1", "label", "prediction")
        return errors.with_cohorts(materialize(projected), _GROUP_KEYS)

    return run_concurrently(
        spark,
        read_cohort_rows,
        lambda: build_comparison_features(
            read_table(spark, tables_dir, "census_records")
        ),
    )


def _compute_flip_flags(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Flag whether each reported value differs from the true one; null if either is invalid."""

    def is_flipped(name: str) -> Column:
        actual = F.col(name)
        reported = F.col(f"noised_{name}")
        domain = census.RANDOMIZED_RESPONSE_DOMAINS[name]
        return F.when(actual.isin(*domain) & reported.isin(*domain), actual != reported)

    return read_answer_pairs(spark, tables_dir).select(
        "row_id",
        is_flipped("age_band").alias("age_changed"),
        is_flipped("sex").alias("sex_changed"),
    )
