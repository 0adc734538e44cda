"""Analysis of reports privatized on users' devices with randomized response."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from evenhand import census
from evenhand.census import RANDOMIZED_RESPONSE_DOMAINS, TRUTH_PROBABILITY
from evenhand.functions.predictions import prediction
from evenhand.functions.values import above_flag, fill_missing_text
from evenhand.operators.crosstabs import (
    compute_cell_errors,
    compute_marginal_errors,
    filter_valid_answers,
)
from evenhand.operators.denoising import corrected_rate, estimate_true_counts
from evenhand.operators.fairness import parity_by_grouping
from evenhand.plans.score_log import current_scores
from evenhand.sources.tables import read_table


def read_answer_pairs(
    spark: SparkSession, tables_dir: str, condition: Column | str = "true"
) -> DataFrame:
    """Inner join each person's true census answers with their reported ``noised_`` answers.

    Only census records matching ``condition`` are included.
    """
    is_aged = above_flag("age", census.AGE_BANDS.edges[1])
    true_band = F.get(F.lit(list(census.AGE_BANDS.labels)), is_aged).alias("age_band")
    records = read_table(spark, tables_dir, "census_records")
    true_answers = records.filter(condition).select("row_id", true_band, "sex")
    reports = _read_reports(spark, tables_dir).toDF(
        "row_id", "noised_age_band", "noised_sex"
    )
    return true_answers.join(reports, "row_id")


def crosstab_cell_errors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compare the reported age-by-sex counts with the true counts of the same people."""
    return compute_cell_errors(
        _filter_valid_pairs(read_answer_pairs(spark, tables_dir)),
        RANDOMIZED_RESPONSE_DOMAINS,
    )


def crosstab_margin_errors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compare true and reported marginal counts for age band and sex, and check the error limit."""
    return compute_marginal_errors(
        _filter_valid_pairs(read_answer_pairs(spark, tables_dir)),
        RANDOMIZED_RESPONSE_DOMAINS,
    )


def estimate_true_shares(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimate each occupation's age-by-sex distribution without reading true age or sex."""
    records = read_table(spark, tables_dir, "census_records")
    occupations = records.select(
        "row_id", fill_missing_text("occupation").alias("occupation")
    )
    reports = _read_reports(spark, tables_dir).join(occupations, "row_id")
    return estimate_true_counts(
        reports, RANDOMIZED_RESPONSE_DOMAINS, TRUTH_PROBABILITY, ["occupation"]
    ).drop("n_estimated")


def true_attribute_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Measure fairness on reported and true attributes, with "Aged" men as the privileged group."""
    labelled_pairs = _filter_valid_pairs(
        read_answer_pairs(spark, tables_dir, F.isnotnull(census.income_label()))
    )
    scores = current_scores(read_table(spark, tables_dir, "score_log").drop("holdout"))
    audit_df = scores.withColumn("prediction", prediction()).join(
        labelled_pairs, "row_id"
    )
    groupings = {
        "noised": F.expr("int(noised_sex = 'Male' AND noised_age_band = 'Aged')"),
        "true": F.expr("int(sex = 'Male' AND age_band = 'Aged')"),
    }
    return parity_by_grouping(audit_df, ["model_id"], "attributes", groupings)


def noise_corrected_fairness(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimate each model's true fairness by sex from the randomized reports alone."""
    reports = filter_valid_answers(
        _read_reports(spark, tables_dir), {"sex": census.SEXES}
    )
    scores = current_scores(read_table(spark, tables_dir, "score_log").drop("holdout"))
    return (
        scores.withColumn("prediction", prediction())
        .join(reports, "row_id")
        .groupBy("model_id")
        .agg(
            F.expr("count_if(sex = 'Male') AS n_male"),
            F.expr("count_if(sex = 'Female') AS n_female"),
            F.expr("count_if(sex = 'Male' AND prediction = 1) AS positive_male"),
            F.expr("count_if(sex = 'Female' AND prediction = 1) AS positive_female"),
            corrected_rate("sex", "Male", "Female", TRUTH_PROBABILITY).alias(
                "rate_male"
            ),
            corrected_rate("sex", "Female", "Male", TRUTH_PROBABILITY).alias(
                "rate_female"
            ),
        )
        .selectExpr(
            "*",
            "if(rate_male > 0, rate_female / rate_male, NULL) AS disparate_impact",
            "rate_female - rate_male AS parity_difference",
        )
    )


def _read_reports(spark: SparkSession, tables_dir: str) -> DataFrame:
    reports = read_table(spark, tables_dir, "private_reports")
    return reports.select("row_id", "age_band", "sex").dropDuplicates(["row_id"])


def _filter_valid_pairs(pairs: DataFrame) -> DataFrame:
    noised_domains = {
        f"noised_{name}": domain for name, domain in RANDOMIZED_RESPONSE_DOMAINS.items()
    }
    return filter_valid_answers(pairs, RANDOMIZED_RESPONSE_DOMAINS | noised_domains)
