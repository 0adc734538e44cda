"""Classifier error analysis, with a focus on high-confidence errors.

All operators work per ``by`` group, usually a model, on the output of :func:`with_mistakes`. Most
scan their input more than once, so pass a materialized DataFrame.
"""

from collections.abc import Mapping, Sequence
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from evenhand.functions.predictions import confidence, prediction
from evenhand.functions.shapes import stack_rows
from evenhand.functions.values import quoted, fill_missing_text
from evenhand.operators.lookup import Lookup
from evenhand.operators.ordering import exact_quantiles, top_k_per_group
from evenhand.runtime import materialize, spread

# Confident errors are defined either as a model's top quartile of errors or by a fixed threshold.
CONFIDENT_QUANTILE = 0.75
CONFIDENT_LEVEL = 0.95


def with_mistakes(df: DataFrame, label: str = "label") -> DataFrame:
    """Add ``prediction``, ``confidence`` and ``wrong`` to rows that have ``p1`` and a label."""
    return df.withColumns(
        {
            "prediction": prediction(),
            "confidence": confidence(),
            "wrong": prediction() != F.col(label),
        }
    )


def is_confident_error(threshold: float = CONFIDENT_LEVEL) -> Column:
    """Return whether a row is misclassified with confidence strictly above ``threshold``."""
    return F.expr(f"wrong AND confidence > {threshold}D")


def compute_confidence_thresholds(df: DataFrame, by: Sequence[str]) -> DataFrame:
    """Compute ``threshold``, the exact 75th percentile of confidence among each group's errors."""
    return exact_quantiles(
        df.filter("wrong"), by, "confidence", {"threshold": CONFIDENT_QUANTILE}
    )


def with_cohorts(df: DataFrame, by: Sequence[str]) -> DataFrame:
    """Add ``threshold`` and ``cohort`` (``correct``, ``confident_error`` or null)."""
    cohort_sql = "CASE WHEN NOT wrong THEN 'correct' WHEN confidence >= threshold THEN 'confident_error' END"
    thresholds = Lookup.of(compute_confidence_thresholds(df, by))
    return thresholds.join(df, by, "left").withColumn("cohort", F.expr(cohort_sql))


def approx_confidence_thresholds(
    df: DataFrame, by: Sequence[str], accuracy: int = 10_000
) -> DataFrame:
    """Estimate thresholds (rank error ``1 / accuracy``) and exactly count errors that meet them."""
    errors_df = df.filter("wrong")
    approx_threshold = F.percentile_approx("confidence", CONFIDENT_QUANTILE, accuracy)
    thresholds = Lookup.of(
        errors_df.groupBy(*by).agg(approx_threshold.alias("threshold"))
    )
    return (
        thresholds.join(errors_df, by)
        .groupBy(*by)
        .agg(
            F.expr("count(*) AS n_errors"),
            F.expr("max(threshold) AS threshold"),
            F.expr("count_if(confidence >= threshold) AS n_confident"),
        )
    )


def confidence_histogram(
    df: DataFrame, by: Sequence[str], n_bins: int = 20
) -> DataFrame:
    """Build equal-width confidence histograms, with separate ranges for correct and wrong rows."""
    group_cols = [*by, "wrong"]
    padding = "if(min(confidence) = max(confidence), 0.5D, 0D)"
    ranges = Lookup.of(
        df.groupBy(*group_cols).agg(
            F.expr(f"min(confidence) - {padding} AS lo"),
            F.expr(f"max(confidence) + {padding} AS hi"),
        )
    )
    bin_no = (
        f"least(1 + int(floor(({n_bins} * (confidence - lo)) / (hi - lo))), {n_bins})"
    )
    counts = (
        {"bin_no": i, "n": F.expr(f"count_if(bin_no = {i})")}
        for i in range(1, n_bins + 1)
    )
    return (
        ranges.join(df, group_cols)
        .withColumn("bin_no", F.expr(bin_no))
        .groupBy(*group_cols, "lo", "hi")
        .agg(stack_rows(counts))
        .join(compute_confidence_thresholds(df, by), list(by), "left")
        .selectExpr(
            *map(quoted, by),
            "if(wrong, 'wrong', 'correct') AS cohort",
            "bin_no",
            f"lo + (bin_no - 1) * (hi - lo) / {n_bins} AS lower_edge",
            f"lo + bin_no * (hi - lo) / {n_bins} AS upper_edge",
            "n",
            "threshold",
        )
    )


def describe_cohorts(
    df: DataFrame, by: Sequence[str], features: Mapping[str, Column]
) -> DataFrame:
    """Compute count, mean, sample stddev, min, max and exact quartiles per feature and cohort."""
    group_cols = [*by, "cohort", "feature"]
    unpivot = stack_rows(
        {"feature": name, "value": value.cast("double")}
        for name, value in features.items()
    )
    long_df = df.filter("cohort IS NOT NULL").select(*by, "cohort", unpivot)
    stats_df = long_df.groupBy(*group_cols).agg(
        F.expr("count(value) AS n"),
        F.expr("avg(value) AS mean"),
        F.expr("stddev_samp(value) * int(min(value) < max(value)) AS sd"),
        F.expr("min(value) AS min_value"),
        F.expr("max(value) AS max_value"),
    )
    quartiles_df = exact_quantiles(
        long_df, group_cols, "value", {"q25": 0.25, "q50": 0.5, "q75": 0.75}
    )
    return stats_df.join(quartiles_df, group_cols, "left").select(
        *group_cols, "n", "mean", "sd", "min_value", "q25", "q50", "q75", "max_value"
    )


def find_divergent_features(
    df: DataFrame, by: Sequence[str], features: Mapping[str, Column], top: int = 5
) -> DataFrame:
    """Return the features whose means differ most between confident errors and correct rows."""
    is_error = F.expr("cohort = 'confident_error'")
    is_correct = F.expr("cohort = 'correct'")
    means = (
        {
            "feature_no": feature_no,
            "feature": name,
            "error_mean": F.avg(F.when(is_error, value)),
            "correct_mean": F.avg(F.when(is_correct, value)),
        }
        for feature_no, (name, value) in enumerate(features.items())
    )
    divergence_df = (
        df.groupBy(*by)
        .agg(stack_rows(means))
        .withColumn("divergence", F.expr("abs(error_mean - correct_mean)"))
        .filter("divergence IS NOT NULL")
    )
    # Round so that floating-point error does not determine the order of tied features.
    order_by = [F.round("divergence", 12).desc(), "feature_no"]
    return top_k_per_group(divergence_df, by, order_by, top, "divergence_rank").select(
        *by, "divergence_rank", "feature", "error_mean", "correct_mean", "divergence"
    )


def find_error_slices(
    df: DataFrame, by: Sequence[str], columns: Sequence[str], top: int = 20
) -> DataFrame:
    """Return the slices on pairs of text columns with the most excess errors given their size.

    Rows are pre-aggregated on ``columns`` before being expanded to one row per slice.
    """
    col_names = sorted(columns)
    counts_df = materialize(
        df.groupBy(
            *by, *(fill_missing_text(name).alias(name) for name in col_names)
        ).agg(F.expr("count(*) AS n"), F.expr("count_if(wrong) AS n_errors"))
    )
    totals = Lookup.of(
        counts_df.groupBy(*by).agg(
            F.expr("CAST(sum(n) AS decimal(18)) AS all_rows"),
            F.expr("CAST(sum(n_errors) AS decimal(18)) AS all_errors"),
        )
    )
    pairs = [
        f"{a}, {quoted(col_names[a])}, {b}, {quoted(col_names[b])}"
        for a, b in combinations(range(len(col_names)), 2)
    ]
    stack_sql = f"stack({len(pairs)}, {', '.join(pairs)}) AS (column_a, value_a, column_b, value_b)"
    slice_keys = ["column_a", "value_a", "column_b", "value_b"]
    slices_df = (
        spread(counts_df, col_names)
        .select(*by, "n", "n_errors", F.expr(stack_sql))
        .groupBy(*by, *slice_keys)
        .agg(F.expr("sum(n) AS n"), F.expr("sum(n_errors) AS n_errors"))
    )
    metrics_df = totals.join(slices_df, by).withColumns(
        {
            "column_a": F.get(F.lit(col_names), "column_a"),
            "column_b": F.get(F.lit(col_names), "column_b"),
            "error_rate": F.expr("n_errors / n"),
            "excess_errors": F.expr(
                "double(n_errors * all_rows - n * all_errors) / all_rows"
            ),
        }
    )
    order_by = [F.desc("excess_errors"), "column_a", "column_b", "value_a", "value_b"]
    return top_k_per_group(metrics_df, by, order_by, top, "slice_rank").select(
        *by, "slice_rank", *slice_keys, "n", "n_errors", "error_rate", "excess_errors"
    )
