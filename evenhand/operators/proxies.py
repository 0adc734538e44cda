"""Proxy leakage: how well other columns predict a sensitive attribute."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from evenhand.functions.shapes import stack_rows
from evenhand.functions.values import fill_missing_text
from evenhand.runtime import create_small_dataframe

EXPOSURE_THRESHOLD_PCT = 99


def measure_proxy_leakage(
    df: DataFrame, flag: str, columns: Sequence[str]
) -> DataFrame:
    """Measure how well each string column alone predicts the 0/1 ``flag``, ignoring null flags.

    ``guess_accuracy`` is the accuracy of predicting the majority class for each value, and
    ``baseline_accuracy`` that of predicting the overall majority class. ``n_exposed`` counts rows
    whose value predicts the flag with at least ``EXPOSURE_THRESHOLD_PCT`` percent accuracy.
    """
    unpivot_expr = stack_rows(
        {"column_name": name, "value": fill_missing_text(name)} for name in columns
    )
    value_counts = (
        df.select(flag, unpivot_expr)
        .groupBy("column_name", "value")
        .agg(F.count(flag).alias("size"), F.sum(flag).alias("ones"))
        .drop("value")
    )
    # Zero-count placeholders keep every column in the report even when the input is empty.
    placeholders = create_small_dataframe(
        df.sparkSession, ((name, 0, 0) for name in columns), value_counts.schema
    )
    overall_majority = "greatest(sum(ones), sum(size - ones))"
    return (
        value_counts.unionByName(placeholders)
        .withColumn("majority", F.expr("greatest(ones, size - ones)"))
        .groupBy("column_name")
        .agg(
            F.expr("sum(size) AS n"),
            F.expr("count_if(size > 0) AS n_values"),
            F.expr("try_divide(sum(majority), sum(size)) AS guess_accuracy"),
            F.expr(f"try_divide({overall_majority}, sum(size)) AS baseline_accuracy"),
            F.expr(
                f"sum(if(100 * majority >= {EXPOSURE_THRESHOLD_PCT} * size, size, 0)) AS n_exposed"
            ),
        )
    )
