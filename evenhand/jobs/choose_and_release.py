"""Select the highest noise level within the error tolerance and release the privatized census."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from evenhand.functions.shapes import stack_rows
from evenhand.operators.crosstabs import MAX_ERROR_PCT, cell_count
from evenhand.operators.noise import RandomizedResponse, epsilon
from evenhand.plans.cleaning import CleanCensus
from evenhand.plans.privacy import (
    SENSITIVE_FLAGS,
    select_release_columns,
    write_private_release,
)
from evenhand.runtime import create_small_dataframe
from evenhand.sources.outputs import Outputs

_CHOICE_SCHEMA = "truth_pct int, epsilon double"


def choose_and_release_job(
    spark: SparkSession,
    tables_dir: str,
    output_dir: str | None = None,
    keep_one: float | None = None,
    keep_zero: float | None = None,
) -> DataFrame:
    """Release the census at the lowest truth probability whose expected errors stay within 10%.

    Also writes all candidates, the selected one, and the outputs of
    :func:`plans.privacy.write_private_release`. If no candidate is within tolerance, nothing is
    released. ``keep_one`` and ``keep_zero``, the truth probabilities for ones and zeros, override
    the selection; ``truth_pct`` is then null.
    """
    if (keep_one is None) != (keep_zero is None):
        raise ValueError("Give both truth probabilities or neither")
    outputs = Outputs(spark, output_dir)
    mechanism = RandomizedResponse.from_session(spark)
    flagged_df = CleanCensus.read(spark, tables_dir).with_flags()
    candidates_df = outputs.write("candidates", compute_expected_errors(flagged_df))
    truth_pct = None
    if keep_one is None:
        [truth_pct] = (
            candidates_df.filter("within_limit").agg(F.min("truth_pct")).first()
        )
        keep_one = keep_zero = truth_pct and truth_pct / 100
    privacy_loss = None if keep_one is None else epsilon(keep_one, keep_zero)
    outputs.write(
        "choice",
        create_small_dataframe(spark, [(truth_pct, privacy_loss)], _CHOICE_SCHEMA),
    )

    if keep_one is None:
        released_df = select_release_columns(flagged_df).limit(0)
    else:
        released_df = write_private_release(
            outputs, flagged_df, mechanism, keep_one, keep_zero
        )
    return released_df.select(
        "row_id",
        F.lit(truth_pct).cast("int").alias("truth_pct"),
        F.lit(privacy_loss).cast("double").alias("epsilon"),
        *released_df.columns[1:],
    )


def compute_expected_errors(flagged_df: DataFrame) -> DataFrame:
    """Compute the expected count and error per flag value for truth percentages 51 to 99."""
    flag_counts = stack_rows(
        {
            "attribute": flag,
            "flag_value": value,
            "m": cell_count({flag: value}),
            "n": F.count("*"),
        }
        for flag in SENSITIVE_FLAGS
        for value in (0, 1)
    )
    # The expected error scaled by 100 is an integer, so the tolerance check is exact.
    error_sql = "(100 - truth_pct) * (n - 2 * m)"
    all_within_limit = F.every(F.expr(f"abs({error_sql}) <= {MAX_ERROR_PCT} * m"))
    return (
        flagged_df.agg(flag_counts)
        .withColumn("truth_pct", F.expr("explode(sequence(51, 99))"))
        .withColumn(
            "within_limit", all_within_limit.over(Window.partitionBy("truth_pct"))
        )
        .selectExpr(
            "truth_pct",
            "ln(truth_pct / (100 - truth_pct)) AS epsilon",
            "attribute",
            "flag_value",
            "m AS n_original",
            f"m + {error_sql} / 100 AS n_expected",
            f"try_divide({error_sql}, m) AS error_pct",
            "within_limit",
        )
    )
