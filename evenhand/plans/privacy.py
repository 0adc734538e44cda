"""Census release with randomized response on age and sex, plus distortion and leakage reports."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from evenhand import census
from evenhand.census import RANDOMIZED_RESPONSE_DOMAINS, TRUTH_PROBABILITY
from evenhand.functions.shapes import stack_rows
from evenhand.functions.values import present_number, recode_values
from evenhand.operators.crosstabs import (
    MAX_ERROR_PCT,
    compute_cell_errors,
    crosstab,
    compute_marginal_errors,
    with_count_errors,
    filter_valid_answers,
)
from evenhand.operators.noise import RandomizedResponse, epsilon
from evenhand.operators.proxies import measure_proxy_leakage
from evenhand.plans.cleaning import CleanCensus, bin_complete_records, read_clean_flags
from evenhand.runtime import run_concurrently, create_small_dataframe
from evenhand.sources.outputs import Outputs
from evenhand.sources.tables import read_table

SENSITIVE_FLAGS = ("age_binary", "sex_male")
UNPROTECTED_ATTRIBUTES = tuple(
    name for name in census.ATTRIBUTES if name not in ("age", "sex")
)
_FLAG_VALUES = {flag: (0, 1) for flag in SENSITIVE_FLAGS}


def privatize_records(
    flagged_df: DataFrame,
    mechanism: RandomizedResponse,
    keep_one: float = TRUTH_PROBABILITY,
    keep_zero: float | None = None,
) -> DataFrame:
    """Randomize both sensitive flags in the cleaned records and drop the true age and sex.

    A 1 is retained with probability ``keep_one`` and a 0 with probability ``keep_zero``, which
    defaults to ``keep_one``.
    """
    return mechanism.privatize_bits(
        flagged_df, SENSITIVE_FLAGS, keep_one, keep_zero
    ).drop("age", "sex")


def write_distortion_reports(
    outputs: Outputs,
    flagged_df: DataFrame,
    mechanism: RandomizedResponse,
    keep_one: float = TRUTH_PROBABILITY,
    keep_zero: float | None = None,
) -> None:
    """Write the true and privatized crosstabs, their errors and the error limit check result."""
    noised_df = _with_noised_flags(flagged_df, mechanism, keep_one, keep_zero)
    _, marginal_errors = run_concurrently(
        outputs.spark,
        lambda: outputs.write(
            "crosstab_cells", compute_cell_errors(noised_df, _FLAG_VALUES)
        ),
        lambda: outputs.write(
            "crosstab_margins", compute_marginal_errors(noised_df, _FLAG_VALUES)
        ),
    )
    summary = marginal_errors.selectExpr(
        "max(abs(error_pct)) AS largest_error_pct",
        "every(within_limit <=> true) AS all_within_limit",
    )
    outputs.write("crosstab_verdict", summary)


def select_release_columns(df: DataFrame) -> DataFrame:
    """Select the columns included in a release."""
    return df.select(
        "row_id", *SENSITIVE_FLAGS, *UNPROTECTED_ATTRIBUTES, "income_class"
    )


def write_private_release(
    outputs: Outputs,
    flagged_df: DataFrame,
    mechanism: RandomizedResponse,
    keep_one: float,
    keep_zero: float | None,
) -> DataFrame:
    """Write and return ``private_census``, and write its ``noise_levels`` and distortion reports.

    Only those two tables are meant for release; the distortion reports contain true counts.
    """
    private_df = select_release_columns(
        privatize_records(flagged_df, mechanism, keep_one, keep_zero)
    )
    noise_levels = (
        keep_one,
        keep_one if keep_zero is None else keep_zero,
        epsilon(keep_one, keep_zero),
    )
    schema = "keep_one double, keep_zero double, epsilon double"
    written_tables, _ = run_concurrently(
        outputs.spark,
        lambda: outputs.write_all(
            private_census=private_df,
            noise_levels=create_small_dataframe(outputs.spark, [noise_levels], schema),
        ),
        lambda: write_distortion_reports(
            outputs, flagged_df, mechanism, keep_one, keep_zero
        ),
    )
    return written_tables["private_census"]


def publish_private_table(
    spark: SparkSession,
    tables_dir: str,
    output_dir: str | None = None,
    keep_one: float = TRUTH_PROBABILITY,
    keep_zero: float | None = None,
) -> DataFrame:
    """Release the cleaned census with randomized age and sex flags, and report the distortion."""
    outputs = Outputs(spark, output_dir)
    mechanism = RandomizedResponse.from_session(spark)
    flagged_df = CleanCensus.read(spark, tables_dir).with_flags()
    return write_private_release(outputs, flagged_df, mechanism, keep_one, keep_zero)


def release_distortion(
    spark: SparkSession,
    tables_dir: str,
    keep_one: float = TRUTH_PROBABILITY,
    keep_zero: float | None = None,
) -> DataFrame:
    """Preview how a release would change each flag's marginal counts, without publishing it."""
    mechanism = RandomizedResponse.from_session(spark)
    noised_df = _with_noised_flags(
        read_clean_flags(spark, tables_dir), mechanism, keep_one, keep_zero
    )
    return compute_marginal_errors(noised_df, _FLAG_VALUES)


def randomized_response_bits(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Randomize two binary attributes, one with asymmetric truth probabilities for 1 and 0."""
    mechanism = RandomizedResponse.from_session(spark)
    true_flags = {
        "male_true": census.male_flag(),
        "gain_true": (present_number("capital_gain") != 0).cast("int"),
    }
    return (
        read_table(spark, tables_dir, "census_records")
        .withColumns(true_flags)
        .select(
            "row_id",
            "male_true",
            mechanism.bit("male_true", keep_one=0.75, keep_zero=0.75).alias(
                "male_reported"
            ),
            "gain_true",
            mechanism.bit("gain_true", keep_one=0.9, keep_zero=0.75).alias(
                "gain_reported"
            ),
        )
    )


def randomized_response_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply randomized response to the age band and sex columns of the binned table."""
    mechanism = RandomizedResponse.from_session(spark)
    return mechanism.privatize_answers(
        bin_complete_records(spark, tables_dir),
        RANDOMIZED_RESPONSE_DOMAINS,
        TRUTH_PROBABILITY,
    )


def age_sex_crosstab(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cross-tabulate age and sex in the cleaned census, with totals, before adding noise."""
    flagged_df = read_clean_flags(spark, tables_dir)
    groups_df = flagged_df.selectExpr(
        "if(age_binary = 1, 'older', 'younger') AS age_group",
        "if(sex_male = 1, 'male', 'not_male') AS sex_group",
    )
    domains = {"age_group": ("younger", "older"), "sex_group": ("male", "not_male")}
    return crosstab(groups_df, domains, total="all")


def truth_probability_sweep(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute epsilon and the marginal count errors for each candidate truth probability.

    All candidates reuse the release's random draws, so the results match an actual release exactly.
    Rows are pre-aggregated by draw, so only the counts fan out across candidates.
    """
    mechanism = RandomizedResponse.from_session(spark)
    candidates = range(55, 100, 5)
    unpivoted_flags = stack_rows(
        {
            "attribute": flag,
            "truth": F.col(flag),
            "draw_pct": F.floor(mechanism.draw(flag) * 100),
        }
        for flag in SENSITIVE_FLAGS
    )
    flagged_df = read_clean_flags(spark, tables_dir)
    counts = (
        flagged_df.select(unpivoted_flags)
        .groupBy("attribute", "truth", "draw_pct")
        .count()
    )
    grid = create_small_dataframe(
        spark,
        (
            (
                pct,
                flag,
                value,
                epsilon(pct / 100),
                len(SENSITIVE_FLAGS) * epsilon(pct / 100),
            )
            for pct in candidates
            for flag in SENSITIVE_FLAGS
            for value in (0, 1)
        ),
        "truth_pct int, attribute string, flag_value int, epsilon double, epsilon_both double",
    )
    totals = (
        grid.join(counts, "attribute", "left")
        .groupBy(*grid.columns)
        .agg(
            F.expr("sum(if(truth = flag_value, count, 0)) AS n_original"),
            F.expr(
                "sum(if((truth = flag_value) = (draw_pct < truth_pct), count, 0)) AS n_private"
            ),
        )
    )
    all_within_limit = F.every(F.expr(f"(abs(error_pct) <= {MAX_ERROR_PCT}) <=> true"))
    return (
        with_count_errors(totals)
        .drop("signed_error")
        .withColumn(
            "within_limit", all_within_limit.over(Window.partitionBy("truth_pct"))
        )
    )


def proxy_leakage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Measure how much information about sex each non-randomized categorical column leaks."""
    records = read_table(spark, tables_dir, "census_records")
    df = filter_valid_answers(records, {"sex": census.SEXES}).withColumns(
        {
            "sex_male": census.male_flag(),
            "relationship_merged": recode_values(
                "relationship", census.GENDER_NEUTRAL_RELATIONSHIPS
            ),
        }
    )
    return measure_proxy_leakage(
        df, "sex_male", [*census.TEXT_ATTRIBUTES_EXCEPT_SEX, "relationship_merged"]
    )


def _with_noised_flags(
    flagged_df: DataFrame,
    mechanism: RandomizedResponse,
    keep_one: float,
    keep_zero: float | None,
) -> DataFrame:
    noised_flags = {
        f"noised_{flag}": mechanism.bit(flag, keep_one, keep_zero)
        for flag in SENSITIVE_FLAGS
    }
    return flagged_df.withColumns(noised_flags)
