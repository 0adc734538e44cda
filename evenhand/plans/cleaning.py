"""Census preprocessing: cleaned records for training and binned records for explanations."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from evenhand import census
from evenhand.functions.values import above_flag, recode_values
from evenhand.operators import cleaning
from evenhand.runtime import materialize_as_parquet
from evenhand.sources.deliveries import READABLE_FIELDS
from evenhand.sources.outputs import Outputs
from evenhand.sources.tables import read_table

BANDED_ATTRIBUTES = tuple(
    {"age": "age_band", "hours_per_week": "hours_band"}.get(field, field)
    for field in READABLE_FIELDS
    if field != "income"
)
BANDED_NUMBERS = ("capital_gain", "capital_loss")
BANDED_CATEGORIES = tuple(
    name for name in BANDED_ATTRIBUTES if name not in BANDED_NUMBERS
)


@dataclass(frozen=True)
class CleanCensus:
    """Deduplicated, labelled and imputed census records, with the fill values used."""

    rows: DataFrame
    fill_values: dict[str, str | float]

    @classmethod
    def of(
        cls,
        records: DataFrame,
        outputs: Outputs | None = None,
        attributes: Sequence[str] = census.ATTRIBUTES,
    ) -> "CleanCensus":
        """Clean the records and write ``fill_values`` to ``outputs``, if given.

        Missing values must already be null. Deduplication runs first, so rows that only become
        identical after labelling or imputation are kept. It compares all content fields,
        regardless of which ``attributes`` are selected afterwards.
        """
        deduplicated = cleaning.deduplicate(records, "row_id", census.CONTENT_FIELDS)
        label = census.income_label().alias("income_class")
        labelled = materialize_as_parquet(
            deduplicated.select("row_id", *attributes, label)
        )
        text_cols = [name for name in attributes if name in census.TEXT_ATTRIBUTES]
        numeric_cols = [
            name for name in attributes if name in census.NUMERIC_ATTRIBUTES
        ]
        fill_values_df = cleaning.fit_fill_values(
            labelled, [*text_cols, "income_class"], numeric_cols
        )
        if outputs is not None:
            fill_values_df = outputs.write("fill_values", fill_values_df)
        fill_values = cleaning.load_fill_values(fill_values_df)
        return cls(cleaning.fill_missing(labelled, fill_values), fill_values)

    @classmethod
    def read(
        cls, spark: SparkSession, tables_dir: str, outputs: Outputs | None = None
    ) -> "CleanCensus":
        return cls.of(read_records(spark, tables_dir), outputs)

    @property
    def median_age(self) -> float | None:
        """The median age, read from the fill values since median imputation does not change it."""
        return self.fill_values.get("age")

    def with_flags(self) -> DataFrame:
        """Return the rows with 0/1 flags ``age_binary`` (above the median) and ``sex_male``."""
        flags = {
            "age_binary": above_flag("age", self.median_age),
            "sex_male": census.male_flag(),
        }
        return self.rows.withColumns(
            {name: F.coalesce(flag, F.lit(0)) for name, flag in flags.items()}
        )


def read_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Read the census records, normalizing missing values to null."""
    return cleaning.missing_as_null(
        read_table(spark, tables_dir, "census_records"), census.FIELDS
    )


def read_clean_flags(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Read the cleaned label and sensitive attribute flags without cleaning other attributes."""
    return CleanCensus.of(
        read_records(spark, tables_dir), attributes=("age", "sex")
    ).with_flags()


def to_banded_records(records: DataFrame, key: str) -> DataFrame:
    """Label complete records, bin age and hours, and make ``relationship`` gender-neutral."""
    income = F.col("income")
    label = F.when(income == census.HIGH_INCOME, 1).when(income == census.LOW_INCOME, 0)
    return records.withColumns(
        {
            "age_band": census.AGE_BANDS.of("age"),
            "hours_band": census.HOURS_BANDS.of("hours_per_week"),
            "relationship": recode_values(
                "relationship", census.GENDER_NEUTRAL_RELATIONSHIPS
            ),
            "label": label,
        }
        | {name: F.expr(f"bigint({name})") for name in BANDED_NUMBERS}
    ).select(key, *BANDED_ATTRIBUTES, "label")


def dedup_census(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Deduplicate records, ignoring the sampling weight and keeping the first occurrence."""
    return cleaning.deduplicate(
        read_records(spark, tables_dir), "row_id", census.CONTENT_FIELDS
    )


def clean_census(
    spark: SparkSession, tables_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Deduplicate, encode income as a 0/1 label, impute nulls and write the fill values."""
    return CleanCensus.read(spark, tables_dir, Outputs(spark, output_dir)).rows


def bin_complete_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Drop incomplete records and convert the rest to the binned form used for explanations."""
    records = read_table(spark, tables_dir, "census_records")
    return to_banded_records(
        cleaning.drop_incomplete(records, READABLE_FIELDS), "row_id"
    )
