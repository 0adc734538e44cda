"""Data profiling and previews for the census table."""

from pyspark.sql import DataFrame, SparkSession

from evenhand import census
from evenhand.operators.profiling import null_profile, preview, sketch_profile
from evenhand.plans.cleaning import read_records
from evenhand.runtime import spread
from evenhand.sources.tables import read_table


def missing_value_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Report the census row count and missing value statistics for each column."""
    return null_profile(read_records(spark, tables_dir), census.FIELDS)


def approx_census_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimate each column's distinct count and its median or mode in a single scan."""
    return sketch_profile(spread(read_records(spark, tables_dir)), census.FIELDS)


def preview_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the first five raw census records and a random sample of five."""
    return preview(
        read_table(spark, tables_dir, "census_records").drop("recorded_at"), "row_id"
    )
