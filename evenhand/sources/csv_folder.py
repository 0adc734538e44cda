"""Read and format census records as delivery-format CSV files with headers."""

from pyspark.sql import DataFrame, SparkSession

from evenhand import census
from evenhand.functions.values import MISSING_TEXT, number_as_text
from evenhand.operators.cleaning import missing_as_null
from evenhand.sources.deliveries import HEADER

CSV_OPTIONS = {
    "header": "true",
    "nullValue": MISSING_TEXT,
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def to_delivery_format(records: DataFrame, key: str = "row_id") -> DataFrame:
    """Convert the key and census fields to the delivery schema, for writing with CSV_OPTIONS."""
    return (
        missing_as_null(records, census.FIELDS)
        .withColumns({field: number_as_text(field) for field in census.NUMERIC_FIELDS})
        .select(key, *census.FIELDS)
        .toDF(key, *HEADER)
    )


def read_csv_folder(
    spark: SparkSession, path: str, key: str | None = "row_id"
) -> DataFrame:
    """Read delivery CSV files with an explicit schema; pass ``key=None`` if there is no key column.

    Fails on a missing path, a header mismatch or a value that cannot be parsed as its type.
    """
    key_cols = [] if key is None else [key]
    dtypes = (
        "double" if field in census.NUMERIC_FIELDS else "string"
        for field in census.FIELDS
    )
    columns = [*((name, "bigint") for name in key_cols), *zip(HEADER, dtypes)]
    return (
        spark.read.schema(", ".join(f"`{name}` {dtype}" for name, dtype in columns))
        .options(**CSV_OPTIONS, mode="FAILFAST", enforceSchema="false")
        .csv(path)
        .toDF(*key_cols, *census.FIELDS)
    )
