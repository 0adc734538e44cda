"""Missing value handling and deduplication."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from evenhand.functions.values import present_number, present_text
from evenhand.operators.ordering import (
    quantile_from_running_totals,
    with_running_totals,
)
from evenhand.operators.profiling import value_counts


def missing_as_null(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Normalize NaN and the string ``?`` to null, so missing values have one representation."""
    dtypes = dict(df.dtypes)
    normalizers = {
        "string": present_text,
        "double": present_number,
        "float": present_number,
    }
    return df.withColumns(
        {
            name: normalizers[dtypes[name]](name)
            for name in columns
            if dtypes[name] in normalizers
        }
    )


def drop_incomplete(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Drop rows where any of ``columns`` is null, NaN or ``?``."""
    return missing_as_null(df, columns).dropna(subset=list(columns))


def deduplicate(
    df: DataFrame, key: str, columns: Sequence[str], copies: str | None = None
) -> DataFrame:
    """Deduplicate on ``columns``, keeping the smallest key and counting rows in ``n_copies``.

    Partial aggregation combines duplicates before the shuffle, so frequent rows do not cause skew.
    ``copies`` names an existing count column to sum when the input is pre-aggregated.
    """
    n_copies = F.count("*") if copies is None else F.sum(copies)
    return (
        df.groupBy(*columns)
        .agg(F.min(key).alias(key), n_copies.alias("n_copies"))
        .select(key, *columns, "n_copies")
    )


def fit_fill_values(
    df: DataFrame, mode_cols: Sequence[str], median_cols: Sequence[str]
) -> DataFrame:
    """Compute each column's mode (the smallest value on a tie) or exact median for imputation.

    Returns one row per column with any non-missing value: ``column_name``, ``text``, ``number``.
    """
    counts_df = value_counts(df, [*mode_cols, *median_cols])
    totals_df = with_running_totals(counts_df, ["column_name"], ["text", "number"])
    mode = F.min(F.struct(F.negative("n"), "text", "number"))
    is_median = F.col("column_name").isin(*median_cols)
    number = F.when(is_median, quantile_from_running_totals("number", 0.5)).otherwise(
        mode["number"]
    )
    return totals_df.groupBy("column_name").agg(
        mode["text"].alias("text"), number.alias("number")
    )


def load_fill_values(fill_values_df: DataFrame) -> dict[str, str | float]:
    """Collect newly fitted or stored fill values into a dict keyed by column name."""
    return {
        row["column_name"]: row["number"] if row["text"] is None else row["text"]
        for row in fill_values_df.collect()
    }


def fill_missing(df: DataFrame, fill_values: Mapping[str, str | float]) -> DataFrame:
    """Impute null, NaN and ``?`` in the columns of ``df`` that have a fill value."""
    fills = {name: value for name, value in fill_values.items() if name in df.columns}
    return missing_as_null(df, list(fills)).fillna(fills) if fills else df
