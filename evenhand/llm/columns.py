"""Helpers for referencing user-specified columns in DataFrames with arbitrary schemas."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from evenhand.functions.values import quoted


def literal_col(column: str) -> Column:
    """Reference a column by its exact name, even if the name contains dots."""
    return F.col(quoted(column))


def text_or_empty(column: str) -> Column:
    """Cast a column to string, replacing nulls with the empty string."""
    return F.coalesce(literal_col(column).cast("string"), F.lit(""))


def with_row_identity(docs: DataFrame, key: str, text: str) -> DataFrame:
    """Select ``identity``, ``text`` and the full ``row`` struct, for row-level filters.

    Identities are never null and sort in key order, with null keys last. Rows share an identity
    only if they have the same key and text.
    """
    fields = {
        "no_key": literal_col(key).isNull(),
        "key": literal_col(key),
        "text_hash": F.xxhash64(literal_col(text)),
    }
    identity = F.struct(*(field.alias(name) for name, field in fields.items()))
    return docs.select(identity, literal_col(text), F.struct("*")).toDF(
        "identity", "text", "row"
    )
