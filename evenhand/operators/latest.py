"""Deduplicate a log to the latest record per key."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def get_latest_records(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the latest record per key according to ``order_by``, regardless of arrival order.

    Uses an aggregate rather than a window: each task shuffles one row per key, so hot keys do not
    cause skew. The operation is idempotent.
    """
    value_cols = [name for name in df.columns if name not in (*keys, *order_by)]
    return (
        df.groupBy(*keys)
        .agg(F.max(F.struct(*order_by, *value_cols)).alias("_latest"))
        .select(*keys, "_latest.*")
        .select(*df.columns)
    )
