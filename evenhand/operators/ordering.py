"""Running totals and exact quantiles that avoid sorting a large group in a single task."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from evenhand.functions.values import present_number, quoted
from evenhand.runtime import materialize, materialize_with_size

SINGLE_TASK_BYTES = 8 * 2**20


def with_running_totals(
    df: DataFrame, by: Sequence[str], order: Sequence[str], amount: str = "n"
) -> DataFrame:
    """Add ``<amount>_before`` (sum of preceding rows) and ``<amount>_total`` (sum of all rows).

    Sums are computed per ``by`` group, and ``order`` must be unique within each group. Inputs up
    to ``SINGLE_TASK_BYTES`` use a plain window. Larger inputs are range-partitioned, summed per
    partition and then offset by the totals of the preceding partitions.
    """
    if not by:
        return with_running_totals(
            df.withColumn("_all", F.lit(0)), ["_all"], order, amount
        ).drop("_all")
    before_col = f"{amount}_before"
    total_col = f"{amount}_total"
    materialized, size_bytes = materialize_with_size(df)
    if size_bytes <= SINGLE_TASK_BYTES:
        return materialized.withColumns(
            {
                before_col: _sum_before(amount, by, order),
                total_col: F.sum(amount).over(Window.partitionBy(*by)),
            }
        )

    # Range boundaries are sampled, so materialize to give both join sides the same partitioning.
    partitioned = materialize(
        materialized.repartitionByRange(*by, *order).withColumn(
            "_range", F.struct(F.spark_partition_id().alias("_partition"), *by)
        )
    )
    offsets = (
        partitioned.groupBy("_range", *by)
        .agg(F.sum(amount).alias(amount))
        .select(
            "_range",
            _sum_before(amount, by, ["_range"]).alias(before_col),
            F.sum(amount).over(Window.partitionBy(*by)).alias(total_col),
        )
    )
    return (
        partitioned.join(offsets, "_range")
        .withColumn(
            before_col, F.col(before_col) + _sum_before(amount, ["_range"], order)
        )
        .drop("_range")
    )


def with_row_number(
    df: DataFrame, by: Sequence[str], order: Sequence[str], name: str
) -> DataFrame:
    """Add a zero-based row number per group, sorted by ``order``. Scales to large groups."""
    ranked = with_running_totals(df.withColumn("_row", F.lit(1)), by, order, "_row")
    return ranked.withColumnRenamed("_row_before", name).drop("_row", "_row_total")


def exact_quantiles(
    df: DataFrame, by: Sequence[str], value: str, probabilities: Mapping[str, float]
) -> DataFrame:
    """Compute exact, linearly interpolated quantiles of the non-null values in each group.

    ``probabilities`` maps output columns to probabilities. Unlike ``percentile``, this does not
    hold a group's distinct values in memory. Groups with only nulls are omitted.
    """
    counts = (
        df.filter(F.isnotnull(value)).groupBy(*by, value).agg(F.expr("count(*) AS n"))
    )
    return (
        with_running_totals(counts, by, [value])
        .groupBy(*by)
        .agg(
            *(
                quantile_from_running_totals(value, p).alias(name)
                for name, p in probabilities.items()
            )
        )
    )


def quantile_from_running_totals(value: str, probability: float) -> Column:
    """Build a quantile aggregate over :func:`with_running_totals` output for value counts ``n``."""
    position = f"{probability}D * (n_total - 1)"
    lower, upper = (
        f"max({quoted(value)}) FILTER (WHERE n_before <= {rounding}({position}))"
        for rounding in ("floor", "ceil")
    )
    return F.expr(
        f"{lower} + ({upper} - {lower}) * max({position} - floor({position}))"
    )


def median(df: DataFrame, column: str) -> float | None:
    """Return the exact median of a column's non-missing values, or None if there are none."""
    values = df.select(
        F.lit(column).alias("column_name"), present_number(column).alias("number")
    )
    rows = exact_quantiles(values, ["column_name"], "number", {"median": 0.5}).collect()
    return rows[0]["median"] if rows else None


def top_k_per_group(
    df: DataFrame, by: Sequence[str], order: Sequence, k: int, rank_col: str
) -> DataFrame:
    """Return the first ``k`` rows per group by ``order``, numbered from 1 in ``rank_col``.

    Spark keeps only ``k`` rows per group and task before the shuffle, so large groups are cheap.
    """
    ranked = df.withColumn(
        rank_col, F.row_number().over(Window.partitionBy(*by).orderBy(*order))
    )
    return ranked.filter(F.col(rank_col) <= k)


def _sum_before(amount: str, by: Sequence[str], order: Sequence[str]) -> Column:
    running_window = (
        Window.partitionBy(*by)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return F.sum(amount).over(running_window) - F.col(amount)
