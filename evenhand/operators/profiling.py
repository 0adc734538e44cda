"""Data profiling: value counts, missing values, approximate statistics and sample rows."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from evenhand.functions.randomness import DEFAULT_SEED, uniform
from evenhand.functions.shapes import stack_rows
from evenhand.functions.values import literal, quoted


def value_counts(
    df: DataFrame, columns: Sequence[str], with_null: bool = False
) -> DataFrame:
    """Count values in one pass, returning ``column_name``, ``text`` or ``number``, and ``n``."""
    dtypes = dict(df.dtypes)
    stack_args = (
        (
            f"{index}, {quoted(name)}, double(NULL)"
            if dtypes[name] == "string"
            else f"{index}, string(NULL), double({quoted(name)})"
        )
        for index, name in enumerate(columns)
    )
    return (
        df.selectExpr(
            f"stack({len(columns)}, {', '.join(stack_args)}) AS (column_no, text, number)"
        )
        .filter("true" if with_null else "text IS NOT NULL OR number IS NOT NULL")
        .groupBy("column_no", "text", "number")
        .count()
        .selectExpr(
            f"{literal(columns)}[column_no] AS column_name",
            "text",
            "number",
            "count AS n",
        )
    )


def null_profile(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the row count, null count and null fraction for each column."""
    counts = df.agg(
        stack_rows(
            {
                "column_name": name,
                "n_rows": F.expr("count(*)"),
                "n_missing": F.expr(f"count(*) - count({quoted(name)})"),
            }
            for name in columns
        )
    )
    return counts.withColumn("missing_share", F.try_divide("n_missing", "n_rows"))


def sketch_profile(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return each column's non-null count and its approximate distinct count and median or mode.

    Estimates use fixed-size sketches, so they need one scan and no shuffle of raw values.
    Distinct counts are accurate to about 1%, and medians and modes to 0.1% of the row count.
    """
    dtypes = dict(df.dtypes)

    def build_aggregates(name: str) -> dict:
        value = quoted(name)
        if dtypes[name] == "string":
            # If no value is frequent enough to appear in the sketch, any value will do; use min.
            top_k = f"approx_top_k({value}, 2, 4096) FILTER (WHERE {value} IS NOT NULL)"
            mode = f"coalesce(get({top_k}, 0).item, min({value}))"
            median, hash_input = "double(NULL)", value
        else:
            median = f"double(approx_percentile({value}, 0.5, 2000))"
            mode, hash_input = "string(NULL)", f"{value} + 0D"
        hll_sketch = f"hll_sketch_agg(nvl2({value}, xxhash64({hash_input}), NULL), 14)"
        return {
            "column_name": name,
            "n_present": F.count(name),
            "n_distinct": F.expr(f"hll_sketch_estimate({hll_sketch})"),
            "median_value": F.expr(median),
            "mode_value": F.expr(mode),
        }

    return df.agg(stack_rows(build_aggregates(name) for name in columns))


def sample_rows(
    df: DataFrame,
    key: str,
    n: int,
    out_of: int | None = None,
    seed: int = DEFAULT_SEED,
    salt: str = "sample",
) -> DataFrame:
    """Sample ``n`` rows uniformly without replacement, deterministically for a given seed.

    For a large ``n``, pass the total row count as ``out_of``. This prefilters rows whose random
    draw is far too high to be among the ``n`` lowest, so each task need not emit ``n`` rows.
    """
    draw = uniform(seed, salt, key)
    if out_of:
        df = df.filter(draw < (2 * n + 100) / out_of)
    return df.orderBy(draw, key).limit(n)


def preview(df: DataFrame, key: str, n: int = 5, seed: int = DEFAULT_SEED) -> DataFrame:
    """Return the first ``n`` rows by key (kind ``first``) and ``n`` sampled rows (``random``)."""
    head = df.orderBy(key).limit(n).withColumn("kind", F.lit("first"))
    sampled = sample_rows(df, key, n, seed=seed).withColumn("kind", F.lit("random"))
    position = F.row_number().over(Window.partitionBy("kind").orderBy(key))
    return head.unionByName(sampled).select(
        "kind", position.alias("position"), *df.columns
    )
