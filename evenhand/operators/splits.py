"""Exact-size train, validation and test splits, and class balance utilities."""

import math
from collections import defaultdict
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from evenhand.functions.randomness import DEFAULT_SEED, random_sort_key
from evenhand.functions.shapes import stack_rows
from evenhand.functions.values import quoted
from evenhand.operators.ordering import with_row_number
from evenhand.runtime import collect_at_most

SPLITS = ("train", "val", "test")
MAX_STRATA = 256
_BUCKET_BITS = 10


def assign_splits(
    df: DataFrame,
    key: str,
    stratify_by: str | None = None,
    seed: int = DEFAULT_SEED,
    test_fraction: Fraction = Fraction(1, 5),
    val_fraction_of_rest: Fraction = Fraction(1, 4),
) -> DataFrame:
    """Add a ``split`` column with exact test and validation fractions (rounded up) per stratum.

    Rows are ordered by a 64-bit hash of their unique key, and each stratum has two cutoffs. Counts
    per hash bucket identify the buckets containing the cutoffs, and only those are ranked. The full
    table is never sorted or shuffled: each row is assigned by comparing it with the cutoffs.
    """
    stratum = F.lit(0) if stratify_by is None else F.col(stratify_by)
    sort_key = random_sort_key(seed, "split", key)
    bucketed = df.select(
        stratum.alias("stratum"),
        F.shiftright(sort_key, 64 - _BUCKET_BITS).alias("bucket"),
        sort_key.alias("order"),
    )

    sizes_by_stratum = defaultdict(dict)
    counts = bucketed.groupBy("stratum", "bucket").count()
    for value, bucket, n in collect_at_most(
        counts, MAX_STRATA << _BUCKET_BITS, "stratum buckets"
    ):
        sizes_by_stratum[value][bucket] = n

    cutoffs = []
    for value, bucket_sizes in sizes_by_stratum.items():
        n = sum(bucket_sizes.values())
        n_test = math.ceil(n * test_fraction)
        n_val = math.ceil((n - n_test) * val_fraction_of_rest)
        for split, n_rows in (("test", n_test), ("val", n_test + n_val)):
            if n_rows:
                cutoffs.append((split, value, *_locate_rank(bucket_sizes, n_rows - 1)))

    candidates = bucketed.filter(
        F.col("bucket").isin([bucket for _, _, bucket, _ in cutoffs])
    )
    ranked = with_row_number(candidates, ["stratum", "bucket"], ["order"], "rank")
    cutoff_rows = ranked.filter(
        F.col("rank").isin([rank for *_, rank in cutoffs])
    ).collect()
    cutoff_keys = {
        (row["stratum"], row["bucket"], row["rank"]): row["order"]
        for row in cutoff_rows
    }
    split_cases = (
        F.when(
            F.equal_null(stratum, F.lit(value))
            & (sort_key <= cutoff_keys[value, bucket, rank]),
            split,
        )
        for split, value, bucket, rank in cutoffs
    )
    return df.withColumn("split", F.coalesce(*split_cases, F.lit("train")))


def _locate_rank(bucket_sizes: dict[int, int], rank: int) -> tuple[int, int]:
    """Return the bucket containing the row at ``rank`` and the row's rank within that bucket."""
    for bucket, size in sorted(bucket_sizes.items()):
        if rank < size:
            return bucket, rank
        rank -= size
    raise ValueError("Split shares must lie between 0 and 1")


def class_distribution(df: DataFrame, label: str = "label") -> DataFrame:
    """Count rows per split and per class within each split, reporting 0 for empty ones."""
    counts = df.agg(
        stack_rows(
            {
                "split": split,
                label: value,
                "n": F.expr(
                    f"count_if(split = '{split}' AND {quoted(label)} = {value})"
                ),
                "split_n": F.expr(f"count_if(split = '{split}')"),
                "split_share": F.expr(
                    f"try_divide(count_if(split = '{split}'), count(*))"
                ),
            }
            for split in SPLITS
            for value in (0, 1)
        )
    )
    return counts.withColumn("class_share", F.try_divide("n", "split_n"))


def class_sizes(df: DataFrame, label: str) -> tuple[int, int]:
    """Return the row counts for labels 0 and 1."""
    count_exprs = (f"count_if({quoted(label)} = {value})" for value in (0, 1))
    return tuple(df.selectExpr(*count_exprs).first())


def balanced_weight(label: str, sizes: tuple[int, int]) -> Column:
    """Return each row's balanced class weight given the class sizes, or null for an empty class."""
    n_classes = sum(size > 0 for size in sizes)
    weights = [sum(sizes) / (n_classes * size) if size else None for size in sizes]
    return F.get(F.lit(weights), label).cast("double")
