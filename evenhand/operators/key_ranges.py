"""Key range filters for data skipping on sorted tables."""

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MAX_RANGES = 64
_MAX_CELLS = 4096


def build_key_range_filter(df: DataFrame, key: str) -> Column:
    """Build a predicate of at most ``MAX_RANGES`` ranges covering every integer ``key`` in ``df``.

    For a table sorted by that key, Parquet skips pages outside these ranges. The ranges exclude
    the largest gaps, so a few outlier keys do not force a scan of everything between them.
    """
    shifts = range(0, 64, 6)
    n_buckets = df.select(
        [F.approx_count_distinct(F.shiftright(key, s)) for s in shifts]
    ).first()
    shift = next(shift for shift, n in zip(shifts, n_buckets) if n <= _MAX_CELLS)
    buckets_df = df.groupBy(F.shiftright(key, shift)).agg(F.min(key), F.max(key))
    buckets = sorted((low, high) for _, low, high in buckets_df.dropna().collect())
    if not buckets:
        return F.lit(False)
    gaps_by_size = sorted(
        range(1, len(buckets)), key=lambda i: buckets[i - 1][1] - buckets[i][0]
    )
    split_points = sorted(gaps_by_size[: MAX_RANGES - 1])
    bounds = zip([0, *split_points], [*split_points, len(buckets)])
    return reduce(
        or_, (F.col(key).between(buckets[a][0], buckets[b - 1][1]) for a, b in bounds)
    )
