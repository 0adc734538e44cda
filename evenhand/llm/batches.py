"""Helpers for processing Arrow batches with NumPy in size-bounded chunks."""

from collections.abc import Callable, Iterable, Iterator
from itertools import groupby, pairwise
from operator import itemgetter
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from evenhand.llm.arrays import bounded_slices, run_offsets
from evenhand.runtime import ship_library


def with_computed_columns(
    df: DataFrame,
    source: Column,
    compute: Callable[[pa.Array], Any],
    schema: str,
    chunk_size: int = 2**20,
) -> DataFrame:
    """Add the columns in ``schema`` using an Arrow UDF, replacing any with the same names.

    ``compute`` receives chunks of ``source`` of about ``chunk_size`` bytes or list elements, and
    returns an array, or a tuple of arrays for multiple columns. It is broadcast, so it can be a
    bound method of a model. Only ``source`` is serialized to the Python workers.
    """
    ship_library(df.sparkSession)
    fields = StructType.fromDDL(schema)
    arrow_fields = list(to_arrow_type(fields))
    broadcast_fn = df.sparkSession.sparkContext.broadcast(compute)

    @F.arrow_udf(fields)
    def compute_columns(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for values in batches:
            for chunk in bounded_slices(value_sizes(values), chunk_size):
                results = broadcast_fn.value(values[chunk])
                columns = zip(
                    results if len(fields) > 1 else [results], arrow_fields, strict=True
                )
                arrays = [pa.array(column, field.type) for column, field in columns]
                yield pa.StructArray.from_arrays(arrays, fields=arrow_fields)

    result = compute_columns(source)
    return df.withColumns({name: result[name] for name in fields.names})


def value_sizes(values: pa.Array) -> np.ndarray:
    """Return the byte length of each string or the element count of each list; 0 for nulls."""
    length_fn = (
        pc.list_value_length if pa.types.is_nested(values.type) else pc.binary_length
    )
    return length_fn(values).fill_null(0).to_numpy().astype(np.int64)


def split_batches(
    batches: Iterable[pa.RecordBatch], column: str, limit: int
) -> Iterator[pa.RecordBatch]:
    """Split batches so that ``column`` has at most ``limit`` bytes or elements, or a single row."""
    for batch in batches:
        for chunk in bounded_slices(value_sizes(batch[column]), limit):
            yield batch[chunk]


def iter_sorted_groups(
    batches: Iterable[pa.RecordBatch], key: str
) -> Iterator[tuple[int, Iterator[pa.RecordBatch]]]:
    """Yield ``(key value, batches)`` for each group in a partition sorted by an integer key."""

    def iter_runs() -> Iterator[tuple[int, pa.RecordBatch]]:
        for batch in batches:
            keys = batch[key].to_numpy()
            for start, end in pairwise(run_offsets(keys)):
                yield int(keys[start]), batch[start:end]

    for key_value, group in groupby(iter_runs(), itemgetter(0)):
        yield key_value, map(itemgetter(1), group)


def to_list_array(offsets, values) -> pa.ListArray:
    """Build an Arrow list array from offsets and flat values."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)
