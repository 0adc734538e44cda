"""Expressions for unpivoting columns into rows."""

from collections.abc import Iterable, Mapping
from typing import Any

from pyspark.sql import Column
from pyspark.sql import functions as F


def stack_rows(rows: Iterable[Mapping[str, Any]]) -> Column:
    """Generate one row per mapping of column names to expressions or literals.

    Inside ``agg``, the expressions may be aggregates. This gives a report a fixed set of rows,
    with zero counts for cells that have no matching input rows.
    """
    structs = (
        F.named_struct(*(F.lit(arg) for field in row.items() for arg in field))
        for row in rows
    )
    return F.inline(F.array(*structs))
