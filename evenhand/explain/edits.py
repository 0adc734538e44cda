"""Helpers for editing records and ranking results, shared by both counterfactual searches.

An edit is a ``column_name`` with a new ``text`` or ``number``. ``extent`` is the range of a numeric
column, and ``share`` is the relative frequency of the new value.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from evenhand.functions.values import literal, quoted
from evenhand.operators.ordering import top_k_per_group

PREDICTION_FLIPPED = "(p1 > 0.5) != (old_p1 > 0.5)"
VALUE_CHANGED = "NOT (text <=> old_text AND number <=> old_number)"


def init_edit_tracking(df: DataFrame) -> DataFrame:
    """Initialize ``changed_columns`` to an empty array and ``distance`` to zero."""
    return df.withColumns(
        {
            "changed_columns": F.expr("CAST(array() AS array<string>)"),
            "distance": F.lit(0.0),
        }
    )


def with_old_value(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Add ``old_text`` and ``old_number`` with the current value of each row's target column."""
    dtypes = dict(df.dtypes)
    exprs = {"old_text": "string(NULL)", "old_number": "double(NULL)"}
    for name in columns:
        output_col = "old_text" if dtypes[name] == "string" else "old_number"
        exprs[output_col] = (
            f"if(column_name = {literal(name)}, {quoted(name)}, {exprs[output_col]})"
        )
    return df.withColumns(
        {output_col: F.expr(sql) for output_col, sql in exprs.items()}
    )


def apply_edit(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Set the column named by each row's ``column_name`` to that row's ``text`` or ``number``."""
    dtypes, updates = dict(df.dtypes), {}
    for name in columns:
        value_col = "text" if dtypes[name] == "string" else "number"
        updates[name] = F.expr(
            f"if(column_name = {literal(name)}, {value_col}, {quoted(name)})"
        )
    return df.withColumns(updates)


def record_edit(df: DataFrame) -> DataFrame:
    """Add each row's edited column to ``changed_columns`` and the edit's cost to ``distance``."""
    edit_cost = "coalesce(try_divide(abs(number - old_number), extent), 1 - share)"
    return df.withColumns(
        {
            "changed_columns": F.expr(
                "sort_array(array_append(changed_columns, column_name))"
            ),
            "distance": F.expr(f"distance + {edit_cost}"),
        }
    )


def select_diverse_top_k(
    df: DataFrame,
    group_cols: Sequence[str],
    order_by: Sequence[str | Column],
    top_k: int,
) -> DataFrame:
    """Return the best ``top_k`` rows per group, numbered by ``cf_rank``.

    Distinct sets of changed columns rank ahead of alternative values for the same set.
    """
    ranked = top_k_per_group(
        df, [*group_cols, "changed_columns"], order_by, top_k, "variation"
    )
    return top_k_per_group(
        ranked, group_cols, ["variation", *order_by], top_k, "cf_rank"
    ).drop("variation")
