"""Cross-tabulations over fixed domains, and the count errors introduced by privacy noise."""

from collections.abc import Mapping, Sequence
from functools import reduce
from itertools import product
from operator import and_
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from evenhand.functions.aggregates import count_where
from evenhand.functions.shapes import stack_rows
from evenhand.functions.values import literal, quoted

MAX_ERROR_PCT = 10

# Maps each column name to its allowed values.
Domains = Mapping[str, Sequence[Any]]


def crosstab(
    df: DataFrame, domains: Domains, by: Sequence[str] = (), total: Any | None = None
) -> DataFrame:
    """Compute the count ``n`` and ``share`` of every value combination, including empty cells.

    If given, ``total`` is added to each column's domain as the label for its marginal total.
    """
    labels = {
        name: [*values, *([] if total is None else [total])]
        for name, values in domains.items()
    }
    rows = []
    for cell in enumerate_cells(labels):
        n = cell_count({name: value for name, value in cell.items() if value != total})
        rows.append(cell | {"n": n, "share": F.try_divide(n, F.count("*"))})
    return df.groupBy(*by).agg(stack_rows(rows))


def compute_cell_errors(df: DataFrame, domains: Domains) -> DataFrame:
    """Compute the count error that noise introduced in each cell of a cross-tabulation.

    ``df`` must hold each true value in ``<name>`` and the reported value in ``noised_<name>``.
    """
    return with_count_errors(
        df.agg(
            stack_rows(
                cell | _original_and_private_counts(cell)
                for cell in enumerate_cells(domains)
            )
        )
    )


def compute_marginal_errors(df: DataFrame, domains: Domains) -> DataFrame:
    """Compute the error in each marginal count and flag whether it is within ``MAX_ERROR_PCT``."""
    marginals = (
        {"attribute": name, "category": value}
        | _original_and_private_counts({name: value})
        for name, values in domains.items()
        for value in values
    )
    within_limit = F.abs("error_pct") <= MAX_ERROR_PCT
    return with_count_errors(df.agg(stack_rows(marginals))).withColumn(
        "within_limit", within_limit
    )


def with_count_errors(counts_df: DataFrame) -> DataFrame:
    """Add the signed error and percentage error of ``n_private`` relative to ``n_original``."""
    return counts_df.selectExpr(
        "*",
        "n_private - n_original AS signed_error",
        "try_divide(100 * (n_private - n_original), n_original) AS error_pct",
    )


def enumerate_cells(domains: Domains) -> list[dict[str, Any]]:
    """Return the Cartesian product of the column domains, with one dict per cell."""
    return [dict(zip(domains, values)) for values in product(*domains.values())]


def cell_count(cell: Mapping[str, Any], weight: str | None = None) -> Column:
    """Build an aggregate that counts the rows matching ``cell``, or sums their ``weight``."""
    predicates = [f"{quoted(name)} = {literal(value)}" for name, value in cell.items()]
    return F.expr(count_where(" AND ".join(predicates) or "true", weight))


def filter_valid_answers(df: DataFrame, domains: Domains) -> DataFrame:
    """Keep rows where every column in ``domains`` has an allowed value."""
    return df.filter(
        reduce(and_, (F.col(name).isin(*values) for name, values in domains.items()))
    )


def _original_and_private_counts(cell: Mapping[str, Any]) -> dict[str, Column]:
    noised_cell = {f"noised_{name}": value for name, value in cell.items()}
    return {"n_original": cell_count(cell), "n_private": cell_count(noised_cell)}
