"""Estimators of true group counts and rates that use only randomized responses."""

from collections.abc import Sequence
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from evenhand.functions.shapes import stack_rows
from evenhand.operators.crosstabs import (
    Domains,
    enumerate_cells,
    cell_count,
    filter_valid_answers,
)
from evenhand.operators.noise import truth_odds
from evenhand.runtime import ship_library


def corrected_rate(
    column: str,
    answer: str,
    opposite: str,
    keep_prob: float,
    outcome: str = "prediction",
) -> Column:
    """Build an aggregate estimating the favourable rate where the true answer is ``answer``.

    The result is null unless the estimated group size is positive. It is not clipped to [0, 1].
    """
    keep_weight, flip_weight = truth_odds(keep_prob)

    def debias_count(filters: dict) -> Column:
        n_answer, n_opposite = (
            cell_count(filters | {column: v}) for v in (answer, opposite)
        )
        return keep_weight * n_answer - flip_weight * n_opposite

    scaled_group_size = debias_count({})
    return F.when(scaled_group_size > 0, debias_count({outcome: 1}) / scaled_group_size)


def estimate_true_counts(
    responses_df: DataFrame,
    domains: Domains,
    keep_prob: float,
    by: Sequence[str] = (),
    weight: str | None = None,
) -> DataFrame:
    """Estimate true counts per group and cell from binary randomized responses.

    ``n_estimated`` and ``unbiased_share`` invert the transition matrix and may be negative.
    ``likely_share`` is the maximum likelihood estimate, which is a valid probability distribution.
    """
    ship_library(responses_df.sparkSession)
    cells = enumerate_cells(domains)
    keep_weight, flip_weight = truth_odds(keep_prob)
    transition_matrix = reduce(
        np.kron,
        [np.array([[keep_prob, 1 - keep_prob], [1 - keep_prob, keep_prob]])]
        * len(domains),
    )
    inverse = reduce(
        np.kron,
        [np.array([[keep_weight, -flip_weight], [-flip_weight, keep_weight]])]
        * len(domains),
    )
    scale = (keep_weight - flip_weight) ** len(domains)

    @F.pandas_udf("array<double>")
    def estimate_mle_shares(counts: pd.Series) -> pd.Series:
        return pd.Series(list(_estimate_shares_em(np.stack(counts), transition_matrix)))

    def build_estimates(cell_idx: int) -> dict[str, Column]:
        debiased = " + ".join(
            f"{coef} * counts[{i}]" for i, coef in enumerate(inverse[cell_idx])
        )
        total = " + ".join(f"counts[{i}]" for i in range(len(cells)))
        return {
            "n_reported": F.expr(f"counts[{cell_idx}]"),
            "n_estimated": F.expr(f"({debiased}) / {scale}"),
            "unbiased_share": F.expr(f"({debiased}) / ({scale} * ({total}))"),
            "_place": cell_idx,
        }

    counts = F.array(*(cell_count(cell, weight) for cell in cells))
    return (
        filter_valid_answers(responses_df, domains)
        .groupBy(*by)
        .agg(counts.alias("counts"))
        .where("array_max(counts) > 0")
        .withColumn("_likely", estimate_mle_shares("counts"))
        .select(
            *by,
            "_likely",
            stack_rows(cell | build_estimates(i) for i, cell in enumerate(cells)),
        )
        .withColumn("likely_share", F.get("_likely", "_place"))
        .drop("_likely", "_place")
    )


def _estimate_shares_em(
    counts: np.ndarray, transition_matrix: np.ndarray
) -> np.ndarray:
    """Run expectation-maximization on each row of counts until that row converges."""
    observed = counts / counts.sum(axis=1, keepdims=True)
    shares = np.full(observed.shape, 1 / observed.shape[1])
    active = np.arange(len(shares))
    while len(active):
        previous = shares[active]
        expected = np.maximum(previous @ transition_matrix, np.finfo(float).tiny)
        shares[active] = updated = previous * (
            (observed[active] / expected) @ transition_matrix.T
        )
        active = active[np.abs(updated - previous).max(axis=1) > 1e-9]
    return shares
