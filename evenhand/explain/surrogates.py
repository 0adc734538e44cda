"""Batch LIME: local linear surrogate models (Ribeiro, Singh and Guestrin 2016).

Perturbations sample every attribute from the full table, so they do not depend on the instance
being explained. They are sampled and scored once; only the small weighted fit runs per instance.
"""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from evenhand.functions.randomness import DEFAULT_SEED, random_sort_key, uniform
from evenhand.functions.values import literal, quoted
from evenhand.models.scoring import Scorer, to_arrow_lists, to_matrix, split_by_model
from evenhand.operators.ordering import (
    quantile_from_running_totals,
    with_running_totals,
)
from evenhand.operators.profiling import value_counts
from evenhand.runtime import ship_library

KERNEL_WIDTH_FACTOR = 0.75
RIDGE_PENALTY = 1.0


def compute_surrogate_weights(
    instances_df: DataFrame,
    background_df: DataFrame,
    scorer: Scorer,
    attributes: Sequence[str],
    top_n: int = 10,
    n_samples: int = 5000,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Return each instance's top coefficients as ``weight_rank``, ``source_column``, ``weight``.

    Each instance has a ``model_id`` and the attributes, with null for missing values. A coefficient
    measures how much higher p1 is among samples that match the instance on that attribute: strings
    match if equal, numbers if they are in the same quartile of ``background_df``.
    """
    spark = instances_df.sparkSession
    ship_library(spark)
    counts_df = value_counts(background_df, attributes, with_null=True)
    running_totals_df = with_running_totals(
        counts_df, ["column_name"], ["text", "number"]
    )
    string_cols = {name for name, dtype in background_df.dtypes if dtype == "string"}
    match_classes = _encode_match_classes(running_totals_df, attributes, string_cols)

    samples_df = _sample_perturbations(
        running_totals_df, attributes, string_cols, n_samples, seed
    )
    scored_df = scorer.score(scorer.for_each_model(samples_df))
    arrow_table = scored_df.select(
        "model_id", "copy_no", "p1", match_classes.alias("classes")
    ).toArrow()
    broadcast_samples = spark.sparkContext.broadcast(
        {
            model_id: (
                to_matrix(model_samples["classes"]).T.copy(),
                model_samples["p1"].to_numpy(),
            )
            for model_id, model_samples in split_by_model(
                arrow_table.sort_by("copy_no")
            )
        }
    )

    @F.arrow_udf("array<double>")
    def fit_surrogates(model_ids: pa.Array, instance_classes: pa.Array) -> pa.Array:
        instances = zip(model_ids.to_pylist(), to_matrix(instance_classes))
        coefs = [
            _fit_ridge_coefficients(*broadcast_samples.value[model_id], row)
            for model_id, row in instances
        ]
        return to_arrow_lists(np.concatenate(coefs), len(coefs[0]))

    entries = F.zip_with(
        fit_surrogates("model_id", match_classes),
        F.lit(list(attributes)),
        lambda coef, name: F.struct(
            -F.round(F.abs(coef), 12), name.alias("source_column"), coef.alias("weight")
        ),
    )
    top_entries = F.posexplode(F.slice(F.sort_array(entries), 1, top_n)).alias(
        "place", "entry"
    )
    return instances_df.select("*", top_entries).select(
        *instances_df.columns,
        F.expr("place + 1 AS weight_rank"),
        "entry.source_column",
        "entry.weight",
    )


def _encode_match_classes(
    running_totals_df: DataFrame, attributes: Sequence[str], string_cols: set[str]
) -> Column:
    """Encode attributes as an array for matching: hashes for strings, quartile bins for numbers."""
    numeric_counts_df = running_totals_df.filter("number IS NOT NULL").select(
        "column_name", "number", "n"
    )
    quartiles = dict(
        with_running_totals(numeric_counts_df, ["column_name"], ["number"])
        .groupBy("column_name")
        .agg(
            F.array(
                *(quantile_from_running_totals("number", p) for p in (0.25, 0.5, 0.75))
            )
        )
        .collect()
    )

    def encode_attribute(name: str) -> str:
        if name in string_cols:
            return f"xxhash64({quoted(name)})"
        edges = quartiles.get(name, [0.0])
        above_edge_flags = (
            f"bigint({quoted(name)} > {literal(edge)})" for edge in edges
        )
        return f"coalesce({' + '.join(above_edge_flags)}, -1)"

    return F.expr(f"array({', '.join(map(encode_attribute, attributes))})")


def _sample_perturbations(
    running_totals_df: DataFrame,
    attributes: Sequence[str],
    string_cols: set[str],
    n_samples: int,
    seed: int,
) -> DataFrame:
    """Systematically sample values by frequency, then shuffle each column independently."""
    offset = uniform(seed, "offset", "column_name")
    start = F.ceil(F.expr(f"n_before / n_total * {n_samples}") - offset)
    stop = F.ceil(F.expr(f"(n_before + n) / n_total * {n_samples}") - offset)
    sort_key = random_sort_key(seed, "copy", "column_name", "draw")
    value_map_sql = "map_from_entries(collect_list(struct(column_name, struct(text, number)))) AS drawn"
    attribute_exprs = (
        f"drawn[{literal(name)}].{'text' if name in string_cols else 'number'} AS {quoted(name)}"
        for name in attributes
    )
    return (
        running_totals_df.filter(start < stop)
        .withColumn("draw", F.explode(F.sequence(start, stop - 1)))
        .withColumn(
            "copy_no",
            F.row_number().over(Window.partitionBy("column_name").orderBy(sort_key)),
        )
        .groupBy("copy_no")
        .agg(F.expr(value_map_sql))
        .selectExpr("copy_no", *attribute_exprs)
    )


def _fit_ridge_coefficients(
    sample_classes: np.ndarray, p1: np.ndarray, instance: np.ndarray
) -> np.ndarray:
    """Fit a weighted ridge regression of p1 on match indicators, with an unpenalized intercept."""
    matches = (sample_classes == instance[:, None]).astype(float)
    mismatches = len(instance) - matches.sum(axis=0)
    weights = np.exp(-mismatches / (2 * KERNEL_WIDTH_FACTOR**2 * len(instance)))
    matches -= (matches @ weights / weights.sum())[:, None]
    weighted = matches * weights
    return np.linalg.solve(
        weighted @ matches.T + RIDGE_PENALTY * np.eye(len(instance)), weighted @ p1
    )
