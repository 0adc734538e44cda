"""Accumulated local effects (ALE; Apley and Zhu 2020) for any classifier, over all records.

Each record is perturbed along one attribute and rescored. Perturbations are generated, scored and
averaged within one stage, so only the aggregates are shuffled. Missing values must be null.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from evenhand.functions.values import literal, quoted
from evenhand.models.scoring import Edit, Scorer
from evenhand.operators.lookup import ColumnLookup
from evenhand.operators.ordering import with_row_number, with_running_totals
from evenhand.operators.profiling import value_counts
from evenhand.runtime import spread

_CURVE_KEYS = ["model_id", "source_column"]


def compute_numeric_effects(
    records: DataFrame, scorer: Scorer, columns: Sequence[str], n_bins: int = 10
) -> DataFrame:
    """Compute ALE curves for numeric columns.

    Returns the mean change in p1 across each quantile bin and its cumulative sum, per model and
    column.
    """
    totals = with_running_totals(
        value_counts(records, columns), ["column_name"], ["number"]
    )
    is_quantile = (
        f"(n_before + n) * {n_bins} DIV n_total > n_before * {n_bins} DIV n_total"
    )
    edge_rows = totals.filter(f"n_before = 0 OR {is_quantile}").collect()
    edges = [
        sorted(row.number for row in edge_rows if row.column_name == name)
        for name in columns
    ]

    bin_exprs, edits = [], []
    for col_idx, (name, col_edges) in enumerate(zip(columns, edges)):
        edge_count_sql = " + ".join(
            f"int({quoted(name)} > {literal(edge)})" for edge in col_edges[1:]
        )
        bin_exprs.append(f"1 + {edge_count_sql or 'NULL'}")
        edits += [
            Edit(
                name,
                f"double(get({literal(col_edges)}, _bin_nos[{col_idx}] - {offset}))",
            )
            for offset in (1, 0)
        ]
    df = spread(records).withColumn(
        "_bin_nos", F.expr(f"array({', '.join(bin_exprs)})")
    )
    effects = (
        _score_perturbations(df, scorer, edits, "_bin_nos[column_no]")
        .groupBy("model_id", "column_no", "step_no")
        .agg(F.expr("count(*) DIV 2 AS n"), F.expr("2 * avg(rise) AS local_effect"))
        .selectExpr(
            "model_id",
            f"{literal(columns)}[column_no] AS source_column",
            "step_no AS bin_no",
            f"double({literal(edges)}[column_no][step_no - 1]) AS lower_edge",
            f"double({literal(edges)}[column_no][step_no]) AS upper_edge",
            "n",
            "local_effect",
        )
    )
    curve_window = Window.partitionBy(*_CURVE_KEYS)
    weighted_sum = F.sum(F.expr("n * (accumulated - local_effect / 2)")).over(
        curve_window
    )
    return effects.withColumn(
        "accumulated", F.sum("local_effect").over(curve_window.orderBy("bin_no"))
    ).withColumn(
        "ale", F.col("accumulated") - weighted_sum / F.sum("n").over(curve_window)
    )


def compute_categorical_effects(
    records: DataFrame,
    scorer: Scorer,
    columns: Sequence[str],
    category_orders: Mapping[str, Sequence[str]] | None = None,
) -> DataFrame:
    """Compute ALE curves for categorical columns.

    Returns the mean change in p1 from the previous category and its cumulative sum, per model,
    column and category. Categories are sorted by code point unless ``category_orders`` lists the
    column, which it should for banded columns.
    """
    levels = ColumnLookup(_levels(records, columns, category_orders or {}))
    alias_templates = {
        field: f"_{field}_{{}}" for field in ("category_no", "earlier", "later")
    }
    df = levels.attach(
        spread(records), dict(zip(columns, columns)), "category", alias_templates
    )
    df = df.withColumn(
        "_nos", F.array(*(quoted(f"_category_no_{name}") for name in columns))
    )
    edits = [
        Edit(name, quoted(f"_{direction}_{name}"))
        for name in columns
        for direction in ("earlier", "later")
    ]
    effects = (
        _score_perturbations(df, scorer, edits, "_nos[column_no] + edit_no % 2")
        .groupBy("model_id", "column_no", F.expr("step_no AS category_no"))
        .agg(F.expr("avg(rise) AS rise"))
        .withColumn("source_column", F.expr(f"{literal(columns)}[column_no]"))
    )

    local_effects = (
        scorer.for_each_model(levels.table)
        .join(effects, [*_CURVE_KEYS, "category_no"])
        .withColumn("local_effect", F.expr("if(category_no = 1, 0D, rise)"))
    )
    curves = with_running_totals(
        local_effects, _CURVE_KEYS, ["category_no"], "local_effect"
    ).selectExpr(
        *_CURVE_KEYS,
        "category_no",
        "category",
        "n",
        "local_effect",
        "local_effect_before + local_effect AS accumulated",
    )
    weighted_means = curves.groupBy(*_CURVE_KEYS).agg(
        F.expr("sum(n * accumulated) / sum(n) AS middle")
    )
    return curves.join(weighted_means, _CURVE_KEYS).selectExpr(
        *curves.columns, "accumulated - middle AS ale"
    )


def _score_perturbations(
    df: DataFrame, scorer: Scorer, edits: Sequence[Edit], step_no_sql: str
) -> DataFrame:
    """Score a downward and an upward perturbation per column.

    ``rise`` is the change in p1 from the lower value to the higher one.
    """
    return (
        scorer.score_edits(scorer.for_each_model(df), edits)
        .withColumn("column_no", F.expr("shiftright(edit_no, 1)"))
        .selectExpr(
            "model_id",
            "column_no",
            f"{step_no_sql} AS step_no",
            "if(edit_no % 2 = 1, p1 - own_p1, own_p1 - p1) AS rise",
        )
        .filter("step_no IS NOT NULL")
    )


def _levels(
    records: DataFrame,
    columns: Sequence[str],
    category_orders: Mapping[str, Sequence[str]],
) -> DataFrame:
    """Return the numbered categories, each with its previous and next category.

    The first and last categories use their own value for the missing neighbour.
    """
    position_exprs = [
        F.when(
            F.col("column_name") == name,
            F.expr(f"array_position({literal(labels)}, text)"),
        )
        for name, labels in category_orders.items()
    ]
    counts = value_counts(records, columns).withColumn(
        "place", F.coalesce(*position_exprs, F.lit(0))
    )
    current_sql, prev_sql, next_sql = (
        f"max(text) FILTER (WHERE shift = {shift})" for shift in (0, 1, -1)
    )
    return (
        with_row_number(counts, ["column_name"], ["place", "text"], "level")
        .withColumn("shift", F.expr("explode(array(-1, 0, 1))"))
        .groupBy(
            F.expr("column_name AS source_column"),
            F.expr("int(level + 1 + shift) AS category_no"),
        )
        .agg(
            F.expr(f"{current_sql} AS category"),
            F.expr("max(n) FILTER (WHERE shift = 0) AS n"),
            F.expr(f"coalesce({prev_sql}, {current_sql}) AS earlier"),
            F.expr(f"coalesce({next_sql}, {current_sql}) AS later"),
        )
        .filter("category IS NOT NULL")
    )
