"""Classification and fairness metrics as aggregate expressions.

All are ratios of conditional counts, so any combination takes one pass with partial aggregation::

    scored_df.groupBy("model").agg(*classification_metrics(), *parity_metrics())

For pre-aggregated input, ``weight`` names the column of row counts.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from evenhand.functions.values import quoted

CONFUSION_COLUMNS = ("tp", "fp", "tn", "fn")
QUALITY_COLUMNS = ("accuracy", "precision", "recall", "f1")
DISPARITY_COLUMNS = ("disparate_impact", "parity_difference")


def classification_metrics(
    label: str = "label", prediction: str = "prediction", weight: str | None = None
) -> list[Column]:
    """Return ``n``, ``n_positive``, confusion counts, accuracy, precision, recall and F1.

    Class 1 is the positive class. A metric with a zero denominator is 0.
    """
    tp, fp, tn, fn = (
        count_where(
            f"{quoted(label)} = {actual} AND {quoted(prediction)} = {predicted}", weight
        )
        for actual, predicted in ((1, 1), (0, 1), (0, 0), (1, 0))
    )
    n = f"{tp} + {fp} + {tn} + {fn}"
    return _alias_expressions(
        n=n,
        n_positive=f"{tp} + {fn}",
        tp=tp,
        fp=fp,
        tn=tn,
        fn=fn,
        accuracy=divide_or_zero(f"{tp} + {tn}", n),
        precision=divide_or_zero(tp, f"{tp} + {fp}"),
        recall=divide_or_zero(tp, f"{tp} + {fn}"),
        f1=divide_or_zero(f"2 * {tp}", f"2 * {tp} + {fp} + {fn}"),
    )


def parity_metrics(
    outcome: str = "prediction",
    privileged: str = "privileged",
    weight: str | None = None,
) -> list[Column]:
    """Return group sizes, favourable rates, disparate impact and statistical parity difference.

    ``privileged`` is a 0/1 column; rows where it is null are excluded. Disparate impact is the
    unprivileged rate divided by the privileged rate (1 is parity). The parity difference is the
    unprivileged rate minus the privileged rate (0 is parity). Undefined metrics are null.
    """
    group_filters = [f"{quoted(privileged)} = {group}" for group in (0, 1)]
    sizes = [count_where(condition, weight) for condition in group_filters]
    positives = [
        count_where(f"{condition} AND {quoted(outcome)} = 1", weight)
        for condition in group_filters
    ]
    rates = [f"try_divide({positives[group]}, {sizes[group]})" for group in (0, 1)]
    return _alias_expressions(
        n_privileged=sizes[1],
        n_unprivileged=sizes[0],
        rate_privileged=rates[1],
        rate_unprivileged=rates[0],
        disparate_impact=f"try_divide({rates[0]}, {rates[1]})",
        parity_difference=f"{rates[0]} - {rates[1]}",
    )


def divide_or_zero(numerator: str, denominator: str) -> str:
    """Return SQL for ``numerator / denominator`` that evaluates to 0 on division by zero."""
    return f"coalesce(try_divide({numerator}, {denominator}), 0D)"


def count_where(condition: str, weight: str | None = None) -> str:
    """Return SQL that counts the rows matching ``condition``, or sums their ``weight`` if given."""
    if weight is None:
        return f"count_if({condition})"
    return f"coalesce(sum({quoted(weight)}) FILTER (WHERE {condition}), 0)"


def _alias_expressions(**expressions: str) -> list[Column]:
    return [F.expr(f"{sql} AS {quoted(name)}") for name, sql in expressions.items()]
