"""Column expressions derived from ``p1``, the predicted probability of the favourable class."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from evenhand.functions.values import quoted


def prediction(p1: str = "p1") -> Column:
    """Return the predicted class; a probability of exactly 0.5 predicts 0."""
    return F.expr(f"int({quoted(p1)} > 0.5D)")


def confidence(p1: str = "p1") -> Column:
    """Return the probability of the predicted class."""
    return F.expr(f"greatest({quoted(p1)}, 1 - {quoted(p1)})")


def is_probability(p1: str = "p1") -> Column:
    """Check whether the value is in [0, 1]; false for NaN."""
    return F.expr(f"{quoted(p1)} >= 0 AND {quoted(p1)} <= 1")
