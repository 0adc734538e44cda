"""Paired comparison of two models' predictions for the same individuals."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from evenhand.operators.lookup import Lookup


def join_baseline(
    scored_df: DataFrame, pairs_df: DataFrame, on: Sequence[str]
) -> DataFrame:
    """Inner join the rows of each ``model_id`` to the predictions of its ``baseline_id``.

    ``on`` lists the join keys that identify an individual. The result has the columns of both
    inputs plus ``baseline_prediction``. Only the model pairs listed in ``pairs_df`` are joined.
    """
    baseline_df = scored_df.select(
        *on,
        F.expr("model_id AS baseline_id"),
        F.expr("prediction AS baseline_prediction")
    )
    return (
        Lookup.of(pairs_df)
        .join(scored_df, ["model_id"])
        .join(baseline_df, [*on, "baseline_id"])
    )
