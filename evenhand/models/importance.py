"""Split-count feature importance for tree ensembles."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def count_splits(model_features: DataFrame, tree_nodes: DataFrame) -> DataFrame:
    """Return ``n_splits`` (0 if unused) and ``importance_rank`` for each model and feature."""
    split_counts_df = tree_nodes.groupBy("model_id", "feature_no").agg(
        F.expr("count(*) AS n_splits")
    )
    rank_window = Window.partitionBy("model_id").orderBy(
        F.desc("n_splits"), "feature_no"
    )
    return (
        model_features.join(split_counts_df, ["model_id", "feature_no"], "left")
        .selectExpr(
            "model_id", "feature_no", "feature", "coalesce(n_splits, 0) AS n_splits"
        )
        .withColumn("importance_rank", F.row_number().over(rank_window))
    )
