"""Train baseline and debiased classifiers from raw files and audit their fairness by sex."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from evenhand.jobs.steps import (
    audit,
    most_split_features,
    named_predictions,
    prepare_deliveries,
)
from evenhand.operators.metrics import classification_report
from evenhand.operators.splits import class_distribution
from evenhand.plans.training import LABEL, model_tables
from evenhand.runtime import run_concurrently
from evenhand.sources.outputs import Outputs
from evenhand.sources.stored_models import network_to_df


def classify_and_audit_job(
    spark: SparkSession, tables_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compare boosted trees and an adversarially debiased network on quality and fairness by sex.

    Also writes the quarantined records, missing-value report, split sizes, both models with their
    predictions and classification reports, and the top 20 features by tree split count.
    """
    outputs = Outputs(spark, output_dir)
    prepared_dataset = prepare_deliveries(spark, tables_dir, outputs, drop_levels=False)
    dataset = prepared_dataset.grouped(F.col("sex_male"))
    trees, (debiased_network,), _ = run_concurrently(
        spark,
        dataset.fit_trees,
        dataset.fit_networks,
        lambda: outputs.write("split_sizes", class_distribution(dataset.rows, LABEL)),
    )
    predictions_df = outputs.write(
        "predictions",
        named_predictions(dataset, "trees", trees.model, "val", "test").unionByName(
            named_predictions(dataset, "debiased", debiased_network, "test")
        ),
    )
    tree_tables = model_tables(spark, trees)
    return outputs.write_all(
        **tree_tables,
        network_parameters=network_to_df(spark, debiased_network),
        top_features=most_split_features(tree_tables, 20),
        classification_reports=classification_report(
            predictions_df, ["model", "split"], LABEL
        ),
        audit=audit(predictions_df, "model", "split"),
    )["audit"]
