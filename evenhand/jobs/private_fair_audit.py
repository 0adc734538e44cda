"""Measure how randomizing protected attributes affects the fairness of a debiased model."""

from dataclasses import replace
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from evenhand import census
from evenhand.jobs.steps import audit, named_predictions, prepare_deliveries
from evenhand.operators.metrics import classification_report
from evenhand.operators.noise import RandomizedResponse
from evenhand.plans.privacy import write_distortion_reports
from evenhand.plans.training import LABEL, model_tables, network_tables
from evenhand.runtime import run_concurrently
from evenhand.sources.outputs import Outputs


def private_fair_audit_job(
    spark: SparkSession, tables_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train baseline, debiased, private and private debiased models; audit them on the test set.

    Older men are the privileged group. Each model is audited on the dataset version it was trained
    on, and the private debiased model also on the true groups. Also writes the four models, the
    privatized dataset, distortion reports, predictions, evaluations and classification reports.
    """
    outputs = Outputs(spark, output_dir)
    mechanism = RandomizedResponse.from_session(spark)
    dataset = prepare_deliveries(spark, tables_dir, outputs)
    noised_dataset = dataset.privatized(mechanism)
    private_dataset = replace(
        noised_dataset, rows=outputs.write("private_census", noised_dataset.rows)
    )
    original_dataset, private_dataset = (
        ds.grouped(census.older_male_flag()) for ds in (dataset, private_dataset)
    )

    trees, (debiased_network,), private_trees, (private_debiased_network,), _ = (
        run_concurrently(
            spark,
            partial(original_dataset.fit_trees, n_fits=2),
            original_dataset.fit_networks,
            partial(private_dataset.fit_trees, n_fits=2),
            private_dataset.fit_networks,
            lambda: write_distortion_reports(outputs, dataset.rows, mechanism),
        )
    )
    prediction_dfs = [
        named_predictions(original_dataset, "trees", trees.model, "val", "test"),
        named_predictions(original_dataset, "debiased", debiased_network, "test"),
        named_predictions(
            private_dataset, "private_trees", private_trees.model, "val", "test"
        ),
        named_predictions(
            private_dataset, "private_debiased", private_debiased_network, "test"
        ),
    ]
    predictions_df = outputs.write(
        "predictions", reduce(DataFrame.unionByName, prediction_dfs)
    )

    test_df = predictions_df.filter("split = 'test'")
    observed_groups_df = test_df.withColumn(
        "attributes", F.expr("if(startswith(model, 'private'), 'noised', 'true')")
    )
    true_groups_df = (
        test_df.filter("model = 'private_debiased'")
        .drop("privileged")
        .join(original_dataset.rows.select("row_id", "privileged"), "row_id")
        .withColumn("attributes", F.lit("true"))
    )
    return outputs.write_all(
        **model_tables(spark, trees, "plain_"),
        **model_tables(spark, private_trees, "private_"),
        **network_tables(spark, [debiased_network, private_debiased_network]),
        evaluations=audit(predictions_df, "model", "split"),
        classification_reports=classification_report(
            predictions_df, ["model", "split"], LABEL
        ),
        audit=audit(
            observed_groups_df.unionByName(true_groups_df), "model", "attributes"
        ),
    )["audit"]
