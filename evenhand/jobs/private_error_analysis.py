"""Analyze whether privacy noise explains a private model's high-confidence errors."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from evenhand.explain import narration
from evenhand.explain.tree_shapley import ranked_contributions
from evenhand.functions.shapes import stack_rows
from evenhand.jobs.steps import most_split_features, prepare_deliveries
from evenhand.models.scoring import ModelSet
from evenhand.operators import errors
from evenhand.operators.noise import RandomizedResponse
from evenhand.plans.training import LABEL, model_tables
from evenhand.runtime import run_concurrently, materialize, create_small_dataframe
from evenhand.sources.outputs import Outputs

_GROUP_KEYS = ["model_id"]
_SECTION_ROWS = 5


def private_error_analysis_job(
    spark: SparkSession,
    tables_dir: str,
    output_dir: str | None = None,
    complete: narration.CompletionFn | None = None,
) -> DataFrame:
    """Train trees on privatized data and return a four-section report on their test errors.

    Also writes the model, predictions, high-confidence errors with change flags, confidence
    histograms, and the prompt and LLM explanation for the first test row. ``complete`` defaults to
    the endpoint in the Spark session config; if neither is set, the explanation is null.
    """
    outputs = Outputs(spark, output_dir)
    dataset = prepare_deliveries(spark, tables_dir, outputs)
    private_dataset = dataset.privatized(RandomizedResponse.from_session(spark))
    trees = private_dataset.fit_trees()
    models = ModelSet(spark, {0: trees.model})
    tree_tables = model_tables(spark, trees)

    scored_df = models.score(
        models.for_each_model(private_dataset.rows.filter("split = 'test'"))
    )
    test_df = materialize(errors.with_mistakes(scored_df, LABEL))
    cohorts_df = errors.with_cohorts(test_df, _GROUP_KEYS)
    numeric_slots = (slot for slot in private_dataset.encoder.slots if not slot.levels)
    features = {slot.feature.name: F.expr(slot.sql()) for slot in numeric_slots}
    first_row_df = test_df.orderBy("row_id").limit(1)
    prompt_df = narration.with_prompts(first_row_df, models).select(
        "row_id", "prompt", "request_json"
    )
    complete = complete or narration.CompletionEndpoint.from_session(spark)

    saved_tables, _, _ = run_concurrently(
        spark,
        lambda: outputs.write_all(
            **tree_tables,
            predictions=test_df.select(
                "row_id", LABEL, "p1", "prediction", "confidence", "wrong"
            ),
            confident_errors=_with_change_flags(
                cohorts_df.filter("cohort = 'confident_error'"), dataset.rows
            ),
            top_features=most_split_features(tree_tables, 10),
            divergence=errors.find_divergent_features(
                cohorts_df, _GROUP_KEYS, features, _SECTION_ROWS
            ),
            contributions=ranked_contributions(
                first_row_df, models, ["row_id"], _SECTION_ROWS
            ),
            narration=narration.generate_explanations(prompt_df, complete),
        ),
        lambda: outputs.write(
            "confidence_histogram", errors.confidence_histogram(test_df, _GROUP_KEYS)
        ),
        lambda: outputs.write(
            "cohort_statistics",
            errors.describe_cohorts(cohorts_df, _GROUP_KEYS, features),
        ),
    )
    sections = {
        "summary": _build_summary(
            saved_tables["predictions"], saved_tables["confident_errors"]
        ),
        "importance": saved_tables["top_features"].select(
            "importance_rank", "feature", "n_splits"
        ),
        "divergence": saved_tables["divergence"].select(
            "divergence_rank", "feature", "divergence"
        ),
        "contribution": saved_tables["contributions"].select(
            "contribution_rank", "feature", "contribution"
        ),
    }
    return outputs.write("report", _build_report(spark, sections))


def _with_change_flags(
    confident_errors_df: DataFrame, original_df: DataFrame
) -> DataFrame:
    true_values_df = original_df.selectExpr(
        "row_id", "age_binary AS true_age", "sex_male AS true_sex"
    )
    return confident_errors_df.join(true_values_df, "row_id").selectExpr(
        "row_id",
        "confidence",
        "threshold",
        "age_binary != true_age AS age_changed",
        "sex_male != true_sex AS sex_changed",
    )


def _build_summary(
    predictions_df: DataFrame, confident_errors_df: DataFrame
) -> DataFrame:
    metrics = {
        "test_rows": "count(wrong)",
        "errors": "count_if(wrong)",
        "confident_errors": "count(threshold)",
        "age_changed": "avg(int(age_changed))",
        "sex_changed": "avg(int(sex_changed))",
    }
    return predictions_df.unionByName(
        confident_errors_df, allowMissingColumns=True
    ).agg(
        stack_rows(
            {"position": position, "name": name, "value": F.expr(f"double({sql})")}
            for position, (name, sql) in enumerate(metrics.items(), start=1)
        )
    )


def _build_report(spark: SparkSession, sections: dict[str, DataFrame]) -> DataFrame:
    """Union (position, name, value) sections into a report, padding missing positions with null."""
    section_dfs = (
        df.toDF("position", "name", "value").withColumn("section", F.lit(section))
        for section, df in sections.items()
    )
    report_keys = (
        (section, i + 1) for section in sections for i in range(_SECTION_ROWS)
    )
    return create_small_dataframe(
        spark, report_keys, "section string, position int"
    ).join(reduce(DataFrame.unionByName, section_dfs), ["section", "position"], "left")
