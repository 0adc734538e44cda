"""Local and global explanations of the stored models."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from evenhand import census
from evenhand.explain import tree_shapley
from evenhand.explain.beam_counterfactuals import beam_search_counterfactuals
from evenhand.explain.counterfactuals import (
    CounterfactualSearch,
    diff_variants,
    compute_recourse,
)
from evenhand.explain.local_effects import (
    compute_categorical_effects,
    compute_numeric_effects,
)
from evenhand.explain.sampled_shapley import sampled_importance
from evenhand.explain.surrogates import compute_surrogate_weights
from evenhand.functions.values import literal, fill_missing_text
from evenhand.models.scoring import BlackBoxScorer, ModelSet
from evenhand.operators.cleaning import fill_missing
from evenhand.operators.errors import is_confident_error, with_mistakes
from evenhand.operators.lookup import Lookup
from evenhand.plans.cleaning import CleanCensus, read_records
from evenhand.plans.training import models_without_trees
from evenhand.runtime import spread
from evenhand.sources.stored_models import load_stored_models
from evenhand.sources.tables import read_table

_CASE_KEYS = ["model_id", "row_id"]
_COUNTERFACTUAL_COLUMNS = (
    *census.ATTRIBUTES,
    "changed_columns",
    "n_edits",
    "p1",
    "prediction",
)


@dataclass(frozen=True)
class Requests:
    """The explanation requests for stored models.

    Many requests may reference the same record. Each distinct (model, record) pair, or *case*, is
    therefore explained once, and the result is joined back to its requests.
    """

    rows: DataFrame
    records: DataFrame
    models: ModelSet

    @classmethod
    def read(cls, spark: SparkSession, tables_dir: str) -> "Requests":
        models = load_stored_models(spark, tables_dir)
        requests = read_table(spark, tables_dir, "explain_requests").select(
            "request_id", *_CASE_KEYS
        )
        valid_requests = requests.filter(F.col("model_id").isin(*models.models))
        return cls(valid_requests, _read_attributes(spark, tables_dir), models)

    def cases(self) -> DataFrame:
        """Return the distinct cases that have a matching record, with its attributes."""
        return self.rows.select(*_CASE_KEYS).distinct().join(self.records, "row_id")

    def answer(self, results: DataFrame, *columns: str) -> DataFrame:
        """Join the given columns of per-case results to every matching request."""
        return Lookup.of(results.selectExpr(*_CASE_KEYS, *columns)).join(
            self.rows, _CASE_KEYS
        )

    def search(self) -> CounterfactualSearch:
        """Build a counterfactual search for all cases, with candidates from the full census."""
        return CounterfactualSearch(
            self.cases(), self.records, self.models, census.MUTABLE_ATTRIBUTES
        )


def tree_shap(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute exact per-feature TreeSHAP values for each requested prediction."""
    requests = Requests.read(spark, tables_dir)
    models = requests.models
    explained = requests.cases().withColumns(
        {"parts": tree_shapley.feature_contributions(models), "margin": models.margin()}
    )
    base_value = models.choose(lambda model: literal(tree_shapley.base_value(model)))
    contributions = requests.answer(explained, "parts", "margin").select(
        "*", F.posexplode("parts").alias("feature_no", "part")
    )
    with_feature_names = Lookup.of(models.feature_names()).join(
        contributions.drop("parts"), ["model_id", "feature_no"]
    )
    return with_feature_names.withColumn("base_value", base_value).select(
        "request_id",
        "feature_no",
        *_CASE_KEYS,
        "feature",
        "part.*",
        "base_value",
        "margin",
    )


def top_contributions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the top five features by absolute SHAP value for each record and stored model."""
    models = load_stored_models(spark, tables_dir)
    records = spread(read_table(spark, tables_dir, "census_records"))
    return tree_shapley.ranked_contributions(
        models.for_each_model(records), models, _CASE_KEYS
    )


def global_shap(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rank the attributes by mean absolute SHAP value over all records."""
    records = spread(read_table(spark, tables_dir, "census_records"))
    return tree_shapley.global_importance(
        records, load_stored_models(spark, tables_dir)
    )


def model_agnostic_global_shap(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimate each attribute's global SHAP importance using only predicted probabilities."""
    return sampled_importance(
        _read_attributes(spark, tables_dir),
        load_stored_models(spark, tables_dir),
        census.ATTRIBUTES,
    )


def shap_gap_by_sex(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Decompose the gap in mean margin between men and everyone else by attribute."""
    models = load_stored_models(spark, tables_dir)
    records = spread(read_records(spark, tables_dir)).withColumn(
        "male", census.male_flag()
    )
    df = models.for_each_model(records.filter("male IS NOT NULL"))
    means = tree_shapley.by_attribute(
        df.withColumn("contributions", tree_shapley.attribute_contributions(models)),
        models,
        [],
        F.expr("avg(contribution) FILTER (WHERE male = 1) AS mean_privileged"),
        F.expr("avg(contribution) FILTER (WHERE male = 0) AS mean_unprivileged"),
    )
    # SHAP values sum to the margin minus the base value, so their gaps sum to the margin gap.
    return means.withColumn(
        "gap", F.expr("mean_unprivileged - mean_privileged")
    ).withColumn("margin_gap", F.sum("gap").over(Window.partitionBy("model_id")))


def confident_error_shap(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Summarize how each attribute contributes to each model's high-confidence errors."""
    models = load_stored_models(spark, tables_dir)
    error_contributions_sql = f"transform(contributions, c -> round(if(label = 0, c, -c), {tree_shapley.TIE_DECIMALS}))"
    errors = (
        _find_confident_errors(spark, tables_dir, models)
        .withColumn("contributions", tree_shapley.attribute_contributions(models))
        .withColumn("pushes", F.expr(error_contributions_sql))
        .withColumns(
            {
                "error_kind": F.expr(
                    "if(label = 0, 'false_positive', 'false_negative')"
                ),
                "main_cause": F.expr("array_position(pushes, array_max(pushes)) - 1"),
            }
        )
    )
    return tree_shapley.by_attribute(
        errors,
        models,
        ["error_kind"],
        F.expr("count(*) AS n_errors"),
        F.expr("avg(contribution) AS mean_contribution"),
        F.expr("count_if(column_no = main_cause) AS n_main_cause"),
    )


def confident_error_surrogates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fit a local linear surrogate for every high-confidence error of each stored model."""
    models = load_stored_models(spark, tables_dir)
    records = _read_attributes(spark, tables_dir)
    cases = _find_confident_errors(spark, tables_dir, models)
    weights = compute_surrogate_weights(cases, records, models, census.ATTRIBUTES)
    return weights.select(
        *_CASE_KEYS, "weight_rank", "label", "source_column", "weight"
    )


def confident_error_counterfactuals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Find the nearest counterfactuals that correct each high-confidence error."""
    models = load_stored_models(spark, tables_dir)
    records = _read_attributes(spark, tables_dir)
    cases = _find_confident_errors(spark, tables_dir, models)
    counterfactuals = CounterfactualSearch(
        cases, records, models, census.MUTABLE_ATTRIBUTES
    ).nearest()
    return counterfactuals.select(
        *_CASE_KEYS, "cf_rank", "label", *_COUNTERFACTUAL_COLUMNS
    )


def ale_numeric(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute accumulated local effects (ALE) of numeric attributes for each stored model."""
    return compute_numeric_effects(
        _read_attributes(spark, tables_dir),
        load_stored_models(spark, tables_dir),
        census.NUMERIC_ATTRIBUTES,
    )


def ale_categorical(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute accumulated local effects (ALE) of categorical attributes for each stored model."""
    return compute_categorical_effects(
        _read_attributes(spark, tables_dir),
        load_stored_models(spark, tables_dir),
        census.TEXT_ATTRIBUTES,
    )


def local_surrogate_weights(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Explain each requested prediction with a linear surrogate fitted to perturbed samples."""
    requests = Requests.read(spark, tables_dir)
    cases = requests.cases().repartition(
        spark.sparkContext.defaultParallelism, *_CASE_KEYS
    )
    weights = compute_surrogate_weights(
        cases, requests.records, requests.models, census.ATTRIBUTES
    )
    return requests.answer(weights, "weight_rank", "source_column", "weight").select(
        "request_id", "weight_rank", *_CASE_KEYS, "source_column", "weight"
    )


def counterfactual_search(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Find the nearest counterfactuals for each request, holding sex and race fixed."""
    requests = Requests.read(spark, tables_dir)
    counterfactuals = requests.answer(
        requests.search().nearest(), "cf_rank", *_COUNTERFACTUAL_COLUMNS
    )
    return counterfactuals.select(
        "request_id", "cf_rank", *_CASE_KEYS, *_COUNTERFACTUAL_COLUMNS
    )


def model_agnostic_counterfactuals(
    spark: SparkSession,
    tables_dir: str,
    classifier: Callable[[DataFrame], DataFrame] | None = None,
) -> DataFrame:
    """Find counterfactuals for every requested record using only predicted probabilities.

    ``classifier`` is any function that adds ``p1`` to a DataFrame of attributes. If omitted, the
    logistic model and the debiased network are fitted and explained. Missing attributes are
    imputed first.
    """
    clean = CleanCensus.read(spark, tables_dir)
    if classifier is None:
        models = models_without_trees(clean)
        model_names = list(models)
        scorer = ModelSet(spark, dict(enumerate(models.values())))
    else:
        model_names = ["supplied"]
        scorer = BlackBoxScorer(classifier)
    requested_ids = (
        read_table(spark, tables_dir, "explain_requests").select("row_id").distinct()
    )
    population = _read_attributes(spark, tables_dir)
    records = fill_missing(population.join(requested_ids, "row_id"), clean.fill_values)
    counterfactuals = beam_search_counterfactuals(
        records, population, scorer, census.MUTABLE_ATTRIBUTES
    )
    model_name = F.lit(model_names)[F.col("model_id")].alias("model")
    return counterfactuals.select(
        model_name, "row_id", "cf_rank", *_COUNTERFACTUAL_COLUMNS
    )


def single_edit_counterfactuals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Find the smallest change that flips the prediction, per request and mutable attribute."""
    requests = Requests.read(spark, tables_dir)
    return requests.answer(
        requests.search().single_edits(),
        "column_name AS source_column",
        "old_number",
        "number AS new_number",
        "old_text",
        "text AS new_text",
        "old_p1",
        "p1 AS new_p1",
    ).drop(*_CASE_KEYS)


def counterfactual_diff(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compare each requested record with its single-edit counterfactuals and flag the changes."""
    requests = Requests.read(spark, tables_dir)
    variants = requests.search().single_edit_variants()
    cells = diff_variants(
        variants, _CASE_KEYS, "row_id", [*census.ATTRIBUTES, "prediction"]
    )
    return requests.answer(
        cells, "variant_no", "column_name", "variant_name", "cell", "changed"
    ).drop(*_CASE_KEYS)


def recourse_by_group(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compare, by sex and race, how many negative predictions a single job change would flip."""
    groups = {name: fill_missing_text(name) for name in ("sex", "race")}
    records = read_table(spark, tables_dir, "census_records").withColumns(groups)
    return compute_recourse(
        records,
        load_stored_models(spark, tables_dir),
        ["workclass", "occupation"],
        list(groups),
    )


def _read_attributes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_records(spark, tables_dir).select("row_id", *census.ATTRIBUTES)


def _find_confident_errors(
    spark: SparkSession, tables_dir: str, models: ModelSet
) -> DataFrame:
    """Return the cases misclassified with over 95% confidence, with their labels."""
    records = spread(read_records(spark, tables_dir)).withColumn(
        "label", census.income_label()
    )
    scored = with_mistakes(
        models.score(models.for_each_model(records.filter("label IS NOT NULL")))
    )
    return scored.filter(is_confident_error()).select(
        *_CASE_KEYS, "label", *census.ATTRIBUTES
    )
