"""Train trees on binned, privatized data; explain them globally and on one misclassification."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from evenhand import census
from evenhand.explain.counterfactuals import CounterfactualSearch, diff_variants
from evenhand.explain.local_effects import (
    compute_categorical_effects,
    compute_numeric_effects,
)
from evenhand.explain.surrogates import compute_surrogate_weights
from evenhand.explain.tree_shapley import global_importance
from evenhand.functions.aggregates import classification_metrics
from evenhand.models.boosting import BoostedTrees, fit_boosted_trees
from evenhand.models.encoder import Encoder
from evenhand.models.scoring import ModelSet, predict_p1
from evenhand.operators.encoding import fit_catalog
from evenhand.operators.errors import is_confident_error, with_mistakes
from evenhand.operators.metrics import confusion_matrix
from evenhand.operators.noise import RandomizedResponse
from evenhand.operators.splits import assign_splits
from evenhand.plans.cleaning import (
    BANDED_ATTRIBUTES,
    BANDED_CATEGORIES,
    BANDED_NUMBERS,
    to_banded_records,
)
from evenhand.plans.features import BANDED_ENCODINGS
from evenhand.plans.training import model_tables
from evenhand.runtime import (
    run_concurrently,
    materialize,
    materialize_as_parquet,
    spread,
)
from evenhand.sources import deliveries
from evenhand.sources.outputs import Outputs
from evenhand.sources.tables import read_table

_KEY = "line_id"
_BAND_ORDERS = {
    "age_band": census.AGE_BANDS.labels,
    "hours_band": census.HOURS_BANDS.labels,
}
_MUTABLE_ATTRIBUTES = tuple(
    name for name in BANDED_ATTRIBUTES if name not in census.IMMUTABLE_ATTRIBUTES
)


def explain_private_model_job(
    spark: SparkSession, tables_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train trees on the original and privatized ``.data`` records, and score every valid record.

    Also writes both models and, for the private model, its test metrics, local effects, Shapley
    importance, and the surrogate weights and counterfactuals of its first high-confidence error.
    """
    outputs = Outputs(spark, output_dir)
    mechanism = RandomizedResponse.from_session(spark, _KEY)

    def privatize(df: DataFrame) -> DataFrame:
        return mechanism.privatize_answers(
            df, census.RANDOMIZED_RESPONSE_DOMAINS, census.TRUTH_PROBABILITY
        )

    original_df = assign_splits(_readable_rows(spark, tables_dir, outputs), _KEY)
    baseline_trees, private_trees = run_concurrently(
        spark,
        partial(_fit_model, original_df),
        partial(_fit_model, privatize(original_df)),
    )
    scored_df = materialize_as_parquet(
        original_df.withColumn("plain_p1", predict_p1(spark, baseline_trees.model))
        .transform(privatize)
        .withColumn("p1", predict_p1(spark, private_trees.model))
        .transform(with_mistakes)
        .withColumn("confident_error", F.expr("split = 'test'") & is_confident_error())
    )
    predictions_df = scored_df.selectExpr(
        _KEY,
        "label",
        "split",
        "age_band AS noised_age_band",
        "sex AS noised_sex",
        "plain_p1",
        "p1 AS private_p1",
        "confident_error",
    )
    test_df = scored_df.filter("split = 'test'")
    saved_tables, _ = run_concurrently(
        spark,
        lambda: outputs.write_all(
            **model_tables(spark, baseline_trees, "plain_"),
            **model_tables(spark, private_trees, "private_"),
            predictions=predictions_df,
            test_quality=test_df.agg(*classification_metrics()),
            confusion_matrix=confusion_matrix(test_df, []),
        ),
        lambda: _write_explanations(
            outputs, scored_df, ModelSet(spark, {0: private_trees.model})
        ),
    )
    return saved_tables["predictions"]


def _readable_rows(spark: SparkSession, tables_dir: str, outputs: Outputs) -> DataFrame:
    lines_df = deliveries.lines_of(
        read_table(spark, tables_dir, "census_lines"), "data"
    )
    parsed_df = deliveries.with_integers(deliveries.cut_lines(spread(lines_df)))
    valid_df = to_banded_records(parsed_df.filter("status = 'complete'"), _KEY).dropna()
    materialized_df, _ = run_concurrently(
        spark,
        lambda: materialize_as_parquet(valid_df),
        lambda: outputs.write("quarantine", deliveries.rejected_lines(parsed_df)),
    )
    return materialized_df


def _fit_model(rows: DataFrame) -> BoostedTrees:
    encoder = Encoder.from_catalog(fit_catalog(rows, BANDED_ENCODINGS))
    return fit_boosted_trees(rows, encoder, "label", _KEY, n_fits=2)


def _write_explanations(outputs: Outputs, rows: DataFrame, models: ModelSet) -> None:
    """Write explanations for the training set and for the first high-confidence error, if any."""
    train_df = rows.filter("split = 'train'").select(_KEY, *BANDED_ATTRIBUTES)
    first_error_df = (
        rows.filter("confident_error").orderBy(_KEY).limit(1).select(*train_df.columns)
    )
    instance_df = materialize(models.for_each_model(first_error_df))
    numeric_effects_df, categorical_effects_df, weights_df, counterfactuals_df = (
        run_concurrently(
            outputs.spark,
            lambda: compute_numeric_effects(train_df, models, BANDED_NUMBERS),
            lambda: compute_categorical_effects(
                train_df, models, BANDED_CATEGORIES, _BAND_ORDERS
            ),
            lambda: compute_surrogate_weights(
                instance_df, train_df, models, BANDED_ATTRIBUTES
            ),
            lambda: CounterfactualSearch(
                instance_df, train_df, models, _MUTABLE_ATTRIBUTES, _KEY
            ).nearest(),
        )
    )
    variants_df = counterfactuals_df.withColumnRenamed("cf_rank", "variant_no")
    diff_df = diff_variants(
        variants_df, [_KEY], _KEY, [*BANDED_ATTRIBUTES, "prediction"]
    )
    outputs.write_all(
        shapley_importance=global_importance(train_df, models),
        numeric_effects=numeric_effects_df,
        categorical_effects=categorical_effects_df,
        surrogate_weights=weights_df,
        counterfactuals=counterfactuals_df,
        counterfactual_cells=diff_df,
    )
