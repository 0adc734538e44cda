"""Batch scoring of census records with the stored tree ensembles."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from evenhand import census
from evenhand.census import TRUTH_PROBABILITY
from evenhand.functions.aggregates import parity_metrics
from evenhand.functions.predictions import confidence, prediction
from evenhand.models.importance import count_splits
from evenhand.models.scoring import Model, ModelSet, to_arrow_lists
from evenhand.models.staged_auc import auc_by_round
from evenhand.operators.metrics import early_stopping
from evenhand.operators.noise import RandomizedResponse, truth_odds
from evenhand.plans.cleaning import dedup_census
from evenhand.runtime import spread
from evenhand.sources.outputs import Outputs
from evenhand.sources.stored_models import load_stored_models
from evenhand.sources.tables import read_table


def score_records(records: DataFrame, models: ModelSet) -> DataFrame:
    """Score each record with every model, adding margin, p1, prediction and confidence."""
    scored = models.score(models.for_each_model(records))
    return scored.withColumns({"prediction": prediction(), "confidence": confidence()})


def batch_score_records(
    spark: SparkSession, tables_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Score all raw records with each stored model and write predictions partitioned by model."""
    records = spread(read_table(spark, tables_dir, "census_records"))
    scored = score_records(records, load_stored_models(spark, tables_dir))
    predictions = scored.select(
        "model_id", "row_id", "margin", "p1", "prediction", "confidence"
    )
    return Outputs(spark, output_dir).write(
        "predictions", predictions, partition_by=["model_id"]
    )


def split_count_importance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rank each stored model's features by how often its trees split on them."""
    return count_splits(
        read_table(spark, tables_dir, "model_features"),
        read_table(spark, tables_dir, "tree_nodes"),
    )


def auc_early_stopping(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute each stored model's exact AUC per boosting round and its early stopping point."""
    records = read_table(spark, tables_dir, "census_records")
    labelled = records.withColumn("label", census.income_label()).filter(
        "label IS NOT NULL"
    )
    auc_curve = auc_by_round(labelled, load_stored_models(spark, tables_dir))
    return early_stopping(auc_curve, ["model_id"])


def score_noise_and_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compare each stored model's parity metrics by sex before and after noising that attribute."""
    noise = RandomizedResponse.from_session(spark)
    records = (
        dedup_census(spark, tables_dir)
        .filter("sex IS NOT NULL")
        .withColumn("sex_male", census.male_flag())
        .withColumn("noised_male", noise.bit("sex_male", TRUTH_PROBABILITY))
    )
    return (
        score_records(records, load_stored_models(spark, tables_dir))
        .groupBy("model_id")
        .agg(
            F.expr("count(*) AS n"),
            F.expr("count_if(sex_male != noised_male) AS n_flipped"),
            F.struct(*parity_metrics(privileged="sex_male")).alias("truly"),
            F.struct(*parity_metrics(privileged="noised_male")).alias("noised"),
        )
        .selectExpr(
            "model_id",
            "n",
            "truly.disparate_impact AS true_disparate_impact",
            "truly.parity_difference AS true_parity_difference",
            "n_flipped",
            "noised.disparate_impact AS noised_disparate_impact",
            "noised.parity_difference AS noised_parity_difference",
        )
    )


def noise_sensitivity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute the probability that noise on the age and sex flags changes each prediction."""
    models = load_stored_models(spark, tables_dir)
    records = spread(read_table(spark, tables_dir, "census_records"))
    valid_records = records.filter(
        F.expr("NOT isnan(age) AND age IS NOT NULL") & F.isnotnull(census.male_flag())
    )
    w_keep, w_flip = truth_odds(TRUTH_PROBABILITY)
    flip_weights = {
        "age": w_keep * w_flip,
        "sex": w_keep * w_flip,
        "both": w_flip * w_flip,
    }
    change_sql = " + ".join(
        f"if((p1_{flip}_flipped > 0.5) != (p1 > 0.5), {weight}, 0)"
        for flip, weight in flip_weights.items()
    )
    p1_cols = ["p1", *(f"p1_{flip}_flipped" for flip in flip_weights)]
    return (
        models.for_each_model(valid_records)
        .withColumn("margins", models.apply(_margins_under_flips, "array<double>"))
        .selectExpr(
            "model_id",
            "row_id",
            *(
                f"1 / (1 + exp(-margins[{i}])) AS {name}"
                for i, name in enumerate(p1_cols)
            ),
        )
        .withColumn(
            "change_probability", F.expr(f"({change_sql}) / {(w_keep + w_flip) ** 2}")
        )
    )


def _margins_under_flips(model: Model, inputs: np.ndarray) -> pa.Array:
    """Return four margins per row: unchanged, age flipped, sex flipped and both flipped."""
    encoder = model.encoder
    age_idx, sex_idx = (
        encoder.slot_of[encoder.names.index(name)]
        for name in ("age_binary", "sex_Male")
    )
    margins = []
    for indices in ([], [age_idx], [sex_idx], [age_idx, sex_idx]):
        flipped = inputs.copy()
        flipped[:, indices] = 1 - inputs[:, indices]
        margins.append(model.margins(flipped))
    return to_arrow_lists(np.column_stack(margins).ravel(), len(margins))
