"""Build the audit datasets from the score log and label updates."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from evenhand import census
from evenhand.functions.predictions import is_probability, prediction
from evenhand.functions.values import above_flag
from evenhand.operators.errors import with_mistakes
from evenhand.operators.latest import get_latest_records
from evenhand.operators.ordering import median
from evenhand.runtime import materialize
from evenhand.sources.outputs import Outputs
from evenhand.sources.tables import SCHEMAS, read_table


def current_scores(scores: DataFrame) -> DataFrame:
    """Return the latest valid score for each record and model."""
    return get_latest_records(
        scores.filter(is_probability()),
        ["row_id", "model_id"],
        ["scored_at", "score_id"],
    )


def current_labels(updates: DataFrame) -> DataFrame:
    """Return the latest update with a non-null ``label`` for each record."""
    return get_latest_records(
        updates.filter("label IS NOT NULL"), ["row_id"], ["confirmed_at", "update_id"]
    )


def with_income_label(updates: DataFrame) -> DataFrame:
    """Convert the income in each label update to a binary ``label`` column."""
    return updates.select(
        "row_id", "update_id", "confirmed_at", census.income_label().alias("label")
    )


def read_audit_rows(
    spark: SparkSession,
    tables_dir: str,
    attributes: Sequence[str] = (),
    age_flag: bool = False,
) -> DataFrame:
    """Read current scores of labelled records with ``sex_male``, error flags and ``attributes``.

    ``age_flag`` adds ``age_binary``, which requires an extra scan to compute the median age.
    """
    records = read_table(spark, tables_dir, "census_records")
    flag_cols = [census.male_flag().alias("sex_male")]
    if age_flag:
        flag_cols.append(above_flag("age", median(records, "age")).alias("age_binary"))
    labels = records.select(
        "row_id", census.income_label().alias("label"), *flag_cols, *attributes
    )
    score_log = read_table(spark, tables_dir, "score_log")
    scores = current_scores(score_log).drop("score_id", "scored_at")
    return with_mistakes(scores.join(labels.filter("label IS NOT NULL"), "row_id"))


def audit_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Join each model's current predictions to the labels and protected attributes."""
    return read_audit_rows(spark, tables_dir, age_flag=True).select(
        "model_id",
        "row_id",
        "holdout",
        "p1",
        "label",
        "prediction",
        "confidence",
        "wrong",
        "sex_male",
        "age_binary",
    )


def validate_score_log(
    spark: SparkSession, tables_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Reconcile score counts per model and quarantine invalid, unmatched and unlabelled scores."""
    score_log = read_table(spark, tables_dir, "score_log")
    records = read_table(spark, tables_dir, "census_records")
    label_status = records.select(
        "row_id", F.isnotnull(census.income_label()).alias("labelled")
    )
    reason = "CASE WHEN labelled IS NULL THEN 'unknown_row' WHEN NOT labelled THEN 'no_label' END"
    latest_scores = materialize(
        current_scores(score_log)
        .join(label_status, "row_id", "left")
        .selectExpr(*score_log.columns, f"{reason} AS reason")
    )
    is_invalid = ~is_probability().eqNullSafe(True)
    invalid_scores = (
        score_log.filter(is_invalid).distinct().withColumn("reason", F.lit("bad_p1"))
    )
    Outputs(spark, output_dir).write(
        "quarantine",
        invalid_scores.unionByName(latest_scores.filter("reason IS NOT NULL")),
    )

    input_counts = (
        score_log.groupBy("score_id", "model_id", is_invalid.alias("invalid"))
        .count()
        .groupBy("model_id")
        .agg(
            F.expr("sum(count) AS n_rows"),
            F.expr("sum(count - 1) AS n_repeats"),
            F.expr("count_if(invalid) AS n_bad_p1"),
            F.expr("count_if(NOT invalid) AS n_valid"),
        )
    )
    outcome_counts = latest_scores.groupBy("model_id").agg(
        F.expr("count(*) AS n_current"),
        F.expr("count_if(reason = 'unknown_row') AS n_unknown_row"),
        F.expr("count_if(reason = 'no_label') AS n_no_label"),
        F.expr("count_if(reason IS NULL) AS n_audited"),
    )
    return (
        input_counts.join(outcome_counts, "model_id", "left")
        .fillna(0)
        .join(read_table(spark, tables_dir, "model_registry"), "model_id", "left")
        .selectExpr(
            "model_id",
            "model_name",
            "n_rows",
            "n_repeats",
            "n_bad_p1",
            "n_valid - n_current AS n_superseded",
            "n_unknown_row",
            "n_no_label",
            "n_audited",
        )
    )


def upsert_current_scores(
    spark: SparkSession,
    tables_dir: str,
    output_dir: str | None = None,
    n_batches: int = 3,
) -> DataFrame:
    """Incrementally upsert the score log into the current predictions table, in batches.

    Each batch number is the upper bound of its score_id range and serves as a high-water mark. A
    later run resumes after the last committed batch, covering both interrupted runs and new scores.
    """
    table = Outputs(spark, output_dir).batch_table(
        "current_scores", SCHEMAS["score_log"], current_scores
    )
    pending = read_table(spark, tables_dir, "score_log")
    if (high_water_mark := table.last_batch()) is not None:
        pending = pending.filter(F.col("score_id") > high_water_mark)
    min_id, max_id = pending.agg(F.min("score_id"), F.max("score_id")).first()
    if min_id is not None:
        bounds = sorted(
            {
                min_id - 1 + (max_id - min_id + 1) * i // n_batches
                for i in range(n_batches + 1)
            }
        )
        for low, high in zip(bounds, bounds[1:]):
            table.add(
                high,
                current_scores(
                    pending.filter(F.col("score_id").between(low + 1, high))
                ),
            )
    latest_scores = table.read().withColumn("prediction", prediction())
    return latest_scores.select(
        "model_id", "row_id", "score_id", "holdout", "p1", "prediction", "scored_at"
    )


_LABELS_SCHEMA = (
    "row_id bigint, record struct<load_no int, label int>, "
    "winner struct<confirmed_at timestamp, update_id bigint, label int>"
)


def merge_label_updates(
    spark: SparkSession, tables_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Store the census labels as ground truth and upsert confirmed and corrected incomes.

    Rerunning with the same ``output_dir`` replaces the census labels and preserves the updates.
    """

    def merge_labels(df: DataFrame) -> DataFrame:
        return df.groupBy("row_id").agg(
            F.max("record").alias("record"), F.max("winner").alias("winner")
        )

    records = read_table(spark, tables_dir, "census_records")
    updates = current_labels(
        with_income_label(read_table(spark, tables_dir, "label_updates"))
    )
    table = Outputs(spark, output_dir).batch_table(
        "labels", _LABELS_SCHEMA, merge_labels
    )
    load_no = (table.last_batch() or 0) + 1
    record = F.struct(
        F.lit(load_no).alias("load_no"), census.income_label().alias("label")
    )
    table.add(load_no, records.select("row_id", record.alias("record")))
    table.add_next(
        updates.selectExpr("row_id", "struct(confirmed_at, update_id, label) AS winner")
    )
    current_record = F.when(F.col("record.load_no") == load_no, F.col("record"))
    merged = table.read().withColumn("record", current_record)
    return merged.filter("record IS NOT NULL OR winner IS NOT NULL").selectExpr(
        "row_id",
        "record.label AS old_label",
        "coalesce(winner.label, record.label) AS label",
        "winner.update_id AS update_id",
        """CASE WHEN record IS NULL THEN 'inserted'
                WHEN winner IS NULL THEN 'kept'
                WHEN winner.label = record.label THEN 'confirmed'
                ELSE 'changed'
           END AS action""",
    )
