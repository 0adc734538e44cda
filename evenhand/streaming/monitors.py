"""Streaming monitors for deployed models and incoming private reports.

Each micro-batch is aggregated per record before it is joined to the census table, so a record that
is scored repeatedly throughout the day contributes one row to the join.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from evenhand import census
from evenhand.census import RANDOMIZED_RESPONSE_DOMAINS, TRUTH_PROBABILITY
from evenhand.functions.aggregates import (
    CONFUSION_COLUMNS,
    parity_metrics,
    classification_metrics,
)
from evenhand.functions.predictions import confidence, is_probability, prediction
from evenhand.functions.values import utc_date
from evenhand.operators.crosstabs import filter_valid_answers
from evenhand.operators.denoising import estimate_true_counts
from evenhand.operators.errors import CONFIDENT_LEVEL
from evenhand.operators.key_ranges import build_key_range_filter
from evenhand.plans.score_log import current_labels, current_scores, with_income_label
from evenhand.runtime import run_concurrently, materialize
from evenhand.sources.outputs import BatchTable, Merge, Outputs
from evenhand.sources.tables import read_table, stream_table
from evenhand.streaming.running import for_each_batch, upsert_first_arrivals


def stream_daily_fairness(
    spark: SparkSession, tables_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Track daily fairness metrics by sex for each deployed model, over all served scores."""
    records = read_table(spark, tables_dir, "census_records")
    groups = records.select("row_id", census.male_flag().alias("privileged")).dropna()
    merge = _make_count_merger("model_id", "score_day", "privileged", "prediction")

    def count_outcomes(scores: DataFrame) -> DataFrame:
        per_record = scores.groupBy(
            "row_id", "model_id", "score_day", "prediction"
        ).count()
        return merge(per_record.join(groups, "row_id"))

    predictions = _stream_valid_scores(spark, tables_dir).select(
        "score_id",
        "row_id",
        "model_id",
        utc_date("scored_at").alias("score_day"),
        prediction().alias("prediction"),
    )
    counts = upsert_first_arrivals(
        predictions,
        "score_id",
        count_outcomes,
        merge,
        Outputs(spark, output_dir),
        "daily_outcomes",
    )
    return counts.groupBy("model_id", "score_day").agg(*parity_metrics(weight="count"))


def stream_private_crosstab(
    spark: SparkSession, tables_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Maintain daily age-by-sex counts of the randomized reports and estimate the true counts."""
    group_cols = ("report_day", *RANDOMIZED_RESPONSE_DOMAINS)
    reports = filter_valid_answers(
        stream_table(spark, tables_dir, "private_reports"), RANDOMIZED_RESPONSE_DOMAINS
    )
    counts = upsert_first_arrivals(
        reports.withColumn("report_day", utc_date("reported_at")).select(
            "row_id", *group_cols
        ),
        "row_id",
        lambda new_reports: new_reports.groupBy(*group_cols).count(),
        _make_count_merger(*group_cols),
        Outputs(spark, output_dir),
        "daily_reports",
    )
    return estimate_true_counts(
        counts,
        RANDOMIZED_RESPONSE_DOMAINS,
        TRUTH_PROBABILITY,
        ["report_day"],
        weight="count",
    ).select(*group_cols, "n_reported", "n_estimated")


def stream_confident_error_alerts(
    spark: SparkSession, tables_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Maintain one alert per model and person misclassified with over 95% confidence."""
    records = read_table(spark, tables_dir, "census_records")
    labels = records.select("row_id", census.income_label().alias("label"))

    def merge(alerts: DataFrame) -> DataFrame:
        return alerts.groupBy("model_id", "row_id", "label").agg(
            F.expr("sum(n_scores) AS n_scores"),
            F.expr("min(first_at) AS first_at"),
            F.expr("max(last_at) AS last_at"),
            F.expr("max(max_confidence) AS max_confidence"),
        )

    def build_alerts(scores: DataFrame) -> DataFrame:
        # Label each score with the opposite of its prediction, so the join matches only errors.
        candidate_alerts = scores.select(
            "model_id",
            "row_id",
            (1 - prediction()).alias("label"),
            F.expr("1L AS n_scores"),
            F.expr("scored_at AS first_at"),
            F.expr("scored_at AS last_at"),
            confidence().alias("max_confidence"),
        )
        return merge(candidate_alerts).join(labels, ["row_id", "label"])

    confident_scores = _stream_valid_scores(spark, tables_dir).filter(
        confidence() > CONFIDENT_LEVEL
    )
    return upsert_first_arrivals(
        confident_scores,
        "score_id",
        build_alerts,
        merge,
        Outputs(spark, output_dir),
        "alerts",
    )


def stream_late_label_accuracy(
    spark: SparkSession, tables_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Incrementally update each model's confusion matrix as scores and labels arrive in any order.

    For each record in a micro-batch, its previous cells are decremented and its new cells are
    incremented. Stored rows for those records are read once, filtered to the batch's row_id
    ranges. All other records are unaffected.
    """
    outputs = Outputs(spark, output_dir)
    merge = _make_count_merger("model_id", "label", "prediction")
    scores = _stream_valid_scores(spark, tables_dir)
    labels = with_income_label(stream_table(spark, tables_dir, "label_updates"))
    stored_scores = outputs.batch_table(
        "latest_scores", scores.schema, current_scores, "row_id"
    )
    stored_labels = outputs.batch_table(
        "latest_labels", labels.schema, current_labels, "row_id"
    )
    counts = outputs.batch_table(
        "confusion_counts",
        "model_id bigint, label int, prediction int, count bigint",
        merge,
    )

    def build_deltas(
        scores_df: DataFrame, labels_df: DataFrame, sign: int
    ) -> DataFrame:
        labelled_scores = current_scores(scores_df).join(
            current_labels(labels_df), "row_id"
        )
        return labelled_scores.withColumns(
            {"prediction": prediction(), "count": F.lit(sign)}
        )

    def update_counts(batch_df: DataFrame, batch_id: int) -> None:
        affected_ids = batch_df.select("row_id").distinct()
        range_filter = (
            build_key_range_filter(batch_df, "row_id") if batch_id else F.lit(False)
        )

        def upsert_rows(
            table: BatchTable, updates: DataFrame
        ) -> tuple[DataFrame, DataFrame]:
            """Write the updates and return the affected records' rows before and after."""
            new_rows = materialize(updates)
            table.add(batch_id, new_rows)
            stored_rows = table.unmerged(before=batch_id).filter(range_filter)
            previous_rows = materialize(
                stored_rows.join(affected_ids, "row_id", "left_semi")
            )
            return previous_rows, previous_rows.unionByName(new_rows)

        (old_scores, new_scores), (old_labels, new_labels) = run_concurrently(
            spark,
            lambda: upsert_rows(
                stored_scores, current_scores(batch_df.select(*scores.columns))
            ),
            lambda: upsert_rows(
                stored_labels, current_labels(batch_df.select(*labels.columns))
            ),
        )
        deltas = build_deltas(old_scores, old_labels, -1).unionByName(
            build_deltas(new_scores, new_labels, 1)
        )
        counts.add(batch_id, merge(deltas))

    events = scores.unionByName(labels, allowMissingColumns=True)
    for_each_batch(events, outputs, "confusion_counts", update_counts)
    per_model = (
        counts.read().groupBy("model_id").agg(*classification_metrics(weight="count"))
    )
    return per_model.select("model_id", "n", *CONFUSION_COLUMNS, "accuracy")


def _stream_valid_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    return (
        stream_table(spark, tables_dir, "score_log")
        .filter(is_probability())
        .drop("holdout")
    )


def _make_count_merger(*keys: str) -> Merge:
    return lambda df: df.groupBy(*keys).agg(F.expr("sum(count) AS count"))
