"""Streaming jobs that ingest raw census lines and score or privatize census records."""

from pyspark.sql import DataFrame, SparkSession

from evenhand import census
from evenhand.operators.cleaning import deduplicate
from evenhand.operators.noise import RandomizedResponse
from evenhand.plans.scoring import score_records
from evenhand.runtime import run_concurrently, materialize, spread
from evenhand.sources import deliveries
from evenhand.sources.outputs import Outputs
from evenhand.sources.stored_models import load_stored_models
from evenhand.sources.tables import stream_table
from evenhand.streaming.running import append_to_table, for_each_batch


def stream_ingest_deliveries(
    spark: SparkSession, tables_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Ingest raw lines in either dialect into a single typed, deduplicated table."""

    def deduplicate_records(parsed_df: DataFrame) -> DataFrame:
        return deduplicate(
            deliveries.typed_records(parsed_df), "line_id", census.CONTENT_FIELDS
        )

    def merge(df: DataFrame) -> DataFrame:
        return deduplicate(df, "line_id", census.CONTENT_FIELDS, copies="n_copies")

    outputs = Outputs(spark, output_dir)
    lines = stream_table(spark, tables_dir, "census_lines")
    quarantine = outputs.batch_table("quarantine", deliveries.QUARANTINE_SCHEMA)
    schema = deduplicate_records(
        deliveries.parsed_lines(deliveries.check_lines(lines))
    ).schema
    table = outputs.batch_table("distinct_records", schema, merge)

    def ingest_batch(batch_df: DataFrame, batch_id: int) -> None:
        parsed_df = materialize(
            deliveries.parsed_lines(deliveries.check_lines(spread(batch_df)))
        )
        run_concurrently(
            spark,
            lambda: quarantine.add(batch_id, deliveries.rejected_lines(parsed_df)),
            lambda: table.add(batch_id, deduplicate_records(parsed_df)),
        )

    for_each_batch(lines, outputs, "distinct_records", ingest_batch)
    return table.read()


def stream_score_records(
    spark: SparkSession, tables_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Score incoming records with the stored models and append the predictions."""
    scored_df = score_records(
        stream_table(spark, tables_dir, "census_records"),
        load_stored_models(spark, tables_dir),
    )
    predictions = scored_df.select(
        "model_id", "row_id", "recorded_at", "p1", "prediction", "confidence"
    )
    return append_to_table(
        predictions, Outputs(spark, output_dir), "served_predictions"
    )


def stream_privatize_records(
    spark: SparkSession,
    tables_dir: str,
    output_dir: str | None = None,
    keep: float = census.TRUTH_PROBABILITY,
) -> DataFrame:
    """Apply randomized response to age band and sex on ingest, storing only privatized values."""
    answers = stream_table(spark, tables_dir, "census_records").select(
        "row_id", "recorded_at", census.AGE_BANDS.of("age").alias("age_band"), "sex"
    )
    mechanism = RandomizedResponse.from_session(spark)
    privatized_df = mechanism.privatize_answers(
        answers, census.RANDOMIZED_RESPONSE_DOMAINS, keep
    )
    return append_to_table(privatized_df, Outputs(spark, output_dir), "private_answers")
