"""Answer every explanation request, including an LLM explanation only if its claims are verified."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from evenhand.explain.narration import with_prompts
from evenhand.explain.tree_shapley import strongest_contributions
from evenhand.functions.predictions import prediction
from evenhand.functions.values import literal
from evenhand.operators.lookup import Lookup
from evenhand.plans.explanations import Requests
from evenhand.plans.narration import read_deduplicated_replies, verify_claims
from evenhand.runtime import materialize, materialize_as_parquet
from evenhand.sources.outputs import Outputs
from evenhand.sources.tables import read_table


def answer_requests_job(
    spark: SparkSession, tables_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return each request's prediction, top contributions and latest verified explanation.

    A reply is trusted if it has at least one claim and all its claims are faithful. Overwrites
    ``answers``, and also writes ``untrusted_replies`` with rejection reasons and a ``retry_queue``
    of prompts for requests that still lack an explanation. Does not call the LLM.
    """
    requests = Requests.read(spark, tables_dir)
    models = requests.models
    instances_df = with_prompts(models.score(requests.cases()), models).withColumn(
        "strongest", strongest_contributions(models)
    )
    explained_df = materialize(
        requests.answer(instances_df, "p1", "strongest", "prompt", "request_json")
    )
    replies_df = materialize(
        _with_rejection_reason(
            requests,
            materialize_as_parquet(read_deduplicated_replies(spark, tables_dir)),
        )
    )
    timestamped_reply = F.struct("responded_at", "response_id", "explanation")
    reply_summary_df = replies_df.groupBy("request_id").agg(
        F.expr("count(*) AS n_replies"),
        F.expr("some(outcome = 'ok') AS has_text"),
        F.max(F.when(F.isnull("reason"), timestamped_reply)).alias("trusted"),
    )
    status_sql = f"""
        CASE WHEN NOT array_contains({literal(list(models.models))}, model_id) THEN 'no_model'
             WHEN p1 IS NULL THEN 'no_record'
             WHEN trusted IS NOT NULL THEN 'narrated'
             WHEN has_text THEN 'rejected'
             ELSE 'no_narration'
        END"""
    answers_df = (
        read_table(spark, tables_dir, "explain_requests")
        .join(
            explained_df.select("request_id", "p1", "strongest"), "request_id", "left"
        )
        .join(reply_summary_df, "request_id", "left")
        .withColumn("prediction", prediction())
        .selectExpr(
            "request_id",
            "model_id",
            "row_id",
            f"{status_sql} AS status",
            "coalesce(n_replies, 0) AS n_replies",
            "p1",
            "prediction",
            "strongest.feature AS top_features",
            "strongest.contribution AS top_values",
            "trusted.response_id",
            "trusted.explanation AS narration",
        )
    )
    outputs = Outputs(spark, output_dir)
    saved_answers_df = outputs.write("answers", answers_df)
    pending_df = saved_answers_df.filter(
        "status IN ('rejected', 'no_narration')"
    ).select("request_id", "status")
    valid_request_lookup = Lookup.of(explained_df.select("request_id"))
    outputs.write_all(
        untrusted_replies=valid_request_lookup.join(
            replies_df.filter("reason IS NOT NULL"), ["request_id"]
        ),
        retry_queue=pending_df.join(explained_df.drop("p1", "strongest"), "request_id"),
    )
    return saved_answers_df


def _with_rejection_reason(requests: Requests, replies_df: DataFrame) -> DataFrame:
    """Add a rejection ``reason``: a failed outcome, no claims, or the first failing verdict."""
    verdicts_df = (
        verify_claims(requests, replies_df)
        .groupBy("response_id")
        .agg(
            F.expr("count(*) AS n_claims"),
            F.expr(
                "min_by(verdict, claim_no) FILTER (WHERE verdict != 'faithful') AS fault"
            ),
        )
    )
    reason_sql = "if(outcome != 'ok', outcome, if(n_claims IS NULL, 'no_claims', fault)) AS reason"
    return replies_df.join(verdicts_df, "response_id", "left").selectExpr(
        *replies_df.columns, reason_sql
    )
