"""Plain-language narrations of requested predictions."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from evenhand.explain import narration
from evenhand.explain.tree_shapley import feature_contributions
from evenhand.operators.latest import get_latest_records
from evenhand.operators.lookup import Lookup
from evenhand.plans.explanations import Requests
from evenhand.sources.outputs import Outputs
from evenhand.sources.tables import read_table

_LOG_TABLES = ("completion_log", "second_completion_log")
_NARRATIONS_SCHEMA = (
    "request_id bigint, model_id bigint, row_id bigint, "
    "attempt int, outcome string, explanation string"
)


def explanation_prompts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Build a prompt and request payload from each requested prediction's top contributions."""
    requests = Requests.read(spark, tables_dir)
    prompts = narration.with_prompts(requests.cases(), requests.models)
    request_prompts = requests.answer(prompts, "prompt", "request_json")
    return request_prompts.select(
        "request_id", "model_id", "row_id", "prompt", "request_json"
    )


def narrate_explanations(
    spark: SparkSession,
    tables_dir: str,
    output_dir: str | None = None,
    complete: narration.CompletionFn | None = None,
) -> DataFrame:
    """Generate an LLM narration for each requested prediction and store the result or failure.

    ``complete`` defaults to the endpoint in the session config. Reruns with the same
    ``output_dir`` send only new requests and those that have not yet succeeded.
    """
    table = Outputs(spark, output_dir).batch_table(
        "narrations",
        _NARRATIONS_SCHEMA,
        lambda df: get_latest_records(df, ["request_id"], ["attempt"]),
    )
    attempt = (table.last_batch() or 0) + 1
    succeeded = table.unmerged().filter("outcome = 'ok'")
    pending = explanation_prompts(spark, tables_dir).join(
        succeeded, "request_id", "left_anti"
    )
    narrations = narration.generate_explanations(
        pending.repartition(spark.sparkContext.defaultParallelism, "request_id"),
        complete or narration.CompletionEndpoint.from_session(spark),
    )
    table.add(
        attempt,
        narrations.drop("prompt", "request_json").withColumn("attempt", F.lit(attempt)),
    )
    return table.read()


def parse_completions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Extract the narration from each logged reply, returning null and a reason on failure."""
    parsed = narration.parse_replies(read_table(spark, tables_dir, "completion_log"))
    return parsed.select(
        "response_id", "request_id", "outcome", "explanation"
    ).distinct()


def narration_feature_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Flag narrations that cite unknown features or more features than the prompt contained."""
    features = read_table(spark, tables_dir, "model_features")
    requests = read_table(spark, tables_dir, "explain_requests").select(
        "request_id", "model_id"
    )
    valid_requests = Lookup.of(features.select("model_id").distinct()).join(
        requests, ["model_id"]
    )
    narrations = _join_narrations(
        parse_completions(spark, tables_dir), valid_requests.select(*requests.columns)
    )
    return narration.check_claims(narrations, features)


def narration_value_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compare the contributions claimed in both completion logs with the actual SHAP values."""
    return verify_claims(
        Requests.read(spark, tables_dir), read_deduplicated_replies(spark, tables_dir)
    )


def read_deduplicated_replies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Parse and deduplicate the replies from both completion logs."""
    first_log, second_log = (
        read_table(spark, tables_dir, name) for name in _LOG_TABLES
    )
    parsed = narration.parse_replies(first_log.union(second_log))
    return parsed.drop("http_status", "body").distinct()


def verify_claims(requests: Requests, replies: DataFrame) -> DataFrame:
    """Return each claim in the replies to valid requests, with its ``actual`` value and verdict.

    A claim is faithful if it matches the actual contribution rounded to the claim's precision.
    """
    explained = requests.cases().withColumn(
        "parts", feature_contributions(requests.models)
    )
    actual_contributions = requests.answer(
        explained, "parts.contribution AS contributions"
    )
    claims = narration.extract_claims(_join_narrations(replies, actual_contributions))
    return (
        Lookup.of(requests.models.feature_names())
        .join(claims, ["model_id", "feature"], "left")
        .withColumn("actual", F.get("contributions", "feature_no"))
        .selectExpr(
            "response_id",
            "claim_no",
            "request_id",
            "feature",
            "claimed",
            "actual",
            """CASE WHEN actual IS NULL THEN 'unknown_feature'
                    WHEN abs(claimed - actual) <= pow(10, -decimals) / 2 + 1e-12 THEN 'faithful'
                    WHEN claimed * round(actual, 12) < 0 THEN 'wrong_sign'
                    ELSE 'wrong_size'
               END AS verdict""",
        )
    )


def _join_narrations(replies: DataFrame, requests_df: DataFrame) -> DataFrame:
    """Join successful narrations to their requests; replies may be skewed on ``request_id``."""
    joined = Lookup.of(requests_df).join(
        replies.filter("outcome = 'ok'"), ["request_id"]
    )
    return joined.select("response_id", *requests_df.columns, "explanation")
