"""LLM explanations of predictions: prompt building, requests, response parsing and validation."""

import http.client
import urllib.error
import urllib.request
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from evenhand.explain.tree_shapley import TIE_DECIMALS, strongest_contributions
from evenhand.functions.values import strip_whitespace
from evenhand.models.scoring import ModelSet
from evenhand.operators.lookup import Lookup
from evenhand.runtime import ship_library

# Prompt template and completion request settings.
PROMPT_OPENING = (
    "Explain the model's prediction for the chosen instance in simple terms, "
    "highlighting the most important features and their contributions:\n"
    "Based on the model's analysis, the features that had the most impact on the prediction "
    "were as follows:\n"
)
PROMPT_FEATURES = 5
LANGUAGE_MODEL = "llama-3.2-1b-instruct"
MAX_TOKENS = 500
TEMPERATURE = 0.7

URL_CONFIG_KEY = "spark.evenhand.completion.url"

# Takes a JSON request and returns the HTTP status and body. Raises OSError if there is no
# response, or ValueError if the response cannot be read.
CompletionFn = Callable[[str], tuple[int, str]]

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
_CLAIM_PATTERN = r"(?md)^- ([^:\n]+): (-?[0-9]+(?:\.[0-9]+)?) contribution$"


def with_prompts(
    df: DataFrame, models: ModelSet, top_n: int = PROMPT_FEATURES
) -> DataFrame:
    """Add a ``prompt`` listing each row's top contributions, and its ``request_json`` payload."""

    def format_contribution(entry: Column) -> Column:
        value = F.round(entry["contribution"], TIE_DECIMALS)
        sign = F.when(value < 0, "-").otherwise("")
        magnitude = F.bround(F.abs(value), 4)
        return F.format_string(
            "- %s: %s%.4f contribution\n", entry["feature"], sign, magnitude
        )

    prompt = F.concat(
        F.lit(PROMPT_OPENING),
        F.array_join(F.transform("_strongest", format_contribution), ""),
    )
    request = F.struct(
        F.lit(LANGUAGE_MODEL).alias("model"),
        "prompt",
        F.lit(MAX_TOKENS).alias("max_tokens"),
        F.lit(TEMPERATURE).alias("temperature"),
    )
    return (
        df.withColumn("_strongest", strongest_contributions(models, top_n))
        .withColumn("prompt", prompt)
        .withColumn("request_json", F.to_json(request))
        .drop("_strongest")
    )


@dataclass(frozen=True)
class CompletionEndpoint:
    """HTTP client that posts completion requests to an LLM server."""

    url: str
    timeout_seconds: float = 120

    @classmethod
    def from_session(cls, spark: SparkSession) -> "CompletionEndpoint | None":
        """Return the endpoint from the Spark session config, or None if it is not set."""
        url = spark.conf.get(URL_CONFIG_KEY, None)
        return cls(url) if url else None

    def __call__(self, request_json: str) -> tuple[int, str]:
        request = urllib.request.Request(
            self.url, request_json.encode(), {"Content-Type": "application/json"}
        )
        try:
            with urllib.request.urlopen(
                request, timeout=self.timeout_seconds
            ) as response:
                return response.status, response.read().decode(errors="replace")
        except urllib.error.HTTPError as exc:
            return exc.code, exc.read().decode(errors="replace")
        except http.client.HTTPException as exc:
            raise ConnectionError(f"Broken reply from {self.url}") from exc


def generate_explanations(
    prompts_df: DataFrame, complete: CompletionFn | None, threads_per_task: int = 4
) -> DataFrame:
    """Send each ``request_json`` from the executors and add ``outcome`` and ``explanation``.

    If ``complete`` is None, nothing is sent and every outcome is ``no_reply``. Materialize the
    result before reusing it, since recomputing it resends the requests.
    """
    if complete is None:
        responses_df = prompts_df.selectExpr(
            "*", "int(NULL) AS http_status", "string(NULL) AS body"
        )
        return parse_replies(responses_df).drop("http_status", "body")
    ship_library(prompts_df.sparkSession)

    def try_request(request_json: str) -> tuple[int | None, str | None]:
        try:
            return complete(request_json)
        except OSError:
            return None, None
        except ValueError:
            return http.client.OK.value, None

    @F.pandas_udf("http_status int, body string")
    def send_requests(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        with ThreadPoolExecutor(threads_per_task) as pool:
            for batch in batches:
                yield pd.DataFrame(
                    pool.map(try_request, batch), columns=["http_status", "body"]
                )

    responses_df = prompts_df.withColumn(
        "_reply", send_requests.asNondeterministic()("request_json")
    )
    return parse_replies(responses_df.select(*prompts_df.columns, "_reply.*")).drop(
        "http_status", "body"
    )


def parse_replies(responses_df: DataFrame) -> DataFrame:
    """Parse ``http_status`` and ``body`` into an ``outcome`` and a nullable ``explanation``."""
    # Spark's parsers ignore trailing content after a JSON value. Wrapping the body in an array that
    # ends with its own digest, a sentinel it cannot contain, forces them to parse the whole body.
    digest = F.md5("body")
    wrapped_body = F.concat(F.lit("["), "body", F.lit(',"'), digest, F.lit('"]'))
    is_json = F.get(
        F.from_json(wrapped_body, "array<string>", _STRICT_JSON_OPTIONS), 1
    ).eqNullSafe(digest)

    # Parse only the text as a variant, since that type rejects duplicate keys at any depth. The
    # JSON path lookup distinguishes an object choice from a string containing a serialized object.
    first_choice = F.get(F.from_json("body", "choices array<string>")["choices"], 0)
    has_text = F.get_json_object("body", "$.choices[0].text").isNotNull()
    text = F.when(has_text, F.from_json(first_choice, "text variant")["text"])
    outcome = (
        F.when(F.expr("http_status IS NULL"), "no_reply")
        .when(F.expr("http_status >= 400"), "bad_status")
        .when(~is_json | F.isnull("body"), "bad_json")
        .when(F.expr("schema_of_variant(_text) = 'STRING'"), "ok")
        .otherwise("no_text")
    )
    return (
        responses_df.withColumn("_text", text)
        .withColumn("outcome", outcome)
        .withColumn(
            "explanation",
            strip_whitespace(F.expr("if(outcome = 'ok', string(_text), NULL)")),
        )
        .drop("_text")
    )


def extract_claims(explanations_df: DataFrame) -> DataFrame:
    """Return one row per contribution claimed in an ``explanation``, with its ``decimals``."""
    features, values = (
        F.regexp_extract_all("explanation", F.lit(_CLAIM_PATTERN), group).alias(name)
        for group, name in ((1, "feature"), (2, "value"))
    )
    exploded_claims = F.posexplode(F.arrays_zip(features, values)).alias(
        "place", "claim"
    )
    return explanations_df.select("*", exploded_claims).selectExpr(
        "* EXCEPT (explanation, place, claim)",
        "place + 1 AS claim_no",
        "claim.feature",
        "double(claim.value) AS claimed",
        "length(split_part(claim.value, '.', 2)) AS decimals",
    )


def check_claims(explanations_df: DataFrame, features_df: DataFrame) -> DataFrame:
    """Count the claims in each ``explanation`` and flag unknown features or excess claims.

    The other columns of ``explanations_df`` must form a unique key and include ``model_id``.
    ``features_df`` lists each ``feature`` of each model.
    """
    known_features_df = features_df.select(
        "model_id", "feature", F.lit(True).alias("_known")
    ).distinct()
    claimed_feature = F.explode_outer(
        F.regexp_extract_all("explanation", F.lit(_CLAIM_PATTERN))
    )
    unknown_feature = F.when(F.isnull("_known"), F.col("feature"))
    key_cols = [name for name in explanations_df.columns if name != "explanation"]
    return (
        Lookup.of(known_features_df)
        .join(
            explanations_df.select(*key_cols, claimed_feature.alias("feature")),
            ["model_id", "feature"],
            "left",
        )
        .groupBy(*key_cols)
        .agg(
            F.count("feature").cast("int").alias("n_claims"),
            F.count(unknown_feature).cast("int").alias("n_unknown"),
            F.sort_array(F.collect_set(unknown_feature)).alias("unknown_features"),
        )
        .withColumn("suspect", F.expr(f"n_unknown > 0 OR n_claims > {PROMPT_FEATURES}"))
    )
