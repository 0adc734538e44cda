"""Input table schemas, with batch and streaming readers."""

from pyspark.sql import DataFrame, SparkSession

from evenhand import census
from evenhand.sources.folders import Folder

_REPLIES_SCHEMA = "response_id bigint, request_id bigint, http_status int, body string, responded_at timestamp"

SCHEMAS = {
    "census_records": f"row_id bigint, {census.FIELDS_SCHEMA}, recorded_at timestamp",
    "census_lines": "line_id bigint, file_name string, line_no bigint, line_text string",
    "score_log": (
        "score_id bigint, row_id bigint, model_id bigint, holdout string, p1 double, "
        "scored_at timestamp"
    ),
    "label_updates": "update_id bigint, row_id bigint, income string, confirmed_at timestamp",
    "private_reports": "row_id bigint, age_band string, sex string, reported_at timestamp",
    "explain_requests": "request_id bigint, row_id bigint, model_id bigint, requested_at timestamp",
    "completion_log": _REPLIES_SCHEMA,
    "second_completion_log": _REPLIES_SCHEMA,
    "model_registry": (
        "model_id bigint, model_name string, model_type string, trained_on string, "
        "debiased_for string, baseline_id bigint"
    ),
    "model_features": (
        "model_id bigint, feature_no int, feature string, source_column string, kind string, "
        "category string, center double, spread double"
    ),
    "tree_nodes": (
        "model_id bigint, tree_no int, node_no int, feature_no int, threshold double, "
        "left_no int, right_no int, leaf_value double, cover bigint"
    ),
}

BATCH_BYTES_CONF_KEY = "spark.evenhand.stream.maxBytesPerBatch"
DEFAULT_BATCH_BYTES = 64 * 2**30


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read the file or directory ``<tables_dir>/<name>.parquet``, failing if it does not exist."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{tables_dir}/{name}.parquet")


def stream_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read an input table as a file stream, limiting the bytes per micro-batch."""
    table_folder = Folder(spark, tables_dir) / f"{name}.parquet"
    if not table_folder.exists():
        raise FileNotFoundError(f"There is no table at {table_folder.path}")
    # The file source accepts a single file only when the path is a glob pattern.
    return (
        spark.readStream.schema(SCHEMAS[name])
        .option(
            "maxBytesPerTrigger",
            spark.conf.get(BATCH_BYTES_CONF_KEY, str(DEFAULT_BATCH_BYTES)),
        )
        .parquet(f"{tables_dir}/{{{name}.parquet}}")
    )
