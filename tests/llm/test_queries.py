"""Test queries with all-null input tables and very small Arrow batches."""

import pyarrow as pa
import pytest

from evenhand.llm import queries
from tests.comparing import assert_same_rows, setting
from tests.llm.corpus import write_table

QUERIES = [
    queries.document_languages,
    queries.near_duplicate_documents,
    queries.target_likeness,
    queries.personal_data_spans,
    queries.repeated_passages,
    queries.archive_round_trip,
    queries.benchmark_contamination,
    queries.near_duplicate_embeddings,
    queries.document_quality,
    queries.token_round_trip,
]
TABLES = {
    "documents": {
        "doc_id": "int64",
        "text": "string",
        "lang": "string",
        "held_out": "string",
    },
    "labels": {
        "doc_id": "int64",
        "quality": "int32",
        "toxic": "int32",
        "text": "string",
    },
    "benchmark": {"item_id": "int64", "text": "string", "doc_id": "string"},
    "pages": {"page_id": "int64", "url": "string", "html": "string", "key": "int32"},
    "embeddings": {
        "vec_id": "int64",
        "embedding": pa.list_(pa.float32()),
        "kept": "string",
    },
}


@pytest.mark.parametrize("query", QUERIES)
def test_all_null_input_preserves_row_count(spark, tmp_path, query):
    for name, schema in TABLES.items():
        write_table(tmp_path, name, [[None] * len(schema)] * 2, **schema)
    assert len(query(spark, str(tmp_path)).collect()) == 2


@pytest.mark.parametrize(
    "query",
    [
        queries.near_duplicate_documents,
        queries.target_likeness,
        queries.repeated_passages,
    ],
)
def test_results_are_independent_of_arrow_batch_size(spark, small_tables, query):
    with setting(spark, "spark.sql.execution.arrow.maxRecordsPerBatch", "7"):
        small_batch_result = query(spark, small_tables).toArrow()
    assert_same_rows(small_batch_result, query(spark, small_tables).toArrow())
