"""Check that queries expressible in SQL match their reference SQL definitions."""

import duckdb
import numpy as np
import pyarrow as pa
import pytest

from evenhand.llm import definitions, queries
from tests.comparing import assert_same_rows
from tests.llm.corpus import EDGE_CASE_TEXTS, generate_text, write_table

DEFINITIONS = {
    queries.repeated_passages: definitions.REPEATED_PASSAGES,
    queries.archive_round_trip: definitions.ARCHIVE_ROUND_TRIP,
    queries.benchmark_contamination: definitions.BENCHMARK_CONTAMINATION,
    queries.near_duplicate_embeddings: definitions.NEAR_DUPLICATE_EMBEDDINGS,
}


@pytest.fixture(scope="module")
def tables_of_copies(tmp_path_factory) -> str:
    folder = tmp_path_factory.mktemp("copies")
    overlapping = [
        f"{generate_text(seed, 30)} {generate_text(seed % 3, 19 + seed)}"
        for seed in range(12)
    ]
    texts = list(enumerate([*EDGE_CASE_TEXTS, *overlapping, "again " * 50] * 2))
    items = [
        (9, generate_text(1, 14)),
        (10, generate_text(1, 10).upper()),
        (11, "two three"),
        (12, None),
        (13, ""),
    ]
    unit_vectors = [
        [np.cos(angle), np.sin(angle)] for angle in (0.0, 0.4, 0.8, 0.8, 1.2, 2.0, 3.0)
    ]
    vectors = list(
        enumerate(
            [*unit_vectors, None, [], [0.0, 0.0], [1.0, None], [np.nan, 1.0], [1.0]]
        )
    )
    pages = [(i, f"https://example.org/{i % 7}", text) for i, text in texts]
    write_table(folder, "documents", texts, doc_id="int64", text="string")
    write_table(folder, "benchmark", items, item_id="int64", text="string")
    write_table(folder, "pages", pages, page_id="int64", url="string", html="string")
    write_table(
        folder, "embeddings", vectors, vec_id="int64", embedding=pa.list_(pa.float32())
    )
    return str(folder)


@pytest.mark.parametrize("tables", ["small_tables", "tables_of_copies"])
@pytest.mark.parametrize("query", DEFINITIONS)
def test_query_matches_sql_definition(spark, request, query, tables):
    tables_dir = request.getfixturevalue(tables)
    with duckdb.connect() as db:
        for name in ("documents", "benchmark", "pages", "embeddings"):
            db.read_parquet(f"{tables_dir}/{name}.parquet").create_view(name)
        expected = db.sql(DEFINITIONS[query]).to_arrow_table()
    assert_same_rows(query(spark, tables_dir).toArrow(), expected)
