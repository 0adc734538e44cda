import os
from collections import Counter

import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from evenhand.llm import queries
from evenhand.runtime import materialize_as_parquet
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    contamination,
    documents,
    sorted_row_reprs,
    reference_simhash_groups,
    read_table_rows,
)

DOCUMENTS_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)


def test_each_stage_processes_previous_stage_output(spark, medium_tables):
    docs = queries.read_table(spark, medium_tables, "documents")
    outputs = {}
    input_dtypes = docs.dtypes
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = materialize_as_parquet(stage(spark, docs, medium_tables))
        assert (
            docs.dtypes == input_dtypes
            and docs.filter("n_chars != length(text)").isEmpty()
        )
        outputs[name] = dict(docs.select("doc_id", "text").collect())

    scored = queries.document_quality(spark, medium_tables).collect()
    assert set(outputs["quality"]) == {row.doc_id for row in scored if row.predicted}
    groups = reference_simhash_groups(list(outputs["quality"].items()))
    assert set(outputs["near_duplicates"]) == {
        canonical_id for _, _, canonical_id in groups
    }
    benchmark_items = [
        tuple(row.values()) for row in read_table_rows(medium_tables, "benchmark")
    ]
    overlap_stats = contamination(outputs["near_duplicates"].items(), benchmark_items)
    assert set(outputs["decontamination"]) == {
        row_id for row_id, _, n_hits, _ in overlap_stats if not n_hits
    }
    assert (
        len(scored) > len(groups) > len(overlap_stats) > len(outputs["decontamination"])
    )

    assert set(outputs["personal_data"]) == set(outputs["decontamination"])
    for doc_id, text in outputs["decontamination"].items():
        redacted = outputs["personal_data"][doc_id]
        assert "@" not in redacted and ("@" in text) == ("[EMAIL]" in redacted)
        assert redacted == text or any(map(str.isdigit, text))

    reference_tokenizer = Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], queries.TOKENIZER_FILE)
    )
    tokens = dict(
        corpus_pipeline.run(spark, medium_tables)
        .select("doc_id", "token_ids")
        .collect()
    )
    assert tokens == {
        row_id: reference_tokenizer.encode(text).ids
        for row_id, text in outputs["personal_data"].items()
    }


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES)
def test_each_stage_handles_edge_case_rows_and_empty_tables(
    spark, small_tables, name, stage
):
    texts = [*EDGE_CASE_TEXTS, "a very long text " * 100_000]
    rows = [(-1 - i, text, None, None, None) for i, text in enumerate(texts)]
    rows += [rows[4], (None, "no key", None, None, None)]
    result_df = materialize_as_parquet(
        stage(spark, documents(spark, rows, DOCUMENTS_SCHEMA), small_tables)
    )
    # Deduplication drops two of the three blank texts and one copy of the repeated row.
    assert result_df.count() == len(rows) - 3 * (name == "near_duplicates")
    assert name == "tokens" or result_df.columns == corpus_pipeline.COLUMNS
    assert (
        stage(spark, documents(spark, [], DOCUMENTS_SCHEMA), small_tables).collect()
        == []
    )


def test_failed_run_resumes_after_last_completed_stage(
    spark, small_tables, tmp_path, monkeypatch
):
    def fail_stage(spark, docs, sf_dir):
        return docs.filter("raise_error('stopped on purpose') IS NULL")

    stages = corpus_pipeline.STAGES
    checkpoint_dir = str(tmp_path)
    failing_stages = [(name, fail_stage) for name, _ in stages]
    expected = corpus_pipeline.run(spark, small_tables).collect()
    monkeypatch.setattr(corpus_pipeline, "STAGES", stages[:2] + failing_stages[2:])
    with pytest.raises(Exception, match="stopped on purpose"):
        corpus_pipeline.run(spark, small_tables, checkpoint_dir)
    with pytest.raises(FileExistsError):
        corpus_pipeline.run(spark, small_tables, checkpoint_dir)

    monkeypatch.setattr(corpus_pipeline, "STAGES", failing_stages[:2] + stages[2:])
    resumed = corpus_pipeline.run(
        spark, small_tables, checkpoint_dir, resume=True
    ).collect()
    assert sorted_row_reprs(resumed) == sorted_row_reprs(expected)

    report = corpus_pipeline.count_docs_by_stage(
        spark, small_tables, checkpoint_dir
    ).collect()
    input_counts = Counter(
        row["lang"] for row in read_table_rows(small_tables, "documents")
    )
    assert {row.lang: row.documents for row in report} == input_counts
    for lang, *counts in report:
        assert counts == sorted(counts, reverse=True)
        assert counts[-1] == sum(row.lang == lang for row in expected)
