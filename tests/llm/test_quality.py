import pytest
from pyspark.sql import functions as F

from evenhand.llm import queries
from evenhand.llm.quality import fit_quality_model, score_quality
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    sorted_row_reprs,
    generate_text,
    read_table_rows,
)

LABELS_SCHEMA = "doc_id bigint, quality int"


def generate_low_quality_text(seed: int, n_words: int) -> str:
    # Intentionally degrade the text with uppercasing and excess punctuation.
    return generate_text(seed, n_words, 50).upper().replace(" ", "!!! ")


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (i, generate_text(i, 100, 50) if i % 4 else generate_low_quality_text(i, 100))
        for i in range(200)
    ]
    labels = [(i, int(i % 4 > 0)) for i in range(200)]
    edge_case_labels = [(None, 1), (1, None), (2, 7), (999, 0), (500, 1), labels[3]]
    docs = documents(spark, [*rows, rows[0], (None, "text"), (500, None)])
    return fit_quality_model(
        docs, documents(spark, labels + edge_case_labels, LABELS_SCHEMA)
    )


def test_predicts_held_out_labels_without_leakage(spark, medium_tables, tmp_path):
    true_labels = {
        row["doc_id"]: row["quality"]
        for row in read_table_rows(medium_tables, "labels")
    }
    rows = queries.document_quality(spark, medium_tables).collect()
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.3) for row in rows
    )
    test_set = [
        (row, true_labels[row.doc_id])
        for row in rows
        if row.held_out and row.doc_id in true_labels
    ]
    for label, min_recall in [(0, 0.75), (1, 0.97)]:
        is_correct = [
            row.predicted == label
            for row, true_label in test_set
            if true_label == label
        ]
        assert sum(is_correct) >= min_recall * len(is_correct)
    assert sum((row.score - label) ** 2 for row, label in test_set) <= 0.04 * len(
        test_set
    )

    flipped_label = F.when(queries.held_out(), 1 - F.col("quality")).otherwise(
        F.col("quality")
    )
    labels = queries.read_table(spark, medium_tables, "labels").withColumn(
        "quality", flipped_label
    )
    labels.write.parquet(f"{tmp_path}/labels.parquet")
    docs = queries.read_table(spark, medium_tables, "documents")
    docs.repartition(5).write.parquet(f"{tmp_path}/documents.parquet")
    rerun_rows = queries.document_quality(spark, str(tmp_path)).collect()
    assert sorted_row_reprs(rerun_rows) == sorted_row_reprs(rows)


def test_scores_edge_case_texts(spark, model):
    docs = documents(spark, [(None, text) for text in EDGE_CASE_TEXTS * 2])
    actual = score_quality(docs, model).collect()
    scores = {row.text: row.score for row in actual}
    assert len(actual) == 2 * len(EDGE_CASE_TEXTS) and scores[None] == scores[""]
    assert all(
        0 <= row.score == scores[row.text] <= 1 and row["a.b"] == "clash"
        for row in actual
    )


def test_end_of_long_text_affects_score(spark, model):
    clean_text = generate_text(1, 100_000, 50)
    texts = [
        generate_text(901, 100, 50),
        generate_low_quality_text(902, 100),
        clean_text,
        clean_text + generate_low_quality_text(2, 300_000),
    ]
    rows = (
        score_quality(documents(spark, enumerate(texts)), model)
        .sort("doc_id")
        .collect()
    )
    assert [row.predicted for row in rows[:2]] == [1, 0] and rows[3].score < rows[
        2
    ].score


@pytest.mark.parametrize(
    "labels, share", [([], 0.5), ([(1, 1)], 2 / 3), ([(1, 0), (2, 0)], 0.25)]
)
def test_too_few_labels_fall_back_to_smoothed_prior(spark, labels, share):
    docs = documents(spark, [(1, "a"), (2, None)])
    model = fit_quality_model(docs, documents(spark, labels, LABELS_SCHEMA))
    assert [row.score for row in score_quality(docs, model).collect()] == pytest.approx(
        [share] * 2
    )


def test_empty_input_returns_no_rows(spark):
    empty_df = documents(spark, [])
    model = fit_quality_model(empty_df, documents(spark, [(1, 1)], LABELS_SCHEMA))
    assert score_quality(empty_df, model).collect() == []
