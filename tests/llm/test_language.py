import random
import zlib

import pytest
from pyspark.sql import functions as F

from evenhand.llm import queries
from evenhand.llm.language import (
    LanguageSettings,
    fit_language_model,
    identify_language,
)
from evenhand.llm.sampling import draw_labelled_sample
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    sorted_row_reprs,
    read_table_rows,
)

SCHEMA = "doc_id bigint, text string, lang string"
FAST_SETTINGS = LanguageSettings(steps=200)
# Syllables for two synthetic test languages.
SYLLABLES = {"aa": "ka ki ku mo na ri".split(), "bb": "sch ver ung ein tz na".split()}


def generate_language_text(language: str, seed: int, n_words: int = 40) -> str:
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(SYLLABLES[language], k=3)) for _ in range(n_words)
    )


@pytest.fixture(scope="module")
def labelled(spark):
    rows = [
        (i, generate_language_text(lang, i), lang)
        for i in range(60)
        for lang in SYLLABLES
    ]
    edge_cases = [
        (None, None, "cc"),
        (1, "123", "cc"),
        (2, generate_language_text("aa", 99), None),
        rows[0],
        rows[0],
    ]
    return documents(spark, rows + edge_cases, SCHEMA)


@pytest.fixture(scope="module")
def model(labelled):
    return fit_language_model(labelled, settings=FAST_SETTINGS)


def test_identifies_language_of_held_out_documents(spark, medium_tables):
    true_labels = {
        row["doc_id"]: row["lang"]
        for row in read_table_rows(medium_tables, "documents")
    }
    rows = queries.document_languages(spark, medium_tables).collect()
    assert sorted(row.doc_id for row in rows) == sorted(true_labels)
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 5 == 0) for row in rows
    )
    held_out = [row for row in rows if row.held_out]
    accuracy = sum(row.lang_pred == true_labels[row.doc_id] for row in held_out) / len(
        held_out
    )
    assert accuracy >= 0.98
    assert sum(row.score for row in held_out) / len(held_out) == pytest.approx(
        accuracy, abs=0.02
    )
    assert sum(row.rejected for row in held_out) <= 0.03 * len(held_out)


def test_texts_without_letters_are_undetermined(spark, model):
    predictions = identify_language(
        documents(spark, [(None, text) for text in EDGE_CASE_TEXTS * 2]), model
    )
    rows = predictions.collect()
    assert len(rows) == 2 * len(EDGE_CASE_TEXTS) and model.languages == ["aa", "bb"]
    for row in rows:
        has_letter = any(map(str.isalpha, row.text or ""))
        assert (
            (row.lang_pred in model.languages)
            if has_letter
            else (row.lang_pred == "und")
        )
        assert (
            (0.5 <= row.score <= 1) if has_letter else (row.score == 0 and row.rejected)
        )
        assert row["a.b"] == "clash"


def test_rejects_unknown_language_and_does_not_truncate_long_texts(spark, model):
    long_text = (
        generate_language_text("aa", 1, 2_000)
        + " "
        + generate_language_text("bb", 2, 200_000)
    )
    texts = [
        "совсем другой язык без знакомых слов",
        long_text,
        generate_language_text("aa", 500),
        "k" * 500_000,
    ]
    rows = (
        identify_language(documents(spark, enumerate(texts)), model)
        .sort("doc_id")
        .collect()
    )
    assert [row.rejected for row in rows] == [True, False, False, True]
    assert [row.lang_pred for row in rows[1:3]] == ["bb", "aa"]


def test_fit_is_independent_of_ids_and_partitioning(labelled, model):
    refit_model = fit_language_model(
        labelled.withColumn("doc_id", F.lit(7)).coalesce(1), settings=FAST_SETTINGS
    )
    assert (
        refit_model.embeddings == model.embeddings
    ).all() and refit_model.least_score == model.least_score


def test_handles_empty_and_single_row_input(spark, model):
    empty_df = documents(spark, [], SCHEMA)
    single_row_df = documents(spark, [(1, "word", "aa")], SCHEMA)
    assert identify_language(empty_df, model).count() == 0
    assert (
        identify_language(single_row_df, fit_language_model(empty_df)).first().lang_pred
        == "und"
    )
    assert (
        identify_language(
            single_row_df, fit_language_model(single_row_df, settings=FAST_SETTINGS)
        )
        .first()
        .lang_pred
        == "aa"
    )


def test_sample_is_bounded_and_retains_rare_classes(spark):
    rows = [(i, f"text {i:05}", "common") for i in range(3_000)] + [
        (0, "rare text", "rare")
    ] * 9
    df = documents(spark, rows + [(1, "x" * 5_000, "rare")], SCHEMA)
    sample = draw_labelled_sample(df, "text", "lang", max_rows=50, max_bytes=300)
    assert sum(map(len, sample.texts.to_pylist())) in range(290, 301)
    assert sample.texts.to_pylist().count(b"rare text") == 1
    class_counts = zip(sample.classes, sample.class_rows.tolist())
    assert sorted_row_reprs(class_counts) == sorted_row_reprs(
        [("common", 3_000), ("rare", 2)]
    )
