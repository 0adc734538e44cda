"""All names, numbers, addresses and keys in this file are synthetic test data."""

import random
import re

import numpy as np
import pytest

from evenhand.llm import queries
from evenhand.llm.label_model import aggregate_votes
from evenhand.llm.personal_data import find_personal_data, fit_span_classifier, redact
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    sorted_row_reprs,
    sha256,
    read_table_rows,
    write_table,
)


def extract_digits(value: str) -> list[int]:
    return [int(digit) for digit in re.findall("[0-9]", value)]


def is_card(value: str) -> bool:
    checksum = sum(
        sum(divmod(d * (1 + i % 2), 10))
        for i, d in enumerate(extract_digits(value)[::-1])
    )
    return 16 <= len(extract_digits(value)) <= 19 and checksum % 10 == 0


BASE_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda value: max(map(int, value.split("."))) <= 255,
    ),
    "card": (r"[0-9]([\x20-]?[0-9])+", is_card),
    "phone": (
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda value: 8 <= len(extract_digits(value)) <= 15,
    ),
}


def find_base_spans(text: str | None) -> list[str]:
    return [
        f"{kind}:{match.start()}:{match.end()}"
        for kind, (pattern, is_valid) in BASE_RULES.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]


def assert_base_spans(spark, tables_dir):
    texts = {
        row["doc_id"]: row["text"] for row in read_table_rows(tables_dir, "documents")
    }
    rows = queries.personal_data_spans(spark, tables_dir).collect()
    assert len(rows) == len(texts)
    for row in rows:
        spans = find_base_spans(texts[row.doc_id])
        counts = [sum(span.startswith(kind) for span in spans) for kind in BASE_RULES]
        assert row[1:6] == (*counts, sha256(",".join(spans))), texts[row.doc_id]
        assert [span for span in row.spans.split(",") if span in spans] == spans


@pytest.fixture(scope="module")
def classifier(spark, medium_tables):
    return fit_span_classifier(queries.read_table(spark, medium_tables, "documents"))


def redact_texts(spark, classifier, texts) -> list[str]:
    spans_df = find_personal_data(documents(spark, enumerate(texts)), classifier)
    return [
        row.text
        for row in redact(spans_df).select("doc_id", "text").sort("doc_id").collect()
    ]


def test_base_spans_match_reference_regexes(spark, medium_tables):
    assert_base_spans(spark, medium_tables)


def test_base_spans_on_fuzzed_text(spark, tmp_path):
    fragments = [
        *"@@..--++  ()_%\n😀é",
        "a",
        "b.c",
        "a@b.c",
        "1.2",
        "255",
        "256",
        "007",
        "0" * 12,
    ]
    fragments += [
        "4111 1111 1111 1111",
        "4111111111111111",
        "+49 30 1234567",
        "10.0.0.1",
        "٣",
    ]
    rng = random.Random(5)
    texts = ["".join(rng.choices(fragments, k=rng.randrange(40))) for _ in range(1_500)]
    rows = list(enumerate([*EDGE_CASE_TEXTS, "a@b.c_d@e.f", "1.2.3.4.5.6.7.8", *texts]))
    write_table(tmp_path, "documents", rows, doc_id="int64", text="string")
    assert_base_spans(spark, str(tmp_path))


@pytest.mark.parametrize("trained", [True, False])
def test_classifier_adds_spans_without_false_positives(spark, classifier, trained):
    cases = {
        "Dear Anna Beispiel, call 212-555-0134.": "Dear [NAME], call [PHONE].",
        'token = "0123abcd4567ef890123abcd4567ef89"': 'token = "[SECRET]"',
        "ssn: 219-09-9999, iban DE89 3704 0044 0532 0130 00": "ssn: [NATIONAL_ID], iban [IBAN]",
        "lives at 12 Sample Street, card 378282246310005": "lives at [STREET], card [CARD]",
        "😀 a@b.example, +1 (212) 555-0134 😀 10.0.0.1": "😀 [EMAIL], [PHONE] 😀 [IP]",
        "4111111111111111 4111111111111111": "[CARD] [CARD]",
        "+1 (212) 555-0134 192.168.10.10": "[PHONE] [IP]",
        "me@10.0.0.1 overlaps": "[EMAIL] overlaps",
    }
    non_pii_texts = [
        "Licensed under the Apache License, Version 2.0, in 1999.",
        "commit 0123abcd4567ef890123abcd4567ef89",
        "order 000-12-3456 of 999.1.2.3 from Blue Mountain",
        *EDGE_CASE_TEXTS,
    ]
    model = classifier if trained else fit_span_classifier(documents(spark, []))
    assert redact_texts(spark, model, [*cases, *non_pii_texts]) == [
        *cases.values(),
        *non_pii_texts,
    ]


def test_long_runs_and_many_spans_avoid_quadratic_runtime(spark, classifier):
    runs = ["a" * 400_000 + " @", "1" * 400_000, "1 " * 200_000, "+1" + " " * 400_000]
    texts = [*runs, "a@b" + ".c" * 100_000, "é a@b.example " * 20_000]
    assert redact_texts(spark, classifier, texts) == [
        *runs,
        "[EMAIL]",
        "é [EMAIL] " * 20_000,
    ]


def test_redaction_preserves_rows_and_columns(spark, classifier):
    docs = documents(spark, [(None, "a@b.example"), (1, None), (1, None)])
    redacted_df = redact(find_personal_data(docs, classifier))
    assert redacted_df.columns == docs.columns
    expected = [(None, "[EMAIL]"), (1, None), (1, None)]
    assert sorted_row_reprs(
        redacted_df.select("doc_id", "text").collect()
    ) == sorted_row_reprs(expected)
    assert find_personal_data(documents(spark, []), classifier).collect() == []


def test_plan_has_no_python_udf_or_shuffle(spark, small_tables, capsys):
    queries.personal_data_spans(spark, small_tables).explain()
    assert not re.search("Python|Arrow|Pandas|RDD|Exchange", capsys.readouterr().out)


def test_label_model_recovers_accuracies_without_ground_truth():
    rng = np.random.default_rng(0)
    accuracies = np.array([0.95, 0.8, 0.7, 0.55])
    true_labels = rng.choice([-1, 1], (50_000, 1))
    is_correct = rng.random((50_000, 4)) < accuracies
    has_vote = rng.random((50_000, 4)) < 0.7
    vote_patterns = np.unique(
        np.where(is_correct, true_labels, -true_labels) * has_vote,
        axis=0,
        return_counts=True,
    )
    assert aggregate_votes(*vote_patterns)[0] == pytest.approx(accuracies, abs=0.02)
