from collections import Counter
from math import log2
from statistics import mean

import pytest

from evenhand.llm import queries
from evenhand.llm.cross_entropy import cross_entropy_difference
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    ascii_lower,
    generate_text,
    split,
    read_table_rows,
)

SCHEMA = "doc_id bigint, text string, wanted boolean"
UNKNOWN, BOUNDARY = 0, 1


def reference_scores(rows, prior=1000.0) -> list[tuple]:
    """Compute each document's leave-one-out cross-entropy under the target and background models."""
    doc_words = [split(ascii_lower(text)) for _, text, _ in rows]
    target_word_counts = Counter(
        word for row, words in zip(rows, doc_words) if row[2] for word in words
    )
    vocab = {word for word, n in target_word_counts.items() if n >= 2}
    doc_tokens = [
        [w if w in vocab else UNKNOWN for w in words] + [BOUNDARY]
        for words in doc_words
    ]

    def count_ngrams(tokens):
        return Counter([*tokens, *zip([BOUNDARY, *tokens], tokens)]) + Counter(
            {None: len(tokens)}
        )

    target, background = Counter(), Counter()
    for row, tokens in zip(rows, doc_tokens):
        background.update(count_ngrams(tokens))
        target.update(count_ngrams(tokens) if row[2] else {})

    def cross_entropy(tokens, model, held_out_counts):
        def count(ngram):
            return model[ngram] - held_out_counts[ngram]

        def bigram_prob(context, word):
            unigram_prob = (count(word) + 1) / (count(None) + len(vocab) + 2)
            weight = prior * max(model[None], 1) / max(target[None], 1)
            return (count((context, word)) + weight * unigram_prob) / (
                count(context) + weight
            )

        return mean(
            -log2(bigram_prob(*bigram)) for bigram in zip([BOUNDARY, *tokens], tokens)
        )

    results = []
    for (doc_id, _, is_target), tokens in zip(rows, doc_tokens):
        target_loss = cross_entropy(
            tokens, target, count_ngrams(tokens if is_target else [])
        )
        background_loss = cross_entropy(tokens, background, count_ngrams(tokens))
        results.append(
            (
                doc_id,
                len(tokens),
                tokens.count(UNKNOWN),
                target_loss,
                background_loss,
                target_loss - background_loss,
            )
        )
    return results


def assert_close(actual, expected):
    def sort_rows(rows):
        return sorted(map(tuple, rows), key=lambda row: (str(row[0]), row[1:]))

    for actual_row, expected_row in zip(
        sort_rows(actual), sort_rows(expected), strict=True
    ):
        assert actual_row == pytest.approx(expected_row, abs=1e-9)


def test_query_matches_reference_scores(spark, small_tables):
    labels = read_table_rows(small_tables, "labels")
    target_ids = {
        row["doc_id"] for row in labels if (row["quality"], row["toxic"]) == (1, 0)
    }
    docs = read_table_rows(small_tables, "documents")
    rows = [(row["doc_id"], row["text"], row["doc_id"] in target_ids) for row in docs]
    assert_close(
        queries.target_likeness(spark, small_tables).collect(), reference_scores(rows)
    )


def test_scores_edge_case_rows_across_blocks_and_shards(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        generate_text(0, 60_000, 300),
        *(generate_text(seed, 80, 40) for seed in range(40)),
    ]
    texts += ["a b " * 99] * 20
    rows = [(i, text, [True, False, None][i % 3]) for i, text in enumerate(texts)]
    rows += [rows[12], (None, texts[13], True)]
    settings = {"min_share": 0.003, "block_bytes": 999, "words_per_shard": 5_000}
    scores_df = cross_entropy_difference(
        documents(spark, rows, SCHEMA), "wanted", **settings
    )
    assert_close(scores_df.collect(), reference_scores(rows))


@pytest.mark.parametrize("min_share", [0.01, 1.0])
def test_distinguishes_rare_target_words_from_unknown_words(
    spark, either_size, min_share
):
    rows = [(i, generate_text(i, 100, 20), i % 2 == 0) for i in range(20)]
    rows += [(20, "rare term", True), (21, "rare term once", True)]
    rows += [(22, "rare term", False), (23, "junk words", False)]
    docs = documents(spark, rows, SCHEMA)
    actual = cross_entropy_difference(
        docs, "wanted", min_share=min_share, block_bytes=999
    ).collect()
    by_id = {row.doc_id: row for row in actual}
    assert [by_id[doc_id].n_unknown for doc_id in (21, 22, 23)] == [1, 0, 2]
    assert by_id[22].score < by_id[23].score
    assert_close(actual, reference_scores(rows))


def test_unlabelled_documents_similar_to_target_score_lowest(spark):
    def make_cyclic_text(start, step):
        return " ".join(f"w{(start + step * i) % 31}" for i in range(200))

    rows = [(i, make_cyclic_text(i, 1 if i < 30 else 3), i < 20) for i in range(90)]
    actual = cross_entropy_difference(
        documents(spark, rows, SCHEMA), "wanted"
    ).collect()
    assert {row.doc_id for row in actual if row.score < 0} == set(range(30))


@pytest.mark.parametrize(
    "rows", [[], [(1, None, None)], [(1, "a a b", False), (2, "a", False)]]
)
def test_handles_empty_input_and_no_target_documents(spark, rows):
    scores_df = cross_entropy_difference(documents(spark, rows, SCHEMA), "wanted")
    assert_close(scores_df.collect(), reference_scores(rows))
