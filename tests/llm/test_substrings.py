import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from evenhand.llm import queries
from evenhand.llm.arrays import lengths_to_offsets
from evenhand.llm.fm_index import FMIndex, WaveletTree
from evenhand.llm.substrings import remove_repeated_passages
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    sorted_row_reprs,
    generate_text,
    sha256,
    split,
    read_table_rows,
)


def reference_substring_dedup(rows, window: int) -> list[tuple]:
    """Return (doc_id, n_words, n_removed, kept_text) per row, using a global set of seen n-grams."""
    seen, results = set(), []
    for doc_id, text in sorted(rows, key=lambda row: (row[0] is None, row[0])):
        words, removed = split(text), set()
        for start in range(len(words) - window + 1):
            ngram = tuple(words[start : start + window])
            if ngram in seen:
                removed.update(range(start, start + window))
            seen.add(ngram)
        kept_text = " ".join(
            word for position, word in enumerate(words) if position not in removed
        )
        results.append((doc_id, len(words), len(removed), kept_text))
    return results


def sequences_strategy(n_symbols: int):
    return st.lists(
        st.lists(st.integers(0, n_symbols - 1), max_size=25), min_size=1, max_size=5
    )


def flatten_sequences(sequences) -> tuple[np.ndarray, np.ndarray]:
    return np.array(sum(sequences, []), np.int64), lengths_to_offsets(
        list(map(len, sequences))
    )


def test_repeated_passages_matches_reference(spark, medium_tables):
    rows = [
        (row["doc_id"], row["text"])
        for row in read_table_rows(medium_tables, "documents")
    ]
    expected = [
        (*counts, sha256(kept_text))
        for *counts, kept_text in reference_substring_dedup(rows, 20)
    ]
    actual = queries.repeated_passages(spark, medium_tables).collect()
    assert sorted_row_reprs(actual) == sorted_row_reprs(expected)


@pytest.mark.parametrize(
    "window, sizes",
    [
        (20, {}),
        (20, {"block_bytes": 2_000, "words_per_shard": 1_000, "frequent_anchor": 3}),
        (5, {"block_bytes": 2_000, "frequent_anchor": 10}),
        (1, {}),
    ],
)
def test_dedup_handles_edge_cases_skew_and_overlaps(spark, window, sizes):
    shared_text = generate_text(1, 60)
    long_text = generate_text(2, 50_000)
    texts = [
        *EDGE_CASE_TEXTS,
        f"{long_text} {long_text[:900]}",
        *[shared_text] * 30,
        shared_text.upper(),
    ]
    texts += ["x " * n for n in (19, 20, 21, 300)] + ["y " * 21, "p q r " * 50]
    for i in range(3, 60):
        texts.append(
            " ".join(
                [
                    generate_text(i, i),
                    *split(shared_text)[i % 7 : i],
                    generate_text(-i, 9),
                ]
            )
        )
    texts += [generate_text(seed, 400, 2) for seed in range(12)]
    rows = [((37 * i) % 211 - 50, text) for i, text in enumerate(texts)]
    rows += [(900, generate_text(700, 30))] * 3 + [
        (None, generate_text(701, 30)),
        (901, generate_text(701, 25)),
    ]
    actual = remove_repeated_passages(
        documents(spark, rows), window=window, **sizes
    ).collect()
    summary = [
        (row.doc_id, row.n_words, row.n_removed, row.kept_text) for row in actual
    ]
    assert sorted_row_reprs(summary) == sorted_row_reprs(
        reference_substring_dedup(rows, window)
    )
    for row in actual:
        words = split(dict(rows)[row.doc_id])
        for start, end in reversed(row.removed):
            del words[start:end]
        assert " ".join(words) == row.kept_text


@pytest.mark.parametrize("rows", [[], [(None, None)], [(1, "a b"), (2, "a b")]])
def test_dedup_handles_input_shorter_than_window(spark, rows):
    actual = remove_repeated_passages(documents(spark, rows)).drop("removed").collect()
    assert sorted_row_reprs(actual) == sorted_row_reprs(
        reference_substring_dedup(rows, 20)
    )


@given(st.lists(st.integers(0, 40), min_size=1, max_size=80), st.data())
def test_wavelet_tree_matches_naive_symbol_counts(symbols, data):
    symbol = data.draw(st.integers(0, max(symbols)))
    position = data.draw(st.integers(0, len(symbols)))
    [actual] = WaveletTree(np.array(symbols)).sorted_places(
        np.array([symbol]), np.array([position])
    )
    assert actual == sum(other < symbol for other in symbols) + symbols[
        :position
    ].count(symbol)


@settings(max_examples=300, deadline=None)
@given(
    sequences_strategy(3), sequences_strategy(5), st.integers(1, 9), st.integers(1, 2)
)
def test_matching_statistics_match_brute_force(indexed, unindexed, depth, min_count):
    positions, offset = {}, 0
    for passage in indexed:
        for start in range(len(passage)):
            for end in range(start + 1, min(start + depth, len(passage)) + 1):
                positions.setdefault(tuple(passage[start:end]), []).append(
                    offset + start
                )
        offset += len(passage)
    query_sequences = indexed + unindexed
    expected = []
    for substring in (
        tuple(query[start:]) for query in query_sequences for start in range(len(query))
    ):
        while substring and len(positions.get(substring, [])) < min_count:
            substring = substring[:-1]
        expected.append(
            (len(substring), positions[substring][0] if len(substring) == depth else -1)
        )
    index = FMIndex(*flatten_sequences(indexed), depth)
    actual = index.matching_statistics(
        *flatten_sequences(query_sequences), np.full(len(query_sequences), min_count)
    )
    assert list(zip(*actual)) == expected
