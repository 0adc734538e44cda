import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from evenhand.llm import postings, queries
from evenhand.llm.arrays import pack
from evenhand.llm.decontamination import PositionalIndex, drop_contaminated
from evenhand.llm.words import WHITESPACE_RULE, Words, pack_terms
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    contamination,
    documents,
    sorted_row_reprs,
    generate_text,
    sha256,
    read_table_rows,
)

ITEMS_SCHEMA = "item_id bigint, text string"
SMALL_VOCAB_TEXTS = st.text("aabbc", min_size=1, max_size=40).map(" ".join)


def count_contaminated_words(text: str, item: str, window: int, slop: int = 0) -> int:
    """Count the words in ``text`` covered by any window of ``item``, using a postings search."""
    words, item_words = (
        Words.of(pa.array([value]), WHITESPACE_RULE) for value in (text, item)
    )
    packed = pack_terms(words.terms), pack(postings.posting_gaps(words)), words.lengths
    index = postings.Postings.unpacked(*packed)
    match_mask = np.zeros(len(words.codes), bool)
    term_ids = index.numbers_of(item_words.terms)[item_words.codes]
    windows = np.lib.stride_tricks.sliding_window_view(
        term_ids, min(window, len(term_ids))
    )
    for _, starts, ends in index.search(np.unique(windows, axis=0), slop):
        for start, end in zip(starts, ends):
            match_mask[start:end] = True
    return match_mask.sum()


def test_query_matches_brute_force_search(spark, small_tables):
    rows = [
        (row["doc_id"], row["text"])
        for row in read_table_rows(small_tables, "documents")
    ]
    items = [tuple(row.values()) for row in read_table_rows(small_tables, "benchmark")]
    expected = [
        (
            doc_id,
            n_words,
            n_hit,
            len(item_ids),
            sha256(",".join(sorted(map(str, item_ids)))),
            n_hit > 0,
        )
        for doc_id, n_words, n_hit, item_ids in contamination(rows, items)
    ]
    assert any(row[-1] for row in expected)
    actual = queries.benchmark_contamination(spark, small_tables).collect()
    assert sorted_row_reprs(actual) == sorted_row_reprs(expected)


@pytest.mark.parametrize(
    "window, slop, query_bytes", [(10, 0, 2**20), (4, 0, 400), (6, 2, 2**20)]
)
def test_phrase_and_proximity_search_on_persisted_index(
    spark, tmp_path, window, slop, query_bytes
):
    leaked_text = generate_text(1, 30)
    split_at = leaked_text.rindex(" ", 0, 30)
    texts = [
        *EDGE_CASE_TEXTS,
        f"{generate_text(2, 100_000)} {leaked_text}",
        leaked_text[:split_at],
        leaked_text[split_at:],
        "x " * 500,
    ]
    texts += [
        leaked_text.upper().replace(" ", ", "),
        leaked_text.replace(" ", " so ", 2),
    ]
    texts += [generate_text(seed, 60, 3) for seed in range(20)]
    rows = [*enumerate(texts), (None, leaked_text), (4, texts[4])]
    items = [
        (10, leaked_text),
        (9, leaked_text),
        (9, leaked_text),
        (9, "two three"),
        (None, "x " * 12),
        (3, "ÉCOLE"),
    ]
    items += [(4, None), (5, "..."), (6, "absent words"), (7, generate_text(3, 40, 3))]
    PositionalIndex.build(
        documents(spark, rows), path=f"{tmp_path}/index", block_bytes=900
    )
    report = PositionalIndex.open(spark, f"{tmp_path}/index").contamination(
        documents(spark, items, ITEMS_SCHEMA),
        window=window,
        slop=slop,
        query_bytes=query_bytes,
    )
    actual = [
        (r.doc_id, r.n_words, r.n_hit, sorted(map(str, r["items"])))
        for r in report.collect()
    ]
    expected = contamination(rows, items, window, slop)
    assert sorted_row_reprs(actual) == sorted_row_reprs(
        (*r[:3], sorted(map(str, r[3]))) for r in expected
    )


@settings(max_examples=300, deadline=None)
@given(
    SMALL_VOCAB_TEXTS,
    SMALL_VOCAB_TEXTS,
    st.integers(1, 6),
    st.integers(0, 3),
    st.sampled_from([1, 7, 999]),
)
def test_small_vocabulary_search_matches_brute_force(
    text, item, window, slop, batch_size
):
    [(_, _, expected, _)] = contamination([(1, text)], [(1, item)], window, slop)
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(postings, "_CANDIDATES_AT_ONCE", batch_size)
        assert count_contaminated_words(text, item, window, slop) == expected


def test_frequent_word_phrases_reuse_postings_intersections(monkeypatch):
    probe_counts = []
    original_next = postings.Postings._next

    def spy_next(index, terms, positions):
        probe_counts.append(len(terms))
        return original_next(index, terms, positions)

    monkeypatch.setattr(postings.Postings, "_next", spy_next)
    assert (
        count_contaminated_words(
            generate_text(1, 10_000, 2), generate_text(2, 300, 2), window=10
        )
        > 0
    )
    # Searched independently, each of the ~250 phrases would need about one probe per word of text.
    assert sum(probe_counts) < 250 * 10_000 / 4


def test_matches_report_item_spans(spark):
    index = PositionalIndex.build(documents(spark, [(1, "so A b c d, and then b c d")]))
    [row] = index.contamination(
        documents(spark, [(8, "a b c d")], ITEMS_SCHEMA), window=3
    ).collect()
    assert list(map(tuple, row.matches)) == [(1, 5, 8), (7, 10, 8)]


def test_drops_contaminated_rows_by_text_not_id(spark):
    docs = documents(
        spark, [(1, "a leak"), (1, "clean"), (None, "A LEAK"), (None, None)] * 2
    )
    clean_df = drop_contaminated(docs, documents(spark, [(1, "a leak")], ITEMS_SCHEMA))
    assert clean_df.columns == docs.columns
    expected = [(1, "clean"), (None, None)] * 2
    assert sorted_row_reprs(
        clean_df.select("doc_id", "text").collect()
    ) == sorted_row_reprs(expected)


@pytest.mark.parametrize("texts, items", [([], ["a"]), (["a"], []), ([""], ["a"])])
def test_empty_inputs_report_no_contamination(spark, texts, items):
    index = PositionalIndex.build(documents(spark, enumerate(texts)))
    report = index.contamination(documents(spark, enumerate(items), ITEMS_SCHEMA))
    actual = report.select("n_hit", "items", "contaminated").collect()
    assert actual == [(0, [], False)] * len(texts)
