import json
import os
import random
import string
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from evenhand.llm import bpe, queries
from evenhand.llm.arrays import find
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    sorted_row_reprs,
    generate_text,
    sha256,
    read_table_rows,
)

TEXT_FRAGMENTS = [*" \n\t\r\u00a0\u0301\u2003'aAΣİé1.", "'s", "'LL", "  "]
TEXT_FRAGMENTS += ["<|endoftext|>", "<|startoftext|>"]


def tokenizer_path(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@pytest.fixture(scope="module", params=["word_bpe_49k.json", "byte_bpe_50k.json"])
def both(request) -> tuple[bpe.BytePairTokenizer, Tokenizer]:
    path = tokenizer_path(request.param)
    return bpe.BytePairTokenizer.from_file(path), Tokenizer.from_file(path)


def reference_round_trip(
    reference: Tokenizer, text: str | None
) -> tuple[list[int], str]:
    ids = reference.encode(text or "", add_special_tokens=False).ids
    return ids, reference.decode(ids, skip_special_tokens=False)


def make_tokenizer_config(**model_overrides) -> dict:
    config = json.loads(
        Path(tokenizer_path("byte_bpe_50k.json")).read_text(encoding="utf-8")
    )
    return config | {"added_tokens": [], "model": config["model"] | model_overrides}


def test_query_matches_tokenizers_library(spark, medium_tables):
    reference = Tokenizer.from_file(tokenizer_path(queries.TOKENIZER_FILE))
    expected = []
    for row in read_table_rows(medium_tables, "documents"):
        ids, decoded = reference_round_trip(reference, row["text"])
        expected.append(
            (row["doc_id"], len(ids), sha256(" ".join(map(str, ids))), sha256(decoded))
        )
    actual = queries.token_round_trip(spark, medium_tables).collect()
    assert sorted_row_reprs(actual) == sorted_row_reprs(expected)


@settings(max_examples=400, deadline=None)
@given(
    st.lists(
        st.lists(st.sampled_from(TEXT_FRAGMENTS) | st.text(max_size=4)).map("".join),
        max_size=4,
    )
)
def test_round_trip_matches_reference_for_arbitrary_text(both, texts):
    ids, decoded = both[0].round_trip(pa.array(texts, pa.string()))
    expected = [reference_round_trip(both[1], text) for text in texts]
    assert list(zip(ids.to_pylist(), decoded.to_pylist())) == expected


def test_encodes_and_decodes_edge_case_rows(spark, both):
    tokenizer, reference = both
    long_texts = [
        generate_text(1, 400_000),
        "a" * 100_001,
        generate_text(2, 5_000).translate({32: "e", 49: "th"}),
    ]
    rows = [*enumerate(EDGE_CASE_TEXTS + long_texts), (None, "twice"), (None, "twice")]
    decoded_df = bpe.decode(bpe.encode(documents(spark, rows), tokenizer), tokenizer)
    actual = decoded_df.select("doc_id", "token_ids", "decoded").collect()
    expected = [
        (doc_id, *reference_round_trip(reference, text)) for doc_id, text in rows
    ]
    assert sorted_row_reprs(actual) == sorted_row_reprs(expected)
    assert bpe.encode_and_decode(documents(spark, []), tokenizer).collect() == []


@pytest.mark.parametrize(
    "alphabet", [string.ascii_lowercase, "acgt", "aaaah", "!!!.-=", "漢字かなéы"]
)
def test_encoding_matches_reference_for_long_words(both, alphabet):
    rng = random.Random(3)
    random_chars = "".join(rng.choices(alphabet, k=20_000))
    repeated_chars = "".join(
        char * rng.choice([1, 2, 3, 70, 301]) for char in random_chars[:200]
    )
    actual = both[0].encode(pa.array([random_chars, repeated_chars])).to_pylist()
    assert actual == [
        reference_round_trip(both[1], text)[0]
        for text in (random_chars, repeated_chars)
    ]


def test_long_word_does_not_require_one_pass_per_merge_rank(monkeypatch):
    find_calls = []
    monkeypatch.setattr(bpe, "find", lambda *args: find_calls.append(1) or find(*args))
    word = "".join(random.Random(4).choices(string.ascii_lowercase, k=100_000))
    queries.load_tokenizer().encode(pa.array([word]))
    assert len(find_calls) < 200


def test_decode_skips_null_and_unknown_ids(both):
    decoded = both[0].decode(
        pa.array([None, [], [64, None, -1, 10**6, 160]], pa.list_(pa.int32()))
    )
    assert decoded.to_pylist() == ["", "", both[1].decode([64, 160])]


def test_merges_creating_higher_priority_pairs_apply_sequentially():
    vocabulary = {"a": 0, "b": 1, "ab": 2, "aba": 3}
    config = make_tokenizer_config(vocab=vocabulary, merges=[["ab", "a"], ["a", "b"]])
    reference = Tokenizer.from_str(json.dumps(config))
    texts = ["abab", "ababab?ab"]
    actual = bpe.BytePairTokenizer(config).encode(pa.array(texts)).to_pylist()
    assert actual == [reference.encode(text).ids for text in texts]


def test_rejects_unsupported_options():
    with pytest.raises(ValueError, match="byte_fallback"):
        bpe.BytePairTokenizer(make_tokenizer_config(byte_fallback=True))
    with pytest.raises(ValueError, match="ends of a text"):
        bpe.BytePairTokenizer(
            make_tokenizer_config()
            | {"normalizer": {"type": "Prepend", "prepend": "_"}}
        )
