"""Synthetic test documents and reference implementations of the operators."""

import hashlib
import random
import re

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from evenhand.runtime import create_small_dataframe

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "One  TWO\tthree",
    "12345 ... !!!",
    "ÉCOLE école e\u0301cole İstanbul ΟΔΟΣ ß",
    "no\u00a0break\u2003here \x1c \x00 \x85 \ufeff",
    "漢字かな 😀😀 👩\u200d💻",
]

# Names of the operators' output and intermediate columns.
CONFLICTING_NAMES = """
id node other root block shard score predicted spans fingerprint component_id kept n_words label
draw size identity row content payload vector token_ids decoded lang_pred item count _salt a.b
""".split()


def documents(spark, rows, schema="doc_id bigint, text string"):
    """Build a three-partition DataFrame with extra columns that collide with internal names."""
    df = create_small_dataframe(spark, rows, schema).repartition(3)
    extra_cols = [
        F.lit("clash").alias(name)
        for name in CONFLICTING_NAMES
        if name not in df.columns
    ]
    return df.select("*", *extra_cols)


def read_table_rows(tables_dir: str, name: str) -> list[dict]:
    return pq.read_table(f"{tables_dir}/{name}.parquet").to_pylist()


def write_table(folder, name: str, rows, **types) -> None:
    columns = [
        pa.array([row[i] for row in rows], dtype)
        for i, dtype in enumerate(types.values())
    ]
    pq.write_table(pa.table(columns, list(types)), folder / f"{name}.parquet")


def generate_text(seed: int, n_words: int, vocab_size: int = 5_000) -> str:
    rng = random.Random(seed)
    return " ".join(f"w{rng.randrange(vocab_size)}" for _ in range(n_words))


def split(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def ascii_lower(text: str | None) -> str:
    return (text or "").encode().lower().decode()


def sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def sorted_row_reprs(rows) -> list[str]:
    return sorted(repr(tuple(row)) for row in rows)


def reference_components(size: int, edges) -> list[set[int]]:
    """Return the connected component of each node in a graph of ``size`` nodes."""
    components = [{node} for node in range(size)]
    for left, right in edges:
        if components[left] is not components[right]:
            merged = components[left] | components[right]
            for node in merged:
                components[node] = merged
    return components


def min_non_null_id(ids):
    return min((row_id for row_id in ids if row_id is not None), default=None)


def simhash(text: str | None, width: int = 4) -> int:
    words = split(ascii_lower(text))
    shingles = [
        " ".join(words[i : i + width]) for i in range(max(len(words) - width, 0) + 1)
    ]
    hashes = [
        f"{xxh64_intdigest(shingle.encode(), 42):064b}" for shingle in shingles if words
    ]
    return int(
        "0"
        + "".join(str(int(2 * bits.count("1") > len(hashes))) for bits in zip(*hashes)),
        2,
    )


def reference_simhash_groups(
    rows, max_distance: int = 4, width: int = 4
) -> list[tuple]:
    """Return (id, unsigned fingerprint, component id) per (id, text) by comparing all pairs."""
    fingerprints = [simhash(text, width) for _, text in rows]
    pairs = ((i, j) for i in range(len(rows)) for j in range(i))
    edges = [
        (i, j)
        for i, j in pairs
        if (fingerprints[i] ^ fingerprints[j]).bit_count() <= max_distance
    ]
    component_ids = [
        min_non_null_id(rows[i][0] for i in component)
        for component in reference_components(len(rows), edges)
    ]
    return [
        (row[0], *values) for row, *values in zip(rows, fingerprints, component_ids)
    ]


def contamination(rows, items, window: int = 10, slop: int = 0) -> list[tuple]:
    """Find benchmark contamination by brute force, trying every start position.

    Return (id, word count, matched word count, set of matched item ids) for each (id, text).
    """

    def tokenize(text):
        return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", ascii_lower(text))

    by_first_word = {}
    for item_id, text in items:
        words = tokenize(text)
        for start in range(max(len(words) - window, 0) + 1 if words else 0):
            by_first_word.setdefault(words[start], []).append(
                (item_id, words[start : start + window])
            )
    results = []
    for doc_id, text in rows:
        words = tokenize(text)
        matched_positions = set()
        matched_items = set()
        for start, word in enumerate(words):
            for item_id, phrase in by_first_word.get(word, []):
                n_matched = 0
                for position in range(
                    start, min(start + len(phrase) + slop, len(words))
                ):
                    n_matched += words[position] == phrase[n_matched]
                    if n_matched == len(phrase):
                        matched_positions.update(range(start, position + 1))
                        matched_items.add(item_id)
                        break
        results.append((doc_id, len(words), len(matched_positions), matched_items))
    return results
