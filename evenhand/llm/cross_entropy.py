"""Data selection by cross-entropy difference (Moore and Lewis 2010).

One bigram model is trained on the target documents and one on the whole corpus. Both use the same
vocabulary, n-gram order and smoothing, so a difference in loss reflects only the training text.
For a word ``w`` with context ``c``, each model estimates

    P(w | c) = (n(c, w) + prior * P(w)) / (n(c) + prior),   P(w) = (n(w) + 1) / (N + V).

The background prior is scaled by the ratio of the corpus sizes, which makes the models comparable
without downsampling. Scoring is leave-one-out: a document's own tokens are subtracted from all
counts first. Otherwise each model would be biased toward the documents it was trained on.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from math import isqrt

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from evenhand.llm.arrays import find, lengths_to_offsets, segment_ids, segment_sums
from evenhand.llm.blocks import (
    BLOCK_BYTES,
    Block,
    compute_shard_count,
    store_blocks,
    with_corpus_totals,
)
from evenhand.llm.columns import literal_col
from evenhand.llm.words import LOWERCASE_WHITESPACE_RULE
from evenhand.operators.ordering import with_row_number
from evenhand.runtime import materialize_as_parquet, new_scratch_path

MIN_COUNT = 2
_MAX_TOKENS = isqrt(2**63)
_MODELS = ["in_target", "in_background"]
_SCORE_SCHEMA = (
    "n_tokens bigint, n_unknown bigint, target_bits double, background_bits double"
)


@dataclass(frozen=True)
class Vocabulary:
    """The broadcast part of the vocabulary: sorted 64-bit hashes of the frequent words.

    Token IDs are assigned in this order: frequent words, the unknown token, the boundary token,
    rare words. ``counts`` holds the target and background counts of every token except the rare
    words. ``size`` is the full vocabulary size, and ``totals`` is the total token count per model.
    """

    hashes: np.ndarray
    counts: np.ndarray
    size: int
    totals: np.ndarray

    @property
    def unknown(self) -> int:
        return len(self.hashes)

    @property
    def boundary(self) -> int:
        return len(self.hashes) + 1

    def look_up(self, block: Block) -> tuple[np.ndarray, np.ndarray]:
        """Return the token IDs and counts of a block's terms, with the boundary token appended."""
        hashes = block.words.term_hashes().view(np.int64)
        tokens = np.append(find(self.hashes, hashes), self.boundary)
        counts = self.counts[tokens]
        if block.entries is not None:
            words, rare_tokens, *rare_counts = (
                col.to_numpy() for col in block.entries.flatten()
            )
            order = np.argsort(hashes)
            terms = order[np.searchsorted(hashes[order], words)]
            tokens[terms], counts[terms] = rare_tokens, np.column_stack(rare_counts)
        return tokens, counts


def cross_entropy_difference(
    docs: DataFrame,
    in_target: str,
    key: str = "doc_id",
    text: str = "text",
    min_share: float = 5e-7,
    prior: float = 1000.0,
    block_bytes: int = BLOCK_BYTES,
    words_per_shard: int = 2_000_000,
) -> DataFrame:
    """Score how much more each document resembles the target than the corpus as a whole.

    The boolean column ``in_target`` flags target documents; null is treated as false. To target an
    external corpus, append its rows with the flag set. The vocabulary is never truncated: it holds
    every word that occurs at least twice in the target. All other words are counted and scored as
    a single unknown token. ``min_share`` does not affect scores: words with at least that relative
    frequency in the target, at most ``1 / min_share`` of them, are broadcast. Rare-word and bigram
    counts are also computed over all documents, but stay distributed.

    Returns one row per document: ``key``, ``n_tokens`` (words plus the boundary token),
    ``n_unknown``, the mean losses ``target_bits`` and ``background_bits``, and ``score`` (target
    minus background). Lower scores are closer to the target. Null or blank text is scored on the
    boundary token alone, long texts are not truncated, and identical texts with the same flag get
    the same score. Duplicate rows are each counted and returned, and keys may be null. If there
    are no target documents, all words are unknown. Empty input returns no rows, and other columns
    are ignored regardless of their names.
    """
    is_target = F.coalesce(literal_col(in_target), F.lit(False))
    attributes = F.struct(literal_col(key).alias("id"), is_target.alias("in_target"))
    path = new_scratch_path(docs.sparkSession, "words")
    blocks = store_blocks(
        docs, attributes, text, LOWERCASE_WHITESPACE_RULE, path, block_bytes
    )
    frequent_vocab, rare_words = _fit_vocabulary(blocks, min_share)
    vocabulary = docs.sparkSession.sparkContext.broadcast(frequent_vocab)
    key_field = blocks.schema["documents"].dataType.elementType["id"]
    scores = with_corpus_totals(
        (
            blocks
            if rare_words is None
            else _with_rare_words(blocks, rare_words, vocabulary)
        ),
        lambda block: _BigramCounts(block, vocabulary.value, prior),
        StructType([key_field, *StructType.fromDDL(_SCORE_SCHEMA)]),
        compute_shard_count(blocks, words_per_shard),
    )
    scores = scores.withColumn("score", F.col("target_bits") - F.col("background_bits"))
    return scores.withColumnRenamed("id", key)


class _BigramCounts:
    """Counts a block's bigrams for both models, then scores its documents using corpus totals."""

    def __init__(self, block: Block, vocabulary: Vocabulary, prior: float) -> None:
        self._block = block
        self._vocabulary = vocabulary
        self._prior = prior
        words = block.words
        tokens, self._term_counts = vocabulary.look_up(block)
        self._terms = np.insert(words.codes, words.offsets[1:], len(words.terms))
        self._tokens = tokens[self._terms]
        self._texts = segment_ids(words.lengths + 1)
        self._in_target = _target_mask(block)[self._texts]
        bigrams = np.roll(self._tokens, 1) * vocabulary.size + self._tokens
        self.keys, self._pairs = np.unique(bigrams, return_inverse=True)
        self.counts = _count_by_model(self._pairs, self._in_target, len(self.keys))

    def finish(self, totals: np.ndarray) -> pa.Table:
        n_tokens = self._block.words.lengths + 1
        offsets = lengths_to_offsets(n_tokens)
        bigram_tf = self._in_own_text(self._pairs)
        unigram_tf = self._in_own_text(self._tokens)
        # Each document has one start and one end, so a token's context and unigram counts match.
        context_tf = np.roll(unigram_tf, 1)
        doc_lengths = n_tokens[self._texts]
        vocabulary = self._vocabulary
        corpus_sizes = np.maximum(vocabulary.totals, 1)

        def compute_cross_entropy(
            model: int, in_training: np.ndarray | bool
        ) -> np.ndarray:
            counts = self._term_counts[self._terms, model]
            prior = self._prior * corpus_sizes[model] / corpus_sizes[0]
            p_unigram = counts - in_training * unigram_tf + 1
            p_unigram = p_unigram / (
                vocabulary.totals[model] - in_training * doc_lengths + vocabulary.size
            )
            numerator = (
                totals[self._pairs, model] - in_training * bigram_tf + prior * p_unigram
            )
            denominator = np.roll(counts, 1) - in_training * context_tf + prior
            return segment_sums(np.log2(denominator / numerator), offsets) / n_tokens

        is_unknown = self._tokens == vocabulary.unknown
        return pa.table(
            {
                "id": self._block.documents.field("id"),
                "n_tokens": n_tokens,
                "n_unknown": segment_sums(is_unknown.astype(np.int64), offsets),
                "target_bits": compute_cross_entropy(0, self._in_target),
                "background_bits": compute_cross_entropy(1, True),
            }
        )

    def _in_own_text(self, values: np.ndarray) -> np.ndarray:
        """Return the term frequency (tf) of each value within its own document."""
        packed_keys = self._texts << 32 | values
        _, inverse, counts = np.unique(
            packed_keys, return_inverse=True, return_counts=True
        )
        return counts[inverse]


def _fit_vocabulary(
    blocks: DataFrame, min_share: float
) -> tuple[Vocabulary, DataFrame | None]:
    """Return the frequent-word vocabulary and a DataFrame of rare words with token IDs, if any."""
    sum_exprs = [F.coalesce(F.sum(model), F.lit(0)).alias(model) for model in _MODELS]
    counts = materialize_as_parquet(
        blocks.mapInArrow(
            _count_words, "word bigint, in_target bigint, in_background bigint"
        )
        .groupBy("word")
        .agg(*sum_exprs)
    )
    doc_counts = blocks.select(
        F.size(F.filter("documents", lambda document: document.in_target)),
        F.size("documents"),
    )
    boundary_counts = doc_counts.toDF(*_MODELS).agg(*sum_exprs).first()
    is_known = F.col("in_target") >= MIN_COUNT
    unknown_sums = (
        F.coalesce(F.sum(F.when(~is_known, F.col(model))), F.lit(0))
        for model in _MODELS
    )
    *n_words, unknown_counts, n_known = counts.agg(
        *sum_exprs, F.array(*unknown_sums), F.count_if(is_known)
    ).first()
    if n_known + 2 > _MAX_TOKENS:
        raise ValueError(
            f"The pairs of {n_known:,} words cannot be numbered in 63 bits"
        )

    is_frequent = F.col("in_target") >= min_share * n_words[0]
    frequent_words = counts.filter(is_known & is_frequent).toArrow().sort_by("word")
    frequent_counts = np.column_stack(
        [frequent_words[model].to_numpy() for model in _MODELS]
    )
    vocab_counts = np.vstack([frequent_counts, unknown_counts, boundary_counts])
    totals = np.add(n_words, boundary_counts)
    vocabulary = Vocabulary(
        frequent_words["word"].to_numpy(), vocab_counts, n_known + 2, totals
    )
    if len(frequent_words) == n_known:
        return vocabulary, None
    rare_words = with_row_number(
        counts.filter(is_known & ~is_frequent), [], ["word"], "token"
    )
    return vocabulary, materialize_as_parquet(
        rare_words.withColumn("token", F.col("token") + len(vocab_counts))
    )


def _with_rare_words(
    blocks: DataFrame, rare_words: DataFrame, vocabulary: Broadcast
) -> DataFrame:
    """Join each block to its rare-word ``entries``, looking up each word only once per block."""

    def emit_lookup_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        frequent_vocab = vocabulary.value
        for batch in batches:
            for block in Block.all_in(batch):
                hashes = block.words.term_hashes().view(np.int64)
                unmatched = hashes[
                    find(frequent_vocab.hashes, hashes) == frequent_vocab.unknown
                ]
                columns = [np.full(len(unmatched), block.number), unmatched]
                yield pa.record_batch(columns, ["block", "word"])

    entries = (
        blocks.mapInArrow(emit_lookup_keys, "block bigint, word bigint")
        .join(rare_words, "word")
        .groupBy("block")
        .agg(F.collect_list(F.struct("word", "token", *_MODELS)).alias("entries"))
    )
    return blocks.join(entries, "block", "left")


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for block in Block.all_in(batch):
            words = block.words
            in_target = np.repeat(_target_mask(block), words.lengths)
            counts = _count_by_model(words.codes, in_target, len(words.terms))
            columns = [words.term_hashes().view(np.int64), *counts.T]
            yield pa.record_batch(columns, ["word", "in_target", "in_background"])


def _count_by_model(
    codes: np.ndarray, in_target: np.ndarray, n_codes: int
) -> np.ndarray:
    subsets = (codes[in_target], codes)
    return np.column_stack(
        [np.bincount(subset, minlength=n_codes) for subset in subsets]
    )


def _target_mask(block: Block) -> np.ndarray:
    return block.documents.field("in_target").to_numpy(zero_copy_only=False)
