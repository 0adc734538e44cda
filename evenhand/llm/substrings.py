"""Exact substring deduplication (Lee et al. 2022) using one FM-index per shard.

Querying every shard with every document would be quadratic. Instead, text is partitioned by
content so that identical windows always land in the same shard:

1. A window's anchor is the minimum hash of its shorter word n-grams (Schleimer et al. 2003).
   Adjacent windows with the same anchor form a passage.
2. Anchors are counted over the corpus. A passage whose anchor occurs once has no repeated window.
   To avoid skew, windows with a very frequent anchor are routed individually by their own hash.
3. Each shard indexes its distinct passages and queries the index with every passage in document
   order. Full-window matches with an earlier first occurrence are reported as intervals.

Hashes are used only for routing. Each shard compares the actual words, so the result is exact.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from evenhand.llm.arrays import (
    merge_intervals,
    lengths_to_offsets,
    segment_ids,
    concat_ranges,
    run_offsets,
    mix64,
)
from evenhand.llm.batches import to_list_array, split_batches, iter_sorted_groups
from evenhand.llm.blocks import (
    BLOCK_BYTES,
    Block,
    compute_shard_count,
    store_blocks,
    with_corpus_totals,
)
from evenhand.llm.columns import literal_col
from evenhand.llm.fm_index import FMIndex
from evenhand.llm.words import WHITESPACE_RULE, Words, concat_with_spaces
from evenhand.runtime import new_scratch_path

_PASSAGE_SCHEMA = (
    "text_hash bigint, block bigint, start int, end int, shard bigint, passage binary"
)
_RESULT_SCHEMA = (
    "n_words bigint, n_removed bigint, removed array<struct<start: bigint, end: bigint>>, "
    "kept_text binary"
)


def remove_repeated_passages(
    docs: DataFrame,
    key: str = "doc_id",
    text: str = "text",
    window: int = 20,
    block_bytes: int = BLOCK_BYTES,
    words_per_shard: int = 400_000,
    frequent_anchor: int = 4_096,
) -> DataFrame:
    """Remove every sequence of ``window`` words that also starts earlier in the corpus.

    Earlier means in a document with a smaller key, or at a lower offset in the same document. Words
    are split on ASCII whitespace and compared verbatim. All windows are evaluated against the
    original input.

    Returns one row per document: ``key``, ``n_words``, ``n_removed``, the ``removed`` intervals of
    word indices (zero-based, end exclusive) and ``kept_text``, the remaining words joined by single
    spaces. Null or blank texts have no words, texts shorter than a window lose none, and long texts
    are not truncated. Null keys sort last. Rows with equal keys are ordered by a hash of their
    text, so one row among duplicates keeps its words. Empty input returns no rows, and other
    columns are ignored regardless of their names. The last three arguments only affect task size.
    """
    if window < 1:
        raise ValueError("A window needs at least one word")
    attributes = F.struct(
        literal_col(key).alias("id"), F.xxhash64(literal_col(text)).alias("text_hash")
    )
    path = new_scratch_path(docs.sparkSession, "words")
    blocks = store_blocks(docs, attributes, text, WHITESPACE_RULE, path, block_bytes)
    n_shards = compute_shard_count(blocks, words_per_shard)
    key_field = blocks.schema["documents"].dataType.elementType["id"]

    passages = with_corpus_totals(
        blocks,
        partial(
            _PassageCounts,
            window=window,
            n_shards=n_shards,
            frequent_anchor=frequent_anchor,
        ),
        StructType([key_field, *StructType.fromDDL(_PASSAGE_SCHEMA)]),
        # Anchors need fewer shards because they are far fewer and smaller than passages.
        1 + n_shards // 16,
    )
    repeats = (
        passages.repartition("shard")
        .sortWithinPartitions(
            "shard", F.asc_nulls_last("id"), "text_hash", "block", "start"
        )
        .drop("id", "text_hash")
        .mapInArrow(
            partial(_search_shards, window=window, bytes_at_once=block_bytes),
            "block bigint, start bigint, end bigint",
        )
    )
    results = (
        blocks.groupBy("block")
        .cogroup(repeats.groupBy("block"))
        .applyInArrow(
            _remove_repeats,
            StructType([key_field, *StructType.fromDDL(_RESULT_SCHEMA)]),
        )
    )
    decoded_df = results.withColumn("kept_text", F.col("kept_text").cast("string"))
    return decoded_df.withColumnRenamed("id", key)


class _PassageCounts:
    """Extracts a block's passages and counts the total and distinct passages per anchor."""

    def __init__(
        self, block: Block, window: int, n_shards: int, frequent_anchor: int
    ) -> None:
        self._block, self._window = block, window
        self._n_shards = n_shards
        self._frequent_anchor = frequent_anchor
        words = block.words
        self._hashes = _RollingHashes(words)
        anchor_words = max(1, 2 * window // 5)
        ngram_starts = np.arange(max(len(words.codes) - anchor_words + 1, 0))
        ngram_hashes = self._hashes.of(ngram_starts, ngram_starts + anchor_words)

        window_starts = concat_ranges(
            words.offsets[:-1], np.maximum(words.lengths - window + 1, 0)
        )
        anchor_positions = _sliding_argmin(ngram_hashes, window - anchor_words + 1)[
            window_starts
        ]
        offsets = run_offsets(anchor_positions)
        self._starts = window_starts[offsets[:-1]]
        self._ends = window_starts[offsets[1:] - 1] + window
        # Truncated hashes compress better, and a collision only shuffles an unneeded passage.
        truncated_hashes = (
            ngram_hashes[anchor_positions[offsets[:-1]]] & np.uint64(2**52 - 1)
        ).view(np.int64)
        self.keys, self._anchors = np.unique(truncated_hashes, return_inverse=True)
        _, distinct_indices = np.unique(
            self._hashes.of(self._starts, self._ends), return_index=True
        )
        anchors_to_count = (self._anchors, self._anchors[distinct_indices])
        self.counts = np.column_stack(
            [np.bincount(ids, minlength=len(self.keys)) for ids in anchors_to_count]
        )

    def finish(self, totals: np.ndarray) -> pa.Table:
        """Return the passages to search, each assigned to a shard.

        Passages are deduplicated within the block before the shuffle. The first occurrence is sent
        to be searched; the rest are known repeats and are sent as intervals with a null passage.
        """
        starts, ends, routing_hashes = self._to_send(*totals[self._anchors].T)
        words = self._block.words
        documents = self._block.documents
        doc_order = pc.sort_indices(
            documents, [("id", "ascending"), ("text_hash", "ascending")]
        )
        doc_indices = np.searchsorted(words.offsets, starts, "right") - 1
        order = np.lexsort((starts, np.argsort(doc_order.to_numpy())[doc_indices]))
        starts = starts[order]
        ends = ends[order]
        routing_hashes = routing_hashes[order]

        content, word_starts = concat_with_spaces(words.terms.take(words.codes))
        bounds = zip(word_starts[starts].tolist(), (word_starts[ends] - 1).tolist())
        first_occurrences: dict[bytes, int] = {}
        for row, (start, end) in enumerate(bounds):
            first_occurrences.setdefault(content[start:end], row)
        unique_rows = np.fromiter(
            first_occurrences.values(), np.int64, len(first_occurrences)
        )
        duplicate_starts, duplicate_ends = merge_intervals(
            np.delete(starts, unique_rows), np.delete(ends, unique_rows)
        )

        starts = np.append(starts[unique_rows], duplicate_starts)
        ends = np.append(ends[unique_rows], duplicate_ends)
        routing_hashes = np.append(
            routing_hashes[unique_rows], duplicate_starts + self._block.number
        ).view(np.uint64)
        source_docs = documents.take(
            np.searchsorted(words.offsets, starts, "right") - 1
        )
        return pa.table(
            {
                "id": source_docs.field("id"),
                "text_hash": source_docs.field("text_hash"),
                "block": np.full(len(starts), self._block.number),
                "start": starts.astype(np.int32),
                "end": ends.astype(np.int32),
                "shard": (mix64(routing_hashes) % np.uint64(self._n_shards)).view(
                    np.int64
                ),
                "passage": pa.array(
                    [*first_occurrences, *[None] * len(duplicate_starts)], pa.binary()
                ),
            }
        )

    def _to_send(
        self, n_passages: np.ndarray, n_distinct: np.ndarray
    ) -> list[np.ndarray]:
        """Return starts, ends and routing hashes, given corpus counts for each passage's anchor."""
        is_skewed = n_distinct > self._frequent_anchor
        send_whole = (n_passages > 1) & ~is_skewed
        n_windows = (self._ends - self._starts)[is_skewed] - self._window + 1
        window_starts = concat_ranges(self._starts[is_skewed], n_windows)
        window_hashes = self._hashes.of(
            window_starts, window_starts + self._window
        ).view(np.int64)
        return [
            np.append(self._starts[send_whole], window_starts),
            np.append(self._ends[send_whole], window_starts + self._window),
            np.append(self.keys[self._anchors[send_whole]], window_hashes),
        ]


class _RollingHashes:
    """Position-independent polynomial hashes of arbitrary word ranges in a block."""

    _BASE = 0x9E3779B97F4A7C15

    def __init__(self, words: Words) -> None:
        size = len(words.codes)
        powers = np.cumprod(np.full(size, self._BASE, np.uint64))
        self._inverses = np.cumprod(
            np.full(size, pow(self._BASE, -1, 2**64), np.uint64)
        )
        self._prefixes = np.pad(
            np.cumsum(words.term_hashes()[words.codes] * powers), (1, 0)
        )

    def of(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mix64(
            (self._prefixes[ends] - self._prefixes[starts]) * self._inverses[starts]
        )


def _sliding_argmin(values: np.ndarray, width: int) -> np.ndarray:
    """Return the index of the first minimum in each window of ``width``, using window doubling."""
    indices, current_width = np.arange(len(values)), 1
    while current_width < width:
        step = min(current_width, width - current_width)
        right_is_smaller = values[step:] < values[:-step]
        indices = indices[:-step] + right_is_smaller * (
            indices[step:] - indices[:-step]
        )
        values = np.minimum(values[step:], values[:-step])
        current_width = current_width + step
    return indices


class _ShardIndex:
    """FM-index over the distinct passages a shard has received, in arrival order.

    Duplicates are not indexed, so its size is bounded regardless of how often a passage repeats.
    """

    def __init__(self, window: int) -> None:
        self._window = window
        self._passages = pa.array([], pa.binary())
        self._words = self._index = None

    def repeats(self, batch: pa.RecordBatch) -> pa.RecordBatch:
        """Index a batch of passages and return the intervals covered by previously seen windows."""
        n_indexed = len(self._passages)
        encoded = pa.concat_arrays(
            [self._passages, batch["passage"]]
        ).dictionary_encode()
        passage_ids = encoded.indices.to_numpy()
        is_new = (np.diff(np.maximum.accumulate(passage_ids), prepend=-1) > 0)[
            n_indexed:
        ]
        passage_ids = passage_ids[n_indexed:]
        if is_new.any():
            self._passages = encoded.dictionary
            self._words = Words.of(self._passages, WHITESPACE_RULE)
            self._index = FMIndex(self._words.codes, self._words.offsets, self._window)

        lengths = self._words.lengths[passage_ids]
        positions = concat_ranges(self._words.offsets[passage_ids], lengths)
        offsets = lengths_to_offsets(lengths)
        match_lengths, first_positions = self._index.matching_statistics(
            self._words.codes[positions], offsets, least=1 + is_new
        )
        is_first = np.repeat(is_new, lengths) & (first_positions == positions)
        repeat_starts = np.flatnonzero((match_lengths >= self._window) & ~is_first)
        starts, ends = merge_intervals(repeat_starts, repeat_starts + self._window)
        rows = segment_ids(lengths)[starts]
        shifts = (batch["start"].to_numpy() - offsets[:-1])[rows]
        return _to_interval_batch(
            batch["block"].take(rows), starts + shifts, ends + shifts
        )


def _search_shards(
    batches: Iterator[pa.RecordBatch], window: int, bytes_at_once: int
) -> Iterator[pa.RecordBatch]:
    for _, shard_batches in iter_sorted_groups(batches, "shard"):
        shard_index, buffer = _ShardIndex(window), []
        for batch in split_batches(shard_batches, "passage", bytes_at_once):
            duplicates = batch.filter(batch["passage"].is_null())
            yield _to_interval_batch(
                duplicates["block"], duplicates["start"], duplicates["end"]
            )
            if len(duplicates) < len(batch):
                buffer.append(batch.drop_null())
            if sum(chunk["passage"].nbytes for chunk in buffer) > 2 * bytes_at_once:
                yield shard_index.repeats(pa.concat_batches(buffer))
                buffer = []
        if buffer:
            yield shard_index.repeats(pa.concat_batches(buffer))


def _to_interval_batch(*columns) -> pa.RecordBatch:
    return pa.record_batch(
        [pa.array(c, pa.int64()) for c in columns], ["block", "start", "end"]
    )


def _remove_repeats(stored: pa.Table, repeats: pa.Table) -> pa.Table:
    [block] = Block.all_in(stored)
    words = block.words
    starts, ends = merge_intervals(
        repeats["start"].to_numpy(), repeats["end"].to_numpy()
    )
    kept_positions = np.delete(
        np.arange(len(words.codes)), concat_ranges(starts, ends - starts)
    )
    kept_offsets, interval_offsets = (
        np.searchsorted(positions, words.offsets)
        for positions in (kept_positions, starts)
    )
    shifts = np.repeat(words.offsets[:-1], np.diff(interval_offsets))
    removed = pa.StructArray.from_arrays(
        [starts - shifts, ends - shifts], ["start", "end"]
    )
    return pa.table(
        {
            "id": block.documents.field("id"),
            "n_words": words.lengths,
            "n_removed": words.lengths - np.diff(kept_offsets),
            "removed": to_list_array(interval_offsets, removed),
            "kept_text": words.joined(kept_positions, kept_offsets).cast(pa.binary()),
        }
    )
