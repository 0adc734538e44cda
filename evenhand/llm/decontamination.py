"""Benchmark contamination detection in training documents, using a positional inverted index.

The index is partitioned by document: each stored row holds the postings of a few megabytes of text.
This spreads the posting list of a very frequent word across all rows, and a search never shuffles
postings. The index is built once and can be reused for any later benchmark.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from evenhand.llm.arrays import (
    bounded_slices,
    merge_intervals,
    lengths_to_offsets,
    concat_ranges,
)
from evenhand.llm.blocks import BLOCK_BYTES, store_blocks
from evenhand.llm.columns import with_row_identity, literal_col, text_or_empty
from evenhand.llm.postings import Postings, posting_gaps
from evenhand.llm.words import LOWERCASE_ALPHANUMERIC_RULE, Words
from evenhand.operators.lookup import Lookup
from evenhand.runtime import materialize_with_size, new_scratch_path, ship_library

QUERY_BYTES = 4 * 2**20
_MATCHES_PER_BATCH = 2**19


@dataclass(frozen=True)
class PositionalIndex:
    """A persisted positional inverted index of a corpus.

    Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z lowercased.
    """

    blocks: DataFrame

    @classmethod
    def build(
        cls,
        docs: DataFrame,
        key: str = "doc_id",
        text: str = "text",
        path: str | None = None,
        block_bytes: int = BLOCK_BYTES,
    ) -> "PositionalIndex":
        """Index every word of every document in a new directory, by default in shared scratch."""
        path = path or new_scratch_path(docs.sparkSession, "postings")
        attributes = F.struct(literal_col(key))
        rule = LOWERCASE_ALPHANUMERIC_RULE
        return cls(
            store_blocks(docs, attributes, text, rule, path, block_bytes, posting_gaps)
        )

    @classmethod
    def open(cls, spark: SparkSession, path: str) -> "PositionalIndex":
        """Load an existing index from ``path``."""
        return cls(spark.read.parquet(path))

    def contamination(
        self,
        items: DataFrame,
        key: str = "item_id",
        text: str = "text",
        window: int = 10,
        slop: int = 0,
        query_bytes: int = QUERY_BYTES,
    ) -> DataFrame:
        """Search all documents for every sliding window of ``window`` words in the benchmark items.

        A shorter item forms a single window, and an item with null text or no words has none. A
        window must match exactly or, with ``slop``, in order with at most that many intervening
        words. Items are broadcast in chunks of about ``query_bytes``, with one index scan each.

        Returns one row per indexed document: its key, ``n_words``, ``matches`` (zero-based,
        half-open intervals of word positions, each with its ``item``), ``n_hit`` (the number of
        words covered by any match), the sorted distinct ``items`` and ``contaminated``. Null text
        has no words, and long texts are not truncated. Duplicate documents each get a row, while
        items are deduplicated. Keys may be null; items with a null key count as one item. An empty
        index returns no rows, and an empty benchmark produces no matches. Other columns are
        ignored regardless of their names.
        """
        if window < 1 or slop < 0:
            raise ValueError(
                "A window needs at least one word, and slop cannot be negative"
            )
        ship_library(items.sparkSession)
        items, size_bytes = materialize_with_size(
            items.select(
                literal_col(key).alias("item"), text_or_empty(text).alias("text")
            ).distinct()
        )
        schema = StructType.fromDDL(
            "block bigint, place bigint, start bigint, end bigint"
        )
        schema.add(items.schema["item"])
        n_chunks = 1 + size_bytes // query_bytes
        scans = []
        for chunk_id in range(n_chunks):
            chunk = items.filter(
                F.pmod(F.xxhash64("item", "text"), n_chunks) == chunk_id
            )
            windows = items.sparkSession.sparkContext.broadcast(
                _Windows.of(chunk.toArrow(), window)
            )
            search = partial(_search_blocks, windows=windows, slop=slop)
            scans.append(self.blocks.drop("documents").mapInArrow(search, schema))

        sorted_matches = F.sort_array(
            F.collect_list(F.struct("start", "end", "item"))
        ).alias("all")
        doc_matches = (
            reduce(DataFrame.union, scans).groupBy("block", "place").agg(sorted_matches)
        )
        documents = self.blocks.select(
            "block",
            F.posexplode(F.arrays_zip("documents", "lengths")).alias("place", "own"),
        )
        matches = F.coalesce("all", F.array())
        return documents.join(doc_matches, ["block", "place"], "left").select(
            "own.documents.*",
            F.col("own.lengths").alias("n_words"),
            matches.alias("matches"),
            _count_covered_words(matches).alias("n_hit"),
            F.sort_array(F.array_distinct(matches["item"])).alias("items"),
            F.isnotnull("all").alias("contaminated"),
        )


def drop_contaminated(
    docs: DataFrame,
    items: DataFrame,
    key: str = "doc_id",
    text: str = "text",
    **options: int,
) -> DataFrame:
    """Drop rows that contain a window of any benchmark item, preserving all columns.

    ``items`` has the columns ``item_id`` and ``text``; see :meth:`PositionalIndex.contamination`.
    Rows with duplicate or null keys are still checked independently, each on its own text.
    """
    rows = with_row_identity(docs, key, text)
    report = PositionalIndex.build(rows, "identity", "text").contamination(
        items, **options
    )
    lookup = Lookup.of(
        report.filter("contaminated").select("identity", "contaminated").distinct()
    )
    flagged_rows = lookup.join(rows.drop("text"), ["identity"], "left")
    return flagged_rows.filter(F.isnull("contaminated")).select("row.*")


def _count_covered_words(matches: Column) -> Column:
    """Return the size of the union of the match intervals, which must be sorted by start."""

    def merge(acc, match):
        max_end = F.greatest(acc.reach, match.end)
        covered = acc.covered + max_end - F.greatest(acc.reach, match.start)
        return F.struct(covered.alias("covered"), max_end.alias("reach"))

    return F.aggregate(
        matches, F.expr("struct(0L AS covered, 0L AS reach)"), merge
    ).covered


@dataclass(frozen=True)
class _Phrases:
    """Distinct windows of one length as rows of term IDs, and the items that contain each."""

    codes: np.ndarray
    holder_offsets: np.ndarray
    holders: np.ndarray


@dataclass(frozen=True)
class _Windows:
    """The sliding windows of a chunk of benchmark items, grouped by length."""

    keys: pa.Array
    terms: pa.Array
    groups: list[_Phrases]

    @classmethod
    def of(cls, items: pa.Table, window: int) -> "_Windows":
        words = Words.of(items["text"].combine_chunks(), LOWERCASE_ALPHANUMERIC_RULE)
        widths = np.minimum(words.lengths, window)
        groups = []
        for width in np.unique(widths[widths > 0]):
            rows = np.flatnonzero(widths == width)
            n_windows = words.lengths[rows] - width + 1
            all_windows = np.lib.stride_tricks.sliding_window_view(words.codes, width)
            windows = all_windows[concat_ranges(words.offsets[rows], n_windows)]
            codes, phrase_ids = np.unique(windows, axis=0, return_inverse=True)
            pairs = np.unique(phrase_ids.ravel() << 32 | np.repeat(rows, n_windows))
            phrase_ids, item_indices = np.divmod(pairs, 2**32)
            groups.append(
                _Phrases(
                    codes, lengths_to_offsets(np.bincount(phrase_ids)), item_indices
                )
            )
        return cls(items["item"].combine_chunks(), words.terms, groups)

    def matches(self, postings: Postings, slop: int) -> tuple[np.ndarray, ...]:
        """Return the item index, start and end of each match, merging overlaps per item."""
        local_term_ids = postings.numbers_of(self.terms)
        # Pack the item index into the high bits of each position so one merge handles all items.
        merged = np.zeros((2, 0), np.int64)
        for group in self.groups:
            for phrase_ids, *bounds in postings.search(
                local_term_ids[group.codes], slop
            ):
                item_offsets = group.holder_offsets[phrase_ids]
                n_items = group.holder_offsets[phrase_ids + 1] - item_offsets
                for batch in bounded_slices(n_items, _MATCHES_PER_BATCH):
                    items = group.holders[
                        concat_ranges(item_offsets[batch], n_items[batch])
                    ]
                    packed = [
                        items << 32 | np.repeat(b[batch], n_items[batch])
                        for b in bounds
                    ]
                    merged = np.array(merge_intervals(*np.hstack([merged, packed])))
        return merged[0] >> 32, *(merged & (2**32 - 1))


def _search_blocks(
    batches: Iterator[pa.RecordBatch], windows: Broadcast, slop: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for block, lengths, terms, gaps in zip(
            *batch.select(["block", "lengths", "terms", "content"]).columns
        ):
            postings = Postings.unpacked(
                terms.as_py(), gaps.as_py(), lengths.values.to_numpy()
            )
            items, starts, ends = windows.value.matches(postings, slop)
            doc_indices = postings.text_at(starts)
            yield pa.record_batch(
                {
                    "block": np.full(len(doc_indices), block.as_py()),
                    "place": doc_indices,
                    "start": starts - postings.text_offsets[doc_indices],
                    "end": ends - postings.text_offsets[doc_indices],
                    "item": windows.value.keys.take(items),
                }
            )
