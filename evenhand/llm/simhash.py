"""Near-duplicate document detection using SimHash (Charikar 2002) and a Gray-order index.

Fingerprints are deduplicated first, so any number of exact duplicates becomes one entry. Similar
fingerprints must agree on some blocks of bits (Manku et al. 2007), which serve as bucket keys. Each
bucket is sorted by Gray rank and split into pages of bounded size. Pages are the top-level index
nodes: two pages are compared only if their common bits are within the Hamming distance threshold.
"""

from collections.abc import Iterator
from functools import partial
from itertools import combinations, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from evenhand.llm.arrays import segment_ids, concat_ranges, run_offsets
from evenhand.llm.batches import (
    to_list_array,
    split_batches,
    value_sizes,
    with_computed_columns,
)
from evenhand.llm.columns import with_row_identity, literal_col, text_or_empty
from evenhand.llm.components import Forest, assign_component_ids
from evenhand.llm.gray_index import GrayIndex, gray_rank
from evenhand.llm.words import (
    LOWERCASE_WHITESPACE_RULE,
    concat_with_spaces,
    split_words,
)
from evenhand.operators.lookup import Lookup
from evenhand.runtime import materialize

SEED = 42
_SHINGLES_PER_BATCH = 2**17
_ENTRIES_PER_BATCH = 2**16
_BYTE_TO_BITS = (np.arange(256)[:, None] >> np.arange(8) & 1).astype(float)


def with_fingerprints(
    docs: DataFrame, text: str = "text", shingle_words: int = 4
) -> DataFrame:
    """Add the 64-bit ``fingerprint``: the bits set in over half of the text's shingle hashes.

    Text is split on ASCII whitespace and A-Z is lowercased. A shingle is ``shingle_words`` words
    joined by spaces, or all words of a shorter text, and is weighted by its frequency. Its hash is
    XXH64 with seed 42. Tied bits are 0, and a null or blank text has fingerprint 0.
    """
    compute = partial(_compute_fingerprints, shingle_words=shingle_words)
    return with_computed_columns(
        docs, text_or_empty(text), compute, "fingerprint bigint"
    )


def find_near_duplicate_groups(
    docs: DataFrame,
    key: str = "doc_id",
    text: str = "text",
    shingle_words: int = 4,
    max_distance: int = 4,
    page_size: int = 4096,
) -> DataFrame:
    """Return one row per document with ``key``, ``fingerprint`` and ``component_id``.

    Fingerprints within Hamming distance ``max_distance`` are connected, with no false negatives.
    The component id is the smallest key in the connected component, including the row's own. Null
    and blank texts share fingerprint 0 and are matched normally; long texts are not truncated.
    Duplicate rows are preserved. A null key belongs to its group but is never chosen as the id, so
    a group with only null keys has a null id. Empty input returns no rows, and other columns are
    ignored regardless of their names.
    """
    if not 0 <= max_distance < 64:
        raise ValueError("The distance must be from 0 to 63 bits")
    rows = docs.select(literal_col(key).alias("id"), literal_col(text).alias("text"))
    hashed = with_fingerprints(rows, "text", shingle_words)
    fingerprints = materialize(hashed.select("id", F.col("fingerprint").alias("node")))
    nodes = materialize(
        fingerprints.groupBy("node").agg(
            F.min("id").alias("first_id"), F.count("*").alias("n_rows")
        )
    )
    components = assign_component_ids(
        nodes, find_fingerprint_edges(nodes, max_distance, page_size)
    )
    duplicate_groups = (
        nodes.filter("n_rows > 1")
        .join(components, "node", "full")
        .select("node", F.coalesce("component_id", "first_id").alias("component_id"))
    )
    labelled_df = Lookup.of(duplicate_groups).join(fingerprints, ["node"], "left")
    return labelled_df.select("id", "node", F.coalesce("component_id", "id")).toDF(
        key, "fingerprint", "component_id"
    )


def drop_near_duplicates(
    docs: DataFrame, key: str = "doc_id", text: str = "text", **settings: int
) -> DataFrame:
    """Keep one row, with all its columns, per group from :func:`find_near_duplicate_groups`.

    The row with the smallest key is kept, with null keys sorted last. Ties are broken by a hash of
    the text. Among rows with the same key and text, an arbitrary one is kept.
    """
    rows = with_row_identity(docs, key, text)
    duplicate_lookup = Lookup.of(
        find_near_duplicate_groups(rows, "identity", "text", **settings)
        .groupBy(
            "identity", (F.col("identity") == F.col("component_id")).alias("stays")
        )
        .count()
        .filter("NOT stays OR count > 1")
    )
    flagged_df = duplicate_lookup.join(rows.drop("text"), ["identity"], "left")
    deduplicated_df = flagged_df.filter(F.isnull("stays"))
    if not duplicate_lookup.table.filter("stays").isEmpty():
        deduplicated_df = deduplicated_df.union(
            flagged_df.filter("stays").dropDuplicates(["identity"])
        )
    return deduplicated_df.select("row.*")


def find_fingerprint_edges(
    nodes: DataFrame, max_distance: int, page_size: int
) -> DataFrame:
    """Return edges (``node``, ``other``) connecting distinct fingerprints within ``max_distance``.

    Each task returns a spanning forest of the edges it finds, never all pairs of a dense group.
    """
    masks = bucket_masks(max_distance, nodes.count(), page_size)
    entries = (
        nodes.select(
            "node", F.posexplode(F.lit(masks.view(np.int64))).alias("table", "mask")
        )
        .select(
            F.xxhash64("table", F.col("node").bitwiseAND(F.col("mask"))).alias(
                "bucket"
            ),
            gray_rank(F.col("node")).alias("rank"),
        )
        .repartitionByRange("bucket", "rank")
        .sortWithinPartitions("bucket", "rank")
    )
    pages = materialize(
        entries.mapInArrow(
            partial(_split_into_pages, page_size=page_size),
            "bucket bigint, ones bigint, zeros bigint, members array<bigint>, is_part boolean",
        ).withColumn("page", F.monotonically_increasing_id())
    )
    within_pages = pages.filter(F.size("members") > 1).select(
        "members", F.lit(None).cast("array<bigint>").alias("visitors")
    )
    return within_pages.union(
        _candidate_page_pairs(pages.filter("is_part"), max_distance)
    ).mapInArrow(
        partial(_search_pages, max_distance=max_distance), "node bigint, other bigint"
    )


def bucket_masks(max_distance: int, n_entries: int, page_size: int) -> np.ndarray:
    """Return bit masks such that two fingerprints within ``max_distance`` agree on at least one.

    Out of ``max_distance + k`` blocks, at least ``k`` must match. Larger inputs use a larger ``k``,
    which gives more masks but smaller buckets without changing the matches found.
    """
    for n_matching in range(1, min(3, 64 - max_distance) + 1):
        n_blocks = max_distance + n_matching
        if n_entries <= page_size * 2 ** (64 * n_matching / n_blocks):
            break
    boundaries = [64 * block // n_blocks for block in range(n_blocks + 1)]
    block_masks = [2**end - 2**start for start, end in pairwise(boundaries)]
    return np.array(
        [sum(subset) for subset in combinations(block_masks, n_matching)], np.uint64
    )


def _candidate_page_pairs(pages: DataFrame, max_distance: int) -> DataFrame:
    """Return the members of same-bucket page pairs whose common bits do not rule out a match."""
    summaries = pages.select("bucket", "page", "ones", "zeros")
    other_summaries = summaries.toDF(
        "bucket", "other_page", "other_ones", "other_zeros"
    )
    min_distance = F.expr("bit_count(ones & other_zeros | zeros & other_ones)")
    page_members = pages.select("page", "members")
    return (
        summaries.join(other_summaries, "bucket")
        .filter((F.col("page") < F.col("other_page")) & (min_distance <= max_distance))
        .join(page_members, "page")
        .join(page_members.toDF("other_page", "visitors"), "other_page")
        .repartition("page", "other_page")
        .select("members", "visitors")
    )


def _compute_fingerprints(texts: pa.Array, shingle_words: int) -> np.ndarray:
    words, offsets = split_words(texts, LOWERCASE_WHITESPACE_RULE)
    content, word_starts = concat_with_spaces(words)
    n_words = np.diff(offsets)
    widths = np.minimum(n_words, shingle_words)
    n_shingles = np.where(n_words > 0, n_words - widths + 1, 0)
    shingle_starts = concat_ranges(offsets[:-1], n_shingles)
    shingle_text_ids = segment_ids(n_shingles)

    bit_counts = np.zeros((len(texts), 8, 8))
    for batch_start in range(0, len(shingle_starts), _SHINGLES_PER_BATCH):
        batch_slice = slice(batch_start, batch_start + _SHINGLES_PER_BATCH)
        starts = shingle_starts[batch_slice]
        text_ids = shingle_text_ids[batch_slice]
        bounds = zip(
            word_starts[starts].tolist(),
            (word_starts[starts + widths[text_ids]] - 1).tolist(),
        )
        hashes = np.array(
            [xxh64_intdigest(content[a:b], SEED) for a, b in bounds], "<u8"
        )
        bin_offsets = 256 * (text_ids - text_ids[0])
        n_texts = text_ids[-1] - text_ids[0] + 1
        for byte_index, byte_values in enumerate(
            hashes.view(np.uint8).reshape(-1, 8).T
        ):
            histogram = np.bincount(
                bin_offsets + byte_values, minlength=256 * n_texts
            ).reshape(-1, 256)
            bit_counts[text_ids[0] : text_ids[-1] + 1, byte_index] += (
                histogram @ _BYTE_TO_BITS
            )
    majority = 2 * bit_counts.reshape(-1, 64) > n_shingles[:, None]
    return np.packbits(majority, axis=1, bitorder="little").view("<i8").ravel()


def _split_into_pages(
    batches: Iterator[pa.RecordBatch], page_size: int
) -> Iterator[pa.RecordBatch]:
    """Split sorted entries into pages. ``is_part`` marks those whose bucket may have more pages."""
    for batch in batches:
        buckets = batch["bucket"].to_numpy()
        ranks = batch["rank"].to_numpy().view(np.uint64)
        members = (ranks ^ (ranks >> 1)).view(np.int64)
        bucket_sizes = np.diff(run_offsets(buckets))
        offsets = run_offsets(buckets, concat_ranges(0, bucket_sizes) // page_size)
        page_starts = offsets[:-1]
        at_batch_boundary = np.isin(buckets[page_starts], buckets[[0, -1]])
        is_part = at_batch_boundary | (
            np.repeat(bucket_sizes, bucket_sizes)[page_starts] > page_size
        )
        pages = {
            "bucket": buckets[page_starts],
            "ones": np.bitwise_and.reduceat(members, page_starts),
            "zeros": np.bitwise_and.reduceat(~members, page_starts),
            "members": to_list_array(offsets, members),
            "is_part": is_part,
        }
        yield pa.record_batch(pages).filter(is_part | (np.diff(offsets) > 1))


def _search_pages(
    batches: Iterator[pa.RecordBatch], max_distance: int
) -> Iterator[pa.RecordBatch]:
    """Query each page with its ``visitors`` fingerprints, or its own members if there are none."""
    for batch in split_batches(batches, "members", _ENTRIES_PER_BATCH):
        page_sizes = value_sizes(batch["members"])
        n_probes = value_sizes(batch["visitors"])
        members, probes = (
            batch[name].flatten().to_numpy() for name in ("members", "visitors")
        )
        nodes = np.concatenate([members, probes])
        page_ids = np.concatenate([segment_ids(page_sizes), segment_ids(n_probes)])
        node_ids = np.arange(len(nodes))
        query_node_ids = node_ids[
            (node_ids >= len(members)) | (n_probes[page_ids] == 0)
        ]
        # Compare each member only with later members so that each pair is found once.
        starts = np.where(query_node_ids < len(members), query_node_ids + 1, 0)

        index = GrayIndex(members.view(np.uint64), page_sizes)
        forest = Forest(len(nodes))
        queries = nodes[query_node_ids].view(np.uint64)
        for query_indices, match_ids in index.search(
            queries, page_ids[query_node_ids], starts, max_distance
        ):
            forest.link(query_node_ids[query_indices], match_ids)
        is_non_root = forest.roots != node_ids
        yield pa.record_batch(
            {"node": nodes[is_non_root], "other": nodes[forest.roots[is_non_root]]}
        )
