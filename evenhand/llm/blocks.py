"""Store a corpus as blocks of words, and join corpus-wide totals back to each block.

One row per word would make shuffles many times larger than the text. Instead, a few megabytes of
documents form one compressed row, and each block sends each shard one packed row of that shard's
keys. Keys are deduplicated within a block. A shard reads its requests twice, first to aggregate and
then to respond, so it holds only its distinct keys in memory, however many blocks request them.

The shard count grows with the corpus, and a block writing to a million shards would degrade to one
row per key. Above ``MAX_FAN_OUT`` shards, keys are therefore routed over multiple hops, as in a
butterfly all-reduce (Zhao and Canny 2014): a relay partially aggregates one key partition from a
subset of senders, requests the totals from the next hop, and forwards the responses to the senders.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace
from functools import partial
from itertools import pairwise
from math import ceil, log
from typing import Protocol

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructField, StructType

from evenhand.llm.arrays import (
    lengths_to_offsets,
    pack,
    run_offsets,
    mix64,
    segment_sums,
    unpack,
)
from evenhand.llm.batches import to_list_array, split_batches, iter_sorted_groups
from evenhand.llm.columns import text_or_empty
from evenhand.llm.words import Words, pack_terms, unpack_terms
from evenhand.runtime import ship_library

BLOCK_BYTES = 4 * 2**20
MAX_FAN_OUT = 512
_REQUEST_SCHEMA = "shard bigint, sender bigint, keys binary, counts binary"
_RESPONSE_SCHEMA = "shard bigint, sender bigint, totals binary"


@dataclass(frozen=True)
class Block:
    """A batch of documents, with an attribute struct and the words of each.

    ``entries`` holds the structs of the ``entries`` column, if one was joined to the stored block.
    """

    number: int
    documents: pa.StructArray
    words: Words
    entries: pa.StructArray | None = None

    @classmethod
    def all_in(cls, rows: pa.RecordBatch | pa.Table) -> Iterator["Block"]:
        """Deserialize stored blocks one at a time."""
        for i in range(len(rows)):
            terms, codes = (rows[name][i].as_py() for name in ("terms", "content"))
            offsets = lengths_to_offsets(rows["lengths"][i].values.to_numpy())
            words = Words(unpack_terms(terms), unpack(codes), offsets)
            entries = (
                rows["entries"][i].values if "entries" in rows.column_names else None
            )
            yield cls(
                rows["block"][i].as_py(), rows["documents"][i].values, words, entries
            )


class BlockCounts(Protocol):
    """Per-block counts: sorted distinct ``keys`` below 2**63, and one ``counts`` row per key."""

    keys: np.ndarray
    counts: np.ndarray

    def finish(self, totals: np.ndarray) -> pa.Table:
        """Compute the block's result from the corpus-wide totals of its keys."""


def store_blocks(
    docs: DataFrame,
    attributes: Column,
    text: str,
    rule: bytes,
    path: str,
    block_bytes: int = BLOCK_BYTES,
    encode_words: Callable[[Words], np.ndarray] = lambda words: words.codes,
) -> DataFrame:
    """Write a corpus as blocks to a new Parquet directory and read them back.

    A block holds whole texts totalling at most ``block_bytes``, or one oversized text, in the same
    order as their ``attributes``. ``encode_words`` maps the block's words to integer codes.
    """
    ship_library(docs.sparkSession)
    rows = docs.select(attributes.alias("document"), text_or_empty(text).alias("text"))
    schema = StructType(
        [StructField("documents", ArrayType(rows.schema["document"].dataType))]
        + StructType.fromDDL(
            "lengths array<bigint>, terms binary, content binary"
        ).fields
    )

    def pack_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, "text", block_bytes):
            words = Words.of(batch["text"], rule)
            offsets = [0, len(batch)]
            columns = [
                to_list_array(offsets, batch["document"]),
                to_list_array(offsets, words.lengths),
            ]
            columns += [[pack_terms(words.terms)], [pack(encode_words(words))]]
            yield pa.record_batch(columns, schema.names)

    blocks = rows.mapInArrow(pack_blocks, schema).withColumn(
        "block", F.monotonically_increasing_id()
    )
    # Rows are megabytes in size, so Parquet must check page and row group sizes after every row.
    parquet_options = {
        "parquet.block.size": 8 * BLOCK_BYTES,
        "parquet.page.size.row.check.min": 1,
        "parquet.page.size.row.check.max": 1,
    }
    blocks.write.options(**parquet_options).parquet(path)
    return docs.sparkSession.read.schema(blocks.schema).parquet(path)


def compute_shard_count(blocks: DataFrame, words_per_shard: int) -> int:
    """Return the shard count needed for at most ``words_per_shard`` corpus words per shard."""
    block_size = F.aggregate(
        "lengths", F.size("lengths").cast("bigint"), lambda acc, x: acc + x
    )
    return 1 + (blocks.select(F.sum(block_size)).first()[0] or 0) // words_per_shard


def with_corpus_totals(
    blocks: DataFrame,
    count_fn: Callable[[Block], BlockCounts],
    schema: StructType | str,
    n_shards: int,
) -> DataFrame:
    """Aggregate per-block counts over the corpus, then finalize each block with the totals."""
    hop = _Hop.first(n_shards)

    def build_requests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in Block.all_in(batch):
                local = count_fn(block)
                if len(local.keys):
                    yield hop.requests(block.number, local.keys, local.counts)

    def finalize(block_rows: pa.Table, responses: pa.Table) -> pa.Table:
        [local] = map(count_fn, Block.all_in(block_rows))
        return local.finish(
            hop.totals(local.keys, responses) if len(responses) else local.counts
        )

    responses_df = _resolve_requests(
        blocks.mapInArrow(build_requests, _REQUEST_SCHEMA), hop
    )
    return (
        blocks.groupBy("block")
        .cogroup(responses_df.groupBy("sender"))
        .applyInArrow(finalize, schema)
    )


@dataclass(frozen=True)
class _Hop:
    """A shuffle step that routes each key to the range of ``span`` shards containing its target."""

    n_shards: int
    fan_out: int
    span: int

    @classmethod
    def first(cls, n_shards: int) -> "_Hop":
        """Plan the fewest equal fan-out hops covering at least ``n_shards``; return the first."""
        n_hops = max(ceil(log(n_shards, MAX_FAN_OUT)), 1)
        fan_out = ceil(n_shards ** (1 / n_hops))
        return cls(fan_out**n_hops, fan_out, fan_out ** (n_hops - 1))

    def following(self) -> "_Hop":
        return replace(self, span=self.span // self.fan_out)

    def requests(
        self, sender: int, keys: np.ndarray, counts: np.ndarray
    ) -> pa.RecordBatch:
        """Build one packed request per shard range. The sender's hash picks the shard within it."""
        order, range_ids = self._by_run(keys)
        offsets = run_offsets(range_ids)
        groups = [order[start:end] for start, end in pairwise(offsets)]
        shard_offset = int(mix64(np.array([sender], np.uint64))[0]) % self.span
        return pa.record_batch(
            {
                "shard": range_ids[offsets[:-1]] * self.span + shard_offset,
                "sender": np.full(len(groups), sender),
                "keys": [pack(np.diff(keys[group], prepend=0)) for group in groups],
                "counts": [pack(counts[group]) for group in groups],
            }
        )

    def totals(self, keys: np.ndarray, responses: pa.Table) -> np.ndarray:
        """Decode the responses to a sender's requests into one row of totals per key."""
        chunks = map(unpack, responses.sort_by("shard")["totals"].to_pylist())
        received = np.concatenate(list(chunks)).reshape(len(keys), -1)
        totals = np.empty(received.shape, np.int64)
        totals[self._by_run(keys)[0]] = received
        return totals

    def _by_run(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        range_ids = (
            mix64(keys.view(np.uint64))
            % np.uint64(self.n_shards)
            // np.uint64(self.span)
        )
        order = np.argsort(
            range_ids.astype(np.min_scalar_type(self.n_shards)), kind="stable"
        )
        return order, range_ids[order].astype(np.int64)


def _resolve_requests(requests_df: DataFrame, hop: _Hop) -> DataFrame:
    """Return one response per request: from its shard on the last hop, otherwise via a relay."""
    if hop.span == 1:
        return (
            requests_df.repartition("shard")
            .withColumn("to_answer", F.explode(F.lit([0, 1])))
            .sortWithinPartitions("shard", "to_answer")
            .mapInArrow(_build_responses, _RESPONSE_SCHEMA)
        )
    next_hop = hop.following()

    def relay_requests(requests: pa.Table) -> pa.Table:
        relay_id = requests["shard"][0].as_py()
        totals = _ShardTotals()
        totals.add(requests)
        return pa.table(next_hop.requests(relay_id, totals.keys, totals.counts))

    def relay_responses(requests: pa.Table, responses: pa.Table) -> pa.Table:
        totals = _ShardTotals()
        totals.add(requests)
        totals.counts = next_hop.totals(totals.keys, responses)
        return totals.replies(requests)

    relays = requests_df.groupBy("shard")
    responses_df = _resolve_requests(
        relays.applyInArrow(relay_requests, _REQUEST_SCHEMA), next_hop
    )
    return relays.cogroup(responses_df.groupBy("sender")).applyInArrow(
        relay_responses, _RESPONSE_SCHEMA
    )


def _build_responses(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for _, shard_batches in iter_sorted_groups(batches, "shard"):
        totals = _ShardTotals()
        for is_response_pass, requests in iter_sorted_groups(
            shard_batches, "to_answer"
        ):
            for chunk in split_batches(requests, "keys", BLOCK_BYTES):
                if is_response_pass:
                    yield totals.replies(chunk)
                else:
                    totals.add(chunk)


class _ShardTotals:
    """Aggregated counts for a shard's sorted distinct keys."""

    def __init__(self) -> None:
        self.keys = self.counts = np.zeros(0, np.int64)

    def add(self, requests: pa.RecordBatch | pa.Table) -> None:
        keys = np.concatenate([self.keys, *_decode_keys(requests)])
        new_counts = map(unpack, requests["counts"].to_pylist())
        counts = np.concatenate([self.counts.ravel(), *new_counts])
        order = np.argsort(keys)
        offsets = run_offsets(keys[order])
        self.keys = keys[order[offsets[:-1]]]
        self.counts = segment_sums(counts.reshape(len(keys), -1)[order], offsets)

    def replies(self, requests: pa.RecordBatch | pa.Table) -> pa.RecordBatch | pa.Table:
        key_indices = (
            np.searchsorted(self.keys, keys) for keys in _decode_keys(requests)
        )
        totals = pa.array([pack(self.counts[indices]) for indices in key_indices])
        return requests.select(["shard", "sender"]).append_column("totals", totals)


def _decode_keys(requests: pa.RecordBatch | pa.Table) -> Iterator[np.ndarray]:
    return (np.cumsum(unpack(deltas)) for deltas in requests["keys"].to_pylist())
