"""A two-level index of web captures, modelled on compressed CDXJ clusters.

Captures are sorted by a reversed-host URL key, which keeps a site's pages contiguous, and written
as gzip blocks of lines. A sparse index stores the first key and byte range of each block. A lookup
binary-searches the sparse index and reads only the blocks that may contain its key.

Each task writes one range partition with its own sparse index, so no sparse index grows with the
archive. The ``parts`` table is the partition manifest; it is written last and commits the index.
"""

import gzip
import json
from bisect import bisect_left
from collections.abc import Iterator
from functools import lru_cache, partial
from itertools import islice

import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from evenhand.llm.batches import iter_sorted_groups
from evenhand.llm.files import RangeReader, create_file, unique_file_name
from evenhand.runtime import collect_at_most

MAX_PARTS = 100_000
CAPTURES_PER_PART = 2_000_000
_LOCATION_TYPE = pa.struct(
    {"file": pa.string(), "offset": pa.int64(), "length": pa.int64()}
)
# ``payload_place`` locates the record containing the payload: for a revisit, the original record.
CAPTURE_SCHEMA = pa.schema(
    {
        "key": pa.string(),
        "timestamp": pa.string(),
        "url": pa.string(),
        "place": _LOCATION_TYPE,
        "payload_place": _LOCATION_TYPE,
    }
)
_URL_PREFIX_PATTERN = r"^(?:[a-z][a-z0-9+.-]*://)?(?:[^/?#]*@)?(?:www\.)?"
_HOST_PATH_QUERY_PATTERN = (
    _URL_PREFIX_PATTERN + r"([^/?#:]*)[^/?#]*/?([^?#]*)\??([^#]*)"
)


def url_key(url: Column) -> Column:
    """Build a URL's sort key: ``org,example)/a?x=2`` for ``https://www.Example.org/a?x=2#top``.

    Case, scheme, user info, a leading ``www.``, port, fragment and query parameter order are
    ignored. Any string is accepted, and a null URL is treated as an empty string.
    """
    normalized = F.regexp_replace(
        F.lower(F.coalesce(url, F.lit(""))), r"[\x00-\x20]", "%20"
    )
    host, path, query = (
        F.regexp_extract(normalized, _HOST_PATH_QUERY_PATTERN, group)
        for group in (1, 2, 3)
    )
    sorted_query = F.concat(
        F.lit("?"), F.array_join(F.sort_array(F.split(query, "&")), "&")
    )
    reversed_host = F.array_join(F.reverse(F.split(host, r"\.")), ",")
    return F.concat_ws(
        "", reversed_host, F.lit(")/"), path, F.when(query != "", sorted_query)
    )


def exact_range(url: Column) -> list[Column]:
    """Return the half-open key range that matches only this URL's key."""
    return [url_key(url), F.concat(url_key(url), F.lit("!"))]


def domain_range(url: Column) -> list[Column]:
    """Return the half-open key range covering this URL's host and all its subdomains."""
    host = F.substring_index(url_key(url), ")", 1)
    return [F.concat(host, F.lit(")")), F.concat(host, F.lit("-"))]


def write_index(captures: DataFrame, path: str, block_lines: int) -> None:
    """Sort and index materialized ``CAPTURE_SCHEMA`` rows. A hot key can span many partitions."""
    n_cores = captures.sparkSession.sparkContext.defaultParallelism
    n_parts = min(max(captures.count() // CAPTURES_PER_PART + 1, n_cores), MAX_PARTS)
    sort_cols = ["key", "timestamp", "place"]
    sorted_df = captures.repartitionByRange(n_parts, *sort_cols).sortWithinPartitions(
        *sort_cols
    )
    write_part = partial(_write_part, folder=f"{path}/index", size=block_lines)
    parts = sorted_df.mapInArrow(
        write_part, "first_key string, last_key string, name string"
    )
    parts.write.parquet(f"{path}/parts")


def search_index(ranges: DataFrame, path: str) -> DataFrame:
    """Return the captures in each distinct key range, given as lower and upper bound columns."""
    spark = ranges.sparkSession
    manifest = collect_at_most(
        spark.read.parquet(f"{path}/parts"), MAX_PARTS, "index parts"
    )
    parts = spark.sparkContext.broadcast(sorted(map(tuple, manifest)))
    search = partial(_search, folder=f"{path}/index", parts=parts)
    return (
        ranges.toDF("low", "high")
        .distinct()
        .mapInArrow(
            partial(_route_ranges, parts=parts), "low string, high string, part bigint"
        )
        .repartition("part")
        .sortWithinPartitions("part", "low")
        .mapInArrow(search, from_arrow_schema(CAPTURE_SCHEMA))
    )


def _write_part(
    batches: Iterator[pa.RecordBatch], folder: str, size: int
) -> Iterator[pa.RecordBatch]:
    captures = (row for batch in batches for row in batch.to_pylist())
    block = list(islice(captures, size))
    if not block:
        return
    name = unique_file_name("")
    first_key = block[0]["key"]
    with (
        create_file(folder, f"{name}.cdxj.gz") as data_file,
        create_file(folder, f"{name}.idx") as index_file,
    ):
        while block:
            keys = [capture["key"] for capture in block]
            member = gzip.compress(
                "".join(_format_line(**row) for row in block).encode(), 4, mtime=0
            )
            index_file.write(f"{keys[0]} {data_file.tell()} {len(member)}\n".encode())
            data_file.write(member)
            block = list(islice(captures, size))
    yield pa.record_batch(
        {"first_key": [first_key], "last_key": [keys[-1]], "name": [name]}
    )


def _format_line(key: str, timestamp: str, **fields) -> str:
    return f"{key} {timestamp} {json.dumps(fields)}\n"


def _route_ranges(
    batches: Iterator[pa.RecordBatch], parts: Broadcast
) -> Iterator[pa.RecordBatch]:
    """Emit each key range once for every index partition it overlaps."""
    first_keys, last_keys = ([part[bound] for part in parts.value] for bound in (0, 1))
    for batch in batches:
        row_indices, part_ids = [], []
        for i, (low, high) in enumerate(zip(*batch.to_pydict().values())):
            overlapping = range(
                bisect_left(last_keys, low), bisect_left(first_keys, high)
            )
            row_indices += [i] * len(overlapping)
            part_ids += overlapping
        routed = batch.take(pa.array(row_indices, pa.int64()))
        yield routed.append_column("part", pa.array(part_ids, pa.int64()))


def _search(
    batches: Iterator[pa.RecordBatch], folder: str, parts: Broadcast
) -> Iterator[pa.RecordBatch]:
    with RangeReader(folder) as reader:
        for part_id, part_batches in iter_sorted_groups(batches, "part"):
            part = IndexPart(reader, parts.value[part_id][2])
            ranges = (row for batch in part_batches for row in batch.to_pylist())
            hits = (
                capture
                for row in ranges
                for capture in part.between(row["low"], row["high"])
            )
            while chunk := list(islice(hits, 4096)):
                yield pa.RecordBatch.from_pylist(chunk, CAPTURE_SCHEMA)


class IndexPart:
    """Reader for one index partition.

    Keeps the sparse index and the two most recently used blocks in memory, so ranges should be
    queried in sorted order.
    """

    def __init__(self, files: RangeReader, name: str) -> None:
        self._files, self._name = files, name
        self._directory = _split_lines(files.read(f"{name}.idx"))
        self._block = lru_cache(maxsize=2)(self._read_block)

    def between(self, low: str, high: str) -> Iterator[dict]:
        """Yield the captures with ``low <= key < high``."""
        start, end = (bisect_left(self._directory, [key]) for key in (low, high))
        # Start one block early, since the preceding block may end inside the range.
        for lines in map(self._block, range(max(start - 1, 0), end)):
            for key, ts, fields in lines[
                bisect_left(lines, [low]) : bisect_left(lines, [high])
            ]:
                yield {"key": key, "timestamp": ts, **json.loads(fields)}

    def _read_block(self, block_id: int) -> list[list[str]]:
        _, offset, length = self._directory[block_id]
        member = self._files.read(f"{self._name}.cdxj.gz", int(offset), int(length))
        return _split_lines(gzip.decompress(member))


def _split_lines(content: bytes) -> list[list[str]]:
    return [line.split(" ", 2) for line in content.decode().split("\n")[:-1]]
