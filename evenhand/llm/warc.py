"""Write and index WARC files, and read pages back through a capture index."""

import re
import zlib
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from datetime import datetime, timezone
from functools import lru_cache, partial
from itertools import islice

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from evenhand.llm import capture_index, warc_records
from evenhand.llm.columns import literal_col, text_or_empty
from evenhand.llm.files import (
    READ_CHUNK_BYTES,
    RangeReader,
    create_file,
    open_file,
    unique_file_name,
)
from evenhand.operators.lookup import Lookup
from evenhand.runtime import materialize, materialize_as_parquet, ship_library
from evenhand.sources.folders import Folder

_WRITE_RESULT_SCHEMA = pa.schema(
    {
        "url": pa.string(),
        "date": pa.string(),
        "place": capture_index.CAPTURE_SCHEMA.field("place").type,
        "shared_record": pa.string(),
        "is_response": pa.bool_(),
    }
)
_RECORD_SCHEMA = pa.schema(
    {
        "page_id": pa.int64(),
        "url": pa.string(),
        "record_type": pa.string(),
        "refers_to": pa.int64(),
        "payload_digest": pa.string(),
        "payload": pa.binary(),
    }
)
_BATCH_ROWS, _BATCH_BYTES = 4096, 4 * 2**20
_TASK_BYTES = 2**26
_ORIGINALS_CACHE_SIZE = 16


@dataclass(frozen=True)
class Archive:
    """WARC files under ``files``, indexed at ``path``. Both must be accessible to all executors."""

    path: str
    files: str

    @classmethod
    def open(
        cls, spark: SparkSession, path: str, files: str | None = None
    ) -> "Archive":
        """Open an existing archive, or an existing index of the ``files`` directory."""
        return cls(
            *(Folder(spark, uri).address() for uri in (path, files or f"{path}/warc"))
        )

    @classmethod
    def index(
        cls, spark: SparkSession, files: str, path: str, block_lines: int = 1024
    ) -> "Archive":
        """Index the responses and revisits of all ``.warc.gz`` files under a directory, in place.

        The files are not modified and may come from any crawler that compresses each record
        separately. A revisit resolves to the first response with the same payload digest.
        Duplicate captures are kept, a missing URL is null, and a directory with no matching files
        produces an empty index. A corrupt file raises an error that includes its name.
        """
        archive = cls._new(spark, path, files)
        files_df = spark.read.load(
            files, "binaryFile", pathGlobFilter="*.warc.gz", recursiveFileLookup=True
        )
        names_df = files_df.select(
            F.substr("path", F.lit(len(archive.files) + 2)).alias("name")
        )
        scan_files = partial(_scan_files, folder=archive.files)
        archive._write_index(
            names_df.mapInArrow(scan_files, from_arrow_schema(_WRITE_RESULT_SCHEMA)),
            block_lines,
        )
        return archive

    @classmethod
    def write(
        cls,
        pages: DataFrame,
        path: str,
        key: str = "page_id",
        url: str = "url",
        html: str = "html",
        captured_at: datetime | None = None,
        min_revisit_bytes: int = 0,
        file_bytes: int = 2**30,
        block_lines: int = 1024,
    ) -> "Archive":
        """Write one record per row to a new archive, with the UTF-8 encoded HTML as its payload.

        Identical payloads of at least ``min_revisit_bytes`` are deduplicated: the row with the
        smallest integer key becomes a response, and the others become revisits of it. Null keys
        sort last, and ties are broken by URL. Exact duplicate rows produce duplicate records. Null
        HTML is an empty payload, a null URL is recorded as ``about:blank``, and payloads are never
        truncated. An empty DataFrame produces an empty archive. Other columns are ignored,
        regardless of their names.
        """
        archive = cls._new(pages.sparkSession, path)
        capture_time = (captured_at or datetime.now()).astimezone(timezone.utc)
        payloads_df = pages.select(
            literal_col(key).cast("bigint"),
            literal_col(url),
            text_or_empty(html).cast("binary"),
        )
        write_files = partial(
            _write_files,
            folder=archive.files,
            date=f"{capture_time:%Y-%m-%dT%H:%M:%SZ}",
            file_bytes=file_bytes,
        )
        with_originals_df = _with_originals(
            payloads_df.toDF("page_id", "url", "payload"), min_revisit_bytes
        )
        written_df = with_originals_df.mapInArrow(
            write_files, from_arrow_schema(_WRITE_RESULT_SCHEMA)
        )
        archive._write_index(written_df, block_lines)
        return archive

    def lookup(
        self, urls: DataFrame, url: str = "url", whole_domain: bool = False
    ) -> DataFrame:
        """Look up the captures of the given URLs.

        Returns ``key``, ``timestamp``, ``url``, ``place`` and ``payload_place``. URLs are matched
        and deduplicated by :func:`capture_index.url_key`. With ``whole_domain``, each distinct
        host matches all captures on that host and its subdomains.
        """
        ship_library(urls.sparkSession)
        key_range = (
            capture_index.domain_range if whole_domain else capture_index.exact_range
        )
        return capture_index.search_index(
            urls.select(key_range(literal_col(url))), self.path
        )

    def read(self, captures: DataFrame) -> DataFrame:
        """Fetch the records for the given captures with range reads and verify payload digests.

        Returns ``page_id``, ``url``, ``record_type``, ``refers_to``, ``payload_digest`` and
        ``payload``. A revisit gets its original's payload, and its original's page ID as
        ``refers_to``. If the original is in another archive, both are null, as is the digest.
        Payloads are the raw transferred bytes, and a recorded digest is verified only if it is
        Base32 SHA-1. Reads of adjacent records are coalesced, and each task keeps an LRU cache of
        originals.
        """
        ship_library(captures.sparkSession)
        requests_df = materialize(captures.select("url", "place", "payload_place"))
        # Size partitions by the bytes they will fetch, not by the size of these small index rows.
        [n_bytes] = requests_df.select(F.sum("payload_place.length")).first()
        n_cores = captures.sparkSession.sparkContext.defaultParallelism
        chunk_id = F.floor(F.col("place.offset") / READ_CHUNK_BYTES)
        read_records = partial(_read_records, folder=self.files)
        return (
            requests_df.repartition(
                max((n_bytes or 0) // _TASK_BYTES, n_cores), "place.file", chunk_id
            )
            .sortWithinPartitions("place.file", "place.offset")
            .mapInArrow(read_records, from_arrow_schema(_RECORD_SCHEMA))
        )

    @classmethod
    def _new(
        cls, spark: SparkSession, path: str, files: str | None = None
    ) -> "Archive":
        if (Folder(spark, path) / "parts").exists():
            raise FileExistsError(f"There is an archive at {path} already")
        ship_library(spark)
        return cls.open(spark, path, files)

    def _write_index(self, records_df: DataFrame, block_lines: int) -> None:
        records_df = materialize_as_parquet(records_df)
        originals_df = (
            records_df.where("is_response AND shared_record IS NOT NULL")
            .groupBy("shared_record")
            .agg(F.min("place").alias("payload_place"))
        )
        captures_df = (
            Lookup.of(originals_df)
            .join(records_df, ["shared_record"], "left")
            .select(
                capture_index.url_key(F.col("url")).alias("key"),
                F.rpad(F.regexp_replace("date", "[^0-9]", ""), 14, "0").alias(
                    "timestamp"
                ),
                "url",
                "place",
                F.coalesce("payload_place", "place").alias("payload_place"),
            )
        )
        capture_index.write_index(
            materialize_as_parquet(captures_df), self.path, block_lines
        )


def _with_originals(df: DataFrame, min_revisit_bytes: int) -> DataFrame:
    """Add the original page's ID and URL to rows with duplicate payloads.

    Groups by hash rather than by payload, with partial aggregation in each task.
    """
    hashed_df = df.withColumn("content", F.unhex(F.sha2("payload", 256)))
    sort_key = F.struct(F.isnull("page_id").alias("no_id"), "page_id", "url")
    originals_df = (
        hashed_df.where(F.length("payload") >= min_revisit_bytes)
        .groupBy("content")
        .agg(F.min(sort_key).alias("original"), F.count("*").alias("n"))
        .where("n > 1")
        .select("content", "n", "original.page_id", "original.url")
        .toDF("content", "n_sharing", "original_id", "original_url")
    )
    return Lookup.of(originals_df).join(hashed_df, ["content"], "left").drop("content")


def _write_files(
    batches: Iterator[pa.RecordBatch], folder: str, date: str, file_bytes: int
) -> Iterator[pa.RecordBatch]:
    pages = (
        row
        for batch in batches
        for start in range(0, len(batch), 256)
        for row in batch[start : start + 256].to_pylist()
    )

    def write_records() -> Iterator[dict]:
        row = next(pages, None)
        while row:
            name = unique_file_name(".warc.gz")
            with create_file(folder, name) as file:
                offset = file.write(warc_records.build_info_record(name, date))
                while row:
                    page, has_duplicates = (row["page_id"], row["url"]), row[
                        "n_sharing"
                    ] is not None
                    original = (
                        (row["original_id"], row["original_url"])
                        if has_duplicates
                        else page
                    )
                    member, fields = warc_records.build_page_record(
                        page, original, row["payload"], date
                    )
                    payload_record_id = fields.get(
                        "WARC-Refers-To", fields["WARC-Record-ID"]
                    )
                    yield {
                        "url": row["url"],
                        "date": date,
                        "place": (name, offset, len(member)),
                        "shared_record": payload_record_id if has_duplicates else None,
                        "is_response": page == original,
                    }
                    offset += file.write(member)
                    row = next(pages, None)
                    if offset >= file_bytes:
                        break

    captures = write_records()
    while batch_rows := list(islice(captures, _BATCH_ROWS)):
        yield pa.RecordBatch.from_pylist(batch_rows, _WRITE_RESULT_SCHEMA)


def _scan_files(
    batches: Iterator[pa.RecordBatch], folder: str
) -> Iterator[pa.RecordBatch]:
    for name in (name for batch in batches for name in batch["name"].to_pylist()):
        with open_file(folder, name) as file:
            captures = (
                {
                    "url": fields.get("WARC-Target-URI", "").strip("<>") or None,
                    "date": fields.get("WARC-Date", ""),
                    "place": (name, offset, length),
                    "shared_record": fields.get("WARC-Payload-Digest"),
                    "is_response": fields["WARC-Type"] == "response",
                }
                for offset, length, fields in warc_records.scan_records(file)
                if fields.get("WARC-Type") in ("response", "revisit")
            )
            try:
                while batch_rows := list(islice(captures, _BATCH_ROWS)):
                    yield pa.RecordBatch.from_pylist(batch_rows, _WRITE_RESULT_SCHEMA)
            except (ValueError, zlib.error) as error:
                raise ValueError(f"Cannot index {folder}/{name}: {error}") from error


def _read_records(
    batches: Iterator[pa.RecordBatch], folder: str
) -> Iterator[pa.RecordBatch]:
    with RangeReader(folder) as reader:
        read_original = lru_cache(_ORIGINALS_CACHE_SIZE)(reader.read)
        for batch in batches:
            captures, records, buffered_bytes = batch.to_pylist(), [], 0
            members = reader.read_each(tuple(row["place"].values()) for row in captures)
            for capture, member in zip(captures, members):
                records.append(_read_record(member, read_original, **capture))
                buffered_bytes += len(records[-1]["payload"] or b"")
                if buffered_bytes >= _BATCH_BYTES:
                    yield pa.RecordBatch.from_pylist(records, _RECORD_SCHEMA)
                    records, buffered_bytes = [], 0
            yield pa.RecordBatch.from_pylist(records, _RECORD_SCHEMA)


def _read_record(
    member: bytes,
    read_original: Callable,
    url: str | None,
    place: dict,
    payload_place: dict,
) -> dict:
    fields, payload = warc_records.parse_record(member)
    original_fields, digest = {}, None
    if fields["WARC-Type"] == "revisit" and payload_place == place:
        payload = None
    elif fields["WARC-Type"] == "revisit":
        original_fields, payload = warc_records.parse_record(
            read_original(*payload_place.values())
        )
    if payload is not None:
        digest = warc_records.payload_digest(payload)
        digest_match = re.fullmatch(
            "sha1:([A-Z2-7]{32})", fields.get("WARC-Payload-Digest", "")
        )
        if digest_match and digest_match[1] != digest:
            raise ValueError(
                f"The payload of the record at {place} does not match its digest"
            )
    page_id, refers_to = (
        header.get(warc_records.PAGE_ID_FIELD) for header in (fields, original_fields)
    )
    return {
        "page_id": page_id and int(page_id),
        "url": url,
        "record_type": fields["WARC-Type"],
        "refers_to": refers_to and int(refers_to),
        "payload_digest": digest,
        "payload": payload,
    }
