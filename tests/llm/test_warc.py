import base64
import gzip
import hashlib
import random
import re
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from evenhand.llm import queries, warc
from evenhand.llm.capture_index import IndexPart, url_key
from evenhand.llm.files import RangeReader
from evenhand.llm.warc import Archive
from evenhand.llm.warc_records import build_page_record, parse_record
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    sorted_row_reprs,
    read_table_rows,
)

PAGES_SCHEMA = "page_id bigint, url string, html string"


def reference_records(rows, min_revisit_bytes: int = 0) -> list[tuple]:
    """Return the expected (id, URL, type, refers_to, digest, payload) for each (id, URL, HTML) row."""
    first_by_payload, records = {}, []
    for page_id, url, html in sorted(
        rows, key=lambda row: (row[0] is None, row[0], row[1] or "")
    ):
        payload = (html or "").encode()
        original = first_by_payload.setdefault(payload, (page_id, url))
        is_revisit = original != (page_id, url) and len(payload) >= min_revisit_bytes
        type_and_ref = ("revisit", original[0]) if is_revisit else ("response", None)
        digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
        records.append((page_id, url, *type_and_ref, digest, payload))
    return records


@pytest.fixture(scope="module")
def site(spark, tmp_path_factory) -> Archive:
    hosts = ["example.org", "blog.example.org", "example-two.org", "example.com"]
    rows = [(i, f"https://{hosts[i % 4]}/{i}", f"<p>{i % 300}</p>") for i in range(400)]
    path = f"{tmp_path_factory.mktemp('site')}/my archive"
    Archive.write(
        documents(spark, rows, PAGES_SCHEMA), path, block_lines=8, file_bytes=20_000
    )
    return Archive.open(spark, path)


def test_archive_round_trip_returns_every_page(spark, medium_tables):
    rows = [tuple(row.values()) for row in read_table_rows(medium_tables, "pages")]
    expected = [
        (page_id, len(payload), digest, record_type, refers_to)
        for page_id, _, record_type, refers_to, digest, payload in reference_records(
            rows
        )
    ]
    actual = queries.archive_round_trip(spark, medium_tables).collect()
    assert sorted_row_reprs(actual) == sorted_row_reprs(expected)


@pytest.mark.parametrize("least", [0, 4])
def test_round_trip_preserves_edge_case_pages(spark, either_size, tmp_path, least):
    # The last URL and payload are crafted to mimic WARC record syntax.
    urls = [
        None,
        "",
        "no url",
        "http://é.example/😀\u2028",
        "http://a.example/\r\nWARC-Type: x",
    ]
    payloads = [
        *EDGE_CASE_TEXTS,
        "é" * 3_000_000,
        "\r\n\r\nWARC/1.1\r\nContent-Length: 1\r\n\r\n",
    ]
    rows = [(i - 2, urls[i % 5], html) for i, html in enumerate(payloads * 2)]
    rows += [(100 + i, "http://hot.example/", "same") for i in range(60)]
    rows += [
        (None, "u", "same"),
        (None, None, "lone"),
        (100, "z", "same"),
        rows[0],
        rows[12],
    ]
    pages = documents(spark, rows, PAGES_SCHEMA)
    archive = Archive.write(
        pages, f"{tmp_path}/archive", min_revisit_bytes=least, block_lines=4
    )
    actual = archive.read(archive.lookup(pages)).collect()
    assert sorted_row_reprs(actual) == sorted_row_reprs(reference_records(rows, least))


def test_writes_standard_warc_files(site):
    files = list(Path(site.path.removeprefix("file:"), "warc").iterdir())
    content = b"".join(gzip.decompress(file.read_bytes()) for file in files).decode()
    records = re.findall(
        r"WARC/1\.1\r\nWARC-Type: (\w+)\r\nWARC-Record-ID: (\S+)", content
    )
    record_types = [record_type for record_type, _ in records]
    assert list(map(record_types.count, ["warcinfo", "response", "revisit"])) == [
        len(files),
        300,
        100,
    ]
    assert len(files) > 3 and len({record_id for _, record_id in records}) == len(
        records
    )
    response_ids = {
        record_id for record_type, record_id in records if record_type == "response"
    }
    assert set(re.findall(r"WARC-Refers-To: (\S+)", content)) < response_ids


def test_lookup_by_url_and_by_domain(spark, site):
    def lookup_page_ids(urls, **options):
        urls_df = documents(spark, zip(urls), "url string")
        return sorted(
            row.page_id for row in site.read(site.lookup(urls_df, **options)).collect()
        )

    assert lookup_page_ids(
        ["HTTP://www.example.org:80/4#top", "example.org/4", "zzz.zz", "a.aa"]
    ) == [4]
    assert lookup_page_ids(["example.org"], whole_domain=True) == [
        i for i in range(400) if i % 4 < 2
    ]


def test_lookup_reads_at_most_two_blocks(spark, site):
    class CountingReader(RangeReader):
        n_reads = 0

        def read(self, *args):
            self.n_reads += 1
            return super().read(*args)

    part = spark.read.parquet(f"{site.path}/parts").first()
    with CountingReader(f"{site.path}/index") as reader:
        captures = list(
            IndexPart(reader, part.name).between(part.last_key, part.last_key + "!")
        )
    assert [capture["key"] for capture in captures] == [
        part.last_key
    ] and reader.n_reads <= 3


def test_url_key_reverses_host(spark):
    key = url_key(F.lit("https://me@www.Blog.Example.org:443/A?y=1&x=2#top"))
    assert spark.range(1).select(key).first()[0] == "org,example,blog)/a?x=2&y=1"


def test_empty_archive_is_readable_and_cannot_be_overwritten(spark, tmp_path):
    empty_df = documents(spark, [], PAGES_SCHEMA)
    single_page_df = documents(spark, [(1, "u", "h")], PAGES_SCHEMA)
    archive = Archive.write(empty_df, f"{tmp_path}/archive")
    assert archive.read(archive.lookup(single_page_df)).collect() == []
    with pytest.raises(FileExistsError):
        Archive.write(single_page_df, archive.path)


def test_rejects_truncated_record():
    member, _ = build_page_record(
        (1, "u"), (1, "u"), b"payload", "2025-01-01T00:00:00Z"
    )
    # Intentionally truncate the record.
    with pytest.raises(ValueError):
        parse_record(gzip.compress(gzip.decompress(member)[:-6]))


def make_crawler_record(
    record_type: str, url: str, body: bytes, *extra_headers: str
) -> bytes:
    """Build a synthetic WARC record with the looser header formatting of third-party crawlers."""
    block = b"HTTP/1.1 200 OK\r\n\r\n" + body
    header = [
        "WARC/1.0",
        f"warc-type:{record_type}",
        f"WARC-Target-URI:\r\n <{url}>",
        *extra_headers,
    ]
    header.append(f"content-length: {len(block)}")
    return gzip.compress(
        "\r\n".join(header).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"
    )


def test_reindexing_returns_same_records(spark, site, tmp_path):
    Archive.index(spark, site.files, f"{tmp_path}/index", block_lines=8)
    reindexed = Archive.open(spark, f"{tmp_path}/index", site.files)
    hosts = documents(spark, [("org",), ("com",)], "url string")
    actual_df, expected_df = (
        archive.read(archive.lookup(hosts, whole_domain=True))
        for archive in (reindexed, site)
    )
    assert sorted_row_reprs(actual_df.collect()) == sorted_row_reprs(
        expected_df.collect()
    )
    assert actual_df.count() == 400


def test_indexes_third_party_warc_files_in_place(spark, tmp_path):
    large_payload = random.Random(0).randbytes(100_000)
    url = "http://example.org/"
    digest = "WARC-Payload-Digest: sha256:made-up"
    (tmp_path / "crawl/later part").mkdir(parents=True)
    (tmp_path / "crawl/notes.txt").write_text("not an archive")
    (tmp_path / "crawl/a.warc.gz").write_bytes(
        make_crawler_record("request", url, b"")
        + make_crawler_record(
            "response",
            url,
            large_payload,
            digest,
            "WARC-Date: 2024-01-02T03:04:05.678Z",
        )
        + make_crawler_record("response", f"{url}empty", b"")
    )
    (tmp_path / "crawl/later part/b.warc.gz").write_bytes(
        make_crawler_record(
            "revisit", url, b"", digest, "WARC-Date: 2025-01-01T00:00:00Z"
        )
        + make_crawler_record(
            "revisit", f"{url}gone", b"", "WARC-Payload-Digest: sha256:elsewhere"
        )
    )
    archive = Archive.index(spark, f"{tmp_path}/crawl/", f"{tmp_path}/index")
    captures = archive.lookup(
        documents(spark, [(url,)], "url string"), whole_domain=True
    )
    timestamps = sorted(row.timestamp for row in captures.collect() if row.url == url)
    assert timestamps == ["20240102030405", "20250101000000"]
    actual = archive.read(captures).select("url", "record_type", "payload").collect()
    expected = [(url, "response", large_payload), (url, "revisit", large_payload)]
    expected += [(f"{url}empty", "response", b""), (f"{url}gone", "revisit", None)]
    assert sorted_row_reprs(actual) == sorted_row_reprs(expected)


def test_directory_without_warc_files_produces_empty_index(spark, tmp_path):
    (tmp_path / "crawl").mkdir()
    archive = Archive.index(spark, f"{tmp_path}/crawl", f"{tmp_path}/index")
    assert archive.lookup(documents(spark, [("u",)], "url string")).collect() == []


@pytest.mark.parametrize("damage", ["cut", "glued"])
def test_indexing_error_includes_corrupt_file_name(spark, tmp_path, damage):
    member = make_crawler_record("response", "u", b"payload")
    # Intentionally corrupt the file: truncate a gzip member or put two records in one member.
    content = (
        member[:-9] if damage == "cut" else gzip.compress(2 * gzip.decompress(member))
    )
    (tmp_path / "bad.warc.gz").write_bytes(member + content)
    with pytest.raises(Exception, match="Cannot index .*bad.warc.gz"):
        Archive.index(spark, str(tmp_path), f"{tmp_path}/index")


def test_coalesces_reads_of_adjacent_records_and_shared_payloads(
    spark, tmp_path, monkeypatch
):
    rows = [
        (i, f"https://example.org/{i}", f"<p>{i % 2 and i}</p>") for i in range(600)
    ]
    pages = documents(spark, rows, PAGES_SCHEMA)
    archive = Archive.write(pages, f"{tmp_path}/archive")
    captures = (
        archive.lookup(pages)
        .select("url", "place", "payload_place")
        .sort("place")
        .toArrow()
    )
    read_calls, original_read = [], RangeReader.read
    monkeypatch.setattr(
        RangeReader,
        "read",
        lambda *args: read_calls.append(args) or original_read(*args),
    )
    batches = warc._read_records(captures.to_batches(), archive.files)
    actual = [record.values() for batch in batches for record in batch.to_pylist()]
    assert sorted_row_reprs(actual) == sorted_row_reprs(reference_records(rows))
    assert len(read_calls) <= 4


def test_reads_duplicate_overlapping_and_distant_ranges(tmp_path):
    content = random.Random(1).randbytes(2**20)
    (tmp_path / "file").write_bytes(content)
    byte_ranges = [
        (0, 0),
        (5, 300_000),
        (5, 10),
        (5, 10),
        (2**18 - 1, 2),
        (2**20 - 4, 4),
        (9, 1),
    ]
    with RangeReader(tmp_path.as_uri()) as reader:
        actual = list(
            reader.read_each(("file", *byte_range) for byte_range in byte_ranges)
        )
    assert actual == [
        content[offset : offset + length] for offset, length in byte_ranges
    ]
