"""Build and parse WARC 1.1 records, each a separate gzip member to allow random access."""

import base64
import gzip
import hashlib
import re
import uuid
import zlib
from collections.abc import Iterator
from typing import BinaryIO
from urllib.parse import quote

REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
PAGE_ID_FIELD = "WARC-Page-ID"
_BLANK_LINE = b"\r\n\r\n"
# Field names are case-insensitive; these are the canonical spellings of the fields we read.
_READ_FIELDS = """
Content-Length WARC-Date WARC-Payload-Digest WARC-Record-ID WARC-Target-URI WARC-Type
""".split()
_CANONICAL_FIELD_NAMES = {name.lower(): name for name in _READ_FIELDS}
_MAX_HEADER_BYTES = 2**24
_READ_BYTES = 2**13


def payload_digest(payload: bytes) -> str:
    """Return the payload's SHA-1 digest in uppercase Base32."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def record_id(*key_parts: int | str | None) -> str:
    """Derive a deterministic ID from ``key_parts`` so that a revisit can reference the record."""
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, ascii(key_parts)).urn}>"


def build_info_record(file_name: str, date: str) -> bytes:
    """Build the ``warcinfo`` record written at the start of each file."""
    fields = {
        "WARC-Type": "warcinfo",
        "WARC-Record-ID": record_id(file_name),
        "WARC-Date": date,
        "WARC-Filename": file_name,
        "Content-Type": "application/warc-fields",
    }
    return _serialize_record(
        fields, b"software: evenhand\r\nformat: WARC File Format 1.1\r\n"
    )


def build_page_record(
    page: tuple[int | None, str | None],
    original: tuple[int | None, str | None],
    payload: bytes,
    date: str,
) -> tuple[bytes, dict[str, str]]:
    """Return the serialized record and header fields for a page, given as (ID, URL).

    The record is a response if ``page`` equals ``original``, and a revisit otherwise.
    """
    digest = payload_digest(payload)
    fields = {
        "WARC-Type": "response" if page == original else "revisit",
        "WARC-Record-ID": record_id(*page, digest, date),
        "WARC-Date": date,
        "WARC-Target-URI": _encode_target_uri(page[1]),
        "WARC-Payload-Digest": f"sha1:{digest}",
        "Content-Type": "application/http;msgtype=response",
    }
    if page[0] is not None:
        fields[PAGE_ID_FIELD] = str(page[0])
    http_header = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d"
    block = http_header % len(payload) + _BLANK_LINE
    if page == original:
        return _serialize_record(fields, block + payload), fields
    fields |= {
        "WARC-Profile": REVISIT_PROFILE,
        "WARC-Refers-To": record_id(*original, digest, date),
        "WARC-Refers-To-Target-URI": _encode_target_uri(original[1]),
        "WARC-Refers-To-Date": date,
    }
    return _serialize_record(fields, block), fields


def parse_record(member: bytes) -> tuple[dict[str, str], bytes]:
    """Return the header fields and HTTP payload of a compressed record. Raise if it is corrupt."""
    content = gzip.decompress(member)
    fields, block_start = _parse_header(content, len(content))
    return fields, content[block_start : -len(_BLANK_LINE)].partition(_BLANK_LINE)[2]


def scan_records(file: BinaryIO) -> Iterator[tuple[int, int, dict[str, str]]]:
    """Yield each record's offset, compressed length and header fields, discarding payloads."""
    offset, buffer = 0, b""
    while buffer := buffer or file.read(_READ_BYTES):
        decompressor = zlib.decompressobj(wbits=31)
        prefix = b""
        compressed_size = 0
        size = 0
        while not decompressor.eof:
            if not (chunk := buffer or file.read(_READ_BYTES)):
                raise ValueError("The file ends in the middle of a record")
            decompressed = decompressor.decompress(chunk)
            buffer = decompressor.unused_data
            compressed_size = compressed_size + len(chunk) - len(buffer)
            size = size + len(decompressed)
            if len(prefix) < _MAX_HEADER_BYTES and _BLANK_LINE not in prefix:
                prefix += decompressed
        yield offset, compressed_size, _parse_header(prefix, size)[0]
        offset += compressed_size


def _parse_header(prefix: bytes, size: int) -> tuple[dict[str, str], int]:
    """Parse the header fields and block offset from the prefix of a record of ``size`` bytes."""
    header = prefix[: prefix.find(_BLANK_LINE)]
    version, *lines = re.sub(r"\r\n[ \t]+", " ", header.decode(errors="replace")).split(
        "\r\n"
    )
    pairs = (line.partition(":") for line in lines)
    fields = {
        _CANONICAL_FIELD_NAMES.get(name.lower(), name): value.strip()
        for name, _, value in pairs
    }
    expected_size = (
        len(header) + int(fields.get("Content-Length", 0)) + 2 * len(_BLANK_LINE)
    )
    if not version.startswith("WARC/") or size != expected_size:
        raise ValueError("These bytes are not exactly one WARC record")
    return fields, len(header) + len(_BLANK_LINE)


def _serialize_record(fields: dict[str, str], block: bytes) -> bytes:
    lines = [
        "WARC/1.1",
        *map(": ".join, fields.items()),
        f"Content-Length: {len(block)}",
    ]
    header = "\r\n".join(lines).encode()
    return gzip.compress(
        header + _BLANK_LINE + block + _BLANK_LINE, compresslevel=4, mtime=0
    )


def _encode_target_uri(url: str | None) -> str:
    return quote(url, safe="!#$%&'()*+,/:;=?@[]") if url else "about:blank"
