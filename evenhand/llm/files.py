"""Direct file I/O from Spark tasks, on any filesystem that Arrow can open by URI."""

import re
import uuid
from collections.abc import Iterable, Iterator
from contextlib import AbstractContextManager
from itertools import groupby
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem

READ_CHUNK_BYTES = 2**18
_MAX_OPEN_FILES = 16


def create_file(folder: str, name: str) -> pa.NativeFile:
    """Open a new file for writing, creating its directory if needed."""
    fs, path = _resolve(folder)
    fs.create_dir(path)
    return fs.open_output_stream(f"{path}/{name}", compression=None, buffer_size=2**20)


def open_file(folder: str, name: str) -> pa.NativeFile:
    """Open a file for sequential reading, without decompression."""
    fs, path = _resolve(folder)
    return fs.open_input_stream(f"{path}/{name}", compression=None, buffer_size=2**20)


def unique_file_name(suffix: str) -> str:
    """Return a file name that is unique across all task attempts.

    Readers discover files only through the output rows of the attempt that Spark accepted. Files
    orphaned by a lost executor are therefore never read, and no rename or cleanup is needed.
    """
    return f"{uuid.uuid4().hex}{suffix}"


class RangeReader(AbstractContextManager):
    """Reads byte ranges from the files in a directory, with an LRU cache of open file handles."""

    def __init__(self, folder: str) -> None:
        self._store, self._path = _resolve(folder)
        self._files: dict[str, pa.NativeFile] = {}

    def read(self, name: str, offset: int = 0, length: int | None = None) -> bytes:
        """Read ``length`` bytes starting at ``offset``, or to the end of the file by default."""
        file = self._files.pop(name, None) or self._store.open_input_file(
            f"{self._path}/{name}"
        )
        self._files[name] = file
        if len(self._files) > _MAX_OPEN_FILES:
            self._files.pop(next(iter(self._files))).close()
        return file.read_at(file.size() - offset if length is None else length, offset)

    def read_each(self, ranges: Iterable[tuple[str, int, int]]) -> Iterator[bytes]:
        """Yield the bytes of each (name, offset, length) range, given in file and offset order.

        Ranges that start in the same chunk of a file are coalesced into one request, since remote
        storage takes about as long to return a chunk as a few bytes.
        """
        for (name, _), group in groupby(
            ranges, lambda r: (r[0], r[1] // READ_CHUNK_BYTES)
        ):
            starts, ends = zip(
                *((offset, offset + length) for _, offset, length in group)
            )
            base = min(starts)
            content = self.read(name, base, max(ends) - base)
            yield from (
                content[start - base : end - base] for start, end in zip(starts, ends)
            )

    def __exit__(self, *exc_info) -> None:
        for file in self._files.values():
            file.close()


def _resolve(folder: str) -> tuple[FileSystem, str]:
    # Spark treats URI characters literally, whereas Arrow expects them percent-encoded.
    return FileSystem.from_uri(quote(re.sub("^s3a:", "s3:", folder), safe="/:@"))
