"""Parse and format WARC records (ISO 28500), and read and write directories of archives.

DataFrames store each record in the binary column ``record``: the version line, header fields, content
block and two trailing CRLFs, exactly as they appear in an uncompressed archive.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
import re
import uuid
import zlib
from collections.abc import Iterable, Iterator
from contextlib import suppress
from dataclasses import dataclass
from functools import partial
from itertools import chain
from typing import BinaryIO

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession

from wardflow.llm.batches import SLICE_BYTES, Batches, batch_by_size, map_batches
from wardflow.sources.folders import StoragePath, materialize

Fields = list[tuple[str, str]]

_BLANK_LINE = re.compile(rb"\n\r?\n")
_MAX_LINE_BYTES = 1 << 20
_GZIP_CHUNK_BYTES = 1 << 14
# The magic bytes of a gzip member, and the zlib ``wbits`` value that selects the gzip format.
_GZIP_MEMBER = b"\x1f\x8b\x08"
_GZIP_FORMAT = 16 + zlib.MAX_WBITS
_RECORD_SCHEMA = pa.schema(
    {"archive": pa.string(), "number": pa.int64(), "record": pa.binary()}
)
_ARCHIVE_STATS_SCHEMA = pa.schema(
    {"archive": pa.string(), "n_records": pa.int64(), "n_bytes": pa.int64()}
)


@dataclass(frozen=True)
class Message:
    """A WARC record or embedded HTTP message, made up of a start line, header fields and a body."""

    first_line: str
    fields: Fields
    body: bytes

    @classmethod
    def parse(cls, data: bytes) -> Message:
        """Parse a message, preserving header order, case and duplicates.

        Folded header lines are joined, and other lines without a colon are skipped.
        """
        separator = _BLANK_LINE.search(data)
        header, body = (
            (data[: separator.start()], data[separator.end() :])
            if separator
            else (data, b"")
        )
        first_line, *lines = header.decode(errors="replace").split("\n")
        fields: Fields = []
        for line in lines:
            name, colon, value = line.partition(":")
            if line.startswith((" ", "\t")) and fields:
                fields[-1] = (fields[-1][0], f"{fields[-1][1]} {line.strip()}")
            elif colon:
                fields.append((name, value.strip()))
        return cls(first_line.strip(), fields, body)

    def by_name(self) -> dict[str, str]:
        """Return the first value of each header field, keyed by lowercase name."""
        return {name.lower(): value for name, value in reversed(self.fields)}


def parse_content_length(fields: dict[str, str]) -> int | None:
    length = fields.get("content-length", "")
    return (
        int(length)
        if length.isascii() and length.isdigit() and len(length) < 19
        else None
    )


def format_record(fields: Iterable[tuple[str, str | None]], block: bytes) -> bytes:
    """Serialize a WARC/1.1 record, appending ``Content-Length`` and omitting fields whose value is None."""
    header = "".join(
        f"{name}: {value}\r\n" for name, value in fields if value is not None
    )
    return b"".join(
        [
            f"WARC/1.1\r\n{header}Content-Length: {len(block)}\r\n\r\n".encode(),
            block,
            b"\r\n\r\n",
        ]
    )


def digest(data: bytes) -> str:
    """Return a labelled digest in the conventional WARC format, Base32-encoded SHA-1."""
    return "sha1:" + base64.b32encode(hashlib.sha1(data).digest()).decode()


def digest_matches(labelled_digest: str | None, data: bytes) -> bool | None:
    """Verify a hex, Base32 or Base64 digest. Return None if it is missing or its algorithm is unsupported."""
    algorithm, _, expected = (labelled_digest or "").partition(":")
    algorithm = algorithm.lower().replace("-", "")
    expected = expected.rstrip("=")
    if algorithm not in ("md5", "sha1", "sha256", "sha512"):
        return None
    actual = hashlib.new(algorithm, data).digest()
    return (
        expected.lower() == actual.hex()
        or expected.upper() == base64.b32encode(actual).decode().rstrip("=")
        or expected == base64.b64encode(actual).decode().rstrip("=")
    )


def write_archives(
    records_df: DataFrame,
    output_dir: str,
    archive_bytes: int = 256 << 20,
    level: int = 1,
) -> DataFrame:
    """Write the ``record`` column to ``.warc.gz`` files in a new directory, one gzip member per record.

    Returns ``archive``, ``n_records`` and ``n_bytes`` per file. Each task rolls over to a new file after
    ``archive_bytes``. Null records are skipped, and empty input produces no files. Files are written under
    a temporary name and renamed once complete, and a retried task overwrites its own output.
    """
    output_path = StoragePath(records_df.sparkSession, output_dir)
    if output_path.exists():
        raise FileExistsError(f"{output_dir} already exists")
    write_partition = partial(
        _write, root=str(output_path), archive_bytes=archive_bytes, level=level
    )
    return materialize(
        map_batches(
            records_df.select("record").dropna(), write_partition, _ARCHIVE_STATS_SCHEMA
        )
    )


def list_archives(spark: SparkSession, input_dir: str) -> DataFrame:
    """List the directory's WARC, WAT and WET files, compressed or not, as paths in an ``archive`` column."""
    files_df = (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", "*.{warc,wat,wet}{,.gz}")
        .load(input_dir)
    )
    return files_df.selectExpr("path AS archive")


def read_archives(archives_df: DataFrame) -> DataFrame:
    """Read every ``record`` from the files listed in ``archive``, with its zero-based ``number`` in the file.

    Files are streamed, so only a few records are held in memory at a time. Bytes between records are
    skipped. If a file is truncated or its compressed data is corrupt, an incomplete record is emitted to
    flag the data loss, and reading resumes at the next gzip member that starts with a record.
    """
    num_partitions = int(
        archives_df.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    return map_batches(
        archives_df.select("archive").dropna().repartition(num_partitions),
        _read,
        _RECORD_SCHEMA,
    )


def split_records(stream: BinaryIO) -> Iterator[bytes]:
    lines = iter(partial(stream.readline, _MAX_LINE_BYTES), b"")
    parts: list[bytes] = []
    try:
        for line in lines:
            if parts or line.startswith(b"WARC/"):
                parts.append(line)
            if parts and not line.strip(b"\r\n"):
                remaining = (
                    parse_content_length(Message.parse(b"".join(parts)).by_name()) or 0
                )
                while remaining and (
                    chunk := stream.read(min(remaining, _MAX_LINE_BYTES))
                ):
                    parts.append(chunk)
                    remaining -= len(chunk)
                yield b"".join(parts if remaining else [*parts, b"\r\n\r\n"])
                parts = []
    except (EOFError, gzip.BadGzipFile, zlib.error):
        parts = parts or [b""]
    if parts:
        yield b"".join(parts)


def iter_gzip_records(file: BinaryIO) -> Iterator[bytes]:
    """Yield the records of a gzipped archive. Corruption affects only the gzip member that contains it."""
    start: int | None = 0
    while start is not None:
        reader = _GzipMemberReader(file, start)
        yield from split_records(io.BufferedReader(reader))
        start = (
            None
            if reader.unfinished is None
            else _find_next_record_member(file, reader.unfinished + 1)
        )


class _GzipMemberReader(io.RawIOBase):
    """A stream that decompresses consecutive gzip members.

    ``unfinished`` is the file offset of the member being read, or None between members.
    """

    def __init__(self, file: BinaryIO, start: int) -> None:
        file.seek(start)
        self._file, self._input = file, b""
        self.unfinished: int | None = None

    def readable(self) -> bool:
        return True

    def readinto(self, buffer: memoryview) -> int:
        while True:
            compressed = self._input or self._file.read(_GZIP_CHUNK_BYTES)
            if self.unfinished is None:
                if not compressed:
                    return 0
                self._inflater, self.unfinished = zlib.decompressobj(
                    _GZIP_FORMAT
                ), self._file.tell() - len(compressed)
            decompressed = self._inflater.decompress(compressed, len(buffer))
            self._input = (
                self._inflater.unused_data
                if self._inflater.eof
                else self._inflater.unconsumed_tail
            )
            if self._inflater.eof:
                self.unfinished = None
            elif not (compressed or decompressed):
                raise EOFError("the archive ends inside a gzip member")
            if decompressed:
                buffer[: len(decompressed)] = decompressed
                return len(decompressed)


def _find_next_record_member(file: BinaryIO, start: int) -> int | None:
    """Return the offset of the first gzip member at or after ``start`` that begins with a WARC record, if any."""
    while True:
        file.seek(start)
        chunk, pos = file.read(2 * _GZIP_CHUNK_BYTES), -1
        if not chunk:
            return None
        while 0 <= (pos := chunk.find(_GZIP_MEMBER, pos + 1)) < _GZIP_CHUNK_BYTES:
            with suppress(zlib.error):
                if (
                    zlib.decompressobj(_GZIP_FORMAT).decompress(chunk[pos:], 5)
                    == b"WARC/"
                ):
                    return start + pos
        start += _GZIP_CHUNK_BYTES


def _write(batches: Batches, root: str, archive_bytes: int, level: int) -> Batches:
    fs, output_dir = FileSystem.from_uri(root.removeprefix("file:"))
    members = (
        gzip.compress(record.as_py(), level, mtime=0)
        for batch in batches
        for record in batch["record"]
    )
    for file_index, first_member in enumerate(members):
        file_name = (
            f"part-{TaskContext.get().partitionId():05d}-{file_index:05d}.warc.gz"
        )
        temp_name = f"_{uuid.uuid4().hex}"
        fs.create_dir(output_dir)
        n_records = n_bytes = 0
        with fs.open_output_stream(
            f"{output_dir}/{temp_name}", compression=None, buffer_size=SLICE_BYTES
        ) as archive:
            for member in chain([first_member], members):
                n_records, n_bytes = n_records + 1, n_bytes + archive.write(member)
                if n_bytes >= archive_bytes:
                    break
        fs.move(f"{output_dir}/{temp_name}", f"{output_dir}/{file_name}")
        yield pa.record_batch(
            [[f"{root}/{file_name}"], [n_records], [n_bytes]], _ARCHIVE_STATS_SCHEMA
        )


def _read(batches: Batches) -> Batches:
    for archive in (uri for batch in batches for uri in batch["archive"].to_pylist()):
        fs, path = FileSystem.from_uri(archive.removeprefix("file:"))
        with fs.open_input_file(path) as file:
            is_gzipped = file.read_at(len(_GZIP_MEMBER), 0) == _GZIP_MEMBER
            file.seek(0)
            records = (
                iter_gzip_records(file)
                if is_gzipped
                else split_records(io.BufferedReader(file))
            )
            for rows in batch_by_size(
                enumerate(records), lambda item: len(item[1]), SLICE_BYTES
            ):
                yield pa.record_batch(
                    [[archive] * len(rows), *zip(*rows)], _RECORD_SCHEMA
                )
