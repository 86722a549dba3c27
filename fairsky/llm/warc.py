"""Read and write WARC archives (ISO 28500). Output has one gzip member per record; input may also be uncompressed.

Files are streamed record by record, one task per file. The reader accounts for every byte: anything that is not a
valid record is reported as a corrupt range, and reading resumes at the next valid record.
"""

from __future__ import annotations

import base64
import hashlib
import io
import re
import uuid
import zlib
from collections.abc import Callable, Iterator
from datetime import datetime, timezone
from itertools import chain
from typing import BinaryIO, NamedTuple
from urllib.parse import quote

from pyarrow.fs import FileSystem, FileType
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fairsky.llm.tasks import resolve_uri, map_rows

_GZIP_MAGIC = b"\x1f\x8b\x08"
_GZIP_WBITS = 16 + zlib.MAX_WBITS
_WARC_MAGIC = b"WARC/"
_BLANK_LINE = b"\r\n\r\n"
_READ_BYTES = 1 << 13
_MAX_HEADER_BYTES = 1 << 20
_BLOCK_DIGEST_ALGORITHMS = ("md5", "sha1", "sha256", "sha512")
_INVALID_HEADER_CHARS = re.compile(r"[\x00-\x20\x7f]")


class Record(NamedTuple):
    """A byte range of an archive and the SHA-256 of its raw bytes. Corrupt ranges have no headers or content."""

    offset: int
    length: int
    digest: str
    headers: dict[str, str] | None
    content: bytes | None


def write_warc(pages: DataFrame, output_dir: str, captured_at: datetime) -> DataFrame:
    """Write pages (`page_id`, `url`, `html`) as resource records to a new shared directory, one file per partition.

    Returns the index (file, offset, length, page_id), which is also saved in `output_dir`. A null value omits its
    header (the content type, for `html`), and spaces and control characters in URLs are percent-encoded. Duplicate
    rows are all written, and other columns are ignored. Files are written under a temporary name and renamed on
    completion, so task retries are safe.
    """
    output_uri = resolve_uri(pages.sparkSession, output_dir)
    file_system, root = FileSystem.from_uri(output_uri)
    if file_system.get_file_info(root).type != FileType.NotFound:
        raise FileExistsError(output_dir)
    file_system.create_dir(root)
    date = captured_at.astimezone(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")

    def write_partition(rows: Iterator[dict]) -> Iterator[tuple]:
        if (first_row := next(rows, None)) is None:
            return
        name = f"part-{TaskContext.get().partitionId():06d}.warc.gz"
        temp_path = f"{root}/.{uuid.uuid4().hex}.open"
        with file_system.open_output_stream(
            temp_path, compression=None, buffer_size=1 << 20
        ) as stream:
            for page in chain([first_row], rows):
                offset = stream.tell()
                record_id = uuid.uuid5(
                    uuid.NAMESPACE_URL, f"{date}/{name}/{offset}/{page['url']}"
                )
                length = stream.write(
                    zlib.compress(
                        _serialize_record(page, record_id, date), 1, _GZIP_WBITS
                    )
                )
                yield name, offset, length, page["page_id"]
        file_system.move(temp_path, f"{root}/{name}")

    rows = pages.select(F.col("page_id").cast("long"), "url", "html")
    map_rows(
        rows, write_partition, "file string, offset long, length long, page_id long"
    ).write.parquet(f"{output_dir}/index")
    return pages.sparkSession.read.parquet(f"{output_dir}/index")


def read_warc(
    spark: SparkSession, input_dir: str, with_content: bool = True
) -> DataFrame:
    """Return one row per record or corrupt range in the `*.warc.gz` and `*.warc` files under `input_dir`.

    Columns: file (relative to `input_dir`), offset, length, digest, sound, record_id, url, headers (with lowercase
    names) and content. The last two are null unless `with_content` is set. `sound` flags valid records: a compressed
    record must be complete and pass its gzip checksum; an uncompressed one must be complete and match its block
    digest, if it has one.
    """
    input_uri = resolve_uri(spark, input_dir)

    def read_files(files: Iterator[dict]) -> Iterator[tuple]:
        root = FileSystem.from_uri(input_uri)[1]
        for file in files:
            file_system, path = FileSystem.from_uri(file["uri"])
            with io.BufferedReader(
                file_system.open_input_file(path), 1 << 20
            ) as stream:
                for offset, length, digest, headers, content in scan_records(
                    stream, path.endswith(".gz")
                ):
                    id_and_url = (
                        (headers or {}).get(name)
                        for name in ("warc-record-id", "warc-target-uri")
                    )
                    content_fields = (
                        (headers, content) if with_content else (None, None)
                    )
                    yield path[
                        len(root) + 1 :
                    ], offset, length, digest, headers is not None, *id_and_url, *content_fields

    listing = spark.read.format("binaryFile").load(
        input_dir, pathGlobFilter="*.{warc,warc.gz}", recursiveFileLookup=True
    )
    schema_ddl = (
        "file string, offset long, length long, digest string, sound boolean, record_id string, url string, "
        "headers map<string, string>, content binary"
    )
    return map_rows(
        listing.select(F.col("_metadata.file_path").alias("uri")),
        read_files,
        schema_ddl,
    )


def scan_records(stream: BinaryIO, compressed: bool = True) -> Iterator[Record]:
    """Yield the valid records of a seekable archive and the corrupt ranges between them."""
    read_record, magic = (
        (_read_compressed_record, _GZIP_MAGIC)
        if compressed
        else (_read_uncompressed_record, _WARC_MAGIC)
    )
    size, offset = stream.seek(0, io.SEEK_END), 0
    while offset < size:
        record = read_record(stream, offset) or _scan_corrupt_range(
            stream, offset, read_record, magic
        )
        yield record
        offset += record.length


def _serialize_record(page: dict, record_id: uuid.UUID, date: str) -> bytes:
    content = (page["html"] or "").encode()
    headers = {
        "WARC-Type": "resource",
        "WARC-Record-ID": f"<{record_id.urn}>",
        "WARC-Date": date,
        "WARC-Target-URI": page["url"]
        and _INVALID_HEADER_CHARS.sub(lambda match: quote(match[0]), page["url"]),
        "WARC-Block-Digest": f"sha256:{hashlib.sha256(content).hexdigest()}",
        "Page-ID": page["page_id"],
        "Content-Type": None if page["html"] is None else "text/html; charset=utf-8",
        "Content-Length": len(content),
    }
    header_text = "\r\n".join(
        [
            "WARC/1.1",
            *(
                f"{name}: {value}"
                for name, value in headers.items()
                if value is not None
            ),
        ]
    )
    return header_text.encode() + _BLANK_LINE + content + _BLANK_LINE


def _read_compressed_record(stream: BinaryIO, offset: int) -> Record | None:
    """Read the gzip member at `offset`. Return None unless it passes its checksum and is one complete WARC record."""
    stream.seek(offset)
    decompressor = zlib.decompressobj(_GZIP_WBITS)
    digest = hashlib.sha256()
    chunks = []
    length = 0
    while not decompressor.eof:
        if not (raw_bytes := stream.read(_READ_BYTES)):
            return None
        try:
            chunks.append(decompressor.decompress(raw_bytes))
        except zlib.error:
            return None
        n_consumed = len(raw_bytes) - len(decompressor.unused_data)
        digest.update(raw_bytes[:n_consumed])
        length += n_consumed
    header_bytes, _, body = b"".join(chunks).partition(_BLANK_LINE)
    headers = _parse_headers(header_bytes)
    content = body.removesuffix(_BLANK_LINE)
    if _content_length(headers) != len(content):
        return None
    return Record(offset, length, digest.hexdigest(), headers, content)


def _read_uncompressed_record(stream: BinaryIO, offset: int) -> Record | None:
    """Read the uncompressed record at `offset`, or return None if it is invalid.

    The record terminator is checked first, so a corrupt length cannot trigger a large read.
    """
    stream.seek(offset)
    header_bytes = bytearray(stream.read(len(_WARC_MAGIC)))
    if header_bytes != _WARC_MAGIC:
        return None
    while not header_bytes.endswith(_BLANK_LINE):
        if not (line := stream.readline(_MAX_HEADER_BYTES - len(header_bytes))):
            return None
        header_bytes += line
    headers = _parse_headers(header_bytes.removesuffix(_BLANK_LINE))
    if (size := _content_length(headers)) is None:
        return None
    content_start = offset + len(header_bytes)
    try:
        stream.seek(content_start + size)
    except OSError:
        if content_start + size <= stream.seek(0, io.SEEK_END):
            raise
    if stream.read(len(_BLANK_LINE)) != _BLANK_LINE:
        return None
    stream.seek(content_start)
    if not _matches_block_digest(headers, content := stream.read(size)):
        return None
    raw_bytes = header_bytes + content + _BLANK_LINE
    return Record(
        offset, len(raw_bytes), hashlib.sha256(raw_bytes).hexdigest(), headers, content
    )


def _parse_headers(header_bytes: bytes) -> dict[str, str]:
    """Parse a record's header fields. Return an empty dict unless the header starts with a WARC version line."""
    _, *lines = header_bytes.decode(errors="replace").split("\r\n")
    fields = (
        line.partition(":") for line in lines if header_bytes.startswith(_WARC_MAGIC)
    )
    return {name.lower(): value.strip(" \t") for name, _, value in fields}


def _content_length(headers: dict[str, str]) -> int | None:
    value = headers.get("content-length", "")
    return int(value) if re.fullmatch("[0-9]{1,18}", value) else None


def _matches_block_digest(headers: dict[str, str], content: bytes) -> bool:
    """Check content against its base16 or base32 block digest. A missing digest or unknown algorithm passes."""
    algorithm, _, expected = headers.get("warc-block-digest", "").lower().partition(":")
    if algorithm not in _BLOCK_DIGEST_ALGORITHMS:
        return True
    actual = hashlib.new(algorithm, content).digest()
    return expected.rstrip("=") in (
        actual.hex(),
        base64.b32encode(actual).decode().lower().rstrip("="),
    )


def _scan_corrupt_range(
    stream: BinaryIO,
    offset: int,
    read_record: Callable[[BinaryIO, int], Record | None],
    magic: bytes,
) -> Record:
    """Return the corrupt range from `offset` to the next valid record or the end of the file."""
    digest, end = hashlib.sha256(), offset
    while end == offset or not read_record(stream, end):
        stream.seek(end)
        if not (raw_bytes := stream.read(_READ_BYTES + len(magic))):
            break
        magic_index = raw_bytes.find(magic, 1)
        skipped = raw_bytes[: _READ_BYTES if magic_index < 0 else magic_index]
        digest.update(skipped)
        end += len(skipped)
    return Record(offset, end - offset, digest.hexdigest(), None, None)
