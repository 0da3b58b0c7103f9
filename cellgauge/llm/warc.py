"""Read, write, parse and build WARC records (ISO 28500) stored in a binary column."""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
import re
import zlib
from collections.abc import Iterator, Mapping
from typing import BinaryIO, NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, substring

_BATCH_BYTES = 8 << 20
_HEADER_END_RE = re.compile(rb"\n\r?\n")
_HEADER_FOLD_RE = re.compile(r"\r?\n[ \t]+")


class Message(NamedTuple):
    """A WARC record or HTTP message. ``named`` maps each lowercase header name to its first value."""

    first_line: str
    headers: list[tuple[str, str]]
    named: dict[str, str]
    body: bytes


def parse_message(raw: bytes) -> Message:
    """Split headers from body at the first blank line; raise ``ValueError`` if there is none."""
    header_end = _HEADER_END_RE.search(raw)
    if not header_end:
        raise ValueError("headers do not end")
    first_line, *lines = _HEADER_FOLD_RE.sub(
        " ", raw[: header_end.start()].decode(errors="replace")
    ).split("\n")
    parts = [line.partition(":") for line in lines]
    headers = [(name.strip(), value.strip()) for name, colon, value in parts if colon]
    headers_by_name = {name.lower(): value for name, value in reversed(headers)}
    return Message(
        first_line.strip(), headers, headers_by_name, raw[header_end.end() :]
    )


def parse_record(raw: bytes) -> Message:
    """Parse a WARC record with its block as the body; raise ``ValueError`` if invalid or truncated."""
    if not raw.startswith(b"WARC/"):
        raise ValueError("not a WARC record")
    first_line, headers, headers_by_name, body = parse_message(raw)
    length = headers_by_name.get("content-length", "")
    if not length.isdecimal() or int(length) > len(body):
        raise ValueError("block does not have its stated length")
    return Message(first_line, headers, headers_by_name, body[: int(length)])


def build_record(headers: Mapping[str, str | None], block: bytes) -> bytes:
    """Serialize a WARC record, omitting empty headers and adding the block digest and length."""
    lines = [f"{name}: {value}\r\n" for name, value in headers.items() if value]
    block_headers = f"WARC-Block-Digest: {compute_digest(block)}\r\nContent-Length: {len(block)}\r\n\r\n"
    return b"".join(
        [f"WARC/1.1\r\n{''.join(lines)}{block_headers}".encode(), block, b"\r\n\r\n"]
    )


def compute_digest(content: bytes) -> str:
    return f"sha1:{base64.b32encode(hashlib.sha1(content).digest()).decode()}"


def matches_digest(content: bytes, expected_digest: str | None) -> bool | None:
    """Verify a hex or Base32 ``algorithm:value`` digest; return ``None`` if missing or unsupported."""
    algorithm, _, value = (expected_digest or "").lower().partition(":")
    algorithm = algorithm.replace("-", "")
    if algorithm not in ("md5", "sha1", "sha256", "sha512"):
        return None
    digest = hashlib.new(algorithm, content).digest()
    if value == digest.hex():
        return True
    return value.rstrip("=") == base64.b32encode(digest).decode().lower().rstrip("=")


def read_warc(spark: SparkSession, path: str) -> DataFrame:
    """Read plain or gzipped WARC files into ``file``, ``position`` (zero-based) and ``record``.

    Each task holds one compressed file in memory and decompresses it in batches of records. A
    corrupt file ends with an invalid record, so the corruption can be detected downstream.
    """

    def split_into_records(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for file_path, content in zip(batch["path"].to_pylist(), batch["content"]):
                rows, buffered_bytes = [], 0
                for position, record in enumerate(_iter_records(content.as_buffer())):
                    rows.append(
                        {"file": file_path, "position": position, "record": record}
                    )
                    buffered_bytes += len(record)
                    if buffered_bytes >= _BATCH_BYTES:
                        yield pa.RecordBatch.from_pylist(rows)
                        rows, buffered_bytes = [], 0
                if rows:
                    yield pa.RecordBatch.from_pylist(rows)

    files_df = spark.read.format("binaryFile").load(path).select("path", "content")
    return files_df.mapInArrow(
        split_into_records, "file string, position long, record binary"
    )


def write_warc(
    df: DataFrame, column: str, path: str, compression: str = "gzip"
) -> None:
    """Write a column's non-null records to a new directory, one WARC file per partition."""
    record = col(column)
    # The text writer passes bytes through unchanged and appends each record's final line feed.
    line = substring(record, 1, F.length(record) - 1).cast("string")
    df.where(record.isNotNull()).select(line).write.text(
        path, compression, lineSep="\n"
    )


def _iter_records(content: pa.Buffer) -> Iterator[bytes]:
    stream = io.BufferedReader(pa.BufferReader(content))
    if stream.peek(2).startswith(b"\x1f\x8b"):
        stream = gzip.GzipFile(fileobj=stream)
    try:
        while record := _read_next_record(stream):
            yield record
    except (EOFError, OSError, ValueError, zlib.error) as error:
        yield f"Unreadable from here on: {error}".encode()


def _read_next_record(stream: BinaryIO) -> bytes:
    lines = []
    for line in stream:
        if lines or line.strip():
            lines.append(line)
            if not line.strip():
                break
    if not lines:
        return b""
    header_bytes = b"".join(lines)
    length = int(parse_message(header_bytes).named.get("content-length", ""))
    block = stream.read(length) if 0 <= length < 1 << 31 else b""
    if len(block) != length:
        raise ValueError("block does not have its stated length")
    return header_bytes + block + b"\r\n\r\n"
