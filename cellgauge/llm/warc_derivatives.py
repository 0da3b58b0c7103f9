"""Derive a metadata record and a plain-text conversion record from each WARC response.

Both reference the source response in ``WARC-Refers-To``. The metadata record preserves all of the
response's WARC headers, HTTP headers and digests, so extracted text can be traced to its source.
"""

from __future__ import annotations

import json
import re
import uuid
import zlib

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from cellgauge.llm.frames import with_arrow_columns
from cellgauge.llm.html_blocks import parse_attributes, parse_page
from cellgauge.llm.warc import (
    Message,
    build_record,
    compute_digest,
    matches_digest,
    parse_message,
    parse_record,
)

# Payloads that decompress beyond this size are reported in ``problem`` to avoid exhausting memory.
MAX_DECOMPRESSED_BYTES = 256 << 20

_RESULT_SCHEMA = (
    "response_id string, target_uri string, digests_match boolean, problem string, "
    "metadata_record binary, conversion_record binary"
)
_CHARSET_RE = re.compile(rb"""charset\s*=\s*["']?([\w.:-]+)""", re.IGNORECASE)
_CHUNK_SIZE_RE = re.compile(rb"\s*([0-9a-fA-F]+)[^\n]*\n")
# Number of leading bytes that browsers scan for a charset declaration.
_PRESCAN_BYTES = 1024


def derive_records(
    df: DataFrame, record_column: str = "record", created_at: str | None = None
) -> DataFrame:
    """Add derived columns for each WARC record, replacing existing columns with the same names.

    Adds ``response_id``, ``target_uri``, ``digests_match`` (null if there are no digests to verify),
    ``problem``, ``metadata_record`` and ``conversion_record``. Record IDs are derived from the
    response ID, and the date is ``created_at`` (default: the response date), so duplicate rows and
    reruns produce identical bytes.

    Null, empty, malformed and non-response records get a ``problem`` and no derived records. A
    response whose payload is not text or cannot be decompressed gets a metadata record and a
    ``problem``. Long payloads are not truncated, all rows are preserved, and no shuffle is needed.
    """

    def process_batch(raw_records: pa.Array) -> list:
        return list(
            zip(
                *(
                    _build_derivatives(raw or b"", created_at)
                    for raw in raw_records.to_pylist()
                )
            )
        )

    return with_arrow_columns(df, [col(record_column)], _RESULT_SCHEMA, process_batch)


def _build_derivatives(raw: bytes, created_at: str | None) -> tuple:
    try:
        record = parse_record(raw)
    except ValueError as error:
        return None, None, None, str(error), None, None
    response_id, uri, date = map(
        record.named.get, ("warc-record-id", "warc-target-uri", "warc-date")
    )
    if record.named.get("warc-type") != "response" or not response_id:
        return None, uri, None, "not a response with an id", None, None

    metadata, text = _extract_metadata_and_text(record)
    shared_headers = {
        "WARC-Date": created_at or date,
        "WARC-Target-URI": uri,
        "WARC-Refers-To": response_id,
        "WARC-Warcinfo-ID": record.named.get("warc-warcinfo-id"),
    }
    conversion_record = None
    if text is not None:
        headers = _build_derivative_headers(
            "conversion", response_id, "text/plain; charset=utf-8"
        )
        conversion_record = build_record(
            headers | shared_headers, text.encode(errors="replace")
        )
        metadata["conversion_id"] = headers["WARC-Record-ID"]
    headers = _build_derivative_headers("metadata", response_id, "application/json")
    metadata_record = build_record(
        headers | shared_headers, json.dumps(metadata).encode()
    )
    return (
        response_id,
        uri,
        metadata["digests_match"],
        metadata.get("problem"),
        metadata_record,
        conversion_record,
    )


def _build_derivative_headers(
    record_type: str, response_id: str, content_type: str
) -> dict[str, str]:
    record_id = (
        f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, f'{response_id}#{record_type}')}>"
    )
    return {
        "WARC-Type": record_type,
        "WARC-Record-ID": record_id,
        "Content-Type": content_type,
    }


def _extract_metadata_and_text(record: Message) -> tuple[dict, str | None]:
    """Return a response's metadata and plain text (``None`` if no text can be extracted)."""
    metadata = {"warc_headers": record.headers}
    text = None
    digest_checks = [matches_digest(record.body, record.named.get("warc-block-digest"))]
    try:
        if not record.body.startswith(b"HTTP/"):
            raise ValueError("not an HTTP response")
        response = parse_message(record.body)
        expected_digest = record.named.get("warc-payload-digest")
        metadata |= {
            "http_status": response.first_line,
            "http_headers": response.headers,
        }
        is_chunked = "chunked" in response.named.get("transfer-encoding", "").lower()
        payload = _decode_chunked_body(response.body) if is_chunked else response.body
        metadata |= {
            "payload_length": len(payload),
            "payload_digest": expected_digest or compute_digest(payload),
        }
        # Some crawlers include the chunk framing in the payload digest, so accept either form.
        digest_checks.append(
            matches_digest(payload, expected_digest)
            or matches_digest(response.body, expected_digest)
        )
        text = _extract_plain_text(
            response, _decompress_payload(payload, response), metadata
        )
    except (ValueError, zlib.error) as error:
        metadata["problem"] = str(error)
    digest_checks = [check for check in digest_checks if check is not None]
    return (
        metadata | {"digests_match": all(digest_checks) if digest_checks else None},
        text,
    )


def _extract_plain_text(response: Message, content: bytes, metadata: dict) -> str:
    """Return a page's visible text, one line per block, and add its title and links to ``metadata``."""
    content_type = response.named.get("content-type", "text/html").lower()
    if "html" not in content_type and not content_type.startswith("text/"):
        raise ValueError("payload is not text")
    charset_match = _CHARSET_RE.search(content_type.encode()) or _CHARSET_RE.search(
        content[:_PRESCAN_BYTES]
    )
    try:
        text = content.decode(
            charset_match[1].decode() if charset_match else "utf-8", "replace"
        )
    except (LookupError, UnicodeError):
        text = content.decode(errors="replace")
    if "html" not in content_type:
        return text
    page = parse_page(text)
    references = [
        {**parse_attributes(raw), "element": tag} for tag, raw in page.references
    ]
    metadata |= {"title": page.title, "references": references}
    return "\n".join([block.text for block in page.blocks])


def _decode_chunked_body(body: bytes) -> bytes:
    """Decode chunked transfer encoding; return the body unchanged if it has no chunk framing."""
    chunks, offset = [], 0
    while (size_match := _CHUNK_SIZE_RE.match(body, offset)) and (
        size := int(size_match[1], 16)
    ):
        offset = min(size_match.end() + size, len(body))
        chunks.append(body[size_match.end() : offset])
    return b"".join(chunks) if chunks or size_match else body


def _decompress_payload(payload: bytes, response: Message) -> bytes:
    encoding = response.named.get("content-encoding", "").lower()
    if encoding in ("", "identity") or not payload:
        return payload
    if encoding not in ("gzip", "x-gzip", "deflate"):
        raise ValueError(f"unsupported content encoding {encoding}")
    has_header = encoding != "deflate" or int.from_bytes(payload[:2]) % 31 == 0
    decompressor = zlib.decompressobj(
        zlib.MAX_WBITS | 32 if has_header else -zlib.MAX_WBITS
    )
    content = decompressor.decompress(payload, MAX_DECOMPRESSED_BYTES)
    if decompressor.unconsumed_tail:
        raise ValueError("payload inflates beyond the limit")
    return content
