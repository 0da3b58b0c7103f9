"""Test WARC I/O and derived records. All responses are synthetic, some deliberately malformed."""

import gzip
import json
import zlib

from pyspark.sql.functions import lit

from cellgauge.llm import warc
from cellgauge.llm.warc_derivatives import derive_records
from tests.llm.support import table
from tests.support import collect_sorted_tuples

PAGE = '<title>Café</title><p>Café &amp; <a href="/tea?a=1&amp;b=2">tea</a></p><script>x</script>Bye'


def make_response_record(payload, http_headers="", **warc_headers):
    headers = {
        "WARC-Type": "response",
        "WARC-Record-ID": f"<urn:test:{zlib.crc32(payload)}>",
        "WARC-Date": "2026-01-02T03:04:05Z",
        "WARC-Target-URI": "https://example.org/",
        "WARC-Payload-Digest": warc.compute_digest(payload),
    }
    block = f"HTTP/1.1 200 OK\r\n{http_headers}\r\n".encode() + payload
    return warc.build_record(headers | warc_headers, block)


def collect_derived_records(spark, records):
    df = table(spark, [(record,) for record in records], "record binary")
    return derive_records(df.withColumn("problem", lit(0))).collect()


def test_derived_records_reference_response_and_preserve_headers(spark):
    raw = make_response_record(
        PAGE.encode(), "Set-Cookie: a\r\nSet-Cookie: b\r\n c\r\n"
    )
    row, duplicate_row = collect_derived_records(spark, [raw, raw])
    records = (raw, row.metadata_record, row.conversion_record)
    source, metadata, conversion = map(warc.parse_record, records)
    assert row == duplicate_row and row.digests_match and row.problem is None
    assert (
        len(
            {
                record.named["warc-record-id"]
                for record in (source, metadata, conversion)
            }
        )
        == 3
    )
    for record, record_type in ((metadata, "metadata"), (conversion, "conversion")):
        assert record.named["warc-type"] == record_type
        assert (
            record.named["warc-refers-to"]
            == source.named["warc-record-id"]
            == row.response_id
        )
        assert record.named["warc-target-uri"] == "https://example.org/"
        assert warc.matches_digest(record.body, record.named["warc-block-digest"])
    fields = json.loads(metadata.body)
    assert conversion.body.decode() == "Café & tea\nBye" and fields["title"] == "Café"
    assert list(map(tuple, fields["warc_headers"])) == source.headers
    assert fields["http_headers"] == [["Set-Cookie", "a"], ["Set-Cookie", "b c"]]
    assert fields["payload_digest"] == source.named["warc-payload-digest"]
    assert fields["conversion_id"] == conversion.named["warc-record-id"]
    assert fields["references"] == [{"element": "a", "href": "/tea?a=1&b=2"}]
    assert warc.compute_digest(b"") == "sha1:3I42H3S6NNFQ2MSVX7XZKYAYSCX5QBYJ"


def test_payloads_are_decompressed_and_decoded(spark):
    gzipped = gzip.compress(PAGE.encode())
    text = "Café & tea\nBye"
    chunked = b"5\r\n%b\r\n%x;x\r\n%b\r\n0\r\n\r\n" % (
        gzipped[:5],
        len(gzipped) - 5,
        gzipped[5:],
    )
    cases = {
        make_response_record(
            chunked, "Transfer-Encoding: chunked\r\nContent-Encoding: gzip\r\n"
        ): text,
        make_response_record(
            zlib.compress(PAGE.encode(), wbits=-15), "Content-Encoding: deflate\r\n"
        ): text,
        make_response_record(
            PAGE.encode("latin-1"), "Content-Type: text/html; charset=ISO-8859-1\r\n"
        ): text,
        make_response_record(
            "<meta charset=shift_jis>通信".encode("shift_jis")
        ): "通信",
        make_response_record(
            b"a <b>", "Content-Type: text/plain; charset=unheard-of\r\n"
        ): "a <b>",
        make_response_record(b""): "",
        make_response_record(b"<p>long" * 100_000): "\n".join(["long"] * 100_000),
    }
    rows = collect_derived_records(spark, cases)
    texts = [warc.parse_record(row.conversion_record).body.decode() for row in rows]
    assert texts == list(cases.values())


def test_every_unusable_record_is_reported(spark):
    request = make_response_record(b"", **{"WARC-Type": "request"})
    unusable = [None, b"", b"WARC/1.1\r\n", make_response_record(b"cut")[:-9], request]
    headers = ("Content-Type: image/png\r\n", "Content-Encoding: gzip\r\n")
    no_text = [make_response_record(b"xx", header) for header in headers]
    *rows, tampered = collect_derived_records(
        spark,
        [*unusable, *no_text, make_response_record(b"old").replace(b"old", b"new")],
    )
    assert all(row.problem and row.conversion_record is None for row in rows)
    assert [row.metadata_record is None for row in rows] == [True] * 5 + [False] * 2
    assert tampered.digests_match is False and tampered.conversion_record


def test_write_read_round_trip_preserves_bytes(spark, tmp_path):
    records = [
        make_response_record(bytes(range(256))),
        make_response_record(make_response_record(b"nested")),
        make_response_record(b""),
    ]
    df = table(spark, [(record,) for record in (*records, None)], "record binary")
    for compression in ("gzip", "none"):
        warc.write_warc(df, "record", f"{tmp_path}/{compression}", compression)
        loaded_df = warc.read_warc(spark, f"{tmp_path}/{compression}")
        assert collect_sorted_tuples(loaded_df, "record") == sorted(
            (record,) for record in records
        )


def test_truncated_file_keeps_valid_records_and_reports_error(spark, tmp_path):
    members = [
        gzip.compress(make_response_record(payload))
        for payload in (b"one", b"two" * 50)
    ]
    (tmp_path / "crawl.warc.gz").write_bytes(b"".join(members)[:-30])
    df = derive_records(warc.read_warc(spark, str(tmp_path)))
    assert collect_sorted_tuples(df, "position", "problem") == [
        (0, None),
        (1, "not a WARC record"),
    ]
