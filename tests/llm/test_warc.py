"""Tests for WARC processing. All records, including the malformed ones, are synthetic."""

import base64
import gzip
import hashlib
import json
import uuid
import zlib

import pytest

from loanloom.llm import warc
from loanloom.llm.web_responses import describe_response
from tests.llm.corpus import with_clashing_columns
from tests.support import table, collect_sorted_tuples, values

RECORDS_SCHEMA = "n int, record binary"
SAMPLE_HTML = (
    '<html><head><title>Caf&eacute;  news</title><style>p{}</style><script>x="</p>"</script></head>'
    '<body><!-- <p>hidden</p> --><p class="a>b">One <b>bold</b>\n word, 1 < 2.<br>Two</p>'
    "<a href='/x?a=1&amp;b=2'>link</a></body></html>"
).encode()


def digest(content: bytes) -> str:
    return "sha1:" + base64.b32encode(hashlib.sha1(content).digest()).decode()


def make_response_record(
    body: bytes = SAMPLE_HTML, http: str = "Content-Type: text/html", **headers: str
) -> bytes:
    block = f"HTTP/1.1 200 OK\r\n{http}\r\n\r\n".encode() + body
    fields = {
        "Type": "response",
        "Record_ID": "<urn:test:1>",
        "Date": "2020-02-03T04:05:06Z",
    } | headers
    header_text = "".join(
        f"WARC-{name.replace('_', '-')}: {value}\r\n" for name, value in fields.items()
    )
    return (
        f"WARC/1.0\r\n{header_text}Content-Length: {len(block)}\r\n\r\n".encode()
        + block
        + b"\r\n\r\n"
    )


def parse_warc_record(record: bytes) -> tuple[dict, bytes]:
    header_bytes, rest = bytes(record).split(b"\r\n\r\n", 1)
    version, *lines = header_bytes.decode().split("\r\n")
    headers = dict(line.split(": ", 1) for line in lines)
    assert (
        version == "WARC/1.1" and rest[int(headers["Content-Length"]) :] == b"\r\n\r\n"
    )
    assert headers["WARC-Block-Digest"] == digest(rest[:-4])
    return headers, rest[:-4]


def test_response_yields_two_linked_records_preserving_headers_and_digests(spark):
    http = "Content-Type: text/html\r\nSet-Cookie: a=1\r\nSet-Cookie: b=2;\r\n Path=/"
    source = make_response_record(
        http=http, Target_URI="http://example.com/é", Payload_Digest=digest(SAMPLE_HTML)
    )
    derived_rows = warc.derive_records(
        table(spark, RECORDS_SCHEMA, (1, source))
    ).collect()
    (metadata_headers, metadata_json), (conversion_headers, text) = (
        parse_warc_record(row.record) for row in derived_rows
    )
    for headers, linked_headers, warc_type in (
        (metadata_headers, conversion_headers, "metadata"),
        (conversion_headers, metadata_headers, "conversion"),
    ):
        assert (headers["WARC-Type"], headers["WARC-Refers-To"]) == (
            warc_type,
            "<urn:test:1>",
        )
        assert (headers["WARC-Target-URI"], headers["WARC-Date"]) == (
            "http://example.com/é",
            "2020-02-03T04:05:06Z",
        )
        assert (
            headers["WARC-Concurrent-To"]
            == linked_headers["WARC-Record-ID"]
            != headers["WARC-Record-ID"]
        )
        assert uuid.UUID(headers["WARC-Record-ID"][1:-1]).version == 8
    assert text.decode() == "Café news\nOne bold word, 1 < 2.\nTwo\nlink"
    metadata = json.loads(metadata_json)
    assert metadata["page"] == {"title": "Café news", "links": ["/x?a=1&b=2"]}
    assert [header["value"] for header in metadata["http"]["headers"]] == [
        "text/html",
        "a=1",
        "b=2; Path=/",
    ]
    assert {"name": "WARC-Payload-Digest", "value": digest(SAMPLE_HTML)} in metadata[
        "warc"
    ]["headers"]
    assert (
        metadata["http"]["payload_digest"] == digest(SAMPLE_HTML)
        and metadata["digests_match"]
    )


GZIPPED_BODY = gzip.compress(b"<p>packed</p>")


@pytest.mark.parametrize(
    ("body", "http", "text"),
    [
        (b"<p>caf\xe9</p>", "Content-Type: text/html; charset=ISO-8859-1", "café"),
        (b'<meta charset="latin-1">caf\xe9', "Server: x", "café"),
        (b"caf\xe9", "Content-Type: text/html; charset=nonsense", "caf�"),
        (b"a <b>\n c", "Content-Type: text/plain", "a <b>\n c"),
        (
            b"3\r\nabc\r\n2;x=y\r\nde\r\n0\r\n\r\n",
            "Transfer-Encoding: chunked",
            "abcde",
        ),
        (GZIPPED_BODY, "Content-Encoding: gzip", "packed"),
        (b"seen" + b"<script><a <!--" * 50_000, "Server: x", "seen"),
        (b"\x89PNG", "Content-Type: image/png", None),
    ],
    ids=[
        "header charset",
        "page charset",
        "unknown charset",
        "plain",
        "chunked",
        "gzip",
        "unclosed",
        "image",
    ],
)
def test_decodes_payloads_according_to_headers(body, http, text):
    result = describe_response(make_response_record(body, http))
    assert result.get("text") == text and "problem" not in result


@pytest.mark.parametrize(
    "wbits", [zlib.MAX_WBITS, -zlib.MAX_WBITS], ids=["wrapped", "bare"]
)
def test_decodes_zlib_wrapped_and_raw_deflate(wbits):
    result = describe_response(
        make_response_record(
            zlib.compress(b"<p>text", wbits=wbits), "Content-Encoding: deflate"
        )
    )
    assert result["text"] == "text"


def test_handles_edge_case_records_and_column_collisions(spark):
    long_body = b"<p>word</p>" * 300_000
    sources = [
        None,
        b"",
        make_response_record()[:-30],
        make_response_record(Type="request"),
        make_response_record(b""),
        make_response_record(b"not gzip", "Content-Encoding: gzip"),
        make_response_record(b"x", Block_Digest=digest(b"other")),
        make_response_record(long_body),
    ]
    records_df = table(
        spark,
        RECORDS_SCHEMA,
        *enumerate(sources),
        (None, make_response_record(b"x")),
        (None, make_response_record(b"x")),
    )
    derived_df = warc.derive_records(
        with_clashing_columns(records_df, "_source", "problem", "source")
    )
    summary_df = derived_df.selectExpr(
        "n", "warc_type", "problem IS NOT NULL", "source_digests_match"
    )
    assert collect_sorted_tuples(summary_df.filter("n < 7")) == [
        *((n, None, True, None) for n in range(3)),
        (4, "conversion", False, True),
        (4, "metadata", False, True),
        (5, "metadata", True, True),
        (6, "conversion", False, False),
        (6, "metadata", False, False),
    ]
    conversions_df = derived_df.filter("warc_type = 'conversion'")
    assert collect_sorted_tuples(
        conversions_df.filter("n IN (4, 7)").select("content_length", "_source")
    ) == [
        (0, "_source"),
        (5 * 300_000 - 1, "_source"),
    ]
    first, second = values(conversions_df.filter("n IS NULL"), "record")
    assert first == second


def test_handles_empty_input(spark):
    assert warc.derive_records(table(spark, RECORDS_SCHEMA)).isEmpty()


@pytest.mark.parametrize("compression", ["none", "gzip"])
def test_archives_round_trip_byte_for_byte(spark, tmp_path, compression):
    sources = [
        make_response_record(),
        make_response_record(bytes(range(256))),
        make_response_record(b"\r\n\r\n" + make_response_record()),
    ]
    warc.write_archives(
        table(spark, RECORDS_SCHEMA, *enumerate([*sources, None])),
        str(tmp_path / "out"),
        compression,
    )
    assert sorted(
        values(warc.read_archives(spark, str(tmp_path / "out")), "record")
    ) == sorted(sources)


def test_reports_truncated_gzip_member(spark, tmp_path):
    (tmp_path / "crawl.warc.gz").write_bytes(
        gzip.compress(make_response_record()) * 2
        + gzip.compress(make_response_record())[:60]
    )
    derived_df = warc.derive_records(warc.read_archives(spark, str(tmp_path)))
    assert collect_sorted_tuples(derived_df.groupBy("warc_type").count()) == [
        (None, 1),
        ("conversion", 2),
        ("metadata", 2),
    ]


MALFORMED_RECORDS = {
    "absurd length": b"WARC/1.1\r\nContent-Length: 99999999999999\r\n\r\nbody\r\n\r\n",
    "no length": b"WARC/1.1\r\nWARC-Type: response\r\n\r\nHTTP/1.1 200 OK\r\nContent-Length: 90\r\n\r\nbody\r\n\r\n",
    "headers cut short": b"WARC/1.1\r\nWARC-Type: resp\n",
    "stray text": b"junk\n \nContent-Length: 90\n\nmore\n\n",
}


@pytest.mark.parametrize("damage", MALFORMED_RECORDS)
def test_resumes_reading_after_malformed_record(spark, tmp_path, damage):
    content = (
        make_response_record() + MALFORMED_RECORDS[damage] + make_response_record()
    )
    (tmp_path / "plain.warc").write_bytes(content)
    (tmp_path / "packed.warc.gz").write_bytes(gzip.compress(content))
    derived_df = warc.derive_records(warc.read_archives(spark, str(tmp_path)))
    assert collect_sorted_tuples(derived_df.groupBy("warc_type").count()) == [
        (None, 2),
        ("conversion", 4),
        ("metadata", 4),
    ]


def test_reports_block_truncated_by_one_byte(spark, tmp_path):
    (tmp_path / "crawl.warc").write_bytes(make_response_record()[:-5])
    assert values(
        warc.derive_records(warc.read_archives(spark, str(tmp_path))), "problem"
    ) == ["record is cut short"]
