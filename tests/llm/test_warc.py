"""Tests that derived WARC records reference their source. All records and pages are synthetic."""

import gzip
import json

import pyarrow as pa
import pytest

from shoptrail.llm.html_text import parse_html
from shoptrail.llm.warc import derive_records, read_archives, write_archives
from shoptrail.llm.warc_records import digest, format_record, parse_record
from tests.llm.corpora import table

MARKUP = """<!DOCTYPE html><title>Caf&eacute;</title><script>let p = "</p>";</script><!-- <p>no -->
<p>One <b>bold</b>\n word &lt; 2<br><a title="a > b" href='/menu?a=1&amp;b=2'>Menü</a>"""


def make_response_record(body: bytes, *http_headers: str, **warc_headers: str) -> bytes:
    http_head = "\r\n".join(["HTTP/1.1 200 OK", *http_headers, "", ""]).encode()
    default_headers = {
        "WARC-Type": "response",
        "WARC-Record-ID": "<urn:test:1>",
        "WARC-Date": "2024-03-10T00:00:00Z",
        "WARC-Target-URI": "https://cafe.example/",
    }
    return format_record(default_headers | warc_headers, http_head + body)


def run_derive_records(session, records):
    return derive_records(
        table(session, enumerate(records), number=pa.int64(), record=pa.binary())
    )


def test_parse_html_extracts_visible_text_title_and_links():
    assert parse_html(MARKUP) == (
        "Café\nOne bold word < 2\nMenü",
        "Café",
        [("a", "/menu?a=1&b=2")],
    )


@pytest.mark.parametrize("opening", ["<a ", '<a b="', "<!--", "<script>"])
def test_unclosed_markup_takes_linear_time(opening):
    assert parse_html("1 < 2" + opening * 200_000).text == "1 < 2"


def test_derived_records_reference_source_and_preserve_headers_and_digests(session):
    payload_digest = digest(MARKUP.encode())
    digest_header = {"WARC-Payload-Digest": payload_digest}
    source = make_response_record(
        MARKUP.encode(), "Vary: a", "Vary: b", **digest_header
    )
    row, duplicate_row = (
        run_derive_records(session, [source] * 2).drop("number").collect()
    )
    assert row == duplicate_row and row.problem is None and row.digests_hold

    for record_type in ("metadata", "conversion"):
        record = parse_record(row[f"{record_type}_record"])
        assert record.headers().items() >= {
            ("warc-type", record_type),
            ("warc-record-id", row[f"{record_type}_id"]),
            ("warc-refers-to", "<urn:test:1>"),
            ("warc-date", "2024-03-10T00:00:00Z"),
            ("warc-target-uri", "https://cafe.example/"),
            ("warc-block-digest", digest(record.body)),
        }
    assert (
        parse_record(row.conversion_record).body.decode()
        == parse_html(MARKUP).text
        == row.text
    )
    metadata = json.loads(parse_record(row.metadata_record).body)
    assert list(map(tuple, metadata["warc"]["headers"])) == parse_record(source).fields
    assert metadata["http"]["headers"] == [["Vary", "a"], ["Vary", "b"]]
    assert metadata["payload"]["digest"] == payload_digest == row.payload_digest
    assert metadata["conversion_id"] == row.conversion_id != row.metadata_id


def test_decodes_http_encodings_and_charsets(session):
    compressed = gzip.compress("<p>Größe".encode("latin-1"))
    chunks = b"5\r\n%b\r\n%x;note\r\n%b\r\n0\r\n\r\n" % (
        compressed[:5],
        len(compressed) - 5,
        compressed[5:],
    )
    encoding_headers = "Transfer-Encoding: chunked", "Content-Encoding: gzip"
    records = [
        make_response_record(
            chunks, "Content-Type: text/html;\r\n charset=ISO-8859-1", *encoding_headers
        ),
        make_response_record('<meta charset="cp1252">Größe'.encode("cp1252")),
        make_response_record(
            "Größe".encode(), "Content-Type: text/plain; charset=unheard-of"
        ),
    ]
    assert [row.text for row in run_derive_records(session, records).collect()] == [
        "Größe"
    ] * 3


def test_edge_case_records_are_retained_with_error_reason(session):
    cases = [
        (None, "no WARC header", False),
        (b"", "no WARC header", False),
        (b"WARC/1.0\r\nContent-Length: many\r\n\r\n", "no content length", False),
        (make_response_record(b"cut short")[:-9], "truncated record", False),
        (
            make_response_record(b"", **{"WARC-Type": "request"}),
            "not a response with an id",
            False,
        ),
        (make_response_record(b"GIF89a", "Content-Type: image/gif"), "not text", True),
        (
            make_response_record(b"\x1f damaged", "Content-Encoding: gzip"),
            "damaged content coding",
            True,
        ),
        (
            make_response_record(b"+2AA-", "Content-Type: text/plain; charset=utf-7"),
            None,
            True,
        ),
        (make_response_record(b""), None, True),
        (make_response_record(b"<p>long" * 300_000), None, True),
    ]
    rows = (
        run_derive_records(session, [record for record, *_ in cases])
        .sort("number")
        .collect()
    )
    assert [(row.problem, bool(row.metadata_record)) for row in rows] == [
        c[1:] for c in cases
    ]
    assert rows[-1].text.count("long") == 300_000
    tampered_record = make_response_record(b"true").replace(b"true", b"fake")
    assert run_derive_records(session, [tampered_record]).first().digests_hold is False
    assert run_derive_records(session, []).collect() == []


def test_records_round_trip_through_archives(session, tmp_path):
    records = [
        make_response_record(b"\xff\x00\r\n\r\nWARC/1.1\r\n"),
        make_response_record(MARKUP.encode()),
        None,
    ]
    records_df = table(session, zip(records), record=pa.binary())
    write_archives(records_df, "record", str(tmp_path / "out"))
    (tmp_path / "out" / "damaged.warc.gz").write_bytes(gzip.compress(records[1])[:-30])
    actual = [
        row.record for row in read_archives(session, str(tmp_path / "out")).collect()
    ]
    assert sorted(actual, key=repr) == sorted(records, key=repr)
