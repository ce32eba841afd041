"""Derive a metadata record and a plain-text conversion record from each WARC response."""

import gzip
import io
import json
import re
import uuid
import zlib
from collections.abc import Iterator
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, substring, udtf

from shoptrail.llm import warc_records as records
from shoptrail.llm.batches import with_row_udf_columns
from shoptrail.llm.html_text import Page, parse_html
from shoptrail.llm.warc_records import MalformedRecord, Message

_CHARSET = re.compile(rb"""charset\s*=\s*["']?([\w-]+)""", re.IGNORECASE)


class _DerivedRecords(NamedTuple):
    problem: str | None
    refers_to: str | None = None
    target_uri: str | None = None
    payload_digest: str | None = None
    digests_hold: bool | None = None
    metadata_id: str | None = None
    metadata_record: bytes | None = None
    conversion_id: str | None = None
    conversion_record: bytes | None = None
    title: str | None = None
    text: str | None = None


_DERIVED_RECORDS_SCHEMA = """problem string, refers_to string, target_uri string, payload_digest string,
    digests_hold boolean, metadata_id string, metadata_record binary, conversion_id string,
    conversion_record binary, title string, text string"""


def derive_records(responses: DataFrame) -> DataFrame:
    """Add the records derived from each WARC response in the binary column ``record``.

    ``conversion_record`` contains the page's ``text``. ``metadata_record`` contains JSON with the
    source's WARC and HTTP headers and digests, the ``title``, the links and the ``conversion_id``.
    Both reference the source in ``WARC-Refers-To`` (also returned as ``refers_to``) and use its date.
    Their IDs are deterministic given the source, so a retried task writes the same bytes.
    ``digests_hold`` indicates whether the source's declared digests match its content, and is null
    if it declares none.

    No rows are dropped. ``problem`` explains why a row has no conversion record (e.g. a non-text
    payload) or no derived records at all (e.g. a null, malformed or non-response record). Duplicate
    rows get identical results. Existing columns with the same names as the outputs are overwritten.
    """
    return with_row_udf_columns(
        responses,
        _derive_from_response,
        _DERIVED_RECORDS_SCHEMA,
        col("record").cast("binary"),
    )


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """Read plain or gzipped WARC files as one row per ``record``, with its ``file`` and ``number``.

    Each file is read by a single task and can be at most 2 GB on disk. If its gzip stream is
    corrupt, a null record is emitted after the readable records.
    """

    @udtf(returnType="file string, number long, record binary")
    class Records:
        def eval(self, row) -> Iterator[tuple]:
            archive = io.BytesIO(row.content)
            record_number = 0
            if row.content.startswith(b"\x1f\x8b"):
                archive = gzip.GzipFile(fileobj=archive)
            try:
                for record in records.split_records(archive):
                    yield row.path, record_number, record
                    record_number += 1
            except (EOFError, gzip.BadGzipFile, zlib.error):
                yield row.path, record_number, None

    return Records(
        spark.read.format("binaryFile").load(path).select("path", "content").asTable()
    )


def write_archives(df: DataFrame, column: str, path: str) -> None:
    """Write the non-null records in ``column`` to a new directory as gzipped WARC files."""
    # The text writer passes bytes through, and its line separator restores the final newline stripped here.
    record = substring(column, 1, length(column) - 1).cast("string")
    df.filter(col(column).isNotNull()).select(record).write.text(
        path, "gzip", lineSep="\n"
    )


def _derive_from_response(data: bytes | None) -> _DerivedRecords:
    try:
        source = records.parse_record(data or b"")
        headers = source.headers()
        if headers.get("warc-type") != "response" or not headers.get("warc-record-id"):
            raise MalformedRecord("not a response with an id")
        response = Message.parse(source.body, "HTTP")
    except MalformedRecord as error:
        return _DerivedRecords(str(error))

    payload = records.extract_payload(response)
    error_message = conversion_id = conversion_record = None
    try:
        page = _parse_payload(response.headers(), payload)
        conversion_id, conversion_record = _build_derived_record(
            "conversion", headers, "text/plain", page.text
        )
    except MalformedRecord as error:
        error_message, page = str(error), Page(None, None, [])

    payload_digest = headers.get("warc-payload-digest") or records.digest(payload)
    digests_valid = _verify_digests(source, response, payload)
    metadata = {
        "warc": {"version": source.first_line, "headers": source.fields},
        "http": {"status_line": response.first_line, "headers": response.fields},
        "payload": {
            "length": len(payload),
            "digest": payload_digest,
            "verified": digests_valid,
        },
        "title": page.title,
        "links": [{"element": element, "url": url} for element, url in page.links],
        "conversion_id": conversion_id,
    }
    body = json.dumps(metadata, ensure_ascii=False)
    return _DerivedRecords(
        error_message,
        headers["warc-record-id"],
        headers.get("warc-target-uri"),
        payload_digest,
        digests_valid,
        *_build_derived_record("metadata", headers, "application/json", body),
        conversion_id,
        conversion_record,
        page.title,
        page.text,
    )


def _build_derived_record(
    record_type: str, source_headers: dict[str, str], media_type: str, body: str
) -> tuple[str, bytes]:
    """Build a record that refers to the source record, and return its ID and serialised bytes."""
    uuid_name = f"{source_headers['warc-record-id']}#{record_type}"
    record_id = f"<{uuid.uuid5(uuid.NAMESPACE_URL, uuid_name).urn}>"
    fields = {
        "WARC-Type": record_type,
        "WARC-Record-ID": record_id,
        "WARC-Date": source_headers.get("warc-date"),
        "WARC-Target-URI": source_headers.get("warc-target-uri"),
        "WARC-Refers-To": source_headers["warc-record-id"],
        "WARC-Truncated": (
            source_headers.get("warc-truncated")
            if record_type == "conversion"
            else None
        ),
        "Content-Type": f"{media_type}; charset=utf-8",
    }
    return record_id, records.format_record(fields, body.encode())


def _verify_digests(source: Message, response: Message, payload: bytes) -> bool | None:
    headers = source.headers()
    block_digest = headers.get("warc-block-digest")
    payload_digest = headers.get("warc-payload-digest")
    # Crawlers differ on whether the payload digest includes the transfer encoding.
    verify_digest = records.digest_holds
    payload_valid = verify_digest(payload_digest, payload) or verify_digest(
        payload_digest, response.body
    )
    checks = {verify_digest(block_digest, source.body), payload_valid} - {None}
    return all(checks) if checks else None


def _parse_payload(headers: dict[str, str], payload: bytes) -> Page:
    """Parse a text payload using the charset declared in its header or markup, defaulting to UTF-8."""
    content_type = headers.get("content-type", "text/html").lower()
    if not content_type.startswith(("text/", "application/xhtml")):
        raise MalformedRecord("not text")
    data = records.decompress_payload(
        payload, headers.get("content-encoding", "").lower()
    )
    charset = _CHARSET.search(content_type.encode()) or _CHARSET.search(data, 0, 1024)
    try:
        text = data.decode(charset[1].decode() if charset else "utf-8", "replace")
    except (LookupError, UnicodeError):
        text = data.decode(errors="replace")
    # Some charsets can decode to lone surrogates, which UTF-8 cannot encode.
    text = text.encode(errors="replace").decode("utf-8-sig")
    return parse_html(text) if "html" in content_type else Page(text, None, [])
