"""Read and write WARC records (ISO 28500) and parse the HTTP responses they contain."""

import base64
import hashlib
import re
import zlib
from collections.abc import Iterator
from typing import BinaryIO, NamedTuple

_BLANK_LINE = re.compile(rb"\r?\n\r?\n")
_HEADER_FOLD = re.compile(r"\r?\n[ \t]+")
_CHUNK_SIZE = re.compile(rb"\s*([0-9a-fA-F]+)[^\n]*\n")
_MAX_DECOMPRESSED_BYTES = 1 << 28


class MalformedRecord(ValueError):
    """Raised when a record or payload cannot be parsed. The message gives the reason."""


class Message(NamedTuple):
    """A WARC record or an HTTP response: a start line, ordered header fields, and a body."""

    first_line: str
    fields: list[tuple[str, str]]
    body: bytes

    @classmethod
    def parse(cls, data: bytes, protocol: str) -> "Message":
        """Parse a ``protocol`` message, splitting header and body at the first blank line."""
        if not data.startswith(f"{protocol}/".encode()) or not (
            blank := _BLANK_LINE.search(data)
        ):
            raise MalformedRecord(f"no {protocol} header")
        header = _HEADER_FOLD.sub(" ", data[: blank.start()].decode(errors="replace"))
        first_line, *lines = header.split("\n")
        parts = (line.partition(":") for line in lines)
        fields = [
            (name.strip(), value.strip()) for name, colon, value in parts if colon
        ]
        return cls(first_line.strip(), fields, data[blank.end() :])

    def headers(self) -> dict[str, str]:
        """Return the first value of each header field, keyed by lowercase name."""
        return {name.lower(): value for name, value in reversed(self.fields)}


def parse_record(data: bytes) -> Message:
    """Parse a WARC record and trim its body to the declared Content-Length."""
    record = Message.parse(data, "WARC")
    if (length := _content_length(record)) > len(record.body):
        raise MalformedRecord("truncated record")
    return record._replace(body=record.body[:length])


def format_record(fields: dict[str, str | None], body: bytes) -> bytes:
    """Serialize a WARC record, omitting empty fields and adding the block digest and length."""
    fields = fields | {
        "WARC-Block-Digest": digest(body),
        "Content-Length": str(len(body)),
    }
    lines = [f"{name}: {value}\r\n" for name, value in fields.items() if value]
    return "".join(["WARC/1.1\r\n", *lines, "\r\n"]).encode() + body + b"\r\n\r\n"


def split_records(archive: BinaryIO) -> Iterator[bytes]:
    """Yield records from an uncompressed stream, resuming at the next header after corrupt data."""
    for line in archive:
        if not line.startswith(b"WARC/"):
            continue
        lines = [line]
        while lines[-1].strip():
            lines.append(archive.readline())
        header = b"".join(lines)
        try:
            length = _content_length(Message.parse(header, "WARC"))
        except MalformedRecord:
            yield header
        else:
            body = archive.read(length)
            yield header + body + (b"\r\n\r\n" if len(body) == length else b"")


def digest(data: bytes) -> str:
    """Return the SHA-1 digest in the conventional WARC format, ``sha1:<base32>``."""
    return "sha1:" + base64.b32encode(hashlib.sha1(data).digest()).decode()


def digest_holds(declared: str | None, data: bytes) -> bool | None:
    """Verify an ``algorithm:value`` digest in base32 or hex; None if missing or unsupported."""
    algorithm, _, value = (declared or "").lower().partition(":")
    if algorithm not in ("md5", "sha1", "sha256", "sha512"):
        return None
    actual = hashlib.new(algorithm, data).digest()
    value = value.rstrip("=")
    return value == actual.hex() or value == base64.b32encode(
        actual
    ).decode().lower().rstrip("=")


def extract_payload(response: Message) -> bytes:
    """Return the HTTP response body, decoding chunked transfer encoding if present."""
    body, offset, chunks = response.body, 0, []
    is_chunked = "chunked" in response.headers().get("transfer-encoding", "").lower()
    # Some crawlers store the dechunked body but keep the original Transfer-Encoding header.
    if not is_chunked or not _CHUNK_SIZE.match(body):
        return body
    while (size_line := _CHUNK_SIZE.match(body, offset)) and (
        size := int(size_line[1], 16)
    ):
        offset = min(size_line.end() + size, len(body))
        chunks.append(body[size_line.end() : offset])
    return b"".join(chunks)


def decompress_payload(data: bytes, content_encoding: str) -> bytes:
    """Decompress a payload according to its Content-Encoding."""
    if content_encoding in ("", "identity"):
        return data
    if content_encoding not in ("gzip", "x-gzip", "deflate"):
        raise MalformedRecord("unknown content coding")
    # Auto-detect a gzip or zlib header if present; otherwise assume raw deflate.
    wbits = zlib.MAX_WBITS | 32 if data[:1] in (b"\x1f", b"\x78") else -zlib.MAX_WBITS
    decompressor = zlib.decompressobj(wbits)
    try:
        data = decompressor.decompress(data, _MAX_DECOMPRESSED_BYTES)
    except zlib.error as error:
        raise MalformedRecord("damaged content coding") from error
    if decompressor.unconsumed_tail:
        raise MalformedRecord("payload inflates to over 256 MiB")
    return data


def _content_length(record: Message) -> int:
    length = record.headers().get("content-length", "")
    if not re.fullmatch("[0-9]{1,10}", length):
        raise MalformedRecord("no content length")
    return int(length)
