"""Build and parse the WARC 1.1 records of a web page archive."""

from __future__ import annotations

import base64
import hashlib
import uuid
from collections.abc import Iterator
from typing import BinaryIO, NamedTuple
from urllib.parse import quote

# The standard WARC profile for revisit records with an identical payload.
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

_HTTP_HEADER = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
_URI_PUNCTUATION = "%:/?#[]@!$&'()*+,;="


class Capture(NamedTuple):
    """Identifies a record by page id, URL, payload SHA-1 and the number of preceding duplicate rows."""

    page_id: int | None
    url: str | None
    payload_sha1: bytes
    repeat: int = 0

    @property
    def record_id(self) -> str:
        return _record_id(
            f"{self.page_id} {self.payload_sha1.hex()} {self.repeat} {self.url}"
        )

    @property
    def uri(self) -> str:
        return (
            quote(self.url, _URI_PUNCTUATION)
            if self.url
            else f"urn:page:{self.page_id}"
        )


class Record(NamedTuple):
    headers: dict[str, str]
    block: bytes


def base32(digest: bytes) -> str:
    return base64.b32encode(digest).decode()


def build_info_record(label: str, date: str) -> bytes:
    """Build the ``warcinfo`` record that starts each file."""
    headers = {
        "WARC-Type": "warcinfo",
        "WARC-Record-ID": _record_id(label),
        "WARC-Date": date,
    }
    block = b"software: skyledger\r\nformat: WARC File Format 1.1\r\n"
    return _serialize_record(
        headers | {"Content-Type": "application/warc-fields"}, block
    )


def build_page_record(
    capture: Capture, payload: bytes, date: str, original: Capture | None = None
) -> bytes:
    """Build a response record or, if ``original`` is given, a revisit record with HTTP headers but no payload."""
    http_headers = _HTTP_HEADER % len(payload)
    headers = {
        "WARC-Type": "revisit" if original else "response",
        "WARC-Record-ID": capture.record_id,
        "WARC-Date": date,
        "WARC-Target-URI": capture.uri,
        "WARC-Payload-Digest": f"sha1:{base32(capture.payload_sha1)}",
        "Page-ID": capture.page_id,
        "Content-Type": "application/http; msgtype=response",
    }
    if not original:
        return _serialize_record(headers, http_headers + payload)
    revisit_headers = {
        "WARC-Profile": REVISIT_PROFILE,
        "WARC-Refers-To": original.record_id,
        "WARC-Refers-To-Target-URI": original.uri,
        "WARC-Refers-To-Date": date,
        "Refers-To-Page-ID": original.page_id,
    }
    return _serialize_record(headers | revisit_headers, http_headers)


def read_records(stream: BinaryIO) -> Iterator[Record]:
    """Yield the records of an uncompressed stream, raising an error on a truncated record or digest mismatch."""
    while version := stream.readline():
        if not version.startswith(b"WARC/"):
            raise ValueError(
                f"expected the start of a WARC record, found {version[:40]!r}"
            )
        headers = parse_fields(
            b"\n".join(iter(lambda: stream.readline().rstrip(b"\r\n"), b""))
        )
        block = stream.read(int(headers["Content-Length"]))
        if stream.read(4) != b"\r\n\r\n" or headers["WARC-Block-Digest"] != _digest(
            block
        ):
            raise ValueError(f"record {headers['WARC-Record-ID']} is damaged")
        yield Record(headers, block)


def parse_fields(raw_headers: bytes) -> dict[str, str]:
    """Parse the ``name: value`` lines of a WARC or HTTP header."""
    fields = (line.decode().partition(":") for line in raw_headers.splitlines())
    return {name: value.strip() for name, colon, value in fields if colon}


def _record_id(name: str) -> str:
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, name).urn}>"


def _digest(block: bytes) -> str:
    return f"sha1:{base32(hashlib.sha1(block).digest())}"


def _serialize_record(headers: dict[str, object], block: bytes) -> bytes:
    headers = headers | {
        "WARC-Block-Digest": _digest(block),
        "Content-Length": len(block),
    }
    header_lines = "".join(
        f"{name}: {value}\r\n" for name, value in headers.items() if value is not None
    )
    return b"WARC/1.1\r\n%b\r\n%b\r\n\r\n" % (header_lines.encode(), block)
