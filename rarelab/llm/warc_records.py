"""Serialize and parse WARC 1.1 response and revisit records for HTML pages."""

from __future__ import annotations

import base64
import hashlib
import string
import uuid
from collections.abc import Iterator
from typing import BinaryIO, NamedTuple
from urllib.parse import quote

VERSION = "WARC/1.1"
# Standard WARC profile for a revisit whose payload is identical to an earlier record's.
IDENTICAL_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)
_DOUBLE_CRLF = b"\r\n\r\n"


class Capture(NamedTuple):
    """Identifies the page stored in a record. A missing ``url`` is represented by an empty string."""

    url: str
    page_id: int | None


def sha1_base32(data: bytes) -> str:
    """Return the Base32 SHA-1 digest used by WARC tools, without the ``sha1:`` prefix."""
    return base64.b32encode(hashlib.sha1(data).digest()).decode()


def format_record(
    page: Capture, payload: bytes, date: str, original: Capture | None = None
) -> bytes:
    """Serialize a response record, or a revisit record if ``original`` is given. Headers are deterministic."""
    digest = sha1_base32(payload)
    http = _format_headers(
        "HTTP/1.1 200 OK",
        {"Content-Type": "text/html; charset=utf-8", "Content-Length": len(payload)},
    )
    block = http if original else http + payload
    fields = {
        "WARC-Type": "revisit" if original else "response",
        "WARC-Record-ID": _record_id(page, digest, date),
        "WARC-Date": date,
        "WARC-Target-URI": _target_uri(page),
        "WARC-Payload-Digest": f"sha1:{digest}",
        "WARC-Block-Digest": f"sha1:{sha1_base32(block)}",
        "Page-ID": page.page_id,
    }
    if original:
        fields |= {
            "WARC-Profile": IDENTICAL_PAYLOAD_PROFILE,
            "WARC-Refers-To": _record_id(original, digest, date),
            "WARC-Refers-To-Target-URI": _target_uri(original),
            "WARC-Refers-To-Date": date,
            "WARC-Truncated": "length",
            "Refers-To-Page-ID": original.page_id,
        }
    fields |= {
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    return _format_headers(VERSION, fields) + block + _DOUBLE_CRLF


def parse_records(stream: BinaryIO) -> Iterator[dict]:
    """Parse a stream of records produced by :func:`format_record`. Raises on a length or digest mismatch."""
    while first_line := stream.readline():
        if not first_line.startswith(b"WARC/"):
            raise ValueError(f"a WARC record cannot start with {first_line[:40]!r}")
        fields = _fields(iter(lambda: stream.readline().rstrip(b"\r\n"), b""))
        block = stream.read(int(fields["Content-Length"]))
        if (
            stream.read(len(_DOUBLE_CRLF)) != _DOUBLE_CRLF
            or fields["WARC-Block-Digest"] != f"sha1:{sha1_base32(block)}"
        ):
            raise ValueError(f"the WARC record {fields['WARC-Record-ID']} is damaged")
        http, _, payload = block.partition(_DOUBLE_CRLF)
        page_id, refers_to = (
            fields.get(name) for name in ("Page-ID", "Refers-To-Page-ID")
        )
        yield {
            "page_id": page_id and int(page_id),
            "url": fields["WARC-Target-URI"],
            "record_id": fields["WARC-Record-ID"],
            "record_type": fields["WARC-Type"],
            "refers_to": refers_to and int(refers_to),
            "refers_to_record": fields.get("WARC-Refers-To"),
            "payload_bytes": int(_fields(http.split(b"\r\n")[1:])["Content-Length"]),
            "payload_digest": fields["WARC-Payload-Digest"].removeprefix("sha1:"),
            "payload": payload if fields["WARC-Type"] == "response" else None,
        }


def _format_headers(first_line: str, fields: dict) -> bytes:
    lines = [
        first_line,
        *(f"{name}: {value}" for name, value in fields.items() if value is not None),
    ]
    return "\r\n".join(lines).encode() + _DOUBLE_CRLF


def _fields(lines: Iterator[bytes] | list[bytes]) -> dict[str, str]:
    return dict(line.decode().split(": ", 1) for line in lines)


def _target_uri(page: Capture) -> str:
    """Percent-encode the URL so that whitespace and control characters cannot cause header injection."""
    return quote(page.url, safe=string.punctuation) or "about:blank"


def _record_id(page: Capture, digest: str, date: str) -> str:
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'{date} {digest} {page.page_id} {page.url}').urn}>"
