"""Serialize and parse individual WARC 1.1 records."""

import base64
import hashlib
import string
import uuid
from collections.abc import Mapping
from dataclasses import dataclass
from urllib.parse import quote

RESPONSE, REVISIT = "response", "revisit"

# Extension fields for the IDs of the captured page and of the page that a revisit refers to.
PAGE_ID = "Page-ID"
REFERS_TO_PAGE_ID = "Refers-To-Page-ID"

# Standard WARC profile for a revisit whose payload is identical to an earlier record's.
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

_BLANK_LINE = b"\r\n\r\n"


@dataclass(frozen=True)
class Record:
    """A WARC record containing an HTTP response. Header field names are lowercased."""

    fields: dict[str, str]
    http_fields: dict[str, str]
    payload: bytes

    @classmethod
    def parse(cls, content: bytes) -> "Record":
        """Parse `content`, raising `ValueError` unless it is exactly one complete record."""
        header, _, body = content.partition(_BLANK_LINE)
        fields = _parse_fields(header)
        length = int(fields.get("content-length", -1))
        if not header.startswith(b"WARC/") or body[length:] != _BLANK_LINE:
            raise ValueError(f"not a whole WARC record: {content[:60]!r}")
        http_header, _, payload = body[:length].partition(_BLANK_LINE)
        return cls(fields, _parse_fields(http_header), payload)

    def number(self, name: str) -> int | None:
        value = self.fields.get(name.lower())
        return None if value is None else int(value)


def payload_digest(payload: bytes) -> str:
    """Return the payload's SHA-1 digest in uppercase Base32."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def info_record(date: str, file_name: str) -> bytes:
    """Build the `warcinfo` record written at the start of each file."""
    fields = {
        "WARC-Type": "warcinfo",
        "WARC-Record-ID": _record_id(file_name),
        "WARC-Date": date,
        "WARC-Filename": file_name,
        "Content-Type": "application/warc-fields",
    }
    return _serialize_record(
        fields, b"software: flagfall\r\nformat: WARC File Format 1.1\r\n"
    )


def build_page_record(
    date: str,
    page_id: int | None,
    url: str | None,
    payload: bytes,
    original: Mapping | None,
) -> bytes:
    """Build a response record, or a revisit record if `original` (`page_id` and `url`) is given.

    A revisit keeps the HTTP header, including the full content length, but omits the payload.
    """
    digest = payload_digest(payload)
    fields = {
        "WARC-Type": REVISIT if original else RESPONSE,
        "WARC-Record-ID": _record_id(date, page_id, url, digest),
        "WARC-Date": date,
        "WARC-Target-URI": _target_uri(url),
        "WARC-Payload-Digest": f"sha1:{digest}",
        "Content-Type": "application/http; msgtype=response",
        PAGE_ID: page_id,
    }
    http_header = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d"
    http_header = http_header % len(payload) + _BLANK_LINE
    if not original:
        return _serialize_record(fields, http_header + payload)
    revisit_fields = {
        "WARC-Profile": _REVISIT_PROFILE,
        "WARC-Refers-To": _record_id(
            date, original["page_id"], original["url"], digest
        ),
        "WARC-Refers-To-Target-URI": _target_uri(original["url"]),
        "WARC-Refers-To-Date": date,
        REFERS_TO_PAGE_ID: original["page_id"],
    }
    return _serialize_record(fields | revisit_fields, http_header)


def _serialize_record(fields: Mapping[str, object], block: bytes) -> bytes:
    lines = [f"{name}: {value}" for name, value in fields.items() if value is not None]
    header = "\r\n".join(["WARC/1.1", *lines, f"Content-Length: {len(block)}"]).encode()
    return b"".join([header, _BLANK_LINE, block, _BLANK_LINE])


def _parse_fields(header: bytes) -> dict[str, str]:
    lines = (
        line.partition(":")
        for line in header.decode(errors="replace").split("\r\n")[1:]
    )
    return {name.lower(): value.strip() for name, _, value in lines}


def _record_id(*key_parts) -> str:
    """Derive a deterministic ID so a revisit can reference a record written by another task."""
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, ascii(key_parts)).urn}>"


def _target_uri(url: str | None) -> str:
    """Encode a URL for `WARC-Target-URI`, a required field that forbids spaces and line breaks."""
    return quote(url or "about:blank", safe=string.punctuation)
