"""Serialize and parse individual WARC 1.1 (ISO 28500) response and identical-payload revisit records."""

from __future__ import annotations

import base64
import hashlib
import re
from typing import Any
from urllib.parse import quote, unquote

RESPONSE, REVISIT = "response", "revisit"
# Standard profile URI for revisit records whose payload is identical to that of an earlier record.
IDENTICAL_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)
# The standard requires a target URI, so pages without a URL use this placeholder.
PLACEHOLDER_URL = "about:invalid"

_VERSION = "WARC/1.1"
_BLANK_LINE = b"\r\n\r\n"
_UNSAFE_HEADER_CHARS = re.compile(r"[\x00-\x20\x7f]")


def payload_digest(payload: bytes) -> str:
    """Return the payload's SHA-1 digest in uppercase Base32, the conventional format for web archives."""
    return base64.b32encode(
        hashlib.sha1(payload, usedforsecurity=False).digest()
    ).decode()


def format_record(
    page: dict[str, Any], payload: bytes, original: dict[str, Any] | None, date: str
) -> bytes:
    """Serialize ``page`` as a revisit record if ``original`` is given, otherwise as a response record.

    ``page`` must contain ``record_id``, ``page_id`` and ``url``. A revisit record omits the payload but
    keeps the HTTP headers, including the full payload length.
    """
    http_headers = {
        "Content-Type": "text/html; charset=utf-8",
        "Content-Length": len(payload),
    }
    http_header_bytes = _format_fields("HTTP/1.1 200 OK", http_headers)
    block = http_header_bytes if original else http_header_bytes + payload
    fields = {
        "WARC-Type": REVISIT if original else RESPONSE,
        "WARC-Record-ID": f"<{page['record_id']}>",
        "WARC-Date": date,
        "WARC-Target-URI": _format_target_uri(page),
        "WARC-Payload-Digest": f"sha1:{payload_digest(payload)}",
        "Page-ID": _format_page_id(page),
    }
    if original:
        fields |= {
            "WARC-Profile": IDENTICAL_PAYLOAD_PROFILE,
            "WARC-Refers-To": f"<{original['record_id']}>",
            "WARC-Refers-To-Target-URI": _format_target_uri(original),
            "WARC-Refers-To-Date": date,
            "Refers-To-Page-ID": _format_page_id(original),
        }
    fields |= {
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    return _format_fields(_VERSION, fields) + block + _BLANK_LINE


def parse_record(record: bytes) -> dict[str, Any]:
    """Parse a WARC record. Raise ``ValueError`` if its declared length or digest does not match its content."""
    version, fields, body = _parse_fields(record)
    if (
        version != _VERSION
        or body[int(fields.get("content-length", 0)) :] != _BLANK_LINE
    ):
        raise ValueError("The bytes are not one whole WARC record")
    _, http_headers, payload = _parse_fields(body.removesuffix(_BLANK_LINE))
    n_bytes = int(http_headers["content-length"])
    digest = fields["warc-payload-digest"].removeprefix("sha1:")
    is_response = fields["warc-type"] == RESPONSE
    if is_response and (n_bytes, digest) != (len(payload), payload_digest(payload)):
        raise ValueError(
            f"The payload of record {fields['warc-record-id']} does not match its digest"
        )
    page_id, refers_to, refers_to_record = map(
        fields.get, ("page-id", "refers-to-page-id", "warc-refers-to")
    )
    return {
        "record_id": fields["warc-record-id"].strip("<>"),
        "page_id": page_id and unquote(page_id),
        "url": (
            None
            if fields["warc-target-uri"] == PLACEHOLDER_URL
            else fields["warc-target-uri"]
        ),
        "record_type": fields["warc-type"],
        "payload_bytes": n_bytes,
        "payload_digest": digest,
        "refers_to": refers_to and unquote(refers_to),
        "refers_to_record": refers_to_record and refers_to_record.strip("<>"),
        "payload": payload if is_response else None,
    }


def _format_target_uri(page: dict[str, Any]) -> str:
    return _UNSAFE_HEADER_CHARS.sub(
        lambda match: quote(match[0]), page["url"] or PLACEHOLDER_URL
    )


def _format_page_id(page: dict[str, Any]) -> str | None:
    return None if page["page_id"] is None else quote(str(page["page_id"]))


def _format_fields(first_line: str, fields: dict[str, Any]) -> bytes:
    lines = [
        first_line,
        *(f"{name}: {value}" for name, value in fields.items() if value is not None),
    ]
    return "\r\n".join(lines).encode() + _BLANK_LINE


def _parse_fields(message: bytes) -> tuple[str, dict[str, str], bytes]:
    header, _, body = message.partition(_BLANK_LINE)
    first_line, *lines = header.decode().split("\r\n")
    pairs = (line.partition(":") for line in lines)
    return (
        first_line,
        {name.lower(): value.strip(" \t") for name, _, value in pairs},
        body,
    )
