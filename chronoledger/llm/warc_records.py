"""Serialize and parse individual WARC 1.1 (ISO 28500) records."""

from __future__ import annotations

import base64
import hashlib
import re
from collections.abc import Mapping
from urllib.parse import quote

# Constants defined by the WARC specification.
VERSION = "WARC/1.1"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

# Placeholder for null URLs, since WARC-Target-URI is a required header.
UNKNOWN_URI = "urn:x-chronoledger:unknown"

_BLANK_LINE = b"\r\n\r\n"
_UNSAFE_IN_URI = re.compile(r"[\x00-\x20\x7f]")


def build_info_record(record_id: str, file_name: str, date: str) -> bytes:
    """Build the ``warcinfo`` record written at the start of a file."""
    headers = {
        "WARC-Type": "warcinfo",
        "WARC-Record-ID": record_id,
        "WARC-Date": date,
        "WARC-Filename": file_name,
        "Content-Type": "application/warc-fields",
    }
    return _serialize_record(
        headers, b"software: chronoledger\r\nformat: WARC File Format 1.1\r\n"
    )


def build_page_record(page: Mapping, date: str) -> bytes:
    """Build a page's ``response`` record, or a ``revisit`` record if ``original`` is set."""
    original = page["original"]
    headers = {
        "WARC-Type": "revisit" if original else "response",
        "WARC-Record-ID": page["record_id"],
        "WARC-Date": date,
        "WARC-Target-URI": _target_uri(page["url"]),
        "WARC-Payload-Digest": f"sha1:{_base32(page['digest'])}",
        "Page-ID": page["page_id"],
        "Content-Type": "application/http; msgtype=response",
    }
    http_headers = {
        "Content-Type": "text/html; charset=utf-8",
        "Content-Length": page["payload_bytes"],
    }
    block = _serialize_headers("HTTP/1.1 200 OK", http_headers)
    if not original:
        return _serialize_record(headers, block + page["payload"])
    revisit_headers = {
        "WARC-Profile": REVISIT_PROFILE,
        "WARC-Refers-To": original["record_id"],
        "Refers-To-Page-ID": original["page_id"],
    }
    return _serialize_record(headers | revisit_headers, block)


def parse_page_record(record: bytes) -> dict:
    """Parse ``build_page_record`` output, raising ``ValueError`` on a payload digest mismatch."""
    headers, body = _parse_headers(record)
    http_headers, payload = _parse_headers(body[: int(headers["Content-Length"])])
    digest = headers["WARC-Payload-Digest"].removeprefix("sha1:")
    is_response = headers["WARC-Type"] == "response"
    if is_response and _base32(hashlib.sha1(payload).digest()) != digest:
        raise ValueError(
            f"The payload of {headers['WARC-Record-ID']} does not match its digest"
        )
    page_id, refers_to = (
        headers.get(name) for name in ("Page-ID", "Refers-To-Page-ID")
    )
    return {
        "record_id": headers["WARC-Record-ID"],
        "record_type": headers["WARC-Type"],
        "page_id": page_id and int(page_id),
        "url": (
            None
            if headers["WARC-Target-URI"] == UNKNOWN_URI
            else headers["WARC-Target-URI"]
        ),
        "refers_to": refers_to and int(refers_to),
        "payload_bytes": int(http_headers["Content-Length"]),
        "payload_digest": digest,
        "payload": payload if is_response else None,
    }


def _target_uri(url: str | None) -> str:
    return (
        UNKNOWN_URI
        if url is None
        else _UNSAFE_IN_URI.sub(lambda match: quote(match[0]), url)
    )


def _base32(digest: bytes) -> str:
    return base64.b32encode(digest).decode()


def _serialize_record(headers: Mapping[str, object], block: bytes) -> bytes:
    return (
        _serialize_headers(VERSION, {**headers, "Content-Length": len(block)})
        + block
        + _BLANK_LINE
    )


def _serialize_headers(start_line: str, headers: Mapping[str, object]) -> bytes:
    lines = (f"{name}: {value}" for name, value in headers.items() if value is not None)
    return "\r\n".join([start_line, *lines]).encode() + _BLANK_LINE


def _parse_headers(message: bytes) -> tuple[dict[str, str], bytes]:
    header_bytes, _, body = message.partition(_BLANK_LINE)
    return (
        dict(line.split(": ", 1) for line in header_bytes.decode().split("\r\n")[1:]),
        body,
    )
